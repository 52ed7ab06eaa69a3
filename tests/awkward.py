"""Input tables sampled from pools of edge cases. All text, including the deliberately corrupted text, is synthetic."""

import csv
import hashlib
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from starsift.schema import EXPORT_SCHEMA, LABELS
from tests.builders import (
    NOON,
    SAVED_MODEL,
    STOP_WORDS,
    make_batch_row,
    to_csv_text,
    make_raw_row,
    make_stored_row,
)

NBSP = "\N{NO-BREAK SPACE}"
TEXTS = [
    "Great",
    "great GREAT great great",
    "Very poor product",
    "Poor product, not good!",
    "It is okay; not a good one",
    "weightless",
    "",
    "   ",
    "\n",
    "\t",
    f"{NBSP}\N{IDEOGRAPHIC SPACE}\x85",
    "\x1f",
    "https://shop.example/a?b=1",
    f"seeHTTP://x.example{NBSP}poor WWW.y.example/z great www. http://",
    '  "quoted", with \\ and \\" and ""  ',
    "line\r\nbreaks\nof\revery kind\r",
    "café İyi \N{KELVIN SIGN}elvin ΟΔΟΣ 👍 good 日本語",
    "don't 4k x 10/10",
    '#poor\x00"okay',
    "poor " * 3_000 + "finally great",
]
PRODUCTS = ["Kettle"] * 6 + [
    "kettle",
    " Kettle ",
    "Lamp 'x' 100%_",
    "Ünit",
    "\N{FULLWIDTH TILDE}",
    "😀 Toy",
]
BRANDS = ["Acme"] * 3 + [
    "ACME",
    "Acmé",
    "Acme\N{COMBINING ACUTE ACCENT}",
    " Acme",
    "Zeta",
    "",
    NBSP,
    None,
    None,
]
CATEGORIES = ["Kitchen"] * 2 + [
    "Home, Garden",
    "Attic",
    "kitchen",
    "",
    "",
    " ",
    None,
    None,
]
RATINGS = [
    *"1234555" * 2,
    "5.0",
    " 4 ",
    "03",
    "+2",
    "3.00",
    "4.5",
    "10",
    "0",
    "-1",
    "NaN",
    "5d",
    "5\n",
    "",
    None,
]
DATES = 4 * [
    "2024-03-25",
    "2024-03-25T00:00:00.000Z",
    " 2024-02-29 23:59:59 ",
    "2024-01-31T23:59:59.9999999999",
] + [
    "2024-03-01T05:29:59+05:30",
    "2024-03-01T05:30:00+05:30",
    "2023-12-31T16:00:00.5-08:00",
    "2023-12-31T23:45:00-00:30",
    "2023-02-29",
    "2024-13-01",
    "0000-00-00",
    "2024-03-25T24:00:00",
    "2024-03-25T10:00:60",
    "2024-03-25T10:00",
    "2024-03-25Z",
    "2024-03-25\n",
    "2024-3-5",
    "2024",
    "03/25/2024",
    "",
    None,
]
DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 31),
    date(2024, 4, 30),
    None,
]


def _generate_raw_rows(rng: random.Random, count: int) -> list[dict]:
    pools = {
        "id": ["P1", "P1", "P2", "", None],
        "name": [*PRODUCTS, "", " ", None, "n" * 501],
        "brand": BRANDS,
        "categories": [
            "Kitchen,Home",
            " Kitchen , Kitchen,,",
            "home,\tHome",
            ",",
            "",
            None,
        ],
        "primary_categories": CATEGORIES,
        "reviews_date": DATES,
        "reviews_rating": RATINGS,
        "reviews_title": ["Nice", " not ", "", None],
        "reviews_text": [*TEXTS, None],
        "reviews_num_helpful": [
            "0",
            " 7 ",
            "999999999",
            "1234567890",
            "-1",
            "2.0",
            "",
            None,
        ],
        "reviews_do_recommend": ["true", " FALSE ", "True", "yes", "true\n", None],
        "reviews_did_purchase": ["TRUE", "t", None, None],
        "reviews_username": ["ann", "Ann", "", None],
        "source_urls": ["a", "b", None],
    }
    rows = [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]
    mutations = [(rng.choice(rows), rng.choice(list(pools))) for _ in range(count)]
    return rows + [row | {name: rng.choice(pools[name])} for row, name in mutations]


def _generate_review_values(rng: random.Random) -> dict:
    return {
        "product": rng.choice([*PRODUCTS, ""]),
        "brand": rng.choice(BRANDS),
        "category": rng.choice(CATEGORIES),
        "review_date": rng.choice(DAYS),
        "review_title": rng.choice(["Nice", "not", " ", "", None]),
        "review_text": rng.choice(TEXTS),
        "sentiment": rng.choice(LABELS),
        "predicted_sentiment": rng.choice([*LABELS, None]),
    }


def _generate_stored_rows(rng: random.Random) -> list[dict]:
    ratings = [
        Decimal(rating) for rating in ("1.0", "1.5", "3.0", "4.5", "5.0", "-9.9", "0.1")
    ]
    rows = [
        make_stored_row(
            f"id{i}", rating=rng.choice(ratings), **_generate_review_values(rng)
        )
        for i in range(1_500)
    ]
    exported_ids = [
        hashlib.sha256(
            f"P1||Kettle||Nice||{text}||5.0||2024-03-25".encode()
        ).hexdigest()
        for text in "AB"
    ]
    return rows + [
        make_stored_row(exported_ids[0], review_text="A"),
        make_stored_row(exported_ids[1], review_text="B", brand=None),
        make_stored_row("undated", created_at=None),
        make_stored_row("odd label", sentiment="negative", predicted_sentiment="Mixed"),
        make_stored_row(
            "lone 1",
            product="One complaint",
            sentiment="Negative",
            review_text="Lid leaks",
        ),
        make_stored_row(
            "lone 2", product="One complaint", sentiment="Negative", review_text=""
        ),
        make_stored_row(
            "pair 1",
            product="Nothing shared",
            sentiment="Negative",
            review_text="Lid leaks",
        ),
        make_stored_row(
            "pair 2", product="Nothing shared", sentiment="Negative", review_text="!"
        ),
    ]


def _generate_batch_rows(rng: random.Random) -> list[dict]:
    ids = [f"id{i}" for i in range(1_470, 1_530)] + ["undated", "", "ID1470"]
    ratings = [1.0, 4.25, 4.35, 1.15, -4.25, 9.94, -0.04, 9.949999999999998]
    rows = [
        make_batch_row(
            rng.randrange(40),
            seq,
            rng.choice(ids),
            rating=rng.choice(ratings),
            **_generate_review_values(rng),
        )
        for seq in range(300)
    ]
    boundary_cases = [
        {"review_id": "😀" * 64},
        {"product": "é" * 500},
        {"review_text": "é" * 32_767 + "x"},
    ]
    invalid_cases = [
        {name: None}
        for name in (
            "review_id",
            "review_id",
            "product",
            "rating",
            "review_text",
            "sentiment",
        )
    ] + [
        {"review_id": "x" * 65},
        {"product": "x" * 500 + " "},
        {"brand": "x" * 101, "category": "x" * 201},
        {"review_title": "é" * 32_768},
        {"review_text": "é" * 32_768},
        *[{"rating": rating} for rating in (9.95, -10.0, float("nan"), float("inf"))],
        {"sentiment": "positive"},
        {"predicted_sentiment": ""},
    ]
    rows += [
        make_batch_row(3, 400 + i, f"limit{i}") | overrides
        for i, overrides in enumerate(boundary_cases)
    ]
    rows += [
        make_batch_row(32 + i // 2, 500 + i, "id1480") | overrides
        for i, overrides in enumerate(invalid_cases)
    ]
    return rng.sample(rows, len(rows))


def generate_csv_contents(rows: list[dict]) -> list[str]:
    """Build the contents of valid, malformed and unloadable CSV files from raw rows."""
    header = to_csv_text([])
    valid_csv = to_csv_text([make_raw_row()])
    return [
        to_csv_text(rows[:60]),
        to_csv_text(rows[:60]),
        "\N{BYTE ORDER MARK}"
        + to_csv_text(rows[40:100], quoting=csv.QUOTE_ALL, lineterminator="\n").rstrip(
            "\n"
        ),
        "\r\n\n"
        + to_csv_text(rows[100:], ["extra", *reversed(EXPORT_SCHEMA), "extra"])
        + "\r\n\r\n",
        to_csv_text([make_raw_row(brand="Zeta"), make_raw_row(reviews_text="B")]),
        to_csv_text(
            [
                make_raw_row(brand="Alpha"),
                make_raw_row(brand="Alpha", primary_categories="Zoo"),
            ]
        ),
        valid_csv
        + "too,few\n"
        + "," * 14
        + "\n \n"
        + '""\n'
        + "," * 13
        + '\n5" disk'
        + "," * 13,
        header + "," * 13 + '"cut off ""here""\nand, more',
        to_csv_text(
            rows[:5],
            [
                name
                for name in EXPORT_SCHEMA
                if name not in ("primary_categories", "id")
            ],
        ),
        to_csv_text(rows[:5], [*EXPORT_SCHEMA, "brand"]),
        valid_csv.replace("brand", " brand", 1),
        header,
        "",
        "\N{BYTE ORDER MARK}\r\n\n",
        " ",
    ]


def _generate_submissions(rng: random.Random) -> list[dict]:
    day = timedelta(days=1)
    epsilon = timedelta(microseconds=1)
    rows = []
    for submission_id in range(200):
        received = rng.choice(
            [
                NOON,
                datetime(2025, 1, 16, tzinfo=UTC),
                datetime(1970, 1, 1, tzinfo=UTC) - epsilon,
            ]
        )
        submitted = rng.choice(
            [
                received,
                received - epsilon,
                received - day,
                received - day - epsilon,
                NOON + day,
                None,
            ]
        )
        values = {
            "product": rng.choice([*PRODUCTS, "Unknown", None]),
            "review_text": rng.choice([*TEXTS, None]),
        }
        rows.append(
            {
                "submission_id": submission_id,
                "submitted_at": submitted,
                "received_at": received,
            }
            | values
        )
    return rows + rng.sample(rows, 40) + [rows[0]] * 100


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    export = (
        _generate_raw_rows(rng, 500)
        + [make_raw_row(reviews_text=text) for text in "AB"]
        + [make_raw_row()] * 400
    )
    return {
        "review_export": export,
        "legacy_export": _generate_raw_rows(rng, 100)
        + export[:100]
        + [make_raw_row(name="Discontinued")],
        "export_files": [
            {"file_id": file_id, "file_name": f"{file_id}.csv", "content": content}
            for file_id, content in enumerate(
                generate_csv_contents(_generate_raw_rows(rng, 100))
            )
        ],
        "review_predictions": _generate_stored_rows(rng),
        "prediction_batches": _generate_batch_rows(rng),
        "incoming_reviews": _generate_submissions(rng),
        "imported_store": _generate_batch_rows(rng),
        "saved_model": SAVED_MODEL,
        "stop_words": [{"word": word} for word in STOP_WORDS],
    }
