"""Builders for small input rows and tables. All review data in the tests is synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starsift.schema import EXPORT_SCHEMA, EXPORT_HEADERS, INPUT_TABLE_SCHEMAS

NOON = datetime(2025, 1, 15, 12, tzinfo=UTC)

TABLE_SCHEMAS = INPUT_TABLE_SCHEMAS | {
    "review_export": EXPORT_SCHEMA | {"source_urls": "string"},
    "legacy_export": {
        name: dtype
        for name, dtype in EXPORT_SCHEMA.items()
        if name != "primary_categories"
    },
    "saved_model": {"term": "string"}
    | dict.fromkeys(
        ["idf", "weight_negative", "weight_neutral", "weight_positive"], "double"
    ),
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(2,1)": pa.decimal128(2, 1),
}

STOP_WORDS = ["a", "and", "is", "it", "never", "not", "the", "this", "very"]
SAVED_MODEL = [
    dict(zip(TABLE_SCHEMAS["saved_model"], row))
    for row in [
        ("(intercept)", 1.0, -0.2, 0.1, 0.1),
        ("great", 1.5, -3.0, -1.0, 4.0),
        ("poor", 2.0, 4.0, -1.0, -3.0),
        ("not good", 3.0, 3.0, 0.5, -3.5),
        ("good", 1.2, -1.0, 0.0, 1.0),
        ("okay", 2.5, -0.5, 2.0, -1.5),
        ("weightless", 0.0, 9.0, 0.0, 0.0),
    ]
]


def make_raw_row(**values) -> dict:
    """Build a valid raw export row."""
    defaults = {
        "id": "P1",
        "name": "Kettle",
        "brand": "Acme",
        "primary_categories": "Kitchen",
        "reviews_rating": "5",
    }
    return (
        defaults
        | {
            "reviews_date": "2024-03-25",
            "reviews_title": "Nice",
            "reviews_text": "Great kettle",
        }
        | values
    )


def make_stored_row(review_id: str, **values) -> dict:
    """Build a review store row."""
    return {
        "review_id": review_id,
        "product": "Kettle",
        "brand": "Acme",
        "category": "Kitchen",
        "review_date": date(2024, 3, 25),
        "rating": Decimal("5.0"),
        "review_title": "Nice",
        "review_text": "Great kettle",
        "sentiment": "Positive",
        "predicted_sentiment": "Positive",
        "created_at": NOON,
    } | values


def make_batch_row(
    batch_id: int, row_seq: int, review_id: str | None, **values
) -> dict:
    """Build a valid write batch row. ``sent_at`` increases with ``batch_id``."""
    sent_at = datetime.fromtimestamp(1_750_000_000 + batch_id, UTC)
    return (
        make_stored_row(
            review_id, rating=5.0, batch_id=batch_id, row_seq=row_seq, sent_at=sent_at
        )
        | values
    )


def make_submission(submission_id: int, review_text: str | None, **values) -> dict:
    """Build a review submission that arrives on time."""
    row = {"submitted_at": NOON, "received_at": NOON, "product": "Kettle"}
    return row | {"submission_id": submission_id, "review_text": review_text} | values


def generate_labelled_reviews(count: int, seed: int = 1) -> list[dict]:
    """Generate stored reviews whose text mostly matches their label, including a few with no usable tokens."""
    rng = random.Random(seed)
    vocab = {
        "Negative": "poor broken awful leaks",
        "Neutral": "okay average fair",
        "Positive": "great love best good",
    }
    filler = "the kettle lid box is not very loud week gift".split()
    rows = []
    for i in range(count):
        label = rng.choices(list(vocab), [2, 1, 7])[0]
        sentiment_words = vocab[
            label if rng.random() < 0.85 else rng.choice(list(vocab))
        ].split()
        text = " ".join(
            rng.sample(rng.choices(sentiment_words, k=2) + rng.choices(filler, k=3), 5)
        )
        text = text if i % 25 else rng.choice(["", "\n", "www.shop.example", "日本語"])
        rows.append(
            make_stored_row(
                f"id{i}", sentiment=label, review_title=None, review_text=text
            )
        )
    return rows


def to_export_rows(reviews: list[dict]) -> list[dict]:
    """Convert stored reviews to raw export rows, mapping each sentiment label to a rating."""
    ratings = {"Negative": "1", "Neutral": "3", "Positive": "5"}
    return [
        make_raw_row(
            id=row["review_id"],
            reviews_text=row["review_text"],
            reviews_rating=ratings[row["sentiment"]],
        )
        for row in reviews
    ]


def to_csv_text(rows: list[dict], columns=tuple(EXPORT_SCHEMA), **dialect) -> str:
    """Serialize raw rows as CSV text with the export headers."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow([EXPORT_HEADERS.get(name, name) for name in columns])
    writer.writerows([[row.get(name) for name in columns] for row in rows])
    return buffer.getvalue()


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLE_SCHEMAS[name].items()
            }
        ),
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet part file to each named table in a data directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def write_model(model_dir: Path) -> str:
    """Write the test model and its stop words to a directory."""
    return write_tables(
        model_dir,
        saved_model=SAVED_MODEL,
        stop_words=[{"word": word} for word in STOP_WORDS],
    )


def read_csv(output_dir: Path) -> list[dict]:
    """Read CSV output the way a non-Spark consumer would."""
    rows = []
    for part_file in sorted(Path(output_dir).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows
