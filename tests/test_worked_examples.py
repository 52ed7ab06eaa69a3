"""Test jobs on small synthetic datasets, with hand-computed results for ties, nulls and minimum-count thresholds."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from starsift.plans import (
    analytics,
    exports,
    loads,
    predictions,
    profiles,
    reports,
    text,
)
from starsift.schema import EXPORT_SCHEMA
from tests.builders import (
    make_batch_row,
    to_csv_text,
    make_raw_row,
    make_stored_row,
    make_submission,
    write_model,
    write_tables,
)

NEGATIVE_FIELDS = {"sentiment": "Negative", "rating": Decimal("1.0")}


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and return the selected columns as a set of tuples."""

    def run_job(job, *columns: str, **tables: list[dict]) -> set:
        rows = (
            job(spark, write_tables(write_model(tmp_path), **tables))
            .select(*columns or "*")
            .collect()
        )
        assert len(rows) == len(set(rows))
        return {
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        }

    return run_job


def store(*groups: tuple[int, dict]) -> list[dict]:
    """Build stored review rows with sequential IDs from (count, field overrides) pairs."""
    overrides = [row for count, row in groups for _ in range(count)]
    return [
        make_stored_row(f"{index:03}", **row) for index, row in enumerate(overrides)
    ]


def key_of(product_id: str) -> str:
    return sha256(
        f"{product_id}||Kettle||Nice||Great kettle||5.0||2024-03-25".encode()
    ).hexdigest()


def test_export_file_audit(run):
    contents = [
        to_csv_text(
            [make_raw_row(reviews_text="two\nlines"), make_raw_row(), make_raw_row()]
        )
        + '\nshort\n"open',
        to_csv_text([]),
        to_csv_text(
            [make_raw_row()],
            [name for name in EXPORT_SCHEMA if name not in ("name", "brand")],
        ),
        to_csv_text([make_raw_row()], [*EXPORT_SCHEMA, "id"]),
        "\ufeff\r\n",
    ]
    files = [
        {"file_id": file_id, "file_name": "f", "content": content}
        for file_id, content in enumerate(contents)
    ]
    assert run(exports.export_file_audit, export_files=files) == {
        (0, "f", "accepted", "", 3, 2),
        (1, "f", "accepted", "", 0, 0),
        (2, "f", "bad_header", "brand,name", 0, 0),
        (3, "f", "bad_header", "", 0, 0),
        (4, "f", "empty", None, 0, 0),
    }


def test_review_key_collisions(run):
    export = [make_raw_row(id="copy")] * 2 + [
        make_raw_row(id="users", reviews_username=name) for name in "aabc"
    ]
    export += [
        make_raw_row(id="brands", brand=brand) for brand in ("Acme", " Acme ", None)
    ]
    assert run(exports.review_key_collisions, review_export=export) == {
        (key_of("users"), 3, 1, 1, False),
        (key_of("brands"), 2, 2, 1, True),
    }


def test_review_level_dedup(run):
    min_key_id, other_id = sorted("AB", key=key_of)
    export = [
        make_raw_row(id=min_key_id, brand=brand, primary_categories=category)
        for brand, category in ("AZ", "BX", "BY", "BY")
    ]
    export += [
        make_raw_row(id=other_id, brand="Z"),
        make_raw_row(reviews_text="great kettle"),
        make_raw_row(reviews_rating="4"),
    ]
    columns = ("review_text", "rating", "brand", "category", "copies")
    assert run(exports.review_level_dedup, *columns, review_export=export) == {
        ("Great kettle", 5, "B", "Y", 4),
        ("great kettle", 5, "Acme", "Kitchen", 1),
        ("Great kettle", 4, "Acme", "Kitchen", 1),
    }


def test_export_overlap(run):
    current = [make_raw_row(id=product_id) for product_id in "aabc"]
    duplicate_of_a = make_raw_row(
        id="a", reviews_rating="5.0", reviews_date="2024-03-26T01:00:00+02:00"
    )
    legacy = [duplicate_of_a, make_raw_row(id="d"), make_raw_row(name="kettle")]
    assert run(exports.export_overlap, review_export=current, legacy_export=legacy) == {
        ("Kettle", 2, 1, 1, 0.25),
        ("kettle", 0, 1, 0, 0.0),
    }


def test_merge_exports(run):
    category_by_title = {"a": "Tea", "b": "Home", "c": "", "d": None}
    current = [
        make_raw_row(reviews_title=title, primary_categories=category)
        for title, category in category_by_title.items()
    ]
    legacy = [
        make_raw_row(reviews_title="a", brand="Z"),
        make_raw_row(reviews_title="e"),
    ]
    legacy += [make_raw_row(reviews_title="f", name="Lamp")]
    columns = ("review_title", "brand", "category", "found_in")
    assert run(
        exports.merge_exports, *columns, review_export=current, legacy_export=legacy
    ) == {
        ("a", "Acme", "Tea", "both"),
        ("b", "Acme", "Home", "current"),
        ("c", "Acme", "", "current"),
        ("d", "Acme", "", "current"),
        ("e", "Acme", "Home", "legacy"),
        ("f", "Acme", "", "legacy"),
    }


def test_store_reconciliation(run):
    export = [
        make_raw_row(id="equal"),
        make_raw_row(id="equal", brand="A"),
        make_raw_row(id="blank", brand=None),
        make_raw_row(id="new"),
    ]
    stored = [
        make_stored_row(key_of("equal"), predicted_sentiment=None),
        make_stored_row(key_of("blank"), brand=None),
    ]
    stored += [make_stored_row("elsewhere", product="Lamp")]
    assert run(
        loads.store_reconciliation, review_export=export, review_predictions=stored
    ) == {
        ("Kettle", 4, 1, 1, 1, 0),
        ("Lamp", 0, 0, 0, 0, 1),
    }


def test_store_rule_check(run):
    boundary_values = {
        "brand": "é" * 100,
        "review_text": "a" * 65_535,
        "rating": 9.94,
        "product": "",
    }
    batches = [
        make_batch_row(1, 1, "a", **boundary_values, predicted_sentiment=None),
        make_batch_row(1, 2, "a", brand="é" * 101, review_text="é" * 32_768),
        make_batch_row(1, 3, None, rating=-9.95, sentiment=None),
        make_batch_row(1, 4, None, rating=math.nan),
        make_batch_row(2, 5, "a", rating=9.95, sentiment="positive"),
    ]
    counts = run(loads.store_rule_check, prediction_batches=batches)
    assert len(counts) == 15
    assert {row for row in counts if row[1:] != (0, 0)} == {
        ("review_id_null", 2, 1),
        ("sentiment_null", 1, 1),
        ("brand_length", 1, 1),
        ("review_text_length", 1, 1),
        ("rating_range", 3, 2),
        ("sentiment_domain", 1, 1),
        ("duplicate_key", 1, 1),
    }


def test_upsert_batch_log(run):
    batches = [
        make_batch_row(3, 1, "new"),
        make_batch_row(1, 2, "new"),
        make_batch_row(1, 3, "bad", product=None),
    ]
    batches += [
        make_batch_row(2, 4, "new"),
        make_batch_row(2, 5, "new"),
        make_batch_row(2, 6, "old"),
    ]
    assert run(
        loads.upsert_batch_log,
        prediction_batches=batches,
        review_predictions=[make_stored_row("old")],
    ) == {
        (1, "rolled_back", 2, 1, 0, 0, 0),
        (2, "committed", 3, 0, 3, 1, 1),
        (3, "committed", 1, 0, 1, 0, 1),
    }


def test_brand_rollup_folded(run):
    spellings = [
        (12, {"brand": "café"} | NEGATIVE_FIELDS),
        (12, {"brand": "Cafe"}),
        (6, {"brand": "CAFÉ"}),
    ]
    reviews = store(
        *spellings, (29, {"brand": "cafe "}), (30, {"brand": None}), (1, {"brand": ""})
    )
    assert run(analytics.brand_rollup_folded, review_predictions=reviews) == {
        ("Cafe", 3, 30, 12, 0, 18, 3.4, 40, 0, 60),
        (None, 0, 30, 0, 0, 30, 5, 0, 0, 100),
    }


def test_folded_rollups(run):
    tied_spellings = [
        (15, {"product": name, "brand": brand, "category": None})
        for name, brand in (("Thé", "a"), ("the", "A"))
    ]
    kettle_groups = [
        (20, {"category": "KITCHEN"} | NEGATIVE_FIELDS),
        (9, {}),
        (11, {"brand": None}),
        (1, {"category": ""}),
    ]
    reviews = store(*tied_spellings, *kettle_groups)
    columns = (
        "dimension",
        "product",
        "brand",
        "category",
        "review_count",
        "negative_percentage",
    )
    assert run(analytics.folded_rollups, *columns, review_predictions=reviews) == {
        ("category", None, None, "KITCHEN", 40, 50),
        ("category", None, None, None, 30, 0),
        ("product", "Thé", "a", None, 30, 0),
    }


def test_product_directory(run):
    pairs = [
        ("b", "Alpha"),
        (None, "Zeta"),
        (" A", "Mid"),
        ("b", "Zeta"),
        ("\xa0", "Last"),
        ("c", ""),
    ]
    reviews = store(
        *[(2, {"brand": brand, "category": category}) for brand, category in pairs],
        (1, {"product": "Lamp", "brand": "\t", "category": None}),
    )
    assert run(reports.product_directory, review_predictions=reviews) == {
        ("Kettle", " A; b; c", "Zeta; Mid; Alpha; Last"),
        ("Lamp", "Not available in database", "Not available in database"),
    }


def test_profile_columns(run):
    texts = [None, "", " ", "😀" * 40, "😀" * 40, "😀" * 39 + "!", "a", "A"]
    export = [
        make_raw_row(reviews_text=body, reviews_rating="5" if body else "5.0")
        for body in texts
    ]
    assert run(profiles.profile_columns, review_export=export) > {
        ("reviews_text", 2, 25, 5, 40),
        ("reviews_rating", 0, 0, 2, 3),
        ("reviews_id", 8, 100, 0, 0),
    }


def test_repeated_texts(run):
    export = [
        make_raw_row(reviews_text=body)
        for body in (None, None, "", "", " ", " ", "good", "Good ")
    ]
    product_user_pairs = [("A", ""), ("A", "x"), ("B", "X")]
    export += [
        make_raw_row(reviews_text="Good", name=name, reviews_username=user)
        for name, user in product_user_pairs
    ]
    assert run(profiles.repeated_texts, review_export=export) == {
        (" ", 2, 1, 1, 0),
        ("Good", 3, 2, 1, 2),
    }


def test_vocabulary_coverage(run):
    after_midnight = datetime(2025, 1, 16, 0, 0, 1, tzinfo=UTC)
    incoming = [make_submission(1, "not good")] * 2 + [
        make_submission(2, "teapot"),
        make_submission(3, " "),
    ]
    incoming += [make_submission(4, "the !", received_at=after_midnight)]
    assert run(predictions.vocabulary_coverage, incoming_reviews=incoming) == {
        (date(2025, 1, 15), 2, 4, 2, 0.5, 1),
        (date(2025, 1, 16), 1, 0, 0, None, 1),
    }


def test_rating_text_conflicts(run):
    negative_text = {"review_text": "poor"}
    positive_text = {"review_text": "good"}
    reviews = store(
        (2, negative_text),
        (1, negative_text | {"sentiment": "Neutral"}),
        (1, negative_text | NEGATIVE_FIELDS),
        (1, positive_text | NEGATIVE_FIELDS),
    )
    probability = round(
        math.exp(3.8) / (math.exp(3.8) + math.exp(-0.9) + math.exp(-2.9)), 9
    )
    columns = ("review_id", "model_sentiment", "probability")
    assert run(
        predictions.rating_text_conflicts, *columns, review_predictions=reviews
    ) == {
        ("000", "Negative", probability),
        ("001", "Negative", probability),
    }


@pytest.fixture
def months() -> list[dict]:
    """Build reviews for January (3/30 negative), May (8/40 negative, 30 unbranded) and March (below the minimum count)."""
    january, march, may = (
        {"review_date": date(2024, month, 28)} for month in (1, 3, 5)
    )
    unbranded = may | {"brand": None}
    may_groups = [
        (6, unbranded | NEGATIVE_FIELDS),
        (24, unbranded),
        (2, may | NEGATIVE_FIELDS),
        (8, may),
    ]
    return store(
        (3, january | NEGATIVE_FIELDS),
        (27, january),
        (29, march | NEGATIVE_FIELDS),
        *may_groups,
        (30, {"review_date": None}),
    )


def test_segment_month_trend(run, months):
    expected_months = [
        ("2024-01", 30, 3, 10, None, None),
        ("2024-05", 40, 8, 20, "2024-01", 10),
    ]
    segments_with_all_rows = [
        ("all", None),
        ("category", "Kitchen"),
        ("product", "Kettle"),
    ]
    assert run(analytics.segment_month_trend, review_predictions=months) == {
        *[
            (*segment, *month)
            for segment in segments_with_all_rows
            for month in expected_months
        ],
        ("brand", "Acme", *expected_months[0]),
        ("brand", None, "2024-05", 30, 6, 20, None, None),
    }


def test_segment_endpoint_trend(run, months):
    increasing_trend = ("2024-01", "2024-05", 10, 20, 10, "increased")
    assert run(analytics.segment_endpoint_trend, review_predictions=months) == {
        ("all", None, *increasing_trend),
        ("category", "Kitchen", *increasing_trend),
        ("product", "Kettle", *increasing_trend),
        ("brand", "Acme", "2024-01", "2024-01", 10, 10, 0, "was unchanged"),
        ("brand", None, "2024-05", "2024-05", 20, 20, 0, "was unchanged"),
    }


def test_segment_model_quality(run):
    undated = {"review_date": None, "category": ""}
    unscored = undated | {"predicted_sentiment": None}
    other_product = undated | {"brand": "Other", "product": "Lamp"}
    reviews = store(
        (19, undated),
        (1, other_product),
        (10, undated | NEGATIVE_FIELDS),
        (5, unscored),
    )
    expected_metrics = [
        round(value, 9)
        for value in (30, 2 / 3, 2 / 9, 1 / 3, 0.8 / 3, 0.8 * 2 / 3, 100 / 3, 0)
    ]
    assert run(predictions.segment_model_quality, review_predictions=reviews) == {
        ("month", None, *expected_metrics),
        ("category", "", *expected_metrics),
    }


def test_segment_negative_terms(run):
    small_category = {"brand": None, "category": "Small", "review_date": None}
    reviews = store(
        (1, NEGATIVE_FIELDS | {"review_text": "lid lid box"}),
        (
            1,
            NEGATIVE_FIELDS
            | {"review_text": "box, the box lid"}
            | small_category
            | {"brand": "Acme"},
        ),
        (29, {"review_date": None}),
        (28, small_category),
    )
    assert run(text.segment_negative_terms, review_predictions=reviews) == {
        ("brand", "Acme", 1, "box", 3, 2),
        ("brand", "Acme", 2, "lid", 3, 2),
        ("category", "Kitchen", 1, "lid", 2, 1),
        ("category", "Kitchen", 2, "box", 1, 1),
        ("category", "Kitchen", 3, "lid box", 1, 1),
        ("category", "Kitchen", 4, "lid lid", 1, 1),
        ("month", None, 1, "box", 2, 1),
        ("month", None, 2, "box box", 1, 1),
        ("month", None, 3, "box lid", 1, 1),
        ("month", None, 4, "lid", 1, 1),
    }
