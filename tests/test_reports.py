"""Tests for report output files as read by downstream tools. The adversarial names and texts are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from starsift.errors import InputError
from starsift.functions.measures import format_two_decimals
from starsift.plans import analytics, exports, predictions, profiles, reports
from starsift.sources.tables import read_stored_reviews
from tests.builders import make_raw_row, read_csv, make_stored_row, write_tables

SPECIAL_CHARS_NAME = "Lamp 'x' 100%_"


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write a dataset of 40 kettle reviews from March (20% negative) and 40 lamp reviews from May (50% negative)."""
    negative = {
        "sentiment": "Negative",
        "rating": Decimal("1.0"),
        "review_text": "It leaks",
    }
    lamp = {
        "product": SPECIAL_CHARS_NAME,
        "brand": None,
        "category": "Light",
        "review_date": date(2024, 5, 1),
    }
    row_overrides = [negative] * 8 + [{}] * 32 + [lamp | negative] * 20 + [lamp] * 20
    rows = [
        make_stored_row(f"{i:02}", **overrides)
        for i, overrides in enumerate(row_overrides)
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        review_predictions=rows,
        stop_words=[{"word": "it"}],
    )


def test_insights_report_writes_tables_and_overwrites_on_rerun(
    spark, shop, empty_dir, tmp_path
):
    reports.business_insights_report(spark, shop, tmp_path)
    category_rows = [
        (row["category"], row["negative_percentage"], row["average_rating"])
        for row in read_csv(tmp_path / "category")
    ]
    assert category_rows == [("Light", "50.0", "3.0"), ("Kitchen", "20.0", "4.2")]
    assert [row["percentage"] for row in read_csv(tmp_path / "overall")] == [
        "35.0",
        "0.0",
        "65.0",
    ]
    expected_counts = {"brand": 2, "product": 2, "monthly": 2, "negative_terms": 1}
    assert {
        name: len(read_csv(tmp_path / name)) for name in expected_counts
    } == expected_counts
    assert [bool(read_csv(chart)) for chart in (tmp_path / "charts").iterdir()] == [
        True
    ] * 4
    lines = [
        row.line for row in sorted(reports.insight_report_text(spark, shop).collect())
    ]
    assert (tmp_path / reports.REPORT_FILE).read_text().splitlines() == lines

    reports.business_insights_report(spark, empty_dir, tmp_path)
    assert read_csv(tmp_path / "category") == []
    headings = [
        line
        for line in (tmp_path / reports.REPORT_FILE).read_text().splitlines()
        if line.startswith("#")
    ]
    assert headings == ["# Review insights", "## Sentiment"]


def test_export_does_not_overwrite_unrelated_directory(spark, shop, tmp_path):
    (tmp_path / "predictions").mkdir()
    (tmp_path / "predictions/mine.txt").write_text("keep")
    with pytest.raises(InputError, match="not an earlier result"):
        predictions.predictions_csv_export(spark, shop, tmp_path)
    assert (tmp_path / "predictions/mine.txt").read_text() == "keep"


def test_report_renders_all_findings_in_order(spark, shop):
    line_numbers, lines = zip(*reports.insight_report_text(spark, shop).collect())
    assert list(line_numbers) == list(range(1, len(lines) + 1))
    assert [line for line in lines if line.startswith(("-", "1.", "##"))] == [
        "## Sentiment",
        "- All reviews: 80",
        "- Negative: 28 (35.00%)",
        "- Neutral: 0 (0.00%)",
        "- Positive: 52 (65.00%)",
        "## Categories",
        "- Most negative: Light, with 50.00% negative among 40 reviews",
        "- Most positive: Kitchen, with 80.00% positive among 40 reviews",
        "## Brands",
        "- Most negative: (not given), with 50.00% negative among 40 reviews",
        "## Products",
        f"- Most negative: {SPECIAL_CHARS_NAME}, with 50.00% negative among 40 reviews",
        "- Most positive: Kettle, with 80.00% positive among 40 reviews",
        "## Trend",
        "- First month: 2024-03, with 20.00% negative among 40 reviews",
        "- Last month: 2024-05, with 50.00% negative among 40 reviews",
        "- Between the two, the negative share increased (30.00 points); this says nothing about the cause",
        "## Complaint terms",
        "1. leaks (28)",
    ]


def test_dashboard_refresh_writes_one_table_per_panel(spark, shop, tmp_path):
    reports.dashboard_refresh(spark, shop, tmp_path)
    panels = {
        panel_dir.name: pq.read_table(panel_dir).to_pylist()
        for panel_dir in (tmp_path / "panels").iterdir()
    }
    assert panels.keys() == {"overall", "category", "brand", "month", "product", "term"}
    assert [
        panels["overall"][0][f"{label}_count"]
        for label in ("negative", "neutral", "positive")
    ] == [28, 0, 52]
    assert [
        (row["product"], row["brand"], row["category"]) for row in panels["product"]
    ] == [(SPECIAL_CHARS_NAME, None, "Light")]


def test_product_page_lookup_matches_exact_name(spark, shop, tmp_path):
    reports.product_pages(spark, shop, tmp_path)
    page = reports.read_product_page(spark, tmp_path, SPECIAL_CHARS_NAME)
    assert {name: df.count() for name, df in page.items()} == {
        "pages": 1,
        "recent_reviews": 6,
        "terms": 1,
    }
    assert pq.read_table(tmp_path / "product_list")["product"].to_pylist() == [
        "Kettle",
        SPECIAL_CHARS_NAME,
    ]


@pytest.mark.parametrize(
    ("product", "count"),
    [(SPECIAL_CHARS_NAME, 20), ("kettle", 0), ("%", 0), ("' OR ''='", 0), (None, 8)],
)
def test_product_filter_treats_name_as_literal(spark, shop, product, count):
    assert reports.product_negative_reviews(spark, shop, product).count() == count


@pytest.mark.parametrize(("min_reviews", "groups"), [(40, 2), (41, 0)])
def test_min_reviews_threshold_is_configurable(spark, shop, min_reviews, groups):
    assert analytics.category_rollup(spark, shop, min_reviews).count() == groups
    assert (
        analytics.store_query(spark, shop, min_reviews=min_reviews).count()
        == 2 * groups
    )


def test_average_rating_rounds_half_up(spark, tmp_path):
    rows = [
        make_stored_row(str(i), rating=Decimal(2 if i == 0 else 1)) for i in range(200)
    ]
    assert (
        analytics.brand_rollup(spark, write_tables(tmp_path, review_predictions=rows))
        .first()
        .average_rating
        == 1.01
    )


def test_store_query_binds_parameters_and_preserves_order(spark, shop):
    statement = "SELECT review_id, '{}' FROM review_predictions WHERE product = :name ORDER BY 1 DESC; "
    rows = analytics.query_reviews(
        read_stored_reviews(spark, shop), statement, {"name": SPECIAL_CHARS_NAME}
    ).collect()
    assert rows == [(str(i), "{}") for i in range(79, 39, -1)]


@pytest.mark.parametrize(
    "statement",
    ["DROP TABLE review_predictions", "INSERT OVERWRITE DIRECTORY 'x' SELECT 1"],
)
def test_store_query_rejects_write_statements(spark, shop, statement):
    with pytest.raises(InputError, match="not a query"):
        analytics.store_query(spark, shop, statement)


@pytest.mark.parametrize(
    "wrapping",
    ["{}", "SELECT ({}) FROM review_predictions", "WITH x AS ({}) SELECT * FROM x"],
)
@pytest.mark.parametrize(
    "statement",
    [
        "SELECT TRANSFORM(product) USING 'cat' AS (line) FROM review_predictions",
        "SELECT reflect('java.lang.Math', 'random')",
        "SELECT try_reflect('java.lang.Math', 'random')",
        "SELECT transform(array(1), x -> IDENTIFIER('java_' || 'method')('java.lang.Math', 'random'))",
        "SELECT word FROM parquet.`{shop}/stop_words.parquet`",
        "SELECT word FROM IDENTIFIER('parquet.' || '`{shop}/stop_words.parquet`')",
        "SELECT id FROM someone_elses_view",
        "SELECT '${{env:HOME}}'",
    ],
)
def test_store_query_rejects_code_execution_and_external_reads(
    spark, shop, statement, wrapping
):
    spark.range(1).createOrReplaceTempView("someone_elses_view")
    with pytest.raises(InputError, match="may read nothing but"):
        analytics.store_query(spark, shop, wrapping.format(statement.format(shop=shop)))


def test_store_query_allows_subqueries_inline_tables_and_generators(spark, shop):
    statement = """
        WITH wanted AS (SELECT * FROM VALUES ('Negative') AS labels (label))
        SELECT word, count(*) FROM review_predictions LATERAL VIEW explode(split(review_text, ' ')) AS word
        WHERE sentiment IN (SELECT label FROM wanted) AND EXISTS (SELECT * FROM range(1))
        GROUP BY word HAVING count(*) < :min_reviews ORDER BY word"""
    assert analytics.store_query(spark, shop, statement).collect() == [
        ("It", 28),
        ("leaks", 28),
    ]


def test_live_product_page_matches_batch_output(spark, shop):
    live_rows = sorted(
        reports.live_product_page(spark, shop, SPECIAL_CHARS_NAME).collect()
    )
    batch_row = next(
        row
        for row in reports.product_pages(spark, shop).collect()
        if row.product == SPECIAL_CHARS_NAME
    )

    def get_section_values(section_prefix: str, column: str = "caption") -> list:
        return [
            row[column] for row in live_rows if row.section.startswith(section_prefix)
        ]

    assert get_section_values("insight") == [
        "This product has 40 reviews. 50.00% of its reviews are negative."
    ]
    assert get_section_values("brands") + get_section_values("categories") == [
        batch_row.brands,
        batch_row.categories,
    ]
    assert get_section_values("sentiment", "item_count") == [
        batch_row.negative_count,
        batch_row.neutral_count,
        batch_row.positive_count,
    ]
    assert ", ".join(get_section_values("term")) == batch_row.top_terms
    assert (
        ",".join(get_section_values("recent_", "review_id"))
        == batch_row.recent_review_ids
    )
    assert reports.live_product_page(spark, shop, "Lamp%").isEmpty()


def test_format_two_decimals_rounds_exact_value_half_to_even(spark):
    percentages_df = spark.range(4_001).selectExpr("id / 4000 * 100 AS share")
    assert all(
        text == f"{percentage:.2f}"
        for percentage, text in percentages_df.select(
            "share", format_two_decimals("share")
        ).collect()
    )


def test_brand_comparison_has_readable_headers(spark, shop, tmp_path):
    captions = dict(reports.dashboard_captions(spark, shop, tmp_path).collect())
    assert captions["category"] == "Light has the largest negative share: 50.00%."
    assert read_csv(tmp_path / "brand_comparison")[1] == {
        "Brand": "Acme",
        "Negative %": "20.0",
        "Positive %": "80.0",
    }


def test_export_summaries_are_sorted_by_negative_share_then_size_then_name(
    spark, tmp_path
):
    brand_counts = {"Small": 2, "Large": 4, "Also small": 2, "Tiny": 1}
    rows = [
        make_raw_row(brand=brand, id=str(i), reviews_rating="15"[i % 2])
        for brand, count in brand_counts.items()
        for i in range(count)
    ]
    rows += [
        make_raw_row(brand="Worst", id=str(i), reviews_rating="1") for i in range(2)
    ]
    exports.export_summary_reports(
        spark,
        write_tables(tmp_path / "data", review_export=rows),
        tmp_path,
        min_reviews=2,
    )

    assert [row["brand"] for row in read_csv(tmp_path / "brand_summary")] == [
        "Worst",
        "Large",
        "Also small",
        "Small",
    ]
    assert [list(row.values()) for row in read_csv(tmp_path / "monthly_sentiment")] == [
        ["2024-03", "7", "0", "4"]
    ]
    assert json.loads((tmp_path / "sentiment_distribution.json").read_text()) == {
        "Negative": 7,
        "Positive": 4,
    }


def test_profile_report_lists_missing_columns(spark, awkward_dir, tmp_path):
    profiles.export_profile_report(spark, awkward_dir, tmp_path)
    report = json.loads((tmp_path / "export_profile.json").read_text())
    missing_columns = {
        name: profile["lacking_columns"] for name, profile in report.items()
    }
    assert missing_columns == {
        "review_export": [],
        "legacy_export": ["primary_categories"],
    }


def test_prediction_metrics_are_written_to_single_json_file(spark, shop, tmp_path):
    predictions.prediction_metrics(spark, shop, tmp_path)
    metrics_json = json.loads((tmp_path / "metrics.json").read_text())
    assert metrics_json["confusion_matrix"] == [[0, 0, 28], [0, 0, 0], [0, 0, 52]]
    assert (metrics_json["accuracy"], metrics_json["recall_macro"]) == pytest.approx(
        (0.65, 1 / 3)
    )


def test_csv_export_round_trips_text_with_spark_and_external_readers(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        *'a ,"\\\r\n\t\x00#é😀\x85\N{BYTE ORDER MARK}',
        "\r\n",
        '""',
        "null",
        "\\N",
    ]
    texts = {
        f"{i}": "".join(rng.choices(fragments, k=rng.randrange(1, 6)))
        for i in range(3_000)
    }
    rows = [
        make_stored_row(review_id, review_text=text)
        for review_id, text in texts.items()
    ]
    reloaded_df = predictions.predictions_csv_export(
        spark, write_tables(tmp_path / "data", review_predictions=rows), tmp_path
    )

    assert {
        row["review_id"]: row["review_text"]
        for row in read_csv(tmp_path / "predictions")
    } == texts
    assert dict(reloaded_df.select("review_id", "review_text").collect()) == texts
