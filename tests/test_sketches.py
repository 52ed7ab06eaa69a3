"""Tests that approximate jobs stay within their error bounds, even when sketch capacity is exceeded."""

import bisect
import random
from collections import Counter

import pytest

from starsift.operators import sketches
from starsift.plans import profiles, profiles_sql, text_sql
from tests import plain
from tests.compare import collect_rows, run_sql

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir", "empty_dir"], indirect=True
)


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_top_terms(rows, exact_counts: dict[str, int], error: float) -> None:
    assert len({row.term for row in rows}) == len(rows) == min(25, len(exact_counts))
    ranked = sorted(rows, key=lambda row: (-row.estimated_occurrences, row.term))
    assert [row.term_rank for row in ranked] == list(range(1, len(rows) + 1))
    max_omitted_count = max(
        (
            exact_counts[term]
            for term in exact_counts.keys() - {row.term for row in rows}
        ),
        default=0,
    )
    for row in rows:
        assert row.total_occurrences == sum(exact_counts.values())
        assert abs(row.estimated_occurrences - exact_counts[row.term]) <= error
        assert max_omitted_count - exact_counts[row.term] <= 2 * error


@parametrize_data_dirs
def test_approx_distinct_profile_is_within_five_percent(spark, data_dir):
    (row_count,) = collect_rows(
        run_sql("SELECT count(*) FROM review_export", data_dir)
    )[0]
    expected = [
        (
            row["column_name"],
            row_count - row["missing_count"],
            pytest.approx(row["distinct_count"], rel=0.05),
        )
        for row in run_sql(profiles_sql.PROFILE_COLUMNS, data_dir)
        .sort_by("column_name")
        .to_pylist()
    ]
    assert (
        sorted(profiles.approx_distinct_profile(spark, data_dir).collect()) == expected
    )


def test_high_cardinality_estimate_ignores_row_order_and_duplicates(spark):
    export_df = spark.range(200_000, numPartitions=1).selectExpr(
        "'text ' || id AS `reviews.text`"
    )
    estimate = sketches.estimate_column_cardinality(export_df).first().distinct_estimate
    assert estimate == pytest.approx(200_000, rel=0.03)
    assert (
        sketches.estimate_column_cardinality(export_df.union(export_df).repartition(5))
        .first()
        .distinct_estimate
        == estimate
    )


@parametrize_data_dirs
def test_approx_product_distincts_are_within_ten_percent(spark, data_dir):
    exact_sql = """
        SELECT trim(name, ' ') AS product, count(*),
               count(DISTINCT nullif(reviews_username, '')), count(DISTINCT nullif(reviews_text, ''))
        FROM (FROM review_export UNION ALL BY NAME FROM legacy_export) WHERE product <> '' GROUP BY 1 ORDER BY 1"""
    expected = [
        (
            product,
            row_count,
            *[
                pytest.approx(count, rel=0.1, abs=min(count, 1))
                for count in distinct_counts
            ],
        )
        for product, row_count, *distinct_counts in collect_rows(
            run_sql(exact_sql, data_dir)
        )
    ]
    assert (
        sorted(profiles.approx_product_distincts(spark, data_dir).collect()) == expected
    )


@parametrize_data_dirs
def test_approx_length_quantiles_are_within_rank_error(spark, data_dir):
    exact_sql = "SELECT sentiment, list_sort(list(length(review_text))) FROM review_predictions GROUP BY 1"
    lengths_by_sentiment = dict(collect_rows(run_sql(exact_sql, data_dir)))
    rows = profiles.approx_text_length_quantiles(spark, data_dir).collect()
    assert sorted(row.sentiment for row in rows) == sorted(lengths_by_sentiment)
    for row in rows:
        lengths = lengths_by_sentiment[row.sentiment]
        assert (row.review_count, row.min_length, row.max_length) == (
            len(lengths),
            lengths[0],
            lengths[-1],
        )
        for quantile, estimate in (
            (0.5, row.p50_length),
            (0.9, row.p90_length),
            (0.99, row.p99_length),
        ):
            ranks = range(
                bisect.bisect_left(lengths, estimate) + 1,
                bisect.bisect_right(lengths, estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * len(lengths)) for rank in ranks)
                <= 0.005 * len(lengths) + 1
            )


@parametrize_data_dirs
def test_approx_negative_terms_returns_most_frequent_terms(spark, data_dir):
    totals_sql = f"SELECT term, sum(occurrences)::BIGINT FROM ({text_sql.COMPLAINT_TERMS}) GROUP BY 1"
    exact_counts = dict(collect_rows(run_sql(totals_sql, data_dir)))
    rows = profiles.approx_negative_terms(spark, data_dir).collect()
    assert_top_terms(
        rows,
        exact_counts,
        error=max(1, sum(exact_counts.values()) / sketches.TERM_COUNTERS),
    )


@pytest.mark.parametrize(
    "evenness", [0.7, 0.02], ids=["a few terms lead", "no term stands out"]
)
def test_frequent_terms_stay_within_error_bound_above_sketch_capacity(
    spark, set_conf, evenness
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rng = random.Random(2)
    texts = [
        " ".join(f"w{int(rng.paretovariate(evenness))}" for _ in range(6))
        for _ in range(2_000)
    ]
    exact_counts = Counter(
        term for text in texts for term in plain.terms(text, []).elements()
    )
    documents_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).coalesce(3)
    rows = sketches.frequent_terms(documents_df, "text", [], counters=200).collect()
    assert len(exact_counts) > 1_000
    assert_top_terms(rows, exact_counts, error=exact_counts.total() / 200)
