"""Tests that jobs avoid redundant scans and shuffles without changing results for edge-case rows."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from starsift.operators import (
    insights,
    joins,
    profiling,
    rollups,
    splitting,
    training,
    upserts,
)
from starsift.plans import export_runs, profiles, profiles_sql
from starsift.sources import store as store_module
from starsift.sources import tables
from starsift.sources.store import ReviewStore
from starsift.workspace import materialize, write_with_metrics
from tests.builders import (
    STOP_WORDS,
    to_export_rows,
    make_batch_row,
    make_dataframe,
    generate_labelled_reviews,
    make_raw_row,
    make_stored_row,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql


def with_read_counter(df: DataFrame, rows_read) -> DataFrame:
    """Wrap ``df`` so that every row read increments the ``rows_read`` accumulator."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_insights_run_scans_committed_store_twice(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = ReviewStore.read
    monkeypatch.setattr(
        ReviewStore,
        "read",
        lambda *args: with_read_counter(original_read(*args), rows_read),
    )
    export_df = make_dataframe(
        spark, "review_export", to_export_rows(generate_labelled_reviews(60))
    )
    findings_df = export_runs.run_to_insights(
        export_df, ReviewStore(spark, tmp_path / "store"), STOP_WORDS
    )
    counts = dict(findings_df.select("finding", "item_count").collect())
    assert counts["total"] == counts["inserted"] == counts["processed"] > 50
    assert rows_read.value == 2 * counts["total"]


def test_overview_matches_individual_rollups_with_null_grouping_keys(spark):
    null_keys = {"product": None, "brand": None, "category": None}
    rows = [
        make_stored_row("a"),
        make_stored_row("a"),
        make_stored_row("b", review_date=None, sentiment="Negative", review_text=None),
    ]
    rows += [
        make_stored_row("c", **null_keys, review_date=None),
        make_stored_row("d", **null_keys, review_date=date(2023, 1, 31)),
    ]
    reviews_df = make_dataframe(
        spark,
        "review_predictions",
        [*rows, make_stored_row("e", brand="", sentiment=None)],
    )
    overview = insights.build_overview(reviews_df, STOP_WORDS, min_reviews=1)
    assert_same_rows(overview.totals, rollups.aggregate_measures(reviews_df))
    assert_same_rows(
        overview.months, rollups.monthly_rollup(reviews_df, 1), in_order=True
    )
    for name, keys in insights.ROLLUP_KEYS.items():
        assert_same_rows(
            overview.groups[name], rollups.rollup(reviews_df, keys, 1), in_order=True
        )


def test_upsert_metrics_match_store_scan(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        review_predictions=[make_stored_row(key) for key in ("a", "a", "b", None)],
    )
    store = ReviewStore(
        spark,
        tmp_path / "store",
        origin=tables.table_path(data_dir, tables.STORE_TABLE),
    )
    for keys, expected in [("acc", (1, 2)), ("bc", (0, 2)), ("", (0, 0))]:
        action = upserts.load_action(since=store.version.number)
        source_df = make_dataframe(
            spark,
            "review_predictions",
            [make_stored_row(key, brand="Zeta") for key in keys],
        )
        counts = upserts.upsert_reviews(
            store, source_df, inserted=action == "inserted", updated=action == "updated"
        )
        assert tuple(counts.values()) == expected
        assert counts == {
            name: store.read().filter(action == name).count() for name in counts
        }


def test_class_weights_use_split_sizes_without_scanning_reviews(spark):
    rows_read = spark.sparkContext.accumulator(0)
    labels = ["Negative", "Negative", "Neutral", "Positive"]
    reviews_df = make_dataframe(
        spark,
        "review_predictions",
        [make_stored_row(str(i), sentiment=label) for i, label in enumerate(labels)],
    )
    for df in (reviews_df, reviews_df.filter("review_id > '0'")):
        split = splitting.stratified_split(df)
        train_df = df.filter(split.is_training)
        weights_df = training.class_weights(
            with_read_counter(train_df, rows_read), split.train_sizes
        )
        assert_same_rows(weights_df, training.class_weights(train_df))
    assert rows_read.value == 0


def test_write_with_metrics_handles_empty_input(spark):
    empty_df = spark.range(9).filter("id > 9").distinct()
    _, metrics = write_with_metrics(
        materialize, empty_df, count=count("*"), last=F.max("id")
    )
    assert metrics == {"count": 0, "last": None}


@pytest.fixture
def pushed_filters(monkeypatch, capsys):
    """Spy on a named function in the store module and capture the pushed Parquet filters of its input DataFrames."""

    def capture_filters(func_name: str) -> list[str]:
        filters = []
        original_func = getattr(store_module, func_name)

        def spy(df: DataFrame, *args):
            df.explain("formatted")
            filters.extend(re.findall("PushedFilters: .*", capsys.readouterr().out))
            return original_func(df, *args)

        monkeypatch.setattr(store_module, func_name, spy)
        return filters

    return capture_filters


def make_numbered_predictions(spark, review_ids, **overrides) -> DataFrame:
    return make_dataframe(
        spark,
        "review_predictions",
        [make_stored_row(f"{review_id:05d}", **overrides) for review_id in review_ids],
    )


def test_upsert_with_many_updates_probes_only_lowest_stored_ids(
    spark, tmp_path, pushed_filters
):
    store = ReviewStore(spark, tmp_path)
    store.start_with(make_numbered_predictions(spark, range(0, 4_000, 2)))
    filters = pushed_filters("parts_of")
    upserts.upsert_reviews(
        store, make_numbered_predictions(spark, range(4_000), brand="Zeta")
    )
    assert len(filters) == 1 and "LessThanOrEqual(review_id," in filters[0]
    assert store.reviews().groupBy("brand").count().collect() == [("Zeta", 4_000)]


def test_large_upsert_updates_min_and_max_ids_and_rewrites_only_their_buckets(
    spark, tmp_path
):
    store = ReviewStore(spark, tmp_path)
    updates_df = make_numbered_predictions(spark, [0, 3_998], brand="Zeta")
    store.start_with(
        make_numbered_predictions(spark, range(0, 4_000, 2)).union(
            make_dataframe(spark, "review_predictions", [make_stored_row(None)])
        )
    )
    initial_parts = store.version.parts
    upserts.upsert_reviews(
        store,
        updates_df.union(
            make_numbered_predictions(spark, range(1, 4_000, 2), brand="Zeta")
        ),
    )
    assert sorted(store.reviews().groupBy("brand").count().collect()) == [
        ("Acme", 1_999),
        ("Zeta", 2_002),
    ]
    updated_buckets = updates_df.selectExpr(
        f"pmod(hash(review_id), {len(initial_parts)})"
    ).collect()
    assert initial_parts.keys() - store.version.parts.keys() == {
        f"{bucket}-1" for (bucket,) in updated_buckets
    }


def test_resumed_load_pushes_down_pending_batch_range(spark, tmp_path, pushed_filters):
    rows = [
        make_batch_row(batch_id, batch_id, "a", brand=str(batch_id))
        for batch_id in range(1, 7)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        prediction_batches=2 * rows + [make_batch_row(0, 9, "b") | {"batch_id": None}],
    )
    store = ReviewStore(spark, tmp_path / "store")
    batches_df = tables.read_table(spark, data_dir, "prediction_batches")
    upserts.load_batches(store, batches_df.filter("batch_id IS NULL"))
    upserts.load_batches(store, batches_df.filter("batch_id IN (1, 2, 4, 6)"))
    filters = pushed_filters("materialize")
    upserts.load_batches(store, batches_df)
    assert filters and all(
        "GreaterThanOrEqual(batch_id,3), LessThanOrEqual(batch_id,5)" in scan
        for scan in filters
    )
    assert store.read().select("review_id", "brand", "times_written").collect() == [
        ("a", "6", 6)
    ]


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_find_duplicate_texts_shuffles_unique_texts_once(spark, monkeypatch):
    intermediate_dfs = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        intermediate_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(profiling, "materialize", materialize_spy)
    rows = [
        make_raw_row(reviews_text=f"text {i}", reviews_username="ann")
        for i in [0, *range(500)]
    ]
    duplicates_df = profiling.find_duplicate_texts(
        make_dataframe(spark, "review_export", rows)
    )
    assert duplicates_df.collect() == [("text 0", 2, 1, 1, 1)]
    assert (
        500
        <= sum(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
            for df in [*intermediate_dfs, duplicates_df]
        )
        <= 505
    )


@pytest.fixture
def odd_texts_dir(tmp_path) -> str:
    texts = [None, "", " ", "Good", "good", "Good ", "Good"]
    rows = [
        make_raw_row(
            reviews_text=texts[i % 7],
            name=[None, "", "Good"][i % 3],
            reviews_rating=[None, "", "5", "5.0"][i % 4],
            reviews_username=f"user{i % 40}" if i % 5 else None,
        )
        for i in range(200)
    ]
    incomplete_row = make_raw_row(reviews_text="Bare", name=None, reviews_rating="")
    return write_tables(
        tmp_path,
        review_export=[
            *rows,
            *rows[:50],
            incomplete_row,
            incomplete_row,
            make_raw_row(reviews_text="Once"),
        ],
    )


@pytest.mark.parametrize(
    ("rows_per_share", "broadcast_bytes"), [(1_000, 10**6), (3, 10**6), (3, 0)]
)
def test_duplicate_text_counts_are_exact_across_skew_and_broadcast_settings(
    spark, odd_texts_dir, monkeypatch, rows_per_share, broadcast_bytes
):
    monkeypatch.setattr(profiling, "ROWS_PER_SHARE", rows_per_share)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    assert_same_rows(
        profiles.repeated_texts(spark, odd_texts_dir),
        run_sql(profiles_sql.REPEATED_TEXTS, odd_texts_dir),
    )


def test_duplicate_text_counts_are_exact_with_hash_collisions(
    spark, odd_texts_dir, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", length)
    assert_same_rows(
        profiles.repeated_texts(spark, odd_texts_dir),
        run_sql(profiles_sql.REPEATED_TEXTS, odd_texts_dir),
    )
