"""Tests for optimisations on large and skewed tables: scan pruning, limit pushdown, and skew join handling."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from starsift.operators import joins, ranking, scoring, tfidf, upserts
from starsift.plans import (
    analytics,
    exports,
    modelling,
    predictions,
    profiles,
    reports,
    text,
)
from starsift.sources import store as store_module
from starsift.sources import tables
from starsift.sources.bucketed import write_bucketed
from starsift.sources.models import load_model
from starsift.sources.store import ReviewStore
from tests.builders import make_dataframe, make_stored_row


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def make_skewed_df(spark, num_rows: int = 30_000):
    """Build a skewed DataFrame in which about a third of the rows have key 0."""
    return spark.range(num_rows).selectExpr("id", "if(id % 3 = 0, 0, id % 1000) AS key")


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (analytics.sentiment_share, {"sentiment"}),
        (analytics.category_rollup, {"category", "rating", "sentiment"}),
        (analytics.monthly_rollup, {"review_date", "sentiment"}),
        (analytics.product_category_counts, {"product", "category"}),
        (analytics.store_query, {"product", "sentiment"}),
        (predictions.class_report, {"sentiment", "predicted_sentiment"}),
        (text.negative_terms, {"review_text", "sentiment"}),
    ],
)
def test_store_is_scanned_once_with_column_pruning(
    spark, sample_dir, plan_of, job, columns
):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(job(spark, sample_dir))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_product_and_label_filters_are_pushed_down(spark, sample_dir, plan_of):
    (filters,) = re.findall(
        "PushedFilters: .*",
        plan_of(reports.product_negative_reviews(spark, sample_dir, "Kettle")),
    )
    assert (
        "EqualTo(product,Kettle)" in filters
        and "EqualTo(sentiment,Negative)" in filters
    )
    scans = re.findall(
        "PushedFilters: .*",
        plan_of(reports.live_product_page(spark, sample_dir, "Kettle")),
    )
    assert scans and all("EqualTo(product,Kettle)" in filters for filters in scans)


@pytest.mark.parametrize(
    "job",
    [
        text.model_text,
        text.review_terms,
        text.tfidf_weights,
        modelling.stratified_split,
        predictions.rating_text_conflicts,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, sample_dir, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job",
    [
        exports.monthly_sentiment_pivot,
        exports.export_overlap,
        predictions.vocabulary_coverage,
    ],
)
def test_text_columns_are_pruned_before_shuffle_when_not_in_output(
    spark, sample_dir, plan_of, job
):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", plan_of(job(spark, sample_dir))
    )
    assert shuffle_inputs and not any("_text#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    "job",
    [reports.recent_reviews, text.product_negative_terms, text.segment_negative_terms],
)
def test_window_group_limit_applies_before_shuffle(spark, sample_dir, plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, sample_dir)))


def test_filter_on_predictions_evaluates_scoring_udf_once(spark, sample_dir, plan_of):
    assert (
        plan_of(predictions.rating_text_conflicts(spark, sample_dir)).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_export_file_audit_scans_input_once(spark, sample_dir, plan_of):
    assert (
        plan_of(exports.export_file_audit(spark, sample_dir)).count("ReadSchema") == 1
    )


def test_profile_columns_does_not_shuffle_raw_values(spark, sample_dir, plan_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", plan_of(profiles.profile_columns(spark, sample_dir))
    )
    assert shuffle_inputs and not any(
        "value#" in columns or "_text#" in columns for columns in shuffle_inputs
    )


def test_negative_reviews_are_tokenised_before_exploding_segments(
    spark, sample_dir, plan_of
):
    plan_nodes = re.findall(
        r"^\(\d+\) (MapInArrow|Generate)",
        plan_of(text.segment_negative_terms(spark, sample_dir)),
        re.M,
    )
    assert (
        plan_nodes[:2] == ["MapInArrow", "Generate"]
        and plan_nodes.count("MapInArrow") == 1
    )


def test_multiple_models_are_scored_in_single_udf(spark, sample_dir, plan_of):
    model = load_model(spark, sample_dir)
    reviews_df = tables.read_stored_reviews(spark, sample_dir)
    negated_model = scoring.SentimentModel(
        model.vocabulary, model.labels, -model.parameters
    )
    scored_df = reviews_df.withColumn(
        "labels",
        scoring.predict_with_models([model, negated_model], spark, "review_text"),
    )
    assert plan_of(scored_df).count(") ArrowEvalPython") == 1
    for i, single_model in enumerate([model, negated_model]):
        assert (
            single_model.score(scored_df, "review_text")
            .filter(f"labels[{i}] != predicted_sentiment")
            .isEmpty()
        )


@pytest.fixture
def written_store(spark, sample_dir, tmp_path, monkeypatch, set_conf) -> ReviewStore:
    """Write a store using ``tmp_path`` as the data directory, with broadcast joins disabled."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    set_conf("spark.sql.shuffle.partitions", 11)
    source_path = tables.table_path(sample_dir, tables.STORE_TABLE)
    return ReviewStore(
        spark, tables.table_path(tmp_path, tables.STORE_TABLE), origin=source_path
    ).ensure_written()


def test_store_read_after_load_needs_no_join_or_shuffle(
    spark, sample_dir, tmp_path, written_store, plan_of
):
    upserts.load_batches(
        written_store, tables.read_table(spark, sample_dir, "prediction_batches")
    )
    plan = plan_of(analytics.category_rollup(spark, tmp_path))
    assert "Join" not in plan and plan.count("ReadSchema") == 1
    assert "Exchange" not in plan_of(written_store.reviews())


def test_small_upsert_rewrites_one_bucket_and_shuffles_only_source_rows(
    spark, written_store, plan_of, monkeypatch
):
    plans = []
    initial_parts = written_store.version.parts

    def write_spy(df, *args, **kwargs) -> None:
        plans.append(plan_of(df))
        write_bucketed(df, *args, **kwargs)

    monkeypatch.setattr(store_module, "write_bucketed", write_spy)
    source_df = make_dataframe(
        spark,
        "review_predictions",
        [make_stored_row(written_store.reviews().first().review_id)],
    )
    upserts.upsert_reviews(written_store, source_df)
    with written_store.buckets_of(source_df) as target_df:
        plans.append(
            plan_of(
                source_df.join(
                    joins.disable_broadcast(target_df), "review_id", "left_anti"
                )
            )
        )

    assert len(written_store.version.parts.items() ^ initial_parts.items()) == 2
    for plan in plans:
        assert (
            plan.count(") Exchange") == 1
            and "Bucketed: true" in plan
            and "Broadcast" not in plan
        )


def test_inserts_append_until_bucket_file_limit_triggers_compaction(
    spark, written_store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FILES_PER_BUCKET", 2)
    initial_parts = written_store.version.parts.items()
    initial_count = written_store.reviews().count()
    upserts.upsert_reviews(
        written_store,
        make_dataframe(
            spark, "review_predictions", [make_stored_row(f"a{i}") for i in range(99)]
        ),
    )
    assert initial_parts < written_store.version.parts.items()
    upserts.upsert_reviews(
        written_store,
        make_dataframe(
            spark, "review_predictions", [make_stored_row(f"b{i}") for i in range(99)]
        ),
    )
    assert (
        len(written_store.version.parts) == len(initial_parts)
        and written_store.reviews().count() == initial_count + 198
    )


def test_top_n_per_group_is_correct_above_limit_pushdown_threshold(spark):
    top_rows = (
        ranking.top_n_per_group(
            make_skewed_df(spark), ["key"], ["id DESC"], 2_000, "place"
        )
        .filter("key = 0")
        .collect()
    )
    hot_key_ids = [
        row_id
        for row_id in reversed(range(30_000))
        if row_id % 3 == 0 or row_id % 1000 == 0
    ]
    assert sorted((row.place, row.id) for row in top_rows) == list(
        enumerate(hot_key_ids[:2_000], start=1)
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_rows = ranking.with_global_row_number(
        make_skewed_df(spark, 3_000), ["key DESC", "id"], "place"
    ).collect()
    assert [
        row.place for row in sorted(numbered_rows, key=lambda row: (-row.key, row.id))
    ] == list(range(1, 3_001))


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    assert joins.fits_broadcast(spark.range(100_000))
    assert not joins.fits_broadcast(
        spark.range(100).selectExpr("repeat(string(id), 400000) AS text")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_matches_regular_join_and_spreads_hot_key_across_partitions(
    spark, monkeypatch, set_conf, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 5)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    fact_df = make_skewed_df(spark).repartition(8)
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS value")

    joined_df = joins.lookup_join(fact_df, lookup_df, "key", how)
    assert sorted(joined_df.collect()) == sorted(
        fact_df.join(lookup_df, "key", how).collect()
    )
    assert (
        joined_df.filter("key = 0").select(spark_partition_id()).distinct().count() == 8
    )


def test_hot_key_broadcast_respects_byte_limit(spark, set_conf, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_BYTES", 1_500)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    fact_df = make_skewed_df(spark, 9_000).repartition(8)
    lookup_df = spark.range(1_000).selectExpr("id AS key", "repeat('x', 1000) AS value")

    joined_rows = (
        joins.lookup_join(fact_df, lookup_df, "key")
        .select("key", spark_partition_id())
        .collect()
    )
    assert len(joined_rows) == 9_000
    assert sorted(key for key, _ in set(joined_rows)) == [0] * 8 + list(range(1, 1_000))


def test_histogram_based_vocabulary_pruning_scans_texts_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    texts_df = spark.range(80).selectExpr(
        "repeat(concat('w', id DIV 2, ' '), 100 + int(id DIV 2) * 9) AS text"
    )
    vocabulary_df = tfidf.vocabulary_table(
        texts_df.mapInArrow(count_rows, texts_df.schema), "text", [], max_terms=3
    )
    assert sorted(row.term for row in vocabulary_df.collect()) == [
        "w38",
        "w39",
        "w39 w39",
    ]
    assert rows_read.value == 80
