"""Tests that review store loads are idempotent, resumable and order-independent."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starsift.errors import InputError
from starsift.operators import joins, rollups, upserts
from starsift.operators.maintenance import product_summary
from starsift.plans import analytics, loads, loads_sql
from starsift.sources import store as store_module
from starsift.sources import tables
from starsift.sources.database import key_range_predicates
from starsift.sources.models import load_model
from starsift.sources.store import ReviewStore, read_store
from tests.builders import (
    make_arrow_table,
    make_batch_row,
    make_dataframe,
    make_raw_row,
    read_csv,
    make_stored_row,
    write_model,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql


def copy_store(spark, data_dir, store_dir) -> ReviewStore:
    return ReviewStore(
        spark, store_dir, origin=tables.table_path(data_dir, tables.STORE_TABLE)
    ).ensure_written()


def test_upsert_is_idempotent_reports_rejected_batches_and_preserves_input(
    spark, tmp_path
):
    batches = [
        make_batch_row(1, 1, "a", brand=None),
        make_batch_row(1, 2, "b"),
        make_batch_row(1, 3, "b", rating=4.25),
    ]
    batches += [make_batch_row(2, 4, "c"), make_batch_row(2, 5, "a", sentiment="Great")]
    data_dir = write_tables(
        tmp_path / "data",
        review_predictions=[make_stored_row("a")],
        prediction_batches=batches,
    )
    input_snapshot = {file: file.read_bytes() for file in Path(data_dir).glob("*/*")}

    for _ in range(2):
        store_df = loads.upsert_predictions(spark, data_dir, tmp_path / "out")
        actual_df = store_df.selectExpr("review_id", "brand", "string(rating)")
        assert sorted(actual_df.collect()) == [("a", None, "5.0"), ("b", "Acme", "4.3")]
        assert ReviewStore(spark, tmp_path / "out/store").version.number == 1
        report = json.loads((tmp_path / "out/store_load.json").read_text())
        assert report == {
            "committed_batches": 1,
            "refused_batches": 1,
            "processed_rows": 3,
        }
        assert [
            row["batch_id"] for row in read_csv(tmp_path / "out/refused_batches")
        ] == ["2"]
    assert {
        file: file.read_bytes() for file in Path(data_dir).glob("*/*")
    } == input_snapshot


def test_store_and_summary_are_independent_of_batch_order(spark, awkward_dir, tmp_path):
    store = copy_store(spark, awkward_dir, tmp_path / "store")
    summary = product_summary(spark, tmp_path / "summary")
    batches_df = tables.read_table(spark, awkward_dir, "prediction_batches")
    summary.refresh(store)
    upserts.load_batches(store, batches_df.filter("batch_id BETWEEN 10 AND 19"))
    summary.refresh(store)
    upserts.load_batches(store, batches_df.filter("batch_id >= 15"))
    upserts.load_batches(store, batches_df)
    summary.refresh(store)

    assert_same_rows(
        store.reviews(), run_sql(loads_sql.UPSERT_PREDICTIONS, awkward_dir)
    )
    expected = run_sql(loads_sql.ROLLUP_MAINTENANCE, awkward_dir)
    assert_same_rows(
        rollups.with_ratios(summary.read(), round_rating=False).select(
            expected.schema.names
        ),
        expected,
    )
    expected_writes = run_sql(
        f"SELECT review_id, times_written FROM ({loads_sql.UPSERT_RESUME})", awkward_dir
    )
    assert_same_rows(
        store.read().select("review_id", "times_written").fillna(0), expected_writes
    )


def test_upsert_result_is_unchanged_without_broadcast_join(
    spark, awkward_dir, monkeypatch, set_conf
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(
        loads.upsert_predictions(spark, awkward_dir),
        run_sql(loads_sql.UPSERT_PREDICTIONS, awkward_dir),
    )


def test_interrupted_load_commits_batches_atomically_and_resume_is_idempotent(
    spark, tmp_path
):
    batches = [
        make_batch_row(batch_id, 2 * batch_id + offset, f"id{batch_id + offset}")
        for batch_id in range(5)
        for offset in range(2)
    ]
    data_dir = write_tables(
        tmp_path / "data", review_predictions=[], prediction_batches=batches
    )
    resumed_df = loads.upsert_resume(spark, data_dir, tmp_path / "out")

    path = tmp_path / "out/store"
    interrupted_store = ReviewStore(spark, path, 1)
    final_store = ReviewStore(spark, path)
    assert sorted(row.review_id for row in interrupted_store.reviews().collect()) == [
        "id0",
        "id1",
        "id2",
    ]
    assert sorted(
        row.batch_id for row in upserts.settled_batches(interrupted_store).collect()
    ) == [0, 1]
    assert [row.times_written for row in sorted(resumed_df.collect())] == [
        1,
        2,
        2,
        2,
        2,
        1,
    ]
    assert_same_rows(loads.upsert_resume(spark, data_dir, tmp_path / "out"), resumed_df)
    assert ReviewStore(spark, path).version == final_store.version


def test_incremental_load_quarantines_invalid_rows_and_is_idempotent(spark, tmp_path):
    export_rows = [
        make_raw_row(),
        make_raw_row(brand="Zeta"),
        make_raw_row(brand="z" * 101),
    ]
    data_dir = write_tables(
        write_model(tmp_path / "data"),
        review_export=export_rows,
        review_predictions=[make_stored_row("old")],
    )

    assert [
        row.brand
        for row in loads.incremental_store_load(
            spark, data_dir, tmp_path / "out"
        ).collect()
    ] == ["Zeta"]
    assert pq.read_table(tmp_path / "out/quarantine/refused_rows")[
        "broken_rules"
    ].to_pylist() == [["brand_length"]]
    assert loads.incremental_store_load(spark, data_dir, tmp_path / "out").isEmpty()
    assert (
        read_store(spark, tmp_path / "out/store")
        .filter("created_at IS NOT NULL")
        .count()
        == 2
    )


def test_partitioned_table_supports_appends_upserts_and_summary_refresh(
    spark, tmp_path
):
    source_df = make_dataframe(
        spark,
        "review_predictions",
        [make_stored_row("old"), make_stored_row("kept", sentiment="Neutral")],
    )
    source_df.write.partitionBy("sentiment").parquet(str(tmp_path / "source"))
    store = ReviewStore(
        spark, tmp_path / "it's a store", origin=tmp_path / "source"
    ).ensure_written()
    summary = product_summary(spark, tmp_path / "summary")
    summary.refresh(store)

    upserts.upsert_reviews(
        store,
        make_dataframe(
            spark,
            "review_predictions",
            [make_stored_row("new"), make_stored_row("newer")],
        ),
    )
    summary.refresh(store)
    batch_rows = [
        make_batch_row(1, seq, review_id, product="Lamp")
        for seq, review_id in enumerate(["old", "new", "newest"])
    ]
    upserts.load_batches(store, make_dataframe(spark, "prediction_batches", batch_rows))
    summary.refresh(store)

    counts_df = summary.read().select("product", "review_count", "neutral_count")
    assert sorted(counts_df.collect()) == [("Kettle", 2, 1), ("Lamp", 3, 0)]
    candidates_df = make_dataframe(
        spark,
        "review_predictions",
        [make_stored_row(key) for key in ("kept", "newer", "newest", "other")],
    )
    with store.buckets_of(candidates_df) as stored_df:
        assert [
            row.review_id
            for row in candidates_df.join(stored_df, "review_id", "left_anti").collect()
        ] == ["other"]


@pytest.mark.parametrize(
    "job", [loads.upsert_predictions, loads.incremental_store_load]
)
@pytest.mark.parametrize("writes", [0, 1])
def test_committed_store_is_isolated_from_source_table_changes(
    spark, tmp_path, job, writes
):
    inputs = {
        "prediction_batches": [make_batch_row(1, 1, "k")] * writes,
        "review_export": [make_raw_row()] * writes,
    }
    data_dir = write_tables(
        write_model(tmp_path / "data"),
        review_predictions=[make_stored_row("a"), make_stored_row("b")],
        **inputs,
    )
    job(spark, data_dir, tmp_path / "out")
    committed = read_store(spark, tmp_path / "out/store").toArrow()

    rewritten = make_arrow_table("review_predictions", [make_stored_row("z")])
    pq.write_table(
        rewritten, Path(data_dir, "review_predictions.parquet/part-0.parquet")
    )
    write_tables(
        data_dir,
        review_predictions=[
            make_stored_row(key) for key in committed["review_id"].to_pylist()
        ],
    )
    assert len(committed) == 2 + writes
    assert_same_rows(read_store(spark, tmp_path / "out/store"), committed)


def test_change_log_records_net_changes_and_is_empty_on_rerun(spark, tmp_path):
    stored_rows = [
        make_stored_row(key, created_at=None)
        for key in ("emptied", "restored", "rounded", "refused", "untouched")
    ]
    batches = [
        make_batch_row(1, 1, "emptied", brand=""),
        make_batch_row(1, 2, "restored", brand="X"),
        make_batch_row(1, 3, "new"),
    ]
    batches += [
        make_batch_row(2, 4, "restored"),
        make_batch_row(2, 5, "rounded", rating=4.96),
        make_batch_row(2, 6, "new", brand="Y"),
    ]
    batches += [make_batch_row(3, 7, "refused", product=None)]
    data_dir = write_tables(
        tmp_path / "data", review_predictions=stored_rows, prediction_batches=batches
    )

    change_log_df = loads.store_change_log(spark, data_dir, tmp_path / "out")
    assert sorted(
        change_log_df.selectExpr(
            "review_id", "change_type", "brand", "created_at IS NULL"
        ).collect()
    ) == [
        ("emptied", "after", "", True),
        ("emptied", "before", "Acme", True),
        ("new", "inserted", "Y", False),
    ]
    assert all("part=changes" in file for file in change_log_df.inputFiles())
    assert loads.store_change_log(spark, data_dir, tmp_path / "out").isEmpty()


def test_growing_store_doubles_bucket_count_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    store = ReviewStore(spark, tmp_path)
    upserts.upsert_reviews(
        store,
        make_dataframe(
            spark,
            "review_predictions",
            [make_stored_row(str(key)) for key in range(60)],
        ),
    )
    with monkeypatch.context() as patch:
        patch.setattr(store_module, "BUCKET_BYTES", 4_000)
        upserts.upsert_reviews(
            store, make_dataframe(spark, "review_predictions", [make_stored_row("60")])
        )
    upserts.upsert_reviews(
        store,
        make_dataframe(
            spark,
            "review_predictions",
            [make_stored_row(str(key)) for key in range(50, 70)],
        ),
    )
    assert store.version.notes["buckets"] == 16
    assert sorted(int(row.review_id) for row in store.reviews().collect()) == list(
        range(70)
    )


def test_rescore_updates_only_predictions(spark, awkward_dir, tmp_path):
    changes_df = loads.rescore(
        copy_store(spark, awkward_dir, tmp_path), load_model(spark, awkward_dir)
    )
    before_df = tables.read_stored_reviews(spark, awkward_dir)
    after_df = read_store(spark, tmp_path)
    assert_same_rows(
        after_df.drop("predicted_sentiment"), before_df.drop("predicted_sentiment")
    )
    assert_same_rows(
        *[
            df.select("review_id", "predicted_sentiment")
            for df in (after_df, changes_df)
        ]
    )


def test_imported_store_supports_analytics_and_rejects_reimport(spark, tmp_path):
    reviews_df = make_dataframe(
        spark, "review_predictions", [make_stored_row("a"), make_stored_row("b")]
    )
    store = ReviewStore(spark, tables.table_path(tmp_path, tables.STORE_TABLE))
    loads.import_reviews(reviews_df, store)
    upserts.load_batches(
        store,
        make_dataframe(
            spark,
            "prediction_batches",
            [make_batch_row(1, 1, "a", sentiment="Negative")],
        ),
    )

    assert analytics.sentiment_share(spark, tmp_path).collect() == [
        ("Negative", 1, 50),
        ("Positive", 1, 50),
    ]
    with pytest.raises(InputError, match="already"):
        loads.import_reviews(reviews_df, store)


def test_import_rejects_table_with_constraint_violations(spark, tmp_path):
    reviews_df = make_dataframe(
        spark,
        "review_predictions",
        [
            make_stored_row("a"),
            make_stored_row("a"),
            make_stored_row("b", product=None),
        ],
    )
    with pytest.raises(InputError, match="'product_null': 1, 'duplicate_key': 1"):
        loads.import_reviews(reviews_df, ReviewStore(spark, tmp_path))
    assert ReviewStore(spark, tmp_path).version.number == 0


@pytest.mark.parametrize("parts", [1, 2, 7])
def test_key_range_predicates_cover_each_row_once_and_are_balanced(spark, parts):
    ids_df = spark.range(7_000).selectExpr("sha2(string(id), 256) AS review_id")
    ids_df = ids_df.union(
        spark.createDataFrame(
            [("",), ("80000000",), ("zebra",), (None,)], "review_id string"
        )
    )
    partition_sizes = ids_df.selectExpr(
        *[f"count_if({predicate})" for predicate in key_range_predicates(parts)]
    ).first()
    assert sum(partition_sizes) == 7_004
    assert list(partition_sizes) == pytest.approx([7_000 / parts] * parts, rel=0.15)
