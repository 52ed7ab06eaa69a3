"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
import time
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.errors import InputError
from starsift.operators import upserts
from starsift.operators.maintenance import LatestReviewsTable
from starsift.sources.models import load_model
from starsift.sources.outputs import OutputFolder
from starsift.sources.store import ReviewStore, read_store
from starsift.streaming import (
    intake,
    intake_sql,
    live_reports,
    live_reports_sql,
    runtime,
    submissions,
    submissions_sql,
)
from starsift.workspace import run_in_parallel
from tests import awkward
from tests.builders import (
    NOON,
    make_arrow_table,
    to_csv_text,
    make_dataframe,
    make_raw_row,
    make_stored_row,
    make_submission,
    write_model,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql

STREAMS = [
    (intake.stream_clean_reviews, "review_export", intake_sql.STREAM_CLEAN_REVIEWS),
    (intake.stream_files_to_store, "export_files", intake_sql.STREAM_FILES_TO_STORE),
    (
        intake.stream_upsert_predictions,
        "prediction_batches",
        intake_sql.STREAM_UPSERT_PREDICTIONS,
    ),
    (
        submissions.stream_score_reviews,
        "incoming_reviews",
        submissions_sql.STREAM_SCORE_REVIEWS,
    ),
    (
        submissions.stream_daily_product_sentiment,
        "incoming_reviews",
        submissions_sql.STREAM_DAILY_PRODUCT_SENTIMENT,
    ),
    (
        live_reports.stream_monthly_rollup,
        "review_predictions",
        live_reports_sql.STREAM_MONTHLY_ROLLUP,
    ),
    (
        live_reports.stream_recent_reviews,
        "review_predictions",
        live_reports_sql.STREAM_RECENT_REVIEWS,
    ),
    (
        live_reports.stream_negative_terms,
        "review_predictions",
        live_reports_sql.STREAM_NEGATIVE_TERMS,
    ),
    (
        live_reports.stream_loads_to_dashboard,
        "prediction_batches",
        live_reports_sql.STREAM_LOADS_TO_DASHBOARD,
    ),
]


def remove_last_commit(output_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's writes and its commit."""
    last_commit = max(
        output_dir.glob("checkpoints/*/commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "source", "statement"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)
def test_stream_matches_batch_with_out_of_order_input_restarts_and_replay(
    spark, tmp_path, set_conf, job, source, statement
):
    set_conf("spark.sql.shuffle.partitions", 2)
    tables = awkward.tables()
    source_rows = tables.pop(source)
    random.Random(4).shuffle(source_rows)
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = tmp_path / "out"

    for chunk_index in range(3):
        write_tables(data_dir, **{source: source_rows[chunk_index::3]})
        result_df = job(spark, data_dir, output_dir)
        if chunk_index == 1:
            remove_last_commit(output_dir)
    assert_same_rows(result_df, run_sql(statement, data_dir))


def test_live_reports_reflect_store_upserts(spark, tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", 2)
    data_dir = write_model(tmp_path / "data")
    rows = awkward.tables()["review_predictions"]
    store = ReviewStore(spark, f"{data_dir}/review_predictions.parquet")
    reports = [
        (job, statement)
        for job, source, statement in STREAMS
        if source == "review_predictions"
    ]

    def run_reports() -> list:
        return run_in_parallel(
            spark,
            *[partial(job, spark, data_dir, tmp_path / "out") for job, _ in reports],
        )

    upserts.upsert_reviews(
        store, make_dataframe(spark, "review_predictions", rows[40:])
    )
    run_reports()
    for offset in (1, 2):
        rekeyed_rows = [
            row | {"review_id": other["review_id"]}
            for row, other in zip(rows[::3], rows[offset::2])
        ]
        upserts.upsert_reviews(
            store, make_dataframe(spark, "review_predictions", rekeyed_rows)
        )
    snapshot_dir = write_tables(
        write_model(tmp_path / "final"),
        review_predictions=store.reviews().toArrow().to_pylist(),
    )
    for result_df, (_, statement) in zip(run_reports(), reports):
        assert_same_rows(result_df, run_sql(statement, snapshot_dir))


def test_daily_counts_write_only_affected_partitions(spark, tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", 2)
    data_dir = write_model(tmp_path / "data")
    output = OutputFolder(spark, tmp_path / "out")
    partition_dirs = []
    for submission_id, submitted_at in enumerate([NOON, NOON.replace(day=16)]):
        write_tables(
            data_dir,
            incoming_reviews=[
                make_submission(submission_id, "great", submitted_at=submitted_at)
            ],
        )
        submissions.stream_daily_product_sentiment(spark, data_dir, output.root)
        partition_dirs.append(
            set(
                submissions.get_daily_counts_table(spark, output).version.parts.values()
            )
        )
    assert len(partition_dirs[1]) == 2 and partition_dirs[0] < partition_dirs[1]


def test_running_query_processes_new_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", review_predictions=[make_stored_row("b")]
    )
    output = OutputFolder(spark, tmp_path / "out")
    latest_reviews = LatestReviewsTable(spark, tmp_path / "newest")
    pq.write_table(
        make_arrow_table("review_predictions", [make_stored_row("a")]),
        tmp_path / "complete.parquet",
    )
    query = live_reports.watch_reviews(
        data_dir, latest_reviews.refresh, output, "newest", every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "complete.parquet").rename(
            f"{data_dir}/review_predictions.parquet/arrived.parquet"
        )
        deadline = time.monotonic() + 60
        while latest_reviews.version.number < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    ranked_df = latest_reviews.read().select("recency_rank", "review_id")
    assert sorted(ranked_df.collect()) == [(1, "a"), (2, "b")]


def test_partially_failed_micro_batch_is_counted_exactly_once_after_restart(
    spark, tmp_path, monkeypatch
):
    late = make_submission(2, "poor", submitted_at=NOON.replace(day=1))
    undated = make_submission(3, "poor", submitted_at=None)
    data_dir = write_tables(
        write_model(tmp_path / "data"),
        incoming_reviews=[make_submission(1, "great"), late, undated] * 2,
    )

    def raise_disk_full(*_):
        raise OSError("The disk is full.")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk is full"
    ):
        patch.setattr(runtime, "append", raise_disk_full)
        submissions.stream_daily_product_sentiment(spark, data_dir, tmp_path / "out")

    counts_df = submissions.stream_daily_product_sentiment(
        spark, data_dir, tmp_path / "out"
    )
    assert counts_df.collect() == [("Kettle", NOON.date(), 1, 0, 0, 1)]
    uncounted_rows = pq.read_table(tmp_path / "out/uncounted_submissions").to_pylist()
    assert sorted((row["submission_id"], row["reason"]) for row in uncounted_rows) == [
        (2, "late"),
        (3, "undated"),
    ]


def test_min_document_frequency_uses_cumulative_stream_totals(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.shuffle.partitions", 2)
    data_dir = write_tables(tmp_path / "data", stop_words=[])

    def ingest_and_get_top_terms(text: str, sentiment: str = "Negative") -> set:
        write_tables(
            data_dir,
            review_predictions=[
                make_stored_row(text, sentiment=sentiment, review_text=text)
            ],
        )
        top_terms_df = live_reports.stream_negative_terms(
            spark, data_dir, tmp_path / "out"
        )
        return {(row.term, row.occurrences) for row in top_terms_df.collect()}

    assert ingest_and_get_top_terms("leaks") == {("leaks", 1)}
    assert ingest_and_get_top_terms("great", "Positive") == {("leaks", 1)}
    assert ingest_and_get_top_terms("rusts") == set()
    assert ingest_and_get_top_terms("it leaks") == {("leaks", 2)}


def test_folder_ingestion_does_not_overwrite_newer_rows_with_older_files(
    spark, tmp_path
):
    model = load_model(spark, write_model(tmp_path / "model"))
    input_dir = tmp_path / "csv"
    input_dir.mkdir()

    def ingest_and_read_store(filename: str, mtime: int, rows: list[dict]) -> list:
        (input_dir / filename).write_bytes(to_csv_text(rows).encode() if rows else b"")
        os.utime(input_dir / filename, (mtime, mtime))
        output = OutputFolder(spark, tmp_path / "out")
        intake.start_folder_loading(
            input_dir, model, tmp_path / "store", output
        ).awaitTermination()
        return sorted(
            read_store(spark, tmp_path / "store")
            .select("brand", "predicted_sentiment")
            .collect()
        )

    assert ingest_and_read_store(
        "new [1] 100%.csv", 1_750_000_000, [make_raw_row(brand="Alpha")]
    ) == [("Alpha", "Positive")]
    older_rows = [
        make_raw_row(brand="Zeta"),
        make_raw_row(brand="Zeta", reviews_text="poor"),
    ]
    assert ingest_and_read_store("old.csv", 1_700_000_000, older_rows) == [
        ("Alpha", "Positive"),
        ("Zeta", "Negative"),
    ]
    assert len(ingest_and_read_store("nothing.csv", 1_760_000_000, [])) == 2
    assert pq.read_table(tmp_path / "out/quarantine/empty_files")[
        "problem"
    ].to_pylist() == ["empty"]


def test_stream_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(InputError, match="train one first"):
        submissions.stream_score_reviews(
            spark, write_tables(tmp_path, incoming_reviews=[])
        )


def test_stream_preserves_session_conf(spark, empty_dir):
    original_conf = spark.conf.getAll
    live_reports.stream_monthly_rollup(spark, empty_dir)
    assert spark.conf.getAll == original_conf
