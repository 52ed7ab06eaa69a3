"""Upsert scored reviews into the review store.

Applying rows sequentially is equivalent to taking each id's values from its last row and its ``created_at`` from its
first. A load therefore shuffles its rows once regardless of the number of batches, heavily duplicated ids are reduced
before that shuffle, and the result does not depend on arrival order.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    expr,
    when,
)

from starsift.operators import store_rules
from starsift.operators.cleaning import deduplicate_by_review_id
from starsift.operators.joins import lookup_join, disable_broadcast
from starsift.operators.ranking import top_n_per_group
from starsift.schema import SCORED_REVIEW_SCHEMA
from starsift.sources.parquet import conform_to_schema
from starsift.sources.store import ReviewStore
from starsift.sources.versions import Version
from starsift.workspace import run_in_parallel, materialize, write_with_metrics

COMMITTED = "committed"
ROLLED_BACK = "rolled_back"
BATCH_STATUS_SCHEMA = {
    "batch_id": "bigint",
    "batch_status": "string",
    "input_rows": "bigint",
    "bad_rows": "bigint",
    "processed_rows": "bigint",
}


def _stage_upsert(
    store: ReviewStore, incoming: DataFrame, **count_conditions: Column
) -> tuple[Version, dict]:
    """Merge ``incoming`` (one row per id) into a new store version without publishing it."""
    next_version = store.version.number + 1
    use_new_values = "new IS NOT NULL AND (old.file_id > new.file_id OR old.last_write > new.last_write) IS NOT TRUE"
    # An existing review keeps its created_at, unless a batch inserted it and a row from an earlier batch arrives late.
    is_first_write = "old IS NULL OR new.first_write < old.first_write"
    value_columns = [
        name
        for name in (*SCORED_REVIEW_SCHEMA, "file_id", "last_write")
        if name != "review_id"
    ]
    merge_exprs = {
        **{
            name: f"if({use_new_values}, new.{name}, old.{name})"
            for name in value_columns
        },
        **{
            name: f"if({is_first_write}, new.{name}, old.{name})"
            for name in ("created_at", "first_write")
        },
        "inserted_in": f"if(old IS NULL, {next_version}, old.inserted_in)",
        "written_in": f"if({use_new_values}, {next_version}, old.written_in)",
        "times_written": "coalesce(old.times_written + new.times_written, old.times_written, new.times_written)",
    }
    return store.prepare_merge(incoming, merge_exprs, **count_conditions)


def upsert_reviews(
    store: ReviewStore, scored: DataFrame, **count_conditions: Column
) -> dict:
    """Upsert valid scored reviews. If ``file_id`` is present, a row never overwrites one from a later file.

    Returns the number of written reviews matching each of ``count_conditions``, such as a given ``load_action``.
    """
    deduped = deduplicate_by_review_id(
        conform_to_schema(scored, store.layout), "file_id"
    )
    version, counts = _stage_upsert(
        store, deduped.withColumn("created_at", current_timestamp()), **count_conditions
    )
    store.publish(version)
    return counts


def _collapse_writes_by_id(rows: DataFrame) -> DataFrame:
    """Return the latest row per id, with the time and position of its first write and its number of batches."""
    writes = rows.groupBy("review_id", "batch_id").agg(
        expr("min(row_seq) AS first_seq"), expr("min_by(sent_at, row_seq) AS sent_at")
    )
    history = writes.groupBy("review_id").agg(
        expr(
            "struct(min(batch_id) AS batch_id, min_by(first_seq, batch_id) AS row_seq) AS first_write"
        ),
        expr("min_by(sent_at, batch_id) AS created_at"),
        expr("count(*) AS times_written"),
    )
    candidates = rows.selectExpr(
        *SCORED_REVIEW_SCHEMA, "struct(batch_id, row_seq) AS last_write"
    )
    return top_n_per_group(candidates, ["review_id"], ["last_write DESC"], 1).join(
        disable_broadcast(history), "review_id"
    )


def upsert_batch_rows(store: ReviewStore, rows: DataFrame) -> None:
    """Idempotently upsert valid batch rows, as if applied in (batch_id, row_seq) order."""
    version, _ = _stage_upsert(
        store, _collapse_writes_by_id(rows).drop("times_written")
    )
    store.publish(version)


def load_action(since: int) -> Column:
    """Classify each stored row as 'inserted', 'updated' or 'kept' relative to version ``since``."""
    is_inserted = col("inserted_in") > since
    is_written = col("written_in") > since
    return when(is_inserted, "inserted").when(is_written, "updated").otherwise("kept")


def validate_batches(batches: DataFrame) -> DataFrame:
    """Return each batch's status and row counts. One row that violates a store rule rolls back the whole batch."""
    counts = batches.groupBy("batch_id").agg(
        count("*").alias("input_rows"),
        count_if(store_rules.violates_any_rule()).alias("bad_rows"),
    )
    return counts.selectExpr(
        "batch_id",
        f"if(bad_rows = 0, '{COMMITTED}', '{ROLLED_BACK}') AS batch_status",
        "input_rows",
        "bad_rows",
        "if(bad_rows = 0, input_rows, 0) AS processed_rows",
    )


def _committed_rows(batches: DataFrame, statuses: DataFrame) -> DataFrame:
    committed_ids = statuses.filter(f"batch_status = '{COMMITTED}'").select("batch_id")
    return lookup_join(batches, committed_ids, "batch_id", "left_semi")


def settled_batches(store: ReviewStore) -> DataFrame:
    """Read the status of every committed or rolled-back batch. Statuses are saved atomically with the rows."""
    return store.read_folders(
        store.version.notes.get("settled_batches", []), BATCH_STATUS_SCHEMA
    )


def stage_batches(store: ReviewStore, batches: DataFrame) -> Version | None:
    """Stage all pending batches as a new store version without publishing it. Returns None if none are pending."""
    recorded_statuses = settled_batches(store)
    pending_statuses = validate_batches(batches).join(
        recorded_statuses, "batch_id", "left_anti"
    )
    metric_exprs = {
        "count": count("*"),
        "first": F.min("batch_id"),
        "last": F.max("batch_id"),
    }
    statuses, metrics = write_with_metrics(
        materialize, pending_statuses, **metric_exprs
    )
    if not metrics["count"]:
        return None
    # Unlike the join with the statuses, a range filter is pushed down, so the scan skips files of processed batches.
    pending_rows = batches.filter(
        col("batch_id").between(metrics["first"], metrics["last"])
    )
    (version, _), status_folder = run_in_parallel(
        store.spark,
        lambda: _stage_upsert(
            store, _collapse_writes_by_id(_committed_rows(pending_rows, statuses))
        ),
        lambda: store.stage(recorded_statuses.union(statuses)),
    )
    return replace(version, notes=version.notes | {"settled_batches": [status_folder]})


def load_batches(store: ReviewStore, batches: DataFrame) -> None:
    """Load all pending batches, committing or rolling back each one atomically."""
    if version := stage_batches(store, batches):
        store.publish(version)
    store.ensure_written()


def batch_log(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Return each batch's status, with the number of ids that it would insert and update."""
    statuses = materialize(validate_batches(batches))
    writes = _committed_rows(batches, statuses).select("review_id", "batch_id")
    first_writes = writes.groupBy("review_id").agg(F.min("batch_id").alias("batch_id"))
    insert_counts = (
        first_writes.join(disable_broadcast(stored), "review_id", "left_anti")
        .groupBy("batch_id")
        .count()
    )
    write_counts = writes.groupBy("batch_id").agg(
        count_distinct("review_id").alias("written_keys")
    )
    return (
        statuses.join(
            insert_counts.withColumnRenamed("count", "inserted_keys"),
            "batch_id",
            "left",
        )
        .join(write_counts, "batch_id", "left")
        .fillna(0)
        .selectExpr(
            *BATCH_STATUS_SCHEMA,
            "inserted_keys",
            "written_keys - inserted_keys AS updated_keys",
        )
    )
