"""Jobs that load data into the review store, and related data quality checks.

The store in the data folder is never modified. Jobs write to a working copy, ``store`` in the output folder, and
reruns with the same ``output_dir`` resume from that copy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from starsift.errors import InputError
from starsift.functions.text import TITLE_AND_TEXT
from starsift.operators import (
    cleaning,
    maintenance,
    matching,
    rollups,
    store_rules,
    upserts,
)
from starsift.operators.joins import disable_broadcast
from starsift.operators.ranking import with_global_row_number
from starsift.operators.scoring import Model
from starsift.operators.store_rules import TEXT_LIMITS
from starsift.schema import (
    LABELLED_REVIEW_SCHEMA,
    SCORED_REVIEW_SCHEMA,
    STORED_REVIEW_SCHEMA,
)
from starsift.sources import tables
from starsift.sources.models import load_model
from starsift.sources.outputs import OutputFolder
from starsift.sources.store import ReviewStore
from starsift.workspace import run_in_parallel, materialize


def open_working_store(data_dir: str, output: OutputFolder) -> ReviewStore:
    """Open the store's working copy in the output folder. Its first write copies all reviews from the original."""
    return ReviewStore(
        output.spark,
        output.path("store"),
        origin=tables.table_path(data_dir, tables.STORE_TABLE),
    )


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "prediction_batches")


def store_rule_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the pending rows and batches that violate each store rule, and write the invalid rows."""
    violations = store_rules.offending_rows(_batches(spark, data_dir))
    return store_rules.count_rule_violations(
        OutputFolder(spark, output_dir).table("offending_rows", violations)
    )


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each store rule. Tables written by other tools may contain violations."""
    return store_rules.audit(tables.read_stored_reviews(spark, data_dir))


def imported_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per store rule, the violations that block importing the externally written table."""
    return store_rules.audit(tables.read_table(spark, data_dir, "imported_store"))


def import_reviews(reviews: DataFrame, store: ReviewStore) -> None:
    """Initialize a store from external reviews. The input is read once and committed only if it passes the audit."""
    if store.version.number:
        raise InputError(f"There is a store at {store.path} already.")
    reviews = materialize(reviews)
    violations = store_rules.audit(reviews).filter("row_count > 0").collect()
    if violations:
        raise InputError(
            f"Nothing was imported, because rows break the store's rules: {dict(violations)}."
        )
    store.start_with(reviews, reviews.count())


def upsert_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each pending batch would commit, and how many rows it would process, insert and update."""
    return upserts.batch_log(
        tables.read_stored_reviews(spark, data_dir), _batches(spark, data_dir)
    )


def load_and_report(
    store: ReviewStore, batches: DataFrame, output: OutputFolder
) -> dict:
    """Apply pending batches, then write the rolled-back batches and the totals over all batches processed so far."""
    upserts.load_batches(store, batches)
    processed_batches = upserts.settled_batches(store)
    is_rolled_back = col("batch_status") == upserts.ROLLED_BACK
    totals = processed_batches.agg(
        count_if(~is_rolled_back).alias("committed_batches"),
        count_if(is_rolled_back).alias("refused_batches"),
        coalesce(F.sum("processed_rows"), lit(0)).alias("processed_rows"),
    )
    report, _ = run_in_parallel(
        store.spark,
        totals.first,
        lambda: output.csv("refused_batches", processed_batches.filter(is_rolled_back)),
    )
    output.json("store_load.json", report.asDict())
    return report.asDict()


def upsert_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the pending batches into the store by review ID. Each batch is applied atomically."""
    output = OutputFolder(spark, output_dir)
    store = open_working_store(data_dir, output)
    load_and_report(store, _batches(spark, data_dir), output)
    return store.reviews()


def store_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the pending batches in a single load, and return its change log of before and after values."""
    store = open_working_store(data_dir, OutputFolder(spark, output_dir))
    previous_version = store.version.number
    upserts.load_batches(store, _batches(spark, data_dir))
    return store.change_log(after=previous_version)


def upsert_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a mid-write failure halfway through a load, then resume from the last committed state.

    Returns the stored reviews, each with the number of batches that wrote it and the last batch ID, to verify that no
    batch was lost or applied twice.
    """
    store = open_working_store(data_dir, OutputFolder(spark, output_dir))
    batches = _batches(spark, data_dir)
    batch_ids = with_global_row_number(
        batches.select("batch_id").distinct(), ["batch_id"], "place"
    )
    if middle_batch := batch_ids.filter(col("place") == batch_ids.count() // 2).first():
        upserts.load_batches(
            store, batches.filter(col("batch_id") <= middle_batch.batch_id)
        )
    upserts.stage_batches(store.ensure_written(), batches)

    reopened_store = ReviewStore(spark, store.path)
    upserts.load_batches(reopened_store, batches)
    return reopened_store.read().select(
        *STORED_REVIEW_SCHEMA,
        coalesce("times_written", lit(0)).alias("times_written"),
        col("last_write.batch_id").alias("last_batch_id"),
    )


def add_missing_reviews(
    store: ReviewStore, export: DataFrame, model: Model, output: OutputFolder
) -> DataFrame:
    """Score and append the export's reviews missing from the store, quarantining those that exceed its text limits."""
    reviews = cleaning.get_valid_rows(export).select("row_key", *LABELLED_REVIEW_SCHEMA)
    candidates = cleaning.deduplicate_by_review_id(
        store_rules.filter_valid_rows(reviews.drop("row_key"), TEXT_LIMITS)
    )
    rejected = store_rules.refused(reviews, TEXT_LIMITS).distinct().drop("row_key")
    previous_version = store.version.number
    with store.buckets_of(reviews) as stored:
        existing = disable_broadcast(stored)
        new_valid, new_rejected = (
            df.join(existing, "review_id", "left_anti") for df in (candidates, rejected)
        )
        run_in_parallel(
            store.spark,
            lambda: upserts.upsert_reviews(
                store, model.score(new_valid, TITLE_AND_TEXT)
            ),
            lambda: output.table("quarantine/refused_rows", new_rejected),
        )
    return store.change_log(after=previous_version).select(*SCORED_REVIEW_SCHEMA)


def incremental_store_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert and return the export's reviews missing from the store, scored with the saved model."""
    output = OutputFolder(spark, output_dir)
    model = load_model(spark, data_dir)
    return add_missing_reviews(
        open_working_store(data_dir, output),
        tables.read_current_export(spark, data_dir),
        model,
        output,
    )


def rescore(store: ReviewStore, model: Model) -> DataFrame:
    """Atomically replace every prediction in the store, and return each review's old and new label."""
    previous_version = store.version.number
    written_in = expr(
        f"if(predicted_sentiment <=> old.predicted_sentiment, written_in, {previous_version + 1})"
    )
    store.update(
        lambda df: model.score(df, TITLE_AND_TEXT).withColumn("written_in", written_in)
    )
    preimages = store.change_log(after=previous_version).filter(
        "change_type = 'before'"
    )
    preimages = preimages.selectExpr(
        "review_id", "predicted_sentiment AS replaced", "true AS is_changed"
    )
    labels = (
        store.read()
        .join(disable_broadcast(preimages), "review_id", "left")
        .fillna({"is_changed": False})
    )
    previous_label_expr = (
        "if(is_changed, replaced, predicted_sentiment) AS previous_sentiment"
    )
    return labels.selectExpr(
        "review_id", previous_label_expr, "predicted_sentiment", "is_changed"
    )


def rescore_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore every stored review with the saved model and write the new labels back."""
    model = load_model(spark, data_dir)
    return rescore(open_working_store(data_dir, OutputFolder(spark, output_dir)), model)


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export with the store, breaking down the differences by product."""
    return matching.reconcile(
        tables.read_current_export(spark, data_dir),
        tables.read_stored_reviews(spark, data_dir),
    )


def rollup_maintenance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the pending batches and incrementally refresh the product summary from the change log."""
    output = OutputFolder(spark, output_dir)
    store = open_working_store(data_dir, output).ensure_written()
    summary = maintenance.product_summary(spark, output.path("product_summary"))
    snapshot = store.snapshot()
    run_in_parallel(
        spark,
        lambda: summary.refresh(snapshot),
        lambda: upserts.load_batches(store, _batches(spark, data_dir)),
    )
    summary.refresh(store)
    metrics = rollups.with_ratios(summary.read(), round_rating=False)
    return metrics.select(
        *maintenance.PRODUCT_KEYS,
        *rollups.COUNTS,
        "predicted_negative_count",
        "average_rating",
    )
