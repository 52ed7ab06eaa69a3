"""Streaming jobs that incrementally update report tables as reviews are stored. Late reviews are never dropped.

The source is either an append-only Parquet table or a review store that also receives updates.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.calendar import format_year_month
from starsift.operators import insights, maintenance, rollups, terms
from starsift.operators.maintenance import Dashboard, LatestReviewsTable, ReviewSource
from starsift.plans.loads import open_working_store
from starsift.schema import MIN_REVIEWS
from starsift.sources import tables
from starsift.sources.files import join, literal
from starsift.sources.outputs import OutputFolder
from starsift.sources.store import ChangeSet, ReviewStore
from starsift.sources.versions import VersionedTable
from starsift.streaming import intake, runtime

_LEADING_TERM = {
    "term_rank": "int",
    "term": "string",
    "occurrences": "bigint",
    "review_count": "bigint",
}


@dataclass(frozen=True)
class _MicroBatch:
    """A micro-batch of appended reviews. It yields no changes for a table that has already processed its batch ID."""

    rows: DataFrame
    number: int

    def since(self, last_seen: int | None) -> ChangeSet | None:
        return (
            ChangeSet(self.number, self.rows)
            if last_seen is None or last_seen < self.number
            else None
        )


def _is_store(spark: SparkSession, data_dir: str) -> bool:
    return (
        ReviewStore(
            spark, tables.table_path(data_dir, tables.STORE_TABLE)
        ).version.number
        > 0
    )


def watch_reviews(
    data_dir: str,
    refresh: Callable[[ReviewSource], None],
    output: OutputFolder,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``refresh`` whenever the reviews in ``data_dir`` change. For a review store, stream its commit log."""
    spark = output.spark
    path = tables.table_path(data_dir, tables.STORE_TABLE)
    if _is_store(spark, data_dir):
        versions_df = runtime.file_source(spark, {"number": "bigint"}).json(
            join(literal(path), "versions", "*.json")
        )
        return runtime.start(
            versions_df,
            lambda *_: refresh(ReviewStore(spark, path)),
            output,
            name,
            every,
        )
    reviews_df = runtime.stream_table(spark, data_dir, tables.STORE_TABLE)
    return runtime.start(
        reviews_df,
        lambda df, batch_id: refresh(_MicroBatch(df, batch_id)),
        output,
        name,
        every,
    )


def stream_monthly_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Maintain the monthly sentiment rollup for each category, including late-arriving reviews."""
    output = OutputFolder(spark, output_dir)
    summary = maintenance.create_month_summary(spark, output.path("monthly_rollup"))
    watch_reviews(
        data_dir, summary.refresh, output, "monthly_rollup", every
    ).awaitTermination()
    monthly_df = rollups.with_ratios(summary.read()).withColumn(
        "review_month", format_year_month("review_date")
    )
    reportable_expr = f"review_count >= {min_reviews:d} AS is_reportable"
    return monthly_df.selectExpr(
        "category",
        "review_month",
        *rollups.COUNTS,
        *rollups.PERCENTAGES,
        reportable_expr,
    )


def stream_recent_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the three latest reviews per product and sentiment, ranked by review date rather than arrival time."""
    output = OutputFolder(spark, output_dir)
    latest_reviews = LatestReviewsTable(spark, output.path("newest_reviews"))
    watch_reviews(
        data_dir, latest_reviews.refresh, output, "newest_reviews", every
    ).awaitTermination()
    return latest_reviews.read()


def _start_incremental_totals(
    totals: DataFrame,
    top_terms: VersionedTable,
    output: OutputFolder,
    every: str | None,
):
    """Maintain the top terms of an append-only source by re-ranking them with the totals updated in Spark's state."""

    @runtime.on_cached_rows
    def process_batch(batch_df: DataFrame, _: int) -> None:
        candidates_df = batch_df.unionByName(
            top_terms.read().drop("term_rank").join(batch_df, "term", "left_anti")
        )
        top_terms.overwrite(terms.leading_terms(candidates_df, terms.REPORT_TERMS))

    return runtime.start(totals, process_batch, output, "leading_terms", every)


def stream_negative_terms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the top complaint terms, with exact totals since the start of the stream."""
    output = OutputFolder(spark, output_dir)
    stop_words = tables.stop_words(spark, data_dir)
    top_terms = VersionedTable(spark, output.path("leading_terms"), _LEADING_TERM)

    def refresh(store: ReviewSource) -> None:
        totals = maintenance.create_term_summary(
            spark, output.path("term_totals"), stop_words
        )
        totals.refresh(store)
        top_terms.overwrite(terms.leading_terms(totals.read(), terms.REPORT_TERMS))

    if _is_store(spark, data_dir):
        query = watch_reviews(data_dir, refresh, output, "leading_terms", every)
    else:
        complaints_df = terms.filter_complaints(
            runtime.stream_table(spark, data_dir, tables.STORE_TABLE)
        )
        query = _start_incremental_totals(
            terms.term_totals(complaints_df, "review_text", stop_words),
            top_terms,
            output,
            every,
        )
    query.awaitTermination()
    return top_terms.read()


def stream_loads_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Upsert a stream of scored rows into a copy of the store, and refresh the dashboard after every write."""
    output = OutputFolder(spark, output_dir)
    store = open_working_store(data_dir, output).ensure_written()
    dashboard = Dashboard(
        spark, output.path("dashboard"), tables.stop_words(spark, data_dir), min_reviews
    )
    dashboard.refresh(store)
    scored_df = runtime.stream_table(spark, data_dir, "prediction_batches")
    intake.start_upserting(
        scored_df, store.path, output, every, after_write=dashboard.refresh
    ).awaitTermination()
    return insights.union_panels(dashboard.panels())
