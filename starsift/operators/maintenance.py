"""Report tables that are refreshed incrementally from changed reviews.

Each table commits its source position atomically with its rows. A refresh is therefore idempotent, safe to interrupt
at any point, and able to catch up on any number of loads.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from starsift.operators import insights, products, rollups, terms
from starsift.operators.joins import prepare_join_keys, disable_broadcast
from starsift.schema import MIN_REVIEWS, NEGATIVE, Schema
from starsift.sources.files import join, literal
from starsift.sources.store import ChangeSet, ReviewStore
from starsift.sources.versions import VersionedTable, VersionLog, parts_of
from starsift.workspace import run_in_parallel, materialize

PRODUCT_KEYS = dict.fromkeys(insights.ROLLUP_KEYS["product"], "string")


class ReviewSource(Protocol):
    """A source of review changes, such as a ``ReviewStore``. Sources that emit deletes must also have ``reviews()``."""

    def since(self, last_position: int | None) -> ChangeSet | None: ...


class IncrementalSummary(VersionedTable):
    """Additive measures per group, including ``review_count``. ``count`` computes them from a DataFrame of reviews."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Schema,
        measures: Sequence[str],
        count: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, keys | dict.fromkeys(measures, "bigint"))
        self._keys = list(keys)
        self._sums = list(measures)
        self._count = count

    def refresh(self, source: ReviewSource) -> None:
        """Add new reviews to the totals and subtract removed ones. Groups with no reviews left are dropped."""
        if changes := source.since(self.version.notes.get("position")):
            combined = self.read().union(
                self._count(changes.added).select(*self.layout)
            )
            if changes.removed is not None:
                negated = [f"-{name}" for name in self._sums]
                combined = combined.union(
                    self._count(changes.removed).selectExpr(*self._keys, *negated)
                )
            totals = combined.groupBy(self._keys).agg(
                *[F.sum(name).alias(name) for name in self._sums]
            )
            self.overwrite(totals.filter("review_count > 0"), position=changes.position)


def product_summary(spark: SparkSession, path: str) -> IncrementalSummary:
    """Create a summary by product, brand and category, including the count of reviews predicted to be negative."""

    def aggregate(reviews: DataFrame) -> DataFrame:
        predicted_negative = count_if(col("predicted_sentiment") == NEGATIVE).alias(
            "predicted_negative_count"
        )
        return reviews.groupBy(*PRODUCT_KEYS).agg(
            *rollups.measure_aggregates(reviews), predicted_negative
        )

    return IncrementalSummary(
        spark,
        path,
        PRODUCT_KEYS,
        [*rollups.MEASURES, "predicted_negative_count"],
        aggregate,
    )


def create_month_summary(spark: SparkSession, path: str) -> IncrementalSummary:
    """Create a summary by category and month. ``review_date`` holds the first day of the month."""
    keys = {"category": "string", "review_date": "date"}
    return IncrementalSummary(
        spark,
        path,
        keys,
        rollups.MEASURES,
        lambda reviews: rollups.aggregate_monthly_measures(reviews, "category"),
    )


def create_term_summary(
    spark: SparkSession, path: str, stop_words: list[str]
) -> IncrementalSummary:
    """Create a summary of occurrence and review counts for all complaint terms."""

    def count_terms(reviews: DataFrame) -> DataFrame:
        return terms.partial_term_totals(
            terms.filter_complaints(reviews), "review_text", stop_words
        )

    return IncrementalSummary(
        spark, path, {"term": "string"}, ["occurrences", "review_count"], count_terms
    )


class LatestReviewsTable(VersionedTable):
    """The latest reviews per product and sentiment, hash-partitioned by product."""

    _GROUP = ["product", "sentiment"]
    _COLUMNS = [*_GROUP, "review_id", "review_date"]

    def __init__(self, spark: SparkSession, path: str):
        schema = dict.fromkeys(self._GROUP, "string") | {
            "recency_rank": "int",
            "review_id": "string",
        }
        super().__init__(spark, path, schema | {"review_date": "date"})

    def refresh(self, source: ReviewSource) -> None:
        """Merge changes into the existing rows and re-rank. Only partitions with a changed review are rewritten."""
        if not (changes := source.since(self.version.notes.get("position"))):
            return
        num_partitions = self.version.notes.get(
            "part_count", self.spark.sparkContext.defaultParallelism
        )
        partition_id = expr(f"pmod(xxhash64(product), {num_partitions})")
        added = changes.added.select(self._COLUMNS)
        net_removed = added.limit(0)
        if changes.removed is not None:
            removed = changes.removed.select(self._COLUMNS)
            added, net_removed = added.exceptAll(removed), materialize(
                removed.exceptAll(added)
            )
        candidates = materialize(self._newest(added))
        affected_partitions = parts_of(candidates.union(net_removed), partition_id)
        existing = self.read(affected_partitions).select(self._COLUMNS)
        if changes.removed is not None:
            existing = self._refilled(
                existing, disable_broadcast(net_removed), source.reviews()
            )
        latest = products.get_latest_reviews(existing.union(candidates).distinct())
        self.replace_parts(
            latest,
            partition_id,
            affected_partitions,
            position=changes.position,
            part_count=num_partitions,
        )

    def _newest(self, reviews: DataFrame) -> DataFrame:
        return products.get_latest_reviews(reviews).select(self._COLUMNS)

    def _refilled(
        self, existing: DataFrame, removed: DataFrame, reviews: DataFrame
    ) -> DataFrame:
        """Drop removed reviews and backfill from ``reviews``. Only groups that lost a row are recomputed."""
        affected_groups = materialize(
            existing.join(removed, "review_id", "left_semi").select(self._GROUP)
        )
        if affected_groups.isEmpty():
            return existing
        replacements = self._newest(
            reviews.join(prepare_join_keys(affected_groups), self._GROUP, "left_semi")
        )
        return (
            existing.join(removed, "review_id", "left_anti")
            .unionByName(replacements)
            .select(self._COLUMNS)
        )


class Dashboard(VersionLog):
    """The business dashboard's panels, published atomically, and their three underlying summaries."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stop_words: list[str],
        min_reviews: int = MIN_REVIEWS,
    ):
        super().__init__(spark, path)
        self._stop_words = stop_words
        self._min_reviews = min_reviews

    def refresh(self, store: ReviewStore) -> None:
        """Update all panels to the store's current version."""
        if self.version.notes.get("position") == store.version.number:
            return
        summaries = [
            product_summary(self.spark, join(self.path, "products")),
            create_month_summary(self.spark, join(self.path, "months")),
            create_term_summary(self.spark, join(self.path, "terms"), self._stop_words),
        ]
        run_in_parallel(
            self.spark, *[partial(summary.refresh, store) for summary in summaries]
        )
        by_product, by_month, term_totals = (summary.read() for summary in summaries)
        top_terms = terms.leading_terms(term_totals, terms.REPORT_TERMS)
        panels = insights.panels(
            insights.Overview.of_tallies(
                by_product, by_month, top_terms, self._min_reviews
            )
        )
        root = self.new_folder()
        folders = {name: join(root, name) for name in panels}
        run_in_parallel(
            self.spark,
            *[
                partial(panels[name].write.parquet, self.locate(folders[name]))
                for name in panels
            ],
        )
        self.publish(self.successor(folders, position=store.version.number))

    def panels(self) -> dict[str, DataFrame]:
        """Read the published DataFrame for each panel."""
        folders = self.version.parts
        return {
            name: self.spark.read.parquet(literal(self.locate(folder)))
            for name, folder in folders.items()
        }
