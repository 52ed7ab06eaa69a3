"""The review store: one row per ``review_id``, the source for all analytics and the target of all loads.

Data is stored as Parquet, bucketed by id. A load joins incoming rows to their buckets without shuffling stored data.
Buckets with updates are merged and rewritten, while insert-only buckets get an additional file.
Ids are always unique, so reads are plain scans with no deduplication. The same write captures the before and after
values of changed reviews in a change log, which reports use for incremental refreshes.
"""

import copy
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from starsift.errors import InputError
from starsift.schema import SCORED_REVIEW_SCHEMA, STORED_REVIEW_SCHEMA, to_ddl
from starsift.sources.bucketed import bucketed_parts, write_bucketed
from starsift.sources.parquet import conform_to_schema, is_parquet_table, read_parquet
from starsift.sources.versions import Version, VersionedTable, parts_of
from starsift.workspace import materialize, write_with_metrics

# When buckets would exceed this size, the load doubles the bucket count and rewrites all buckets.
BUCKET_BYTES = 128 * 1024**2
MIN_BUCKETS = 8
_TYPICAL_REVIEW_BYTES = 200

# A bucket with this many files is compacted instead of appended to.
MAX_FILES_PER_BUCKET = 16

# Loads with more ids per bucket probe about this many first, then look up the rest only in buckets with no match.
FIRST_IDS_PER_BUCKET = 128

_POSITION = "struct<batch_id: bigint, row_seq: bigint>"

# Stored with each review to support idempotent and out-of-order loads. Null until a load writes the row.
LINEAGE = {
    "inserted_in": "bigint",
    "written_in": "bigint",
    "first_write": _POSITION,
    "last_write": _POSITION,
    "times_written": "bigint",
    "file_id": "bigint",
}

# Change log schema. An insert produces an 'inserted' row, and a value change produces 'before' and 'after' rows.
CHANGE = {"review_id": "string", "change_type": "string"} | STORED_REVIEW_SCHEMA


@dataclass(frozen=True)
class ChangeSet:
    """Changes to reviews up to ``position``. If ``removed`` is None, the change set is insert-only."""

    position: int
    added: DataFrame
    removed: DataFrame | None = None


class ReviewStore(VersionedTable):
    """Versioned review table. Before the first write, it reads from ``origin`` if given and is otherwise empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        number: int | None = None,
        origin: str | None = None,
    ):
        super().__init__(spark, path, STORED_REVIEW_SCHEMA | LINEAGE, number)
        self._origin = None if self.version.number else origin
        self._origin_rows = self._origin and conform_to_schema(
            read_store(spark, origin), self.layout
        )

    def ensure_written(self) -> "ReviewStore":
        """Initialize a new store with a copy of its origin. The first load does this implicitly."""
        if not self.version.number:
            self.start_with(self.read())
        return self

    def snapshot(self) -> "ReviewStore":
        """Return a snapshot pinned to the current version, unaffected by later writes."""
        return copy.copy(self)

    def new_folder(self) -> str:
        """Allocate a data folder, raising if a new store would shadow a plain Parquet table at the same path."""
        if not self.version.number and is_parquet_table(self.spark, self.path):
            raise InputError(
                f"{self.path} is a plain Parquet table; import it into a store before writing to it."
            )
        return super().new_folder()

    def read(self, parts: list[str] | None = None) -> DataFrame:
        return (
            self._origin_rows
            if self._origin and not self.version.number
            else super().read(parts)
        )

    def reviews(self) -> DataFrame:
        """Return the stored reviews without lineage columns."""
        return self.read().select(*STORED_REVIEW_SCHEMA)

    def change_log(self, after: int) -> DataFrame:
        """Return the ``CHANGE`` rows of all versions newer than ``after``, without scanning the store itself."""
        change_folders = [
            self.load(number).notes["changes"]
            for number in range(after + 1, self.version.number + 1)
        ]
        return self.read_folders(filter(None, change_folders), CHANGE)

    def since(self, last_seen_version: int | None) -> ChangeSet | None:
        """Return the changes since a version, or all reviews if it is None. Return None if already up to date."""
        if last_seen_version is None:
            return ChangeSet(self.version.number, self.reviews())
        if last_seen_version >= self.version.number:
            return None
        changes_df = self.change_log(last_seen_version)
        return ChangeSet(
            self.version.number,
            changes_df.filter("change_type != 'before'"),
            changes_df.filter("change_type = 'before'"),
        )

    @contextmanager
    def buckets_of(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield the stored rows in the buckets ``rows`` hash to. Within the context, id joins do not shuffle them."""
        buckets = (
            parts_of(rows, _bucket_id(self._buckets)) if self.version.number else []
        )
        with self._open(self._parts_of(buckets)) as stored_df:
            yield stored_df

    def start_with(self, reviews_df: DataFrame, count: int = 0) -> None:
        """Write the initial version, with enough buckets for the origin plus ``count`` additional reviews."""
        num_buckets = self._buckets_for(count)
        bucketed_df = (
            conform_to_schema(reviews_df, self.layout)
            .repartition(num_buckets, "review_id")
            .withColumn("part", _bucket_id(num_buckets))
        )
        self.publish(self._write(bucketed_df, num_buckets, []))

    def prepare_merge(
        self,
        incoming_df: DataFrame,
        merge_exprs: dict[str, str],
        **metric_conditions: Column,
    ) -> tuple[Version, dict]:
        """Stage an upsert as the next version without publishing it. Ids in ``incoming_df`` must be unique.

        ``merge_exprs`` maps each non-id column to SQL over the ``old`` and ``new`` structs, one of which may be null.
        Return the version and the number of written reviews that match each of the ``metric_conditions``.
        """
        incoming_df, input_metrics = write_with_metrics(
            materialize, conform_to_schema(incoming_df, self.layout), rows=F.count("*")
        )
        num_buckets = self._buckets_for(input_metrics["rows"])
        parts_to_rewrite = (
            self._to_rewrite(incoming_df, input_metrics["rows"])
            if num_buckets == self._buckets
            else list(self.version.parts)
        )
        with self._open(parts_to_rewrite) as stored_df:
            old_df, new_df = (
                df.repartition(num_buckets, "review_id").select(
                    "review_id", struct(*self.layout).alias(name)
                )
                for name, df in (("old", stored_df), ("new", incoming_df))
            )
            joined_df = old_df.join(new_df.hint("merge"), "review_id", "full")
            merged_df = joined_df.selectExpr(
                "review_id",
                "old",
                *[f"{expr} AS {name}" for name, expr in merge_exprs.items()],
            )
            metric_exprs = {
                name: F.count(when(isnull("change_type") & condition, 1))
                for name, condition in metric_conditions.items()
            }
            write_version = partial(
                self._write, buckets=num_buckets, replaced=parts_to_rewrite
            )
            return write_with_metrics(
                write_version,
                self._with_changes(merged_df, num_buckets),
                **metric_exprs,
            )

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to all rows in one commit. Each input row has its stored values in an ``old`` struct."""
        num_buckets = self._buckets_for(0)
        parts = list(self.version.parts)
        with self._open(parts) as stored_df:
            updated_df = transform(
                stored_df.withColumn("old", struct(*self.layout))
            ).repartition(num_buckets, "review_id")
            self.publish(
                self._write(
                    self._with_changes(updated_df, num_buckets), num_buckets, parts
                )
            )

    @property
    def _buckets(self) -> int:
        return self.version.notes.get("buckets", MIN_BUCKETS)

    def _by_bucket(self) -> dict[str, list[str]]:
        """Group part names by bucket. Parts are named ``<bucket>-<version>``, after the version that wrote them."""
        parts_by_bucket = defaultdict(list)
        for part in self.version.parts:
            parts_by_bucket[part.partition("-")[0]].append(part)
        return parts_by_bucket

    def _parts_of(self, buckets: Iterable[str]) -> list[str]:
        parts_by_bucket = self._by_bucket()
        return [part for bucket in buckets for part in parts_by_bucket[bucket]]

    def _to_rewrite(self, incoming_df: DataFrame, count: int) -> list[str]:
        """Return the parts of buckets that contain any of the ``count`` incoming ids or need compaction.

        One match is enough to rewrite a bucket, so large loads probe their lowest ids first. Files are sorted by id,
        which lets Parquet skip pages outside the requested range.
        """
        if not self.version.parts:
            return []
        parts_by_bucket = self._by_bucket()
        matched_buckets = set()
        if count > FIRST_IDS_PER_BUCKET * self._buckets:
            is_low_id = self._is_among_lowest(incoming_df)
            buckets, probe_dfs = set(parts_by_bucket), [
                incoming_df.filter(is_low_id),
                incoming_df.filter(~is_low_id),
            ]
        else:
            buckets, probe_dfs = set(
                parts_of(incoming_df, _bucket_id(self._buckets))
            ), [incoming_df]
        for probe_df in probe_dfs:
            matched_buckets.update(
                self._buckets_holding(probe_df, buckets - matched_buckets)
            )
        buckets_to_compact = [
            bucket
            for bucket in buckets
            if len(parts_by_bucket[bucket]) >= MAX_FILES_PER_BUCKET
        ]
        return self._parts_of({*matched_buckets, *buckets_to_compact})

    def _is_among_lowest(self, rows: DataFrame) -> Column:
        """Build a range predicate covering bucket 0's lowest ids. Hashing gives other buckets a similar match count."""
        ids_df = (
            rows.filter(_bucket_id(self._buckets) == 0)
            .select("review_id")
            .dropna()
            .orderBy("review_id")
        )
        return col("review_id") <= max(
            (row.review_id for row in ids_df.take(FIRST_IDS_PER_BUCKET)), default=""
        )

    def _buckets_holding(self, rows: DataFrame, buckets: Iterable[str]) -> list[str]:
        """Return the subset of ``buckets`` containing any id in ``rows``. Only the id column is read."""
        if not (parts := self._parts_of(buckets)):
            return []
        with self._open(parts) as stored_df:
            matched_df = rows.repartition(self._buckets, "review_id").join(
                stored_df.hint("merge"), "review_id", "semi"
            )
            return parts_of(matched_df, _bucket_id(self._buckets))

    def _buckets_for(self, num_new_reviews: int) -> int:
        """Return the required bucket count. Hashing fills buckets evenly, so one is enough to estimate store size."""
        estimated_bytes = num_new_reviews * _TYPICAL_REVIEW_BYTES
        num_buckets = self._buckets
        if populated_buckets := list(self._by_bucket().values()):
            estimated_bytes += sum(
                self._files.size(self.locate(self.version.parts[part]))
                for part in populated_buckets[0]
            ) * len(populated_buckets)
        elif self._origin and not self.version.number:
            estimated_bytes += self._files.size(self._origin)
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        while (
            estimated_bytes > num_buckets * BUCKET_BYTES
            and 2 * num_buckets <= max_buckets
        ):
            num_buckets *= 2
        return num_buckets

    @contextmanager
    def _open(self, parts: list[str]) -> Iterator[DataFrame]:
        if paths := {part: self.locate(self.version.parts[part]) for part in parts}:
            with bucketed_parts(
                self.spark, paths, to_ddl(self.layout), "review_id", self._buckets
            ) as stored_df:
                yield stored_df.drop("part")
        else:
            yield self.read([])

    def _with_changes(self, rows: DataFrame, buckets: int) -> DataFrame:
        """Emit each row with its bucket id as ``part``, followed by its ``CHANGE`` rows in the 'changes' part."""
        is_unchanged = " AND ".join(
            f"{name} <=> old.{name}" for name in SCORED_REVIEW_SCHEMA
        )
        change_types_expr = f"""CASE WHEN old IS NULL THEN array(NULL, 'inserted') WHEN {is_unchanged} THEN array(NULL)
                         ELSE array(NULL, 'before', 'after') END"""
        exploded_df = rows.selectExpr(
            "*", f"explode({change_types_expr}) AS change_type"
        ).selectExpr(
            "change_type",
            *[
                f"if(change_type = 'before', old.{name}, {name}) AS {name}"
                for name in self.layout
            ],
        )
        part = when(
            isnull("change_type"), _bucket_id(buckets).cast("string")
        ).otherwise("changes")
        return exploded_df.withColumn("part", part)

    def _write(self, rows: DataFrame, buckets: int, replaced: list[str]) -> Version:
        folder = self.new_folder()
        write_bucketed(
            rows, self.locate(folder), "review_id", buckets, partition_by="part"
        )
        written_parts = self._parts_in(folder)
        changes_path = written_parts.pop("changes", None)
        next_version = self.version.number + 1
        parts = self._parts_except(replaced) | {
            f"{bucket}-{next_version}": path for bucket, path in written_parts.items()
        }
        return self.successor(parts, buckets=buckets, changes=changes_path)


def _bucket_id(buckets: int) -> Column:
    """Return the bucket id that Spark's hash bucketing assigns to a review."""
    return F.expr(f"pmod(hash(review_id), {buckets})")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews from either a ``ReviewStore`` or a plain Parquet table with the same columns."""
    store = ReviewStore(spark, path)
    return (
        store.reviews()
        if store.version.number
        else read_parquet(spark, path, STORED_REVIEW_SCHEMA)
    )
