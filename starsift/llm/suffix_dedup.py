"""Deduplicate repeated byte strings using a log-structured index of suffix arrays.

Text is processed in batches. Each batch gets a sparse suffix array (see ``suffix_arrays``), which is merge-scanned
against the levels holding earlier batches and then becomes a level itself. Levels of similar size are merged, as in
size-tiered compaction, so n batches produce O(log n) levels and each entry is rewritten O(log n) times.

All arrays are partitioned into the same shards by anchor hash. Levels are tables bucketed by shard, so only the new
batch is shuffled. Frequently repeated passages do not cause skew: duplicates are collapsed map-side, and very common
strings are skipped as anchors in favour of the more varied text around them.
"""

import json
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, percentile_approx, when

from starsift.errors import ConcurrentWriteError, InputError
from starsift.llm import corpus, extension, parcels, spans, suffix_arrays
from starsift.llm.staging import (
    ScratchDirectory,
    compute_bucket_count,
    eager_shuffle_cleanup,
    compute_task_count,
)
from starsift.llm.suffix_arrays import ANCHOR_BYTES, MAX_WINDOW, MinimizerSampler
from starsift.llm.words import (
    chunk_by_size,
    split_at_offsets,
    get_bytes_and_offsets,
    slice_batches,
)
from starsift.sources.bucketed import bucketed_parts, write_bucketed
from starsift.sources.files import FileSystemClient, join, literal

WINDOW_BYTES = 100
BUCKET_BYTES = 24 << 20
SHARDS_PER_BUCKET = 8

# A level is merged with the newer levels unless it exceeds their combined size by more than this factor.
_LEVEL_RATIO = 1.5
_ENTRIES_PER_CHUNK = 120_000

# Hot anchors are detected by sampling all texts at this stride. They affect only shard balance, never the results.
_PROBE_STRIDE = 509
_MIN_PROBES = 4
_MAX_HOT_ANCHORS = 100_000

# On-disk schema of shard messages. The message kind comes from the partition directory name.
_LEVEL_SCHEMA = "shard int, weight long, payload binary"


@dataclass
class _IndexState:
    """Persisted index metadata. Each level is a (directory name, bytes of indexed text) pair."""

    window: int
    shards: int
    buckets: int
    common: list[int]
    batches: int = 0
    levels: list[tuple[str, int]] = field(default_factory=list)


class SuffixIndex:
    """An index of the byte windows in all text added so far, persisted in a directory across runs."""

    def __init__(self, spark: SparkSession, index_dir: str):
        """Open the index in ``index_dir`` as of its last committed ``add``."""
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._folder = str(index_dir)
        version = 0
        while self._files.exists(self._state_path(index_dir, version + 1)):
            version += 1
        if not self._files.exists(self._state_path(index_dir, version)):
            raise InputError(f"There is no suffix index at {index_dir}.")
        self._state = _IndexState(
            **json.loads(self._files.read_text(self._state_path(index_dir, version)))
        )

    @classmethod
    def create(
        cls,
        index_dir: str,
        sample_docs: DataFrame,
        capacity_bytes: int,
        window: int = WINDOW_BYTES,
    ) -> "SuffixIndex":
        """Create an empty index sized for about ``capacity_bytes`` of text, using ``sample_docs`` to balance shards."""
        if not ANCHOR_BYTES < window <= MAX_WINDOW:
            raise InputError(
                f"The window must have {ANCHOR_BYTES + 1} to {MAX_WINDOW} bytes."
            )
        spark = sample_docs.sparkSession
        shard_count = SHARDS_PER_BUCKET * compute_task_count(
            spark, capacity_bytes, BUCKET_BYTES
        )
        state = _IndexState(
            window,
            shard_count,
            compute_bucket_count(spark, shard_count, SHARDS_PER_BUCKET),
            _find_hot_anchor_hashes(sample_docs),
        )
        if not FileSystemClient(spark).create_whole(
            cls._state_path(index_dir, 0), json.dumps(asdict(state))
        ):
            raise InputError(f"There is already a suffix index at {index_dir}.")
        return cls(spark, index_dir)

    @staticmethod
    def _state_path(index_dir: str, batches: int) -> str:
        return join(index_dir, f"index-{batches:06d}.json")

    @property
    def levels(self) -> dict[str, int]:
        """The active levels, oldest first, as a mapping of relative path to bytes of indexed text."""
        return {f"{name}/kind=level": size for name, size in self._state.levels}

    def match(self, docs: DataFrame) -> DataFrame:
        """Return spans (``doc_id``, ``start``, ``end``) that duplicate indexed text or earlier text in the batch."""
        return self._scan(corpus.texts(docs), f"probe-{uuid4().hex}", merging=None)

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return its duplicate spans, as in ``match``. A failed call leaves the index unchanged."""
        docs, state = corpus.texts(docs), self._state
        retained_levels = list(state.levels)
        levels_to_merge = []
        merged_bytes = corpus.count_text_bytes(docs)
        while retained_levels and retained_levels[-1][1] <= _LEVEL_RATIO * merged_bytes:
            level, size = retained_levels.pop()
            levels_to_merge.append(level)
            merged_bytes += size
        level_name = f"batch-{state.batches + 1:06d}-{uuid4().hex[:8]}"
        duplicate_spans = self._scan(docs, level_name, levels_to_merge)
        new_state = replace(
            state,
            batches=state.batches + 1,
            levels=[*retained_levels, (level_name, merged_bytes)],
        )
        if not self._files.create_whole(
            self._state_path(self._folder, new_state.batches),
            json.dumps(asdict(new_state)),
        ):
            raise ConcurrentWriteError(
                f"Another job added a batch to {self._folder} first."
            )
        self._state = new_state
        return duplicate_spans

    def _scan(
        self, docs: DataFrame, output_name: str, merging: list[str] | None
    ) -> DataFrame:
        """Write and return the batch's duplicate spans.

        Unless ``merging`` is None, also write the batch's suffix array merged with the levels listed in ``merging``.
        """
        window = self._state.window
        shard_count = self._state.shards
        bucket_count = self._state.buckets
        sampler = MinimizerSampler(window, np.array(self._state.common, np.int64))
        emit = partial(_emit_entries, sampler, shard_count)
        forward = partial(_forward_entries, window, shard_count)
        entries = parcels.map_and_route(emit, docs, shard_count, forward)
        scan_shard = partial(_scan_shard, window, merging is not None)
        paths = {
            level: join(self._folder, level, "kind=level")
            for level, _ in self._state.levels
        }
        paths = {
            level: path for level, path in paths.items() if self._files.exists(path)
        }
        with eager_shuffle_cleanup(self._spark), ExitStack() as stack:
            if paths:
                levels = stack.enter_context(
                    bucketed_parts(
                        self._spark, paths, _LEVEL_SCHEMA, "shard", bucket_count
                    )
                )
                level_kind = when(col("part").isin(merging or []), "merging").otherwise(
                    "staying"
                )
                scanned = parcels.cogroup_shards(
                    levels.withColumn("kind", level_kind), entries, scan_shard
                )
            else:
                scanned = parcels.map_shards(
                    entries.repartition(bucket_count, "shard"), scan_shard
                )
            write_bucketed(
                scanned,
                join(self._folder, output_name),
                "shard",
                bucket_count,
                partition_by="kind",
            )
        span_paths = filter(
            self._files.exists, [join(self._folder, output_name, "kind=spans")]
        )
        return spans.messages_to_span_rows(
            self._spark.read.schema(_LEVEL_SCHEMA).parquet(*map(literal, span_paths))
        )


def _find_hot_anchor_hashes(docs: DataFrame) -> list[int]:
    """Return the hashes of anchor-length strings that are frequent enough to cause shard skew."""
    stride = _PROBE_STRIDE
    last_start = f"octet_length(data) - {ANCHOR_BYTES - 1}"
    probes = (
        docs.selectExpr(
            "CAST(text AS binary) AS data",
            f"CAST(pmod(xxhash64(doc_id), {stride}) AS int) + 1 AS phase",
        )
        .filter(f"phase <= {last_start}")
        .selectExpr(
            f"explode(transform(sequence(phase, {last_start}, {stride}), at -> substr(data, at, {ANCHOR_BYTES})))"
        )
    )
    anchor_counts = probes.groupBy("col").count().filter(col("count") >= _MIN_PROBES)
    with eager_shuffle_cleanup(docs.sparkSession):
        hot_anchors = b"".join(
            row.col
            for row in anchor_counts.orderBy(desc("count"), "col").take(
                _MAX_HOT_ANCHORS
            )
        )
    return suffix_arrays.compute_anchor_hashes(np.frombuffer(hot_anchors, np.uint8))[
        ::ANCHOR_BYTES
    ].tolist()


def _forward_entries(
    window: int,
    shard_count: int,
    shards: np.ndarray,
    kind: str,
    entries: parcels.Records,
) -> Iterator[pa.RecordBatch]:
    """Route distinct entries to their shards. Resolve duplicates locally and send their spans to an arbitrary shard."""
    is_duplicate = suffix_arrays.flag_duplicate_entries(entries)
    if is_duplicate.any():
        duplicate_spans = extension.get_covered_spans(entries, is_duplicate, window)
        yield parcels.build_message(
            duplicate_spans["doc_id"].sum() % shard_count, "spans", duplicate_spans
        )
    distinct_entries = parcels.select(entries, ~is_duplicate)
    entries.clear()
    yield parcels.partition_records(shards[~is_duplicate], kind, distinct_entries)


def _emit_entries(
    sampler: MinimizerSampler, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_size(
        sampler.entries(batches), parcels.size, _ENTRIES_PER_CHUNK
    ):
        entries = parcels.concat(chunk)
        chunk.clear()
        yield from _forward_entries(
            sampler.window,
            shards,
            entries.pop("hash") % np.uint64(shards),
            "entries",
            entries,
        )


def _scan_shard(
    window: int, inserting: bool, delivery: parcels.ShardInbox
) -> Iterator[pa.RecordBatch]:
    yield from delivery.unopened("spans")
    arrays = list(delivery.each("merging"))
    if entries := delivery.all("entries"):
        entries = suffix_arrays.build_suffix_array(entries, window)
        duplicate_spans, entries = suffix_arrays.scan_for_repeats(
            entries, [*delivery.each("staying"), *arrays], window
        )
        yield parcels.build_message(delivery.shard, "spans", duplicate_spans)
        arrays.append(entries)
    if inserting and arrays:
        merged_level = reduce(
            partial(suffix_arrays.merge, window=window),
            sorted(arrays, key=parcels.size),
        )
        yield parcels.build_message(delivery.shard, "level", merged_level)


def remove_byte_spans(docs: DataFrame, duplicate_spans: DataFrame) -> DataFrame:
    """Remove spans from each document and return its ``n_bytes``, merged ``removed`` spans and ``kept`` bytes.

    ``kept`` is binary because a span may end inside a multi-byte character.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = get_bytes_and_offsets(batch["text"])
            removed, keep_mask, kept_offsets = spans.apply_removal_spans(
                batch["spans"], offsets
            )
            kept_bytes = split_at_offsets(data[keep_mask], kept_offsets).cast(
                pa.binary()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "removed": removed,
                    "kept": kept_bytes,
                }
            )

    schema = f"doc_id long, n_bytes long, removed {spans.SPAN_LIST_TYPE}, kept binary"
    return spans.with_spans(corpus.texts(docs), duplicate_spans).mapInArrow(
        remove_spans, schema
    )


def _split_by_id_range(docs: DataFrame, batches: int) -> list[DataFrame]:
    """Split documents into ascending id ranges with similar row counts. The boundaries do not affect deduplication."""
    quantiles = [i / batches for i in range(batches)]
    bounds = sorted(
        set((docs.agg(percentile_approx("doc_id", quantiles)).first()[0] or [])[1:])
    )
    lower_filters = [lit(True), *[col("doc_id") > bound for bound in bounds]]
    upper_filters = [*[col("doc_id") <= bound for bound in bounds], lit(True)]
    return [
        docs.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, batches: int = 4
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs earlier in the corpus.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same document; the two
    may overlap. Substrings are matched against the original input and never span documents. Texts that are null, empty
    or shorter than the window are unchanged, and the first of several identical texts is retained. The result has the
    schema of ``remove_byte_spans`` and does not depend on the number of ``batches`` used to build the temporary index.

    Texts are never truncated. Rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored regardless of name. Empty input returns no rows.
    """
    docs = corpus.texts(docs)
    scratch = ScratchDirectory(docs.sparkSession)
    index = SuffixIndex.create(
        scratch.path, docs, corpus.count_text_bytes(docs), window
    )
    *earlier_batches, last_batch = _split_by_id_range(docs, batches)
    span_dfs = []
    for batch in earlier_batches:
        previous_levels = index.levels
        span_dfs.append(index.add(batch))
        for compacted_level in previous_levels.keys() - index.levels.keys():
            scratch.discard(compacted_level)
    span_dfs.append(index.match(last_batch))
    for level in index.levels:
        scratch.discard(level)
    return remove_byte_spans(docs, reduce(DataFrame.union, span_dfs))
