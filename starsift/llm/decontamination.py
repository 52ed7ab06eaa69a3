"""Detect benchmark contamination in training documents using spaced seeds, tolerating word substitutions.

A spaced seed is defined by a mask such as ``11011``: words at the ones are hashed and words at the zeros are ignored.
The masks are chosen so that, wherever the allowed substitutions fall in a window, at least one mask avoids them at some
offset. Documents and benchmark items are joined on the seed hash, and each hit is verified by comparing its context.

A fixed-size Bloom filter over the benchmark's seed hashes prunes most of the corpus before the join. A more saturated
filter produces more false positives but does not change the result.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    lit,
    pmod,
    sha2,
    to_json,
    unhex,
)

from starsift.errors import InputError
from starsift.llm import corpus
from starsift.llm.staging import stage
from starsift.llm.words import Words, hash_word_sequences, slice_batches
from starsift.operators.joins import BROADCAST_BYTES, fits_broadcast
from starsift.sources.parquet import require_columns

# Number of 64-bit blocks in the Bloom filter. Each hash sets two bits in a single block.
FILTER_CELLS = 1 << 20

_HITS = "id long, mask int, seed long, position int, before int, after int, length int, context array<long>"
_ALL_ITEMS = "array_sort(array_distinct(flatten(collect_list(item_ids))))"


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``window`` consecutive words match a benchmark item with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items shorter than ``least_words`` are ignored because
    they are too short to indicate leakage.
    """

    window: int = 13
    substitutions: int = 2
    least_words: int = 8
    masks: tuple[str, ...] = ("1111111", "1110010111", "11001110011")

    def __post_init__(self):
        if (
            max(map(len, self.masks)) > self.window
            or min(map(len, self.masks)) > self.least_words
        ):
            raise InputError(
                "Every mask must fit into the window, and one into the shortest item."
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.steps
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise InputError(
                    f"The masks would miss a window with substitutions at {substituted}."
                )

    @property
    def steps(self) -> list[list[int]]:
        """Offsets of the words hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def _compute_bloom_mask(seeds: np.ndarray) -> np.ndarray:
    return 1 << (seeds >> 40 & 63) | 1 << (seeds >> 46 & 63)


def _build_seed_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the seeds. Aggregation runs in Spark, so at most one row per block is collected."""
    bits_sql = (
        "shiftleft(1L, int(seed >> 40 & 63)) | shiftleft(1L, int(seed >> 46 & 63))"
    )
    blocks = (
        seeds.groupBy(pmod("seed", lit(FILTER_CELLS)).alias("cell"))
        .agg(expr(f"bit_or({bits_sql})"))
        .toArrow()
    )
    bloom_filter = np.zeros(FILTER_CELLS, np.int64)
    bloom_filter[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bloom_filter


def _extract_seeds(
    overlap: OverlapConfig, wanted: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each seed with the hashes of its context words, applying the ``wanted`` Bloom filter if one is given."""
    for batch in slice_batches(batches):
        words = Words.of_letters(batch["text"])
        hashes = words.hashes()
        width = overlap.reach + overlap.window
        context_windows = sliding_window_view(
            np.pad(hashes.view(np.int64), (overlap.reach, overlap.window)), width
        )
        for mask_index, offsets in enumerate(overlap.steps):
            seeds = hash_word_sequences(hashes, offsets).view(np.int64)
            indices = np.arange(len(seeds))
            if wanted is not None:
                blocks = wanted.value[seeds & (len(wanted.value) - 1)]
                indices = np.flatnonzero(blocks)
                indices = indices[
                    _compute_bloom_mask(seeds[indices]) & ~blocks[indices] == 0
                ]
            row_indices = np.searchsorted(words.first, indices, "right") - 1
            in_bounds = indices + offsets[-1] < words.first[row_indices + 1]
            indices = indices[in_bounds]
            row_indices = row_indices[in_bounds]
            positions = indices - words.first[row_indices]
            lengths = words.counts()[row_indices]
            context = pa.FixedSizeListArray.from_arrays(
                context_windows[indices].ravel(), width
            ).cast(pa.list_(pa.int64()))
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_indices),
                    "mask": np.full(len(indices), mask_index, np.int32),
                    "seed": seeds[indices],
                    "position": positions.astype(np.int32),
                    "before": np.minimum(positions, overlap.reach).astype(np.int32),
                    "after": np.minimum(lengths - positions, overlap.window).astype(
                        np.int32
                    ),
                    "length": np.minimum(lengths, overlap.window).astype(np.int32),
                    "context": context,
                }
            )


def _find_verified_windows(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the overlapping windows, one row per matched ``item_set``, and a lookup of each set's ``item_ids``."""
    items = require_columns(benchmark, ["item_id", "text"], "The benchmark").filter(
        "text IS NOT NULL"
    )
    items = items.selectExpr("CAST(item_id AS long) AS id", "text").mapInArrow(
        partial(_extract_seeds, overlap, None), _HITS
    )
    # Items built from the same template share the context of most seeds, so group them to join each context only once.
    context_cols = [
        col(name).alias(f"item_{name}")
        for name in ("before", "after", "length", "context")
    ]
    eligible = items.filter(col("length") >= min(overlap.least_words, overlap.window))
    items = eligible.groupBy("mask", "seed", *context_cols).agg(
        array_sort(collect_set("id")).alias("item_ids")
    )
    # Replace the ids with a digest until the hits are verified, so row size does not grow with the number of items.
    items = stage(items.withColumn("item_set", unhex(sha2(to_json("item_ids"), 256))))
    item_sets = stage(items.select("item_set", "item_ids").distinct())
    items = items.drop("item_ids")
    memberships = item_sets.select("item_set", explode_outer("item_ids"))
    item_sets = (
        broadcast(item_sets) if fits_broadcast(memberships) else item_sets.hint("merge")
    )

    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_seed_bloom_filter(items)
    )
    hits = (
        corpus.texts(docs)
        .withColumnRenamed("doc_id", "id")
        .mapInArrow(partial(_extract_seeds, overlap, bloom_filter), _HITS)
    )
    row_bytes = 8 * (overlap.reach + overlap.window + 16)
    items = (
        broadcast(items)
        if items.count() * row_bytes <= BROADCAST_BYTES
        else items.hint("merge")
    )

    # ``differing`` is a bitmask of mismatched context words. ``lead`` is how far before the hit a matching window starts.
    leads_sql = f"""filter(sequence(0, least(before, item_before)), lead ->
        item_length - lead <= least(after, item_after)
        AND bit_count(shiftright(differing, {overlap.reach} - lead) & (shiftleft(1L, item_length) - 1))
            <= if(item_length = {overlap.window}, {overlap.substitutions}, 0))"""
    mismatch_sql = " + ".join(
        f"if(context[{i}] = item_context[{i}], 0L, {1 << i}L)"
        for i in range(overlap.reach + overlap.window)
    )
    candidates = hits.join(items, ["mask", "seed"]).withColumn(
        "differing", expr(mismatch_sql)
    )
    windows = candidates.withColumn("lead", explode(expr(leads_sql))).selectExpr(
        "id AS doc_id",
        "position - lead AS start",
        "position - lead + item_length AS end",
        "item_set",
    )
    return windows.distinct(), item_sets


def find_overlapping_windows(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each window that overlaps a benchmark item: ``doc_id``, word offsets ``start`` and ``end``, ``item_id``.

    A window has one row per matched item, or a single row with a null ``item_id`` if no matched item has an id.
    """
    windows, item_sets = _find_verified_windows(docs, benchmark, overlap)
    matches = (
        windows.join(item_sets, "item_set")
        .groupBy("doc_id", "start", "end")
        .agg(expr(_ALL_ITEMS).alias("item_id"))
    )
    return matches.withColumn("item_id", explode_outer("item_id"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched ``item_ids`` and overlap word count (``n_overlapping``).

    Matching ignores case and punctuation. Null and empty texts on either side never match. Each matched item is listed
    once, even if other items contain the same words. An item with a null id flags the document but is not listed. If
    the benchmark is empty, no document is flagged.

    Texts are never truncated. Documents with a null id are dropped and the rest are deduplicated by id. Other columns
    are ignored regardless of name, and empty input returns no rows.
    """
    windows, item_sets = _find_verified_windows(docs, benchmark, overlap)
    # The windows are sorted, so each one adds only the words not covered by earlier windows.
    coverage_sql = """aggregate(array_sort(collect_set(struct(start, end))), struct(0L AS words, 0 AS reached),
        (so_far, next) -> struct(
            so_far.words + greatest(next.end - greatest(next.start, so_far.reached), 0) AS words,
            greatest(next.end, so_far.reached) AS reached)).words"""
    matches = windows.groupBy("doc_id").agg(
        collect_set("item_set").alias("sets"), expr(coverage_sql).alias("n_overlapping")
    )
    matches = matches.select(
        "doc_id", "n_overlapping", explode("sets").alias("item_set")
    ).join(item_sets, "item_set")
    contaminated_docs = matches.groupBy("doc_id", "n_overlapping").agg(
        expr(_ALL_ITEMS).alias("item_ids")
    )
    doc_ids = docs.selectExpr("CAST(doc_id AS long) AS doc_id").dropna().distinct()
    return corpus.join_on_doc_id(doc_ids, contaminated_docs, "left").selectExpr(
        "doc_id",
        "n_overlapping IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(n_overlapping, 0) AS n_overlapping",
    )
