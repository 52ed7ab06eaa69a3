"""Deduplicate word sequences using difference-cover anchors.

A difference cover modulo p is a set of residues whose pairwise differences include every residue. For any two copies
of a passage, some shift smaller than p moves both start positions into the cover. It is therefore enough to hash an
anchor of ``window - p + 1`` words at cover positions only: two equal windows always contain an equal anchor at the
same relative offset.

1. Hash and group the anchors to find those that occur more than once.
2. Fetch the surrounding words for those anchors only, and extend matches in both directions (see ``extension``).
   Extension compares the actual words, so a hash collision costs time but never changes the result.

Duplicates are combined map-side before both shuffles. Anchors that are still very frequent, such as a line of
boilerplate surrounded by varying text, are partitioned by window hash to avoid skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc, flatten

from starsift.errors import InputError
from starsift.llm import corpus, extension, parcels, spans
from starsift.llm.arrays import (
    rows_to_byte_strings,
    find_sorted_indices,
    mix64,
    concat_ranges,
    runs,
)
from starsift.llm.parcels import Records
from starsift.llm.staging import stage, compute_task_count
from starsift.llm.words import Words, chunk_by_size, hash_word_sequences, slice_batches

SHARD_BYTES = 3 << 20

# Anchors with at least this many occurrences are hot keys and are spread across shards. The cap on the number of hot
# anchors affects only load balancing, never the result.
HOT_OCCURRENCES = 1_000
_MAX_HOT_ANCHORS = 500_000

_ANCHORS_PER_BUNDLE = 1_000_000
_SITES_PER_BUNDLE = 120_000

# Each row holds either the offsets of a document's shared anchors, or a hot anchor and its occurrence count.
_SHARED = pa.schema(
    {
        "doc_id": pa.int64(),
        "offsets": pa.list_(pa.int32()),
        "hot": pa.int64(),
        "count": pa.int64(),
    }
)


@dataclass(frozen=True)
class DifferenceCover:
    """Anchor sampling scheme for ``window``-word windows. Anchors start at offsets in ``residues`` modulo ``period``."""

    window: int = 20
    period: int = 13
    residues: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self):
        if not 2 <= self.period <= self.window <= 255:
            raise InputError(
                "The period must be at least 2 and at most the window, which has up to 255 words."
            )
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            < self.period
        ):
            raise InputError(
                f"{self.residues} is no difference cover modulo {self.period}."
            )

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def holds(self, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the word offsets that are in the cover."""
        return np.isin(np.arange(self.period), np.mod(self.residues, self.period))[
            offsets % self.period
        ]


def _keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Build keys with the shard ID in the upper 32 bits and a hash that distinguishes them within it in the lower 32."""
    shift = np.uint64(32)
    return (
        ((hashes >> shift) * np.uint64(shards)) >> shift << shift
        | hashes & np.uint64(0xFFFFFFFF)
    ).view(np.int64)


def _extract_anchors(
    cover: DifferenceCover, shards: int, batch: pa.RecordBatch
) -> Records:
    words = Words.between_spaces(batch["text"])
    word_counts = words.counts()
    position_counts = np.where(
        word_counts >= cover.window, word_counts - cover.anchor_words + 1, 0
    )
    offsets = np.flatnonzero(cover.holds(np.arange(position_counts.max())))
    anchors_per_doc = np.searchsorted(offsets, position_counts)
    offsets = offsets[concat_ranges(np.zeros_like(anchors_per_doc), anchors_per_doc)]
    hashes = hash_word_sequences(
        words.hashes(),
        range(cover.anchor_words),
        np.repeat(words.first[:-1], anchors_per_doc) + offsets,
    )
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), anchors_per_doc)
    return {
        "key": _keys(hashes, shards),
        "doc_id": doc_ids,
        "offset": offsets.astype(np.int32),
    }


def _emit_anchors(
    cover: DifferenceCover, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each distinct anchor once to its shard. Duplicates are known to be shared and are partitioned by document."""
    for chunk in chunk_by_size(
        map(partial(_extract_anchors, cover, shards), slice_batches(batches)),
        parcels.size,
        _ANCHORS_PER_BUNDLE,
    ):
        anchors = parcels.concat(chunk)
        chunk.clear()
        keys = anchors.pop("key")
        order = np.argsort(keys)
        starts, lengths = runs(keys[order])
        counts = np.zeros(len(keys), np.int32)
        counts[order[starts]] = lengths
        duplicates = parcels.select(anchors, counts == 0)
        yield parcels.partition_records(
            mix64(duplicates["doc_id"].view(np.uint64)) % np.uint64(shards),
            "shared",
            duplicates,
        )
        distinct = parcels.select(
            anchors | {"hash": keys.astype(np.uint32), "count": counts}, counts > 0
        )
        yield parcels.partition_records(keys[counts > 0] >> 32, "anchors", distinct)


def _find_shared_anchors(delivery: parcels.ShardInbox) -> Iterator[pa.RecordBatch]:
    shared_batches = list(delivery.each("shared"))
    if anchors := delivery.all("anchors"):
        hashes, group_ids = np.unique(anchors.pop("hash"), return_inverse=True)
        counts = np.bincount(group_ids, anchors.pop("count")).astype(np.int64)
        shared_batches.append(parcels.select(anchors, counts[group_ids] > 1))
        hot_indices = np.flatnonzero(counts >= HOT_OCCURRENCES)
        nulls = [None] * len(hot_indices)
        hot_keys = delivery.shard << 32 | hashes[hot_indices].astype(np.int64)
        yield pa.record_batch(
            [nulls, nulls, hot_keys, counts[hot_indices]], schema=_SHARED
        )
    shared = parcels.concat(shared_batches)
    shared = parcels.select(shared, np.argsort(shared["doc_id"]))
    starts, _ = runs(shared["doc_id"])
    offsets = pa.ListArray.from_arrays(
        np.append(starts, parcels.size(shared)).astype(np.int32), shared["offset"]
    )
    nulls = pa.nulls(len(starts), pa.int64())
    yield pa.record_batch(
        [shared["doc_id"][starts], offsets, nulls, nulls], schema=_SHARED
    )


def _extract_sites(
    cover: DifferenceCover, shards: int, hot_keys: np.ndarray, batch: pa.RecordBatch
) -> Records:
    """Build a site for each shared anchor, with the ``text`` of all windows that contain it."""
    words = Words.between_spaces(batch["text"])
    hashes = words.hashes()
    doc_indices = words.owners()
    offset_lists = batch["offsets"]
    anchors = (
        np.repeat(words.first[:-1], offset_lists.value_lengths().to_numpy())
        + offset_lists.flatten().to_numpy()
    )
    keys = _keys(
        hash_word_sequences(hashes, range(cover.anchor_words), anchors), shards
    )
    first_start = np.maximum(
        anchors - cover.period + 1, words.first[doc_indices[anchors]]
    )
    last_start = np.minimum(
        anchors, words.first[doc_indices[anchors] + 1] - cover.window
    )

    # To avoid skew, each window around a hot anchor becomes its own site. Keying it by the hash of the full window
    # still sends duplicates to the same shard.
    is_hot = find_sorted_indices(hot_keys, keys) >= 0
    hot_windows = np.unique(
        concat_ranges(first_start[is_hot], last_start[is_hot] - first_start[is_hot] + 1)
    )
    anchors, first_start, last_start = (
        np.concatenate([values[~is_hot], hot_windows])
        for values in (anchors, first_start, last_start)
    )
    keys = np.concatenate(
        [
            keys[~is_hot],
            _keys(
                hash_word_sequences(hashes, range(cover.window), hot_windows), shards
            ),
        ]
    )

    data = words.data.tobytes()
    byte_ranges = zip(
        words.starts[first_start].tolist(),
        words.ends[last_start + cover.window - 1].tolist(),
    )
    return {
        "shard": keys >> 32,
        "doc_id": batch["doc_id"].to_numpy()[doc_indices[anchors]],
        "offset": (anchors - words.first[doc_indices[anchors]]).astype(np.int32),
        "near": (anchors - last_start).astype(np.uint8),
        "far": (anchors - first_start).astype(np.uint8),
        "text": pa.array(
            [data[start:end] for start, end in byte_ranges], pa.large_binary()
        ),
    }


def _deduplicate_sites(sites: Records, window: int) -> tuple[Records, Records]:
    """Return the first occurrence of each distinct site, and the spans covered by the duplicates."""
    codes = sites["text"].dictionary_encode().indices.to_numpy().astype(np.int64)
    is_duplicate = extension.has_earlier_duplicate(
        codes * 256 + sites["far"], extension.rank_by_corpus_position(sites)
    )
    return parcels.select(sites, ~is_duplicate), extension.get_covered_spans(
        sites, is_duplicate, window
    )


def _forward_sites(
    window: int, shard_count: int, shards: np.ndarray, kind: str, sites: Records
) -> Iterator[pa.RecordBatch]:
    """Route distinct sites to their shards. Duplicates are resolved locally and sent as spans to an arbitrary shard."""
    distinct, duplicate_spans = _deduplicate_sites(sites | {"shard": shards}, window)
    sites.clear()
    if parcels.size(duplicate_spans):
        yield parcels.build_message(
            duplicate_spans["doc_id"].sum() % shard_count, "spans", duplicate_spans
        )
    yield parcels.partition_records(distinct.pop("shard"), kind, distinct)


def _emit_sites(
    cover: DifferenceCover,
    shards: int,
    hot_keys: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    site_batches = map(
        partial(_extract_sites, cover, shards, hot_keys), slice_batches(batches)
    )
    for chunk in chunk_by_size(site_batches, parcels.size, _SITES_PER_BUNDLE):
        sites = parcels.concat(chunk)
        chunk.clear()
        yield from _forward_sites(
            cover.window, shards, sites.pop("shard"), "sites", sites
        )


def _extend_sites(
    cover: DifferenceCover, delivery: parcels.ShardInbox
) -> Iterator[pa.RecordBatch]:
    yield from map(pa.record_batch, delivery.each("spans"))
    if sites := delivery.all("sites"):
        sites, duplicate_spans = _deduplicate_sites(sites, cover.window)
        yield pa.record_batch(duplicate_spans)
        words = Words.between_spaces(sites.pop("text"))
        max_lookback = cover.period - 1
        context = np.zeros((parcels.size(sites), max_lookback + cover.window), np.int32)
        row_starts = (
            np.arange(len(context)) * context.shape[1] + max_lookback - sites["far"]
        )
        context.reshape(-1)[concat_ranges(row_starts, words.counts())] = (
            words.strings().dictionary_encode().indices.to_numpy()
        )
        order = np.argsort(rows_to_byte_strings(context[:, max_lookback:]))
        sites = parcels.select(sites, order)
        yield pa.record_batch(
            extension.extend(
                sites,
                context[order],
                extension.rank_by_corpus_position(sites),
                cover.window,
            )[0]
        )


def _find_repeated_spans(docs: DataFrame, cover: DifferenceCover) -> DataFrame:
    spark = docs.sparkSession
    num_shards = 4 * compute_task_count(
        spark, corpus.count_text_bytes(docs), 4 * SHARD_BYTES
    )
    anchors = parcels.map_and_route(
        partial(_emit_anchors, cover, num_shards), docs, num_shards
    )
    shared_anchors = stage(parcels.map_shards(anchors, _find_shared_anchors, _SHARED))
    hot_anchors = (
        shared_anchors.filter("hot IS NOT NULL")
        .orderBy(desc("count"), "hot")
        .select("hot")
        .limit(_MAX_HOT_ANCHORS)
    )
    hot_keys = np.sort(hot_anchors.toArrow()["hot"].to_numpy())

    offsets_by_doc = shared_anchors.groupBy("doc_id").agg(
        flatten(collect_list("offsets")).alias("offsets")
    )
    emit_fn = partial(_emit_sites, cover, num_shards, hot_keys)
    forward_fn = partial(_forward_sites, cover.window, num_shards)
    sites = parcels.map_and_route(
        emit_fn, corpus.join_on_doc_id(docs, offsets_by_doc), num_shards, forward_fn
    )
    schema = pa.schema(dict.fromkeys(["doc_id", "start", "end"], pa.int64()))
    return parcels.map_shards(sites, partial(_extend_sites, cover), schema)


def _remove_word_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.between_spaces(batch["text"])
        removed, keep_mask, kept_offsets = spans.apply_removal_spans(
            batch["spans"], words.first
        )
        kept_words = pa.LargeListArray.from_arrays(
            kept_offsets, words.strings().filter(keep_mask)
        )
        kept_text = pc.binary_join(kept_words, pa.scalar(" ", pa.large_string())).cast(
            pa.string()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts(),
                "removed": removed,
                "kept": kept_text,
            }
        )


def remove_repeated_words(
    docs: DataFrame, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every word covered by a window whose word sequence also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. "Earlier" means in a document with a smaller ID, or at a
    smaller offset in the same document. Windows are matched against the original input. Texts that are null, empty or
    shorter than a window have nothing removed, and the first of several identical texts is kept. Returns one row per
    document with ``n_words``, the merged ``removed`` spans as word offsets, and the ``kept`` words joined by single
    spaces.

    Texts are never truncated. Rows with a null ID are dropped, rows with the same ID are deduplicated, other columns
    are ignored regardless of their names, and an empty input produces no rows.
    """
    docs = corpus.texts(docs)
    schema = f"doc_id long, n_words long, removed {spans.SPAN_LIST_TYPE}, kept string"
    return spans.with_spans(docs, _find_repeated_spans(docs, cover)).mapInArrow(
        _remove_word_spans, schema
    )
