"""Sparse suffix arrays: suffix sampling, sorting, merging and scanning for repeats.

Each window of the text selects one anchor, its 16-byte substring with the smallest hash (a minimizer). Equal windows
select the same anchor at the same relative offset, so a long match always appears between suffixes that start at
anchors. Only those suffixes, about one in forty, need sorting. An entry is a site (see ``extension``) that stores the
bytes of its windows as ``context``. An array can therefore be used without the source texts, and matches are decided
by comparing bytes, never hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starsift.llm import extension
from starsift.llm.arrays import (
    GOLDEN_GAMMA,
    rows_to_byte_strings,
    find_sorted_indices,
    mix64,
)
from starsift.llm.parcels import Records, concat, select, size
from starsift.llm.words import split_at_offsets, sliding_uint64, get_bytes_and_offsets

ANCHOR_BYTES = 16
MAX_WINDOW = 255
_PIECE_BYTES = 1 << 16
_FILTER_BITS = 22


def compute_anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Compute a 31-bit hash of every substring of ``ANCHOR_BYTES`` bytes."""
    uint64_values = np.ascontiguousarray(sliding_uint64(data))
    count = max(len(data) - ANCHOR_BYTES + 1, 0)
    hashes = uint64_values[:count] * GOLDEN_GAMMA
    hashes ^= hashes >> np.uint64(29)
    hashes += uint64_values[8 : 8 + count]
    hashes *= GOLDEN_GAMMA
    return hashes >> np.uint64(33)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class MinimizerSampler:
    """Samples suffix array entries at minimizers. A window selects a hash in ``common`` only if it has no alternative."""

    window: int
    common: np.ndarray

    def entries(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        """Yield the entries of all texts one chunk at a time, each with the ``hash`` of its anchor."""
        common_filter = np.zeros(1 << _FILTER_BITS, bool)
        common_filter[self.common % len(common_filter)] = True
        for batch in batches:
            data, offsets = get_bytes_and_offsets(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            for start in range(0, len(data) - self.window + 1, _PIECE_BYTES):
                chunk = data[start : start + _PIECE_BYTES + self.window - 1]
                yield self._entries_of(chunk, offsets - start, doc_ids, common_filter)

    def _entries_of(
        self,
        chunk: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        common_filter: np.ndarray,
    ) -> Records:
        max_lookback = self.window - ANCHOR_BYTES
        hashes = compute_anchor_hashes(chunk).view(np.int64)
        sort_keys = hashes << 24 | np.arange(len(hashes))
        sort_keys[common_filter[hashes & (len(common_filter) - 1)]] |= 1 << 60
        minimizers = _sliding_minimum(sort_keys, max_lookback + 1) & ((1 << 24) - 1)
        for doc_boundary in offsets[(offsets > 0) & (offsets < len(chunk))]:
            minimizers[max(doc_boundary - self.window + 1, 0) : doc_boundary] = -1

        run_bounds = np.flatnonzero(np.diff(minimizers, prepend=-2, append=-2))
        is_within_doc = minimizers[run_bounds[:-1]] >= 0
        first_start = run_bounds[:-1][is_within_doc]
        last_start = run_bounds[1:][is_within_doc] - 1
        anchors = minimizers[first_start]
        near = (anchors - last_start).astype(np.uint8)
        far = (anchors - first_start).astype(np.uint8)

        width = max_lookback + self.window
        context = sliding_window_view(
            np.pad(chunk, (max_lookback, self.window)), width
        )[anchors]
        byte_masks = sliding_window_view(
            np.repeat(np.array([0, 255, 0], np.uint8), width), width
        )
        context &= (
            byte_masks[self.window + far.astype(int)]
            & byte_masks[width + near.astype(int)]
        )
        doc_indices = np.searchsorted(offsets, anchors, "right") - 1
        locations = {
            "doc_id": doc_ids[doc_indices],
            "offset": (anchors - offsets[doc_indices]).astype(np.int32),
        }
        return locations | {
            "near": near,
            "far": far,
            "context": context,
            "hash": mix64(hashes[anchors].view(np.uint64)),
        }


def flag_duplicate_entries(entries: Records) -> np.ndarray:
    """Return a mask of the entries whose windows are identical to those of an earlier entry in the corpus."""
    context = entries["context"]
    rows = split_at_offsets(
        context.reshape(-1), np.arange(len(context) + 1) * context.shape[1]
    )
    codes = rows.dictionary_encode().indices.to_numpy().astype(np.int64)
    keys = (codes * 256 + entries["near"]) * 256 + entries["far"]
    return extension.has_earlier_duplicate(
        keys, extension.rank_by_corpus_position(entries)
    )


def get_suffix_prefixes(
    entries: Records, window: int, length: int | None = None
) -> np.ndarray:
    """Return the first ``length`` bytes of each entry's suffix, defaulting to all bytes covered by its windows."""
    return rows_to_byte_strings(entries["context"][:, -window:][:, :length])


def build_suffix_array(entries: Records, window: int) -> Records:
    """Build a suffix array by sorting the entries by suffix."""
    return select(entries, np.argsort(get_suffix_prefixes(entries, window)))


def merge(older: Records, newer: Records, window: int) -> Records:
    """Merge two suffix arrays without re-sorting."""
    insert_positions = np.searchsorted(
        get_suffix_prefixes(older, window), get_suffix_prefixes(newer, window), "right"
    )
    order = np.insert(
        np.arange(size(older)), insert_positions, np.arange(size(newer)) + size(older)
    )
    return select(concat([older, newer]), order)


def scan_for_repeats(
    suffix_array: Records, levels: Iterable[Records], window: int
) -> tuple[Records, Records]:
    """Merge-scan a batch's suffix array against itself and the suffix arrays of earlier text.

    Returns the spans of the batch that repeat earlier windows, and its suffix array without the entries that
    contribute no new window.
    """
    anchors = get_suffix_prefixes(suffix_array, window, ANCHOR_BYTES)
    merged = suffix_array | {"rank": extension.rank_by_corpus_position(suffix_array)}
    for level in levels:
        candidates = select(
            level,
            find_sorted_indices(
                anchors, get_suffix_prefixes(level, window, ANCHOR_BYTES)
            )
            >= 0,
        )
        merged = merge(
            candidates | {"rank": np.zeros(size(candidates), np.int64)}, merged, window
        )
    ranks = merged.pop("rank")
    spans, is_redundant = extension.extend(merged, merged["context"], ranks, window)
    return spans, select(merged, (ranks > 0) & ~is_redundant)
