"""Extend anchor matches in both directions to find exactly which surrounding windows duplicate earlier ones.

A *site* is one occurrence of an anchor, together with the surrounding symbols (bytes or words). Its columns are:

- ``doc_id`` and ``offset``: the start position of the anchor.
- ``near`` and ``far``: the site covers the windows that start between ``near`` and ``far`` symbols before the anchor.

Two sites share a window if their match extends far enough left and right. Sorting the sites by right context, and again
by left context, gives the match lengths between adjacent sites without enumerating pairs.
"""

import numpy as np

from starsift.llm.arrays import rows_to_byte_strings, changes, runs
from starsift.llm.parcels import Records
from starsift.llm.spans import merge_spans


def rank_by_corpus_position(sites: Records) -> np.ndarray:
    """Return the 1-based dense rank of each site, ordered by ``doc_id`` and ``offset``."""
    order = np.lexsort((sites["offset"], sites["doc_id"]))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(changes(sites["doc_id"][order], sites["offset"][order]))
    return ranks


def has_earlier_duplicate(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the items that share a key with an item of lower rank."""
    order = np.argsort(keys)
    starts, counts = runs(keys[order])
    ordered_ranks = ranks[order]
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = ordered_ranks > np.repeat(
        np.minimum.reduceat(ordered_ranks, starts), counts
    )
    return is_duplicate


def get_covered_spans(sites: Records, selected: np.ndarray, window: int) -> Records:
    """Return the merged spans covered by the selected sites' windows. A site's windows all overlap at its anchor."""
    offsets = sites["offset"][selected].astype(np.int64)
    return merge_spans(
        sites["doc_id"][selected],
        offsets - sites["far"][selected],
        offsets - sites["near"][selected] + window,
    )


def _compute_lcp_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length between each sorted row and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1).astype(np.int16)


def extend(
    sites: Records, context: np.ndarray, ranks: np.ndarray, window: int
) -> tuple[Records, np.ndarray]:
    """Return the spans of windows that also occur at a site of lower rank, and a mask of fully duplicated sites.

    The last ``window`` columns of ``context`` hold each site's symbols starting at its anchor, and the sites must be
    sorted by them. The earlier columns hold the left context. Symbols outside a site's windows may have any value.
    """
    max_lead = context.shape[1] - window
    right_lcp = _compute_lcp_lengths(context[:, max_lead:])
    same_anchor = right_lcp >= window - max_lead
    candidates = np.flatnonzero(same_anchor | np.roll(same_anchor, -1))
    right_lcp = right_lcp[candidates]
    ranks = ranks[candidates]
    near = sites["near"][candidates]
    far = sites["far"][candidates]

    left_context = context[candidates, :max_lead][:, ::-1]
    left_order = np.argsort(rows_to_byte_strings(left_context))
    left_lcp = _compute_lcp_lengths(left_context[left_order])
    left_positions = np.argsort(left_order)

    nearest, farthest, duplicate_counts = (
        np.zeros(len(context), np.int16) for _ in range(3)
    )
    for lead in range(max_lead + 1):
        active = np.flatnonzero((near <= lead) & (lead <= far))
        right_group = np.cumsum(right_lcp < window - lead)[active]
        left_group = np.cumsum(left_lcp < lead)[left_positions[active]]
        duplicates = candidates[
            active[
                has_earlier_duplicate(
                    right_group * (len(candidates) + 1) + left_group, ranks[active]
                )
            ]
        ]
        nearest[duplicates[duplicate_counts[duplicates] == 0]] = lead
        farthest[duplicates] = lead
        duplicate_counts[duplicates] += 1
    spans = get_covered_spans(
        sites | {"near": nearest, "far": farthest}, duplicate_counts > 0, window
    )
    return spans, duplicate_counts > sites["far"] - sites["near"]
