"""Weighted shingling and ProbMinHash signatures for estimating probability Jaccard similarity.

For weights x and y the similarity is the sum over shared elements i of 1 / sum_j max(x_j / x_i, y_j / y_i) (Moulton and
Jiang, 2018). It is scale-invariant and equals the Jaccard index when no shingle repeats.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starsift.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges, runs
from starsift.llm.words import SLICE_ROWS, Words, hash_word_sequences

# Bits available for the shingle hash after reserving the high bits for the text's index within its slice.
_ELEMENT_BITS = np.uint64(64 - (SLICE_ROWS - 1).bit_length())
_MATRIX_CELLS = 2_000_000

# The sorted hashes of a text's distinct shingles, and their counts.
Bag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Shingles:
    """Shingle bags for a slice of texts. Text i spans entries ``first[i]:first[i + 1]`` and always has at least one."""

    elements: np.ndarray
    weights: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Shingles":
        """Build lowercase word n-grams. A text shorter than ``shingle_words``, even if empty, produces one shingle."""
        words = Words.between_spaces(pc.utf8_lower(texts))
        padded_offsets = words.first + shingle_words * np.arange(len(texts) + 1)
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], words.counts())] = words.hashes()
        shingle_counts = np.maximum(words.counts() - shingle_words + 1, 1)
        shingle_hashes = hash_word_sequences(word_hashes, range(shingle_words))[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
        mask = (np.uint64(1) << _ELEMENT_BITS) - np.uint64(1)
        keys = np.sort(
            np.repeat(np.arange(len(texts), dtype=np.uint64), shingle_counts)
            << _ELEMENT_BITS
            | shingle_hashes & mask
        )
        starts, weights = runs(keys)
        offsets = np.searchsorted(
            (keys[starts] >> _ELEMENT_BITS).view(np.int64), np.arange(len(texts) + 1)
        )
        return cls(keys[starts] & mask, weights, offsets)

    def bags(self) -> list[Bag]:
        return [
            (self.elements[start:end], self.weights[start:end])
            for start, end in zip(self.first, self.first[1:])
        ]

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each text's bag."""
        return [
            xxhash.xxh3_128_digest(elements.tobytes() + weights.tobytes())
            for elements, weights in self.bags()
        ]


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return one signature row per text. Two texts match in each register with probability equal to their similarity.

    Each shingle generates arrivals from a Poisson process with rate equal to its weight. Each arrival goes to a random
    register, which keeps the earliest shingle (ProbMinHash1; Ertl, 2020). A shingle stops once its arrival time passes
    the times in all of its text's registers, which in a long text takes one arrival. The number of arrivals drawn for
    the remaining active shingles doubles at each iteration.
    """
    num_texts = len(shingles.first) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    text_indices = np.repeat(np.arange(num_texts), np.diff(shingles.first))
    elements = shingles.elements
    weights = shingles.weights
    last_unit_times = np.zeros(len(text_indices))
    num_drawn = 0
    while len(elements):
        count = max(num_drawn, 1)
        interarrival_times, register_indices = draw_arrivals(
            elements, num_drawn, count, num_registers
        )
        interarrival_times[:, 0] += last_unit_times
        unit_times = (
            np.cumsum(interarrival_times, axis=1) if count > 1 else interarrival_times
        )
        arrival_times = (unit_times / weights[:, None]).ravel()
        flat_indices = (
            register_indices + text_indices[:, None] * num_registers
        ).ravel()
        np.minimum.at(min_times, flat_indices, arrival_times)
        earliest_indices = np.flatnonzero(min_times[flat_indices] == arrival_times)
        signatures[flat_indices[earliest_indices]] = elements[earliest_indices // count]
        stop_times = min_times.reshape(num_texts, num_registers).max(axis=1)
        active = np.flatnonzero(
            arrival_times[count - 1 :: count] < stop_times[text_indices]
        )
        elements = elements[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_unit_times = unit_times[active, -1]
        num_drawn = num_drawn + count
    return signatures.reshape(num_texts, num_registers)


def draw_arrivals(
    elements: np.ndarray, num_drawn: int, count: int, num_registers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw each element's next ``count`` Exp(1) interarrival times and register indices, seeded by the element alone."""
    random_bits = mix64(
        elements[:, None]
        + np.arange(num_drawn + 1, num_drawn + count + 1, dtype=np.uint64)
        * GOLDEN_GAMMA
    )
    uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
    return (
        -np.log(uniform),
        (random_bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24,
    )


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Hashes are seeded by band index so that bands are independent."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for registers in signatures.reshape(len(keys), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys * GOLDEN_GAMMA + registers)
    return keys.view(np.int64)


def probability_jaccard(left: Bag, right: Bag) -> float:
    """Compute the exact probability Jaccard similarity. Sorting by weight ratio resolves every max term in the sum."""
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    order = np.argsort(left[1][left_indices] / right[1][right_indices])
    x = left[1][left_indices[order]]
    y = right[1][right_indices[order]]
    x_suffix_sum = left[1].sum() - (np.cumsum(x) - x)
    y_prefix_sum = right[1].sum() - y.sum() + (np.cumsum(y) - y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def compute_similarity_upper_bounds(bags: list[Bag]) -> np.ndarray:
    """Return a matrix of upper bounds on pairwise bag similarity. The bound is tight when no shingle repeats.

    Merging elements never decreases the similarity. If the shared elements make up fractions a and b of the two bags'
    weights, merging them gives a * b / (a + b - a * b).
    """
    bag_indices = np.repeat(
        np.arange(len(bags)), [len(elements) for elements, _ in bags]
    )
    normalized_weights = np.concatenate(
        [weights / weights.sum() for _, weights in bags]
    )
    elements = np.concatenate([elements for elements, _ in bags])
    order = np.argsort(elements)
    starts, counts = runs(elements[order])
    shared_entries = order[concat_ranges(starts[counts > 1], counts[counts > 1])]
    columns = np.repeat(np.arange((counts > 1).sum()), counts[counts > 1])
    overlap = np.zeros((len(bags), len(bags)))
    chunk_width = max(_MATRIX_CELLS // len(bags), 1)
    for start, length in zip(*runs(columns // chunk_width)):
        chunk_entries = shared_entries[start : start + length]
        chunk_columns = columns[start : start + length] % chunk_width
        matrix = np.zeros((len(bags), chunk_columns[-1] + 1), np.float32)
        matrix[bag_indices[chunk_entries], chunk_columns] = normalized_weights[
            chunk_entries
        ]
        overlap += matrix @ (matrix > 0).astype(np.float32).T
    product = overlap * overlap.T
    rounding_margin = 1.001
    return rounding_margin * product / np.maximum(overlap + overlap.T - product, 1e-30)
