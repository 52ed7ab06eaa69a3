"""Exact, deterministic, stratified train/test split that does not sort or shuffle the dataset.

Each row's key is hashed with the seed (the ``draw`` column), and the rows with the lowest hashes per label form the
training set. The cutoff hash is found with successive histograms, each subdividing one bucket of the previous one.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starsift.errors import InputError

DEFAULT_SEED = 42
TEST_SHARE = Fraction(1, 5)
TRAIN, TEST = "train", "test"

MAX_LABELS = 64
SORTABLE_ROWS = 2_000
_DRAW_BITS = 60
_BUCKET_BITS = 10


@dataclass(frozen=True)
class Split:
    """The predicate that selects training rows, and the train and test row counts per label."""

    is_training: Column
    train_sizes: dict[str, int]
    test_sizes: dict[str, int]

    @property
    def name(self) -> Column:
        """A column that labels each row 'train' or 'test'."""
        return when(self.is_training, TRAIN).otherwise(TEST)


@dataclass(frozen=True)
class _Boundary:
    """Position of a label's last training row: its 1-based ``rank`` among the ``rows`` with hash prefix ``bucket``."""

    bucket: int
    rows: int
    rank: int


def training_quotas(
    label_counts: Mapping[str, int], test_fraction: Fraction = TEST_SHARE
) -> dict[str, int]:
    """Allocate training rows to labels proportionally, using the largest remainder method."""
    total = sum(label_counts.values())
    train_total = total - math.ceil(total * test_fraction)
    quotas = {
        label: count * train_total // total for label, count in label_counts.items()
    }
    by_remainder = sorted(
        label_counts,
        key=lambda label: (-(label_counts[label] * train_total % total), label),
    )
    for label in by_remainder[: train_total - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    reviews: DataFrame,
    key: str = "review_id",
    seed: int = DEFAULT_SEED,
    test_fraction: Fraction = TEST_SHARE,
) -> Split:
    """Split reviews into train and test sets, stratified by ``sentiment``. The ``key`` column must be unique."""
    key_hash = shiftrightunsigned(
        xxhash64(lit(seed).cast("bigint"), key), 64 - _DRAW_BITS
    )
    hashed = reviews.select("sentiment", key_hash.alias("draw"), key)

    bits = _BUCKET_BITS
    histograms = _build_histograms(hashed, bits)
    label_counts = {
        label: sum(buckets.values()) for label, buckets in histograms.items()
    }
    quotas = training_quotas(label_counts, test_fraction)
    boundaries = {
        label: _find_boundary(histograms[label], quota)
        for label, quota in quotas.items()
        if quota
    }
    while any(boundary.rows > SORTABLE_ROWS for boundary in boundaries.values()):
        if bits == _DRAW_BITS:
            raise InputError(
                f"The rows cannot be split by {key}, because its values repeat."
            )
        histograms = _build_histograms(
            _filter_boundary_buckets(hashed, boundaries, bits), bits + _BUCKET_BITS
        )
        boundaries = {
            label: _find_boundary(histograms[label], boundary.rank)
            for label, boundary in boundaries.items()
        }
        bits += _BUCKET_BITS

    candidates = sorted(_filter_boundary_buckets(hashed, boundaries, bits).collect())
    is_training = lit(False)
    for label, boundary in boundaries.items():
        _, cutoff_hash, cutoff_key = [
            row for row in candidates if row.sentiment == label
        ][boundary.rank - 1]
        within_cutoff = (key_hash < cutoff_hash) | (
            (key_hash == cutoff_hash) & (col(key) <= lit(cutoff_key))
        )
        is_training |= (col("sentiment") == label) & within_cutoff
    return Split(
        is_training,
        quotas,
        {label: count - quotas[label] for label, count in label_counts.items()},
    )


def _bucket(bits: int) -> Column:
    return shiftright("draw", _DRAW_BITS - bits)


def _build_histograms(hashed: DataFrame, bits: int) -> dict[str, dict[int, int]]:
    histograms = defaultdict(dict)
    for label, bucket, row_count in (
        hashed.groupBy("sentiment", _bucket(bits))
        .count()
        .take((MAX_LABELS << _BUCKET_BITS) + 1)
    ):
        histograms[label][bucket] = row_count
    if len(histograms) > MAX_LABELS or None in histograms:
        raise InputError(
            f"Every review needs a sentiment, out of at most {MAX_LABELS} labels."
        )
    return histograms


def _find_boundary(histogram: Mapping[int, int], rank: int) -> _Boundary:
    for bucket, row_count in sorted(histogram.items()):
        if rank <= row_count:
            return _Boundary(bucket, row_count, rank)
        rank -= row_count
    raise InputError("The reviews changed while they were being split.")


def _filter_boundary_buckets(
    hashed: DataFrame, boundaries: Mapping[str, _Boundary], bits: int
) -> DataFrame:
    in_boundary_bucket = lit(False)
    for label, boundary in boundaries.items():
        in_boundary_bucket |= (col("sentiment") == label) & (
            _bucket(bits) == boundary.bucket
        )
    return hashed.filter(in_boundary_bucket)
