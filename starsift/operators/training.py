"""Train a class-balanced, L2-regularised multinomial logistic regression.

The objective is the class-weighted cross-entropy summed over all reviews, plus ``penalty`` times half the sum of
squared coefficients. Each iteration is one Spark pass over the cached feature vectors, so the number of iterations
determines the cost.

Spark ML's ``LogisticRegression`` minimises the same objective, and the tests compare the two. However, it always
divides features by their standard deviation, which for rare terms makes the problem so ill-conditioned that it
takes several times as many passes as centring the features and scaling each by its own curvature.
"""

import math
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, lit

from starsift.errors import TrainingError
from starsift.functions.lbfgs import minimise
from starsift.functions.softmax_batches import (
    BLOCK_DTYPES,
    gradient_and_loss,
    moments,
    pack_block,
)
from starsift.functions.term_batches import find_terms
from starsift.functions.text import TITLE_AND_TEXT
from starsift.operators.scoring import SentimentModel
from starsift.operators.splitting import MAX_LABELS
from starsift.operators.terms import prepare_texts
from starsift.operators.tfidf import VOCABULARY_TERMS, Vocabulary
from starsift.schema import to_ddl
from starsift.workspace import run_in_parallel

# Convergence tolerance: training stops when the objective is within this fraction of its minimum.
TOLERANCE = 1e-3

# Maximum number of partial gradients that one task merges during tree aggregation.
PARTIAL_SUMS_PER_TASK = 64

# Each review adds p * (1 - p) to the curvature of the loss. These are a typical and a very low mean of that value.
_TYPICAL_CURVATURE = 0.05
_LEAST_CURVATURE = 0.001


def class_weights(
    reviews: DataFrame, label_sizes: Mapping[str, int] | None = None
) -> DataFrame:
    """Compute balanced class weights, so that every sentiment has the same total weight.

    Skips scanning the reviews if ``label_sizes`` is provided, for example from a train/test split.
    """
    if label_sizes:
        sizes = pa.table(
            {"sentiment": list(label_sizes), "review_count": list(label_sizes.values())}
        )
        counts = (
            reviews.sparkSession.createDataFrame(sizes)
            .filter("review_count > 0")
            .coalesce(1)
        )
    else:
        counts = reviews.groupBy("sentiment").agg(count("*").alias("review_count"))
    return counts.selectExpr(
        "*",
        "sum(review_count) OVER () / (count(*) OVER () * review_count) AS class_weight",
    )


def train(
    reviews: DataFrame,
    stop_words: list[str],
    max_terms: int = VOCABULARY_TERMS,
    label_sizes: Mapping[str, int] | None = None,
) -> SentimentModel:
    """Fit a vocabulary and a classifier on the titles and texts of labelled reviews."""
    return train_per_penalty(
        reviews, stop_words, [1.0], max_terms, label_sizes=label_sizes
    )[1.0]


def train_per_penalty(
    reviews: DataFrame,
    stop_words: list[str],
    penalties: Sequence[float],
    max_terms: int = VOCABULARY_TERMS,
    tolerance: float = TOLERANCE,
    label_sizes: Mapping[str, int] | None = None,
) -> dict[float, SentimentModel]:
    """Train one model per L2 penalty in parallel, sharing the vocabulary and feature vectors."""
    if not penalties or min(penalties) <= 0:
        raise TrainingError(
            "Training needs a penalty, and each must be greater than 0."
        )
    label_rows, vocabulary = run_in_parallel(
        reviews.sparkSession,
        lambda: class_weights(reviews, label_sizes).take(MAX_LABELS + 1),
        lambda: Vocabulary.learn(reviews, TITLE_AND_TEXT, stop_words, max_terms),
    )
    weights = {row.sentiment: row.class_weight for row in label_rows}
    if None in weights or not 2 <= len(weights) <= MAX_LABELS:
        raise TrainingError(
            f"Training needs labelled reviews with at least two sentiments, and at most {MAX_LABELS}."
        )
    if len(vocabulary) == 0:
        raise TrainingError(
            "Training needs at least one term that occurs in two reviews."
        )
    weights = dict(sorted(weights.items()))

    blocks = _build_feature_blocks(reviews, vocabulary, list(weights)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        objective = _TrainingObjective(blocks, weights, len(vocabulary))
        fits = run_in_parallel(
            reviews.sparkSession,
            *[partial(objective.solve, penalty, tolerance) for penalty in penalties],
        )
        return {
            penalty: SentimentModel(vocabulary, tuple(weights), fit)
            for penalty, fit in zip(penalties, fits)
        }
    finally:
        blocks.unpersist()


def _build_feature_blocks(
    reviews: DataFrame, vocabulary: Vocabulary, labels: list[str]
) -> RDD:
    """Vectorise reviews into packed feature blocks. Returns an RDD because DataFrames have no tree aggregation."""
    broadcast_vocabulary = vocabulary.share(reviews.sparkSession)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, idf, stop_words = broadcast_vocabulary.value
        for batch in batches:
            entries = (
                find_terms(batch["prepared"], stop_words).within(terms).weighted(idf)
            )
            yield pa.record_batch(
                pack_block(batch["label"].to_numpy(), *entries, len(terms))
            )

    labelled = reviews.withColumn(
        "label", array_position(lit(labels), col("sentiment")) - 1
    )
    texts = prepare_texts(labelled, TITLE_AND_TEXT, ["label"])
    return texts.mapInArrow(
        to_blocks, to_ddl(dict.fromkeys(BLOCK_DTYPES, "binary"))
    ).rdd


def _tree_sum(arrays: RDD) -> np.ndarray:
    """Sum the arrays in partition order using tree aggregation, collecting only the total to the driver.

    ``treeReduce`` would collect the whole last level of its tree on every training pass.
    """

    def sum_partition(
        index: int, values: Iterator[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        if (first := next(values, None)) is not None:
            yield index, sum(values, first)

    def merge_sums(
        index: int, partial_sums: Iterator[tuple[int, np.ndarray]]
    ) -> Iterator[tuple[int, np.ndarray]]:
        return sum_partition(
            index,
            (array for _, array in sorted(partial_sums, key=operator.itemgetter(0))),
        )

    sums = arrays.mapPartitionsWithIndex(sum_partition)
    num_tasks = arrays.getNumPartitions()
    while num_tasks > PARTIAL_SUMS_PER_TASK:
        num_tasks = math.ceil(num_tasks / PARTIAL_SUMS_PER_TASK)
        sums = sums.partitionBy(
            num_tasks, lambda index: index // PARTIAL_SUMS_PER_TASK
        ).mapPartitionsWithIndex(merge_sums)
    if num_tasks > 1:
        sums = sums.repartition(1).mapPartitionsWithIndex(merge_sums)
    ((_, total),) = sums.collect()
    # Without this, the shuffle files of every pass stay on disk until the next garbage collection.
    sums.cleanShuffleDependencies()
    return total


class _TrainingObjective:
    """The objective over cached feature blocks, mean-centred so that the intercept is the score of the mean review."""

    def __init__(self, blocks: RDD, weights: Mapping[str, float], terms: int):
        self._blocks = blocks
        self._weights = np.array(list(weights.values()))
        sums, self._squares = self._sum(moments, self._weights, terms + 1)
        self._is_term = np.append(np.ones(terms), 0)
        self._means = self._is_term * sums / sums[-1]

    def _parameters(self, point: np.ndarray) -> np.ndarray:
        """Convert a point in centred coordinates to the model's coefficients and intercepts."""
        parameters = point.copy()
        parameters[:, -1] -= np.sum(point * self._means, axis=1)
        return parameters

    def solve(self, penalty: float, tolerance: float) -> np.ndarray:
        """Return coefficients and intercepts that minimise the objective to within ``tolerance``."""
        penalties = penalty * self._is_term

        def objective(point: np.ndarray) -> tuple[float, np.ndarray]:
            total = self._sum(gradient_and_loss, self._weights, self._parameters(point))
            gradient = total[:-1].reshape(point.shape)
            gradient -= gradient[:, -1:] * self._means
            return (
                total[-1] + np.sum(penalties * point**2) / 2,
                gradient + penalties * point,
            )

        typical_curvature = _TYPICAL_CURVATURE * self._squares + penalty
        min_curvature = np.where(
            self._is_term, penalty, _LEAST_CURVATURE * self._squares
        )
        initial_point = np.zeros((len(self._weights), len(self._means)))
        return self._parameters(
            minimise(
                objective, initial_point, typical_curvature, min_curvature, tolerance
            )
        )

    def _sum(self, block_fn: Callable[..., np.ndarray], *args) -> np.ndarray:
        """Sum ``block_fn`` over all blocks in one pass. Tree aggregation limits the partial sums per task."""
        broadcast_args = self._blocks.context.broadcast(args)
        try:
            return _tree_sum(
                self._blocks.map(lambda block: block_fn(block, *broadcast_args.value))
            )
        finally:
            broadcast_args.destroy()
