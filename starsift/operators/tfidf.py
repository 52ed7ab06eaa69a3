"""Vocabulary fitting and conversion of text to L2-normalized TF-IDF vectors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, log2

from starsift.errors import InputError
from starsift.functions.term_batches import find_terms, iter_column_batches
from starsift.functions.text import get_effective_stop_words
from starsift.operators.terms import ALL_DOCUMENTS, prepare_texts, term_totals

VOCABULARY_TERMS = 20_000
MIN_REVIEWS_PER_TERM = 2

# Maximum number of terms in a broadcast vocabulary or model.
MAX_SHARED_TERMS = 500_000


def _is_top_term_candidate(totals: DataFrame, limit: int) -> Column:
    """Return a predicate matching the ``limit`` most frequent terms and any others in the cutoff's frequency bucket.

    Buckets are logarithmic and less than 10% wide. A top-k alone would send k terms from every partition to one task,
    whereas this pre-filter needs a histogram of at most 512 rows.
    """
    frequency_bucket = floor(8 * log2("occurrences"))
    histogram = totals.groupBy(frequency_bucket.alias("grade")).count()
    cumulative_counts = histogram.selectExpr(
        "grade", "sum(count) OVER (ORDER BY grade DESC) - count AS commoner"
    )
    return (
        frequency_bucket
        >= cumulative_counts.filter(col("commoner") < limit)
        .agg(F.min("grade"))
        .scalar()
    )


def vocabulary_table(
    reviews: DataFrame,
    text_expr: str,
    stop_words: Iterable[str],
    max_terms: int = VOCABULARY_TERMS,
) -> DataFrame:
    """Return the most frequent terms found in at least two reviews, indexed alphabetically, with their smoothed IDF."""
    is_term = col("term") != ALL_DOCUMENTS
    totals = term_totals(reviews, text_expr, stop_words).filter(
        f"review_count >= {MIN_REVIEWS_PER_TERM}"
    )
    top_terms = (
        totals.filter(~is_term | _is_top_term_candidate(totals, max_terms + 1))
        .orderBy(is_term, desc("occurrences"), "term")
        .limit(max_terms + 1)
        .selectExpr("*", "max(review_count) OVER () AS documents")
        .filter(is_term)
    )
    return top_terms.selectExpr(
        "term",
        "row_number() OVER (ORDER BY term) - 1 AS feature_index",
        "occurrences",
        "review_count",
        "ln((1 + documents) / (1 + review_count)) + 1 AS idf",
    )


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A fitted TF-IDF vocabulary: the terms in feature order, their IDF values and the stop words."""

    terms: pa.Array
    idf: np.ndarray
    stop_words: list[str]

    @classmethod
    def learn(
        cls,
        reviews: DataFrame,
        text_expr: str,
        stop_words: list[str],
        max_terms: int = VOCABULARY_TERMS,
    ) -> "Vocabulary":
        """Fit a broadcastable vocabulary by collecting the reviews' ``vocabulary_table`` to the driver."""
        if max_terms > MAX_SHARED_TERMS:
            raise InputError(
                f"A vocabulary can be learnt with at most {MAX_SHARED_TERMS:,} terms."
            )
        table = (
            vocabulary_table(reviews, text_expr, stop_words, max_terms)
            .select("term", "idf")
            .toArrow()
            .sort_by("term")
        )
        return cls(table["term"].combine_chunks(), table["idf"].to_numpy(), stop_words)

    def __len__(self) -> int:
        return len(self.terms)

    def share(self, spark: SparkSession) -> Broadcast:
        """Broadcast the terms, IDF values and effective stop words to the executors."""
        return spark.sparkContext.broadcast(
            (self.terms, self.idf, get_effective_stop_words(self.stop_words))
        )

    def weights(self, reviews: DataFrame, text_expr: str) -> DataFrame:
        """Return one row per review_id and in-vocabulary term, with its TF-IDF ``weight``. Requires no shuffle."""
        vocabulary_bc = self.share(reviews.sparkSession)

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms, idf, stop_words = vocabulary_bc.value
            for batch in batches:
                entries = (
                    find_terms(batch["prepared"], stop_words)
                    .within(terms)
                    .weighted(idf)
                )
                for row_indices, term_ids, values in iter_column_batches(*entries):
                    review_ids = batch["review_id"].take(row_indices)
                    yield pa.record_batch(
                        {
                            "review_id": review_ids,
                            "term": terms.take(term_ids),
                            "weight": values,
                        }
                    )

        texts = prepare_texts(reviews, text_expr, ["review_id"])
        return texts.mapInArrow(
            compute_weights, "review_id string, term string, weight double"
        )
