"""Unigram and bigram counts and rankings for review text."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count

from starsift.functions.calendar import format_year_month, month_start
from starsift.functions.rows import explode_segments
from starsift.functions.term_batches import (
    find_terms,
    get_group_first_indices,
    iter_column_batches,
    dictionary_encode,
)
from starsift.functions.text import (
    TITLE_AND_TEXT,
    lowercase_and_strip_urls,
    get_effective_stop_words,
    remove_stop_words,
    words,
)
from starsift.operators.joins import join_null_safe
from starsift.operators.ranking import top_n_per_group
from starsift.operators.rollups import (
    filter_by_min_reviews,
    aggregate_monthly_measures,
    aggregate_measures,
)
from starsift.schema import MIN_REVIEWS, NEGATIVE, to_ddl

REPORT_TERMS = 25
TERMS_PER_GROUP = 15

# Sentinel term added to every document, so its review_count in the term totals is the group's document count.
ALL_DOCUMENTS = ""


def with_model_text(reviews: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Add ``clean_text`` (the space-joined title and body tokens) and ``model_text`` (the same without stop words)."""
    text_cols = {
        "clean_text": array_join("words", " "),
        "model_text": array_join(remove_stop_words("words", stop_words), " "),
    }
    return (
        reviews.withColumn("words", words(TITLE_AND_TEXT))
        .withColumns(text_cols)
        .drop("words")
    )


def prepare_texts(
    reviews: DataFrame, text_expr: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the input for term counting: the keys, and the lowercased text without URLs as ``prepared``."""
    return reviews.select(*keys, lowercase_and_strip_urls(text_expr).alias("prepared"))


def terms_per_review(
    reviews: DataFrame, text_expr: str, stop_words: Iterable[str]
) -> DataFrame:
    """Return one row per review_id and distinct term, with its word count and occurrences. Requires no shuffle."""
    effective_stop_words = get_effective_stop_words(stop_words)

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = find_terms(batch["prepared"], effective_stop_words)
            for row_indices, term_ids, counts in iter_column_batches(
                *occurrences.counted()
            ):
                review_ids = batch["review_id"].take(row_indices)
                terms = occurrences.terms.take(term_ids)
                yield pa.record_batch(
                    {"review_id": review_ids, "term": terms, "occurrences": counts}
                )

    term_counts = prepare_texts(reviews, text_expr, ["review_id"]).mapInArrow(
        extract_terms, "review_id string, term string, occurrences bigint"
    )
    return term_counts.selectExpr(
        "review_id",
        "term",
        "if(contains(term, ' '), 2, 1) AS word_count",
        "occurrences",
    )


def partial_term_totals(
    documents: DataFrame,
    text_expr: str,
    stop_words: Iterable[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute map-side partial ``term_totals`` for each Arrow batch of documents."""
    effective_stop_words = get_effective_stop_words(stop_words)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = find_terms(
                batch["prepared"], effective_stop_words
            ).in_every_row(ALL_DOCUMENTS, batch.num_rows)
            row_indices, term_ids, counts = occurrences.counted()
            group_ids = get_group_first_indices(
                [batch[key] for key in keys], batch.num_rows
            )
            pair_keys, pair_ids = dictionary_encode(
                pa.array(group_ids[row_indices] * len(occurrences.terms) + term_ids)
            )
            row_indices, term_ids = np.divmod(
                pair_keys.to_numpy(), len(occurrences.terms)
            )
            yield pa.record_batch(
                {key: batch[key].take(row_indices) for key in keys}
                | {
                    "term": occurrences.terms.take(term_ids),
                    "occurrences": np.bincount(pair_ids, counts).astype(np.int64),
                    "review_count": np.bincount(pair_ids),
                }
            )

    texts = prepare_texts(documents, text_expr, keys)
    output_schema = dict(texts.dtypes[:-1]) | {
        "term": "string",
        "occurrences": "bigint",
        "review_count": "bigint",
    }
    return texts.mapInArrow(count_terms, to_ddl(output_schema))


def _merge_partial_totals(partial_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return partial_totals.groupBy(*keys, "term").agg(
        *[F.sum(name).alias(name) for name in ("occurrences", "review_count")]
    )


def term_totals(
    documents: DataFrame,
    text_expr: str,
    stop_words: Iterable[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``occurrences`` and ``review_count`` per group and term, plus an ``ALL_DOCUMENTS`` row per group.

    Terms are pre-aggregated map-side, so the single shuffle carries only partial totals. The term is part of the
    shuffle key, which spreads a skewed group across partitions. Also supports streaming DataFrames.
    """
    return _merge_partial_totals(
        partial_term_totals(documents, text_expr, stop_words, keys), keys
    )


def leading_terms(totals: DataFrame, limit: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's most frequent terms that occur in at least two of its documents, or in its only document.

    Single-document terms are sorted last instead of being filtered up front. This keeps the ``ALL_DOCUMENTS`` row at
    rank 1, where it supplies the document count without a join on a potentially skewed group key.
    """
    sort_order = [
        f"term != '{ALL_DOCUMENTS}'",
        "review_count < 2",
        "occurrences DESC",
        "term",
    ]
    document_count = F.max("review_count").over(Window.partitionBy(*keys))
    return (
        top_n_per_group(totals, keys, sort_order, limit + 1, "place")
        .withColumn("documents", document_count)
        .filter("place > 1 AND review_count >= least(2, documents)")
        .selectExpr(
            *keys, "place - 1 AS term_rank", "term", "occurrences", "review_count"
        )
    )


def filter_complaints(reviews: DataFrame) -> DataFrame:
    """Return the negative reviews with non-empty text."""
    return reviews.filter(f"sentiment = '{NEGATIVE}' AND review_text != ''")


def complaint_terms(
    reviews: DataFrame,
    stop_words: Iterable[str],
    limit: int = REPORT_TERMS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top terms in the bodies of negative reviews, overall or per group."""
    return leading_terms(
        term_totals(filter_complaints(reviews), "review_text", stop_words, keys),
        limit,
        keys,
    )


def product_complaint_terms(
    reviews: DataFrame, stop_words: Iterable[str], limit: int = TERMS_PER_GROUP
) -> DataFrame:
    """Return each product's top complaint terms, along with its negative review count."""
    negative_reviews = reviews.filter(col("sentiment") == NEGATIVE)
    negative_counts = negative_reviews.groupBy("product").agg(
        count("*").alias("negative_count")
    )
    return complaint_terms(reviews, stop_words, limit, ["product"]).join(
        negative_counts, "product"
    )


def segment_complaint_terms(
    reviews: DataFrame,
    stop_words: Iterable[str],
    limit: int = TERMS_PER_GROUP,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Return the top complaint terms of each category, brand and month with at least ``min_reviews`` total reviews."""
    keys = ["dimension", "segment"]
    segments = explode_segments(
        category="category", brand="brand", month=format_year_month("review_date")
    )
    segment_counts = aggregate_measures(
        aggregate_monthly_measures(reviews, "category", "brand").select("*", segments),
        *keys,
    )
    complaints = filter_complaints(reviews).withColumn(
        "review_date", month_start("review_date")
    )
    partial_totals = partial_term_totals(
        complaints, "review_text", stop_words, ["category", "brand", "review_date"]
    )
    top_terms = leading_terms(
        _merge_partial_totals(partial_totals.select("*", segments), keys), limit, keys
    )
    return join_null_safe(
        top_terms, filter_by_min_reviews(segment_counts, min_reviews), keys, "left_semi"
    )
