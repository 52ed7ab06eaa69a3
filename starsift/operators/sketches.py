"""Approximate data profiling, with memory use and shuffle size that do not grow with cardinality."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
)

from starsift.functions.parsing import trim_or_empty
from starsift.functions.rows import explode_rows, compute_once
from starsift.functions.term_batches import find_terms, dictionary_encode
from starsift.functions.text import get_effective_stop_words
from starsift.operators.profiling import cast_columns_to_string
from starsift.operators.ranking import top_n_per_group
from starsift.operators.terms import REPORT_TERMS, prepare_texts

# Each column's theta sketch retains 2^14 hashes: exact up to that cardinality, with a 0.8% standard error above it.
COLUMN_BITS = 14

# There are many products, so each gets a smaller HyperLogLog sketch, with a standard error of 1.6%.
PRODUCT_BITS = 12

# Merge column sketches in two stages, since the sketches from every scan task would overload a single task.
_MERGE_TASKS = 512

PERCENTILES = (50, 90, 99)

# Term counts are underestimated by at most (total occurrences / TERM_COUNTERS).
TERM_COUNTERS = 10_000

# Sentinel term that holds the total occurrence count in the term summaries.
_ALL_TERMS = ""


def _hash_expr(value_expr: str) -> str:
    return f"CASE WHEN {value_expr} != '' THEN xxhash64({value_expr}) END"


def estimate_column_cardinality(export: DataFrame) -> DataFrame:
    """Return the exact non-empty count and the approximate distinct count of every column.

    Unlike HyperLogLog, a theta sketch gives an estimate that is independent of input order and duplicates.
    """
    aliases = {f"column_{index}": name for index, name in enumerate(export.columns)}
    hashes = export.selectExpr(
        f"spark_partition_id() % {_MERGE_TASKS} AS merger",
        *[
            f"{_hash_expr(value_expr)} AS {alias}"
            for alias, value_expr in zip(aliases, cast_columns_to_string(export))
        ],
    )
    partial_sketches = hashes.groupBy("merger").agg(
        *[
            expr(
                f"struct(count({c}) AS n, theta_sketch_agg({c}, {COLUMN_BITS}) AS sketch) AS {c}"
            )
            for c in aliases
        ]
    )
    merged = partial_sketches.selectExpr(
        *[
            f"array(sum({c}.n), theta_sketch_estimate(theta_union_agg({c}.sketch, {COLUMN_BITS}))) AS {c}"
            for c in aliases
        ]
    )
    rows = [
        {
            "column_name": lit(name),
            "filled_count": f"coalesce({alias}[0], 0)",
            "distinct_estimate": f"{alias}[1]",
        }
        for alias, name in aliases.items()
    ]
    return merged.select(explode_rows(*rows))


def estimate_product_cardinality(export: DataFrame) -> DataFrame:
    """Return each product's raw row count and approximate distinct counts of usernames and texts."""
    hashes = {
        "user_estimate": expr(_hash_expr("reviews_username")),
        "text_estimate": expr(_hash_expr("reviews_text")),
    }
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(name, PRODUCT_BITS)).alias(name)
        for name in hashes
    ]
    hashed = export.select(
        compute_once(product=trim_or_empty("name"), **hashes)
    ).filter("product != ''")
    return hashed.groupBy("product").agg(count("*").alias("row_count"), *estimates)


def length_quantiles(reviews: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and ``PERCENTILES`` of text length per sentiment.

    Lengths are small integers, so their histogram is no larger than a quantile sketch. It is also exact, and
    unlike a sketch it is not merged in a single task per sentiment.
    """
    histogram = reviews.groupBy(
        "sentiment", length("review_text").alias("length")
    ).count()
    window = Window.partitionBy("sentiment")
    window_sums = {
        "up_to_here": F.sum("count").over(window.orderBy("length")),
        "total": F.sum("count").over(window),
    }
    percentiles = [
        f"min(length) FILTER (WHERE 100 * up_to_here >= {p} * total) AS p{p}_length"
        for p in PERCENTILES
    ]
    measures = [
        "max(total) AS review_count",
        "min(length) AS min_length",
        *percentiles,
        "max(length) AS max_length",
    ]
    return (
        histogram.withColumns(window_sums)
        .groupBy("sentiment")
        .agg(*map(expr, measures))
    )


def frequent_terms(
    documents: DataFrame,
    text_expr: str,
    stop_words: Iterable[str],
    limit: int = REPORT_TERMS,
    counters: int = TERM_COUNTERS,
) -> DataFrame:
    """Estimate the most frequent terms using one Misra-Gries summary of ``counters`` terms per partition.

    Spark's ``approx_top_k`` returns nothing when there are no heavy hitters. Here a term is retained even when its
    counter drops to zero, so the top-k list is always filled.
    """
    effective_stop_words = get_effective_stop_words(stop_words)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = pa.array([], pa.string())
        counts = np.zeros(0, np.int64)
        total = 0
        for batch in batches:
            occurrences = find_terms(batch["prepared"], effective_stop_words)
            total += len(occurrences.term_ids)
            terms, term_ids = dictionary_encode(
                pa.concat_arrays([terms, occurrences.terms])
            )
            partial_counts = np.concatenate(
                [
                    counts,
                    np.bincount(occurrences.term_ids, minlength=len(occurrences.terms)),
                ]
            )
            counts = np.bincount(term_ids, partial_counts).astype(np.int64)
            if len(terms) > counters:
                order = np.argpartition(-counts, counters)
                terms = terms.take(order[:counters])
                counts = counts[order[:counters]] - counts[order[counters]]
        yield pa.record_batch({"term": terms, "count": counts})
        yield pa.record_batch({"term": [_ALL_TERMS], "count": [total]})

    summaries = prepare_texts(documents, text_expr).mapInArrow(
        sketch_partition, "term string, count bigint"
    )
    merged = summaries.groupBy("term").agg(
        greatest(F.sum("count"), lit(1)).alias("estimated_occurrences")
    )
    return (
        top_n_per_group(
            merged, [], ["estimated_occurrences DESC", "term"], limit + 1, "place"
        )
        .selectExpr("*", "max(estimated_occurrences) OVER () AS total_occurrences")
        .filter("place > 1")
        .selectExpr(
            "place - 1 AS term_rank",
            "term",
            "estimated_occurrences",
            "total_occurrences",
        )
    )
