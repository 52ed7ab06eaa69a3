"""Clean raw export rows into standardised reviews with sentiment labels and stable keys."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, struct

from starsift.functions.measures import percentage
from starsift.functions.parsing import parse_iso_date, parse_star_rating, trim_or_empty
from starsift.functions.rows import compute_once, fingerprint
from starsift.operators.joins import disable_broadcast
from starsift.operators.ranking import top_n_per_group
from starsift.schema import (
    EXPORT_SCHEMA,
    LABELLED_REVIEW_SCHEMA,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
)

# Maps each trimmed text column to its raw source column.
_TRIMMED_COLUMN_SOURCES = {
    "product": "name",
    "brand": "brand",
    "category": "primary_categories",
    "review_title": "reviews_title",
    "review_text": "reviews_text",
}

# Rejection reasons and their SQL predicates, in evaluation order.
REJECTION_RULES = {
    "empty_text": "review_text = ''",
    "bad_rating": "rating IS NULL",
    "bad_date": "review_date IS NULL",
    "empty_product": "product = ''",
}

_SENTIMENT_EXPR = f"CASE WHEN rating < 3 THEN '{NEGATIVE}' WHEN rating = 3 THEN '{NEUTRAL}' ELSE '{POSITIVE}' END"

# Surrogate key that is stable across exports, since the retailers' own review ids are mostly missing.
_REVIEW_ID_EXPR = "sha2(concat_ws('||', id, product, review_title, review_text, rating, review_date), 256)"

# Descending tie-breakers within a review_id. The last three can differ only if a value contains the key's separator.
TIE_BREAK_COLUMNS = ("brand", "category", "product", "review_title", "review_text")


def standardise(export: DataFrame) -> DataFrame:
    """Add the labelled review columns, a ``rejection`` reason (null if valid) and a ``row_key`` to every raw row.

    Rows with the same ``row_key`` are duplicates: they match on all used columns, ignoring spaces around the brand.
    """
    parsed = compute_once(
        rating=parse_star_rating("reviews_rating"),
        review_date=parse_iso_date("reviews_date"),
    )
    reviews = export.select("*", parsed).withColumns(
        {name: trim_or_empty(raw) for name, raw in _TRIMMED_COLUMN_SOURCES.items()}
    )
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{reason}'"
        for reason, predicate in REJECTION_RULES.items()
    )
    return reviews.withColumns(
        {
            "rejection": expr(f"CASE {when_clauses} END"),
            "sentiment": expr(_SENTIMENT_EXPR),
            "review_id": expr(_REVIEW_ID_EXPR),
            "row_key": fingerprint(*EXPORT_SCHEMA),
        }
    )


def get_valid_rows(export: DataFrame) -> DataFrame:
    """Return the standardised rows that pass validation, including duplicates. Requires no shuffle."""
    return standardise(export).filter("rejection IS NULL").drop("rejection")


def rejected_rows(export: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with the first matching ``reason``."""
    standardised = standardise(export.withColumn("raw", struct("*")))
    return standardised.filter("rejection IS NOT NULL").selectExpr(
        "rejection AS reason", "raw.*"
    )


def clean(
    export: DataFrame, columns: Iterable[str] = tuple(LABELLED_REVIEW_SCHEMA)
) -> DataFrame:
    """Validate and deduplicate the raw rows in a single shuffle.

    ``columns`` may include labelled review columns, used raw columns and ``row_key``. Request only what is needed
    downstream: if the text is omitted, only the requested columns and the row key are shuffled.
    """
    columns = list(columns)
    if "review_text" in columns:
        # Most of each row is shuffled anyway, so add the incompressible keys after the shuffle.
        return get_valid_rows(
            export.select(*EXPORT_SCHEMA)
            .withColumn("brand", trim_or_empty("brand"))
            .distinct()
        ).select(*columns)
    return (
        get_valid_rows(export)
        .select(*dict.fromkeys(["row_key", *columns]))
        .distinct()
        .select(*columns)
    )


def deduplicate_by_review_id(reviews: DataFrame, *priority_columns: str) -> DataFrame:
    """Keep the first row per review_id in descending order of ``priority_columns``, then ``TIE_BREAK_COLUMNS``."""
    available_columns = reviews.columns
    order_by = [
        f"{name} DESC"
        for name in (*priority_columns, *TIE_BREAK_COLUMNS)
        if name in available_columns
    ]
    return top_n_per_group(reviews, ["review_id"], order_by, 1)


def funnel(export: DataFrame) -> DataFrame:
    """Count raw rows by cleaning outcome: a rejection reason, 'duplicate' or 'kept'."""
    row_counts = (
        standardise(export)
        .groupBy("rejection", expr("CASE WHEN rejection IS NULL THEN row_key END"))
        .count()
    )
    outcomes = {
        reason: f"sum(count) FILTER (WHERE rejection = '{reason}')"
        for reason in REJECTION_RULES
    } | {
        "duplicate": "sum(count - 1) FILTER (WHERE rejection IS NULL)",
        "kept": "count_if(rejection IS NULL)",
    }
    totals = row_counts.selectExpr(
        "sum(count) AS all_rows",
        *[
            f"coalesce({count_sql}, 0) AS {outcome}"
            for outcome, count_sql in outcomes.items()
        ],
    )
    unpivoted = totals.unpivot("all_rows", list(outcomes), "outcome", "row_count")
    return unpivoted.withColumn("percentage", percentage("row_count", "all_rows")).drop(
        "all_rows"
    )


def find_key_collisions(reviews: DataFrame) -> DataFrame:
    """Find review_ids shared by multiple cleaned rows, and flag those with conflicting brands or categories.

    Most ids are unique and are filtered out before the expensive distinct counts.
    """
    variants = reviews.groupBy("review_id", "brand", "category").count()
    collisions = (
        variants.selectExpr(
            "*", "sum(count) OVER (PARTITION BY review_id) AS row_count"
        )
        .filter("row_count > 1")
        .groupBy("review_id", "row_count")
        .agg(
            count_distinct("brand").alias("brand_count"),
            count_distinct("category").alias("category_count"),
        )
    )
    return collisions.selectExpr(
        "*", "brand_count > 1 OR category_count > 1 AS conflicting"
    )


def distinct_reviews(export: DataFrame) -> DataFrame:
    """Deduplicate by product, title, text, rating and date, with each group's cleaned row count as ``copies``.

    Keeps the row with the lowest review_id, breaking ties by descending brand and then category. Duplicate raw rows
    cannot affect that choice, so only the count has to exclude them, and the texts are shuffled once.
    """
    content_hash = fingerprint(
        "product",
        "review_title",
        "review_text",
        "string(rating)",
        "string(review_date)",
    )
    valid_rows = get_valid_rows(export).select("*", compute_once(content=content_hash))
    copy_counts = valid_rows.groupBy("content").agg(
        count_distinct("row_key").alias("copies")
    )
    deduplicated = top_n_per_group(
        valid_rows, ["content"], ["review_id", "brand DESC", "category DESC"], 1
    )
    return deduplicated.join(disable_broadcast(copy_counts), "content").select(
        *LABELLED_REVIEW_SCHEMA, "copies"
    )
