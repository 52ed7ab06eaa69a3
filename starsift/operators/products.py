"""Product page sections, computed for all products at once."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    format_number,
    format_string,
    lit,
    struct,
    when,
)

from starsift.functions.measures import percentage, format_two_decimals
from starsift.functions.parsing import filled
from starsift.functions.rows import explode_rows, concat_ordered
from starsift.functions.text import is_blank
from starsift.operators.ranking import top_n_per_group
from starsift.operators.rollups import (
    COUNTS,
    LABEL_COUNTS,
    PERCENTAGES,
    count_by,
    aggregate_measures,
    with_ratios,
)
from starsift.schema import LABELS, MIN_REVIEWS, NEGATIVE
from starsift.sources.parquet import conform_to_schema

RECENT_PER_SENTIMENT = 3

# With fewer negative reviews than this, a product's complaint terms are only indicative.
LOW_NEGATIVE_COUNT_THRESHOLD = 3

# Display placeholders for missing values.
NOT_AVAILABLE = "Not available in database"
TITLE_PLACEHOLDER = "Untitled review"
TEXT_PLACEHOLDER = "(No review text)"

PAGE_ROW_SCHEMA = {
    "section": "string",
    "place": "int",
    "caption": "string",
    "item_count": "bigint",
    "percentage": "double",
    "review_id": "string",
    "review_text": "string",
    "rating": "decimal(2,1)",
    "review_date": "date",
}


def build_product_directory(reviews: DataFrame) -> DataFrame:
    """List each product's brands and categories, ordered by first occurrence in its sorted (brand, category) pairs.

    Values are deduplicated before they are collected, so each group buffers only the values in its output row.
    """
    pairs = reviews.select("product", "brand", "category").distinct()
    exploded = pairs.select(
        "product",
        struct("brand", "category").alias("pair"),
        explode_rows(
            {
                "brands": when(~is_blank("brand"), col("brand")),
                "categories": "string(NULL)",
            },
            {
                "brands": "string(NULL)",
                "categories": when(~is_blank("category"), col("category")),
            },
        ),
    )
    list_cols = ("brands", "categories")
    first_seen = exploded.groupBy("product", *list_cols).agg(
        F.min("pair").alias("pair")
    )
    directory = first_seen.groupBy("product").agg(
        *[concat_ordered(c, "pair", "; ").alias(c) for c in list_cols]
    )
    return directory.select(
        "product",
        *[coalesce(filled(c), lit(NOT_AVAILABLE)).alias(c) for c in list_cols],
    )


def get_latest_reviews(
    reviews: DataFrame, limit: int = RECENT_PER_SENTIMENT
) -> DataFrame:
    """Return the latest reviews per product and sentiment, with their ``recency_rank``. Null dates sort last."""
    labelled = reviews.filter(col("sentiment").isin(*LABELS))
    return top_n_per_group(
        labelled,
        ["product", "sentiment"],
        ["review_date DESC", "review_id"],
        limit,
        "recency_rank",
    )


def recent_reviews(reviews: DataFrame, limit: int = RECENT_PER_SENTIMENT) -> DataFrame:
    """Format the output of ``get_latest_reviews`` for display, with placeholders for a missing title or text."""
    return get_latest_reviews(reviews, limit).select(
        "product",
        "sentiment",
        "recency_rank",
        "review_id",
        coalesce(filled("review_title"), lit(TITLE_PLACEHOLDER)).alias("review_title"),
        coalesce(filled("review_text"), lit(TEXT_PLACEHOLDER)).alias("review_text"),
        "rating",
        "review_date",
    )


def get_most_reviewed_product(reviews: DataFrame) -> str | None:
    """Return the product with the most reviews, or None if there are no reviews."""
    top_row = (
        count_by(reviews, "product").orderBy(desc("review_count"), "product").first()
    )
    return top_row.product if top_row else None


def names(reviews: DataFrame) -> DataFrame:
    """Return the distinct product names, sorted."""
    return reviews.select("product").distinct().orderBy("product")


def filter_by_product(df: DataFrame, product: str | None) -> DataFrame:
    """Filter to one product. The name is compared as a literal, and the predicate is pushed down to the scan."""
    return df.filter(col("product") == lit(product))


def get_negative_reviews(reviews: DataFrame) -> DataFrame:
    """Return the ID, product and text of each negative review, including those with empty text."""
    return reviews.filter(col("sentiment") == NEGATIVE).select(
        "review_id", "product", "review_text"
    )


def pages(reviews: DataFrame, terms: DataFrame, latest_reviews: DataFrame) -> DataFrame:
    """Build one row per product from its reviews (raw or pre-aggregated), top terms and latest reviews."""
    summary = with_ratios(aggregate_measures(reviews, "product")).selectExpr(
        "product",
        *COUNTS,
        *PERCENTAGES,
        f"negative_count < {LOW_NEGATIVE_COUNT_THRESHOLD} AS few_negatives",
    )
    top_terms = terms.groupBy("product").agg(
        concat_ordered("term", "term_rank", ", ").alias("top_terms")
    )
    recent_ids = latest_reviews.groupBy("product").agg(
        concat_ordered("review_id", "struct(sentiment, recency_rank)", ",").alias(
            "recent_review_ids"
        )
    )
    return (
        build_product_directory(reviews)
        .join(summary, "product")
        .join(top_terms, "product", "left")
        .join(recent_ids, "product", "left")
        .fillna("", ["top_terms", "recent_review_ids"])
    )


def build_page_rows(
    counts: DataFrame, terms: DataFrame, latest_reviews: DataFrame
) -> DataFrame:
    """Build one product's page as ``PAGE_ROW_SCHEMA`` rows from its brand/category counts, terms and latest reviews."""
    totals = aggregate_measures(counts, "product")
    insight_text = format_string(
        "This product has %s reviews. %s%% of its reviews are negative.",
        format_number("review_count", 0),
        format_two_decimals("negative_count / review_count * 100"),
    )
    sentiment_rows = [
        {
            "place": lit(position),
            "caption": lit(label),
            "item_count": c,
            "percentage": f"{c} / review_count * 100",
        }
        for position, (label, c) in enumerate(zip(LABELS, LABEL_COUNTS), start=1)
    ]
    directory_rows = [
        {"section": lit(name), "place": "1", "caption": name}
        for name in ("brands", "categories")
    ]
    sections = [
        totals.selectExpr(
            "'product' AS section",
            "1 AS place",
            "product AS caption",
            "review_count AS item_count",
        ),
        build_product_directory(counts).select(explode_rows(*directory_rows)),
        totals.select(lit("sentiment").alias("section"), explode_rows(*sentiment_rows)),
        totals.select(
            explode_rows(
                {"section": lit("insight"), "place": "1", "caption": insight_text}
            )
        ),
        terms.selectExpr(
            "'term' AS section",
            "term_rank AS place",
            "term AS caption",
            "occurrences AS item_count",
        ),
        latest_reviews.withColumn(
            "section", expr("'recent_' || lower(sentiment)")
        ).withColumnsRenamed({"recency_rank": "place", "review_title": "caption"}),
    ]
    return reduce(
        DataFrame.union, [conform_to_schema(df, PAGE_ROW_SCHEMA) for df in sections]
    )


def compare_predicted_to_historical(
    new_reviews: DataFrame, stored: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Compare each product's predicted negative percentage in new reviews with its historical, rating-based one."""
    new_counts = (
        new_reviews.filter(col("product").isNotNull())
        .groupBy("product")
        .agg(
            count("*").alias("new_count"),
            count_if(col("predicted_sentiment") == NEGATIVE).alias(
                "new_negative_count"
            ),
        )
    )
    historical_pct = when(
        col("review_count") >= min_reviews, percentage("negative_count", "review_count")
    )
    return new_counts.join(
        aggregate_measures(stored, "product"), "product", "left"
    ).select(
        *new_counts.columns,
        percentage("new_negative_count", "new_count").alias("new_negative_percentage"),
        coalesce("review_count", lit(0)).alias("stored_count"),
        historical_pct.alias("stored_negative_percentage"),
    )
