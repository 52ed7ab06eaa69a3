"""Analytics jobs on the review store. They use the rating-based ``sentiment``, never the predicted one."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, month, year

from starsift.functions.measures import rounded_ratio
from starsift.operators import read_only, rollups, trends
from starsift.operators.ranking import to_sort_columns
from starsift.schema import MIN_REVIEWS
from starsift.sources.tables import STORE_TABLE, read_stored_reviews
from starsift.workspace import materialize

# Default statement for ``store_query``: sentiment counts for each product with at least ``min_reviews`` reviews.
PRODUCT_SENTIMENT_STATEMENT = """
SELECT product, sentiment, review_count, 100 * review_count / product_reviews AS percentage
FROM (SELECT product, sentiment, count(*) AS review_count, sum(count(*)) OVER (PARTITION BY product) AS product_reviews
      FROM review_predictions GROUP BY product, sentiment)
WHERE product_reviews >= :min_reviews
"""


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored reviews per sentiment, with each count as a percentage of the total."""
    return rollups.sentiment_share(read_stored_reviews(spark, data_dir))


def sentiment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and unrounded percentages for all three sentiments, zero-filling missing ones for charting."""
    return rollups.label_overview(read_stored_reviews(spark, data_dir))


def category_rollup(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Aggregate review count, sentiment distribution and mean rating by category, most negative first."""
    return rollups.rollup(
        read_stored_reviews(spark, data_dir), ["category"], min_reviews
    )


def brand_rollup(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Aggregate review count, sentiment distribution and mean rating by brand, most negative first."""
    return rollups.rollup(read_stored_reviews(spark, data_dir), ["brand"], min_reviews)


def brand_rollup_folded(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Aggregate by brand with case- and accent-insensitive grouping, as in common SQL collations."""
    return rollups.normalized_rollup(
        read_stored_reviews(spark, data_dir), ["brand"], min_reviews
    )


def folded_rollups(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Aggregate by category and by product with case- and accent-insensitive grouping."""
    keys = ["product", "brand", "category"]
    measures = materialize(
        rollups.aggregate_measures(read_stored_reviews(spark, data_dir), *keys)
    )
    by_product, by_category = (
        rollups.normalized_rollup(measures, group_keys, min_reviews).select(
            lit(group_keys[0]).alias("dimension"), "*"
        )
        for group_keys in (keys, ["category"])
    )
    groups = by_product.unionByName(by_category, allowMissingColumns=True).drop(
        "spelling_count"
    )
    return groups.orderBy(
        "dimension", *to_sort_columns(rollups.rollup_sort_order(*keys))
    )


def product_rollup(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Aggregate review count, sentiment distribution and mean rating by (product, brand, category)."""
    return rollups.rollup(
        read_stored_reviews(spark, data_dir),
        ["product", "brand", "category"],
        min_reviews,
    )


def monthly_rollup(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return the sentiment distribution for each month with at least ``min_reviews`` reviews."""
    return rollups.monthly_rollup(read_stored_reviews(spark, data_dir), min_reviews)


def category_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored reviews by category and sentiment."""
    keys = ("category", "sentiment")
    return rollups.count_by(read_stored_reviews(spark, data_dir), *keys).orderBy(*keys)


def category_average_rating(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return the mean rating for each category with at least ``min_reviews`` reviews, lowest first."""
    categories = rollups.filter_by_min_reviews(
        rollups.aggregate_measures(read_stored_reviews(spark, data_dir), "category"),
        min_reviews,
    )
    ratings = rollups.with_ratios(categories).select(
        "category", "review_count", "average_rating"
    )
    return ratings.orderBy("average_rating", "category")


def year_month_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored reviews by year, month and sentiment."""
    date_parts = year("review_date").alias("review_year"), month("review_date").alias(
        "review_month"
    )
    counts = rollups.count_by(
        read_stored_reviews(spark, data_dir), *date_parts, "sentiment"
    )
    return counts.orderBy("review_year", "review_month", "sentiment")


def brand_negative_percentage(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return the negative percentage for each brand with at least ``min_reviews`` reviews, highest first."""
    brands = rollups.filter_by_min_reviews(
        rollups.aggregate_measures(read_stored_reviews(spark, data_dir), "brand"),
        min_reviews,
    )
    negative_pct = rounded_ratio("100 * negative_count", "review_count").alias(
        "negative_percentage"
    )
    return brands.select("brand", "review_count", negative_pct).orderBy(
        desc("negative_percentage"), "brand"
    )


def product_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored reviews by product and category, highest count first."""
    keys = ("product", "category")
    return rollups.count_by(read_stored_reviews(spark, data_dir), *keys).orderBy(
        desc("review_count"), *keys
    )


def segment_month_trend(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Compute the month-over-month change in negative percentage, overall and by category, brand and product."""
    return trends.month_over_month(
        trends.segment_months(read_stored_reviews(spark, data_dir), min_reviews)
    )


def segment_endpoint_trend(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Compare each segment's negative percentage in its first and last month with at least ``min_reviews`` reviews."""
    return trends.first_to_last_month_change(
        trends.segment_months(read_stored_reviews(spark, data_dir), min_reviews)
    )


def query_reviews(
    reviews: DataFrame, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Answer a SELECT statement that calls the reviews ``review_predictions``.

    ``parameters`` are bound to markers like ``:product`` and never become part of the text. A statement that would
    write, run other code than Spark's built-in functions, or read another table is refused.
    """
    return read_only.run_select_query(reviews, STORE_TABLE, statement, parameters or {})


def store_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = PRODUCT_SENTIMENT_STATEMENT,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Run read-only SQL on the store with ``:min_reviews`` bound. Defaults to sentiment counts per product."""
    return query_reviews(
        read_stored_reviews(spark, data_dir), statement, {"min_reviews": min_reviews}
    )
