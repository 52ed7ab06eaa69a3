"""Monthly trends in the percentage of negative reviews, overall and by category, brand and product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, min_by

from starsift.functions.measures import direction
from starsift.functions.rows import explode_segments
from starsift.operators.rollups import (
    filter_by_min_reviews,
    aggregate_monthly_measures,
    with_ratios,
)
from starsift.schema import MIN_REVIEWS

_SEGMENT_KEYS = ("dimension", "segment")


def segment_months(reviews: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Compute the negative percentage for each segment and month with at least ``min_reviews`` reviews.

    Reviews are pre-aggregated once, so only the counts are exploded across the four dimensions.
    """
    counts = aggregate_monthly_measures(
        reviews.filter("review_date IS NOT NULL"), "product", "brand", "category"
    )
    segments = explode_segments(
        all="string(NULL)", category="category", brand="brand", product="product"
    )
    monthly_stats = with_ratios(
        filter_by_min_reviews(
            aggregate_monthly_measures(counts.select("*", segments), *_SEGMENT_KEYS),
            min_reviews,
        )
    )
    return monthly_stats.select(
        *_SEGMENT_KEYS,
        "review_month",
        "review_count",
        "negative_count",
        "negative_percentage"
    )


def month_over_month(monthly_stats: DataFrame) -> DataFrame:
    """Add the percentage-point change since each segment's previous available month to ``segment_months`` output."""
    segment_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy("review_month")
    return monthly_stats.withColumns(
        {
            "previous_month": lag("review_month").over(segment_window),
            "change_points": col("negative_percentage")
            - lag("negative_percentage").over(segment_window),
        }
    )


def first_to_last_month_change(monthly_stats: DataFrame) -> DataFrame:
    """Compute the percentage-point change between each segment's first and last month in ``segment_months`` output."""
    endpoints = monthly_stats.groupBy(*_SEGMENT_KEYS).agg(
        F.min("review_month").alias("first_month"),
        F.max("review_month").alias("last_month"),
        min_by("negative_percentage", "review_month").alias("first_percentage"),
        max_by("negative_percentage", "review_month").alias("last_percentage"),
    )
    changes = endpoints.selectExpr(
        "*", "last_percentage - first_percentage AS change_points"
    )
    return changes.withColumn("direction", direction("change_points"))
