"""Sentiment counts, percentages and average ratings per group.

Every function here accepts either labelled reviews or the output of ``aggregate_measures`` at a finer grain. A report
can therefore scan the reviews once and derive all its tables from one small pre-aggregated result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, grouping, lit

from starsift.functions.calendar import format_year_month, month_start
from starsift.functions.measures import percentage, rounded_ratio, share
from starsift.functions.rows import explode_rows
from starsift.functions.text import fold_case_and_accents
from starsift.operators.joins import fill_missing_keys
from starsift.operators.ranking import to_sort_columns, top_n_per_group
from starsift.schema import LABELS, MIN_REVIEWS

LABEL_COUNTS = tuple(f"{label.lower()}_count" for label in LABELS)
PERCENTAGES = tuple(f"{label.lower()}_percentage" for label in LABELS)
COUNTS = ("review_count", *LABEL_COUNTS)

# Additive measures. Ratings are summed as integer tenths of a star, so the sum is exact regardless of order.
MEASURES = {
    "review_count": "count(*)",
    **{
        name: f"count_if(sentiment = '{label}')"
        for name, label in zip(LABEL_COUNTS, LABELS)
    },
    "rating_tenths": "sum(bigint(rint(double(rating) * 10)))",
}

STAR_RATINGS = [1, 2, 3, 4, 5]


def measure_aggregates(reviews: DataFrame) -> list[Column]:
    """Return the aggregate expressions for ``MEASURES``, summing existing measures if the input is pre-aggregated."""
    if "review_count" in reviews.columns:
        return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in MEASURES]
    return [expr(f"{agg_expr} AS {name}") for name, agg_expr in MEASURES.items()]


def aggregate_measures(reviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``MEASURES`` by the given keys."""
    return reviews.groupBy(*keys).agg(*measure_aggregates(reviews))


def aggregate_monthly_measures(reviews: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``MEASURES`` by the given keys and ``review_month``, truncating ``review_date`` to the month."""
    monthly = aggregate_measures(
        reviews.withColumn("review_date", month_start("review_date")),
        *keys,
        "review_date",
    )
    return monthly.withColumn("review_month", format_year_month("review_date"))


def aggregate_by_group_and_month(reviews: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``MEASURES`` by the keys and separately by month in one scan. ``is_month`` flags the monthly rows."""
    with_month = reviews.withColumn("review_date", month_start("review_date"))
    is_month = (grouping("review_date") == 0).alias("is_month")
    return with_month.groupingSets([keys, ["review_date"]], *keys, "review_date").agg(
        is_month, *measure_aggregates(reviews)
    )


def count_by(reviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the ``review_count`` per group."""
    return aggregate_measures(reviews, *keys).drop(*LABEL_COUNTS, "rating_tenths")


def with_ratios(aggregated: DataFrame, round_rating: bool = True) -> DataFrame:
    """Add each label's percentage and the ``average_rating``, optionally rounding the rating to two decimals."""
    ratios = {
        name: percentage(count_col, "review_count")
        for name, count_col in zip(PERCENTAGES, LABEL_COUNTS)
    }
    average_rating = (rounded_ratio if round_rating else share)(
        "rating_tenths", "10 * review_count"
    )
    return aggregated.withColumns(ratios | {"average_rating": average_rating})


def filter_by_min_reviews(aggregated: DataFrame, min_reviews: int) -> DataFrame:
    """Keep groups with at least ``min_reviews`` reviews, so that they are large enough to compare."""
    return aggregated.filter(f"review_count >= {min_reviews:d}")


def rollup_sort_order(*keys: str) -> list[str]:
    """Return the rollup sort order: negative percentage descending, then the keys."""
    return ["negative_percentage DESC", *keys]


def rollup(
    reviews: DataFrame, keys: Sequence[str], min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return counts, sentiment mix and average rating for groups meeting ``min_reviews``, most negative first."""
    groups = with_ratios(
        filter_by_min_reviews(aggregate_measures(reviews, *keys), min_reviews)
    )
    return groups.selectExpr(*keys, *COUNTS, "average_rating", *PERCENTAGES).sort(
        to_sort_columns(rollup_sort_order(*keys))
    )


def monthly_rollup(reviews: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Return the sentiment mix of months meeting ``min_reviews``, in date order. Null dates form their own group."""
    monthly = with_ratios(
        filter_by_min_reviews(aggregate_monthly_measures(reviews), min_reviews)
    )
    return monthly.selectExpr("review_month", *COUNTS, *PERCENTAGES).orderBy(
        "review_month"
    )


def normalized_rollup(
    reviews: DataFrame, keys: Sequence[str], min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Roll up by case- and accent-insensitive keys, labelling each group with its most frequent spelling."""
    normalized_keys = {f"folded_{key}": fold_case_and_accents(key) for key in keys}
    spellings = aggregate_measures(reviews, *keys).withColumns(normalized_keys)
    groups = spellings.groupBy(*normalized_keys).agg(
        expr(f"min(struct(-review_count, {', '.join(keys)})) AS shown"),
        expr(f"count({keys[0]}) AS spelling_count"),
        *measure_aggregates(spellings),
    )
    return (
        with_ratios(filter_by_min_reviews(groups, min_reviews))
        .selectExpr(
            *[f"shown.{key}" for key in keys],
            "spelling_count",
            *COUNTS,
            "average_rating",
            *PERCENTAGES,
        )
        .orderBy(to_sort_columns(rollup_sort_order(*keys)))
    )


def sentiment_share(reviews: DataFrame) -> DataFrame:
    """Return the count and percentage, rounded to two decimals, of each sentiment present in the data."""
    pct_of_total = rounded_ratio("100 * review_count", "sum(review_count) OVER ()")
    return (
        count_by(reviews, "sentiment")
        .withColumn("percentage", pct_of_total)
        .orderBy("sentiment")
    )


def label_overview(reviews: DataFrame) -> DataFrame:
    """Return the count and unrounded percentage of all three labels, including those with no reviews."""
    rows = [
        {
            "sentiment": lit(label),
            "review_count": count_col,
            "percentage": percentage(count_col, "review_count"),
        }
        for label, count_col in zip(LABELS, LABEL_COUNTS)
    ]
    return aggregate_measures(reviews).select(explode_rows(*rows))


def negative_summary(
    reviews: DataFrame, keys: Sequence[str], min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return counts, unrounded average rating and negative share (0 to 1) per group, most negative first.

    Groups with fewer than ``min_reviews`` reviews are excluded.
    """
    return (
        with_ratios(
            filter_by_min_reviews(aggregate_measures(reviews, *keys), min_reviews),
            round_rating=False,
        )
        .selectExpr(*keys, "review_count", "average_rating", "negative_count")
        .withColumn("negative_share", share("negative_count", "review_count"))
        .orderBy(desc("negative_share"), desc("review_count"), *keys)
    )


def monthly_label_counts(reviews: DataFrame) -> DataFrame:
    """Return one row per month with reviews, and one count column per label."""
    return (
        aggregate_monthly_measures(reviews)
        .select("review_month", *LABEL_COUNTS)
        .orderBy("review_month")
    )


def top_groups_by_count(reviews: DataFrame, key: str, limit: int) -> DataFrame:
    """Return label counts for the top ``limit`` groups by review count."""
    ranked = top_n_per_group(
        aggregate_measures(reviews, key),
        [],
        ["review_count DESC", key],
        limit,
        "volume_rank",
    )
    return ranked.select("volume_rank", key, *COUNTS)


def rating_crosstab(reviews: DataFrame) -> DataFrame:
    """Return label counts and the percentage of reviews per whole-star rating, including ratings with no reviews."""
    counts = fill_missing_keys(
        aggregate_measures(reviews, "rating"), "rating", STAR_RATINGS
    )
    pct_of_total = percentage("review_count", "sum(review_count) OVER ()")
    return (
        counts.select("rating", *COUNTS)
        .withColumn("percentage", pct_of_total)
        .orderBy("rating")
    )


def detailed_category_rollup(
    reviews: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Roll up sentiment by each entry of the comma-separated ``categories``.

    Aggregates before exploding, so each distinct list is split only once.
    """
    categories_expr = "array_remove(array_distinct(transform(split(categories, ','), entry -> trim(entry))), '')"
    exploded = aggregate_measures(reviews, "categories").selectExpr(
        "*", f"explode({categories_expr}) AS detailed_category"
    )
    return (
        with_ratios(
            filter_by_min_reviews(
                aggregate_measures(exploded, "detailed_category"), min_reviews
            ),
            round_rating=False,
        )
        .selectExpr(
            "detailed_category", *COUNTS, "average_rating", "negative_percentage"
        )
        .orderBy(to_sort_columns(rollup_sort_order("detailed_category")))
    )
