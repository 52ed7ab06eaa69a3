"""Match reviews by key between two exports, or between an export and the store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, expr, lit, some, struct, when

from starsift.functions.rows import fingerprint
from starsift.operators.cleaning import (
    TIE_BREAK_COLUMNS,
    clean,
    deduplicate_by_review_id,
    get_valid_rows,
)
from starsift.operators.joins import lookup_join
from starsift.operators.ranking import top_n_per_group
from starsift.schema import LABELLED_REVIEW_SCHEMA
from starsift.workspace import materialize


def _union_valid_rows(current: DataFrame, legacy: DataFrame) -> DataFrame:
    tagged = current.withColumn("is_current", lit(True)).unionByName(
        legacy.withColumn("is_current", lit(False))
    )
    return get_valid_rows(tagged)


def _source_membership() -> Column:
    """Return an aggregate expression that labels a group's source as 'current', 'legacy' or 'both'."""
    return (
        when(every("is_current"), "current")
        .when(some("is_current"), "both")
        .otherwise("legacy")
    )


def compute_export_overlap(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Count each product's distinct reviews found in only one of the two raw exports, and those found in both."""
    reviews = (
        _union_valid_rows(current, legacy)
        .groupBy("product", "review_id")
        .agg(_source_membership().alias("found_in"))
    )
    return reviews.groupBy("product").agg(
        expr("count_if(found_in = 'current') AS only_current"),
        expr("count_if(found_in = 'legacy') AS only_legacy"),
        expr("count_if(found_in = 'both') AS in_both"),
        expr("count_if(found_in = 'both') / count(*) AS overlap_share"),
    )


def get_most_common_categories(export: DataFrame) -> DataFrame:
    """Return each product's most frequent non-empty category in the cleaned export."""
    counts = (
        clean(export, ["product", "category"])
        .filter("category != ''")
        .groupBy("product", "category")
        .count()
    )
    top_categories = top_n_per_group(counts, ["product"], ["count DESC", "category"], 1)
    return top_categories.select("product", col("category").alias("usual_category"))


def merge_exports(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Merge two raw exports and deduplicate by review ID, preferring the current export.

    The legacy schema has no category, so legacy-only reviews are backfilled with the product's most frequent category.
    """
    priority = struct(
        "is_current", *TIE_BREAK_COLUMNS, "review_date", "rating", "sentiment"
    )
    reviews = (
        _union_valid_rows(current, legacy)
        .groupBy("review_id")
        .agg(F.max(priority).alias("preferred"), _source_membership().alias("found_in"))
        .select("review_id", "preferred.*", "found_in")
    )
    backfilled = lookup_join(
        reviews.filter("NOT is_current"),
        materialize(get_most_common_categories(current)),
        "product",
        "left",
    )
    backfilled = backfilled.withColumn("category", coalesce("usual_category", lit("")))
    columns = [*LABELLED_REVIEW_SCHEMA, "found_in"]
    return (
        reviews.filter("is_current").select(columns).union(backfilled.select(columns))
    )


def reconcile(export: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the cleaned rows of a raw export with the stored reviews and count each outcome per product.

    Content is compared by fingerprint, so review text is never shuffled.
    """
    string_columns = (
        "product",
        "brand",
        "category",
        "review_title",
        "review_text",
        "sentiment",
    )
    content_hash = fingerprint(
        *string_columns, "string(review_date)", "string(double(rating))"
    )
    exported = get_valid_rows(export).select(
        "review_id", "product", "brand", "category", content_hash.alias("exported")
    )
    joined = deduplicate_by_review_id(exported).join(
        stored.select(
            "review_id",
            col("product").alias("stored_product"),
            content_hash.alias("stored"),
        ),
        "review_id",
        "full",
    )
    outcome = expr("""
        CASE WHEN stored IS NULL THEN 'not_stored'
             WHEN exported IS NULL THEN 'store_only'
             WHEN exported = stored THEN 'stored_equal'
             ELSE 'stored_different' END
    """)
    export_rows = clean(export, ["product"]).withColumn("outcome", lit("export_rows"))
    outcomes = export_rows.union(
        joined.select(coalesce("product", "stored_product"), outcome)
    )
    names = (
        "export_rows",
        "not_stored",
        "stored_equal",
        "stored_different",
        "store_only",
    )
    return outcomes.groupBy("product").agg(
        *[expr(f"count_if(outcome = '{name}') AS {name}") for name in names]
    )
