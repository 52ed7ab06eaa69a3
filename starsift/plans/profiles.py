"""Data profiling jobs, both exact and approximate (sketch-based)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsift.operators import cleaning, profiling, sketches, terms
from starsift.schema import EXPORT_SCHEMA
from starsift.sources import tables
from starsift.sources.outputs import OutputFolder
from starsift.workspace import materialize


def export_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the raw exports by size, completeness, date range and duplicates, to choose which one to analyse.

    The JSON report also lists the ``EXPORT_SCHEMA`` columns missing from each export.
    """
    names = (tables.CURRENT_EXPORT, tables.LEGACY_EXPORT)
    exports = {name: tables.read_full_export(spark, data_dir, name) for name in names}
    current, legacy = (
        profiling.export_profile(exports[n]).select(lit(n).alias("export_name"), "*")
        for n in names
    )
    profiles = materialize(current.union(legacy))
    date_casts = {
        name: col(name).cast("string") for name in ("first_date", "last_date")
    }
    report = {
        row.export_name: row.asDict()
        for row in profiles.withColumns(date_casts).collect()
    }
    for name, export in exports.items():
        report[name]["lacking_columns"] = [
            column for column in EXPORT_SCHEMA if column not in export.columns
        ]
    OutputFolder(spark, output_dir).json("export_profile.json", report)
    return profiles


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values for each column of the raw export."""
    return profiling.column_profile(tables.read_full_export(spark, data_dir))


def profile_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate review texts, both across the export and within the same product and rating."""
    return profiling.profile_duplicate_texts(
        tables.read_current_export(spark, data_dir)
    )


def repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate texts, to distinguish short generic praise from reviews copied across products."""
    return profiling.find_duplicate_texts(tables.read_current_export(spark, data_dir))


def optional_metadata_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise recommendations, purchases and helpful votes per sentiment, without treating nulls as false."""
    reviews = cleaning.clean(
        tables.read_current_export(spark, data_dir),
        ["sentiment", *profiling.OPTIONAL_COLUMNS],
    )
    return profiling.profile_optional_metadata(reviews)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each export column, shuffling only one sketch per column and task."""
    return sketches.estimate_column_cardinality(
        tables.read_full_export(spark, data_dir)
    )


def approx_product_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct usernames and texts per product over both exports, to detect counts inflated by duplicates."""
    exports = tables.read_current_export(spark, data_dir).unionByName(
        tables.legacy_export(spark, data_dir)
    )
    return sketches.estimate_product_cardinality(exports)


def approx_negative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top complaint terms in bounded memory, for stores with too many distinct terms to count exactly."""
    complaints = terms.filter_complaints(tables.read_stored_reviews(spark, data_dir))
    return sketches.frequent_terms(
        complaints, "review_text", tables.stop_words(spark, data_dir)
    )


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length quantiles per sentiment, to show how much input the model receives."""
    return sketches.length_quantiles(tables.read_stored_reviews(spark, data_dir))
