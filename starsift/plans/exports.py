"""Raw export jobs: ingestion, cleaning, deduplication, merging and aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift.errors import InputError
from starsift.functions.rows import explode_segments
from starsift.operators import cleaning, matching, rollups
from starsift.schema import EXPORT_SCHEMA, LABELS, MIN_REVIEWS
from starsift.sources import deliveries, tables
from starsift.sources.outputs import OutputFolder
from starsift.sources.parquet import is_parquet_table, read_parquet
from starsift.workspace import run_in_parallel, materialize

LARGEST_CATEGORIES = 12
SUMMARY_DIMENSIONS = ("category", "brand")


def _read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.parse_files(tables.read_table(spark, data_dir, "export_files"))


def _read_cleaned_export(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return cleaning.clean(
        tables.read_current_export(spark, data_dir), [*columns, "rating", "sentiment"]
    )


def read_export(spark: SparkSession, path: str, output: OutputFolder) -> DataFrame:
    """Read a raw export from Parquet or CSV. CSV files are validated and written to landing tables in ``output``."""
    if str(path).endswith(".parquet") or is_parquet_table(spark, path):
        return read_parquet(spark, path, EXPORT_SCHEMA)
    raw, quarantine = deliveries.write_landing_tables(
        deliveries.read_csv_folder(spark, path), output
    )
    if raw.isEmpty() and (
        invalid_file := quarantine.filter("missing_columns != ''").first()
    ):
        raise InputError(
            f"{invalid_file.file_name} lacks the columns {invalid_file.missing_columns}."
        )
    return raw.drop("file_id")


def ingest_csv_folder(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a folder of CSV exports into a raw table, quarantining invalid records with a rejection reason."""
    raw, _ = deliveries.write_landing_tables(
        deliveries.read_csv_folder(spark, csv_dir), OutputFolder(spark, output_dir)
    )
    return raw


def ingest_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered CSV exports into a raw table, quarantining invalid records with a rejection reason."""
    raw, _ = deliveries.write_landing_tables(
        _read_export_records(spark, data_dir), OutputFolder(spark, output_dir)
    )
    return raw


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status, missing header columns and malformed record count of each delivered file."""
    return deliveries.audit_files(_read_export_records(spark, data_dir))


def clean_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the export's valid reviews, trimmed and deduplicated, with a rating-based label and a review ID."""
    cleaned = cleaning.clean(tables.read_current_export(spark, data_dir))
    return OutputFolder(spark, output_dir).table("cleaned_reviews", cleaned)


def clean_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and clean the delivered CSV exports, deduplicating across files so that re-sent files count once."""
    output = OutputFolder(spark, output_dir)
    return output.table(
        "cleaned_reviews",
        cleaning.clean(ingest_export_files(spark, data_dir, output.root)),
    )


def cleaning_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the kept, duplicate and rejected rows of both raw exports, and quarantine the rejected rows."""
    current = tables.read_current_export(spark, data_dir)
    legacy = tables.legacy_export(spark, data_dir)

    def transform_and_union(transform) -> DataFrame:
        current_result = transform(current).select(
            lit(tables.CURRENT_EXPORT).alias("export_name"), "*"
        )
        return current_result.union(
            transform(legacy).select(lit(tables.LEGACY_EXPORT), "*")
        )

    OutputFolder(spark, output_dir).table(
        "quarantine/rejected_rows", transform_and_union(cleaning.rejected_rows)
    )
    return transform_and_union(cleaning.funnel)


def review_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned reviews that share a key and would collapse into one row in the store."""
    reviews = cleaning.clean(
        tables.read_current_export(spark, data_dir), ["review_id", "brand", "category"]
    )
    return cleaning.find_key_collisions(reviews)


def review_level_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reviews deduplicated on product, title, text, rating and date. Matching text alone is not a duplicate."""
    reviews = cleaning.distinct_reviews(tables.read_current_export(spark, data_dir))
    return OutputFolder(spark, output_dir).table("distinct_reviews", reviews)


def export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review overlap between the current and legacy exports for each product."""
    return matching.compute_export_overlap(
        tables.read_current_export(spark, data_dir),
        tables.legacy_export(spark, data_dir),
    )


def merge_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the current and legacy exports and write them as one deduplicated table."""
    merged = matching.merge_exports(
        tables.read_current_export(spark, data_dir),
        tables.legacy_export(spark, data_dir),
    )
    return OutputFolder(spark, output_dir).table("merged_reviews", merged)


def rating_sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the export's reviews by star rating and sentiment label."""
    return rollups.rating_crosstab(_read_cleaned_export(spark, data_dir))


def category_crosstab_top12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label counts for the export's top 12 categories by review count."""
    return rollups.top_groups_by_count(
        _read_cleaned_export(spark, data_dir, "category"),
        "category",
        LARGEST_CATEGORIES,
    )


def monthly_sentiment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the export's review counts to one row per month and one column per label."""
    return rollups.monthly_label_counts(
        _read_cleaned_export(spark, data_dir, "review_date")
    )


def detailed_category_rollup(
    spark: SparkSession, data_dir: str, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Aggregate sentiment by the detailed categories that the export lists for each product."""
    return rollups.detailed_category_rollup(
        _read_cleaned_export(spark, data_dir, "categories"), min_reviews
    )


def summary_counts(reviews: DataFrame) -> DataFrame:
    """Materialize the base aggregate from which all summaries and chart series of an export are derived."""
    return materialize(
        rollups.aggregate_monthly_measures(reviews, *SUMMARY_DIMENSIONS, "rating")
    )


def write_summaries(
    counts: DataFrame, output: OutputFolder, min_reviews: int = MIN_REVIEWS
) -> None:
    """Write the category, brand and monthly summaries of ``summary_counts`` as CSV, and the label counts as JSON."""

    def write_label_counts() -> None:
        totals = rollups.aggregate_measures(counts).first()
        label_counts = {
            label: totals[name] for label, name in zip(LABELS, rollups.LABEL_COUNTS)
        }
        output.json(
            "sentiment_distribution.json",
            {label: count for label, count in label_counts.items() if count},
        )

    summaries = {
        f"{key}_summary": rollups.negative_summary(counts, [key], min_reviews)
        for key in SUMMARY_DIMENSIONS
    }
    summaries["monthly_sentiment"] = rollups.monthly_label_counts(counts)
    run_in_parallel(output.spark, lambda: output.csv_set(summaries), write_label_counts)


def export_summary_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Write summary files directly from the raw export, and return its category and brand summaries."""
    counts = summary_counts(
        _read_cleaned_export(spark, data_dir, *SUMMARY_DIMENSIONS, "review_date")
    )
    write_summaries(counts, OutputFolder(spark, output_dir), min_reviews)
    segments = counts.select(
        "*", explode_segments(**{name: name for name in SUMMARY_DIMENSIONS})
    )
    return rollups.negative_summary(segments, ["dimension", "segment"], min_reviews)
