"""Read input tables from a data folder. Each is stored as ``<name>.parquet``, either a single file or a folder."""

import logging

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, trim

from starsift.errors import InputError
from starsift.schema import EXPORT_SCHEMA, INPUT_TABLE_SCHEMAS
from starsift.sources.files import FileSystemClient, join
from starsift.sources.parquet import open_parquet, read_parquet, require_columns
from starsift.sources.store import read_store

CURRENT_EXPORT = "review_export"
LEGACY_EXPORT = "legacy_export"
STORE_TABLE = "review_predictions"

# The stop word list is copied to every task, so its size is capped.
MAX_STOP_WORDS = 200_000


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data folder."""
    return join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(
        spark, table_path(data_dir, table_name), INPUT_TABLE_SCHEMAS[table_name]
    )


def read_stored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reviews from the review store."""
    return read_store(spark, table_path(data_dir, STORE_TABLE))


def read_current_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the required columns of the current raw export."""
    return read_table(spark, data_dir, CURRENT_EXPORT)


def legacy_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy export, aligned by name to the current schema. Its missing ``primary_categories`` is null."""
    export_df = read_full_export(spark, data_dir, LEGACY_EXPORT).withColumn(
        "primary_categories", lit(None).cast("string")
    )
    return require_columns(export_df, EXPORT_SCHEMA, LEGACY_EXPORT).select(
        *EXPORT_SCHEMA
    )


def read_full_export(
    spark: SparkSession, data_dir: str, table_name: str = CURRENT_EXPORT
) -> DataFrame:
    """Read all columns of a raw export without enforcing a schema."""
    return open_parquet(spark, table_path(data_dir, table_name))


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the data folder's stop words, falling back to the standard list if the table does not exist."""
    path = table_path(data_dir, "stop_words")
    return (
        read_stop_words(spark, path)
        if FileSystemClient(spark).exists(path)
        else standard_stop_words()
    )


def standard_stop_words() -> list[str]:
    """The 318 English stop words of scikit-learn. Where that is not installed, Spark's shorter list stands in."""
    try:
        from sklearn.feature_extraction.text import ENGLISH_STOP_WORDS
    except ImportError:
        logging.getLogger(__name__).warning(
            "scikit-learn is not installed, so Spark's 181 stop words are used."
        )
        return sorted(StopWordsRemover.loadDefaultStopWords("english"))
    return sorted(ENGLISH_STOP_WORDS)


def read_stop_words(spark: SparkSession, path: str) -> list[str]:
    """Read stop words from a .txt file with one word per line, or from a Parquet table with a ``word`` column."""
    if str(path).endswith(".txt") and FileSystemClient(spark).exists(path):
        words_df = spark.read.text(str(path)).select(trim("value").alias("word"))
    else:
        words_df = read_parquet(spark, path, INPUT_TABLE_SCHEMAS["stop_words"])
    rows = words_df.take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise InputError(
            f"The stop word list may hold at most {MAX_STOP_WORDS:,} words."
        )
    return sorted(row.word for row in rows if row.word)
