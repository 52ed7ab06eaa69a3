"""Helpers for reading corpus tables and for validating and deduplicating documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
)

from starsift.sources.parquet import open_parquet, require_columns
from starsift.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a corpus directory."""
    return open_parquet(spark, table_path(data_dir, name))


def column(name: str) -> Column:
    """Return the column with exactly this name, quoted so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept, with the other columns as
    tiebreakers. The ids are checked first to avoid shuffling the texts when there are no duplicates.
    """
    docs = require_columns(docs, ["doc_id", "text"], "The documents table").filter(
        "doc_id IS NOT NULL"
    )
    if docs.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    row = struct(*map(column, docs.columns))
    max_row = max_by(row, struct(col("text"), to_json(row)))
    return docs.groupBy("doc_id").agg(max_row.alias("chosen")).select("chosen.*")


def texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return a non-null ``doc_id`` and ``text``, plus any ``extra_cols``, for each deduplicated document."""
    docs = require_columns(docs, ["doc_id", "text"], "The documents table")
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return deduplicate_by_doc_id(
        docs.select(col("doc_id").cast("long"), text, *extra_cols)
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def join_on_doc_id(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``results``, which has at most one row per ``doc_id``, to the documents.

    Uses a shuffle hash join, so neither side is sorted or broadcast.
    """
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)
