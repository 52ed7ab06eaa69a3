"""Read Parquet tables and enforce a declared schema."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starsift.errors import InputError
from starsift.schema import Schema
from starsift.sources.files import FileSystemClient, join

_PARQUET_GLOB = "{*,*=*/*,*=*/*=*/*,*=*/*=*/*=*/*}.parquet"


def is_parquet_table(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a Parquet file or a folder of Parquet files, optionally partitioned."""
    fs = FileSystemClient(spark)
    return (
        str(path).endswith(".parquet")
        if fs.is_file(path)
        else fs.any_match(join(path, _PARQUET_GLOB))
    )


def open_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a Parquet file or folder."""
    if not FileSystemClient(spark).any_match(path):
        raise InputError(f"There is no table at {path}.")
    try:
        return spark.read.parquet(str(path))
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise InputError(
                f"There is no table at {path}: it holds no Parquet file."
            ) from None
        raise


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``InputError`` if any required column is missing."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise InputError(f"{source} lacks the columns {', '.join(missing_columns)}.")
    return df


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        ]
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the schema. The optimizer knows it is empty and prunes joins and unions on it."""
    return conform_to_schema(spark.range(1).select(), schema).limit(0)


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table with the given schema. Raise on missing columns, which Spark would otherwise read as null."""
    return conform_to_schema(
        require_columns(open_parquet(spark, path), schema, path), schema
    )
