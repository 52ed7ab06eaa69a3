"""Read and write bucketed Parquet directories, so joins and aggregations on the bucket key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so each directory is temporarily registered as an external table.
Dropping the table leaves the files in place, and no persistent metastore is required.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.files import FileSystemClient


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"starsift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _location_clause(fs: FileSystemClient, path: str) -> str:
    return (
        "LOCATION '" + fs.absolute(path).replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _bucketing_clause(key: str, buckets: int) -> str:
    return f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets:d} BUCKETS"


def write_bucketed(
    rows: DataFrame, path: str, key: str, buckets: int, partition_by: str | None = None
) -> None:
    """Write a new bucketed directory. Input partitioned to match the buckets produces one sorted file per bucket."""
    spark = rows.sparkSession
    writer = (
        rows.write.option("path", FileSystemClient(spark).absolute(path))
        .bucketBy(buckets, key)
        .sortBy(key)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, format="parquet", partitionBy=partition_by)


def read_bucketed(
    spark: SparkSession, path: str, columns: str, key: str, buckets: int
) -> DataFrame:
    """Read ``columns`` (a DDL string) from a directory written with the same bucket key and bucket count."""
    with _temp_table_name(spark) as table_name:
        clauses = f"{_bucketing_clause(key, buckets)} {_location_clause(FileSystemClient(spark), path)}"
        spark.sql(f"CREATE TABLE {table_name} ({columns}) USING parquet {clauses}")
        df = spark.table(table_name)
        return df.select(*df.columns)


@contextmanager
def bucketed_parts(
    spark: SparkSession, paths: Mapping[str, str], columns: str, key: str, buckets: int
) -> Iterator[DataFrame]:
    """Expose bucketed directories as one table within a ``with`` block, partitioned by ``part`` (the ``paths`` key)."""
    fs = FileSystemClient(spark)
    parent_dir = next(iter(paths.values())).rpartition("/")[0]
    with _temp_table_name(spark) as table_name:
        clauses = f"PARTITIONED BY (part) {_bucketing_clause(key, buckets)} {_location_clause(fs, parent_dir)}"
        spark.sql(
            f"CREATE TABLE {table_name} ({columns}, part string) USING parquet {clauses}"
        )
        partitions = " ".join(
            f"PARTITION (part = '{part}') {_location_clause(fs, path)}"
            for part, path in paths.items()
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {partitions}")
        yield spark.table(table_name)
