"""Read a review table from a SQL database for migration into a review store."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from starsift.schema import STORED_REVIEW_SCHEMA
from starsift.sources.parquet import require_columns

DEFAULT_PARTITIONS = 32
_KEY_DIGITS = 8


def key_range_predicates(num_partitions: int) -> list[str]:
    """Build range predicates so each row matches exactly one. Review IDs are hashes, so partition sizes are similar."""
    bounds = [
        f"'{16**_KEY_DIGITS * i // num_partitions:0{_KEY_DIGITS}x}'"
        for i in range(1, num_partitions)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"review_id >= {low} AND review_id < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"review_id < {bounds[0]} OR review_id IS NULL",
        *inner_predicates,
        f"review_id >= {bounds[-1]}",
    ]


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    num_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Read the review store columns from a JDBC table, split into ``num_partitions`` primary key ranges.

    ``properties`` holds the credentials. The database's JDBC driver JAR must be on Spark's classpath.
    """
    df = spark.read.jdbc(
        url,
        table,
        predicates=key_range_predicates(num_partitions),
        properties=dict(properties),
    )
    return require_columns(df, STORED_REVIEW_SCHEMA, table).select(
        *STORED_REVIEW_SCHEMA
    )
