"""Compute prefix sums and next-key lookups over a global ordering without moving all rows to a single partition.

Rows are range-partitioned by the sort key. Window functions run within each range, and one summary row per range
carries state across range boundaries. A skewed key simply spans multiple ranges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lead, spark_partition_id, struct

from starsift.llm.staging import stage


def _range_partition(df: DataFrame, order_by: list[str]) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to give both branches of the plan the same ranges.
    return stage(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: list[str],
    partition_by: tuple = (),
) -> DataFrame:
    """Add the sum of ``value_col`` over preceding rows in each ``partition_by`` group. ``order_by`` must have no ties."""
    partitioned_df = _range_partition(df, [*partition_by, *order_by])
    group_cols = [*partition_by, "_range"]
    range_totals_df = partitioned_df.groupBy(*group_cols).agg(
        F.sum(value_col).alias("_sum")
    )
    range_offset = F.sum("_sum").over(
        Window.partitionBy(*partition_by).orderBy("_range")
    ) - col("_sum")
    offsets_df = range_totals_df.select(
        struct(*group_cols).alias("_key"), range_offset.alias("_carried")
    )
    running_window = (
        Window.partitionBy("_key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = partitioned_df.withColumn("_key", struct(*group_cols)).join(
        offsets_df.hint("shuffle_hash"), "_key"
    )
    return joined_df.select(
        *df.columns,
        (
            col("_carried") + F.sum(value_col).over(running_window) - col(value_col)
        ).alias(output_col)
    )


def with_next_key(df: DataFrame, output_col: str, key_col: str) -> DataFrame:
    """Add the next larger value of the unique ``key_col``, wrapping around from the maximum to the minimum."""
    partitioned_df = _range_partition(df, [key_col])
    range_window = Window.orderBy("_range")
    next_range_min = coalesce(
        lead("_least").over(range_window), first("_least").over(range_window)
    )
    boundaries_df = (
        partitioned_df.groupBy("_range")
        .agg(F.min(key_col).alias("_least"))
        .select("_range", next_range_min.alias("_following"))
    )
    next_in_range = lead(key_col).over(Window.partitionBy("_range").orderBy(key_col))
    joined_df = partitioned_df.join(boundaries_df.hint("shuffle_hash"), "_range")
    return joined_df.select(
        *df.columns, coalesce(next_in_range, "_following").alias(output_col)
    )
