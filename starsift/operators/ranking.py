"""Rank rows without shuffling a whole group to one task. ``order_by`` is a list of SQL sort keys like 'rating DESC'."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from starsift.workspace import materialize

# Spark only applies a per-group limit before the shuffle if the limit is within this threshold.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALT_BUCKETS = 256


def to_sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Convert SQL sort keys to columns for ``orderBy``. Nulls sort as the smallest values."""
    return [
        expr(key.removesuffix(" DESC")).desc() if key.endswith(" DESC") else expr(key)
        for key in order_by
    ]


def row_number(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Return the 1-based row number within each group. Each group runs in a single task, so groups must be small."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return expr(
        f"row_number() OVER ({partition_clause} ORDER BY {', '.join(order_by)})"
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``rank_col`` if given.

    Spark applies the limit in each task before the shuffle (``WindowGroupLimit``, ``TakeOrderedAndProject``), so a
    skewed group shuffles at most ``limit`` rows per task. If the limit exceeds the threshold for that optimization,
    groups are first salted and limited per bucket.
    """
    row_number_col = rank_col or "place_in_group"

    def take_top_n(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        return candidates.withColumn(
            row_number_col, row_number(group_keys, order_by)
        ).filter(f"{row_number_col} <= {limit:d}")

    if not keys:
        df = df.orderBy(to_sort_columns(order_by)).limit(limit)
    elif limit > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        df = take_top_n(
            df, [*keys, f"pmod(xxhash64({', '.join(df.columns)}), {_NUM_SALT_BUCKETS})"]
        )
    ranked = take_top_n(df, keys)
    return ranked if rank_col else ranked.drop(row_number_col)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], rank_col: str
) -> DataFrame:
    """Add a global 1-based row number by numbering rows within each range partition and adding its offset."""
    partitioned = materialize(
        df.repartitionByRange(*to_sort_columns(order_by)).withColumn(
            "range_no", spark_partition_id()
        )
    )
    partition_sizes = partitioned.groupBy("range_no").count()
    offsets = partition_sizes.selectExpr(
        "range_no", "sum(count) OVER (ORDER BY range_no) - count AS rows_before"
    )
    global_row_number = col("rows_before") + row_number(["range_no"], order_by)
    return partitioned.join(broadcast(offsets), "range_no").select(
        *df.columns, global_row_number.alias(rank_col)
    )
