"""Join helpers for skewed keys, null-safe matching and filling in missing keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, expr, lit, xxhash64

from starsift.workspace import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
HOT_KEYS = 2_000
HOT_BYTES = 32 * 1024 * 1024
_BYTES_PER_VALUE = 16


def _estimate_row_bytes(rows: DataFrame) -> Column:
    lengths = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    return expr(" + ".join([f"{_BYTES_PER_VALUE * len(rows.columns)}L", *lengths]))


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a flat DataFrame is small enough to broadcast. Scans the data instead of using plan statistics."""
    return (
        rows.agg(F.sum(_estimate_row_bytes(rows))).first()[0] or 0
    ) <= BROADCAST_BYTES


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the reviews. Spark underestimates ID column sizes by 10x."""
    return rows.hint("merge")


def prepare_join_keys(keys: DataFrame) -> DataFrame:
    """Prepare the right side of a semi or anti join: broadcast it if it fits, otherwise deduplicate and shuffle it."""
    return (
        broadcast(keys) if fits_broadcast(keys) else disable_broadcast(keys.distinct())
    )


def _find_hot_key_hashes(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the ``hot_hash`` of up to ``HOT_KEYS`` most frequent keys, capped at ``HOT_BYTES`` of lookup rows."""
    key_hash = xxhash64(key).alias("hot_hash")
    top_keys = (
        facts.groupBy(key_hash)
        .count()
        .orderBy(desc("count"), "hot_hash")
        .limit(HOT_KEYS)
    )
    row_sizes = lookup.select(
        key_hash, _estimate_row_bytes(lookup).alias("bytes")
    ).filter(col("bytes") <= HOT_BYTES)
    cumulative_bytes = expr("sum(bytes) OVER (ORDER BY count DESC, hot_hash)")
    candidates = row_sizes.join(broadcast(top_keys), "hot_hash").withColumn(
        "fits", cumulative_bytes <= HOT_BYTES
    )
    return materialize(candidates.filter("fits").select("hot_hash"))


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join skewed ``facts`` to a materialized ``lookup`` with one row per non-null key.

    A small lookup is broadcast in full. For a large lookup, only the hot keys that fit the size limit are broadcast,
    and the remaining facts use a sort-merge join. ``how`` must be an inner or left join type.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)
    hot_hashes = broadcast(_find_hot_key_hashes(facts, lookup, key))
    is_hot = xxhash64(key) == col("hot_hash")
    hot_facts, hot_lookup = (
        df.join(hot_hashes, is_hot, "left_semi") for df in (facts, lookup)
    )
    cold_joined = facts.join(hot_hashes, is_hot, "left_anti").join(
        disable_broadcast(lookup), key, how
    )
    return hot_facts.join(broadcast(hot_lookup), key, how).unionByName(cold_joined)


def join_null_safe(
    rows: DataFrame, other_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality, so null keys match each other."""
    other_keys = other_df.selectExpr(*[f"{key} AS other_{key}" for key in keys])
    return rows.join(
        other_keys, expr(" AND ".join(f"{key} <=> other_{key}" for key in keys)), how
    )


def fill_missing_keys(counts: DataFrame, key: str, values: list) -> DataFrame:
    """Return one row of ``counts`` for each key in ``values``, with zeros for missing keys."""
    all_keys = counts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(values)).alias(key)
    )
    return all_keys.join(counts, key, "left").fillna(0)
