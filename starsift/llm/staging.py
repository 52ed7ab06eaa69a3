"""Stage intermediate tables in the session's shared directory so they survive executor loss."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.workspace import new_run_dir, switched_on


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files when a query ends instead of at a later garbage collection."""
    return switched_on(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled")


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back to truncate its lineage."""
    spark = df.sparkSession
    path = new_run_dir(spark)
    with eager_shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per ``key``, for joining back to data that may be skewed on that key.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle. Passing the join key
    through an aggregate function forces another shuffle of the result, which is much cheaper than staging it.
    """
    grouped = df.groupBy(col(key).alias("_group"))
    return grouped.agg(F.min(key).alias(key), *aggregates).drop("_group").hint("merge")


def compute_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the number of tasks needed so that none exceeds ``max_per_task`` and every core has a task."""
    return max(spark.sparkContext.defaultParallelism, -(-total_size // max_per_task))


def compute_bucket_count(
    spark: SparkSession, num_shards: int, shards_per_bucket: int
) -> int:
    """Return the bucket count for a sharded table. If capped by Spark's bucket limit, each bucket holds more shards."""
    return min(
        num_shards // shards_per_bucket,
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


class ScratchDirectory:
    """A new, randomly named directory whose contents can be deleted as soon as they are no longer needed."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.path = new_run_dir(spark)

    def discard(self, subpath: str) -> None:
        """Recursively delete a path that this run wrote under the directory."""
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{subpath}"
        )
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
