"""Shared streaming utilities: file sources, query startup and idempotent writes."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from starsift.functions.term_batches import get_group_first_indices
from starsift.schema import INPUT_TABLE_SCHEMAS, Schema, to_ddl
from starsift.sources import tables
from starsift.sources.files import FileSystemClient
from starsift.sources.outputs import OutputFolder
from starsift.sources.parquet import empty_dataframe, open_parquet, require_columns
from starsift.workspace import cached

# Called with a micro-batch's new or updated rows and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]

# A backlog is processed in micro-batches of about this size, so at most one is reprocessed after a failure.
BYTES_PER_MICRO_BATCH = 128 * 1024**3

# These jobs have no watermark, so their state is unbounded. RocksDB keeps it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_source(spark: SparkSession, layout: Schema) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips files over a week older than the latest."""
    return spark.readStream.schema(to_ddl(layout)).option("maxFileAge", "36500d")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream with its declared schema, picking up files added to its directory."""
    path = tables.table_path(data_dir, name)
    schema = INPUT_TABLE_SCHEMAS[name]
    require_columns(open_parquet(spark, path), schema, path)
    if FileSystemClient(spark).is_file(path):
        # The file source rejects a path to a single file, but accepts a glob that matches only that file.
        path = re.sub(r"(.)\Z", r"[\1]", path)
    return (
        file_source(spark, schema)
        .option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH)
        .parquet(path)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key`` without a watermark. Only the keys are kept as state.

    Streaming deduplication has no map-side step, so each task first drops duplicates within its Arrow batches. This
    prevents a hot key from overloading a single task.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pa.array(
            get_group_first_indices([keys], len(keys)) == np.arange(len(keys))
        )

    return stream.filter(is_first_in_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


def start(
    stream: DataFrame,
    handle: BatchHandler,
    output: OutputFolder,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch to ``handle``, which must be idempotent because the last batch is replayed after a failure.

    ``every`` is the trigger interval, such as '1 minute'. If it is None, the query processes all available data and
    then stops.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(handle)
    return _start_query(
        stream.sparkSession, writer, output.path(f"checkpoints/{name}"), every
    )


def start_appending(
    stream: DataFrame, output: OutputFolder, name: str, every: str | None
) -> StreamingQuery:
    """Append each row to the named table exactly once. See ``start`` for ``every``."""
    writer = stream.writeStream.format("parquet").option("path", output.path(name))
    return _start_query(
        stream.sparkSession, writer, output.path(f"checkpoints/{name}"), every
    )


def on_cached_rows(handle: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache each micro-batch, so repeated reads update state only once. Empty batches are skipped."""

    def handle_cached(rows: DataFrame, number: int) -> None:
        with cached(rows):
            # count() evaluates every partition, which Spark's stateful operators need in order to commit their state.
            if rows.count():
                handle(rows, number)

    return handle_cached


def append(output: OutputFolder, name: str, rows: DataFrame, number: int) -> None:
    """Append a micro-batch to a table as its own partition. Replaying the micro-batch overwrites that partition."""
    output.table(f"{name}/micro_batch={number}", rows)


def read_appended(output: OutputFolder, name: str, layout: Schema) -> DataFrame:
    """Read all rows written to a table by ``append`` or ``start_appending``."""
    if not FileSystemClient(output.spark).exists(output.path(name)):
        return empty_dataframe(output.spark, layout)
    return (
        output.spark.read.schema(to_ddl(layout))
        .parquet(output.path(name))
        .select(*layout)
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _session_defaults(spark, _STATE_DEFAULTS):
        return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults to unset session configs, so that a query can copy them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
