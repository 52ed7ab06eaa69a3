"""Shuffle large numbers of small records as compressed columnar messages.

Storing each word or anchor as a Spark row would cost several times the size of its data. Instead, each task serializes
all of its records for a shard into one row, a message. Spark groups messages by shard and passes each group to a handler.

With millions of shards, a task would have only a record or two for each, so it is limited to ``FAN_OUT`` destinations.
Above that limit it batches by shard range, and intermediate relays merge and repartition the messages into narrower
ranges. A relay can also combine duplicate records, so that a hot key emitted by every task does not overload its shard.
"""

import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm.arrays import lengths_to_offsets, runs
from starsift.llm.words import split_at_offsets, get_bytes_and_offsets

# Maps column names to NumPy arrays or Arrow arrays of byte strings.
Records = dict[str, np.ndarray | pa.Array]

# Message schema. ``kind`` is the record type. ``weight`` is the record count, or another metric for Spark to sum.
PARCELS = "shard int, kind string, weight long, payload binary"
_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "kind": pa.string(),
        "weight": pa.int64(),
        "payload": pa.binary(),
    }
)

FAN_OUT = 1024


def size(records: Records) -> int:
    """Return the number of records."""
    return len(next(iter(records.values())))


def select(records: Records, indices: np.ndarray) -> Records:
    """Select records by integer indices or a boolean mask."""
    indices = np.flatnonzero(indices) if indices.dtype == bool else indices
    return {
        name: (
            values.take(indices)
            if isinstance(values, pa.Array)
            else values.take(indices, axis=0)
        )
        for name, values in records.items()
    }


def concat(chunks: list[Records]) -> Records:
    """Concatenate one or more chunks of records with the same columns."""
    return {
        name: (pa.concat_arrays if isinstance(values, pa.Array) else np.concatenate)(
            [chunk[name] for chunk in chunks]
        )
        for name, values in chunks[0].items()
    }


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Byte-shuffle values into one plane per byte position. The high-order planes compress very well."""
    return np.ascontiguousarray(
        np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T
    )


def serialize_records(
    records: Records, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Serialize records to a compressed payload that includes their schema."""
    arrays = []
    for name, values in records.items():
        if isinstance(values, pa.Array):
            data, offsets = get_bytes_and_offsets(values)
            arrays += [(name, np.diff(offsets)), (name, data)]
        else:
            arrays.append((name, values))
    header = (
        json.dumps(
            [(name, values.dtype.str, values.shape) for name, values in arrays]
        ).encode()
        + b"\n"
    )
    compressor = compressor or zstandard.ZstdCompressor()
    stream = compressor.compressobj(
        len(header) + sum(values.nbytes for _, values in arrays)
    )
    chunks = [stream.compress(header)]
    for _, values in arrays:
        for plane in _to_byte_planes(values):
            chunks += [
                stream.compress(plane),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, stream.flush()])


def unpack(payload: bytes) -> Records:
    """Deserialize a payload produced by ``serialize_records``."""
    raw = zstandard.decompress(payload)
    offset = raw.index(b"\n") + 1
    records = {}
    for name, dtype, shape in json.loads(raw[:offset]):
        itemsize = np.dtype(dtype).itemsize
        count = int(np.prod(shape))
        values = np.empty((count, itemsize), np.uint8)
        for plane in range(itemsize):
            values[:, plane] = np.frombuffer(raw, np.uint8, count, offset)
            offset += count
        values = values.view(dtype).reshape(shape)
        records[name] = (
            split_at_offsets(values, lengths_to_offsets(records[name]))
            if name in records
            else values
        )
    return records


def build_message(
    shard: int, kind: str, records: Records, weight: int | None = None
) -> pa.RecordBatch:
    """Build a single message containing all the records."""
    weight = size(records) if weight is None else int(weight)
    return pa.record_batch(
        [[int(shard)], [kind], [weight], [serialize_records(records)]], schema=_SCHEMA
    )


def partition_records(
    shards: np.ndarray, kind: str, records: Records
) -> pa.RecordBatch:
    """Partition records into messages by shard. They must pass through ``route_messages`` to reach their final shard."""
    shards, stride = shards.astype(np.int64), 1
    min_shard, max_shard = (
        (int(shards.min()), int(shards.max())) if len(shards) else (0, 0)
    )
    while max_shard // stride - min_shard // stride >= FAN_OUT:
        stride *= FAN_OUT
    if stride > 1:
        kind, records = f"{kind}/{stride}", records | {"shard": shards}
    group_ids = (shards // stride - min_shard // stride).astype(np.uint16)
    order = np.argsort(group_ids, kind="stable")
    starts, counts = runs(group_ids[order])
    compressor = zstandard.ZstdCompressor()
    payloads = [
        serialize_records(select(records, order[start : start + count]), compressor)
        for start, count in zip(starts, counts)
    ]
    # Each range has as many relays as shards, so a relay receives no more data than a shard does.
    relay_offsets = np.array(
        [zlib.crc32(payload) % stride if stride > 1 else 0 for payload in payloads],
        np.int64,
    )
    destinations = (shards[order[starts]] // stride * stride + relay_offsets).astype(
        np.int32
    )
    return pa.record_batch(
        [destinations, [kind] * len(starts), counts, payloads], schema=_SCHEMA
    )


class ShardInbox:
    """All messages for one shard. Payloads are decompressed lazily."""

    def __init__(self, shard: int, *tables: pa.Table):
        self.shard = shard
        self._batches = [
            batch
            for table in tables
            for batch in table.select(_SCHEMA.names).cast(_SCHEMA).to_batches()
        ]

    def kinds(self) -> list[str]:
        return sorted(
            {kind for batch in self._batches for kind in batch["kind"].to_pylist()}
        )

    def unopened(self, kind: str) -> Iterator[pa.RecordBatch]:
        """Yield messages of the given kind without deserializing them, for forwarding."""
        for batch in self._batches:
            yield from (
                batch.slice(i, 1)
                for i, message_kind in enumerate(batch["kind"].to_pylist())
                if message_kind == kind
            )

    def each(self, kind: str) -> Iterator[Records]:
        """Deserialize messages of the given kind one at a time, in a deterministic order independent of arrival."""
        return map(
            unpack,
            sorted(message["payload"][0].as_py() for message in self.unopened(kind)),
        )

    def all(self, kind: str) -> Records | None:
        """Return all records of the given kind concatenated, or None if there are no such messages."""
        chunks = list(self.each(kind))
        return concat(chunks) if chunks else None


ShardHandler = Callable[[ShardInbox], Iterable[pa.RecordBatch]]


def map_shards(
    messages_df: DataFrame, handler: ShardHandler, schema: pa.Schema = _SCHEMA
) -> DataFrame:
    """Call ``handler`` once per shard. It yields new messages, or rows matching a custom ``schema``."""

    def process_shard(key, messages):
        return pa.Table.from_batches(
            handler(ShardInbox(key[0].as_py(), messages)), schema
        )

    return messages_df.groupBy("shard").applyInArrow(
        process_shard, from_arrow_schema(schema)
    )


def cogroup_shards(
    partitioned_df: DataFrame,
    messages_df: DataFrame,
    handler: ShardHandler,
    schema: pa.Schema = _SCHEMA,
) -> DataFrame:
    """Like ``map_shards`` for two message sets. ``partitioned_df`` is already partitioned by shard and is not shuffled."""

    def process_shard(key, local_messages, incoming_messages):
        return pa.Table.from_batches(
            handler(ShardInbox(key[0].as_py(), local_messages, incoming_messages)),
            schema,
        )

    return (
        partitioned_df.groupBy("shard")
        .cogroup(messages_df.groupBy("shard"))
        .applyInArrow(process_shard, from_arrow_schema(schema))
    )


# Takes the shards, kind and records merged at a relay, and yields the messages for the next hop.
Forwarder = Callable[[np.ndarray, str, Records], Iterable[pa.RecordBatch]]


def _forward_unchanged(
    shards: np.ndarray, kind: str, records: Records
) -> Iterator[pa.RecordBatch]:
    yield partition_records(shards, kind, records)


def summed(shards: np.ndarray, kind: str, records: Records) -> Iterator[pa.RecordBatch]:
    """A ``Forwarder`` that sums the last column, grouped by shard and all other columns."""
    *key_cols, value_col = records
    grouped = pa.table(records | {"shard": shards}).group_by(
        ["shard", *key_cols], use_threads=False
    )
    shards, *columns = (
        values.to_numpy() for values in grouped.aggregate([(value_col, "sum")]).columns
    )
    yield partition_records(shards, kind, dict(zip(records, columns)))


def _forward_messages(
    forward: Forwarder, delivery: ShardInbox
) -> Iterator[pa.RecordBatch]:
    for kind in delivery.kinds():
        if "/" in kind:
            records = delivery.all(kind)
            yield from forward(records.pop("shard"), kind.partition("/")[0], records)
        else:
            yield from delivery.unopened(kind)


def route_messages(
    messages_df: DataFrame, shards: int, forward: Forwarder = _forward_unchanged
) -> DataFrame:
    """Route messages to their final shard. Each factor of ``FAN_OUT`` in the shard count adds one shuffle."""
    while shards > FAN_OUT:
        messages_df = map_shards(messages_df, partial(_forward_messages, forward))
        shards = -(-shards // FAN_OUT)
    return messages_df


def map_and_route(
    map_fn: Callable,
    docs_df: DataFrame,
    shards: int,
    forward: Forwarder = _forward_unchanged,
) -> DataFrame:
    """Apply ``map_fn`` to each partition's Arrow batches and route the resulting messages with ``route_messages``.

    Message contents depend on row order. Rows are sorted so that a task retried after executor loss produces exactly
    the messages that completed shards have already received.
    """
    return route_messages(
        docs_df.sortWithinPartitions("doc_id").mapInArrow(map_fn, PARCELS),
        shards,
        forward,
    )
