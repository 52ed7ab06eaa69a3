"""Compute a proportionate-fair (Pfair) schedule for blocks from multiple sources in parallel.

Block k (zero-based) of a source with weight w is released at slot floor(k / w) and is due before slot ceil((k + 1) / w).
Earliest deadline first (EDF) scheduling meets all deadlines, so after any number of slots t, each source's block count
differs from w * t by less than one (Baruah, Cohen, Plaxton and Varvel, 1996).

EDF is sequential, but scheduling a segment of slots only requires the blocks pending at its start. The backlog, or
number of pending blocks at a slot, depends only on release times. A block's ``room`` is the minimum backlog since its
release: at most that many blocks released no later than it can still be pending, and they have the latest deadlines.
The first pass computes minimum backlogs within each segment, a window function propagates them across segments, and a
second pass schedules all segments in parallel. The result is identical to a sequential run from slot 0.
"""

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.llm.staging import compute_task_count
from starsift.schema import to_ddl

# Segment length also scales with the number of sources, since each source adds one row per segment.
SEGMENT_SLOTS = 16_384
SLOTS_PER_SOURCE = 16
_SLOTS_PER_TASK = 2_000_000
_LATEST = 2**63 - 1

_ROOMS = dict.fromkeys(["segment", "owner", "block", "room"], "long")
_SCHEDULE = dict.fromkeys(["slot", "owner", "block", "release", "deadline"], "long")


class Block(NamedTuple):
    """A block of the source at index ``owner``. Blocks sort by deadline, with ties broken by lowest source index."""

    deadline: int
    owner: int
    number: int
    release: int


class SourceWeights:
    """Source weights as positive arbitrary-precision integers, so that release times and deadlines are exact."""

    def __init__(self, shares: Iterable[int]):
        self.shares = list(shares)
        self.total = sum(self.shares)

    def _block(self, source_index: int, number: int) -> Block:
        share = self.shares[source_index]
        return Block(
            -(-(number + 1) * self.total // share),
            source_index,
            number,
            number * self.total // share,
        )

    def released_before(self, slot: int) -> list[int]:
        """Return the number of blocks each source has released before ``slot``."""
        return [-(-slot * share // self.total) for share in self.shares]

    def _released_in(self, slots: range) -> list[Block]:
        bounds = zip(
            self.released_before(slots.start), self.released_before(slots.stop)
        )
        return [
            self._block(source_index, number)
            for source_index, source_bounds in enumerate(bounds)
            for number in range(*source_bounds)
        ]

    def _newest_before(self, slot: int) -> list[Block]:
        return [
            self._block(source_index, count - 1)
            for source_index, count in enumerate(self.released_before(slot))
        ]

    def rooms(self, slots: range) -> list[tuple[Block, int]]:
        """Return each source's latest block at the end of ``slots``, with the range's minimum backlog since its release."""
        release_offsets = np.array(
            [block.release - slots.start for block in self._released_in(slots)],
            np.int64,
        )
        initial_backlog = sum(self.released_before(slots.start)) - slots.start
        backlogs = np.cumsum(
            np.append(
                initial_backlog, np.bincount(release_offsets, minlength=len(slots)) - 1
            )
        )
        min_backlogs = np.minimum.accumulate(backlogs[::-1])[::-1].tolist()
        return [
            (block, min_backlogs[max(block.release + 1 - slots.start, 0)])
            for block in self._newest_before(slots.stop)
        ]

    def earliest_deadline_first(
        self, slots: range, min_backlogs: list[int]
    ) -> Iterator[Block]:
        """Yield the block for each slot, given the minimum backlog of each source's latest block at ``slots.start``."""
        ready_queue = []
        for min_backlog, block in sorted(
            zip(min_backlogs, self._newest_before(slots.start))
        ):
            heapq.heappush(ready_queue, block)
            if len(ready_queue) > min_backlog:
                heapq.heappop(ready_queue)
        unreleased = sorted(self._released_in(slots), key=lambda block: -block.release)
        for slot in slots:
            while unreleased and unreleased[-1].release == slot:
                heapq.heappush(ready_queue, unreleased.pop())
            yield heapq.heappop(ready_queue)


def _to_record_batch(rows: list[tuple], names: Iterable[str]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, pa.int64()) for column in zip(*rows)], list(names)
    )


def build_schedule(spark: SparkSession, shares: SourceWeights, slots: int) -> DataFrame:
    """Return one row per zero-based ``slot`` with its ``owner``, ``block`` number, ``release`` and ``deadline``.

    The result is empty if there are no sources. Deadlines are clamped to the maximum int64 value.
    """
    segment_length = max(SEGMENT_SLOTS, SLOTS_PER_SOURCE * len(shares.shares))
    num_segments = -(-slots // segment_length) if shares.shares else 0
    num_partitions = max(
        min(num_segments, compute_task_count(spark, slots, _SLOTS_PER_TASK)), 1
    )

    def compute_min_backlogs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch["id"].to_pylist():
                block_backlogs = shares.rooms(
                    range(
                        max(segment - 1, 0) * segment_length, segment * segment_length
                    )
                )
                yield _to_record_batch(
                    [
                        (segment, block.owner, block.number, min_backlog)
                        for block, min_backlog in block_backlogs
                    ],
                    _ROOMS,
                )

    def schedule_segment(key, backlog_table):
        start = key[0].as_py() * segment_length
        segment_slots = range(start, min(start + segment_length, slots))
        blocks = shares.earliest_deadline_first(
            segment_slots, backlog_table.sort_by("owner")["room"].to_pylist()
        )
        rows = [
            (slot, *block[1:], min(block.deadline, _LATEST))
            for slot, block in zip(segment_slots, blocks)
        ]
        return pa.Table.from_batches([_to_record_batch(rows, _SCHEDULE)])

    since_release_window = Window.partitionBy("owner", "block").orderBy("segment")
    backlogs_df = spark.range(num_segments, numPartitions=num_partitions).mapInArrow(
        compute_min_backlogs, to_ddl(_ROOMS)
    )
    backlogs_df = backlogs_df.withColumn(
        "room", F.min("room").over(since_release_window)
    )
    return (
        backlogs_df.repartition(num_partitions, "segment")
        .groupBy("segment")
        .applyInArrow(schedule_segment, to_ddl(_SCHEDULE))
    )
