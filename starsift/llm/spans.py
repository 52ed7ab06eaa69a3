"""Utilities for spans to remove from documents, represented as half-open intervals ``[start, end)``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from starsift.llm.arrays import lengths_to_offsets, concat_ranges
from starsift.llm.corpus import join_on_doc_id
from starsift.llm.parcels import Records, unpack

SPAN_LIST_TYPE = "array<struct<start: long, end: long>>"


def merge_spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Records:
    """Merge overlapping or adjacent spans and return them sorted by document and start offset."""
    unique_doc_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    stride = int(ends.max(initial=0)) + 1
    start_keys = np.sort(doc_indices * stride + starts)
    end_keys = np.sort(doc_indices * stride + ends)
    is_boundary = np.ones(len(start_keys) + 1, bool)
    is_boundary[1:-1] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_boundary[:-1]]
    end_keys = end_keys[is_boundary[1:]]
    return {
        "doc_id": unique_doc_ids[start_keys // stride],
        "start": start_keys % stride,
        "end": end_keys % stride,
    }


def messages_to_span_rows(messages: DataFrame) -> DataFrame:
    """Deserialize span messages into rows of ``doc_id``, ``start`` and ``end``."""

    def unpack_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(unpack(payload.as_buffer()))
            for batch in batches
            for payload in batch["payload"]
        )

    return messages.select("payload").mapInArrow(
        unpack_messages, "doc_id long, start long, end long"
    )


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's list of ``spans``, or null if it has none. A list is at most a few times its text's length."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return join_on_doc_id(docs, spans_by_doc, "left")


def apply_removal_spans(
    span_lists: pa.ListArray, offsets: np.ndarray
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Apply removal spans to concatenated texts delimited by ``offsets``.

    Returns each text's merged removal spans, a mask of the symbols to keep, and the text offsets after removal.
    """
    num_docs = len(span_lists)
    flat_spans = span_lists.flatten()
    doc_indices = np.repeat(
        np.arange(num_docs), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    doc_indices, starts, ends = merge_spans(
        doc_indices,
        flat_spans.field("start").to_numpy(),
        flat_spans.field("end").to_numpy(),
    ).values()
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[concat_ranges(offsets[doc_indices] + starts, ends - starts)] = False
    span_offsets = np.searchsorted(doc_indices, np.arange(num_docs + 1))
    removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return (
        pa.ListArray.from_arrays(span_offsets.astype(np.int32), removed),
        keep_mask,
        offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
