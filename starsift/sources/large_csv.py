"""Detect record boundaries in CSV files that are too large for a single task.

Spark splits text files at any line break, but whether a break is inside a quoted field depends on all preceding text.
Each line is therefore evaluated for both entry states: ``if_closed`` and ``if_open`` indicate whether a quote is open
at the end of the line, given that the line starts outside or inside a quoted field, respectively.

Most lines with a quoted field end in the same state either way, so a task can find record boundaries from there on.
Only earlier lines, and those of a record that does not end within the task, are shuffled and resolved across blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    when,
)

from starsift.functions import csv_text
from starsift.functions.rows import concat_ordered
from starsift.functions.term_batches import get_group_first_indices
from starsift.sources.outputs import OutputFolder
from starsift.workspace import materialize

_FILE_KEYS = ("file_id", "file_name")
_BLOCK_KEYS = (*_FILE_KEYS, "block")
_POSITION_EXPR = "struct(block, line_no)"
_STRIP_CR_EXPR = r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"


def assemble_records(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return every non-empty ``record`` with its ``position``, and separately the first such record of each file.

    A file with no non-empty records yields a single null record.

    ``lines_df`` has one row per line, in read order: the file keys and ``file_size``, the byte offset of the line's
    ``block``, a ``line_no`` that increases within the block, and the ``text`` without its trailing LF.
    """
    quote_state_columns = {
        "if_closed": csv_text.has_unclosed_quote("text"),
        "if_open": csv_text.has_unclosed_quote("""concat('"', text)"""),
    }
    merged_df = _merge_lines_within_batches(
        lines_df.withColumns(quote_state_columns)
    ).withColumn("bytes", octet_length("text") + 1)
    segments_df = OutputFolder(lines_df.sparkSession).table(
        "csv_pieces", merged_df, partition_by="is_record"
    )

    interior_records_df = segments_df.filter("is_record").selectExpr(
        *_FILE_KEYS, f"{_POSITION_EXPR} AS position", f"{_STRIP_CR_EXPR} AS record"
    )
    file_endings_df = materialize(_detect_file_endings(segments_df))
    boundary_records_df = materialize(
        _merge_lines_across_blocks(
            segments_df.filter("NOT is_record").join(file_endings_df, list(_FILE_KEYS))
        )
    )
    headers_df = boundary_records_df.groupBy(*_FILE_KEYS).agg(
        F.min(struct("position", "record")).alias("first")
    )
    headers_df = file_endings_df.join(headers_df, list(_FILE_KEYS), "left").select(
        *_FILE_KEYS, "first.*"
    )
    records_df = (
        interior_records_df.filter("record != ''")
        .union(boundary_records_df)
        .union(headers_df.filter("record IS NULL"))
    )
    return records_df.withColumn("record", make_valid_utf8("record")), headers_df


def _detect_file_endings(segments_df: DataFrame) -> DataFrame:
    """Return each file's ``last_line`` and whether it ``ends_in_lf``, which Spark's reader does not expose.

    A file ends in LF if its line lengths, counting one LF each, sum to the file size excluding any 3-byte BOM.
    """
    ends_in_lf = expr("max(file_size) - sum(bytes) IN (0, 3) AS ends_in_lf")
    return segments_df.groupBy(*_FILE_KEYS).agg(
        F.max(expr(_POSITION_EXPR)).alias("last_line"), ends_in_lf
    )


def _merge_lines_within_batches(lines_df: DataFrame) -> DataFrame:
    """Merge records that can be resolved within one Arrow batch and flag them ``is_record``. Other lines pass through.

    This is the NumPy equivalent of ``_accumulate_quote_state``. A block's last line in a batch may be the end of the
    file, so it is always left unresolved.
    """

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = np.arange(len(batch))
            block_starts = get_group_first_indices(
                [batch[name] for name in _BLOCK_KEYS], len(batch)
            )
            if_closed, if_open = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("if_closed", "if_open")
            )
            flip_parity = np.logical_xor.accumulate(if_closed & ~if_open)
            last_reset_indices = np.maximum.accumulate(
                np.where(if_closed == if_open, row_indices, -1)
            )
            is_closed = (last_reset_indices >= block_starts) & (
                (if_open ^ flip_parity)[last_reset_indices] == flip_parity
            )
            boundaries = np.flatnonzero(
                is_closed[:-1] & (block_starts[1:] == block_starts[:-1])
            )
            is_same_block = (
                block_starts[boundaries[1:]] == block_starts[boundaries[:-1]]
            )
            record_starts = boundaries[:-1][is_same_block] + 1
            record_ends = boundaries[1:][is_same_block]

            is_record_start = np.isin(row_indices, record_starts)
            is_record_end = np.isin(row_indices, record_ends)
            is_segment_start = np.append(
                True, ~np.logical_xor.accumulate(is_record_start ^ is_record_end)[:-1]
            )
            segment_lines = pa.ListArray.from_arrays(
                np.append(row_indices[is_segment_start], len(batch)), batch["text"]
            )
            segments = (
                batch.drop_columns("text")
                .append_column("is_record", pa.array(is_record_start))
                .filter(is_segment_start)
            )
            yield segments.append_column("text", pc.binary_join(segment_lines, "\n"))

    return lines_df.mapInArrow(
        merge_lines,
        lines_df.drop("text").schema.add("is_record", "boolean").add("text", "string"),
    )


def _accumulate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``if_closed`` and ``if_open`` with their cumulative values over the window.

    A segment preserves the quote state, flips it, or resets it to a fixed value. The current state therefore follows
    from the most recent reset and the number of flips since.
    """
    flips_state = col("if_closed") & ~col("if_open")
    reset_state = when(
        col("if_closed") == col("if_open"), col("if_open") != col("flipped")
    )
    return (
        segments_df.withColumn("flipped", count_if(flips_state).over(window) % 2 == 1)
        .withColumn("settled", last(reset_state, ignorenulls=True).over(window))
        .withColumns(
            {
                "if_closed": coalesce("settled", lit(False)) != col("flipped"),
                "if_open": coalesce("settled", lit(True)) != col("flipped"),
            }
        )
        .drop("flipped", "settled")
    )


def _select_by_entry_state(if_closed_col: str, if_open_col: str) -> Column:
    return when(col("enters_open"), col(if_open_col)).otherwise(col(if_closed_col))


def _merge_lines_across_blocks(lines_df: DataFrame) -> DataFrame:
    """Merge lines into non-empty records. Any gaps between the input lines must consist of complete records.

    Each block is summarized for both entry states, then a pass over the file's summaries resolves which one applies.
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    file_window = Window.partitionBy(*_FILE_KEYS).orderBy("block")

    def get_record_start(state_col: str, starts_open: bool) -> Column:
        is_record_start = ~lag(state_col, default=starts_open).over(block_window)
        return F.max(when(is_record_start, expr(_POSITION_EXPR))).over(block_window)

    line_states_df = _accumulate_quote_state(lines_df, block_window).withColumns(
        {
            "start_if_closed": get_record_start("if_closed", False),
            "start_if_open": get_record_start("if_open", True),
        }
    )

    state_columns = ("if_closed", "if_open", "start_if_closed", "start_if_open")
    block_summaries_df = line_states_df.groupBy(*_BLOCK_KEYS).agg(
        *[max_by(name, "line_no").alias(name) for name in state_columns]
    )
    preceding_blocks_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    entry_states_df = (
        _accumulate_quote_state(block_summaries_df, file_window)
        .withColumn("enters_open", lag("if_closed", default=False).over(file_window))
        .withColumn(
            "earlier_start",
            F.max(_select_by_entry_state("start_if_closed", "start_if_open")).over(
                preceding_blocks_window
            ),
        )
        .select(*_BLOCK_KEYS, "enters_open", "earlier_start")
    )

    # Line endings inside an open quote are data. Elsewhere, a trailing CR is stripped only if it is part of a CRLF.
    is_open = _select_by_entry_state("if_closed", "if_open")
    is_last_line = expr(f"{_POSITION_EXPR} = last_line")
    text = (
        when(is_open & is_last_line & col("ends_in_lf"), concat("text", lit("\n")))
        .when(is_open | (is_last_line & ~col("ends_in_lf")), col("text"))
        .otherwise(expr(_STRIP_CR_EXPR))
    )
    position = coalesce(
        _select_by_entry_state("start_if_closed", "start_if_open"), "earlier_start"
    )
    resolved_df = line_states_df.join(entry_states_df, list(_BLOCK_KEYS)).withColumns(
        {"position": position, "text": text}
    )
    record = concat_ordered("text", _POSITION_EXPR, "\n").alias("record")
    return (
        resolved_df.groupBy(*_FILE_KEYS, "position").agg(record).filter("record != ''")
    )
