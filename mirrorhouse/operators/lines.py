"""Assemble the lines of large files into records without loading a whole file in one task.

A task that reads a block from the middle of a file cannot know whether it starts inside a quoted field. Each line
is therefore evaluated for both cases: whether it ends inside quotes when it starts outside them (``if_closed``)
and when it starts inside them (``if_open``). These state transitions are composed within each block, and then across
one summary row per block, to determine each block's actual start state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.delimited import Dialect, is_complete_record

# Maximum lines per block of a task's input. Even for a gzip file, only decompression is limited to a single task.
LINES_PER_BLOCK = 1 << 14

# Records longer than this are assumed to have an unterminated quote.
LONGEST_RECORD_BYTES = 64 << 20

# Placeholder for the interior blocks of an oversized record. Its quoting is invalid in either start state.
LEFT_OUT = '"text" left out after a quote that was never closed'

_BLOCK = ["piece", "block"]


def lines_to_records(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Assemble ``(piece, split, line)`` rows into ``(piece, place, raw_text)`` records.

    ``lines_df`` must come directly from a scan. ``split`` is the task's start offset within the piece, and ``place``
    is the zero-based record index. Oversized records keep only their start and end, with ``LEFT_OUT`` in between,
    so they are malformed due to invalid quoting, just as they would be in a small file.
    """
    line = F.col("line")
    has_quote = line.contains('"')
    # line_no is only compared within a split, which one task reads in the same order on every attempt.
    transitions_df = lines_df.withColumn(
        "line_no", F.monotonically_increasing_id()
    ).withColumns(
        {
            "block": F.struct(
                "split", F.expr(f"line_no DIV {LINES_PER_BLOCK} AS lines")
            ),
            "bytes": F.octet_length(line) + 1,
            "if_closed": has_quote & ~is_complete_record(line, dialect),
            "if_open": ~has_quote
            | ~is_complete_record(F.concat(F.lit('"'), line), dialect),
        }
    )
    line_states_df = _compose_transitions(transitions_df, _BLOCK, "line_no")
    preceding_window = (
        Window.partitionBy(*_BLOCK)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_counts_df = line_states_df.withColumns(
        {
            f"ends_{case}": F.count_if(~F.col(case)).over(preceding_window)
            for case in ("if_closed", "if_open")
        }
    )
    record_index = F.expr("ends_before + if(starts_open, ends_if_open, ends_if_closed)")
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "line")))
    return (
        end_counts_df.join(_compute_block_start_states(line_states_df), _BLOCK)
        .filter("NOT is_runaway OR line_no = marker_line")
        .withColumn("line", F.when(F.col("is_runaway"), LEFT_OUT).otherwise(line))
        .groupBy("piece", record_index.alias("place"))
        .agg(F.array_join(sorted_lines["line"], "\n").alias("raw_text"))
    )


def _compute_block_start_states(line_states_df: DataFrame) -> DataFrame:
    """Return each block's initial quote state, preceding record count, and whether it is inside an oversized record."""
    blocks_df = line_states_df.groupBy(*_BLOCK).agg(
        F.max_by("if_closed", "line_no").alias("if_closed"),
        F.max_by("if_open", "line_no").alias("if_open"),
        F.count_if(~F.col("if_closed")).alias("ends_if_closed"),
        F.count_if(~F.col("if_open")).alias("ends_if_open"),
        F.sum("bytes").alias("bytes"),
        F.min("line_no").alias("first_line"),
    )
    block_window = Window.partitionBy("piece").orderBy("block")
    end_count = F.col("ends")
    record_window = Window.partitionBy("piece", "ends_before")
    interior_bytes = F.sum(F.when(end_count == 0, F.col("bytes"))).over(record_window)
    return (
        _compose_transitions(blocks_df, ["piece"], "block")
        .withColumn("starts_open", F.lag("if_closed", 1, False).over(block_window))
        .withColumn("ends", F.expr("if(starts_open, ends_if_open, ends_if_closed)"))
        .withColumn("ends_before", F.sum(end_count).over(block_window) - end_count)
        .withColumn(
            "is_runaway", (end_count == 0) & (interior_bytes > LONGEST_RECORD_BYTES)
        )
        .withColumn("marker_line", F.min("first_line").over(record_window))
        .select(*_BLOCK, "starts_open", "ends_before", "is_runaway", "marker_line")
    )


def _compose_transitions(
    transitions_df: DataFrame, group: list[str], order_column: str
) -> DataFrame:
    """Compose transitions so that ``if_closed`` and ``if_open`` refer to the group's start state, not the row's.

    Each transition preserves the quote state, toggles it or resets it to a fixed value. The current state is thus
    the value of the last reset, or the initial state if there was none, flipped once for each toggle since.
    """
    running_window = (
        Window.partitionBy(*group)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    if_closed, if_open, is_toggled, last_reset = map(
        F.col, ("if_closed", "if_open", "swapped", "forced")
    )
    reset_state = F.when(if_closed == if_open, if_closed != is_toggled)
    return (
        transitions_df.withColumn(
            "swapped", F.count_if(if_closed & ~if_open).over(running_window) % 2 == 1
        )
        .withColumn(
            "forced", F.last(reset_state, ignorenulls=True).over(running_window)
        )
        .withColumn("if_closed", F.coalesce(last_reset, F.lit(False)) != is_toggled)
        .withColumn("if_open", F.coalesce(last_reset, F.lit(True)) != is_toggled)
        .drop("swapped", "forced")
    )
