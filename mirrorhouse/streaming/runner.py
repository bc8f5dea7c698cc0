"""Write a stream to stored tables with exactly-once semantics.

After a restart, Spark replays the unfinished micro-batch with the same batch id. Each table records that id in
the same commit as the rows, so it can detect a batch that has already been applied.

These jobs set no watermark, because late changes must never be dropped. The state this requires is kept in
stored tables, where it uses disk rather than executor memory.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mirrorhouse.sources.tables import Table

# Once a compaction level has this many folders, they are merged into one folder at the next level.
FOLDERS_PER_MERGE = 4


def start(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that runs every ``trigger_interval`` (e.g. ``"1 minute"``) or until caught up."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def get_checkpoint_path(table: Table) -> str:
    """Return the checkpoint path of the stream writing to ``table``. Batch ids are only valid for that checkpoint."""
    return f"{table.root}/stream"


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return whether ``batch_id`` is newer than the last micro-batch committed to ``table``."""
    return batch_id > table.notes.get("micro_batch", -1)


def compact_folders(
    table: Table, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> None:
    """Compact a table that gains one folder per micro-batch. ``transform`` may drop superseded rows.

    Over a million micro-batches, tiered compaction leaves at most 30 folders and rewrites each row nine times.
    """
    for level in count():
        labels = {label for label in table.folders if label.count("+") == level}
        if len(labels) < FOLDERS_PER_MERGE:
            return
        label, folder = table.write(transform(table.read(labels))).popitem()
        other_folders = {
            other_label: path
            for other_label, path in table.folders.items()
            if other_label not in labels
        }
        table.commit(other_folders | {label + "+" * (level + 1): folder})
