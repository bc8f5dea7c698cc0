"""Watch a drop folder for new files.

The stream only signals that files have landed. The batch jobs then read and process each file in full, and
already guarantee that no file is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from mirrorhouse.functions.delimited import LOAD_FILE, Dialect
from mirrorhouse.operators.catalog import SourceCatalog
from mirrorhouse.plans.audit import SyncOutcome
from mirrorhouse.plans.load import load_csv
from mirrorhouse.plans.sync import Feed, list_pending_files, sync_tables
from mirrorhouse.session import work_folder
from mirrorhouse.sources.drops import Drop
from mirrorhouse.sources.tables import Table, Warehouse
from mirrorhouse.streaming.runner import get_checkpoint_path, start


def load_arriving_files(
    drop: Drop,
    table: Table,
    stage_path: str,
    dialect: Dialect = LOAD_FILE,
    file_column: str | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load each file as it lands, using ``plans.load.load_csv``."""

    def load_batch(new_files_df: DataFrame, batch_id: int) -> None:
        load_csv(drop, table, stage_path, dialect, new_files_df, file_column)

    return start(
        drop.arrivals(), get_checkpoint_path(table), load_batch, trigger_interval
    )


def sync_arriving_pairs(
    feed: Feed,
    catalog: SourceCatalog,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Sync each table as soon as both its change files have landed. File names may be reused every night.

    Each micro-batch lists the drop's pending files and runs a sync if any file name or signature is new.
    """
    seen_files = set()

    def sync_pending_files(trigger_df: DataFrame, batch_id: int) -> None:
        pending_files = set(
            list_pending_files(feed.drop, warehouse)
            .select("file_name", "signature")
            .collect()
        )
        if pending_files - seen_files:
            sync_tables(feed, catalog, warehouse, pairs_only=True)
            seen_files.clear()
            seen_files.update(pending_files)

    # The tables track which files have been applied. A checkpoint kept across runs would only delay the first listing.
    return start(
        feed.drop.wake_ups(),
        work_folder(warehouse.spark, "watcher"),
        sync_pending_files,
        trigger_interval,
    )


def finish_drop(
    feed: Feed, catalog: SourceCatalog, warehouse: Warehouse
) -> list[SyncOutcome]:
    """Sync the remaining tables once no more files are expected, and return every table's outcome."""
    return sync_tables(feed, catalog, warehouse)
