"""Repair a drifted warehouse table end to end, using the same change file pipeline as the nightly sync."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mirrorhouse.functions.delimited import EXTRACT_FILE
from mirrorhouse.functions.rows import columns_except
from mirrorhouse.operators.catalog import SourceCatalog
from mirrorhouse.plans.audit import SYNCED
from mirrorhouse.plans.batches import dedupe_table
from mirrorhouse.plans.extract import extract_by_comparison
from mirrorhouse.plans.sync import Feed, SyncError, sync_named_table
from mirrorhouse.sources.drops import FileDrop
from mirrorhouse.sources.tables import Table, Warehouse


def resync(
    source_df: DataFrame,
    owner: str,
    table_name: str,
    keys: Sequence[str],
    drop: FileDrop,
    catalog: SourceCatalog,
    warehouse: Warehouse,
) -> Table:
    """Resync the target to one row per source row, so that a rerun would write empty change files.

    Change files cannot remove rows with duplicate or null keys, so those rows are quarantined after the sync. They
    also cannot represent empty strings, so empty strings in value columns are treated as null.
    """
    value_columns = columns_except(source_df.columns, keys)
    normalized_dfs = (
        df.replace("", None, value_columns)
        for df in (source_df, warehouse.table(table_name).read())
    )
    extract_by_comparison(*normalized_dfs, table_name, keys, drop.path)
    outcome = sync_named_table(
        table_name, Feed(drop, owner, EXTRACT_FILE, null_safe=True), catalog, warehouse
    )
    if outcome and outcome.status != SYNCED:
        raise SyncError(f"{table_name}: {outcome.error}")
    return dedupe_table(
        warehouse.table(table_name),
        warehouse.log(f"removed_rows.{table_name}"),
        keys,
        value_columns,
    )
