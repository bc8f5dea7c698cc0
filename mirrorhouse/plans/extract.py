"""Extract change files from the source system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.operators.change_files import DELETE, UPDATE
from mirrorhouse.operators.compare import diff_snapshots
from mirrorhouse.operators.counts import AuditColumns
from mirrorhouse.session import run_in_parallel
from mirrorhouse.sources.export import write_change_files
from mirrorhouse.sources.storage import materialize
from mirrorhouse.sources.tables import Table


def extract_by_comparison(
    source: DataFrame,
    target: DataFrame,
    table_name: str,
    keys: Sequence[str],
    folder: str,
) -> DataFrame:
    """Write the change files needed to sync ``target`` with ``source``, and return the changes."""
    changes = materialize(diff_snapshots(source, target, keys), "changes")
    write_change_files(changes, table_name, keys, folder)
    return changes


def extract_since_watermark(
    source: DataFrame,
    target: DataFrame,
    table_name: str,
    keys: Sequence[str],
    folder: str,
    watermark_table: Table,
    audit_columns: AuditColumns,
) -> DataFrame:
    """Write the rows edited since the watermark as change files, and return them.

    The watermark comes from ``watermark_table``, or from the latest edit in ``target`` on the first run. The source
    is read once, so both files and the new watermark reflect one snapshot. The watermark advances only after both
    files are written. Existing files are overwritten, so sync between runs or use a separate folder for each run.
    """
    watermark = watermark_table.notes.get("mark") or _get_latest_edit_time(
        target, audit_columns
    )
    changes = materialize(
        filter_edited_since(source, watermark, audit_columns), "changes"
    )
    _, new_watermark = run_in_parallel(
        watermark_table.spark,
        [
            lambda: write_change_files(changes, table_name, keys, folder),
            lambda: _get_latest_edit_time(changes, audit_columns),
        ],
    )
    watermark_table.commit(mark=new_watermark or watermark)
    is_update = F.col("file_kind") == UPDATE
    return changes.withColumns(
        {
            name: F.when(is_update, F.col(name))
            for name in source.columns
            if name not in keys
        }
    )


def filter_edited_since(
    source: DataFrame, mark: str | None, audit_columns: AuditColumns
) -> DataFrame:
    """Return the configured system's rows edited after ``mark``, with ``file_kind`` derived from their last action."""
    edited_at = F.col(audit_columns.edited_column)
    action = F.col(audit_columns.action_column)
    is_newer = (
        edited_at.isNotNull()
        if mark is None
        else edited_at > F.lit(mark).cast("timestamp_ntz")
    )
    matches_system = F.col(audit_columns.system_column) == audit_columns.system
    file_kind = F.when(action == audit_columns.deleted_flag, DELETE).otherwise(UPDATE)
    return source.filter(matches_system & action.isNotNull() & is_newer).select(
        file_kind.alias("file_kind"), "*"
    )


def _get_latest_edit_time(rows: DataFrame, audit_columns: AuditColumns) -> str | None:
    return rows.agg(F.max(audit_columns.edited_column).cast("string")).first()[0]
