"""Sync warehouse tables from the change files in the campus drop folders."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from functools import partial, reduce
from threading import Event

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from mirrorhouse.functions.delimited import format_value
from mirrorhouse.functions.rows import has_null
from mirrorhouse.functions.types import HAS_UNSPECIFIED_SCALE, IS_HIDDEN
from mirrorhouse.operators.catalog import table_layouts
from mirrorhouse.plans.audit import SYNCED, SyncOutcome, audit_log, sync_audit
from mirrorhouse.plans.resync import resync
from mirrorhouse.plans.sync import Feed, SyncError, sync_named_table, sync_tables
from mirrorhouse.queries.campus import ADDRESS, ENROLLMENT, PERSON, Campus
from mirrorhouse.session import run_in_parallel, create_local_dataframe, work_folder
from mirrorhouse.sources.drops import FileDrop
from mirrorhouse.sources.stage import read_stage
from mirrorhouse.sources.tables import Warehouse


def sync_table_stamped(
    spark: SparkSession, data_dir: str, table_name: str = ENROLLMENT.name
) -> DataFrame:
    """Sync one campus table from its update and delete files, record the sync time, and return the table."""
    campus = Campus(spark, data_dir)
    return _sync_and_read_table(campus, table_name, campus.feed("cs", stamp=True))


def sync_table_plain(
    spark: SparkSession, data_dir: str, table_name: str = ADDRESS.name
) -> DataFrame:
    """Sync and return a table that has no audit columns. Its key columns need not come first."""
    campus = Campus(spark, data_dir)
    return _sync_and_read_table(campus, table_name, campus.feed("cs_nohk"))


def sync_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync ADDRESS from hand-edited files, quarantine malformed records, and return the table."""
    campus = Campus(spark, data_dir)
    return _sync_and_read_table(
        campus, ADDRESS.name, campus.feed("resend", quarantine=True)
    )


def sync_folder_stamped(
    spark: SparkSession, data_dir: str, folder: str = "cs", owner: str = "DWH"
) -> DataFrame:
    """Sync every table in a drop folder, record the sync times, and return each table's audit record."""
    campus = Campus(spark, data_dir)
    outcomes = sync_tables(
        Feed(campus.drop(folder), owner, stamp=True),
        campus.catalog(),
        campus.area(owner),
    )
    return sync_audit(spark, outcomes).drop("run_id", "staged_files", "error")


def sync_folder_and_clear(
    spark: SparkSession, data_dir: str, folder: str = "cs_nohk", owner: str = "APP"
) -> DataFrame:
    """Sync a drop folder of tables without audit columns, mark it as consumed, and return all their rows."""
    campus = Campus(spark, data_dir)
    area = campus.area(owner)
    return rows_as_text(
        area,
        sync_tables(
            Feed(campus.drop(folder), owner, consume=True), campus.catalog(), area
        ),
    )


def sync_folder_dimensional(
    spark: SparkSession,
    data_dir: str,
    folder: str = "dw",
    owner: str = "DWH",
    area: Warehouse | None = None,
) -> DataFrame:
    """Sync a drop folder of dimension and fact tables into a separate warehouse ``area`` and return all their rows."""
    campus = Campus(spark, data_dir)
    area = area or campus.area(owner)
    return rows_as_text(
        area, sync_tables(Feed(campus.drop(folder), owner), campus.catalog(), area)
    )


def sync_folder_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a sync between ENROLLMENT and PERSON, resume it, and report counts showing each synced exactly once."""
    campus = Campus(spark, data_dir)
    tables = {table.name: table for table in (ENROLLMENT, PERSON)}
    run_sync = partial(
        sync_tables,
        campus.feed("cs"),
        campus.catalog(),
        campus.area("DWH"),
        only=tables,
        workers=1,
    )
    run_sync(run_id="1", should_stop=lambda name: name == PERSON.name)
    run_id_by_table = {
        outcome.table_name: int(outcome.run_id) for outcome in run_sync(run_id="2")
    }

    # A table without change files is a no-op, so it counts as finished in the first run that reaches it.
    table_stats = [
        campus.warehouse.table(name)
        .read()
        .select(
            F.lit(name).alias("table_name"),
            F.lit(run_id_by_table.get(name, default_run_id)).alias("finished_in_run"),
            F.count("*").alias("rows_after"),
            F.count_if(has_null(table.keys)).alias("null_key_rows"),
        )
        for default_run_id, (name, table) in enumerate(tables.items(), start=1)
    ]
    return reduce(DataFrame.union, table_stats)


def sync_tables_concurrently(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = (ENROLLMENT.name, PERSON.name, "TEST_SCORE"),
) -> DataFrame:
    """Sync tables from one drop folder in concurrent runs and report each table's status and row counts.

    All runs finish staging before any of them starts merging.
    """
    campus = Campus(spark, data_dir)
    feed = campus.feed("cs")
    catalog = campus.catalog()
    area = campus.area("DWH")
    staged_events = {name: Event() for name in table_names}

    def wait_until_all_staged(name: str) -> None:
        staged_events[name].set()
        for event in staged_events.values():
            event.wait()

    def run_sync(name: str) -> None:
        try:
            # Failures are recorded in the audit log, so they still appear in the report.
            with suppress(SyncError):
                sync_tables(
                    feed, catalog, area, only=[name], on_staged=wait_until_all_staged
                )
        finally:
            staged_events[name].set()

    def get_row_counts(name: str) -> tuple[str, int, int]:
        staged = read_stage(spark, area.stage(feed.drop.name, name), feed.dialect)
        return name, staged.count(), area.table(name).row_count()

    tasks = [partial(run_sync, name) for name in table_names]
    *_, layouts = run_in_parallel(
        spark,
        [*tasks, partial(table_layouts, catalog, feed.owner, table_names)],
        len(tasks) + 1,
    )
    row_counts = run_in_parallel(
        spark, [partial(get_row_counts, name) for name in table_names]
    )
    log = (
        audit_log(feed.drop, area)
        .create(sync_audit(spark, []).schema)
        .read()
        .drop("rows_after")
    )
    report = create_local_dataframe(
        spark, row_counts, "table_name string, staged_records bigint, rows_after bigint"
    )
    # A table without change files has no audit record. Treat it as synced if it has a key.
    synced = F.coalesce(
        F.col("status") == SYNCED, F.col("table_name").isin(list(layouts))
    ).alias("synced")
    report_with_audit = report.join(log, "table_name", "left").fillna({"updated": 0})
    return report_with_audit.select(
        "table_name", synced, "staged_records", "updated", "rows_after"
    )


def resync_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair drift in ADDRESS by applying a full snapshot diff and dropping rows with duplicate or null keys."""
    campus = Campus(spark, data_dir)
    drop = FileDrop(spark, work_folder(spark, "drop"))
    area = campus.area(ADDRESS.owner)
    table = resync(
        campus.source(ADDRESS),
        ADDRESS.owner,
        ADDRESS.name,
        ADDRESS.keys,
        drop,
        campus.catalog(),
        area,
    )
    return table.read()


def rows_as_text(warehouse: Warehouse, outcomes: list[SyncOutcome]) -> DataFrame:
    """Union the rows of all tables in a run as ``table_name`` and ``row_values``, excluding hidden columns."""
    result = create_local_dataframe(
        warehouse.spark, [], "table_name string, row_values array<string>"
    )
    for name in (outcome.table_name for outcome in outcomes):
        if (table := warehouse.table(name)).exists:
            text_columns = [
                _format_as_text(field)
                for field in table.schema
                if not field.metadata.get(IS_HIDDEN)
            ]
            result = result.union(
                table.read().select(F.lit(name), F.array(*text_columns))
            )
    return result


def _format_as_text(field: StructField) -> Column:
    """Format a column as text. Numbers use the catalog's scale, or drop trailing zeros if it is unspecified."""
    text = format_value(F.col(field.name), field.dataType, fractional_seconds=False)
    return (
        F.regexp_replace(text, r"\.?0*\z", "")
        if field.metadata.get(HAS_UNSPECIFIED_SCALE)
        else text
    )


def _sync_and_read_table(campus: Campus, table_name: str, feed: Feed) -> DataFrame:
    area = campus.area(feed.owner)
    sync_named_table(table_name, feed, campus.catalog(), area)
    return area.table(table_name.strip()).read()
