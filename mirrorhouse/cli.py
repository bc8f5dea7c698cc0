"""CLI for the nightly jobs. Each command prints its report as JSON lines and exits with 1 if it reports a problem."""

from __future__ import annotations

import argparse
import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mirrorhouse.functions.delimited import (
    CHANGE_FILE,
    EXPORT_FILE,
    EXTRACT_FILE,
    LOAD_FILE,
)
from mirrorhouse.operators.catalog import (
    TableLayout,
    build_create_statements,
    table_layouts,
    table_schema,
)
from mirrorhouse.operators.change_files import discover_tables
from mirrorhouse.operators.counts import AuditColumns
from mirrorhouse.plans import audit, load, reconcile, sync
from mirrorhouse.session import build_session
from mirrorhouse.sources import jdbc
from mirrorhouse.sources.drops import FileDrop
from mirrorhouse.sources.export import export_tables
from mirrorhouse.sources.tables import Warehouse

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mirrorhouse").setLevel(logging.INFO)
    start_time = time.monotonic()
    report_df = options.job(SparkSession.getActiveSession() or build_session(), options)
    for row in report_df.toLocalIterator():
        print(json.dumps(row.asDict(recursive=True), default=str))
    log.info("Finished in %.1f seconds", time.monotonic() - start_time)
    return 0 if report_df.filter(options.alarm).isEmpty() else 1


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export source tables as headerless CSV."""
    partition_columns = dict(table.partition(":")[::2] for table in options.tables)
    unpartitioned = [name for name, column in partition_columns.items() if not column]
    layouts = (
        table_layouts(
            jdbc.read_catalog(spark, options.source), options.owner, unpartitioned
        )
        if unpartitioned
        else {}
    )
    tables = {}
    for name, column in (
        partition_columns
        | {name: _choose_partition_column(layout) for name, layout in layouts.items()}
    ).items():
        table = f"{options.owner}.{name}"
        if column:
            tables[name] = jdbc.scan_in_ranges(
                spark, options.source, table, column, options.ranges
            )
        else:
            log.warning(
                "Reading %s through one connection; name a numeric or date column to split it by",
                table,
            )
            tables[name] = jdbc.scan_table(spark, options.source, table)
    return export_tables(spark, tables, options.folder)


def _choose_partition_column(layout: TableLayout) -> str | None:
    """Return the first numeric or date column. Key columns come first, since their range scans can use an index."""
    fields = zip(layout.catalog_names, layout.fields, strict=True)
    return next(
        (name for name, field in fields if not isinstance(field.dataType, StringType)),
        None,
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append a folder's CSV files to a table, skipping every file that has a malformed record."""
    warehouse = Warehouse(spark, options.warehouse)
    file_drop = FileDrop(spark, options.folder)
    table = warehouse.table(options.table)
    dialect = replace(EXPORT_FILE if options.exported else LOAD_FILE, crlf=options.crlf)
    if not table.exists:
        table.create(
            table_schema(
                jdbc.read_catalog(spark, options.source).columns,
                options.owner,
                options.table,
            )
        )
    files_df = (
        file_drop.files().filter(F.col("file_name") == f"{options.table}.csv")
        if options.exported
        else None
    )
    stage = warehouse.stage(file_drop.name, options.table)
    return load.load_csv(
        file_drop,
        table,
        stage,
        dialect,
        files_df,
        reload_changed=options.reload_changed,
    )


def _sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply a drop folder's update and delete files to all their target tables, or only to the specified ones."""
    flags = {
        name: getattr(options, name)
        for name in ("stamp", "quarantine", "null_safe", "consume")
    }
    dialect = replace(EXTRACT_FILE if options.utf8 else CHANGE_FILE, crlf=options.crlf)
    feed = sync.Feed(FileDrop(spark, options.folder), options.owner, dialect, **flags)
    catalog = jdbc.read_catalog(spark, options.source)
    table_names = [name.strip() for name in options.tables] or None
    warehouse = Warehouse(spark, options.warehouse)
    return audit.sync_audit(
        spark,
        sync.sync_tables(
            feed, catalog, warehouse, only=table_names, pairs_only=options.pairs_only
        ),
    )


def _ddl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Generate the CREATE statement for every table in a drop folder, alongside its current definition."""
    tables_df = discover_tables(FileDrop(spark, options.folder).files()).withColumn(
        "table_owner", F.lit(options.owner)
    )
    current_df = reconcile.describe_warehouse(
        Warehouse(spark, options.warehouse), options.owner
    )
    return build_create_statements(
        tables_df, jdbc.read_catalog(spark, options.source).columns, current_df
    )


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare source and warehouse row counts for the specified tables, and list the empty warehouse tables."""
    warehouse = Warehouse(spark, options.warehouse)
    audit_columns = AuditColumns(options.live) if options.live else None
    return reconcile.reconcile_with_database(
        options.tables, options.source, options.owner, warehouse, audit_columns
    ).read()


def _load_connection(path: str) -> jdbc.Connection:
    """Load JDBC connection settings from a JSON file, which keeps passwords out of the process list."""
    options = json.loads(Path(path).read_text())
    return jdbc.Connection(options.pop("url"), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mirrorhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Job, path_args: Sequence[str], fail_when: str = "false"
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job, alarm=fail_when)
        sub.add_argument(
            "--source",
            required=True,
            type=_load_connection,
            help="JSON file with url and JDBC options",
        )
        sub.add_argument(
            "--owner", required=True, help="the owner of the tables in the source"
        )
        for path_arg in path_args:
            sub.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        return sub

    sub = add_command("export", _export, ["folder"])
    sub.add_argument("tables", nargs="+", metavar="TABLE[:SPLIT_COLUMN]")
    sub.add_argument("--ranges", type=int, default=8, help="connections per table")

    sub = add_command("load", _load, ["folder", "warehouse"], fail_when="NOT accepted")
    sub.add_argument("table")
    sub.add_argument(
        "--exported",
        action="store_true",
        help="load TABLE.csv as the export command wrote it",
    )
    sub.add_argument(
        "--reload-changed",
        action="store_true",
        help="also load new content under a known file name",
    )
    sub.add_argument("--crlf", action="store_true", help="records may end in CRLF")

    sub = add_command(
        "sync", _sync, ["folder", "warehouse"], fail_when=f"status <> '{audit.SYNCED}'"
    )
    sub.add_argument("tables", nargs="*")
    sub.add_argument(
        "--stamp", action="store_true", help="leave the time in each table's comment"
    )
    sub.add_argument(
        "--quarantine",
        action="store_true",
        help="set malformed records aside and go on",
    )
    sub.add_argument(
        "--null-safe",
        action="store_true",
        help="also apply changes only to or from null",
    )
    sub.add_argument(
        "--consume",
        action="store_true",
        help="mark the files as done after a full success",
    )
    sub.add_argument(
        "--pairs-only",
        action="store_true",
        help="let tables wait until both their files are there",
    )
    sub.add_argument(
        "--utf8", action="store_true", help="the files are UTF-8 instead of ISO-2022-CN"
    )
    sub.add_argument("--crlf", action="store_true", help="records may end in CRLF")

    add_command("ddl", _ddl, ["folder", "warehouse"], fail_when="column_count = 0")

    sub = add_command(
        "reconcile",
        _reconcile,
        ["warehouse"],
        fail_when="section = 'counts' AND NOT difference <=> 0",
    )
    sub.add_argument("tables", nargs="+")
    sub.add_argument(
        "--live",
        metavar="SYSTEM",
        help="count only this system's rows that are not flagged as deleted",
    )
    return parser
