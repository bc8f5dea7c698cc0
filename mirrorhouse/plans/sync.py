"""Sync warehouse tables from the change files in a drop folder.

The job stages the files, looks up each table's key in the source catalog, validates every record, merges and
publishes. Each table version records the files applied to it, so the job is idempotent: a run interrupted at any
point can be restarted without applying a file twice. Each table has its own staging area, so runs on different
tables from the same drop folder can execute concurrently.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.delimited import CHANGE_FILE, Dialect
from mirrorhouse.functions.times import format_sync_comment
from mirrorhouse.operators import parsing
from mirrorhouse.operators.catalog import TableLayout, SourceCatalog, table_layouts
from mirrorhouse.operators.change_files import (
    UPDATE,
    change_file_name,
    filter_change_files,
    read_deletes,
    read_updates,
)
from mirrorhouse.operators.merge import audit_counts, merge, get_surviving_rows
from mirrorhouse.plans import audit
from mirrorhouse.plans.audit import Delivery, SyncOutcome, SyncProgress
from mirrorhouse.plans.load import materialize_parsed
from mirrorhouse.plans.rewrite import Rewrite
from mirrorhouse.session import WriteMetrics, run_in_parallel, meanwhile
from mirrorhouse.sources.drops import Drop
from mirrorhouse.sources.stage import read_stage, validate_record_count, stage_files
from mirrorhouse.sources.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A drop folder, the catalog ``owner`` of its tables, and their sync options.

    * ``stamp`` writes the timestamp of each sync to the table comment.
    * ``quarantine`` quarantines malformed records. Otherwise any malformed record leaves its table unchanged.
    * ``null_safe`` uses null-safe comparison, so updates that only change a value to or from null are also applied.
    * ``consume`` marks the drop folder's files as consumed once every table has been synced.
    """

    drop: Drop
    owner: str
    dialect: Dialect = CHANGE_FILE
    stamp: bool = False
    quarantine: bool = False
    null_safe: bool = False
    consume: bool = False


class SyncError(RuntimeError):
    """Raised when tables fail to sync for a reason other than file content. The other tables are still synced."""


def sync_tables(
    feed: Feed,
    catalog: SourceCatalog,
    warehouse: Warehouse,
    *,
    only: Collection[str] | None = None,
    pairs_only: bool = False,
    should_stop: Callable[[str], bool] = lambda table_name: False,
    on_staged: Callable[[str], None] = lambda table_name: None,
    run_id: str | None = None,
    workers: int = 4,
) -> list[SyncOutcome]:
    """Sync every table with change files in the drop folder, and append the outcomes to the audit log.

    Tables are started in name order, ``workers`` at a time. Tables missing from the warehouse are created from the
    catalog. Tables already synced by an earlier run report that run's outcome.

    ``only`` limits the run to the given tables, and ``pairs_only`` to tables with both an update and a delete file
    pending. ``should_stop`` is called before each table, e.g. to check whether the maintenance window has ended.
    ``on_staged`` is called once a table's files are staged. ``run_id`` identifies the run in logs and must be unique.
    """
    spark, run_id = warehouse.spark, run_id or uuid.uuid4().hex
    deliveries = _collect_deliveries(list_pending_files(feed.drop, warehouse), only)
    jobs = [
        _TableSync(feed, warehouse, run_id, name, files)
        for name, files in deliveries.items()
    ]
    jobs = [job for job in jobs if len(job.files) == 2 or not pairs_only]
    if not jobs:
        return []
    with meanwhile(
        spark, partial(table_layouts, catalog, feed.owner, [job.name for job in jobs])
    ) as layouts:
        outcomes = run_in_parallel(
            spark,
            [partial(job.run, layouts, should_stop, on_staged) for job in jobs],
            workers,
        )
    audit.record_outcomes(feed.drop, warehouse, outcomes)
    if failures := [
        f"{outcome.table_name}: {outcome.error}"
        for outcome in outcomes
        if outcome.status == audit.FAILED
    ]:
        raise SyncError("; ".join(failures))
    if feed.consume and all(outcome.status == audit.SYNCED for outcome in outcomes):
        audit.record_consumed(
            feed.drop,
            warehouse,
            dict(file for job in jobs for file in deliveries[job.name].items()),
        )
    return outcomes


def sync_named_table(
    table_name: str, feed: Feed, catalog: SourceCatalog, warehouse: Warehouse
) -> SyncOutcome | None:
    """Sync one table, ignoring whitespace around its name. Return ``None`` if it has no pending files."""
    return next(
        iter(sync_tables(feed, catalog, warehouse, only=[table_name.strip()])), None
    )


def list_pending_files(drop: Drop, warehouse: Warehouse) -> DataFrame:
    """List the change files not yet marked as consumed, including empty ones. Landed files are never deleted."""
    files = filter_change_files(
        drop.files().unionByName(drop.empty_files(), allowMissingColumns=True)
    )
    consumed_log = audit.consumed_log(drop, warehouse)
    return (
        files.join(consumed_log.read(), ["file_name", "signature"], "left_anti")
        if consumed_log.exists
        else files
    )


class _TableSync:
    """The sync job for a single table. ``files`` holds the delivered files that have not been applied yet."""

    def __init__(
        self,
        feed: Feed,
        warehouse: Warehouse,
        run_id: str,
        name: str,
        delivery: Delivery,
    ) -> None:
        self.feed = feed
        self.warehouse = warehouse
        self.run_id = run_id
        self.name = name
        self.table = warehouse.table(name)
        self.stage = warehouse.stage(feed.drop.name, name)
        self.progress = SyncProgress.of(self.table, feed.drop)
        self.files = self.progress.unapplied(delivery)

    def run(
        self,
        layouts: Future,
        should_stop: Callable[[str], bool],
        on_staged: Callable[[str], None],
    ) -> SyncOutcome:
        """Sync the table. Errors are reported in the outcome rather than raised, so they don't block other tables."""
        if not self.files:
            return self.progress.outcome
        try:
            if should_stop(self.name):
                outcome = self._outcome(audit.STOPPED)
            else:
                staged_count = self._stage_files()
                on_staged(self.name)
                outcome = self._validate_and_apply(
                    staged_count, layouts.result().get(self.name)
                )
        except Exception as error:
            log.exception("Could not sync %s", self.name)
            return self._outcome(audit.FAILED, error=f"{type(error).__name__}: {error}")
        log.log(
            logging.INFO if outcome.status == audit.SYNCED else logging.WARNING,
            "%s",
            outcome,
        )
        return outcome

    def _stage_files(self) -> int:
        count = stage_files(
            self.feed.drop.records(self.feed.dialect, self.files),
            self.stage,
            self.feed.dialect,
        )
        log.info(
            "Staged %d records of %s in %s", count, ", ".join(self.files), self.stage
        )
        return count

    def _validate_and_apply(
        self, staged_count: int, layout: TableLayout | None
    ) -> SyncOutcome:
        if layout is None:
            return self._unchanged(
                audit.NO_KEY,
                f"the catalog has no unique index on {self.feed.owner}.{self.name}",
            )
        schema = (
            layout.with_hidden(self.table.schema)
            if self.table.exists
            else layout.schema
        )
        if missing_columns := layout.missing_from(schema):
            return self._unchanged(
                audit.MISSING_COLUMN,
                f"the warehouse table lacks {', '.join(missing_columns)}",
            )
        if schema != self.table.schema:
            self.table.commit(schema=schema)
        layout = layout.typed_like(schema)
        fingerprint = repr(
            (
                self.files,
                layout.fields.simpleString(),
                self.feed.dialect,
                self.feed.quarantine,
            )
        )
        if fingerprint == self.progress.refused:
            return self.progress.outcome

        staged_df = read_stage(self.warehouse.spark, self.stage, self.feed.dialect)
        updates_df = read_updates(staged_df, self.name, layout, self.feed.dialect)
        deletes_df = read_deletes(staged_df, self.name, layout, self.feed.dialect)
        parsed_df, counts = materialize_parsed(
            updates_df.unionByName(deletes_df, allowMissingColumns=True)
        )
        validate_record_count(self.stage, staged_count, counts["records"])
        if counts["bad"] and not self.feed.quarantine:
            outcome = self._unchanged(
                audit.MALFORMED,
                f"{counts['bad']} of {counts['records']} records are malformed",
            )
            self.table.commit(
                **SyncProgress(self.progress.applied, outcome, fingerprint).as_note(
                    self.feed.drop
                )
            )
            return outcome
        if counts["bad"]:
            self._set_aside(parsing.malformed(parsed_df))
        return self._apply(parsing.filter_valid_records(parsed_df), layout.keys)

    def _apply(self, changes_df: DataFrame, keys: list[str]) -> SyncOutcome:
        is_update = F.col(parsing.FILE) == change_file_name(self.name, UPDATE)
        updates_df = changes_df.filter(is_update)
        deletes_df = changes_df.filter(~is_update)
        rewrite = Rewrite(self.table, changes_df, keys)
        merged_df = merge(
            rewrite.rows,
            updates_df,
            deletes_df,
            keys,
            parsing.RECORD,
            self.feed.null_safe,
        )
        metrics = WriteMetrics(**audit_counts())
        folders = rewrite.write(get_surviving_rows(metrics.watch(merged_df)))
        counts = metrics.counts()
        counts["rows_before"] += rewrite.other_rows()

        now = datetime.now().replace(microsecond=0)
        outcome = self._outcome(
            audit.SYNCED, synced_at=now.isoformat(sep=" "), **counts
        )
        notes = SyncProgress({**self.progress.applied, **self.files}, outcome).as_note(
            self.feed.drop
        )
        if self.feed.stamp:
            notes["comment"] = format_sync_comment(now)
        rewrite.commit(folders, **notes)
        return outcome

    def _set_aside(self, records: DataFrame) -> None:
        quarantine = audit.quarantine_log(self.name, self.warehouse)
        if quarantine.notes.get("files") != self.files:
            quarantine.append(
                records.withColumn("run_id", F.lit(self.run_id)), files=self.files
            )

    def _unchanged(self, status: str, error: str) -> SyncOutcome:
        return self._outcome(status, error=error, rows_before=self.table.row_count())

    def _outcome(self, status: str, **details: Any) -> SyncOutcome:
        return SyncOutcome(
            self.name,
            status,
            run_id=self.run_id,
            staged_files=sorted(self.files),
            **details,
        )


def _collect_deliveries(
    files: DataFrame, only: Collection[str] | None
) -> dict[str, Delivery]:
    """Collect the file listing to the driver and group it by table.

    The listing has one row per file, or two if both plain and gzipped copies exist.
    """
    if only is not None:
        files = files.filter(F.col("table_name").isin(list(only)))
    deliveries = defaultdict(dict)
    for table_name, file_name, signature in sorted(
        files.select("table_name", "file_name", "signature").collect()
    ):
        if table_name:
            deliveries[table_name][file_name] = (
                deliveries[table_name].get(file_name, 0) ^ signature
            )
    return deliveries
