"""Sync audit metadata: outcomes, per-table progress and logs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mirrorhouse.session import create_local_dataframe
from mirrorhouse.sources.drops import Drop
from mirrorhouse.sources.tables import ConcurrentWriteError, Table, Warehouse

SYNCED = "synced"
NO_KEY = "no_key"
MISSING_COLUMN = "missing_column"
MALFORMED = "malformed"
STOPPED, FAILED = "stopped", "failed"

MOST_RETRIES = 100

_OUTCOMES = (
    "table_name string, status string, rows_before bigint, inserted bigint, updated bigint, deleted bigint, "
    "synced_at string, run_id string, staged_files array<string>, error string"
)

# Maps file name to signature for a table's change files.
Delivery = Mapping[str, int]


class SyncOutcome(NamedTuple):
    """The result of a sync run for one table. The table was modified only if the status is ``synced``."""

    table_name: str
    status: str
    rows_before: int | None = None
    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    synced_at: str | None = None
    run_id: str = ""
    staged_files: Sequence[str] = ()
    error: str | None = None


class SyncProgress(NamedTuple):
    """A table's sync checkpoint for a drop. It is stored in the table metadata, so it is committed with the data.

    ``applied`` holds the files already applied, ``outcome`` the result of the last completed sync, and
    ``refused`` identifies the attempt if that sync ended with a malformed record.
    """

    applied: Delivery
    outcome: SyncOutcome | None = None
    refused: str | None = None

    @classmethod
    def of(cls, table: Table, drop: Drop) -> SyncProgress:
        """Read the progress for ``drop`` from the table metadata."""
        entry = table.notes.get(f"drop {drop.name}")
        return (
            cls(entry["applied"], SyncOutcome(**entry["outcome"]), entry["refused"])
            if entry
            else cls({})
        )

    def as_note(self, drop: Drop) -> dict[str, Any]:
        """Serialize the progress as a table metadata entry."""
        return {
            f"drop {drop.name}": self._asdict() | {"outcome": self.outcome._asdict()}
        }

    def unapplied(self, files: Delivery) -> Delivery:
        """Return the ``files`` that have not been applied to the table yet."""
        return {
            name: signature
            for name, signature in files.items()
            if self.applied.get(name) != signature
        }


def sync_audit(spark: SparkSession, outcomes: Sequence[SyncOutcome]) -> DataFrame:
    """Convert outcomes to audit log rows, adding each table's ``rows_after``."""
    return create_local_dataframe(spark, outcomes, _OUTCOMES).selectExpr(
        "* EXCEPT (synced_at, run_id, staged_files, error)",
        "rows_before + inserted - deleted AS rows_after",
        "CAST(synced_at AS timestamp_ntz) AS synced_at",
        "run_id",
        "staged_files",
        "error",
    )


def record_outcomes(
    drop: Drop, warehouse: Warehouse, outcomes: Sequence[SyncOutcome]
) -> None:
    """Append each outcome to the audit log once, including outcomes of runs that crashed before logging them."""

    def append_new_outcomes() -> None:
        audit = audit_log(drop, warehouse)
        logged_runs = audit.notes.get("finished_in", {})
        if new := [
            outcome
            for outcome in outcomes
            if outcome.run_id != logged_runs.get(outcome.table_name)
        ]:
            finished = {
                outcome.table_name: outcome.run_id
                for outcome in new
                if outcome.status in (SYNCED, MALFORMED)
            }
            audit.append(
                sync_audit(warehouse.spark, new).coalesce(1),
                finished_in=logged_runs | finished,
            )

    _retry_on_conflict(append_new_outcomes)


def record_consumed(drop: Drop, warehouse: Warehouse, files: Delivery) -> None:
    """Mark files as consumed instead of deleting them from the drop folder."""
    files_df = create_local_dataframe(
        warehouse.spark, list(files.items()), "file_name string, signature bigint"
    )
    _retry_on_conflict(
        lambda: consumed_log(drop, warehouse).append(files_df.coalesce(1))
    )


def audit_log(drop: Drop, warehouse: Warehouse) -> Table:
    """Return the drop's audit log, which has one ``sync_audit`` row per attempt to sync a table."""
    return warehouse.log(f"sync_audit.{drop.name}")


def consumed_log(drop: Drop, warehouse: Warehouse) -> Table:
    """Return the log of the drop's consumed files, as ``(file_name, signature)`` rows."""
    return warehouse.log(f"consumed_files.{drop.name}")


def quarantine_log(table_name: str, warehouse: Warehouse) -> Table:
    """Return the log of malformed records quarantined from a table's files, with their raw text and the reason."""
    return warehouse.log(f"quarantine.{table_name}")


def _retry_on_conflict(append: Callable[[], Any]) -> None:
    """Retry ``append`` on write conflicts, which occur because runs on different tables share a drop's logs."""
    for _ in range(MOST_RETRIES):
        with suppress(ConcurrentWriteError):
            append()
            return
    append()
