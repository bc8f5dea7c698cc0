"""Queries that process the ENROLLMENT change backlog as nightly batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mirrorhouse.operators import backlog, sketches, volume
from mirrorhouse.operators.replay import build_replay_audit
from mirrorhouse.plans import batches
from mirrorhouse.queries.campus import ENROLLMENT, HOUSEKEEPING, Campus

KEYS = ENROLLMENT.keys
LAST_GOOD_BATCH = date(2024, 9, 18)


def replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the backlog in a single pass after an outage, with the same result as syncing each batch in order."""
    campus = Campus(spark, data_dir)
    return batches.catch_up(campus.stored(ENROLLMENT), campus.changes(), KEYS).read()


def replay_audit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each batch's insert, update and delete counts, with the table's row count before and after."""
    campus = Campus(spark, data_dir)
    audit_df = build_replay_audit(campus.copy(ENROLLMENT), campus.changes(), KEYS)
    return campus.warehouse.log("batch_ledger").publish(audit_df).read()


def restore_table_as_of(
    spark: SparkSession, data_dir: str, batch_date: date = LAST_GOOD_BATCH
) -> DataFrame:
    """Apply all batches with history enabled, then use that history to roll the table back to ``batch_date``."""
    campus = Campus(spark, data_dir)
    batches.catch_up(
        campus.stored(ENROLLMENT), campus.changes(), KEYS, keep_history=True
    )
    return batches.restore(campus.warehouse.table(ENROLLMENT.name), batch_date).read()


def absorb_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the on-time changes, then apply the late-arriving ones and return the resulting corrections."""
    campus = Campus(spark, data_dir)
    table = campus.stored(ENROLLMENT)
    corrections_table = campus.warehouse.log("corrections")
    batches.catch_up(
        table, campus.changes().filter(~backlog.is_late()), KEYS, keep_history=True
    )
    batches.quarantine_late(table, campus.changes().filter(backlog.is_late()))
    batches.apply_late_changes(
        campus.warehouse.table(ENROLLMENT.name), KEYS, corrections_table
    )
    return corrections_table.read()


def compact_change_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the backlog to one net update or delete per key, quarantining changes with a null key."""
    campus = Campus(spark, data_dir)
    net_changes_table = campus.warehouse.log("net_changes")
    quarantine_table = campus.warehouse.log("unusable_changes")
    return batches.compact_backlog(
        campus.changes(), KEYS, net_changes_table, quarantine_table
    ).read()


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an SCD Type 2 history table with the validity period of each row version."""
    campus = Campus(spark, data_dir)
    return (
        campus.warehouse.log("row_versions")
        .publish(backlog.version_history(campus.changes(), KEYS))
        .read()
    )


def batch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the conflicts in each batch that make a merge ambiguous or non-idempotent."""
    return backlog.count_batch_conflicts(Campus(spark, data_dir).changes(), KEYS)


def batch_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches whose update or delete file is missing or has an anomalous row count for its weekday."""
    return volume.detect_volume_anomalies(Campus(spark, data_dir).changes())


def forecast_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the final week's change volume per term from the preceding weeks, to size the nightly sync."""
    return volume.backtest_forecast(Campus(spark, data_dir).changes(), "term_code")


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batch's p50, p90 and p99 lag in seconds between a source edit and its arrival in the warehouse."""
    return sketches.estimate_arrival_lag(
        Campus(spark, data_dir).changes(), HOUSEKEEPING.edited_column
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values of each key column that make up 1% or more of all changes."""
    return sketches.find_frequent_values(
        Campus(spark, data_dir).changes(), KEYS, share=0.01
    )
