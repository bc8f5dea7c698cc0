"""Streaming queries over the campus change feed and drop folders. Each stops once all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mirrorhouse.operators.backlog import is_delete, is_update
from mirrorhouse.queries.campus import ADDRESS, ENROLLMENT, LOAD_FOLDER, Campus
from mirrorhouse.queries.file_syncs import rows_as_text
from mirrorhouse.streaming import changes, folders

KEYS = ENROLLMENT.keys


def stream_sync_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync ENROLLMENT continuously, without letting a late or duplicate change overwrite a newer one."""
    campus = Campus(spark, data_dir)
    table = campus.stored(ENROLLMENT)
    logs = campus.warehouse.log("key_positions"), campus.warehouse.log(
        "unusable_changes"
    )
    changes.sync_continuously(
        campus.change_stream(), table, KEYS, "term_code", *logs
    ).awaitTermination()
    return table.read()


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, late and null-key rows in the change feed per hour."""
    campus = Campus(spark, data_dir)
    counts_log = campus.warehouse.log("hourly_changes")
    changes.count_by_hour(campus.change_stream(), counts_log, KEYS).awaitTermination()
    return counts_log.read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change feed so that redelivered rows are not inserted twice."""
    campus = Campus(spark, data_dir)
    deduplicated_log = campus.warehouse.log("distinct_changes")
    changes.deduplicate_changes(
        campus.change_stream(), deduplicated_log
    ).awaitTermination()
    return deduplicated_log.read()


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each nightly batch and its late arrivals into deliveries, splitting on gaps of over 30 minutes."""
    campus = Campus(spark, data_dir)
    deliveries_log = campus.warehouse.log("deliveries")
    changes.track_deliveries(campus.change_stream(), deliveries_log).awaitTermination()
    return deliveries_log.read()


def stream_overtaken_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on updates that arrive up to a week after the delete that supersedes them."""
    campus = Campus(spark, data_dir)
    changes_df = campus.change_stream()
    alerts_log = campus.warehouse.log("overtaken_updates")
    seen_log = campus.warehouse.log("seen_changes")
    changes.alert_on_out_of_order_updates(
        changes_df.filter(is_update()),
        changes_df.filter(is_delete()),
        KEYS,
        alerts_log,
        seen_log,
    ).awaitTermination()
    return alerts_log.read()


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each ADDRESS file once as it lands, skipping those with a malformed record."""
    campus = Campus(spark, data_dir)
    table = campus.warehouse.table(ADDRESS.name).create(
        StructType.fromDDL(f"file_name string, {ADDRESS.columns}")
    )
    staging_dir = campus.warehouse.stage(LOAD_FOLDER, ADDRESS.name)
    folders.load_arriving_files(
        campus.drop(LOAD_FOLDER), table, staging_dir, file_column="file_name"
    ).awaitTermination()
    return table.read()


def stream_sync_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync each table in the campus system's drop folder once both its change files arrive, and return all rows."""
    campus = Campus(spark, data_dir)
    feed = campus.feed("cs")
    catalog = campus.catalog()
    area = campus.area("DWH")
    folders.sync_arriving_pairs(feed, catalog, area).awaitTermination()
    return rows_as_text(area, folders.finish_drop(feed, catalog, area))
