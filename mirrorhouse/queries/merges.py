"""Apply the ENROLLMENT changes as a single batch, regardless of their dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import exact_sum
from mirrorhouse.operators import images, merge
from mirrorhouse.operators.backlog import CHANGE_ID, is_delete, is_update
from mirrorhouse.operators.counts import count_missing_by_group
from mirrorhouse.plans import batches, partitions
from mirrorhouse.plans.rewrite import Rewrite
from mirrorhouse.queries.campus import ENROLLMENT, HOUSEKEEPING, Campus
from mirrorhouse.session import create_local_dataframe
from mirrorhouse.sources.storage import read_parquet_folders

KEYS = ENROLLMENT.keys


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that would change an existing warehouse row."""
    campus = Campus(spark, data_dir)
    return merge.find_effective_updates(campus.copy(ENROLLMENT), _updates(campus), KEYS)


def resolve_duplicate_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate updates, returning the latest one and the number of versions for each key."""
    return merge.deduplicate_updates(_updates(Campus(spark, data_dir)), KEYS, CHANGE_ID)


def lost_null_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the updates that the default merge skips because they only change values to or from null."""
    campus = Campus(spark, data_dir)
    return merge.find_skipped_null_updates(
        campus.copy(ENROLLMENT), _updates(campus), KEYS, CHANGE_ID
    )


def update_matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update matched warehouse rows whose values changed, without inserting or deleting."""
    campus = Campus(spark, data_dir)
    return merge.update_matched(
        campus.copy(ENROLLMENT), _updates(campus), KEYS, CHANGE_ID
    )


def insert_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the updates whose key is not in the warehouse, leaving existing rows unchanged."""
    campus = Campus(spark, data_dir)
    return merge.insert_missing(campus.copy(ENROLLMENT), _updates(campus), KEYS)


def upsert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates, publish the table, and return each row with its merge action."""
    campus = Campus(spark, data_dir)
    rewrite = Rewrite(campus.stored(ENROLLMENT), _updates(campus), KEYS)
    merged = merge.upsert(rewrite.rows, _updates(campus), KEYS, CHANGE_ID)
    # merge_action is not part of the table schema, so it can only be read from this version's files.
    folders = rewrite.publish(merged).folders
    return read_parquet_folders(spark, folders.values(), merged.schema).fillna(
        {"merge_action": merge.KEPT}
    )


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the rows whose key is in a delete file and publish the table."""
    campus = Campus(spark, data_dir)
    deletes = campus.changes().filter(is_delete()).select(*KEYS)
    rewrite = Rewrite(campus.stored(ENROLLMENT), deletes, KEYS)
    return rewrite.publish(merge.delete_keys(rewrite.rows, deletes, KEYS)).read()


def sync_one_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and then deletes with the default merge rules, and publish the table."""
    campus = Campus(spark, data_dir)
    return batches.sync_batch(campus.stored(ENROLLMENT), campus.changes(), KEYS).read()


def preview_sync_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a sync would insert, update and delete per term, as a dry run before approving it."""
    campus = Campus(spark, data_dir)
    return batches.preview_counts(
        campus.copy(ENROLLMENT), campus.changes(), KEYS, "term_code"
    )


def sync_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync with null-safe comparison, so updates that only change values to or from null are also applied."""
    campus = Campus(spark, data_dir)
    return batches.sync_batch(
        campus.stored(ENROLLMENT), campus.changes(), KEYS, null_safe=True
    ).read()


def sync_soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and soft deletes, using the same deleted flag as the source."""
    campus = Campus(spark, data_dir)
    rewrite = Rewrite(campus.stored(ENROLLMENT), campus.changes(), KEYS)
    merged = batches.merge_batch(rewrite.rows, campus.changes(), KEYS)
    return rewrite.publish(
        merge.apply_soft_deletes(
            merged, HOUSEKEEPING.action_column, HOUSEKEEPING.deleted_flag
        )
    ).read()


def sync_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a sync's before and after images as a change feed for review, downstream tables and rollback."""
    campus = Campus(spark, data_dir)
    modified_rows = batches.get_modified_rows(
        campus.copy(ENROLLMENT), campus.changes(), KEYS
    )
    return (
        campus.warehouse.log("change_feed")
        .publish(images.change_feed(modified_rows))
        .read()
    )


def undo_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the table, then roll it back using only the change feed, as when recovering from a bad batch."""
    campus = Campus(spark, data_dir)
    table = campus.stored(ENROLLMENT)
    feed = campus.warehouse.log("change_feed")
    batches.sync_with_feed(table, campus.changes(), KEYS, feed)
    return table.publish(images.undo(table.read(), feed.read())).read()


def sync_touched_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition ENROLLMENT by term, rewrite only the changed partitions, and report the stored totals per term."""
    campus = Campus(spark, data_dir)
    table = partitions.partition_table(campus.stored(ENROLLMENT), "term_code")
    rewritten_terms = batches.sync_partitions(
        table, campus.changes(), KEYS, "term_code"
    )
    markers = create_local_dataframe(
        spark,
        [(term, True) for term in rewritten_terms],
        "term_code string, is_marker boolean",
    )
    rows = table.read().select("term_code", "fee", F.lit(False).alias("is_marker"))
    return (
        rows.unionByName(markers, allowMissingColumns=True)
        .groupBy("term_code")
        .agg(
            F.bool_or("is_marker").alias("rewritten"),
            F.count_if(~F.col("is_marker")).alias("rows_after"),
            exact_sum(F.col("fee"), 2).alias("fee_after"),
        )
    )


def sync_then_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly sync and report row count differences from the source per term, before and after syncing."""
    campus = Campus(spark, data_dir)
    synced = batches.sync_batch(campus.stored(ENROLLMENT), campus.changes(), KEYS)
    count_diffs = count_missing_by_group(
        campus.live_source(ENROLLMENT),
        campus.copy(ENROLLMENT),
        synced.read(),
        "term_code",
    )
    return campus.warehouse.log("term_gaps").publish(count_diffs).read()


def _updates(campus: Campus) -> DataFrame:
    return (
        campus.changes().filter(is_update()).select(CHANGE_ID, *ENROLLMENT.schema.names)
    )
