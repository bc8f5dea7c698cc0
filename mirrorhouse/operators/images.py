"""Build a change feed of before and after row images from a sync's net changes, and use it to roll back the sync."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import columns_except
from mirrorhouse.operators.grouping import reduce_by_key
from mirrorhouse.operators.merge import (
    ACTION,
    DELETED,
    INSERTED,
    OLD_VALUES,
    is_modified,
)

INSERT = "insert"
UPDATE_BEFORE = "update_before"
UPDATE_AFTER = "update_after"
DELETE = "delete"

# Above this count, generating the duplicates of a row is split across multiple tasks.
COPIES_PER_SLICE = 10_000


def change_feed(merged_df: DataFrame) -> DataFrame:
    """Return the before and after row images of a ``merge`` result, labeled by ``change_type``.

    Deleted rows have their original values. Rows that were inserted and then deleted are omitted.
    """
    columns = columns_except(merged_df.columns, [ACTION, DELETED, OLD_VALUES])
    value_columns = merged_df.schema[OLD_VALUES].dataType.names
    is_inserted = F.col(ACTION) == INSERTED
    is_deleted = F.col(DELETED)

    def build_image(change_type: str, row: Column) -> Column:
        return F.struct(F.lit(change_type).alias("change_type"), row.alias("_image"))

    old_values = F.col(OLD_VALUES)
    new_values = F.struct(*value_columns)
    images = (
        F.when(is_deleted, F.array(build_image(DELETE, old_values)))
        .when(is_inserted, F.array(build_image(INSERT, new_values)))
        .otherwise(
            F.array(
                build_image(UPDATE_BEFORE, old_values),
                build_image(UPDATE_AFTER, new_values),
            )
        )
    )
    return (
        merged_df.filter(is_modified() & ~(is_inserted & is_deleted))
        .select(*columns_except(columns, value_columns), F.inline(images))
        .select("*", "_image.*")
        .select("change_type", *columns)
    )


def compute_row_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return distinct rows whose count changed from ``before`` to ``after``, with the difference as ``row_delta``."""
    weighted_df = before.withColumn("_weight", F.lit(-1)).unionByName(
        after.withColumn("_weight", F.lit(1))
    )
    return reduce_by_key(
        weighted_df, before.columns, F.sum("_weight").alias("row_delta")
    ).filter("row_delta <> 0")


def undo(synced_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the table as it was before the sync recorded in ``feed_df``, including duplicate rows and null keys.

    Fails if a row written by the sync is no longer in the table. ``exceptAll`` would silently ignore that, and would
    generate all copies of a heavily duplicated row in a single task.
    """
    columns = synced_df.columns
    weight = F.when(F.col("change_type").isin(INSERT, UPDATE_AFTER), -1).otherwise(1)
    weighted_df = synced_df.withColumn("_weight", F.lit(1)).union(
        feed_df.select(*columns, weight)
    )
    counts_df = reduce_by_key(weighted_df, columns, F.sum("_weight").alias("_copies"))

    num_copies = F.col("_copies")
    stale_feed_error = F.raise_error(
        "the table has changed since the sync that is to be undone"
    )
    unique_df = counts_df.filter(
        F.when(num_copies < 0, stale_feed_error).otherwise(num_copies == 1)
    )
    slices_df = counts_df.filter(num_copies > 1).withColumn(
        "_first",
        F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(COPIES_PER_SLICE))),
    )
    slice_size = F.least(num_copies - F.col("_first"), F.lit(COPIES_PER_SLICE)).cast(
        "int"
    )
    duplicates_df = slices_df.repartition(*columns, "_first").withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), slice_size))
    )
    return unique_df.select(*columns).union(duplicates_df.select(*columns))
