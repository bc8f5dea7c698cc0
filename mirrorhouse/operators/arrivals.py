"""Change arrival metrics: hourly volume, delivery sessions, and out-of-order updates superseded by a delete."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import has_null
from mirrorhouse.functions.times import interval_literal, time_bucket, seconds_between
from mirrorhouse.operators.backlog import (
    ARRIVAL,
    BATCH,
    CHANGE_ID,
    KIND,
    is_delete,
    is_late,
)
from mirrorhouse.operators.grouping import skew_join, reduce_by_key

_HOUR = timedelta(hours=1)


def hourly_counts(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count all rows, late rows (more than a day after their batch) and null-key rows per arrival hour and kind."""
    return (
        changes.groupBy(F.window(ARRIVAL, "1 hour"), KIND)
        .agg(
            F.count("*").alias("change_rows"),
            F.count_if(is_late()).alias("late_rows"),
            F.count_if(has_null(keys)).alias("null_key_rows"),
            F.min(BATCH).alias("oldest_batch"),
        )
        .select(F.col("window.start").alias("hour_start"), "*")
        .drop("window")
    )


def delivery_fragments(changes: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate each batch into time buckets of length ``max_gap``, so no fragment can contain a longer gap."""
    return (
        changes.groupBy(BATCH, time_bucket(F.col(ARRIVAL), max_gap).alias("_slot"))
        .agg(
            F.min(ARRIVAL).alias("first_arrival"),
            F.max(ARRIVAL).alias("last_arrival"),
            F.count("*").alias("change_rows"),
            F.count_if(is_delete()).alias("delete_rows"),
        )
        .drop("_slot")
    )


def merge_delivery_fragments(fragments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize each batch by merging fragments, or previously merged results, at most ``max_gap`` apart."""
    batch_window = Window.partitionBy(BATCH).orderBy("first_arrival")
    previous_end = F.max("last_arrival").over(
        batch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "_starts", F.col("first_arrival") - previous_end > interval_literal(max_gap)
        )
        .withColumn("_delivery", F.count_if("_starts").over(batch_window))
        .groupBy(BATCH, "_delivery")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("change_rows").alias("change_rows"),
            F.sum("delete_rows").alias("delete_rows"),
        )
        .drop("_delivery")
    )


def overtaken_updates(
    updates: DataFrame, deletes: DataFrame, keys: Sequence[str], within: timedelta
) -> DataFrame:
    """Pair each delete with the updates that it supersedes but that arrive after it, by at most ``within``.

    A bucketed range join avoids comparing a hot key's updates with all of its deletes. Updates are aggregated per
    batch and hour, and each delete checks only the hours in the two ``within``-sized buckets that its range overlaps.
    Only hours that contain a match are joined back to the updates, which also spreads the key over many tasks.
    """
    bucket_keys = [*keys, "_span", BATCH, "_hour"]
    bucket_cols = {
        "_span": time_bucket(F.col(ARRIVAL), within),
        "_hour": time_bucket(F.col(ARRIVAL), _HOUR),
    }
    bucketed_updates = updates.select(
        *keys, BATCH, ARRIVAL, F.col(CHANGE_ID).alias("update_id")
    ).withColumns(bucket_cols)
    hourly_ranges = reduce_by_key(
        bucketed_updates,
        bucket_keys,
        F.min(ARRIVAL).alias("_first"),
        F.max(ARRIVAL).alias("_last"),
    )
    delete_ranges = deletes.select(
        *keys,
        F.col(CHANGE_ID).alias("delete_id"),
        F.col(BATCH).alias("_deleted_on"),
        F.col(ARRIVAL).alias("_from"),
        (F.col(ARRIVAL) + interval_literal(within)).alias("_until"),
        F.explode(F.array(bucket_cols["_span"], bucket_cols["_span"] + 1)).alias(
            "_span"
        ),
    )
    overlap_condition = f"{BATCH} <= _deleted_on AND _last > _from AND _first <= _until"
    matched_buckets = skew_join(
        delete_ranges, hourly_ranges, [*keys, "_span"], "inner"
    ).filter(overlap_condition)
    delay = seconds_between(F.col("_from"), F.col(ARRIVAL)).alias("delay_seconds")
    return (
        skew_join(bucketed_updates, matched_buckets, bucket_keys, "inner")
        .filter(f"{ARRIVAL} > _from AND {ARRIVAL} <= _until")
        .select("update_id", "delete_id", *keys, delay)
    )
