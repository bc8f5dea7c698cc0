"""Detect and repair data integrity issues in a warehouse that does not enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import has_null
from mirrorhouse.operators.grouping import skew_join, drop_null_keys, reduce_by_key

DEDUP_STATUS = "_fate"
KEEP = "keep"
SURPLUS = "surplus"
NULL_KEY = "null_key"


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count (``copies``) and distinct row count (``versions``)."""
    versions = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    per_key = versions.groupBy(*keys).agg(
        F.sum("_copies").alias("copies"), F.count("*").alias("versions")
    )
    return per_key.filter("copies > 1").withColumn("has_null_key", has_null(keys))


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys that contain no nulls. Only the key columns are read."""
    key_counts = reduce_by_key(
        drop_null_keys(df, keys), keys, F.count("*").alias("_copies")
    )
    return key_counts.filter("_copies > 1").select(*keys)


def select_survivors(
    df: DataFrame, duplicate_keys: DataFrame, order_by: Sequence[str], row_id: Column
) -> DataFrame:
    """For each duplicate key, return the ID of the row with the greatest ``order_by`` values as ``_winner``.

    Nulls rank lowest. ``row_id`` breaks ties between identical rows and must be stable across reads. An aggregate
    selects the survivor because ranking rows in a window would send a hot key through one task.
    """
    candidates = skew_join(
        df.withColumn("_row_id", row_id),
        duplicate_keys,
        duplicate_keys.columns,
        "left_semi",
    )
    return reduce_by_key(
        candidates,
        duplicate_keys.columns,
        F.max(F.struct(*order_by, "_row_id"))["_row_id"].alias("_winner"),
    )


def flag_duplicates(
    df: DataFrame, survivors: DataFrame, keys: Sequence[str], row_id: Column
) -> DataFrame:
    """Add the deduplication status ``_fate`` (keep, surplus or null_key) from the ``select_survivors`` result."""
    status = (
        F.when(has_null(keys), NULL_KEY)
        .when(F.col("_winner") != F.col("_row_id"), SURPLUS)
        .otherwise(KEEP)
    )
    return skew_join(df.withColumn("_row_id", row_id), survivors, keys).select(
        *df.columns, status.alias(DEDUP_STATUS)
    )


def stranded_rows(
    source: DataFrame, target: DataFrame, unique_key: str, column: str
) -> DataFrame:
    """Find target rows with a stale value in ``column``, a mutable part of the merge key.

    ``unique_key`` uniquely identifies a source row. Returns one row per unique key and stale value, with the
    current value and whether the target also has a row with that value.
    """
    stale = f"stale_{column}"
    current = f"current_{column}"
    target_counts = target.groupBy(unique_key, F.col(column).alias(stale)).agg(
        F.count("*").alias("stranded_rows")
    )
    source_values = source.select(unique_key, F.col(column).alias(current))
    target_values = target_counts.select(F.col(unique_key).alias("_stored"), stale)
    join_condition = (F.col(unique_key) == F.col("_stored")) & F.equal_null(
        stale, current
    )
    current_values = source_values.join(target_values, join_condition, "left").select(
        unique_key, current, "_stored"
    )
    return (
        skew_join(target_counts, current_values, [unique_key], "inner")
        .filter(~F.equal_null(stale, current))
        .select(
            unique_key,
            stale,
            current,
            "stranded_rows",
            F.isnotnull("_stored").alias("has_current_row"),
        )
    )


def find_orphans(
    children: Mapping[str, DataFrame],
    parent: DataFrame,
    source_parent: DataFrame,
    join_key: str,
    is_live: Column,
) -> DataFrame:
    """Return each child table's ``join_key`` values missing from the warehouse's ``parent``, with row counts.

    ``source_state`` is live or not_live if the parent row exists in the source, and unknown otherwise.
    """
    child_counts = [
        reduce_by_key(
            drop_null_keys(df, [join_key]),
            [join_key],
            F.count("*").alias("orphan_count"),
        ).select(F.lit(name).alias("table_name"), join_key, "orphan_count")
        for name, df in children.items()
    ]
    parent_keys = parent.select(
        join_key, F.lit(True).alias("_stored"), F.lit(False).alias("_live")
    ).union(source_parent.select(join_key, F.lit(False), is_live))
    parent_flags = reduce_by_key(
        parent_keys,
        [join_key],
        *(F.bool_or(flag).alias(flag) for flag in ("_stored", "_live")),
    )
    state = (
        F.when(F.isnull("_stored"), "unknown")
        .when(F.col("_live"), "live")
        .otherwise("not_live")
    )
    return (
        reduce(DataFrame.union, child_counts)
        .join(parent_flags, join_key, "left")
        .filter("_stored IS NOT TRUE")
        .select("table_name", join_key, "orphan_count", state.alias("source_state"))
    )
