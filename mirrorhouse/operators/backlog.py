"""Operators on a change data capture (CDC) backlog: the typed rows of multiple nightly change files.

In addition to the table's own columns, each change has a ``change_id`` that increases in file order, the ``batch_date``
on which it was extracted, a ``file_kind`` (Update or Delete) and an ``arrived_at`` timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import has_null, columns_except
from mirrorhouse.operators.change_files import DELETE, UPDATE
from mirrorhouse.operators.grouping import reduce_by_key

CHANGE_ID = "change_id"
BATCH = "batch_date"
KIND = "file_kind"
ARRIVAL = "arrived_at"


def is_update() -> Column:
    """True for the rows of an update file."""
    return F.col(KIND) == UPDATE


def is_delete() -> Column:
    """True for the rows of a delete file."""
    return F.col(KIND) == DELETE


def is_late() -> Column:
    """True for changes that arrived more than one calendar day after their batch date."""
    return F.datediff(F.col(ARRIVAL).cast("date"), BATCH) > 1


def is_applicable(keys: Sequence[str]) -> Column:
    """True for updates and deletes with no nulls in their key columns."""
    return F.col(KIND).isin(UPDATE, DELETE) & ~has_null([KIND, *keys])


def filter_applicable(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the updates and deletes with no nulls in their key columns."""
    return changes.filter(is_applicable(keys))


def change_sort_key() -> Column:
    """Return the sort key for a key's changes: by batch, then updates before deletes, then by change ID."""
    return F.struct(BATCH, is_delete().alias("is_delete"), CHANGE_ID)


def table_columns(changes: DataFrame) -> list[str]:
    """Return the source table's column names, excluding the change metadata."""
    return columns_except(changes.columns, [CHANGE_ID, BATCH, KIND, ARRIVAL])


def compact_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key, with the key's change count as ``folded_changes``. Deletes have null values."""
    columns = table_columns(changes)
    values = F.when(is_update(), F.struct(*columns_except(columns, keys))).alias(
        "_values"
    )
    latest = reduce_by_key(
        filter_applicable(changes, keys),
        keys,
        F.max_by(F.struct(CHANGE_ID, BATCH, KIND, values), change_sort_key()).alias(
            "_newest"
        ),
        F.count("*").alias("folded_changes"),
    )
    flattened = latest.select("*", "_newest.*").select("*", "_values.*")
    return flattened.select(CHANGE_ID, BATCH, KIND, *columns, "folded_changes")


def version_history(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build each key's SCD Type 2 history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    Within a batch, a delete takes precedence; otherwise the last update applies. Unchanged values do not start a new
    version. Changes are pre-aggregated, so the window functions process only one row per key and batch.
    """
    columns = table_columns(changes)
    values = F.when(is_update(), F.struct(*columns_except(columns, keys)))
    states = reduce_by_key(
        filter_applicable(changes, keys),
        [*keys, BATCH],
        F.max_by(values, change_sort_key()).alias("_state"),
    )
    key_window = Window.partitionBy(*keys).orderBy(BATCH)
    return (
        states.withColumn("_previous", F.lag("_state").over(key_window))
        .filter("_state IS DISTINCT FROM _previous")
        .withColumn("valid_to", F.lead(BATCH).over(key_window))
        .filter("_state IS NOT NULL")
        .select("*", "_state.*")
        .select(
            *columns,
            F.col(BATCH).alias("valid_from"),
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
    )


def count_batch_conflicts(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the cases in each batch that make a merge ambiguous or non-idempotent.

    These are rows with a null key column, keys with multiple updates, the subset of those with conflicting values,
    and keys that are both updated and deleted.
    """
    values = F.when(
        is_update(), F.struct(*columns_except(table_columns(changes), keys))
    )
    key_stats = reduce_by_key(
        changes,
        [BATCH, *keys],
        F.count_if(is_update()).alias("_updates"),
        F.count_if(is_delete()).alias("_deletes"),
        (F.min(values) != F.max(values)).alias("_disagree"),
    )
    update_count = F.col("_updates")
    delete_count = F.col("_deletes")
    has_null_key = has_null(keys)
    return key_stats.groupBy(BATCH).agg(
        F.sum(update_count).alias("update_rows"),
        F.sum(delete_count).alias("delete_rows"),
        F.sum(F.when(has_null_key, update_count + delete_count).otherwise(0)).alias(
            "null_key_rows"
        ),
        F.count_if(~has_null_key & (update_count > 1)).alias("repeated_keys"),
        F.count_if(~has_null_key & F.col("_disagree")).alias("conflicting_keys"),
        F.count_if(~has_null_key & (update_count > 0) & (delete_count > 0)).alias(
            "keys_in_both"
        ),
    )
