"""Apply one batch of updates and deletes to a table.

The semantics match a SQL ``MERGE`` with a ``<>`` update condition, followed by a ``DELETE``:

* Keys match when they are equal and contain no nulls.
* A matched row takes all values from its key's latest update, but only if at least one value is non-null on both
  sides and differs. Updates that only change values to or from null are skipped unless ``null_safe`` is set.
* All unmatched updates are inserted, including duplicates and null keys.
* Deletes run after the upsert, so they also remove rows written by the same batch.
* The target may contain duplicate keys. Each of those rows is evaluated independently.

``order_by`` names a non-null column of the updates whose maximum identifies the latest update for a key.
If it is omitted, the update with the greatest values is used, so the result is still deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import (
    has_null,
    is_true,
    columns_except,
    quoted,
    non_null_fields_differ,
)
from mirrorhouse.operators.grouping import (
    skew_join,
    drop_null_keys,
    prefilter_by_keys,
    reduce_by_key,
    semi_join,
    anti_join,
)

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

# Metadata columns added by ``merge``.
ACTION = "_action"
DELETED = "_deleted"
OLD_VALUES = "_old"

_NEW = "_new"


def merge(
    target: DataFrame,
    updates: DataFrame,
    deletes: DataFrame | None,
    keys: Sequence[str],
    order_by: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Return all rows after the upsert with merge metadata. The other operators are views of this result.

    ``_action`` is kept, updated or inserted, ``_deleted`` flags rows matched by a delete, and ``_old`` holds
    the previous values. Full target rows pass through a single join; detecting new keys reads only the
    target's key columns.
    """
    existing = _merge_existing_rows(target, updates, deletes, keys, order_by, null_safe)
    return existing.unionByName(
        get_inserted_rows(target, updates, keys, deletes), allowMissingColumns=True
    )


def get_surviving_rows(merged: DataFrame) -> DataFrame:
    """Drop deleted rows and metadata columns from a ``merge`` result."""
    return merged.filter(~F.col(DELETED)).drop(ACTION, DELETED, OLD_VALUES)


def is_modified() -> Column:
    """Return a predicate for the inserted, updated or deleted rows of a ``merge`` result."""
    return (F.col(ACTION) != KEPT) | F.col(DELETED)


def audit_counts() -> dict[str, Column]:
    """Return audit aggregates for a ``merge`` result. A row that is upserted and then deleted counts as both."""
    action = F.col(ACTION)
    return {
        "rows_before": F.count_if(action != INSERTED),
        "inserted": F.count_if(action == INSERTED),
        "updated": F.count_if(action == UPDATED),
        "deleted": F.count_if(DELETED),
    }


def sync_table(
    target: DataFrame,
    updates: DataFrame,
    deletes: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Return the table after applying upserts and then deletes."""
    return get_surviving_rows(
        merge(target, updates, deletes, keys, order_by, null_safe)
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Update changed rows and insert new keys, recording each row's outcome in ``merge_action``."""
    merged = merge(target, updates, None, keys, order_by, null_safe)
    return merged.select(*target.columns, F.col(ACTION).alias("merge_action"))


def update_matched(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Update changed rows and flag them with ``was_updated``. No rows are inserted."""
    merged = _merge_existing_rows(target, updates, None, keys, order_by, null_safe)
    return merged.select(
        *target.columns, (F.col(ACTION) == UPDATED).alias("was_updated")
    )


def insert_missing(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append unmatched updates and flag them with ``was_inserted``. Existing rows are unchanged."""
    inserted = (
        get_inserted_rows(target, updates, keys)
        .drop(ACTION, DELETED)
        .withColumn("was_inserted", F.lit(True))
    )
    return target.withColumn("was_inserted", F.lit(False)).unionByName(
        inserted, allowMissingColumns=True
    )


def get_inserted_rows(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``merge`` inserts for updates with no matching target row."""
    incoming = updates.select(*keys, *_value_columns(target, updates, keys))
    return (
        skew_join(incoming, find_new_keys(target, updates, keys, deletes), keys)
        .filter(F.col("_is_new") | has_null(keys))
        .select(
            *incoming.columns,
            F.lit(INSERTED).alias(ACTION),
            is_true(DELETED).alias(DELETED),
        )
    )


def find_new_keys(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Return the keys in ``updates`` that are missing from ``target``, with ``_is_new`` and ``_deleted`` flags."""
    sides = {
        "_known": prefilter_by_keys(target.select(*keys), updates, keys),
        "_sent": drop_null_keys(updates, keys),
        DELETED: updates.limit(0) if deletes is None else deletes,
    }
    tagged_keys = [
        df.select(*keys, F.lit(side).alias("_side"))
        for side, df in enumerate(sides.values())
    ]
    flags = [
        F.expr(f"bool_or(_side = {side}) AS {name}") for side, name in enumerate(sides)
    ]
    per_key = reduce_by_key(reduce(DataFrame.union, tagged_keys), keys, *flags)
    return per_key.filter("_sent AND NOT _known").select(
        *keys, F.lit(True).alias("_is_new"), DELETED
    )


def delete_keys(
    target: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove all rows whose key is in ``deletes``. Duplicate and unmatched delete keys are allowed."""
    return anti_join(target, deletes, keys)


def apply_soft_deletes(merged: DataFrame, column: str, flag: str) -> DataFrame:
    """Return the merged table with deleted rows retained and their ``column`` set to ``flag``."""
    flagged = merged.withColumn(
        column, F.when(F.col(DELETED), flag).otherwise(F.col(column))
    )
    return flagged.drop(ACTION, DELETED, OLD_VALUES)


def deduplicate_updates(
    updates: DataFrame, keys: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Return the full latest update for each key, with the key's update count in ``versions``.

    Updates with a null in any key column are not deduplicated.
    """
    value_columns = columns_except(updates.columns, keys)
    latest_values = F.max_by(
        F.struct(*value_columns), _precedence(value_columns, order_by)
    ).alias(_NEW)
    latest_updates = reduce_by_key(
        drop_null_keys(updates, keys),
        keys,
        latest_values,
        F.count("*").alias("versions"),
    )
    null_key_updates = updates.filter(has_null(keys)).withColumn(
        "versions", F.lit(1).cast("bigint")
    )
    return null_key_updates.unionByName(
        latest_updates.select(*keys, f"{_NEW}.*", "versions")
    )


def find_effective_updates(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the updates that would change at least one target row if applied individually.

    A value differs from some target row if and only if it differs from the minimum or maximum for that key.
    Aggregating the target to those bounds avoids a many-to-many join between updates and target rows.
    """
    value_columns = _value_columns(target, updates, keys)
    value_exprs = [quoted(name) for name in value_columns]
    if null_safe:
        value_exprs = [f"struct({', '.join(value_exprs)})"]
    bounds = {
        f"_{agg}{i}": (agg, value)
        for i, value in enumerate(value_exprs)
        for agg in ("min", "max")
    }
    target_bounds = reduce_by_key(
        semi_join(target, updates, keys),
        keys,
        *(F.expr(f"{agg}({value}) AS {name}") for name, (agg, value) in bounds.items()),
    )
    differs = " OR ".join(f"{value} <> {name}" for name, (_, value) in bounds.items())
    return (
        skew_join(updates, target_bounds, keys, "inner")
        .filter(differs or "false")
        .select(*updates.columns)
    )


def find_skipped_null_updates(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Find updates that the default merge skips because they only change values to or from null.

    Returns one row per latest update and skipped column, with the ``direction`` and a ``target_rows`` count.
    """
    value_columns = _value_columns(target, updates, keys)
    latest_updates = reduce_by_key(
        drop_null_keys(updates, keys),
        keys,
        F.max_by(F.struct(*value_columns), order_by).alias(_NEW),
        F.max(order_by).alias(order_by),
    )
    old, new = F.col(OLD_VALUES), F.col(_NEW)
    matched = skew_join(
        target.select(*keys, F.struct(*value_columns).alias(OLD_VALUES)),
        latest_updates,
        keys,
        "inner",
    )
    null_flags = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.isnull(old[name]).alias("was_null"),
            F.isnull(new[name]).alias("is_null"),
        )
        for name in value_columns
    ]
    direction = F.when(F.col("is_null"), "to_null").otherwise("from_null")
    return (
        matched.filter((old != new) & ~non_null_fields_differ(old, new, value_columns))
        .select(order_by, *keys, F.inline(F.array(*null_flags)))
        .filter("was_null <> is_null")
        .groupBy(order_by, "column_name", *keys, direction.alias("direction"))
        .agg(F.count("*").alias("target_rows"))
    )


def _merge_existing_rows(
    target: DataFrame,
    updates: DataFrame,
    deletes: DataFrame | None,
    keys: Sequence[str],
    order_by: str | None,
    null_safe: bool,
) -> DataFrame:
    deletes = updates.limit(0) if deletes is None else deletes
    value_columns = _value_columns(target, updates, keys)
    changes = updates.select(
        *keys,
        F.struct(*value_columns).alias(_NEW),
        _precedence(value_columns, order_by).alias("_order"),
    ).unionByName(
        deletes.select(*keys, F.lit(True).alias(DELETED)), allowMissingColumns=True
    )
    per_key = reduce_by_key(
        drop_null_keys(changes, keys),
        keys,
        F.max_by(_NEW, "_order").alias(_NEW),
        F.bool_or(DELETED).alias(DELETED),
    )

    old = {name: F.col(name) for name in value_columns}
    new = F.col(_NEW)
    # Struct comparison is null-safe: a null field equals null and differs from any other value.
    should_update = (
        is_true(F.col(OLD_VALUES) != new)
        if null_safe
        else non_null_fields_differ(old, new, value_columns)
    )
    output_exprs = [
        (
            f"if(_overwritten, {_NEW}.{quoted(name)}, {quoted(name)}) AS {quoted(name)}"
            if name in value_columns
            else quoted(name)
        )
        for name in target.columns
    ]
    return (
        skew_join(target, per_key, keys)
        .withColumn(OLD_VALUES, F.struct(*value_columns))
        .withColumn("_overwritten", should_update)
        .selectExpr(
            *output_exprs,
            f"if(_overwritten, '{UPDATED}', '{KEPT}') AS {ACTION}",
            f"{DELETED} IS TRUE AS {DELETED}",
            OLD_VALUES,
        )
    )


def _value_columns(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return the non-key columns to update, excluding those that exist only in the target."""
    if not keys:
        raise ValueError("a merge needs at least one key column")
    update_columns = set(updates.columns)
    return [
        name for name in columns_except(target.columns, keys) if name in update_columns
    ]


def _precedence(value_columns: Sequence[str], order_by: str | None) -> Column:
    return F.col(order_by) if order_by else F.struct(*value_columns)
