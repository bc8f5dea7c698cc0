"""Apply a backlog of nightly batches in one pass, with the same result as syncing them sequentially.

Sequential syncs would rewrite the table once per batch. Since keys are independent, each key's history can
instead be split into segments that each end with a delete:

* Existing target rows belong to their key's first segment.
* For new keys, and in every later segment, the updates in the segment's first batch are inserted.
* The segment's later updates are applied to each such row in order, if a value is non-null on both sides and differs.

Changes are first aggregated to one per key and batch, so even for a hot key a segment has at most one entry
per batch date. Within a batch, the semantics are those of ``operators.merge``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorhouse.functions.rows import has_null, columns_except, non_null_fields_differ
from mirrorhouse.operators.backlog import (
    BATCH,
    CHANGE_ID,
    filter_applicable,
    is_delete,
    is_update,
)
from mirrorhouse.operators.grouping import (
    KEY_HASH,
    skew_join,
    prefilter_by_keys,
    reduce_by_key,
)
from mirrorhouse.operators.merge import find_new_keys


def replay(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the table after applying all batches."""
    surviving_rows = _build_row_histories(target, changes, keys).filter(
        "_deleted_on IS NULL"
    )
    return surviving_rows.select(*keys, "_life.row.*").select(*target.columns)


def build_replay_audit(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each batch's insert, update and delete counts, with the table's row count before and after."""
    # Dates are ordered as delete, insert, then updates. Null means never deleted, or inserted before all batches.
    dates = F.array_prepend(F.col("_life.written"), F.col("_deleted_on"))
    events = _build_row_histories(
        prefilter_by_keys(target, changes, keys), changes, keys
    ).select(F.posexplode(dates).alias("step", BATCH))
    step = F.col("step")
    per_batch = (
        events.filter(F.isnotnull(BATCH))
        .unionByName(target.select(F.lit(1).alias("step")), allowMissingColumns=True)
        .unionByName(changes.select(BATCH).distinct(), allowMissingColumns=True)
        .groupBy(BATCH)
        .agg(
            F.count_if(step == 1).alias("inserted"),
            F.count_if(step > 1).alias("updated"),
            F.count_if(step == 0).alias("deleted"),
        )
    )
    net_change = F.col("inserted") - F.col("deleted")
    rows_after = F.sum(net_change).over(Window.orderBy(F.asc_nulls_first(BATCH)))
    return per_batch.select(
        BATCH,
        (rows_after - net_change).alias("rows_before"),
        "inserted",
        "updated",
        "deleted",
        rows_after.alias("rows_after"),
    ).filter(F.isnotnull(BATCH))


def _build_row_histories(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the key, history (``_life``) and ``_deleted_on`` date of every existing or inserted row.

    A history holds the latest values in ``row`` and the write dates in ``written``. Updates use the same struct.
    """
    value_columns = columns_except(target.columns, keys)
    segments = _split_into_segments(changes, keys, value_columns)
    first_segments = segments.filter("_spell = 0").drop(BATCH)
    existing = skew_join(
        target.select(*keys, _life(value_columns, F.lit(None).cast("date"))),
        first_segments,
        keys,
    )

    updates = changes.filter(is_update())
    new_keys = find_new_keys(target, updates, keys).select(*keys, "_is_new")
    insert_segments = (
        segments.join(new_keys, list(keys), "left")
        .filter("_spell > 0 OR _is_new")
        .drop("_is_new")
    )
    joined_updates = skew_join(
        updates.select(*keys, BATCH, _life(value_columns, F.col(BATCH))),
        insert_segments,
        [*keys, BATCH],
    )
    inserted = joined_updates.filter(F.isnotnull("_spell") | has_null(keys)).drop(BATCH)

    # Rows that apply the same update share all later history. Nearly all apply one of the first two updates.
    history = F.col("_life")
    precomputed_history = F.when(
        _should_apply_update(history, F.get("_updates", 0), value_columns),
        F.col("_from_first"),
    ).when(
        _should_apply_update(history, F.get("_updates", 1), value_columns),
        F.col("_from_second"),
    )
    final_history = F.when(
        F.isnotnull("_shortcut"), _concat_histories(history, F.col("_shortcut"))
    ).otherwise(_fold_updates(history, F.col("_updates"), value_columns))
    all_rows = existing.unionByName(inserted).withColumn(
        "_shortcut", precomputed_history
    )
    return all_rows.select(
        *keys, F.coalesce(final_history, history).alias("_life"), "_deleted_on"
    )


def _split_into_segments(
    changes: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the first batch, latest update per batch and delete date for each key and segment (``_spell``).

    For segments with more than two updates, also precompute the histories starting at the first and second.
    """
    per_batch = reduce_by_key(
        filter_applicable(changes, keys),
        [*keys, BATCH],
        F.max_by(
            _life(value_columns, F.col(BATCH)), F.when(is_update(), F.col(CHANGE_ID))
        ).alias("_update"),
        F.bool_or(is_delete()).alias("_deletes"),
    ).withColumn(KEY_HASH, F.hash(*keys))
    preceding_window = (
        Window.partitionBy(KEY_HASH, *keys)
        .orderBy(BATCH)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    updates = F.col("_updates")
    precomputed_histories = F.transform(
        F.slice(updates, 1, 2),
        lambda initial: _fold_updates(initial, updates, value_columns),
    )
    return (
        per_batch.withColumn("_spell", F.count_if("_deletes").over(preceding_window))
        .groupBy(KEY_HASH, *keys, "_spell")
        .agg(
            F.min(BATCH).alias(BATCH),
            F.sort_array(F.collect_list("_update")).alias("_updates"),
            F.max(F.when(F.col("_deletes"), F.col(BATCH))).alias("_deleted_on"),
        )
        .withColumn("_onwards", F.when(F.size(updates) > 2, precomputed_histories))
        .withColumns(
            {"_from_first": F.get("_onwards", 0), "_from_second": F.get("_onwards", 1)}
        )
        .drop(KEY_HASH, "_onwards")
    )


def _life(value_columns: Sequence[str], write_date: Column) -> Column:
    return F.struct(
        F.array(write_date).alias("written"), F.struct(*value_columns).alias("row")
    ).alias("_life")


def _fold_updates(
    initial: Column, updates: Column, value_columns: Sequence[str]
) -> Column:
    def apply_update(history: Column, update: Column) -> Column:
        return F.when(
            _should_apply_update(history, update, value_columns),
            _concat_histories(history, update),
        ).otherwise(history)

    return F.aggregate(updates, initial, apply_update)


def _should_apply_update(
    history: Column, update: Column, value_columns: Sequence[str]
) -> Column:
    inserted_on = F.get(history["written"], 0)
    is_later = inserted_on.isNull() | (F.get(update["written"], 0) > inserted_on)
    return is_later & non_null_fields_differ(
        history["row"], update["row"], value_columns
    )


def _concat_histories(history: Column, later_history: Column) -> Column:
    return F.struct(
        F.concat(history["written"], later_history["written"]).alias("written"),
        later_history["row"].alias("row"),
    )
