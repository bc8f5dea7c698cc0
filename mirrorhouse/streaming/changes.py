"""Streaming jobs over typed change records, using the schema described in ``operators.backlog``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mirrorhouse.functions.times import interval_literal, timestamp_ntz_literal
from mirrorhouse.operators import arrivals, backlog
from mirrorhouse.operators.backlog import (
    ARRIVAL,
    BATCH,
    CHANGE_ID,
    KIND,
    is_delete,
    is_update,
)
from mirrorhouse.operators.grouping import skew_join, prefilter_by_keys, reduce_by_key
from mirrorhouse.plans.partitions import Partitioning, require_partition_column_in_key
from mirrorhouse.plans.rewrite import Rewrite
from mirrorhouse.session import estimated_bytes, run_in_parallel
from mirrorhouse.sources.tables import Table
from mirrorhouse.streaming.runner import (
    get_checkpoint_path,
    is_new_batch,
    compact_folders,
    start,
)

# By default, each partition gets one bucket per this many bytes of total table size.
BYTES_PER_BUCKET = 1 << 30
MAX_BUCKETS = 1024


def sync_continuously(
    changes: DataFrame,
    table: Table,
    keys: Sequence[str],
    partition_column: str,
    applied_log: Table,
    quarantine: Table,
    trigger_interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Merge the latest change per key into ``table``, regardless of arrival order.

    An update replaces all rows for its key with a single row. The table is partitioned by ``partition_column`` and
    hashed by key into ``buckets``, and each micro-batch rewrites only the affected buckets. ``applied_log`` records
    the applied changes, including deletes, so that an older change can never undo them. It is compacted to the
    latest change per key as it grows. Changes that cannot be applied go to ``quarantine``.
    """
    require_partition_column_in_key(partition_column, keys)
    partitioning = Partitioning(
        partition_column, tuple(keys), buckets or _default_bucket_count(table)
    )
    applied_log.create(changes.select(*keys, CHANGE_ID, BATCH, KIND).schema)
    quarantine.create(changes.schema)

    def apply_changes(batch_df: DataFrame, batch_id: int) -> None:
        # The applied log is committed last, so a replayed micro-batch selects the same changes as before.
        latest_df = _drop_superseded(
            backlog.compact_changes(batch_df, keys), batch_df, applied_log, keys
        )
        folders = applied_log.write(latest_df)
        pending_df = table.spark.read.schema(latest_df.schema).parquet(
            *folders.values()
        )
        if is_new_batch(table, batch_id):
            rewrite = Rewrite(table, pending_df.select(*keys), keys, partitioning)
            unchanged_df = skew_join(
                rewrite.rows, pending_df.select(*keys), keys, "left_anti"
            )
            rewrite.publish(
                unchanged_df.union(
                    pending_df.filter(is_update()).select(*table.schema.names)
                ),
                micro_batch=batch_id,
            )
        applied_log.commit(applied_log.folders | folders, micro_batch=batch_id)
        compact_folders(
            applied_log,
            lambda df: backlog.compact_changes(df, keys).sortWithinPartitions(BATCH),
        )

    def quarantine_invalid(batch_df: DataFrame, batch_id: int) -> None:
        compact_folders(
            quarantine.append(
                batch_df.filter(~backlog.is_applicable(keys)), micro_batch=batch_id
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        steps = {apply_changes: applied_log, quarantine_invalid: quarantine}
        run_in_parallel(
            table.spark,
            [
                partial(step, batch_df, batch_id)
                for step, log in steps.items()
                if is_new_batch(log, batch_id)
            ],
        )

    return start(changes, get_checkpoint_path(table), process_batch, trigger_interval)


def count_by_hour(
    changes: DataFrame,
    counts: Table,
    keys: Sequence[str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep ``arrivals.hourly_counts`` up to date. State is only a few numbers per hour, so it is never evicted."""
    hourly_df = arrivals.hourly_counts(changes, keys)
    counts.create(hourly_df.schema)

    def publish_counts(counts_df: DataFrame, batch_id: int) -> None:
        counts.publish(counts_df, micro_batch=batch_id)

    return start(
        hourly_df,
        get_checkpoint_path(counts),
        publish_counts,
        trigger_interval,
        output_mode="complete",
    )


def deduplicate_changes(
    changes: DataFrame, target: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each distinct change to ``target`` once, no matter how often or how late it is resent with new ids.

    A duplicate has the same batch date as the original, so only stored rows for the micro-batch's dates are compared.
    """
    payload_df = changes.drop(CHANGE_ID, ARRIVAL)
    target.create(payload_df.schema)

    def append_new_changes(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(target, batch_id):
            return
        new_df = batch_df.distinct()
        if target.folders:
            batch_dates = [
                row[BATCH] for row in batch_df.select(BATCH).distinct().collect()
            ]
            new_df = new_df.subtract(
                target.read().filter(F.col(BATCH).isin(batch_dates))
            )
        # Sort by batch date so that Parquet data skipping can prune the other dates.
        target.append(new_df.sortWithinPartitions(BATCH), micro_batch=batch_id)
        compact_folders(target, lambda df: df.sortWithinPartitions(BATCH))

    return start(
        payload_df, get_checkpoint_path(target), append_new_changes, trigger_interval
    )


def track_deliveries(
    changes: DataFrame,
    deliveries: Table,
    max_gap: timedelta = timedelta(minutes=30),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row per delivery: a session of a batch's changes with at most ``max_gap`` between arrivals."""
    arrivals_df = changes.select(BATCH, KIND, ARRIVAL)
    deliveries.create(arrivals.delivery_fragments(arrivals_df, max_gap).schema)

    def merge_deliveries(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(deliveries, batch_id):
            fragments_df = deliveries.read().union(
                arrivals.delivery_fragments(batch_df, max_gap)
            )
            deliveries.publish(
                arrivals.merge_delivery_fragments(fragments_df, max_gap),
                micro_batch=batch_id,
            )

    return start(
        arrivals_df, get_checkpoint_path(deliveries), merge_deliveries, trigger_interval
    )


def alert_on_out_of_order_updates(
    updates: DataFrame,
    deletes: DataFrame,
    keys: Sequence[str],
    alerts: Table,
    history: Table,
    within: timedelta = timedelta(days=7),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append ``arrivals.overtaken_updates`` to ``alerts`` as soon as both the update and the delete have been read.

    ``history`` stores the keys and timestamps of all changes. A stream-stream join would need a watermark to evict
    that state, which would drop late pairs, and it would process each hot key in a single task.
    """
    columns = [*keys, CHANGE_ID, BATCH, KIND, ARRIVAL]
    changes = backlog.filter_applicable(
        updates.select(*columns).union(deletes.select(*columns)), keys
    )
    find_out_of_order = partial(arrivals.overtaken_updates, keys=keys, within=within)
    empty_df = history.create(changes.schema).read(labels=[])
    alerts.create(find_out_of_order(empty_df, empty_df).schema)

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # The history is committed last, so a replayed micro-batch is never joined to its own stored rows.
        if not is_new_batch(history, batch_id):
            return
        folders = history.write(batch_df)
        if is_new_batch(alerts, batch_id):
            new_df = history.spark.read.schema(history.schema).parquet(
                *folders.values()
            )
            alerts_df = find_out_of_order(
                new_df.filter(is_update()), new_df.filter(is_delete())
            )
            if history.folders:
                history_df = _filter_to_time_window(history.read(), new_df, within)
                alerts_df = alerts_df.union(
                    find_out_of_order(
                        new_df.filter(is_update()), history_df.filter(is_delete())
                    )
                )
                alerts_df = alerts_df.union(
                    find_out_of_order(
                        history_df.filter(is_update()), new_df.filter(is_delete())
                    )
                )
            compact_folders(alerts.append(alerts_df, micro_batch=batch_id))
        compact_folders(history.commit(history.folders | folders, micro_batch=batch_id))

    return start(changes, get_checkpoint_path(alerts), append_alerts, trigger_interval)


def _default_bucket_count(table: Table) -> int:
    """Derive the bucket count from table size. A bucketed table keeps its count to avoid a full rewrite."""
    partitioning = Partitioning.of(table)
    if partitioning and partitioning.buckets > 1:
        return partitioning.buckets
    return min(
        math.ceil(max(estimated_bytes(table.read()), 1) / BYTES_PER_BUCKET), MAX_BUCKETS
    )


def _drop_superseded(
    latest_df: DataFrame, batch_df: DataFrame, applied_log: Table, keys: Sequence[str]
) -> DataFrame:
    """Drop changes that are no newer than an applied one. Log rows before the earliest batch date are not read."""
    if not applied_log.folders:
        return latest_df
    min_batch_date = batch_df.agg(F.min(BATCH)).first()[0]
    applied_df = applied_log.read().filter(F.col(BATCH) >= F.lit(min_batch_date))
    last_applied_df = reduce_by_key(
        prefilter_by_keys(applied_df, batch_df, keys),
        keys,
        F.max(backlog.change_sort_key()).alias("_logged"),
    )
    is_newer = F.isnull("_logged") | (backlog.change_sort_key() > F.col("_logged"))
    return (
        latest_df.join(last_applied_df, list(keys), "left")
        .filter(is_newer)
        .drop("_logged")
    )


def _filter_to_time_window(
    history_df: DataFrame, new_df: DataFrame, within: timedelta
) -> DataFrame:
    """Filter ``history_df`` to the arrival time range of ``new_df``, extended by ``within`` on both sides."""
    min_arrival, max_arrival = new_df.agg(F.min(ARRIVAL), F.max(ARRIVAL)).first()
    if min_arrival is None:
        return history_df.limit(0)
    margin = interval_literal(within)
    return history_df.filter(
        F.col(ARRIVAL).between(
            timestamp_ntz_literal(min_arrival) - margin,
            timestamp_ntz_literal(max_arrival) + margin,
        )
    )
