"""Streaming results are independent of change order, micro-batch boundaries and the point of failure."""

import itertools
import os
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from mirrorhouse.operators.backlog import is_delete, is_update
from mirrorhouse.session import create_local_dataframe
from mirrorhouse.sources.drops import stream_parquet
from mirrorhouse.sources.tables import Table
from mirrorhouse.streaming import changes as streams
from tests.support import (
    CHANGES_SCHEMA,
    KEYS,
    TABLE_SCHEMA,
    to_multiset,
    night,
    random_changes,
    random_rows,
)

ROWS = random_rows(random.Random(5), 40)
FEED = random_changes(random.Random(6), 600, nights=2)
VALID_CHANGES = [
    change
    for change in FEED
    if change[2] in ("Update", "Delete") and None not in change[4:6]
]


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    """Run a job over the feed in three micro-batches, crashing and restarting after each new commit in the second."""
    feed_dir = str(tmp_path / "feed")
    original_commit = Table.commit

    def commit_and_crash(table, *args, **notes):
        is_replay = table.notes.get("micro_batch") == notes.get("micro_batch")
        original_commit(table, *args, **notes)
        if notes.get("micro_batch") == 1 and not is_replay:
            raise OSError("power cut")
        return table

    def run_with_restarts(start_query):
        monkeypatch.setattr(Table, "commit", commit_and_crash)
        crash_count = 0
        for part in range(3):
            create_local_dataframe(spark, FEED[part::3], CHANGES_SCHEMA).coalesce(
                1
            ).write.parquet(feed_dir, mode="append")
        while True:
            try:
                start_query(
                    stream_parquet(spark, feed_dir, CHANGES_SCHEMA, files_per_batch=1)
                ).awaitTermination()
                break
            except StreamingQueryException as error:
                crash_count += 1
                assert "power cut" in str(error) and crash_count < 5
        assert crash_count

    return run_with_restarts


def test_applies_latest_change_per_key(spark, warehouse, follow):
    warehouse.table("T").publish(create_local_dataframe(spark, ROWS, TABLE_SCHEMA))
    follow(
        lambda feed: streams.sync_continuously(
            feed, warehouse.table("T"), KEYS, "kind", *map(warehouse.log, "PQ")
        )
    )
    latest = {
        change[4:6]: change
        for change in sorted(
            VALID_CHANGES, key=lambda c: (c[1], c[2] == "Delete", c[0])
        )
    }
    upserts = [change[4:] for change in latest.values() if change[2] == "Update"]
    assert to_multiset(warehouse.table("T").read()) == to_multiset(
        [row for row in ROWS if row[:2] not in latest] + upserts
    )
    assert to_multiset(warehouse.log("Q").read()) == to_multiset(FEED) - to_multiset(
        VALID_CHANGES
    )


def test_ignores_stale_changes_from_same_batch_date_and_rewrites_only_changed_partitions(
    spark, warehouse, tmp_path
):
    def write_and_sync(*changes):
        rows = [
            (change_id, night(0), change_type, None, *row)
            for change_id, change_type, *row in changes
        ]
        create_local_dataframe(spark, rows, CHANGES_SCHEMA).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
        feed = stream_parquet(spark, str(tmp_path / "feed"), CHANGES_SCHEMA)
        streams.sync_continuously(
            feed, table, KEYS, "kind", *map(warehouse.log, "PQ")
        ).awaitTermination()
        return dict(table.folders)

    table = warehouse.table("T").publish(
        create_local_dataframe(spark, [("1", "H", "old", 0)], TABLE_SCHEMA)
    )
    partitions_before = write_and_sync(
        (1, "Delete", "1", "H", None, None), (5, "Update", "2", "H", "newer", 0)
    )
    late_changes = [
        (2, "Update", "1", "H", "late", 0),
        (4, "Update", "2", "H", "late", 0),
    ]
    partitions_after = write_and_sync(*late_changes, (6, "Update", "3", "M", "", 0))
    assert to_multiset(table.read()) == to_multiset(
        [("2", "H", "newer", 0), ("3", "M", "", 0)]
    )
    assert partitions_after["H"] == partitions_before["H"]


def test_micro_batches_rewrite_at_most_one_bucket_and_keep_folder_count_bounded(
    spark, warehouse, tmp_path
):
    rows = [(str(key), "H", "old", 0) for key in range(60)]
    table = warehouse.table("T").publish(
        create_local_dataframe(spark, rows, TABLE_SCHEMA)
    )
    for batch_index, change_id in enumerate([*range(1, 17), 0]):
        change = (
            change_id,
            night(0),
            "Update",
            None,
            str(batch_index % 2),
            "H",
            "new",
            change_id,
        )
        create_local_dataframe(spark, [change], CHANGES_SCHEMA).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
    feed = stream_parquet(
        spark, str(tmp_path / "feed"), CHANGES_SCHEMA, files_per_batch=1
    )
    logs = warehouse.log("positions"), warehouse.log("quarantine")
    streams.sync_continuously(
        feed, table, KEYS, "kind", *logs, buckets=4
    ).awaitTermination()

    assert to_multiset(table.read()) == to_multiset(
        [("0", "H", "new", 15), ("1", "H", "new", 16), *rows[2:]]
    )
    snapshots = [
        set(Table(spark, table.root, version).folders.values())
        for version in range(2, table.version + 1)
    ]
    assert [len(new - old) for old, new in itertools.pairwise(snapshots)] == [
        1
    ] * 15 + [0]
    assert (
        [len(log.folders) for log in logs],
        len(table.folders),
        logs[0].row_count(),
    ) == ([2, 2], 4, 2)


def test_counts_every_row_by_arrival_hour(warehouse, follow):
    follow(lambda feed: streams.count_by_hour(feed, warehouse.log("hours"), KEYS))

    def get_group_key(change):
        return change[3].replace(minute=0), change[2]

    expected = []
    for group_key, group in itertools.groupby(
        sorted(FEED, key=get_group_key), get_group_key
    ):
        rows = list(group)
        late_count = sum((c[3].date() - c[1]).days > 1 for c in rows)
        null_key_count = sum(None in c[4:6] for c in rows)
        expected.append(
            (*group_key, len(rows), late_count, null_key_count, min(c[1] for c in rows))
        )
    assert to_multiset(warehouse.log("hours").read()) == to_multiset(expected)


def test_deduplicates_changes(warehouse, follow):
    follow(lambda feed: streams.deduplicate_changes(feed, warehouse.log("distinct")))
    assert to_multiset(warehouse.log("distinct").read()) == to_multiset(
        {(*change[1:3], *change[4:]) for change in FEED}
    )


def test_running_stream_ingests_new_files_regardless_of_modification_time(
    spark, warehouse, tmp_path
):
    feed_dir = tmp_path / "feed"
    create_local_dataframe(spark, FEED[:300], CHANGES_SCHEMA).write.parquet(
        str(feed_dir)
    )
    create_local_dataframe(spark, FEED[300:], CHANGES_SCHEMA).write.parquet(
        str(tmp_path / "delayed")
    )
    query = streams.deduplicate_changes(
        stream_parquet(spark, str(feed_dir), CHANGES_SCHEMA),
        warehouse.log("distinct"),
        "1 second",
    )
    try:
        query.processAllAvailable()
        for part_file in (tmp_path / "delayed").glob("part-*"):
            os.utime(part_file, (0, 0))
            os.link(part_file, feed_dir / part_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(warehouse.log("distinct").read()) == to_multiset(
        {(*change[1:3], *change[4:]) for change in FEED}
    )


def test_late_rows_merge_delivery_sessions(warehouse, follow):
    follow(lambda feed: streams.track_deliveries(feed, warehouse.log("deliveries")))
    expected = []
    for _, batch_date, change_type, arrived_at, *_ in sorted(
        FEED, key=lambda change: (change[1], change[3])
    ):
        if (
            not expected
            or expected[-1][0] != batch_date
            or arrived_at - expected[-1][2] > timedelta(minutes=30)
        ):
            expected.append([batch_date, arrived_at, arrived_at, 0, 0])
        expected[-1][2:] = (
            arrived_at,
            expected[-1][3] + 1,
            expected[-1][4] + (change_type == "Delete"),
        )
    assert to_multiset(warehouse.log("deliveries").read()) == to_multiset(expected)


def test_alerts_once_per_out_of_order_update_and_delete_pair(warehouse, follow):
    def start_query(feed):
        updates = feed.filter(is_update())
        deletes = feed.filter(is_delete())
        return streams.alert_on_out_of_order_updates(
            updates, deletes, KEYS, warehouse.log("alerts"), warehouse.log("seen")
        )

    follow(start_query)
    expected = [
        (u[0], d[0], *u[4:6], (u[3] - d[3]) // timedelta(seconds=1))
        for u, d in itertools.product(VALID_CHANGES, repeat=2)
        if (u[2], d[2]) == ("Update", "Delete") and u[4:6] == d[4:6] and u[1] <= d[1]
        if d[3] < u[3] <= d[3] + timedelta(days=7)
    ]
    assert expected
    assert to_multiset(warehouse.log("alerts").read()) == to_multiset(expected)
