import random
from collections import Counter

import pytest

from mirrorhouse.operators import backlog, replay
from mirrorhouse.plans import batches, partitions
from mirrorhouse.session import create_local_dataframe
from mirrorhouse.sources import storage
from tests import models
from tests.support import (
    CHANGES_SCHEMA,
    KEYS,
    TABLE_SCHEMA,
    to_multiset,
    night,
    random_changes,
    random_rows,
)


@pytest.fixture
def rows():
    return random_rows(random.Random(0), 40)


@pytest.fixture
def changes():
    return random_changes(random.Random(1), 300)


@pytest.fixture
def table(spark, warehouse, rows):
    return warehouse.table("T").publish(
        create_local_dataframe(spark, rows, TABLE_SCHEMA)
    )


def changes_through_night(changes, day_offset):
    return [change for change in changes if change[1] <= night(day_offset)]


@pytest.mark.parametrize("seed", range(4))
def test_replay_matches_sequential_batch_syncs(spark, seed):
    rng = random.Random(seed)
    rows = random_rows(rng, 15 * seed)
    changes = random_changes(rng, 400, nights=14)
    expected_rows, expected_audit = models.replay(rows, changes)
    input_dfs = create_local_dataframe(
        spark, rows, TABLE_SCHEMA
    ), create_local_dataframe(spark, changes, CHANGES_SCHEMA)
    assert to_multiset(replay.replay(*input_dfs, KEYS)) == to_multiset(expected_rows)
    assert to_multiset(replay.build_replay_audit(*input_dfs, KEYS)) == to_multiset(
        expected_audit
    )


def test_catch_up_applies_each_batch_exactly_once(
    spark, warehouse, table, rows, changes
):
    for received in (changes_through_night(changes, 3), changes, changes):
        batches.catch_up(
            warehouse.table("T"),
            create_local_dataframe(spark, received, CHANGES_SCHEMA),
            KEYS,
        )
    assert to_multiset(warehouse.table("T").read()) == to_multiset(
        models.replay(rows, changes)[0]
    )
    assert warehouse.table("T").version == table.version + 2


def test_late_changes_are_counted_once_and_applied_retroactively(
    spark, warehouse, table, rows, changes
):
    valid = [
        change
        for change in changes_through_night(changes, 5)
        if change[2] in ("Update", "Delete")
    ]
    late = [change for change in valid if change[0] % 4 == 0 and change[1] > night(1)]
    on_time = [change for change in changes if change not in late]
    for received in (
        changes_through_night(on_time, 1),
        changes_through_night(on_time, 5),
        changes,
        changes,
    ):
        batches.catch_up(
            table,
            create_local_dataframe(spark, received, CHANGES_SCHEMA),
            KEYS,
            keep_history=True,
        )
    before = to_multiset(table.read())
    assert (before, to_multiset(batches.late_changes(table))) == (
        to_multiset(models.replay(rows, on_time)[0]),
        to_multiset(late),
    )
    assert table.notes[batches.LATE_COUNTS] == Counter(
        change[1].isoformat() for change in late
    )

    after = to_multiset(models.replay(rows, changes)[0])
    deltas = [
        (*row, after[row] - before[row])
        for row in before | after
        if after[row] != before[row]
    ]
    for _ in range(2):
        batches.apply_late_changes(table, KEYS, warehouse.log("corrections"))
        assert (
            to_multiset(table.read()),
            to_multiset(warehouse.log("corrections").read()),
        ) == (after, to_multiset(deltas))
        assert (
            batches.late_changes(
                batches.catch_up(
                    table, create_local_dataframe(spark, changes, CHANGES_SCHEMA), KEYS
                )
            )
            is None
        )
    assert to_multiset(batches.restore(table, night(3)).read()) == to_multiset(
        models.replay(rows, changes_through_night(changes, 3))[0]
    )


def test_late_changes_are_retained_but_cannot_be_applied_without_history(
    spark, warehouse, table
):
    changes = [
        (change_id, night(0), "Update", None, "1", "H", "a", change_id)
        for change_id in (1, 2)
    ]
    for received in (changes[:1], changes):
        batches.catch_up(
            table, create_local_dataframe(spark, received, CHANGES_SCHEMA), KEYS
        )
    assert to_multiset(batches.late_changes(table)) == to_multiset(changes[1:])
    with pytest.raises(ValueError, match="does not reach back"):
        batches.apply_late_changes(table, KEYS, warehouse.log("corrections"))


def test_table_is_not_published_when_change_feed_commit_fails(
    spark, warehouse, table, changes, monkeypatch
):
    feed = warehouse.log("feed")
    monkeypatch.setattr(feed, "commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        batches.sync_with_feed(
            table, create_local_dataframe(spark, changes, CHANGES_SCHEMA), KEYS, feed
        )
    assert warehouse.table("T").version == 1


def test_restore_rolls_back_across_multiple_catch_up_runs(
    spark, warehouse, table, rows, changes
):
    for received in (changes_through_night(changes, 3), changes):
        batches.catch_up(
            table,
            create_local_dataframe(spark, received, CHANGES_SCHEMA),
            KEYS,
            keep_history=True,
        )
    for day_offset in (9, 5, 3, 1, -1):
        restored = batches.restore(warehouse.table("T"), night(day_offset))
        assert to_multiset(restored.read()) == to_multiset(
            models.replay(rows, changes_through_night(changes, day_offset))[0]
        )


def test_corrected_batches_replace_rolled_back_batches(spark, table, rows, changes):
    corrected = changes_through_night(changes, 2) + [
        change for change in changes[:100] if change[1] > night(2)
    ]
    batches.restore(
        batches.catch_up(
            table,
            create_local_dataframe(spark, changes, CHANGES_SCHEMA),
            KEYS,
            keep_history=True,
        ),
        night(2),
    )
    batches.restore(
        batches.catch_up(
            table,
            create_local_dataframe(spark, corrected, CHANGES_SCHEMA),
            KEYS,
            keep_history=True,
        ),
        night(5),
    )
    assert to_multiset(table.read()) == to_multiset(
        models.replay(rows, changes_through_night(corrected, 5))[0]
    )


def test_restore_requires_history(spark, table, changes):
    batches.catch_up(
        table, create_local_dataframe(spark, changes, CHANGES_SCHEMA), KEYS
    )
    with pytest.raises(ValueError, match="does not reach back"):
        batches.restore(table, night(2))


def test_only_changed_partitions_are_rewritten(spark, warehouse):
    kinds = ["SAME", "QUIET", "EMPTIED", "CHANGED", "", None]
    rows = [("1", kind, "a", 1) for kind in kinds]
    edits = [
        ("Update", "SAME", 1),
        ("Delete", "EMPTIED", 1),
        ("Update", "CHANGED", 2),
        ("Update", "", 2),
    ]
    changes = [
        (n, night(0), file_kind, None, "1", kind, "a", score)
        for n, (file_kind, kind, score) in enumerate(edits)
    ]
    table = partitions.partition_table(
        warehouse.table("T").publish(create_local_dataframe(spark, rows, TABLE_SCHEMA)),
        "kind",
    )
    original_folders = dict(table.folders)

    rewritten = batches.sync_partitions(
        table, create_local_dataframe(spark, changes, CHANGES_SCHEMA), KEYS, "kind"
    )

    assert sorted(rewritten) == ["", "CHANGED", "EMPTIED"]
    assert {label for label, _ in table.folders.items() & original_folders.items()} == {
        "SAME",
        "QUIET",
        "null-value",
    }
    assert to_multiset(table.read()) == to_multiset(
        models.sync_changes(rows, changes)[0]
    )
    assert all(storage.exists(spark, folder) for folder in original_folders.values())


def test_partition_sync_includes_appended_rows(spark, table, rows, changes):
    partitions.partition_table(table, "kind").append(
        create_local_dataframe(spark, rows, TABLE_SCHEMA)
    )
    batches.sync_partitions(
        table, create_local_dataframe(spark, changes, CHANGES_SCHEMA), KEYS, "kind"
    )
    assert to_multiset(table.read()) == to_multiset(
        models.sync_changes(rows * 2, changes)[0]
    )


def test_partition_column_must_be_part_of_key(spark, table):
    with pytest.raises(ValueError, match="not part of the key"):
        batches.sync_partitions(
            table, create_local_dataframe(spark, [], CHANGES_SCHEMA), KEYS, "city"
        )


def test_rejects_high_cardinality_partition_column(table, monkeypatch):
    monkeypatch.setattr(partitions, "MOST_PARTITIONS", 5)
    with pytest.raises(ValueError, match="more than 5 partitions"):
        partitions.partition_table(table, "id")


def test_compaction_accounts_for_every_change_and_is_idempotent(
    spark, warehouse, changes
):
    quarantine = warehouse.log("aside")
    net_changes = batches.compact_backlog(
        create_local_dataframe(spark, changes, CHANGES_SCHEMA),
        KEYS,
        warehouse.log("net"),
        quarantine,
    )
    compacted_df = net_changes.read().drop("folded_changes")
    assert sorted(net_changes.folders) == ["Delete", "Update"]
    assert sum(
        row.folded_changes for row in net_changes.read().collect()
    ) + quarantine.row_count() == len(changes)
    assert to_multiset(
        backlog.compact_changes(compacted_df, KEYS).drop("folded_changes")
    ) == to_multiset(compacted_df)


@pytest.mark.parametrize("sizes", ["spark", "large_batches"])
def test_deduplication_quarantines_removed_rows_and_is_idempotent(
    request, warehouse, table, rows, sizes
):
    request.getfixturevalue(sizes)
    quarantine = warehouse.log("removed")
    for _ in range(2):
        deduplicated = to_multiset(
            batches.dedupe_table(table, quarantine, KEYS, ["score", "city"]).read()
        )
        assert deduplicated + to_multiset(quarantine.read()) == to_multiset(rows)
        assert to_multiset(row[:2] for row in deduplicated.elements()) == to_multiset(
            {row[:2] for row in rows if None not in row[:2]}
        )
