import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mirrorhouse.operators import images, merge
from mirrorhouse.session import create_local_dataframe
from tests import models
from tests.support import KEYS, TABLE_SCHEMA, to_multiset, random_rows

# Each case: (target row, update row, whether the key is deleted, expected rows by default, expected rows with null_safe).
CASES = {
    "unchanged": (("Oslo", 10), ("Oslo", 10), False, [("Oslo", 10)], [("Oslo", 10)]),
    "updated": (("Rome", 20), ("Bern", 20), False, [("Bern", 20)], [("Bern", 20)]),
    "unmentioned": (("Rome", 21), None, False, [("Rome", 21)], [("Rome", 21)]),
    "from null": ((None, 30), ("Riga", 30), False, [(None, 30)], [("Riga", 30)]),
    "to null": (("Lima", 40), (None, 40), False, [("Lima", 40)], [(None, 40)]),
    "null beside a real change": (
        ("Pisa", 50),
        (None, 51),
        False,
        [(None, 51)],
        [(None, 51)],
    ),
    "delete beats update": (("Doha", 60), ("Baku", 60), True, [], []),
    "inserted": (None, ("Graz", 1), False, [("Graz", 1)], [("Graz", 1)]),
    "delete beats insert": (None, ("Cork", 2), True, [], []),
    "unknown delete": (None, None, True, [], []),
    None: (("Nuuk", 90), ("Nuuk", 90), True, [("Nuuk", 90)] * 2, [("Nuuk", 90)] * 2),
}

small_rows_strategy = st.lists(
    st.tuples(
        *(
            st.sampled_from([None, *values])
            for values in (["1", "2", "3"], ["H", "H"], ["", "a"], [1, 2])
        )
    ),
    max_size=12,
)


def run_merge(spark, table, updates, deletes, null_safe=False):
    updates_df = create_local_dataframe(
        spark,
        [(*row, position) for position, row in enumerate(updates)],
        f"{TABLE_SCHEMA}, place int",
    )
    target_df = create_local_dataframe(spark, table, TABLE_SCHEMA)
    deletes_df = create_local_dataframe(spark, deletes, TABLE_SCHEMA)
    return merge.merge(target_df, updates_df, deletes_df, KEYS, "place", null_safe)


@pytest.mark.parametrize("null_safe", [False, True])
def test_merge_applies_insert_update_and_delete_rules(spark, null_safe):
    table, updates = (
        [(key, "H", *case[index]) for key, case in CASES.items() if case[index]]
        for index in (0, 1)
    )
    deletes = [(key, "H", None, None) for key, case in CASES.items() if case[2]] * 2
    merged_df = run_merge(spark, table, updates, deletes, null_safe)
    expected = [
        (key, "H", *values)
        for key, case in CASES.items()
        for values in case[4 if null_safe else 3]
    ]
    assert to_multiset(merge.get_surviving_rows(merged_df)) == to_multiset(expected)
    assert tuple(merged_df.agg(*merge.audit_counts().values()).first()) == (
        8,
        3,
        5 if null_safe else 3,
        2,
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    table=small_rows_strategy,
    updates=small_rows_strategy,
    deletes=small_rows_strategy,
    null_safe=st.booleans(),
)
def test_merge_matches_reference_model(spark, table, updates, deletes, null_safe):
    expected, _ = models.sync(table, updates, deletes[:2], null_safe)
    assert to_multiset(
        merge.get_surviving_rows(
            run_merge(spark, table, updates, deletes[:2], null_safe)
        )
    ) == to_multiset(expected)


def test_upsert_without_order_column_applies_greatest_update(spark):
    target_df = create_local_dataframe(
        spark, [(1, "a"), (2, "z"), (4, "a"), (4, "b")], "k int, v string"
    )
    updates_df = create_local_dataframe(
        spark,
        [(1, "c"), (1, "b"), (2, "b"), (2, "z"), (3, "b"), (3, "c"), (4, "c")],
        target_df.schema,
    )
    assert to_multiset(merge.upsert(target_df, updates_df, ["k"])) == to_multiset(
        [
            (1, "c", "updated"),
            (2, "z", "kept"),
            (3, "b", "inserted"),
            (3, "c", "inserted"),
            *[(4, "c", "updated")] * 2,
        ]
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_key_only_table_supports_inserts_and_deletes(spark, null_safe):
    target_df, updates_df, deletes_df = (
        create_local_dataframe(spark, [(k,) for k in keys], "k int")
        for keys in ([1, 2], [2, 3, 3], [1])
    )
    assert to_multiset(
        merge.sync_table(target_df, updates_df, deletes_df, ["k"], null_safe=null_safe)
    ) == to_multiset([(2,), (3,), (3,)])
    assert (
        merge.find_effective_updates(target_df, updates_df, ["k"], null_safe).count()
        == 0
    )


def test_sync_preserves_columns_missing_from_updates(spark):
    target_df = create_local_dataframe(
        spark, [(1, "a", "mine")], "`k#` int, `v$ 1` string, note string"
    )
    updates_df = create_local_dataframe(
        spark, [(1, "b"), (2, "c")], "`k#` int, `v$ 1` string"
    )
    assert to_multiset(
        merge.sync_table(target_df, updates_df, updates_df.limit(0), ["k#"])
    ) == to_multiset([(1, "b", "mine"), (2, "c", None)])


def test_upsert_requires_key_columns(spark):
    empty_df = create_local_dataframe(spark, [], TABLE_SCHEMA)
    with pytest.raises(ValueError, match="key"):
        merge.upsert(empty_df, empty_df, [])


@pytest.mark.parametrize("null_safe", [False, True])
def test_find_effective_updates_returns_updates_that_modify_target_rows(
    spark, null_safe
):
    rng = random.Random(2)
    table = random_rows(rng, 40)
    updates = random_rows(rng, 200)
    expected = [
        row for row in updates if models.sync(table, [row], [], null_safe)[1][1]
    ]
    actual_df = merge.find_effective_updates(
        create_local_dataframe(spark, table, TABLE_SCHEMA),
        create_local_dataframe(spark, updates, TABLE_SCHEMA),
        KEYS,
        null_safe,
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_undoing_the_change_feed_restores_the_table(spark):
    rng = random.Random(3)
    table = random_rows(rng, 60)
    merged_df = run_merge(spark, table, random_rows(rng, 80), random_rows(rng, 5))
    restored = to_multiset(merge.get_surviving_rows(merged_df))
    change_type_counts = Counter()
    for change_type, *row in images.change_feed(merged_df).collect():
        restored[tuple(row)] += -1 if change_type in ("insert", "update_after") else 1
        change_type_counts[change_type] += 1
    assert restored == to_multiset(table)
    assert len(change_type_counts) == 4


def test_undo_restores_duplicates_and_fails_if_table_has_changed(spark, monkeypatch):
    monkeypatch.setattr(images, "COPIES_PER_SLICE", 3)
    table = [(None, "H", "a", 1)] * 7 + [("1", "H", "a", 1)] * 3 + [("1", "H", "b", 2)]
    merged_df = run_merge(spark, table, [(None, "H", "a", 1), ("1", "H", "b", 2)], [])
    synced_df = merge.get_surviving_rows(merged_df)
    change_feed_df = images.change_feed(merged_df)
    assert to_multiset(images.undo(synced_df, change_feed_df)) == to_multiset(table)
    with pytest.raises(Exception, match="has changed since"):
        images.undo(synced_df.filter("id IS NULL"), change_feed_df).collect()
