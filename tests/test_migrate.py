"""Tests for migrating a stored table to the source's current schema."""

from datetime import datetime
from decimal import Decimal

import pytest

from mirrorhouse.plans.migrate import MIGRATIONS, MigrationError, migrate_table
from mirrorhouse.session import create_local_dataframe
from tests.support import to_multiset, build_catalog

OLD_SCHEMA = "tag string, code int, born string, id string, size double"
ROWS = [("old", 7, "2024-03-10 02:30:00.12", "001", 0.5)] * 2 + [
    ("old", None, None, None, None)
]


@pytest.fixture
def migrate(spark, warehouse):
    catalog = build_catalog(
        spark,
        {"APP.T": "ID NUMBER 5 0, CODE CHAR, CITY CHAR, BORN DATE, SIZE NUMBER 3 0"},
        [],
    )

    def run_migration(source_rows):
        source_df = create_local_dataframe(
            spark, source_rows, "id int, code string, city string"
        )
        return migrate_table(
            warehouse.table("T"), "APP", "T", ["id"], source_df, catalog.columns
        )

    return run_migration


def test_migration_reorders_casts_backfills_and_retains_columns_idempotently(
    spark, warehouse, migrate
):
    warehouse.table("T").publish(create_local_dataframe(spark, ROWS, OLD_SCHEMA))
    backfilled_row = (
        Decimal(1),
        "7",
        "Oslo",
        datetime(2024, 3, 10, 2, 30, 0, 120_000),
        0.5,
        "old",
    )
    for _ in range(2):
        table = migrate([(1, "differs", "Oslo"), (2, "absent", "Rome")])
        assert table.schema.names == ["id", "code", "city", "born", "size", "tag"]
        assert to_multiset(table.read()) == to_multiset(
            [backfilled_row, backfilled_row, (None, None, None, None, None, "old")]
        )
        assert table.notes[MIGRATIONS] == [
            {
                "version": 2,
                "added": ["city"],
                "converted": ["id", "code", "born"],
                "kept": ["tag"],
            }
        ]


@pytest.mark.parametrize(
    ("rows", "source_rows", "message"),
    [
        ([("old", 7, "yesterday", "1", 0.5)], [], "would lose a value"),
        (ROWS, [(1, "a", "b")] * 2, "repeats a key"),
    ],
)
def test_migration_aborts_on_lossy_cast_or_duplicate_source_key(
    spark, warehouse, migrate, rows, source_rows, message
):
    warehouse.table("T").publish(create_local_dataframe(spark, rows, OLD_SCHEMA))
    with pytest.raises(MigrationError, match=message):
        migrate(source_rows)
    assert to_multiset(warehouse.table("T").read()) == to_multiset(rows)
