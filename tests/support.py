"""Shared test helpers."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import duckdb

from mirrorhouse.operators.catalog import SourceCatalog
from mirrorhouse.queries.campus import SCHEMAS
from mirrorhouse.session import create_local_dataframe

# Schemas for a small table keyed on (id, kind) and for its change backlog.
KEYS = ["id", "kind"]
TABLE_SCHEMA = "id string, kind string, city string, score int"
CHANGES_SCHEMA = f"change_id bigint, batch_date date, file_kind string, arrived_at timestamp_ntz, {TABLE_SCHEMA}"


def to_multiset(rows):
    """Convert a DataFrame or a list of rows to a multiset of tuples."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def run_sql(data_dir, statement):
    """Run ``statement`` against the campus tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def night(day_offset):
    return date(2024, 9, 1) + timedelta(days=day_offset)


def random_rows(rng, count):
    """Generate ``TABLE_SCHEMA`` rows with duplicate keys, skewed so that about a third share one hot key."""
    ids = ["hot"] * 12 + [None, "", " 1", "01", *map(str, range(16))]
    return [
        (
            rng.choice(ids),
            rng.choice(["H"] * 8 + ["h", None]),
            rng.choice(["a", "", None]),
            rng.choice([1, 2, None]),
        )
        for _ in range(count)
    ]


def random_changes(rng, count, nights=8):
    """Generate ``CHANGES_SCHEMA`` rows with independently ordered change IDs, batch dates and arrival times."""
    changes = []
    for change_id, row in zip(
        rng.sample(range(10 * count), count), random_rows(rng, count), strict=True
    ):
        file_kinds = (
            ["Update"]
            if row[0] == "hot"
            else ["Update"] * 10 + ["Delete", "Delete", "update"]
        )
        arrived_at = datetime(2024, 9, 1) + timedelta(minutes=15 * rng.randrange(1000))
        changes.append(
            (
                change_id,
                night(rng.randrange(nights)),
                rng.choice(file_kinds),
                arrived_at,
                *row,
            )
        )
    return changes


def build_catalog(spark, columns, indexes):
    """Build a catalog from ``{"OWNER.TABLE": "NAME TYPE [precision scale], ..."}`` and index definitions.

    Each index is a tuple of ``("OWNER.TABLE", name, uniqueness, "COLUMN COLUMN")``.
    """
    column_rows, index_rows, index_column_rows = build_catalog_rows(columns, indexes)
    return SourceCatalog(
        create_local_dataframe(spark, column_rows, SCHEMAS["src_columns"]),
        create_local_dataframe(spark, index_rows, SCHEMAS["src_indexes"]),
        create_local_dataframe(spark, index_column_rows, SCHEMAS["src_index_columns"]),
    )


def build_catalog_rows(columns, indexes):
    column_rows = []
    index_rows = []
    index_column_rows = []
    for table, column_specs in columns.items():
        for column_id, column in enumerate(column_specs.split(", "), start=1):
            name, data_type, *size = column.split()
            precision, scale = map(int, size) if size else (None, None)
            column_rows.append(
                (*table.split("."), name, data_type, column_id, precision, scale)
            )
    for table, index_name, uniqueness, index_columns in indexes:
        owner, table_name = table.split(".")
        index_rows.append((owner, index_name, uniqueness))
        index_column_rows += [
            (owner, index_name, table_name, name, n)
            for n, name in enumerate(index_columns.split(), start=1)
        ]
    return column_rows, index_rows, index_column_rows
