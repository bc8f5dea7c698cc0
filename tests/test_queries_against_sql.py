"""Check that every query with a reference SQL statement returns exactly the same columns and rows."""

import inspect
from importlib import import_module

import pytest

from mirrorhouse.queries import file_syncs, file_syncs_sql
from tests.support import to_multiset, run_sql

AREAS = (
    "transfers",
    "file_syncs",
    "merges",
    "backlogs",
    "catalogs",
    "reconciliation",
    "quality",
    "streams",
)


def _get_query_sql_pairs():
    """Yield each query with the reference SQL statement of the same name, or None if it has none."""
    for area in AREAS:
        query_module, sql_module = (
            import_module(f"mirrorhouse.queries.{area}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if (
                not name.startswith("_")
                and "data_dir" in inspect.signature(query).parameters
            ):
                yield query, getattr(sql_module, name.upper(), None)


QUERY_SQL_CASES = [
    pytest.param(query, statement, id=query.__name__)
    for query, statement in _get_query_sql_pairs()
    if statement
]


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Return each dataset directory. Disable broadcasts for the edge-case data to cover both join strategies."""
    if request.param == "awkward_dir":
        request.getfixturevalue("no_broadcasts")
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    columns, rows = run_sql(data_dir, statement)
    result_df = query(spark, data_dir)
    assert result_df.columns == columns
    actual = to_multiset(result_df)
    expected = to_multiset(rows)
    assert (actual - expected, expected - actual) == ({}, {})


def test_only_queries_without_exact_results_lack_reference_sql():
    queries_without_sql = {
        query.__name__ for query, statement in _get_query_sql_pairs() if not statement
    }
    exempt_queries = {
        "forecast_change_volume",
        "match_rekeyed_rows",
        "repair_rekeyed_rows",
        "sync_folder_stamped",
    }
    assert {
        name for name in queries_without_sql if not name.startswith("approx_")
    } == exempt_queries


def test_folder_audit_matches_reference_sql_except_timestamp(spark, small_dir):
    audit_rows = file_syncs.sync_folder_stamped(spark, small_dir).collect()
    _, keyed_table_rows = run_sql(small_dir, file_syncs_sql.KEYED_TABLES_AUDIT)
    assert to_multiset(row[:-1] for row in audit_rows) == to_multiset(
        [*keyed_table_rows, ("RUN_NOTE", "no_key", 0, 0, 0, 0, 0)]
    )
    assert all(
        (row.synced_at is not None) == (row.status == "synced") for row in audit_rows
    )
