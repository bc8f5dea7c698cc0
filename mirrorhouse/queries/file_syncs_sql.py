"""DuckDB SQL equivalents of the queries in ``file_syncs``.

A SQL statement cannot derive its columns from the catalog, so tables without a warehouse copy are defined here.
"""

from mirrorhouse.queries.campus import ADDRESS, ENROLLMENT, PERSON, TABLES, CampusTable
from mirrorhouse.queries.campus_sql import (
    column_types,
    expand_template,
    build_merge_sql,
    split_records,
    typed_records,
    value_names,
)
from mirrorhouse.queries.transfers_sql import SNAPSHOT_DIFF_FILES

TEST_SCORE = CampusTable(
    "TEST_SCORE",
    "DWH",
    ("person_id", "test_code", "taken_on", "src_sys_id"),
    "person_id string, test_code string, score decimal(5,2), taken_on timestamp_ntz, src_sys_id string, "
    "data_origin string",
)
D_CLASS = CampusTable(
    "D_CLASS",
    "DWH",
    ("class_nbr",),
    "title string, class_nbr bigint, seats decimal(4,0), opened_on timestamp_ntz",
)
F_PAYMENT = CampusTable(
    "F_PAYMENT",
    "DWH",
    ("person_sid", "seq_nbr"),
    "amount decimal(12,2), paid_at timestamp_ntz, seq_nbr decimal(4,0), person_sid bigint, tender string",
)
GROUP_MEMBER = CampusTable(
    "GROUP_MEMBER",
    "APP",
    ("person_id", "group_code"),
    "group_code string, person_id string",
)
LOCKER = CampusTable(
    "LOCKER",
    "APP",
    ("locker_code",),
    "person_id string, locker_code string, deposit decimal(6,2)",
)
PERMIT = CampusTable(
    "PERMIT",
    "APP",
    ("person_id", "zone_code"),
    "person_id string, zone_code string, issued_on timestamp_ntz",
)


def _build_sync_sql(
    folder: str, table: CampusTable, final_query: str, quarantine: bool = False
) -> str:
    """Build SQL that runs ``final_query`` against a table's ``merged``, ``synced`` and ``malformed`` CTEs."""
    updates, deletes = (
        split_records(
            f"folder = '{folder}' AND file_name = '{table.name}_{file_kind}.csv'", "\t"
        )
        for file_kind in ("Update", "Delete")
    )
    types = column_types(table)
    empty_table = f"(SELECT {', '.join(f'NULL::{data_type} AS {name}' for name, data_type in types.items())} LIMIT 0)"
    target = f"wh_{table.name}" if table.name in TABLES else empty_table
    row_filter = "ok" if quarantine else "NOT EXISTS (FROM malformed)"
    return f"""(
        WITH updates AS MATERIALIZED {typed_records(updates, table, [*table.keys, *value_names(table)])},
        deletes AS MATERIALIZED {typed_records(deletes, table, table.keys, ">=")},
        malformed AS (SELECT place FROM updates WHERE NOT ok UNION ALL SELECT place FROM deletes WHERE NOT ok),
        merged AS {build_merge_sql(table, target, f"(FROM updates WHERE {row_filter})", f"(FROM deletes WHERE {row_filter})")},
        synced AS (SELECT {", ".join(types)} FROM merged WHERE NOT is_deleted)
        {final_query})"""


def synced_as_text(folder: str, *tables: CampusTable) -> str:
    """Build SQL that returns the rows of the synced tables as ``table_name`` and ``row_values``."""
    queries = []
    for table in tables:
        text_columns = ", ".join(
            (
                f"strftime({name}, '%Y-%m-%d %H:%M:%S')"
                if data_type == "timestamp"
                else f"{name}::VARCHAR"
            )
            for name, data_type in column_types(table).items()
        )
        queries.append(
            _build_sync_sql(
                folder,
                table,
                f"SELECT '{table.name}' AS table_name, [{text_columns}] AS row_values FROM synced",
            )
        )
    return " UNION ALL ".join(queries)


SYNC_TABLE_STAMPED = _build_sync_sql("cs", ENROLLMENT, "FROM synced")

SYNC_TABLE_PLAIN = _build_sync_sql("cs_nohk", ADDRESS, "FROM synced")

SYNC_WITH_QUARANTINE = _build_sync_sql(
    "resend", ADDRESS, "FROM synced", quarantine=True
)

SYNC_FOLDER_AND_CLEAR = synced_as_text("cs_nohk", ADDRESS, GROUP_MEMBER, LOCKER, PERMIT)

SYNC_FOLDER_DIMENSIONAL = synced_as_text("dw", D_CLASS, F_PAYMENT, PERSON)

SYNC_FOLDER_RESTART = " UNION ALL ".join(
    _build_sync_sql(
        "cs",
        table,
        f"""SELECT '{table.name}' AS table_name, {run_id} AS finished_in_run, count(*) AS rows_after,
            count(*) FILTER ({expand_template("@ IS NULL", table.keys, " OR ")}) AS null_key_rows FROM synced""",
    )
    for run_id, table in enumerate((ENROLLMENT, PERSON), start=1)
)

SYNC_TABLES_CONCURRENTLY = " UNION ALL ".join(
    _build_sync_sql(
        "cs",
        table,
        f"""SELECT '{table.name}' AS table_name, NOT EXISTS (FROM malformed) AS synced,
            (SELECT count(*) FROM updates) + (SELECT count(*) FROM deletes) AS staged_records,
            count(*) FILTER (action = 'updated') AS updated, count(*) FILTER (NOT is_deleted) AS rows_after
        FROM merged""",
    )
    for table in (ENROLLMENT, PERSON, TEST_SCORE)
)


def _nullify_empty_strings(relation: str, columns: list[str]) -> str:
    """Build SQL that replaces empty strings with nulls, as a round trip through a change file does."""
    string_columns = [
        name for name in columns if column_types(ADDRESS)[name] == "string"
    ]
    return f"(SELECT * REPLACE ({expand_template(_NULL_IF_EMPTY, string_columns)}) FROM {relation})"


_NULL_IF_EMPTY = "nullif(@, '') AS @"
_DIFF = f"""(
    WITH src_address AS {_nullify_empty_strings("main.src_address", value_names(ADDRESS))},
    wh_address AS {_nullify_empty_strings("main.wh_address", value_names(ADDRESS))}
    SELECT *, 0 AS place FROM ({SNAPSHOT_DIFF_FILES}))"""
_DIFF_UPDATES, _DIFF_DELETES = (
    f"(FROM {_nullify_empty_strings(_DIFF, list(ADDRESS.keys))} WHERE file_kind = '{file_kind}')"
    for file_kind in ("Update", "Delete")
)

RESYNC_FROM_SNAPSHOT = f"""
SELECT {", ".join(column_types(ADDRESS))}
FROM {build_merge_sql(ADDRESS, "wh_address", _DIFF_UPDATES, _DIFF_DELETES, "IS DISTINCT FROM")}
WHERE NOT is_deleted AND {expand_template("@ IS NOT NULL", ADDRESS.keys, " AND ")}
QUALIFY row_number() OVER (
    PARTITION BY {", ".join(ADDRESS.keys)} ORDER BY {expand_template("@ DESC NULLS LAST", value_names(ADDRESS))}) = 1
"""

_AUDIT = """
SELECT '@' AS table_name, if(EXISTS (FROM malformed), 'malformed', 'synced') AS status,
    count(*) FILTER (action <> 'inserted') AS rows_before, count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'updated') AS updated, count(*) FILTER (is_deleted) AS deleted,
    count(*) FILTER (NOT is_deleted) AS rows_after
FROM merged"""

# Audit records for the tables that have a key, excluding the wall-clock timestamp.
KEYED_TABLES_AUDIT = " UNION ALL ".join(
    _build_sync_sql("cs", table, expand_template(_AUDIT, [table.name]))
    for table in (ENROLLMENT, PERSON, TEST_SCORE)
)
