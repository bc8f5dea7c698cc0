"""SQL fragments shared by the DuckDB queries. They favour readability over performance."""

from __future__ import annotations

import re
from collections.abc import Sequence

from mirrorhouse.functions.charset import gb2312_grid
from mirrorhouse.queries.campus import ENROLLMENT, CampusTable


def column_types(table: CampusTable) -> dict[str, str]:
    """Map the table's column names to their DuckDB types, in schema order."""
    pairs = (column.split(" ") for column in table.columns.split(", "))
    return {name: data_type.removesuffix("_ntz") for name, data_type in pairs}


def value_names(table: CampusTable) -> list[str]:
    """Return the names of the table's non-key columns."""
    return [name for name in column_types(table) if name not in table.keys]


def expand_template(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


KEYS = ENROLLMENT.keys
VALUES = value_names(ENROLLMENT)
COLUMNS = list(column_types(ENROLLMENT))
KEY, ROW = ", ".join(KEYS), ", ".join(COLUMNS)
NULL_IN_KEY = f"({expand_template('@ IS NULL', KEYS, ' OR ')})"
IS_LIVE = "src_sys_id = 'CS' AND data_origin <> 'D'"
LIVE_ENROLLMENT = f"(SELECT * FROM src_enrollment WHERE {IS_LIVE})"
UPDATES = (
    "(SELECT *, change_id AS place FROM enrollment_changes WHERE file_kind = 'Update')"
)
DELETES = "(SELECT * FROM enrollment_changes WHERE file_kind = 'Delete')"
USABLE_CHANGES = f"(SELECT * FROM enrollment_changes WHERE file_kind IN ('Update', 'Delete') AND NOT {NULL_IN_KEY})"
NEWEST_FIRST = "batch_date DESC, file_kind = 'Delete' DESC, change_id DESC"
CHANGE_FILE_NAME = r"regexp_matches(file_name, '_(Update|Delete)\.csv$')"

UNIQUE_INDEX_COLUMNS = """(
    SELECT index_owner AS table_owner, table_name, column_name, index_name, column_position
    FROM src_index_columns JOIN src_indexes USING (index_owner, index_name)
    WHERE uniqueness = 'UNIQUE')"""

DECODED_TEXT = rf"""CASE WHEN raw_text = '' THEN '' ELSE array_to_string(list_transform(
    regexp_extract_all(replace(raw_text, chr(27) || '$)A', ''), '\x0E[^\x0F]*|[^\x0E\x0F]+'),
    lambda run: CASE WHEN run[1] <> chr(14) THEN run ELSE array_to_string(list_transform(
        regexp_extract_all(run[2:], '..'),
        lambda pair: substr('{gb2312_grid()}', (ord(pair[1]) - 33) * 94 + ord(pair[2]) - 32, 1)), '') END), '') END"""

IS_VALID_TIMESTAMP = (
    r"(regexp_full_match(@, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') "
    "AND @ >= '0001' AND TRY_CAST(@ AS TIMESTAMP) IS NOT NULL)"
)


def build_merge_sql(
    table: CampusTable,
    target: str,
    updates: str,
    deletes: str,
    comparison_op: str = "<>",
) -> str:
    """Build SQL for the rows after an upsert, with ``action``, ``is_deleted`` and the original row in ``was``.

    If an existing key has multiple updates, the one with the highest ``place`` is applied.
    """
    join_condition = expand_template("t.@ = u.@", table.keys, " AND ")
    is_changed = f"coalesce({expand_template(f't.@ {comparison_op} u.@', value_names(table), ' OR ') or 'false'}, false)"
    is_updated = f"u.place IS NOT NULL AND {is_changed}"
    columns = list(column_types(table))
    return f"""(
        SELECT *, EXISTS (FROM {deletes} d WHERE {expand_template("d.@ = m.@", table.keys, " AND ")}) AS is_deleted
        FROM (
            SELECT {expand_template(f"if({is_updated}, u.@, t.@) AS @", columns)},
                if({is_updated}, 'updated', 'kept') AS action, t AS was
            FROM {target} t LEFT JOIN (
                FROM {updates} QUALIFY place = max(place) OVER (PARTITION BY {", ".join(table.keys)})
            ) u ON {join_condition}
            UNION ALL
            SELECT {", ".join(columns)}, 'inserted', NULL FROM {updates} u ANTI JOIN {target} t ON {join_condition}
        ) m)"""


def split_records(condition: str, separator: str) -> str:
    """Build SQL that splits the landed records matching ``condition`` into ``fields``, with a ``well_quoted`` flag."""
    field_pattern = f'"(?:[^"]|"")*"|[^"{separator}][^{separator}]*|'
    return f"""(
        SELECT *,
            regexp_full_match(text || '{separator}', '(?:(?:{field_pattern}){separator})*') AS well_quoted,
            list_transform(
                regexp_extract_all(text || '{separator}', '({field_pattern}){separator}', 1),
                lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS fields
        FROM (SELECT *, {"raw_text" if separator == "," else DECODED_TEXT} AS text
              FROM landed_records WHERE {condition}))"""


def typed_records(
    records: str, table: CampusTable, columns: Sequence[str], field_count_op: str = "="
) -> str:
    """Build SQL that casts the fields from ``split_records`` to the table's ``columns``, with an ``ok`` validity flag."""
    types = column_types(table)
    checks = ["well_quoted", f"len(fields) {field_count_op} {len(columns)}"]
    select_exprs = []
    for position, name in enumerate(columns, start=1):
        field = f"fields[{position}]"
        cast_expr = f"TRY_CAST({field} AS {types[name]})"
        select_exprs.append(f"{cast_expr} AS {name}")
        if types[name] == "timestamp":
            checks.append(
                f"({field} IS NULL OR {expand_template(IS_VALID_TIMESTAMP, [field])})"
            )
        elif types[name] != "string":
            scale_match = re.search(r",([1-9]\d*)\)", types[name])
            pattern = r"-?\d+" + (
                rf"(\.\d{{1,{scale_match[1]}}})?" if scale_match else ""
            )
            checks.append(
                f"({field} IS NULL OR regexp_full_match({field}, '{pattern}') AND {cast_expr} IS NOT NULL)"
            )
    return f"""(
        SELECT file_name, landed_at, record_id AS place, {" AND ".join(checks)} AS ok, {", ".join(select_exprs)}
        FROM {records})"""
