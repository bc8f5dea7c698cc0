"""DuckDB SQL equivalents of the ``transfers`` queries."""

from mirrorhouse.queries.campus import ADDRESS, ENROLLMENT, PERSON, TABLES, CampusTable
from mirrorhouse.queries.campus_sql import (
    CHANGE_FILE_NAME,
    DECODED_TEXT,
    KEY,
    IS_VALID_TIMESTAMP,
    VALUES,
    column_types,
    expand_template,
    split_records,
    typed_records,
    value_names,
)
from mirrorhouse.queries.catalogs_sql import CHANGE_FILE_LAYOUT

_FIELD_TEXTS = {
    "string": """'"' || replace(@, '"', '""') || '"' """,
    "timestamp": """'"' || replace(strftime(@, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') || '"' """,
}


def _csv_record(table: CampusTable) -> str:
    fields = [
        expand_template(_FIELD_TEXTS.get(data_type, "@::VARCHAR"), [name])
        for name, data_type in column_types(table).items()
    ]
    return " || ',' || ".join(f"""coalesce({field}, '""')""" for field in fields)


def _change_file(table: CampusTable, file_kind: str) -> str:
    return split_records(
        f"folder = 'cs' AND file_name = '{table.name}_{file_kind}.csv'", "\t"
    )


_ADDRESS_KEY = ", ".join(ADDRESS.keys)
_ENROLLMENT_TEXTS = [
    name
    for name, data_type in column_types(ENROLLMENT).items()
    if data_type == "string"
]

EXPORT_TABLE_CSV = f"SELECT {_csv_record(ADDRESS)} AS csv_record FROM src_address"

EXPORT_TABLE_LIST = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
        coalesce(sum(strlen({_csv_record(table)}) + 1), 0)::BIGINT AS byte_count FROM src_{name}"""
    for name, table in TABLES.items()
)

BOOTSTRAP_TABLE = f"""
SELECT * REPLACE (class_nbr::DECIMAL(19, 0) AS class_nbr, {expand_template("nullif(@, '') AS @", _ENROLLMENT_TEXTS)})
FROM src_enrollment
"""

SNAPSHOT_DIFF_FILES = f"""
SELECT DISTINCT 'Update' AS file_kind, s.*
FROM src_address s LEFT JOIN wh_address w USING ({_ADDRESS_KEY})
WHERE w.person_id IS NULL OR {expand_template("s.@ IS DISTINCT FROM w.@", value_names(ADDRESS), " OR ")}
UNION ALL BY NAME
SELECT DISTINCT 'Delete' AS file_kind, {_ADDRESS_KEY} FROM wh_address ANTI JOIN src_address USING ({_ADDRESS_KEY})
WHERE {expand_template("@ IS NOT NULL", ADDRESS.keys, " AND ")}
"""

INCREMENTAL_EXTRACT = f"""
SELECT if(s.data_origin = 'D', 'Delete', 'Update') AS file_kind,
    * REPLACE ({expand_template("if(s.data_origin = 'D', NULL, s.@) AS @", VALUES)})
FROM src_enrollment s
WHERE src_sys_id = 'CS' AND s.data_origin IS NOT NULL
    AND s.updated_at > (SELECT coalesce(max(updated_at), '-infinity') FROM wh_enrollment)
"""

DISCOVER_DROP_TABLES = f"""
SELECT folder, file_name[:-12] AS table_name, bool_or(ends_with(file_name, 'Update.csv')) AS has_update,
    bool_or(ends_with(file_name, 'Delete.csv')) AS has_delete, max(landed_at) AS last_landed_at
FROM landed_records WHERE folder <> 'load' AND {CHANGE_FILE_NAME} AND length(file_name) > 11 GROUP BY ALL
"""

STAGE_CHANGE_FILES = rf"""
SELECT folder, file_name, count(*) AS record_count, sum(strlen(text) + 1)::BIGINT AS byte_count,
    sum(len(regexp_extract_all(text, '[^\x00-\x7F]')))::BIGINT AS non_ascii_chars
FROM (SELECT *, {DECODED_TEXT} AS text FROM landed_records WHERE folder <> 'load' AND {CHANGE_FILE_NAME}) GROUP BY ALL
"""

_OWNED_CHANGE_FILES = split_records(
    f"folder IN ('cs', 'dw', 'cs_nohk', 'resend') AND {CHANGE_FILE_NAME}", "\t"
)

VALIDATE_CHANGE_FILES = rf"""
WITH records AS (
    SELECT *, if(folder IN ('cs', 'dw'), 'DWH', 'APP') AS table_owner, file_name[:-12] AS table_name,
        ends_with(file_name, 'Delete.csv') AS is_delete
    FROM {_OWNED_CHANGE_FILES}),
layout AS (
    SELECT *, if(data_precision + data_scale IS NULL, 38, data_precision) AS p,
        if(data_precision + data_scale IS NULL, 10, data_scale) AS s
    FROM ({CHANGE_FILE_LAYOUT}) LEFT JOIN src_columns USING (table_owner, table_name, column_name)),
checked AS (
    SELECT *, fields[file_position] AS field, CASE
        WHEN field IS NULL THEN true
        WHEN data_type = 'DATE' THEN {expand_template(IS_VALID_TIMESTAMP, ["field"])}
        WHEN data_type = 'NUMBER' THEN regexp_full_match(field, '-?\d+(\.\d+)?')
            AND length(split_part(field, '.', 2)) <= s AND length(ltrim(split_part(field, '.', 1), '-0')) <= p - s
            AND ((p, s) <> (19, 0) OR TRY_CAST(field AS BIGINT) IS NOT NULL)
        ELSE true END AS fits
    FROM records JOIN layout USING (table_owner, table_name) WHERE is_key OR NOT is_delete)
SELECT record_id, folder, file_name,
    CASE WHEN NOT well_quoted THEN 'quoting'
        WHEN if(is_delete, len(fields) < count(*), len(fields) <> count(*)) THEN 'field_count'
        WHEN NOT bool_and(fits) THEN 'bad_value' END AS reason,
    if(reason = 'bad_value', arg_min(column_name, file_position) FILTER (NOT fits), NULL) AS column_name
FROM checked GROUP BY record_id, folder, file_name, well_quoted, is_delete, fields HAVING reason IS NOT NULL
"""

READ_UPDATE_FILE = f"""
WITH records AS {typed_records(_change_file(PERSON, "Update"), PERSON, [*PERSON.keys, *value_names(PERSON)])}
SELECT {", ".join(column_types(PERSON))} FROM records WHERE NOT EXISTS (FROM records WHERE NOT ok)
"""

READ_DELETE_FILE = f"""
WITH records AS {typed_records(_change_file(ENROLLMENT, "Delete"), ENROLLMENT, ENROLLMENT.keys, ">=")}
SELECT {KEY} FROM records WHERE NOT EXISTS (FROM records WHERE NOT ok)
"""

# Load file records, each with its position in the file and whether that file passes validation.
_LOAD_RECORDS = f"""(
    SELECT *, bool_and(ok OR line = 1) OVER (PARTITION BY file_name) AS accepted
    FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY place) AS line
        FROM {typed_records(split_records("folder = 'load'", ","), ADDRESS, list(column_types(ADDRESS)))}))"""

LOADED_ROWS = f"SELECT file_name, {', '.join(column_types(ADDRESS))} FROM {_LOAD_RECORDS} WHERE accepted AND line > 1"

LOAD_FILE_VERDICTS = f"""
SELECT file_name, count(*) - 1 AS data_records, count(*) FILTER (line > 1 AND NOT ok) AS bad_records,
    min(line) FILTER (line > 1 AND NOT ok) AS first_bad_record, accepted, if(accepted, data_records, 0) AS rows_loadable
FROM {_LOAD_RECORDS} GROUP BY file_name, accepted
"""

LOAD_CSV_FILES = (
    f"FROM wh_address UNION ALL SELECT * EXCLUDE (file_name) FROM ({LOADED_ROWS})"
)

LOAD_RESTART_ONCE = f"""
SELECT file_name,
    CASE WHEN max(landed_at) >= '2024-10-14 12:00:00' THEN 'absent' WHEN accepted THEN 'loaded' ELSE 'rejected' END
        AS first_run,
    CASE WHEN first_run = 'loaded' THEN 'skipped' WHEN accepted THEN 'loaded' ELSE 'rejected' END AS second_run,
    if(accepted, count(*) - 1, 0) AS rows_in_table
FROM {_LOAD_RECORDS} GROUP BY file_name, accepted
"""
