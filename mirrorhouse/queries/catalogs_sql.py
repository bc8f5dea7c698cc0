"""DuckDB SQL equivalents of the queries in ``catalogs``."""

from mirrorhouse.queries.campus_sql import (
    CHANGE_FILE_NAME,
    IS_VALID_TIMESTAMP,
    UNIQUE_INDEX_COLUMNS,
    expand_template,
)

_TABLE = "table_owner, table_name"
_COLUMN = f"{_TABLE}, column_name"
_BASE_TABLES = "(FROM wh_catalog WHERE table_type = 'BASE TABLE')"
_IS_TEXT = "data_type IN ('VARCHAR2', 'VARCHAR', 'CHAR', 'CLOB')"
_WAREHOUSE_TYPE = "if(data_type = 'VARCHAR2', 'VARCHAR (16777216)', data_type)"
_SPARK_TYPE = rf"""CASE
    WHEN {_IS_TEXT} THEN 'STRING'
    WHEN data_type IN ('FLOAT', 'BINARY_FLOAT', 'BINARY_DOUBLE') THEN 'DOUBLE'
    WHEN data_type = 'DATE' OR regexp_full_match(data_type, 'TIMESTAMP\(\d\)') THEN 'TIMESTAMP_NTZ'
    WHEN data_type = 'NUMBER' AND data_precision + data_scale IS NULL THEN 'DECIMAL(38,10)'
    WHEN data_type = 'NUMBER' AND data_precision BETWEEN 1 AND 38 AND data_scale BETWEEN 0 AND data_precision
        THEN 'DECIMAL(' || data_precision || ',' || data_scale || ')'
    END"""

CATALOG_KEY_COLUMNS = f"""
SELECT {_COLUMN}, row_number() OVER (PARTITION BY {_TABLE} ORDER BY index_name, column_position) AS key_position,
    index_name
FROM (FROM {UNIQUE_INDEX_COLUMNS}
      QUALIFY row_number() OVER (PARTITION BY {_COLUMN} ORDER BY index_name, column_position) = 1)
"""

CATALOG_VALUE_COLUMNS = f"""
SELECT {_COLUMN}, row_number() OVER (PARTITION BY {_TABLE} ORDER BY column_id, column_name) AS value_position, data_type
FROM src_columns ANTI JOIN {UNIQUE_INDEX_COLUMNS} USING ({_COLUMN})
"""

CHANGE_FILE_LAYOUT = f"""
SELECT {_COLUMN},
    row_number() OVER (PARTITION BY {_TABLE} ORDER BY key_position NULLS LAST, column_id, column_name) AS file_position,
    key_position IS NOT NULL AS is_key, column_id
FROM (FROM src_columns SEMI JOIN {UNIQUE_INDEX_COLUMNS} USING ({_TABLE}))
FULL JOIN ({CATALOG_KEY_COLUMNS}) USING ({_COLUMN})
"""

MAP_COLUMN_TYPES = f"""
SELECT {_COLUMN}, {_WAREHOUSE_TYPE} AS warehouse_type, if(data_type = 'BLOB', 'BINARY', {_SPARK_TYPE}) AS spark_type
FROM src_columns
"""

TABLE_SCHEMAS = f"""
SELECT {_TABLE}, count(*) AS column_count, count(*) - count(spark_type) AS unmapped_count,
    if(unmapped_count = 0, string_agg(column_name || ' ' || spark_type, ',' ORDER BY column_id, column_name), NULL)
        AS definition
FROM (SELECT *, {_SPARK_TYPE} AS spark_type FROM src_columns) GROUP BY {_TABLE}
"""

DERIVE_TABLE_DDL = f"""
WITH dropped AS (
    SELECT DISTINCT 'DWH' AS table_owner, file_name[:-12] AS table_name FROM landed_records
    WHERE folder = 'dw' AND {CHANGE_FILE_NAME} AND length(file_name) > 11),
derived AS (
    SELECT {_TABLE}, count(column_name) AS column_count,
        string_agg(column_name || ' ' || {_WAREHOUSE_TYPE}, ',' ORDER BY column_id, column_name) AS listed
    FROM dropped LEFT JOIN src_columns USING ({_TABLE}) GROUP BY {_TABLE})
SELECT table_name, column_count, concat('Create or replace TABLE ', table_name, ' (', listed, ')') AS create_statement,
    if(column_defs IS NULL, NULL,
       coalesce(array_to_string([d.column_name || ' ' || d.data_type FOR d IN column_defs], ','), ''))
        AS current_definition
FROM derived LEFT JOIN wh_catalog USING ({_TABLE})
"""

SYNC_READINESS = f"""
WITH indexed AS (
    SELECT {_TABLE}, count(DISTINCT index_name) AS indexes, count(DISTINCT column_name) AS width,
        count(DISTINCT column_name) FILTER (column_id IS NOT NULL) AS visible
    FROM {UNIQUE_INDEX_COLUMNS} LEFT JOIN src_columns USING ({_COLUMN}) GROUP BY ALL)
SELECT {_TABLE}, coalesce(indexes, 0) AS unique_indexes, coalesce(width, 0) AS key_columns,
    described - coalesce(visible, 0) AS value_columns,
    CASE WHEN width IS NULL THEN 'no_key' WHEN visible < width THEN 'hidden_key_column'
        WHEN table_type IS NULL THEN 'no_target' WHEN indexes > 1 THEN 'merged_key'
        WHEN value_columns = 0 THEN 'key_only' ELSE 'ready' END AS verdict
FROM (SELECT {_TABLE}, count(*) AS described FROM src_columns GROUP BY ALL)
LEFT JOIN indexed USING ({_TABLE}) LEFT JOIN {_BASE_TABLES} USING ({_TABLE})
"""

SCHEMA_DRIFT = f"""
WITH compared AS (FROM {_BASE_TABLES} SEMI JOIN src_columns USING ({_TABLE}) WHERE column_defs IS NOT NULL),
entries AS (
    SELECT {_TABLE}, entry.column_name, entry.data_type AS warehouse_type, place::INT AS warehouse_position
    FROM (SELECT *, unnest(column_defs) AS entry, generate_subscripts(column_defs, 1) AS place FROM compared)
    WHERE entry.column_name IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY {_TABLE}, entry.column_name))
SELECT {_COLUMN},
    CASE WHEN warehouse_position IS NULL THEN 'missing_in_warehouse' WHEN column_id IS NULL THEN 'missing_in_source'
        WHEN {_IS_TEXT} AND warehouse_type IS DISTINCT FROM 'TEXT'
            OR data_type = 'NUMBER' AND warehouse_type IS DISTINCT FROM 'NUMBER'
            OR data_type = 'DATE' AND warehouse_type IS DISTINCT FROM 'TIMESTAMP' THEN 'type_differs'
        WHEN column_id <> warehouse_position THEN 'position_differs' END AS drift,
    column_id AS source_position, warehouse_position, data_type AS source_type, warehouse_type
FROM (FROM src_columns SEMI JOIN compared USING ({_TABLE})) FULL JOIN entries USING ({_COLUMN})
WHERE drift IS NOT NULL
"""

STALE_TABLES = rf"""
WITH stamps AS (
    SELECT table_name, regexp_extract(table_comment, '^Updated at (.*)\.$', 1) AS stamp,
        if({expand_template(IS_VALID_TIMESTAMP, ["stamp"])}, TRY_CAST(stamp AS TIMESTAMP), NULL) AS synced_at
    FROM {_BASE_TABLES} WHERE table_owner = 'DWH'),
ages AS (SELECT *, date_diff('second', synced_at, max(synced_at) OVER ()) AS behind FROM stamps)
SELECT table_name, synced_at, behind // 3600 AS hours_behind FROM ages WHERE behind IS NULL OR behind > 86400
"""

RECONCILE_TABLE_LISTS = f"""
FROM (
    SELECT {_TABLE}, 'source_only' AS side, count(*) AS source_columns, NULL::BIGINT AS warehouse_rows
    FROM src_columns ANTI JOIN {_BASE_TABLES} USING ({_TABLE}) GROUP BY {_TABLE}
    UNION ALL
    SELECT {_TABLE}, 'warehouse_only', NULL, row_count FROM {_BASE_TABLES} ANTI JOIN src_columns USING ({_TABLE}))
WHERE table_owner IN ('APP', 'DWH')
"""

TABLE_LOAD_ORDER = f"""
WITH RECURSIVE
keyed AS (SELECT {_TABLE}, list(DISTINCT column_name) AS key FROM {UNIQUE_INDEX_COLUMNS} GROUP BY ALL),
kin AS (
    SELECT table_owner, c.table_name, p.table_name AS ancestor FROM keyed c JOIN keyed p USING (table_owner)
    WHERE len(p.key) < len(c.key) AND list_has_all(c.key, p.key)),
waves AS (
    SELECT {_TABLE}, 1 AS wave FROM keyed
    UNION
    SELECT kin.table_owner, kin.table_name, wave + 1
    FROM waves JOIN kin ON kin.table_owner = waves.table_owner AND ancestor = waves.table_name)
SELECT {_TABLE}, count(DISTINCT ancestor) AS ancestors, max(wave) AS wave
FROM waves LEFT JOIN kin USING ({_TABLE}) GROUP BY ALL
"""
