"""DuckDB SQL equivalents of the queries in ``quality``."""

from itertools import combinations

from mirrorhouse.functions.charset import REPLACEMENT_CHAR, gb2312_grid
from mirrorhouse.queries.campus import ADDRESS, ADDRESS_TEXTS, TABLES
from mirrorhouse.queries.campus_sql import (
    IS_LIVE,
    KEY,
    NULL_IN_KEY,
    ROW,
    column_types,
    expand_template,
)

_ADDRESS_KEY = ", ".join(ADDRESS.keys)
_TEXT_STATS = r"count(*) FILTER (@ = ''), count(*) FILTER (regexp_matches(@, '[\r\n]')), max(length(@))"

_PROFILES = " UNION ALL ".join(
    f"""SELECT '{table.name}', '{name}', count(*), count(*) - count({name}), count(DISTINCT {name}),
        {expand_template(_TEXT_STATS, [name]) if data_type == "string" else "NULL, NULL, NULL"} FROM src_{table.name}"""
    for table in TABLES.values()
    for name, data_type in column_types(table).items()
)

COLUMN_PROFILE = f"""
FROM ({_PROFILES})
    AS t(table_name, column_name, row_count, null_count, distinct_count, empty_count, line_break_count, max_length)
"""

UNENCODABLE_VALUES = f"""
WITH texts AS (UNPIVOT src_address ON {", ".join(ADDRESS_TEXTS)} INTO NAME column_name VALUE text),
characters AS (
    SELECT {_ADDRESS_KEY}, column_name, unnest(string_split(text, '')) AS letter,
        unnest(range(1, length(text) + 1)) AS place
    FROM texts WHERE strlen(text) > length(text))
SELECT {_ADDRESS_KEY}, column_name, count(*) AS lost_chars, min(place) AS first_position,
    arg_min(unicode(letter), place) AS first_code_point
FROM characters WHERE unicode(letter) > 127 AND NOT contains('{gb2312_grid().replace(REPLACEMENT_CHAR, "")}', letter)
GROUP BY ALL
"""

_COLUMN_SETS = " UNION ALL ".join(
    f"""SELECT {list(columns)} AS names, count(*) = count(DISTINCT struct_pack({", ".join(columns)})) AS is_unique,
        count(*) FILTER ({expand_template("@ IS NULL", columns, " OR ")}) AS null_rows FROM src_address"""
    for width in range(1, 5)
    for columns in combinations(column_types(ADDRESS), width)
)

SUGGEST_TABLE_KEY = f"""
WITH keys AS MATERIALIZED (FROM ({_COLUMN_SETS}) WHERE is_unique)
SELECT array_to_string(names, ',') AS key_columns, len(names)::INT AS width, null_rows FROM keys k
WHERE NOT EXISTS (FROM keys part WHERE len(part.names) < len(k.names) AND list_has_all(k.names, part.names))
"""

DUPLICATE_TARGET_KEYS = f"""
SELECT {KEY}, count(*) AS copies, count(DISTINCT struct_pack({ROW})) AS versions, {NULL_IN_KEY} AS has_null_key
FROM wh_enrollment GROUP BY {KEY} HAVING copies > 1
"""

_PREFERENCE_ORDER = expand_template(
    "@ DESC NULLS LAST",
    [
        "updated_at",
        "enrl_status",
        "units",
        "grade",
        "fee",
        "added_on",
        "remark",
        "data_origin",
    ],
)

DEDUPE_TARGET = f"""
FROM wh_enrollment WHERE NOT {NULL_IN_KEY} QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {_PREFERENCE_ORDER}) = 1
"""

WIDE_KEY_LEFTOVERS = """
SELECT *, EXISTS (
    FROM wh_person w WHERE w.person_sid = g.person_sid AND w.email IS NOT DISTINCT FROM g.current_email
) AS has_current_row
FROM (
    SELECT person_sid, w.email AS stale_email, s.email AS current_email, count(*) AS stranded_rows
    FROM wh_person w JOIN src_person s USING (person_sid) WHERE w.email IS DISTINCT FROM s.email GROUP BY ALL) g
"""

ORPHAN_ROWS = f"""
SELECT table_name, person_id, count(*) AS orphan_count,
    CASE WHEN person_id IN (SELECT person_id FROM src_person WHERE {IS_LIVE}) THEN 'live'
        WHEN person_id IN (SELECT person_id FROM src_person) THEN 'not_live' ELSE 'unknown' END AS source_state
FROM (SELECT 'ENROLLMENT' AS table_name, person_id FROM wh_enrollment
      UNION ALL SELECT 'ADDRESS', person_id FROM wh_address)
ANTI JOIN wh_person USING (person_id) WHERE person_id IS NOT NULL GROUP BY table_name, person_id
"""
