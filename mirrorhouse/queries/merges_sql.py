"""DuckDB SQL equivalents of the queries in ``merges``."""

from mirrorhouse.queries.campus import ENROLLMENT
from mirrorhouse.queries.campus_sql import (
    COLUMNS,
    DELETES,
    KEY,
    KEYS,
    LIVE_ENROLLMENT,
    NULL_IN_KEY,
    ROW,
    UPDATES,
    VALUES,
    expand_template,
    build_merge_sql,
)

_MERGED = build_merge_sql(ENROLLMENT, "wh_enrollment", UPDATES, DELETES)
_SAME_KEY = expand_template("t.@ = u.@", KEYS, " AND ")
_DIFFERS = expand_template("t.@ <> u.@", VALUES, " OR ")

CHANGED_ROWS = f"""
SELECT change_id, {ROW} FROM {UPDATES} u
WHERE EXISTS (FROM wh_enrollment t WHERE {_SAME_KEY} AND ({_DIFFERS}))
"""

RESOLVE_DUPLICATE_UPDATES = f"""
SELECT change_id, {ROW}, count(*) OVER rivals AS versions FROM {UPDATES}
WINDOW rivals AS (PARTITION BY {KEY}, if({NULL_IN_KEY}, change_id, 0))
QUALIFY change_id = max(change_id) OVER rivals
"""

LOST_NULL_UPDATES = f"""
WITH skipped AS (
    SELECT change_id, {expand_template("u.@", KEYS)},
        unnest([{expand_template("{column_name: '@', was_null: t.@ IS NULL, is_null: u.@ IS NULL}", VALUES)}], recursive := true)
    FROM ({RESOLVE_DUPLICATE_UPDATES}) u JOIN wh_enrollment t ON {_SAME_KEY}
    WHERE ({_DIFFERS}) IS NOT TRUE)
SELECT change_id, column_name, {KEY}, if(is_null, 'to_null', 'from_null') AS direction, count(*) AS target_rows
FROM skipped WHERE was_null <> is_null GROUP BY ALL
"""

UPDATE_MATCHED_ROWS = f"SELECT {ROW}, action = 'updated' AS was_updated FROM {_MERGED} WHERE action <> 'inserted'"

INSERT_MISSING_ROWS = f"""
SELECT *, false AS was_inserted FROM wh_enrollment
UNION ALL SELECT {ROW}, true FROM {UPDATES} ANTI JOIN wh_enrollment USING ({KEY})
"""

UPSERT_ROWS = f"SELECT {ROW}, action AS merge_action FROM {_MERGED}"

DELETE_BY_KEYS = f"SELECT * FROM wh_enrollment ANTI JOIN {DELETES} USING ({KEY})"

SYNC_ONE_BATCH = f"SELECT {ROW} FROM {_MERGED} WHERE NOT is_deleted"

PREVIEW_SYNC_COUNTS = f"""
SELECT term_code, count(*) FILTER (action <> 'inserted') AS rows_before,
    count(*) FILTER (action = 'inserted') AS inserted, count(*) FILTER (action = 'updated') AS updated,
    count(*) FILTER (is_deleted) AS deleted
FROM {_MERGED} GROUP BY term_code
"""

SYNC_NULL_SAFE = f"""
SELECT {ROW} FROM {build_merge_sql(ENROLLMENT, "wh_enrollment", UPDATES, DELETES, "IS DISTINCT FROM")} WHERE NOT is_deleted
"""

SYNC_SOFT_DELETE = f"""
SELECT {ROW} FROM (SELECT * REPLACE (if(is_deleted, 'D', data_origin) AS data_origin) FROM {_MERGED})
"""

SYNC_CHANGE_FEED = f"""
WITH merged AS {_MERGED}
SELECT 'insert' AS change_type, {ROW} FROM merged WHERE action = 'inserted' AND NOT is_deleted
UNION ALL SELECT 'update_after', {ROW} FROM merged WHERE action = 'updated' AND NOT is_deleted
UNION ALL SELECT 'update_before', {expand_template("was.@", COLUMNS)} FROM merged WHERE action = 'updated' AND NOT is_deleted
UNION ALL SELECT 'delete', {expand_template("was.@", COLUMNS)} FROM merged WHERE action <> 'inserted' AND is_deleted
"""

UNDO_SYNC = "SELECT * FROM wh_enrollment"

SYNC_TOUCHED_TERMS = f"""
SELECT term_code, bool_or(action <> 'kept' OR is_deleted) AS rewritten,
    count(*) FILTER (NOT is_deleted) AS rows_after, coalesce(sum(fee) FILTER (NOT is_deleted), 0) AS fee_after
FROM {_MERGED} GROUP BY term_code
"""

SYNC_THEN_RECONCILE = f"""
SELECT term_code, count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'after') AS rows_after,
    source_rows - rows_before AS difference_before, source_rows - rows_after AS difference_after
FROM (
    SELECT term_code, 'source' AS side FROM {LIVE_ENROLLMENT}
    UNION ALL SELECT term_code, 'before' FROM wh_enrollment
    UNION ALL SELECT term_code, 'after' FROM {_MERGED} WHERE NOT is_deleted)
GROUP BY term_code
"""
