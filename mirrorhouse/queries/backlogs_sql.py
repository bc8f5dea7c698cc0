"""DuckDB SQL equivalents of the ``backlogs`` queries. Replays apply one batch at a time using a recursive CTE."""

from mirrorhouse.queries.campus_sql import (
    COLUMNS,
    DELETES,
    KEY,
    KEYS,
    NEWEST_FIRST,
    NULL_IN_KEY,
    ROW,
    UPDATES,
    USABLE_CHANGES,
    VALUES,
    expand_template,
)

_SAME_KEY = expand_template("t.@ = u.@", KEYS, " AND ")
_DIFFERS = f"({expand_template('t.@ <> u.@', VALUES, ' OR ')})"
_VALUES = f"struct_pack({', '.join(VALUES)})"

# Night 0 is the initial table. Each night is a full snapshot, with the rows deleted by that batch flagged.
_NIGHTLY_REPLAY_CTE = f"""
WITH RECURSIVE
nights AS (SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS night FROM enrollment_changes GROUP BY 1),
updates AS (
    SELECT *, change_id = max(change_id) OVER (PARTITION BY night, {KEY}) AS is_last
    FROM {UPDATES} JOIN nights USING (batch_date)),
deletes AS (SELECT DISTINCT night, {KEY} FROM {DELETES} JOIN nights USING (batch_date)),
states AS (
    (SELECT 0::BIGINT AS night, 'kept' AS action, false AS is_deleted, {ROW} FROM wh_enrollment
     UNION ALL BY NAME SELECT 0::BIGINT AS night, 'clock' AS action, true AS is_deleted)
    UNION ALL
    SELECT t.night, action, action = 'clock' OR u.night IS NOT NULL, {expand_template("t.@", COLUMNS)}
    FROM (
        SELECT t.night + 1 AS night,
            CASE WHEN action = 'clock' THEN 'clock' WHEN {_DIFFERS} THEN 'updated' ELSE 'kept' END AS action,
            {expand_template(f"if({_DIFFERS}, u.@, t.@) AS @", COLUMNS)}
        FROM states t LEFT JOIN (FROM updates WHERE is_last) u ON u.night = t.night + 1 AND {_SAME_KEY}
        WHERE action = 'clock' OR NOT is_deleted
        UNION ALL
        SELECT night, 'inserted', {ROW}
        FROM (FROM updates WHERE night = (SELECT max(night) + 1 FROM states)) u
        ANTI JOIN (FROM states WHERE NOT is_deleted) t ON {_SAME_KEY}
    ) t LEFT JOIN deletes u ON u.night = t.night AND {_SAME_KEY}
    WHERE t.night <= (SELECT count(*) FROM nights))
"""

REPLAY_BATCHES = f"""{_NIGHTLY_REPLAY_CTE}
SELECT {ROW} FROM states WHERE NOT is_deleted AND night = (SELECT count(*) FROM nights)
"""

_ON_TIME_CHANGES = (
    "SELECT * FROM main.enrollment_changes WHERE arrived_at::DATE - batch_date <= 1"
)

ABSORB_LATE_CHANGES = f"""
SELECT {ROW}, sum(copies)::BIGINT AS row_delta
FROM (
    SELECT *, 1 AS copies FROM ({REPLAY_BATCHES})
    UNION ALL
    (WITH enrollment_changes AS ({_ON_TIME_CHANGES}) SELECT *, -1 FROM ({REPLAY_BATCHES})))
GROUP BY ALL HAVING row_delta <> 0
"""

RESTORE_TABLE_AS_OF = f"""{_NIGHTLY_REPLAY_CTE}
SELECT {ROW} FROM states WHERE NOT is_deleted AND night = (SELECT count(*) FROM nights WHERE batch_date <= '2024-09-18')
"""

REPLAY_AUDIT_LEDGER = f"""{_NIGHTLY_REPLAY_CTE}
SELECT batch_date, count(*) FILTER (action IN ('kept', 'updated')) AS rows_before,
    count(*) FILTER (action = 'inserted') AS inserted, count(*) FILTER (action = 'updated') AS updated,
    count(*) FILTER (is_deleted AND action <> 'clock') AS deleted, count(*) FILTER (NOT is_deleted) AS rows_after
FROM states JOIN nights USING (night) GROUP BY batch_date
"""

COMPACT_CHANGE_BACKLOG = f"""
SELECT * EXCLUDE (arrived_at) REPLACE ({expand_template("if(file_kind = 'Update', @, NULL) AS @", VALUES)}),
    count(*) OVER (PARTITION BY {KEY}) AS folded_changes
FROM {USABLE_CHANGES} QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {NEWEST_FIRST}) = 1
"""

CHANGE_HISTORY = f"""
WITH states AS (
    SELECT *, if(file_kind = 'Update', {_VALUES}, NULL) AS state FROM {USABLE_CHANGES}
    QUALIFY row_number() OVER (PARTITION BY {KEY}, batch_date ORDER BY {NEWEST_FIRST}) = 1),
turns AS (FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {KEY} ORDER BY batch_date)),
periods AS (SELECT *, lead(batch_date) OVER (PARTITION BY {KEY} ORDER BY batch_date) AS valid_to FROM turns)
SELECT {ROW}, batch_date AS valid_from, valid_to, valid_to IS NULL AS is_current FROM periods WHERE file_kind = 'Update'
"""

BATCH_CONFLICTS = f"""
WITH per_key AS (
    SELECT batch_date, {NULL_IN_KEY} AS is_null,
        count(*) FILTER (file_kind = 'Update') AS updates, count(*) FILTER (file_kind = 'Delete') AS deletes,
        count(DISTINCT {_VALUES}) FILTER (file_kind = 'Update') AS variants
    FROM enrollment_changes GROUP BY batch_date, {KEY})
SELECT batch_date, sum(updates)::BIGINT AS update_rows, sum(deletes)::BIGINT AS delete_rows,
    sum(if(is_null, updates + deletes, 0))::BIGINT AS null_key_rows,
    count(*) FILTER (NOT is_null AND updates > 1) AS repeated_keys,
    count(*) FILTER (NOT is_null AND variants > 1) AS conflicting_keys,
    count(*) FILTER (NOT is_null AND updates > 0 AND deletes > 0) AS keys_in_both
FROM per_key GROUP BY batch_date
"""

BATCH_VOLUME_ANOMALIES = """
WITH days AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date
    FROM enrollment_changes),
files AS (
    SELECT batch_date, file_kind, count(change_id) AS change_rows
    FROM (SELECT *, unnest(['Update', 'Delete']) AS file_kind FROM days)
    LEFT JOIN enrollment_changes USING (batch_date, file_kind) GROUP BY ALL),
judged AS (
    SELECT *, (
        SELECT median(o.change_rows) FROM files o
        WHERE o.file_kind = f.file_kind AND dayofweek(o.batch_date) = dayofweek(f.batch_date)
            AND o.batch_date <> f.batch_date) AS usual_rows
    FROM files f)
SELECT *, CASE
    WHEN usual_rows IS NULL THEN 'unknown'
    WHEN change_rows = 0 AND usual_rows > 0 THEN 'missing'
    WHEN change_rows > 2 * usual_rows THEN 'high'
    WHEN change_rows < usual_rows / 2 THEN 'low'
    ELSE 'normal' END AS verdict
FROM judged
"""
