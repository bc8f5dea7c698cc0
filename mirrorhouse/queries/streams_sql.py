"""DuckDB SQL that reproduces the final output of the ``streams`` queries."""

from mirrorhouse.queries.campus import ENROLLMENT, PERSON
from mirrorhouse.queries.campus_sql import (
    DELETES,
    KEY,
    NEWEST_FIRST,
    NULL_IN_KEY,
    ROW,
    UPDATES,
    USABLE_CHANGES,
)
from mirrorhouse.queries.file_syncs_sql import TEST_SCORE, synced_as_text
from mirrorhouse.queries.transfers_sql import LOADED_ROWS

STREAM_SYNC_TABLE = f"""
WITH newest AS (FROM {USABLE_CHANGES} QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {NEWEST_FIRST}) = 1)
SELECT {ROW} FROM newest WHERE file_kind = 'Update'
UNION ALL FROM wh_enrollment ANTI JOIN newest USING ({KEY})
"""

STREAM_CHANGE_COUNTS = f"""
SELECT date_trunc('hour', arrived_at) AS hour_start, file_kind, count(*) AS change_rows,
    count(*) FILTER (arrived_at::DATE > batch_date + 1) AS late_rows, count(*) FILTER {NULL_IN_KEY} AS null_key_rows,
    min(batch_date) AS oldest_batch
FROM enrollment_changes GROUP BY ALL
"""

STREAM_DROP_RESENDS = (
    f"SELECT DISTINCT batch_date, file_kind, {ROW} FROM enrollment_changes"
)

STREAM_DELIVERY_SESSIONS = """
WITH paused AS (
    SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY batch_date ORDER BY arrived_at) + INTERVAL 30 MINUTE
        AS starts
    FROM enrollment_changes),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY batch_date ORDER BY arrived_at) AS delivery FROM paused)
SELECT batch_date, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS change_rows,
    count(*) FILTER (file_kind = 'Delete') AS delete_rows
FROM numbered GROUP BY batch_date, delivery
"""

STREAM_OVERTAKEN_UPDATES = f"""
SELECT u.change_id AS update_id, d.change_id AS delete_id, {KEY},
    date_diff('microsecond', d.arrived_at, u.arrived_at) // 1000000 AS delay_seconds
FROM {UPDATES} u JOIN {DELETES} d USING ({KEY})
WHERE u.batch_date <= d.batch_date AND u.arrived_at > d.arrived_at AND u.arrived_at <= d.arrived_at + INTERVAL 7 DAY
"""

STREAM_LOAD_FILES = LOADED_ROWS

STREAM_SYNC_FOLDER = synced_as_text("cs", ENROLLMENT, PERSON, TEST_SCORE)
