"""DuckDB SQL equivalents of the ``reconciliation`` queries."""

import string

from mirrorhouse.queries.campus import ADDRESS, ADDRESS_TEXTS
from mirrorhouse.queries.campus_sql import (
    IS_LIVE,
    KEY,
    LIVE_ENROLLMENT,
    NULL_IN_KEY,
    ROW,
    VALUES,
    expand_template,
)

_BOTH_SIDES = f"(SELECT *, true AS is_source FROM {LIVE_ENROLLMENT} UNION ALL SELECT *, false FROM wh_enrollment)"

_COUNT_REPORT = """
SELECT *, source_rows - target_rows AS difference FROM (
    SELECT 'empty' AS section, table_name, NULL::BIGINT AS source_rows, row_count AS target_rows FROM wh_catalog
    WHERE table_owner = '{owner}' AND table_type = 'BASE TABLE' AND row_count = 0
    UNION ALL {counts})
"""
_COUNTS = "SELECT 'counts', upper('@'), (SELECT count(*) FROM src_@ WHERE {}), (SELECT count(*) FROM wh_@)"

RECONCILE_LIVE_COUNTS = _COUNT_REPORT.format(
    owner="DWH",
    counts=expand_template(
        _COUNTS.format(IS_LIVE), ["enrollment", "person"], " UNION ALL "
    ),
)

RECONCILE_ALL_COUNTS = _COUNT_REPORT.format(
    owner="APP",
    counts=expand_template(
        _COUNTS.format("true"), ["address", "enrollment", "person"], " UNION ALL "
    ),
)

WAREHOUSE_ROW_COUNTS = """
WITH watched(table_owner, table_name, counted) AS (
    SELECT 'DWH', 'ENROLLMENT', count(*) FROM wh_enrollment
    UNION ALL SELECT 'DWH', 'PERSON', count(*) FROM wh_person
    UNION ALL SELECT 'APP', 'ADDRESS', count(*) FROM wh_address),
sized AS (
    SELECT table_owner, table_name, coalesce(counted, row_count) AS row_count, counted IS NOT NULL AS is_watched
    FROM wh_catalog LEFT JOIN watched USING (table_owner, table_name) WHERE table_type = 'BASE TABLE')
SELECT table_owner, table_name, row_count,
    row_number() OVER (PARTITION BY table_owner ORDER BY row_count DESC NULLS LAST, table_name) AS size_rank,
    row_count IS NOT DISTINCT FROM 0 AS is_empty, is_watched
FROM sized
"""

_KEY_STATUSES = f"""(
    SELECT {KEY}, count(*) FILTER (NOT is_source) AS target_rows,
        CASE WHEN {NULL_IN_KEY} THEN 'null_key' WHEN target_rows = 0 THEN 'missing'
            WHEN NOT bool_or(is_source) THEN 'extra' WHEN target_rows > 1 THEN 'duplicated'
            WHEN count(DISTINCT struct_pack({ROW})) > 1 THEN 'different' ELSE 'equal' END AS verdict
    FROM {_BOTH_SIDES} GROUP BY {KEY})"""

RECONCILE_KEYS = (
    f"SELECT {KEY}, verdict, target_rows FROM {_KEY_STATUSES} WHERE verdict <> 'equal'"
)

SAMPLED_ROW_AUDIT = f"""
SELECT {KEY}, verdict FROM {_KEY_STATUSES} WHERE verdict <> 'null_key' AND md5(person_id)[1] IN ('0', '1')
"""

_COLUMN_DRIFT = f"""
SELECT '@' AS column_name, count(*) AS pairs, count(*) FILTER (s.@ IS NOT DISTINCT FROM t.@) AS equal_pairs,
    count(t.@) FILTER (s.@ IS NULL) AS null_in_source, count(s.@) FILTER (t.@ IS NULL) AS null_in_target,
    count(*) FILTER (s.@ <> t.@) AS different_pairs
FROM {LIVE_ENROLLMENT} s JOIN wh_enrollment t USING ({KEY})
"""

RECONCILE_COLUMNS = expand_template(_COLUMN_DRIFT, VALUES, "UNION ALL")

RECONCILE_CONTROL_TOTALS = f"""
SELECT ['class', 'term', NULL, 'all'][grouping(term_code, class_nbr) + 1] AS grain, term_code, class_nbr,
    count(*) FILTER (is_source) AS source_rows, count(*) FILTER (NOT is_source) AS target_rows,
    source_rows - target_rows AS row_difference,
    coalesce(sum(fee) FILTER (is_source), 0) AS source_fee, coalesce(sum(fee) FILTER (NOT is_source), 0) AS target_fee,
    source_fee - target_fee AS fee_difference
FROM {_BOTH_SIDES} GROUP BY ROLLUP (term_code, class_nbr)
"""

CHECKSUM_DRILLDOWN = f"""
WITH RECURSIVE
tallies AS (
    SELECT term_code, coalesce(person_id, '') AS id,
        count(*) FILTER (is_source) AS in_source, count(*) FILTER (NOT is_source) AS in_target
    FROM {_BOTH_SIDES} GROUP BY {ROW}),
differing AS (
    SELECT term_code, prefix_length, left(id, prefix_length) AS id_prefix,
        sum(in_source)::BIGINT AS source_rows, sum(in_target)::BIGINT AS target_rows
    FROM (SELECT *, unnest([0, 2, 4, 6, 8, 10]) AS prefix_length FROM tallies)
    GROUP BY 1, 2, 3 HAVING bool_or(in_source <> in_target)),
visited AS (
    FROM differing WHERE prefix_length = 0
    UNION ALL
    SELECT d.* FROM visited v JOIN differing d ON d.term_code IS NOT DISTINCT FROM v.term_code
        AND d.prefix_length = v.prefix_length + 2 AND left(d.id_prefix, d.prefix_length - 2) = v.id_prefix
    WHERE v.source_rows + v.target_rows > 50)
FROM visited WHERE source_rows + target_rows <= 50 OR prefix_length = 10
"""

_UPPER = f"translate(@, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"

TEXT_DAMAGE_REPORT = rf"""
WITH texts AS (
    SELECT unnest([{expand_template("{column_name: '@', sent: s.@, kept: t.@}", ADDRESS_TEXTS)}], recursive := true)
    FROM src_address s JOIN wh_address t USING ({", ".join(ADDRESS.keys)}))
SELECT column_name,
    CASE WHEN trim(sent, ' ') = trim(kept, ' ') THEN 'spaces' WHEN {expand_template(_UPPER, ["sent", "kept"], " = ")} THEN 'case'
        WHEN ltrim(sent, '0') = ltrim(kept, '0') THEN 'leading_zeros'
        WHEN regexp_replace(sent, '[^\x00-\x7F]', '?', 'g') = kept THEN 'encoding'
        WHEN starts_with(sent, kept) THEN 'truncated' ELSE 'other' END AS cause,
    count(*) AS pairs
FROM texts WHERE sent <> kept GROUP BY ALL
"""
