"""DuckDB reference queries for testing each stream's output after it processes the full feed."""

from stockmart.plans.sql import (
    ACCEPTED_CTE,
    FILES_CTE,
    IS_ACCEPTED,
    KEY_COLUMNS,
    PAYLOAD_COLUMNS,
    RECORD_KEY_COLUMNS,
    STORED_CTE,
    TIMES_AS_TEXT,
    VERSIONS_CTE,
    build_replay_ctes,
    valid_at,
)

STREAM_UPSERT = f"""
WITH RECURSIVE {VERSIONS_CTE}, {STORED_CTE}, no_rows AS (FROM stored LIMIT 0),
    {build_replay_ctes("no_rows", "accepted")}
SELECT * EXCLUDE (action) {TIMES_AS_TEXT} FROM replayed
"""

STREAM_ENRICH_FEED = f"""
WITH {ACCEPTED_CTE}
SELECT distribution_center_id, stock_sequence_num, a.item_id, stock_status,
    coalesce(site_sk, -1) AS distribution_center_sk, item_sk, qty, updatetime, batch_id,
    source_filedate
FROM accepted a
LEFT JOIN dim_site ON {valid_at("site", "distribution_center_id", "updatetime")}
LEFT JOIN dim_item ON {valid_at("item", "a.item_id", "updatetime")}
"""

STREAM_DROP_RESENDS = f"WITH {ACCEPTED_CTE} SELECT DISTINCT {KEY_COLUMNS}, {PAYLOAD_COLUMNS} FROM accepted"

STREAM_ANNOUNCED_ROWS = f"""
WITH {ACCEPTED_CTE}, {FILES_CTE}
SELECT {KEY_COLUMNS}, qty, updatetime, batch_id, source_filedate
FROM accepted SEMI JOIN announced USING (batch_id, source_filedate)
"""

STREAM_HOURLY_ACTIVITY = f"""
WITH {ACCEPTED_CTE}
SELECT distribution_center_id, date_trunc('hour', updatetime) AS hour_start, count(*) AS row_count,
    count(*) FILTER (status = 'Problem') AS problem_rows, count(*) FILTER (qty <= 0) AS empty_rows
FROM accepted GROUP BY 1, 2
"""

STREAM_REJECT_RATE = f"""
SELECT date_trunc('hour', source_filedate) - to_hours(back) AS window_start, source_systemname,
    count(*) AS row_count, count(*) FILTER (NOT {IS_ACCEPTED}) AS rejected_rows,
    rejected_rows / row_count AS reject_rate
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM raw_stock WHERE source_filedate IS NOT NULL)
GROUP BY 1, 2
"""

STREAM_STOCKOUT_ALERTS = f"""
WITH {VERSIONS_CTE}, levels AS (
    SELECT *, lag(qty) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_id, source_filedate) AS previous
    FROM versions WHERE status = 'Active' AND qty IS NOT NULL
)
SELECT {RECORD_KEY_COLUMNS}, batch_id, source_filedate,
    CASE WHEN qty <= 0 AND (previous IS NULL OR previous > 0) THEN 'out'
        WHEN qty > 0 AND previous <= 0 THEN 'refilled' END AS alert,
    qty, updatetime
FROM levels WHERE alert IS NOT NULL
"""

STREAM_PICK_SESSIONS = f"""
WITH {ACCEPTED_CTE}, picks AS (
    SELECT DISTINCT {RECORD_KEY_COLUMNS}, parentname AS parent_name, lastpicktime AS picked
    FROM accepted WHERE lastpicktime IS NOT NULL AND parentname != ''
), gaps AS (
    SELECT *, picked - lag(picked) OVER (
        PARTITION BY distribution_center_id, parent_name ORDER BY picked) AS gap
    FROM picks
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (
        PARTITION BY distribution_center_id, parent_name ORDER BY picked) AS session
    FROM gaps
)
SELECT distribution_center_id, parent_name, min(picked) AS first_pick, max(picked) AS last_pick,
    count(*) AS picks
FROM numbered GROUP BY distribution_center_id, parent_name, session
"""
