"""DuckDB SQL reference implementations of the control-table reports, used by the tests."""

_TABLES_CTE = """deliveries AS (
    SELECT DISTINCT process, batch_id, data_datetime FROM process_tracker
), upstreams AS (
    SELECT table_name, string_split(min(dependent_table_name), ',')[1] AS upstream
    FROM process_dependencies GROUP BY 1
), tables AS (
    SELECT *, (SELECT max(batch_id) FROM deliveries WHERE process = table_name) AS last_batch_id
    FROM upstreams
), backlog AS (
    SELECT table_name, batch_id, data_datetime, upstream
    FROM tables JOIN deliveries ON process = upstream
    WHERE last_batch_id IS NULL OR batch_id > last_batch_id
)"""

_WALKS_CTE = """edges AS (
    SELECT DISTINCT * FROM (
        SELECT table_name, unnest(string_split(dependent_table_name, ',')) AS upstream
        FROM process_dependencies
    ) WHERE upstream != ''
), names AS (
    SELECT table_name FROM process_dependencies UNION SELECT upstream FROM edges
), walks AS (
    SELECT table_name, upstream, 1::BIGINT AS hops FROM edges
    UNION
    SELECT walks.table_name, edges.upstream, hops + 1
    FROM walks JOIN edges ON edges.table_name = walks.upstream
    WHERE hops < (SELECT count(*) FROM names)
)"""

REGISTER_DEPENDENCY = """
SELECT table_name, generate_subscripts(entries, 1) AS ordinal, unnest(entries) AS upstream
FROM (
    SELECT table_name, string_split(dependent_table_name, ',') AS entries
    FROM (FROM process_dependencies UNION ALL SELECT 'fact_stock', 'raw_stock')
)
"""

DEPENDENCY_CLOSURE = f"""
WITH RECURSIVE {_WALKS_CTE} SELECT table_name, upstream, min(hops) AS hops FROM walks GROUP BY ALL
"""

DEPENDENCY_LOAD_LEVELS = f"""
WITH RECURSIVE {_WALKS_CTE}, cyclic AS (SELECT upstream FROM walks WHERE table_name = upstream)
SELECT table_name,
    CASE WHEN count(*) FILTER (upstream IN (FROM cyclic)) = 0
        THEN coalesce(max(hops), 0) END AS load_level,
    table_name IN (FROM cyclic) AS on_cycle
FROM names LEFT JOIN walks USING (table_name) GROUP BY table_name
"""

HIGH_WATER_MARKS = f"""
WITH {_TABLES_CTE}
SELECT t.*,
    coalesce(last_batch_id, (SELECT min(batch_id) - 1 FROM deliveries WHERE process = t.upstream))
        AS mark,
    (SELECT count(*) FROM backlog WHERE table_name = t.table_name) AS pending_files,
    (SELECT min(data_datetime) FROM backlog WHERE table_name = t.table_name) AS oldest_pending
FROM tables t
"""

PENDING_BATCHES = f"""
WITH {_TABLES_CTE}
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY batch_id, data_datetime) AS ordinal
FROM backlog
"""

SKIPPED_BATCHES = f"""
WITH {_TABLES_CTE}
SELECT table_name, batch_id, data_datetime, upstream, last_batch_id AS mark
FROM tables JOIN deliveries sent ON process = upstream
WHERE batch_id <= last_batch_id AND NOT EXISTS (
    FROM deliveries own WHERE own.process = table_name
        AND own.batch_id = sent.batch_id AND own.data_datetime = sent.data_datetime)
"""

LOAD_DURATION_REPORT = """
SELECT process, data_datetime::DATE AS data_day, count(*) AS runs,
    count(DISTINCT (batch_id, data_datetime)) AS files, count(seconds) AS timed_runs,
    median(seconds) AS median_seconds, max(seconds) AS max_seconds,
    count(*) FILTER (seconds > 3600) AS overruns
FROM (
    SELECT DISTINCT *, CASE WHEN ended_at >= started_at
        THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END AS seconds
    FROM process_tracker
)
GROUP BY 1, 2
"""

REFRESH_DAILY_COUNTS = """
WITH days AS (
    SELECT DISTINCT data_datetime::DATE AS count_day FROM process_tracker
    WHERE process = 'fact_stock'
), counted AS (
    SELECT 'supply' AS dataset, 'fact_stock' AS table_name, count_day,
        (SELECT count(*) FROM fact_stock WHERE source_updated_date::DATE = count_day) AS row_count
    FROM days
)
FROM counted UNION ALL FROM daily_tracker ANTI JOIN counted USING (dataset, table_name, count_day)
"""

DAILY_COUNT_ALERTS = """
WITH recorded AS (
    SELECT dataset, table_name, count_day, max(row_count) AS row_count
    FROM daily_tracker GROUP BY ALL
), days AS (
    SELECT dataset, table_name,
        unnest(generate_series(min(count_day), max(count_day), INTERVAL 1 DAY))::DATE AS count_day
    FROM recorded GROUP BY 1, 2
), judged AS (
    SELECT *, (
        SELECT median(r.row_count) FROM recorded r
        WHERE r.dataset = days.dataset AND r.table_name = days.table_name
            AND r.count_day BETWEEN days.count_day - 7 AND days.count_day - 1) AS baseline
    FROM days LEFT JOIN recorded USING (dataset, table_name, count_day)
)
SELECT *, CASE WHEN row_count IS NULL THEN 'missing'
    WHEN row_count < baseline / 2 THEN 'drop'
    WHEN row_count > baseline * 2 THEN 'spike' END AS alert
FROM judged WHERE alert IS NOT NULL
"""
