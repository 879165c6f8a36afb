"""DuckDB reference queries for testing the feed history results."""

from stockmart.inventory.sql import ITEM_AVAILABILITY
from stockmart.plans.sql import (
    ACCEPTED_CTE,
    KEY_COLUMNS,
    READINGS_CTE,
    RECORD_KEY_COLUMNS,
    VERSIONS_CTE,
)
from stockmart.schemas import FEED_PAYLOAD

_FILE_ORDER_WINDOW = f"WINDOW in_order AS (PARTITION BY {KEY_COLUMNS} ORDER BY batch_id, source_filedate)"
_TIME_ORDER_WINDOW = (
    f"WINDOW in_order AS (PARTITION BY {RECORD_KEY_COLUMNS} ORDER BY updatetime)"
)

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER in_order THEN '{name}' END"
    for name in FEED_PAYLOAD
)

FEED_CHANGE_LOG = f"""
WITH {VERSIONS_CTE}
SELECT {KEY_COLUMNS}, batch_id, source_filedate,
    CASE row_number() OVER in_order WHEN 1 THEN 'insert' ELSE 'update' END AS change_type,
    CASE change_type WHEN 'update' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns,
    lag(qty) OVER in_order AS old_qty, qty AS new_qty
FROM versions {_FILE_ORDER_WINDOW}
QUALIFY changed_columns IS DISTINCT FROM ''
"""

STALE_OVERWRITES = f"""
WITH {VERSIONS_CTE}
SELECT {KEY_COLUMNS}, batch_id, source_filedate, updatetime, max(updatetime) OVER in_order AS newest_before,
    row_number() OVER in_order = count(*) OVER (PARTITION BY {KEY_COLUMNS}) AS is_last
FROM versions {_FILE_ORDER_WINDOW}
QUALIFY updatetime < newest_before
"""

STOCK_VERSION_HISTORY = f"""
WITH {READINGS_CTE}, islands AS (
    SELECT *, row_number() OVER in_order - row_number() OVER (
        PARTITION BY {RECORD_KEY_COLUMNS}, stock_status, parentname, qty ORDER BY updatetime) AS island
    FROM readings {_TIME_ORDER_WINDOW}
), runs AS (
    SELECT {RECORD_KEY_COLUMNS}, stock_status, parentname, qty, island,
        min(updatetime) AS updatetime, count(*) AS readings
    FROM islands GROUP BY ALL
)
SELECT {RECORD_KEY_COLUMNS}, updatetime AS valid_from,
    lead(updatetime) OVER in_order - INTERVAL 1 MICROSECOND AS valid_to, stock_status,
    parentname AS parent_name, qty AS stock_qty, readings, valid_to IS NULL AS is_current
FROM runs {_TIME_ORDER_WINDOW}
"""

DAILY_STOCK_SNAPSHOT = f"""
WITH {READINGS_CTE}, days AS (
    SELECT DATE '2024-01-01' + range::INTEGER AS snapshot_day FROM range(31)
), closing AS (
    SELECT * FROM days JOIN readings ON updatetime::DATE <= snapshot_day
    QUALIFY 1 = row_number() OVER (PARTITION BY snapshot_day, {RECORD_KEY_COLUMNS} ORDER BY updatetime DESC)
)
SELECT snapshot_day, distribution_center_id, stock_status, count(*) AS records,
    coalesce(sum(qty), 0)::BIGINT AS stock_qty
FROM closing GROUP BY 1, 2, 3
"""

STOCK_MOVEMENTS = f"""
WITH {READINGS_CTE}, steps AS (
    SELECT *, qty - lag(qty) OVER in_order AS step FROM readings
    WHERE qty IS NOT NULL {_TIME_ORDER_WINDOW}
)
SELECT distribution_center_id, item_id, updatetime::DATE AS movement_day, count(*) AS movements,
    sum(greatest(step, 0))::BIGINT AS units_in, sum(greatest(-step, 0))::BIGINT AS units_out
FROM steps WHERE step != 0 GROUP BY 1, 2, 3
"""

DAYS_OF_COVER = f"""
WITH {READINGS_CTE}, recent AS (
    SELECT distribution_center_id, item_id, lag(qty) OVER in_order - qty AS units_out
    FROM readings
    WHERE stock_status IN ('Active', 'Reserve') AND qty BETWEEN 0 AND 10000000
        AND (coalesce(origqty, 0) <= 0 OR qty <= 5 * origqty::HUGEINT)
    {_TIME_ORDER_WINDOW}
    QUALIFY units_out > 0 AND updatetime::DATE BETWEEN DATE '2024-01-04' AND DATE '2024-01-31'
)
SELECT distribution_center_id, item_id, available_qty,
    coalesce(sum(units_out), 0) / 28 AS daily_outflow,
    greatest(available_qty, 0) / nullif(daily_outflow, 0) AS days_of_cover
FROM ({ITEM_AVAILABILITY}) LEFT JOIN recent USING (distribution_center_id, item_id)
GROUP BY 1, 2, 3
"""

STATUS_TRANSITIONS = f"""
WITH {READINGS_CTE}, stays AS (
    SELECT * FROM readings {_TIME_ORDER_WINDOW}
    QUALIFY stock_status IS DISTINCT FROM lag(stock_status) OVER in_order
), moves AS (
    SELECT distribution_center_id, stock_status AS from_status,
        lead(stock_status) OVER in_order AS to_status,
        (epoch_us(lead(updatetime) OVER in_order) - epoch_us(updatetime)) / 3.6e9 AS hours
    FROM stays {_TIME_ORDER_WINDOW}
)
SELECT distribution_center_id, from_status, to_status, count(*) AS transitions,
    avg(hours) AS mean_hours, max(hours) AS max_hours
FROM moves WHERE to_status IS NOT NULL GROUP BY 1, 2, 3
"""

INBOUND_LEAD_TIME = f"""
WITH {ACCEPTED_CTE}, inbound AS (
    SELECT {RECORD_KEY_COLUMNS}, min(updatetime) AS shipped FROM accepted WHERE status = 'On Way' GROUP BY ALL
), leads AS (
    SELECT distribution_center_id, min(epoch_us(updatetime) - epoch_us(shipped))
        FILTER (status IN ('Active', 'Reserve') AND updatetime > shipped) / 3.6e9 AS hours
    FROM inbound JOIN accepted USING ({RECORD_KEY_COLUMNS}) GROUP BY {RECORD_KEY_COLUMNS}
)
SELECT distribution_center_id, count(*) AS inbound_records, count(hours) AS arrived_records,
    list(hours ORDER BY hours NULLS LAST)[(arrived_records * 5 + 9) // 10] AS p50_hours,
    list(hours ORDER BY hours NULLS LAST)[(arrived_records * 9 + 9) // 10] AS p90_hours
FROM leads GROUP BY 1
"""
