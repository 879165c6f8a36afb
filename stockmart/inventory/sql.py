"""The inventory reports in plain DuckDB SQL, for the tests to compare with."""

from stockmart.plans.sql import RECORD_KEY_COLUMNS, order_descending


def _total(column: str, condition: str = "true") -> str:
    return f"coalesce(sum({column}) FILTER ({condition}), 0)::BIGINT"


STOCK_BY_CENTER_STATUS = f"""
SELECT CASE grouping(distribution_center_id, stock_status)
        WHEN 0 THEN 'status' WHEN 1 THEN 'center' ELSE 'all' END AS total_level,
    distribution_center_id, stock_status, count(*) AS row_count,
    count(DISTINCT item_id) AS item_count, {_total("stock_qty")} AS stock_qty,
    {_total("pick_qty")} AS pick_qty, {_total("allocation_qty")} AS allocation_qty
FROM fact_stock GROUP BY ROLLUP (distribution_center_id, stock_status)
"""

MERCHANDISE_CUBE = f"""
SELECT grouping(merchandise_group, merchandise_type, stock_status) AS rolled_up,
    merchandise_group, merchandise_type, stock_status, count(*) AS row_count,
    count(DISTINCT item_id) AS item_count, {_total("stock_qty")} AS stock_qty
FROM fact_stock GROUP BY CUBE (merchandise_group, merchandise_type, stock_status)
HAVING row_count > 0
"""

ITEM_AVAILABILITY = f"""
WITH latest AS (
    SELECT * FROM fact_stock
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {RECORD_KEY_COLUMNS}
        ORDER BY {order_descending("updated_datetime", "stock_status", "stock_qty", "allocation_qty")})
)
SELECT distribution_center_id, item_id,
    {_total("stock_qty", "stock_status = 'Active'")} AS active_qty,
    {_total("stock_qty", "stock_status = 'Reserve'")} AS reserve_qty,
    {_total("stock_qty", "stock_status = 'On Way'")} AS on_way_qty,
    {_total("stock_qty", "stock_status = 'Problem'")} AS problem_qty,
    {_total("stock_qty")} - active_qty - reserve_qty - on_way_qty - problem_qty AS other_qty,
    active_qty + reserve_qty - {_total("allocation_qty", "stock_status IN ('Active', 'Reserve')")}
        AS available_qty
FROM latest GROUP BY 1, 2
"""

TOP_ITEMS_PER_CENTER = """
WITH items AS (
    SELECT distribution_center_id, item_id, sum(stock_qty)::BIGINT AS units FROM fact_stock
    WHERE stock_qty > 0 AND item_id != 'Not Applicable' GROUP BY ALL
)
SELECT distribution_center_id, item_id,
    row_number() OVER (PARTITION BY distribution_center_id ORDER BY units DESC, item_id) AS ordinal,
    units AS stock_qty, units / sum(units) OVER (PARTITION BY distribution_center_id) AS share
FROM items QUALIFY ordinal <= 10
"""

LOCATION_LOAD = """
SELECT distribution_center_id, parent_name, count(*) AS row_count,
    count(DISTINCT item_id) AS item_count, sum(stock_qty)::BIGINT AS stock_qty,
    count(*) FILTER (NOT measured) AS unmeasured_rows,
    coalesce(sum(case_weight) FILTER (measured), 0) AS total_weight,
    coalesce(sum(case_height * case_width * case_length) FILTER (measured), 0) AS total_volume
FROM (
    SELECT *, 4 = len(list_filter([case_weight, case_height, case_width, case_length],
        lambda size: size > 0 AND isfinite(size))) AS measured
    FROM fact_stock WHERE stock_qty > 0 AND parent_name != ''
)
GROUP BY 1, 2
"""

STOCK_AGING = """
SELECT distribution_center_id, stock_status,
    CASE WHEN age > 365 THEN 'over_365' WHEN age > 90 THEN '91-365' WHEN age > 30 THEN '31-90'
        WHEN age >= 0 THEN '0-30' WHEN age < 0 THEN 'future' ELSE 'unknown' END AS age_band,
    count(*) AS row_count, sum(stock_qty)::BIGINT AS stock_qty,
    count(*) FILTER (last_pick_datetime IS NULL OR last_pick_datetime::DATE = DATE '0001-01-01')
        AS never_picked
FROM (SELECT *, DATE '2024-02-01' - updated_datetime::DATE AS age FROM fact_stock)
WHERE stock_qty > 0 GROUP BY 1, 2, 3
"""

EXPIRING_STOCK = f"""
SELECT distribution_center_id, item_id,
    {_total("stock_qty", "expiry < DATE '2024-02-01'")} AS expired_qty,
    {_total("stock_qty", "expiry >= DATE '2024-02-01'")} AS expiring_qty,
    min(expiry) FILTER (expiry >= DATE '2024-02-01') AS next_expiry
FROM (SELECT *, expiration_datetime::DATE AS expiry FROM fact_stock)
WHERE stock_qty > 0 AND stock_status IN ('Active', 'Reserve')
    AND expiry != DATE '0001-01-01' AND expiry <= DATE '2024-03-02'
GROUP BY 1, 2
"""

LOCKED_STOCK = f"""
SELECT distribution_center_id, coalesce(lock_code, '') AS lock_code, count(*) AS row_count,
    count(*) FILTER (stock_status = 'Problem') AS problem_rows,
    count(DISTINCT item_id) AS item_count, {_total("stock_qty")} AS stock_qty,
    min(updated_datetime) AS oldest_update
FROM fact_stock WHERE stock_status = 'Problem' OR length(lock_code) > 0
GROUP BY 1, 2
"""

RECALL_GROUPS = """
WITH RECURSIVE shipped AS (
    SELECT advanced_shipping_notice AS notice, distribution_center_id, parent_type, parent_name
    FROM fact_stock WHERE notice != ''
), links AS (
    SELECT DISTINCT a.notice, b.notice AS other
    FROM shipped a JOIN shipped b USING (distribution_center_id, parent_type, parent_name)
    WHERE parent_type IN ('RC', 'TT') AND parent_name != ''
), reached AS (
    SELECT DISTINCT notice, notice AS other FROM shipped
    UNION
    SELECT reached.notice, links.other FROM reached JOIN links ON links.notice = reached.other
)
SELECT notice AS advanced_shipping_notice, min(other) AS group_id, count(*) AS group_size
FROM reached GROUP BY 1
"""

ABC_CLASSIFICATION = f"""
WITH items AS (
    SELECT item_id, {_total("pick_qty", "pick_qty > 0")} AS picked_units
    FROM fact_stock WHERE item_id != 'Not Applicable' GROUP BY 1
), ranked AS (
    SELECT *, row_number() OVER fastest_first AS ordinal,
        (sum(picked_units) OVER fastest_first - picked_units)::BIGINT AS units_before
    FROM items WINDOW fastest_first AS (ORDER BY picked_units DESC, item_id)
)
SELECT *, CASE WHEN units_before < 0.80 * sum(picked_units) OVER () THEN 'A'
    WHEN units_before < 0.95 * sum(picked_units) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

PICKS_BY_WEEKDAY_HOUR = f"""
WITH clock AS (SELECT *, try_strptime(time_12, '%I:%M:%S %p') AS parsed FROM dim_time)
SELECT site_id, isodow(day_date) AS iso_weekday,
    CASE WHEN strftime(parsed, '%I:%M:%S %p') = time_12 THEN hour(parsed) END AS pick_hour,
    count(*) AS row_count, {_total("pick_qty")} AS pick_qty
FROM fact_stock
JOIN dim_calendar ON calendar_sk = last_pick_date_sk
JOIN clock ON time_sk = last_pick_time_sk
LEFT JOIN dim_site ON site_sk = distribution_center_sk
GROUP BY 1, 2, 3
"""

REPLENISH_FROM_RESERVE = f"""
WITH shortfalls AS (
    SELECT distribution_center_id, item_id,
        {_total("allocation_qty")} - {_total("stock_qty")} AS shortfall
    FROM fact_stock WHERE stock_status = 'Active' GROUP BY 1, 2
), sources AS (
    SELECT {RECORD_KEY_COLUMNS}, sum(stock_qty)::BIGINT AS reserve_qty,
        min(expiration_datetime) FILTER (expiration_datetime::DATE != DATE '0001-01-01') AS expiry
    FROM fact_stock
    WHERE stock_status = 'Reserve' AND stock_qty > 0 AND coalesce(lock_code, '') = ''
    GROUP BY {RECORD_KEY_COLUMNS}
)
SELECT {RECORD_KEY_COLUMNS}, shortfall, reserve_qty,
    least(reserve_qty, shortfall + reserve_qty - sum(reserve_qty) OVER (
        PARTITION BY distribution_center_id, item_id
        ORDER BY expiry NULLS LAST, stock_sequence_num))::BIGINT AS move_qty
FROM sources JOIN shortfalls USING (distribution_center_id, item_id)
QUALIFY move_qty > 0
"""

TRANSFER_BETWEEN_CENTERS = """
WITH balances AS (
    SELECT item_id, distribution_center_id AS center,
        coalesce(sum(stock_qty) FILTER (
            stock_status = 'Reserve' AND stock_qty > 0 AND coalesce(lock_code, '') = ''), 0)
        - greatest(0, sum(coalesce(allocation_qty, 0) - coalesce(stock_qty, 0))
            FILTER (stock_status = 'Active')) AS balance
    FROM fact_stock WHERE 'Not Applicable' NOT IN (item_id, distribution_center_id) GROUP BY 1, 2
), spans AS (
    SELECT *, abs(balance)::BIGINT AS qty, sum(abs(balance)) OVER (
        PARTITION BY item_id, sign(balance) ORDER BY abs(balance) DESC, center) AS upto
    FROM balances
)
SELECT item_id, s.center AS from_center_id, n.center AS to_center_id, s.qty AS surplus_qty,
    n.qty AS need_qty,
    (least(s.upto, n.upto) - greatest(s.upto - s.qty, n.upto - n.qty))::BIGINT AS transfer_qty
FROM spans s JOIN spans n USING (item_id) WHERE s.balance > 0 AND n.balance < 0 AND transfer_qty > 0
"""
