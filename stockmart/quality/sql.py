"""DuckDB SQL reference implementations of the data quality checks, used by the tests."""

from stockmart import schemas
from stockmart.plans.sql import (
    ACCEPTED_CTE,
    FILES_CTE,
    IS_ACCEPTED,
    KEY_COLUMNS,
    KEYED_FEED_CTE,
    LEGACY_DEDUP_CTE,
    PAYLOAD_COLUMNS,
    RECORD_KEY_COLUMNS,
    STORED_CTE,
    VERSIONS_CTE,
    select_feed_fact_rows,
    valid_at,
)

QUARANTINE_FEED_REJECTS = f"""
SELECT *, CASE WHEN batch_id IS NULL OR source_filedate IS NULL THEN 'no_file'
    WHEN coalesce(dq_validation_flag, '') NOT IN ('Yes', 'Warn') THEN 'quality'
    WHEN updatetime IS NULL THEN 'no_update_time'
    ELSE 'too_old' END AS reason
FROM raw_stock WHERE NOT {IS_ACCEPTED}
"""

REPEATED_KEYS_IN_FILE = f"""
WITH {ACCEPTED_CTE}
SELECT batch_id, source_filedate, {KEY_COLUMNS}, count(*) AS row_count,
    count(DISTINCT ({PAYLOAD_COLUMNS})) AS payloads, min(qty) AS min_qty, max(qty) AS max_qty
FROM accepted GROUP BY ALL HAVING count(*) > 1
"""

KEY_SPELLING_REPORT = f"""
WITH {KEYED_FEED_CTE}, cleaned (field, raw_value, clean_value) AS (
    SELECT 'dc_identifier', dc_identifier, distribution_center_id FROM keyed_feed
    UNION ALL SELECT 'sku', sku, item_id FROM keyed_feed
    UNION ALL SELECT 'status', status, stock_status FROM keyed_feed
)
SELECT field, raw_value, clean_value,
    count(*) OVER (PARTITION BY field, clean_value) AS spellings, count(*) AS row_count
FROM cleaned GROUP BY 1, 2, 3
QUALIFY spellings > 1 OR raw_value IS DISTINCT FROM clean_value
"""


def _build_profile_query(column: str) -> str:
    string_aggs = f"count(*) FILTER ({column} = ''), max(length({column}))"
    is_string = schemas.FEED[column].dataType == schemas.STRING
    return f"""SELECT source_filedate::DATE, '{column}', count(*), count(*) - count({column}),
        count(DISTINCT {column}), {string_aggs if is_string else "NULL, NULL"} FROM raw_stock GROUP BY 1"""


FEED_COLUMN_PROFILE = f"""
SELECT * FROM ({" UNION ALL ".join(map(_build_profile_query, schemas.FEED.names))})
AS profile (file_day, column_name, row_count, null_rows, distinct_values, empty_rows, max_length)
"""

ARRIVAL_LATENESS = f"""
WITH {ACCEPTED_CTE}, delays AS (
    SELECT distribution_center_id, min(source_filedate) - updatetime AS delay
    FROM accepted GROUP BY {KEY_COLUMNS}, updatetime
)
SELECT distribution_center_id,
    CASE WHEN delay < INTERVAL 0 HOUR THEN 'future' WHEN delay <= INTERVAL 1 HOUR THEN 'hour'
        WHEN delay <= INTERVAL 24 HOUR THEN 'day' WHEN delay <= INTERVAL 168 HOUR THEN 'week'
        ELSE 'older' END AS band,
    count(*) AS updates,
    count(*) / sum(count(*)) OVER (PARTITION BY distribution_center_id) AS share
FROM delays GROUP BY 1, 2
"""

LEGACY_PREFLIGHT = f"""
WITH {LEGACY_DEDUP_CTE}, outcomes AS (
    SELECT distribution_center_id,
        CASE WHEN ltrim(coalesce(zupdtime, ''), '0') = '' THEN 'blank_date'
            WHEN updated IS NULL THEN 'malformed_date'
            WHEN updated < TIMESTAMP '2017-01-01' THEN 'too_old'
            WHEN NOT listed THEN 'unlisted_status'
            WHEN stock_sequence_num IS NULL THEN 'malformed_index' END AS outcome
    FROM keyed_legacy WHERE outcome IS NOT NULL
    UNION ALL
    SELECT distribution_center_id, CASE WHEN place > 1 THEN 'superseded'
        WHEN bad_value THEN 'malformed_value' ELSE 'loadable' END
    FROM ranked
)
SELECT distribution_center_id, outcome, count(*) AS row_count,
    outcome IN ('malformed_index', 'malformed_value') AS fatal
FROM outcomes GROUP BY 1, 2
"""

RECONCILE_LEGACY_WITH_FACT = f"""
WITH {LEGACY_DEDUP_CTE}, verdicts AS (
    SELECT distribution_center_id,
        CASE WHEN count(batch_id) = 0 THEN 'missing'
            WHEN bool_or(updated_datetime::DATE > updated::DATE) THEN 'newer'
            WHEN bool_or(stock_qty IS NOT DISTINCT FROM round(zqty)) THEN 'equal'
            ELSE 'differing' END AS verdict
    FROM winners LEFT JOIN fact_stock USING ({KEY_COLUMNS}) GROUP BY {KEY_COLUMNS}
)
SELECT distribution_center_id, count(*) AS legacy_keys,
    count(*) FILTER (verdict = 'missing') AS missing_keys,
    count(*) FILTER (verdict = 'newer') AS newer_keys,
    count(*) FILTER (verdict = 'equal') AS equal_keys,
    count(*) FILTER (verdict = 'differing') AS differing_keys
FROM verdicts GROUP BY 1
"""

DIMENSION_INTERVAL_AUDIT = """
WITH listed (dimension, surrogate_key, natural_id, starts, ends) AS (
    SELECT 'dim_site', * FROM dim_site UNION ALL SELECT 'dim_item', * FROM dim_item
), marked AS (
    SELECT *, NOT coalesce(natural_id IS NOT NULL AND starts <= ends, false) AS unusable FROM listed
)
SELECT a.dimension, a.surrogate_key, a.natural_id, a.unusable,
    count(*) FILTER (b.starts <= a.ends AND a.starts <= b.ends) AS overlap_count,
    coalesce(
        bool_and(b.ends < a.starts - INTERVAL 1 MICROSECOND) FILTER (b.starts < a.starts), false
    ) AS gap_before
FROM marked a LEFT JOIN marked b
    ON a.dimension = b.dimension AND a.natural_id = b.natural_id
    AND a.surrogate_key != b.surrogate_key AND NOT a.unusable AND NOT b.unusable
GROUP BY 1, 2, 3, 4
HAVING a.unusable OR overlap_count > 0 OR gap_before
"""


def _build_lookup_query(dimension: str, natural_id: str) -> str:
    return f"""SELECT 'dim_{dimension}' AS dimension, a.{natural_id} AS natural_id, updatetime,
        EXISTS (FROM dim_{dimension} d WHERE d.{dimension}_id = a.{natural_id}) AS known,
        (SELECT count(*) FROM dim_{dimension}
         WHERE {valid_at(dimension, f"a.{natural_id}", "a.updatetime")}) AS matches
    FROM accepted a"""


LOOKUP_MISS_REPORT = f"""
WITH {ACCEPTED_CTE}
SELECT dimension, natural_id,
    CASE WHEN NOT known THEN 'unknown_id' WHEN matches = 0 THEN 'not_valid' ELSE 'ambiguous' END
        AS reason,
    count(*) AS row_count, min(updatetime) AS first_seen, max(updatetime) AS last_seen
FROM ({_build_lookup_query("site", "distribution_center_id")} UNION ALL {_build_lookup_query("item", "item_id")})
WHERE matches != 1 GROUP BY 1, 2, 3
"""


def _build_orphan_condition(
    datetime_part: str, surrogate_key: str, dimension: str
) -> str:
    foreign_keys = [
        f"{role}_{datetime_part}_sk" for role in ("last_pick", "expiration", "updated")
    ]
    return " OR ".join(
        f"({column} IS NOT NULL AND {column} NOT IN (SELECT {surrogate_key} FROM {dimension}))"
        for column in foreign_keys
    )


FACT_INTEGRITY_AUDIT = f"""
SELECT distribution_center_id, count(*) AS row_count, count(*) FILTER (copies > 1) AS repeated_key,
    count(*) FILTER (stock_status NOT IN ('Active', 'Reserve', 'On Way', 'Problem')) AS bad_status,
    count(*) FILTER (parent_type NOT IN ('PL', 'RC', 'TT')) AS bad_parent_type,
    count(*) FILTER (distribution_center_sk = -1 OR item_sk IS NULL) AS unresolved,
    count(*) FILTER (distribution_center_sk NOT IN (SELECT site_sk FROM dim_site UNION SELECT -1))
        AS orphan_site,
    count(item_sk) FILTER (item_sk NOT IN (SELECT item_sk FROM dim_item)) AS orphan_item,
    count(*) FILTER ({_build_orphan_condition("date", "calendar_sk", "dim_calendar")}) AS orphan_date,
    count(*) FILTER ({_build_orphan_condition("time", "time_sk", "dim_time")}) AS orphan_time
FROM (SELECT *, count(*) OVER (PARTITION BY {KEY_COLUMNS}) AS copies FROM fact_stock)
GROUP BY 1
"""

SUPERSEDED_STATUS_ROWS = f"""
SELECT {KEY_COLUMNS}, stock_qty, updated_datetime,
    first_value(stock_status) OVER newest_first AS latest_status,
    first_value(updated_datetime) OVER newest_first AS latest_datetime
FROM fact_stock WHERE updated_datetime IS NOT NULL
WINDOW newest_first AS (PARTITION BY {RECORD_KEY_COLUMNS} ORDER BY updated_datetime DESC, stock_status DESC)
QUALIFY stock_status != latest_status AND updated_datetime < latest_datetime
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN old.{name} IS DISTINCT FROM new.{name} THEN '{name}' END"
    for name in schemas.TRACKED_COLUMNS
)

HASH_BLIND_CHANGES = f"""
WITH {VERSIONS_CTE}, {FILES_CTE}, {STORED_CTE}
SELECT new.batch_id, source_filedate, {KEY_COLUMNS}, old.stock_qty AS stored_qty, new.stock_qty AS new_qty,
    concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns
FROM ({select_feed_fact_rows("versions", "pending")}) new
JOIN stored old USING ({KEY_COLUMNS}, record_type1_hashvalue)
WHERE changed_columns != ''
"""

RECONCILE_FEED_WITH_LEDGER = f"""
WITH {FILES_CTE}, sizes AS (
    SELECT batch_id, source_filedate, count(*) AS sent, count(*) FILTER ({IS_ACCEPTED}) AS taken
    FROM raw_stock WHERE batch_id IS NOT NULL AND source_filedate IS NOT NULL GROUP BY 1, 2
), files AS (
    FROM announced UNION FROM logged UNION SELECT batch_id, source_filedate FROM sizes
)
SELECT batch_id, source_filedate,
    coalesce(sent, 0) AS feed_rows, coalesce(taken, 0) AS accepted_rows,
    CASE WHEN (batch_id, source_filedate) IN (FROM logged) THEN 'loaded'
        WHEN (batch_id, source_filedate) NOT IN (FROM announced) THEN 'unannounced'
        WHEN (batch_id, source_filedate) IN (FROM pending) THEN 'pending'
        ELSE 'skipped' END AS state
FROM files LEFT JOIN sizes USING (batch_id, source_filedate)
"""

RECONCILE_FACT_WITH_FEED = f"""
WITH {VERSIONS_CTE}, {FILES_CTE}, expected AS (
    SELECT {KEY_COLUMNS}, qty AS feed_qty, updatetime AS feed_time
    FROM versions SEMI JOIN logged USING (batch_id, source_filedate)
    QUALIFY 1 = row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_id DESC, source_filedate DESC)
), paired AS (
    SELECT *, count(batch_id) OVER (PARTITION BY {KEY_COLUMNS}) AS copies
    FROM expected LEFT JOIN fact_stock USING ({KEY_COLUMNS})
)
SELECT DISTINCT {KEY_COLUMNS},
    CASE copies WHEN 0 THEN 'missing' WHEN 1 THEN 'differs' ELSE 'repeated' END AS finding,
    feed_qty, feed_time, CASE copies WHEN 1 THEN stock_qty END AS fact_qty,
    CASE copies WHEN 1 THEN updated_datetime END AS fact_time
FROM paired
WHERE copies != 1 OR stock_qty IS DISTINCT FROM feed_qty
    OR updated_datetime IS DISTINCT FROM feed_time
"""
