"""DuckDB reference queries that compute the expected result of each load for the tests."""

from stockmart import schemas
from stockmart.plans.sql import (
    ACCEPTED_CTE,
    FACT_COLUMNS,
    FEED_AS_FACT,
    FILES_CTE,
    HASH_DIFFERS,
    KEY_COLUMNS,
    LEGACY_AS_FACT,
    LEGACY_DEDUP_CTE,
    SCD1_MERGE,
    STORED_CTE,
    TIMES_AS_TEXT,
    VERSIONS_CTE,
    order_descending,
    fact_rows,
    select_feed_fact_rows,
    build_merged_columns,
    build_replay_ctes,
    valid_at,
)

_HISTORY_CTE = f"""{LEGACY_DEDUP_CTE}, labelled AS (
    SELECT {LEGACY_AS_FACT}, -1::BIGINT AS batch_id, 'HANA' AS source_system_name,
        NULL AS source_filedate
    FROM winners
), fatal AS (
    SELECT 1 FROM kept WHERE stock_sequence_num IS NULL UNION SELECT 1 FROM winners WHERE bad_value
), history AS (
    SELECT {FACT_COLUMNS} FROM ({fact_rows("FROM labelled")}) WHERE NOT EXISTS (FROM fatal)
)"""

LOAD_HISTORY = f"""
WITH {_HISTORY_CTE}, {STORED_CTE}
SELECT * {TIMES_AS_TEXT} FROM (FROM history UNION ALL FROM stored WHERE EXISTS (FROM fatal))
"""

LOAD_INCREMENTAL = f"""
WITH {ACCEPTED_CTE}, {FILES_CTE}, {STORED_CTE}, delivered AS (
    SELECT {FACT_COLUMNS}, count(*) OVER (PARTITION BY {KEY_COLUMNS}) AS copies
    FROM ({select_feed_fact_rows("accepted", "first_pending")})
), incoming AS (
    SELECT {FACT_COLUMNS} FROM delivered
    WHERE NOT EXISTS (
        FROM stored old JOIN delivered new USING ({KEY_COLUMNS}) WHERE new.copies > 1 AND {HASH_DIFFERS})
)
SELECT * {TIMES_AS_TEXT} FROM (
    SELECT {build_merged_columns(HASH_DIFFERS)} FROM stored old LEFT JOIN incoming new USING ({KEY_COLUMNS})
    UNION ALL
    SELECT {FACT_COLUMNS} FROM incoming ANTI JOIN stored USING ({KEY_COLUMNS})
)
"""

PUBLISH_VIEW = f"SELECT * EXCLUDE (record_type1_hashvalue) FROM ({LOAD_INCREMENTAL})"

CATCH_UP_RESTART = SCD1_MERGE

REBUILD_FACT = f"""
WITH RECURSIVE {VERSIONS_CTE}, {FILES_CTE}, {_HISTORY_CTE}, {build_replay_ctes("history", "announced")}
SELECT * EXCLUDE (action) {TIMES_AS_TEXT} FROM replayed
"""

BACKFILL_SKIPPED_FILES = f"""
WITH {VERSIONS_CTE}, {FILES_CTE}, {STORED_CTE}, skipped AS (
    FROM announced EXCEPT FROM logged EXCEPT FROM pending
), newest AS (
    SELECT {FEED_AS_FACT} FROM versions SEMI JOIN skipped USING (batch_id, source_filedate)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {KEY_COLUMNS} ORDER BY {order_descending("updatetime", *schemas.FILE_KEY)})
), incoming AS ({fact_rows("FROM newest", greatest_keys=True)})
SELECT * {TIMES_AS_TEXT} FROM (
    SELECT {build_merged_columns("true")}, 'update' AS action FROM stored old JOIN incoming new USING ({KEY_COLUMNS})
    WHERE old.updated_datetime IS NULL OR old.updated_datetime < new.updated_datetime
    UNION ALL
    SELECT {FACT_COLUMNS}, 'insert' FROM incoming ANTI JOIN stored USING ({KEY_COLUMNS})
)
"""

SETUP_FACT_TABLE = f"""
WITH {STORED_CTE}
SELECT source_created_date::DATE AS source_created_day, count(*) AS row_count,
    coalesce(sum(stock_qty), 0)::BIGINT AS stock_qty, min(record_type1_hashvalue) AS min_hash
FROM stored GROUP BY 1
"""

READ_PARTITION_RANGE = f"""
SELECT * {TIMES_AS_TEXT} FROM fact_stock
WHERE source_created_date::DATE BETWEEN DATE '2024-01-08' AND DATE '2024-01-14'
"""

EXPIRE_PARTITIONS = """
SELECT *, DATE '2024-02-01' - source_created_day >= 2922 AS expired,
    CASE WHEN expired THEN 0 ELSE rows_before END AS rows_after
FROM (
    SELECT source_created_date::DATE AS source_created_day, count(*) AS rows_before
    FROM fact_stock GROUP BY 1
)
"""

RESTATE_SURROGATE_KEYS = f"""
SELECT * FROM (
    SELECT {KEY_COLUMNS}, distribution_center_sk AS old_site_sk,
        (SELECT coalesce(max(site_sk), -1) FROM dim_site
         WHERE {valid_at("site", "f.distribution_center_id", "f.updated_datetime")}) AS new_site_sk,
        item_sk AS old_item_sk,
        (SELECT max(dim_item.item_sk) FROM dim_item
         WHERE {valid_at("item", "f.item_id", "f.updated_datetime")}) AS new_item_sk
    FROM fact_stock f
)
WHERE old_site_sk != new_site_sk OR old_item_sk IS DISTINCT FROM new_item_sk
"""

REPAIR_DUPLICATE_KEYS = f"""
SELECT * {TIMES_AS_TEXT} FROM (
    SELECT *, count(*) OVER (PARTITION BY {KEY_COLUMNS}) - 1 AS removed_rows FROM fact_stock
    QUALIFY removed_rows > 0 AND 1 = row_number() OVER (
        PARTITION BY {KEY_COLUMNS}
        ORDER BY {order_descending("updated_datetime", "pz_updated_date", *schemas.PUBLISHED_FACT.names)})
)
"""

SERVE_SQL_CONSUMERS = f"""
SELECT request, source_created_date::DATE AS source_created_day, distribution_center_id,
    count(*) AS row_count, coalesce(sum(stock_qty), 0)::BIGINT AS stock_qty,
    max(batch_id) AS last_batch_id
FROM ({LOAD_INCREMENTAL}) JOIN (
    VALUES ('old', DATE '2016-02-02', DATE '2016-12-31'),
        ('week', DATE '2024-01-25', DATE '2024-01-31'),
        ('new', DATE '2024-01-31', DATE '9999-12-31')
) requests(request, low, high) ON source_created_date::DATE BETWEEN low AND high
GROUP BY ALL
"""

RETRACT_BATCHES = f"""
WITH {VERSIONS_CTE}, {FILES_CTE}, {STORED_CTE}, bad_batches AS (
    SELECT batch_id FROM logged WHERE source_filedate::DATE = DATE '2024-01-02'
), bad AS (
    FROM stored SEMI JOIN bad_batches USING (batch_id)
), newest AS (
    SELECT {FEED_AS_FACT} FROM versions SEMI JOIN logged USING (batch_id, source_filedate)
    WHERE batch_id NOT IN (FROM bad_batches)
    QUALIFY 1 = row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {order_descending(*schemas.FILE_KEY)})
), incoming AS ({fact_rows("FROM newest", greatest_keys=True)})
SELECT * {TIMES_AS_TEXT} FROM (
    SELECT {build_merged_columns("true")}, 'restored' AS action FROM bad old JOIN incoming new USING ({KEY_COLUMNS})
    UNION ALL
    SELECT {FACT_COLUMNS}, if(pz_created_date >= '2024-01-02', 'deleted', 'unrecoverable')
    FROM bad ANTI JOIN incoming USING ({KEY_COLUMNS})
)
"""

REPAIR_DIMENSIONS = f"""
WITH {ACCEPTED_CTE}, given(dimension, old_key, natural_id, old_from, old_to) AS (
    SELECT 'dim_site', * FROM dim_site UNION ALL SELECT 'dim_item', * FROM dim_item
), kept AS (
    FROM given WHERE natural_id IS NOT NULL AND old_from <= coalesce(old_to, old_from)
    QUALIFY old_key = max(old_key) OVER (PARTITION BY dimension, natural_id, old_from)
), mended AS (
    SELECT *, if(row_number() OVER w = 1, least(old_from, TIMESTAMP '2017-01-01'), old_from)
            AS valid_from,
        coalesce(lead(old_from) OVER w - INTERVAL 1 MICROSECOND, old_to, TIMESTAMP '2199-12-31')
            AS valid_to
    FROM kept WINDOW w AS (PARTITION BY dimension, natural_id ORDER BY old_from)
), missing(dimension, natural_id) AS (
    (SELECT 'dim_site', distribution_center_id FROM accepted
     UNION SELECT 'dim_item', item_id FROM accepted)
    EXCEPT SELECT dimension, natural_id FROM kept
)
SELECT dimension, natural_id, valid_from, valid_to, old_key, old_key AS surrogate_key,
    if(valid_from = old_from AND valid_to = old_to, 'unchanged', 'adjusted') AS action
FROM mended
UNION ALL
SELECT *, TIMESTAMP '2017-01-01', TIMESTAMP '2199-12-31', NULL,
    (SELECT greatest(max(old_key), 0) FROM given WHERE dimension = missing.dimension)
        + row_number() OVER (PARTITION BY dimension ORDER BY natural_id), 'added'
FROM missing
"""

COMPACT_FEED = f"""
WITH {FILES_CTE}, days AS (
    SELECT if(batch_id IS NULL, NULL, source_filedate::DATE) AS file_day,
        count(DISTINCT (batch_id, source_filedate)) AS files, count(*) AS row_count,
        coalesce(sum(qty), 0)::BIGINT AS qty
    FROM raw_stock GROUP BY 1
), judged AS (
    SELECT *, if(file_day IS NULL, 1, files) AS deliveries, file_day IS NOT NULL
        AND file_day NOT IN (SELECT source_filedate::DATE FROM pending) AS finished
    FROM days
)
SELECT file_day, finished, deliveries, row_count, qty,
    if(finished, least(deliveries, ceil(row_count / 1e6)::BIGINT), deliveries) AS data_files
FROM judged
"""
