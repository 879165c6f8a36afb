"""Reference DuckDB SQL for the load steps, over views named after the input tables.

The statements are written for clarity, not speed, and share no logic with the Spark code. The
tests compare the two. The first half of the module defines CTEs that other packages reuse.
"""

from stockmart import schemas

KEY_COLUMNS = ", ".join(schemas.STOCK_KEY)
RECORD_KEY_COLUMNS = ", ".join(schemas.RECORD_KEY)
PAYLOAD_COLUMNS = ", ".join(schemas.FEED_PAYLOAD)
FACT_COLUMNS = ", ".join(schemas.FACT.names)


def order_descending(*columns: str) -> str:
    """Build an ``ORDER BY`` list that sorts each column descending, with nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns)


def format_timestamp(column: str) -> str:
    return f"strftime({column}, '%Y-%m-%d %H:%M:%S.%f') AS {column}"


def _normalize_center(column: str) -> str:
    return f"coalesce(lpad({column}, 4, '0'), 'Not Applicable')"


def _normalize_code(column: str) -> str:
    return f"CASE WHEN regexp_matches({column}, '[^0]') THEN {column} ELSE 'Not Applicable' END"


def _parse_integer(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+') THEN try_cast({column} AS BIGINT) END"


def _parse_date(column: str) -> str:
    return f"""CASE
        WHEN regexp_full_match(coalesce({column}, ''), '0*') THEN TIMESTAMP '0001-01-01'
        WHEN regexp_full_match({column}, '[0-9]{{8}}') AND {column} >= '0001'
            THEN try_strptime({column}, '%Y%m%d') END"""


def _format_hash_input(column: str) -> str:
    if schemas.FACT[column].dataType != schemas.DOUBLE:
        return f"coalesce({column}::VARCHAR, '~|*')"
    shortest_repr = f"""list_filter(
        list_transform(range(1, 17), lambda digits: printf('%.' || digits || 'e', {column})),
        lambda text: text::DOUBLE = {column})[1]"""
    return f"""CASE
        WHEN {column} IS NULL THEN '~|*'
        WHEN isnan({column}) THEN 'NaN'
        WHEN isinf({column}) THEN replace({column}::VARCHAR, 'inf', 'Infinity')
        WHEN {column} = 0 OR (abs({column}) >= 0.001 AND abs({column}) < 1e7) THEN {column}::VARCHAR
        ELSE regexp_replace({shortest_repr}, 'e[+]?(-?)0*', 'E\\1') END"""


ROW_HASH_EXPR = (
    f"sha256({' || '.join(map(_format_hash_input, schemas.TRACKED_COLUMNS))})"
)
TIMES_AS_TEXT = f"REPLACE ({format_timestamp('last_pick_datetime')}, {format_timestamp('expiration_datetime')})"

IS_ACCEPTED = """coalesce(
    dq_validation_flag IN ('Yes', 'Warn') AND updatetime >= TIMESTAMP '2017-01-01'
    AND batch_id IS NOT NULL AND source_filedate IS NOT NULL, false)"""

KEYED_FEED_CTE = f"""keyed_feed AS (
    SELECT {_normalize_center("dc_identifier")} AS distribution_center_id,
        coalesce(idx, -1) AS stock_sequence_num,
        {_normalize_code("sku")} AS item_id, {_normalize_code("status")} AS stock_status, *
    FROM raw_stock
)"""

ACCEPTED_CTE = (
    f"{KEYED_FEED_CTE}, accepted AS (SELECT * FROM keyed_feed WHERE {IS_ACCEPTED})"
)

VERSIONS_CTE = f"""{ACCEPTED_CTE}, versions AS (
    SELECT * FROM accepted
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {KEY_COLUMNS}, batch_id, source_filedate
        ORDER BY {order_descending("ingest_date", *schemas.FEED.names)})
)"""

READINGS_CTE = f"""{ACCEPTED_CTE}, readings AS (
    SELECT * FROM accepted
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {RECORD_KEY_COLUMNS}, updatetime
        ORDER BY {order_descending(*schemas.FILE_KEY, "ingest_date", *schemas.FEED.names)})
)"""

FILES_CTE = """announced AS (
    SELECT DISTINCT batch_id, data_datetime AS source_filedate
    FROM process_tracker WHERE process = 'raw_stock'
), logged AS (
    SELECT DISTINCT batch_id, data_datetime AS source_filedate
    FROM process_tracker WHERE process = 'fact_stock'
), pending AS (
    SELECT * FROM announced WHERE batch_id > ALL (SELECT batch_id FROM logged)
), first_pending AS (
    SELECT * FROM pending ORDER BY batch_id, source_filedate LIMIT 1
)"""

STORED_CTE = f"""stored AS (
    SELECT {FACT_COLUMNS} FROM (SELECT *, {ROW_HASH_EXPR} AS record_type1_hashvalue FROM fact_stock)
)"""

KEYED_LEGACY_CTE = f"""keyed_legacy AS (
    SELECT {_normalize_center("zdc_id")} AS distribution_center_id,
        CASE WHEN zidx IS NULL THEN -1 ELSE {_parse_integer("zidx")} END AS stock_sequence_num,
        {_normalize_code("zsku")} AS item_id, {_normalize_code("zstatus")} AS stock_status, *,
        (SELECT max(status_code) FROM stock_status WHERE status = zstatus) AS status_code,
        EXISTS (FROM stock_status WHERE status = zstatus) AS listed,
        {_parse_date("zlaspitime")} AS picked, {_parse_date("zexpdat")} AS expires,
        {_parse_date("zupdtime")} AS updated, {_parse_integer("zflags")} AS flag_bits,
        picked IS NULL OR expires IS NULL OR (zflags IS NOT NULL AND flag_bits IS NULL) AS bad_value
    FROM legacy_stock
)"""

LEGACY_DEDUP_CTE = f"""{KEYED_LEGACY_CTE}, kept AS (
    SELECT * FROM keyed_legacy WHERE updated >= TIMESTAMP '2017-01-01' AND listed
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY {KEY_COLUMNS}) AS candidates,
        row_number() OVER (
            PARTITION BY {KEY_COLUMNS}
            ORDER BY {order_descending("status_code", "updated", "ingest_date", *schemas.LEGACY.names)}
        ) AS place
    FROM kept WHERE stock_sequence_num IS NOT NULL
), winners AS (SELECT * FROM ranked WHERE place = 1)"""

FEED_AS_FACT = f"""{KEY_COLUMNS}, parentname AS parent_name, parenttype AS parent_type, qty AS stock_qty,
    origqty AS original_qty, pickqty AS pick_qty, allocqty AS allocation_qty,
    lastpicktime AS last_pick_datetime, flags, lockcode AS lock_code,
    asn AS advanced_shipping_notice, po AS purchase_order, merchgroup AS merchandise_group,
    merchtype AS merchandise_type, coalesce(caseweight, 0) AS case_weight,
    coalesce(caseheight, 0) AS case_height, coalesce(casewidth, 0) AS case_width,
    coalesce(caselength, 0) AS case_length, expirationdate AS expiration_datetime,
    updatetime AS updated_datetime, source_systemname AS source_system_name, batch_id,
    source_filedate"""

LEGACY_AS_FACT = f"""{KEY_COLUMNS}, zparna AS parent_name, zpartyp AS parent_type,
    round(zqty)::BIGINT AS stock_qty, round(zorgqty)::BIGINT AS original_qty,
    round(zpickqty)::BIGINT AS pick_qty, round(zallocqty)::BIGINT AS allocation_qty,
    picked AS last_pick_datetime, flag_bits AS flags, zlockcode AS lock_code,
    zasn AS advanced_shipping_notice, zpo AS purchase_order, zmergrp AS merchandise_group,
    zmertyp AS merchandise_type, coalesce(zcaseweig, 0)::DOUBLE AS case_weight,
    coalesce(zcaseheig, 0)::DOUBLE AS case_height, coalesce(zcasewid, 0)::DOUBLE AS case_width,
    coalesce(zcaselen, 0)::DOUBLE AS case_length, expires AS expiration_datetime,
    updated AS updated_datetime"""


def valid_at(dimension: str, natural_key_col: str, time_col: str) -> str:
    """Build the point-in-time join condition for the 'site' or 'item' dimension."""
    table = f"dim_{dimension}"
    return f"""{table}.{dimension}_id = {natural_key_col}
        AND {time_col} BETWEEN {table}.record_eff_start_dttm AND {table}.record_eff_end_dttm"""


def fact_rows(conformed_sql: str, greatest_keys: bool = False) -> str:
    """Build a query that maps conformed rows to the fact columns plus ``source_filedate``."""
    agg_func = "max" if greatest_keys else ""
    calendar_keys = "".join(
        f"""(SELECT calendar_sk FROM dim_calendar WHERE day_date = {role}_datetime::DATE)
                AS {role}_date_sk,
            (SELECT time_sk FROM dim_time WHERE time_12 = strftime({role}_datetime, '%I:%M:%S %p'))
                AS {role}_time_sk,"""
        for role in ("last_pick", "expiration", "updated")
    )
    return f"""SELECT {FACT_COLUMNS}, source_filedate FROM (
        SELECT *, {ROW_HASH_EXPR} AS record_type1_hashvalue FROM (
            SELECT c.*, coalesce(site.sk, -1) AS distribution_center_sk, item.sk AS item_sk,
                {calendar_keys}
                updated_datetime AS source_created_date, updated_datetime AS source_updated_date,
                NULL::VARCHAR AS source_created_by, NULL::VARCHAR AS source_updated_by,
                TIMESTAMP '2024-02-01' AS pz_created_date,
                TIMESTAMP '2024-02-01' AS pz_updated_date,
                'loader' AS pz_created_by, 'loader' AS pz_updated_by
            FROM ({conformed_sql}) c
            LEFT JOIN LATERAL (
                SELECT {agg_func}(site_sk) AS sk FROM dim_site
                WHERE {valid_at("site", "c.distribution_center_id", "c.updated_datetime")}
            ) site ON true
            LEFT JOIN LATERAL (
                SELECT {agg_func}(dim_item.item_sk) AS sk FROM dim_item
                WHERE {valid_at("item", "c.item_id", "c.updated_datetime")}
            ) item ON true))"""


def select_feed_fact_rows(source_cte: str, files: str) -> str:
    """Build a query for the given files' fact rows from the 'accepted' or 'versions' CTE."""
    conformed_sql = f"""SELECT {FEED_AS_FACT} FROM {source_cte}
        SEMI JOIN {files} AS files USING (batch_id, source_filedate)"""
    return fact_rows(conformed_sql, greatest_keys=source_cte == "versions")


HASH_DIFFERS = "old.record_type1_hashvalue != new.record_type1_hashvalue"


def build_merged_columns(condition: str) -> str:
    """Build the select list that merges row ``new`` into row ``old`` when ``condition`` holds."""
    return ", ".join(
        (
            f"old.{name}"
            if name in schemas.INSERT_ONLY_COLUMNS
            else f"CASE WHEN {condition} THEN new.{name} ELSE old.{name} END AS {name}"
        )
        for name in schemas.FACT.names
    )


def build_replay_ctes(target: str, files: str) -> str:
    """Build recursive CTEs that merge each key's versions into ``target`` in load order."""
    return f"""numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_id, source_filedate) AS step
        FROM ({select_feed_fact_rows("versions", files)})
    ), states AS (
        (SELECT {FACT_COLUMNS}, 0::BIGINT AS step, 'unchanged' AS action FROM {target}
         UNION ALL
         SELECT {FACT_COLUMNS}, step, 'insert'
         FROM numbered ANTI JOIN {target} USING ({KEY_COLUMNS}) WHERE step = 1)
        UNION ALL
        SELECT {build_merged_columns(HASH_DIFFERS)}, new.step,
            CASE WHEN action = 'unchanged' AND {HASH_DIFFERS} THEN 'update' ELSE action END
        FROM states old JOIN numbered new USING ({KEY_COLUMNS}) WHERE new.step = old.step + 1
    ), replayed AS (
        SELECT * EXCLUDE (step) FROM states QUALIFY step = max(step) OVER (PARTITION BY {KEY_COLUMNS})
    )"""


FILTER_QUALITY = "SELECT * FROM raw_stock WHERE dq_validation_flag IN ('Yes', 'Warn')"

FILTER_LOOKBACK = "SELECT * FROM raw_stock WHERE year(updatetime) >= 2017"

FILTER_LEGACY_LOOKBACK = (
    f"SELECT * FROM legacy_stock WHERE year({_parse_date('zupdtime')}) >= 2017"
)

JOIN_STATUS_PRIORITY = f"""
WITH {KEYED_LEGACY_CTE}
SELECT {", ".join(schemas.LEGACY.names)}, status_code FROM keyed_legacy WHERE listed
"""

CONFORM_RAW = f"WITH {ACCEPTED_CTE} SELECT * {TIMES_AS_TEXT} FROM (SELECT {FEED_AS_FACT} FROM accepted)"

CONFORM_LEGACY = f"""
WITH {KEYED_LEGACY_CTE}, conformed AS (
    SELECT {LEGACY_AS_FACT}, bad_value OR updated IS NULL OR stock_sequence_num IS NULL AS malformed
    FROM keyed_legacy
)
SELECT * REPLACE ({format_timestamp("updated_datetime")}) FROM (SELECT * {TIMES_AS_TEXT} FROM conformed)
"""

LOOKUP_SURROGATE_KEYS = f"""
WITH {ACCEPTED_CTE}
SELECT {KEY_COLUMNS}, updated_datetime AS updatetime, distribution_center_sk, item_sk, last_pick_date_sk,
    last_pick_time_sk, expiration_date_sk, expiration_time_sk, updated_date_sk, updated_time_sk
FROM ({fact_rows(f"SELECT {FEED_AS_FACT} FROM accepted")})
"""

ROW_HASH = f"WITH {STORED_CTE} SELECT {KEY_COLUMNS}, record_type1_hashvalue FROM stored"

DEDUP_LATEST_FILE = f"""
WITH {ACCEPTED_CTE}
SELECT * FROM accepted
QUALIFY 1 = row_number() OVER (
    PARTITION BY {KEY_COLUMNS} ORDER BY {order_descending("source_filedate", "ingest_date", *schemas.FEED.names)})
"""

DEDUP_BY_PRIORITY = f"""
WITH {LEGACY_DEDUP_CTE}
SELECT {KEY_COLUMNS}, {", ".join(schemas.LEGACY.names)}, status_code, candidates FROM winners
"""

DEDUP_LATEST_INGEST = f"""
WITH {LEGACY_DEDUP_CTE}
SELECT {KEY_COLUMNS}, {", ".join(schemas.LEGACY.names)} FROM ranked
QUALIFY 1 = row_number() OVER (
    PARTITION BY {KEY_COLUMNS} ORDER BY {order_descending("ingest_date", *schemas.LEGACY.names)})
"""

PREPARE_BATCH = f"""
WITH {ACCEPTED_CTE}, {FILES_CTE} SELECT * {TIMES_AS_TEXT} FROM ({select_feed_fact_rows("accepted", "pending")})
"""

SCD1_MERGE = f"""
WITH RECURSIVE {VERSIONS_CTE}, {FILES_CTE}, {STORED_CTE}, {build_replay_ctes("stored", "pending")}
SELECT * EXCLUDE (action) {TIMES_AS_TEXT} FROM replayed
"""

MERGE_INSERTS = f"{SCD1_MERGE} WHERE action = 'insert'"

MERGE_UPDATES = f"{SCD1_MERGE} WHERE action = 'update'"

CLASSIFY_CHANGES = f"""
WITH {ACCEPTED_CTE}, {FILES_CTE}, {STORED_CTE}, incoming AS (
    SELECT batch_id, source_filedate, {KEY_COLUMNS}, list(record_type1_hashvalue) AS new_hashes
    FROM ({select_feed_fact_rows("accepted", "pending")}) GROUP BY ALL
), held AS (
    SELECT {KEY_COLUMNS}, list(record_type1_hashvalue) AS stored_hashes FROM stored GROUP BY ALL
)
SELECT batch_id, source_filedate, {KEY_COLUMNS},
    len(new_hashes) AS new_rows, coalesce(len(stored_hashes), 0) AS stored_rows,
    CASE WHEN stored_rows = 0 THEN 'insert'
        WHEN list_unique(new_hashes || stored_hashes) = 1 THEN 'unchanged'
        WHEN new_rows = 1 THEN 'update'
        ELSE 'conflict' END AS action
FROM incoming LEFT JOIN held USING ({KEY_COLUMNS})
"""
