"""Transform the legacy extract, which has string dates and numbers and multiple rows per key."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockmart.functions.keys import UNKNOWN
from stockmart.functions.parsing import parse_compact_date, parse_integer, whole_units
from stockmart.operators.dedup import deduplicate_by_order
from stockmart.operators.skew import skew_join
from stockmart.plans.feed import within_lookback
from stockmart.plans.stock_key import with_stock_key
from stockmart.schemas import STOCK_KEY

# Sort order for deduplicating each key. Valid yyyyMMdd strings sort chronologically.
PRIORITY_ORDER = ["status_code", "zupdtime", "ingest_date"]


def add_stock_key(legacy_df: DataFrame) -> DataFrame:
    """Add the stock key columns to every row. The sequence number is null only if malformed."""
    index = F.col("zidx")
    sequence_num = F.when(index.isNull(), UNKNOWN).otherwise(parse_integer(index))
    return with_stock_key(
        legacy_df, F.col("zdc_id"), sequence_num, F.col("zsku"), F.col("zstatus")
    )


def has_malformed_index() -> Column:
    """Return true if a keyed row's sequence number could not be parsed."""
    return F.col("stock_sequence_num").isNull()


def has_malformed_value() -> Column:
    """Return true if the flags, last pick date or expiration date cannot be parsed."""
    return (
        (F.col("zflags").isNotNull() & parse_integer(F.col("zflags")).isNull())
        | parse_compact_date(F.col("zlaspitime")).isNull()
        | parse_compact_date(F.col("zexpdat")).isNull()
    )


def filter_lookback(legacy_df: DataFrame, today: date) -> DataFrame:
    """Keep rows updated within the lookback window, excluding blank and malformed dates."""
    return legacy_df.filter(
        within_lookback(parse_compact_date(F.col("zupdtime")), today)
    )


def join_status_priority(
    legacy_df: DataFrame, statuses_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the matching ``status`` and its highest ``status_code`` without duplicating rows."""
    priorities_df = (
        statuses_df.filter(F.col("status").isNotNull())
        .groupBy("status")
        .agg(
            F.max("status_code").alias("status_code"), F.col("status").alias("zstatus")
        )
    )
    return skew_join(legacy_df, priorities_df, ["zstatus"], how)


def candidates(legacy_df: DataFrame, statuses_df: DataFrame, today: date) -> DataFrame:
    """Filter by lookback window and known status, adding the stock key and ``status_code``."""
    return join_status_priority(
        add_stock_key(filter_lookback(legacy_df, today)), statuses_df
    ).drop("status")


def deduplicate_by_priority(df: DataFrame) -> DataFrame:
    """Keep each key's highest-priority row for the history load, with a ``candidates`` count."""
    return deduplicate_by_order(df, STOCK_KEY, PRIORITY_ORDER, count_as="candidates")


def get_latest_ingested(df: DataFrame) -> DataFrame:
    """Return the most recently ingested row per key, regardless of update date or priority."""
    return deduplicate_by_order(df.drop("status_code"), STOCK_KEY, ["ingest_date"])


def conform(df: DataFrame) -> DataFrame:
    """Map keyed rows to typed fact columns. Unparseable values become null and set ``malformed``."""

    def to_quantity(name: str) -> Column:
        return whole_units(F.col(name))

    def to_measurement(name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    def parse_date(name: str) -> Column:
        return parse_compact_date(F.col(name))

    is_malformed = (
        has_malformed_index() | has_malformed_value() | parse_date("zupdtime").isNull()
    )
    return df.select(
        *STOCK_KEY,
        F.col("zparna").alias("parent_name"),
        F.col("zpartyp").alias("parent_type"),
        to_quantity("zqty").alias("stock_qty"),
        to_quantity("zorgqty").alias("original_qty"),
        to_quantity("zpickqty").alias("pick_qty"),
        to_quantity("zallocqty").alias("allocation_qty"),
        parse_date("zlaspitime").alias("last_pick_datetime"),
        parse_integer(F.col("zflags")).alias("flags"),
        F.col("zlockcode").alias("lock_code"),
        F.col("zasn").alias("advanced_shipping_notice"),
        F.col("zpo").alias("purchase_order"),
        F.col("zmergrp").alias("merchandise_group"),
        F.col("zmertyp").alias("merchandise_type"),
        to_measurement("zcaseweig").alias("case_weight"),
        to_measurement("zcaseheig").alias("case_height"),
        to_measurement("zcasewid").alias("case_width"),
        to_measurement("zcaselen").alias("case_length"),
        parse_date("zexpdat").alias("expiration_datetime"),
        parse_date("zupdtime").alias("updated_datetime"),
        is_malformed.alias("malformed"),
    )
