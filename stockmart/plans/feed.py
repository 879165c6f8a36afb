"""Filter and deduplicate the hourly feed, and map its columns to the fact schema."""

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.functions.keys import coalesce_unknown
from stockmart.functions.times import time_literal
from stockmart.operators.dedup import deduplicate_by_order
from stockmart.operators.skew import get_salt_columns, skew_join
from stockmart.plans.stock_key import with_stock_key
from stockmart.schemas import (
    FEED,
    FILE_KEY,
    RECORD_KEY,
    STOCK_KEY,
    get_column_range,
    build_stock_schema,
)
from stockmart.sources.inputs import create_small_df

# Accepted upstream data quality flags, and the lookback window in full calendar years.
PASSING_DQ_FLAGS = ["Yes", "Warn"]
LOOKBACK_YEARS = 7

# Maps feed column names to fact column names.
FEED_TO_FACT_COLUMNS = {
    "parentname": "parent_name",
    "parenttype": "parent_type",
    "qty": "stock_qty",
    "origqty": "original_qty",
    "pickqty": "pick_qty",
    "allocqty": "allocation_qty",
    "lastpicktime": "last_pick_datetime",
    "flags": "flags",
    "lockcode": "lock_code",
    "asn": "advanced_shipping_notice",
    "po": "purchase_order",
    "merchgroup": "merchandise_group",
    "merchtype": "merchandise_type",
    "caseweight": "case_weight",
    "caseheight": "case_height",
    "casewidth": "case_width",
    "caselength": "case_length",
    "expirationdate": "expiration_datetime",
    "updatetime": "updated_datetime",
    "source_systemname": "source_system_name",
}
MEASUREMENTS = get_column_range(FEED, "caseweight", "caselength")


class FeedFile(NamedTuple):
    """Identifies one delivered feed file. Instances sort in load order."""

    batch_id: int
    file_time: datetime

    def __str__(self) -> str:
        return f"batch {self.batch_id} of {self.file_time}"


def create_files_df(spark: SparkSession, files: Sequence[FeedFile]) -> DataFrame:
    """Create a DataFrame with the ``batch_id`` and ``source_filedate`` of each file."""
    return create_small_df(spark, build_stock_schema(*FILE_KEY), files)


def list_files(file_keys_df: DataFrame) -> list[FeedFile]:
    """Collect the distinct files from (batch id, file time) rows, sorted in load order."""
    return sorted(FeedFile(*row) for row in file_keys_df.distinct().collect())


def has_file() -> Column:
    return F.col("batch_id").isNotNull() & F.col("source_filedate").isNotNull()


def passes_quality() -> Column:
    return F.col("dq_validation_flag").isin(PASSING_DQ_FLAGS)


def within_lookback(timestamp: Column, today: date) -> Column:
    """Return true for timestamps on or after 1 January seven years ago, with no upper bound."""
    return timestamp >= time_literal(date(today.year - LOOKBACK_YEARS, 1, 1))


def reject_reason(today: date) -> Column:
    """Return the reason a row is rejected, or null if it is accepted."""
    return (
        F.when(~has_file(), "no_file")
        .when(~passes_quality().eqNullSafe(True), "quality")
        .when(F.col("updatetime").isNull(), "no_update_time")
        .when(~within_lookback(F.col("updatetime"), today), "too_old")
    )


def add_stock_key(feed_df: DataFrame) -> DataFrame:
    """Add the stock key columns to every row."""
    return with_stock_key(
        feed_df,
        F.col("dc_identifier"),
        coalesce_unknown(F.col("idx")),
        F.col("sku"),
        F.col("status"),
    )


def filter_quality(feed_df: DataFrame) -> DataFrame:
    """Keep rows that passed the upstream data quality check, including those with warnings."""
    return feed_df.filter(passes_quality())


def filter_lookback(feed_df: DataFrame, today: date) -> DataFrame:
    """Keep rows updated within the lookback window. Rows with a null update time are dropped."""
    return feed_df.filter(within_lookback(F.col("updatetime"), today))


def accepted(feed_df: DataFrame, today: date) -> DataFrame:
    """Return the accepted rows with their stock key. All filters are pushed down to the scan."""
    return add_stock_key(
        filter_lookback(filter_quality(feed_df.filter(has_file())), today)
    )


def get_rejected_rows(feed_df: DataFrame, today: date) -> DataFrame:
    """Return the rejected rows, each with the first ``reason`` that applies."""
    return feed_df.withColumn("reason", reject_reason(today)).filter(
        F.col("reason").isNotNull()
    )


def count_rows_per_file(feed_df: DataFrame, today: date) -> DataFrame:
    """Count ``feed_rows`` and ``accepted_rows`` for each file."""
    return (
        feed_df.filter(has_file())
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("feed_rows"),
            F.count_if(reject_reason(today).isNull()).alias("accepted_rows"),
        )
    )


def filter_by_files(df: DataFrame, files: Sequence[FeedFile]) -> DataFrame:
    """Keep rows that belong to the given files."""
    if not files:
        return df.filter(F.lit(False))
    # The range filter is pushed down to prune the partitions and row groups of other batches.
    in_range_df = df.filter(
        F.col("batch_id").between(min(files).batch_id, max(files).batch_id)
    )
    if len(files) == 1:
        return in_range_df.filter(
            F.col("source_filedate") == time_literal(files[0].file_time)
        )
    files_df = F.broadcast(create_files_df(df.sparkSession, files))
    return skew_join(in_range_df, files_df, FILE_KEY, "left_semi")


def drop_payload_after_qty(df: DataFrame) -> DataFrame:
    """Drop the payload columns after ``qty``, for jobs that do not need them.

    Deduplication breaks ties from left to right, so results for the other columns are unchanged.
    """
    return df.drop(
        *get_column_range(FEED, "origqty", "expirationdate"),
        "source_systemname",
        "dq_validation_flag",
    )


def versions(df: DataFrame) -> DataFrame:
    """Deduplicate accepted rows by stock key and file, keeping the most recently ingested."""
    return deduplicate_by_order(
        df, [*STOCK_KEY, *FILE_KEY, *get_salt_columns(df)], ["ingest_date"]
    )


def readings(df: DataFrame, per: str = "updatetime") -> DataFrame:
    """Deduplicate accepted rows by record key and update time, keeping the last delivered.

    If ``per`` is a coarser-grained column, keep only the latest reading for each of its values.
    """
    # Break ties on the raw status rather than the normalized one.
    raw_cols = [name for name in FEED.names if name in df.columns]
    return deduplicate_by_order(
        df, [*RECORD_KEY, per], ["updatetime", *FILE_KEY, "ingest_date", *raw_cols]
    )


def get_latest_delivered(df: DataFrame) -> DataFrame:
    """Return each stock key's latest accepted row by file time, regardless of update time."""
    return deduplicate_by_order(df, STOCK_KEY, ["source_filedate", "ingest_date"])


def conform(df: DataFrame) -> DataFrame:
    """Map keyed rows to fact column names, keeping the file key. Null measurements become 0.0."""
    filled_df = df.withColumns(
        {name: F.coalesce(name, F.lit(0.0)) for name in MEASUREMENTS}
    )
    rename_exprs = [
        f"{name} AS {fact_name}" for name, fact_name in FEED_TO_FACT_COLUMNS.items()
    ]
    return filled_df.selectExpr(
        *STOCK_KEY, *rename_exprs, *FILE_KEY, *get_salt_columns(df)
    )
