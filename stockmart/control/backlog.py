"""Load progress and run durations for every table in the ledger.

A table's high-water mark is based on batch id only. Deliveries above it are pending. Those at or
below it that the table has not logged are skipped: no regular run will ever load them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockmart.control.dependencies import primary_upstreams
from stockmart.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
)

DELIVERY_KEY = ["batch_id", "data_datetime"]


def batch_ranges(ledger_df: DataFrame) -> DataFrame:
    """Return the minimum and maximum batch id recorded by each process."""
    return ledger_df.groupBy("process").agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )


def compute_high_water_marks(
    ledger_df: DataFrame, dependencies_df: DataFrame
) -> DataFrame:
    """Return each table's last batch id as its high-water ``mark``.

    A table that has never run uses its upstream's first batch id minus 1.
    """
    ranges_df = batch_ranges(ledger_df)
    return (
        primary_upstreams(dependencies_df)
        .join(
            ranges_df.selectExpr("process AS table_name", "last_batch_id"),
            "table_name",
            "left",
        )
        .join(
            ranges_df.selectExpr("process AS upstream", "first_batch_id"),
            "upstream",
            "left",
        )
        .select(
            "table_name",
            "upstream",
            "last_batch_id",
            F.coalesce("last_batch_id", F.col("first_batch_id") - 1).alias("mark"),
        )
    )


def compute_lag_per_table(
    ledger_df: DataFrame, dependencies_df: DataFrame
) -> DataFrame:
    """Return each table's high-water mark, pending delivery count and oldest pending timestamp."""
    pending_time = F.when(F.col("batch_id") > F.col("mark"), F.col("data_datetime"))
    return (
        _upstream_deliveries(ledger_df, dependencies_df)
        .groupBy("table_name", "upstream", "last_batch_id", "mark")
        .agg(
            F.count(pending_time).alias("pending_files"),
            F.min(pending_time).alias("oldest_pending"),
        )
    )


def pending(ledger_df: DataFrame, dependencies_df: DataFrame) -> DataFrame:
    """Return each table's pending deliveries, with ``ordinal`` giving the load order."""
    ordinal = F.row_number().over(
        Window.partitionBy("table_name").orderBy(*DELIVERY_KEY)
    )
    return (
        _upstream_deliveries(ledger_df, dependencies_df)
        .filter(F.col("batch_id") > F.col("mark"))
        .select(
            "table_name",
            *DELIVERY_KEY,
            "upstream",
            ordinal.cast("bigint").alias("ordinal")
        )
    )


def skipped(ledger_df: DataFrame, dependencies_df: DataFrame) -> DataFrame:
    """Return deliveries at or below each table's high-water mark that it has not logged."""
    logged_df = ledger_df.selectExpr("process AS table_name", *DELIVERY_KEY)
    return (
        _upstream_deliveries(ledger_df, dependencies_df)
        .filter(F.col("batch_id") <= F.col("last_batch_id"))
        .join(logged_df, ["table_name", *DELIVERY_KEY], "left_anti")
        .select("table_name", *DELIVERY_KEY, "upstream", "mark")
    )


def summarize_run_times(
    ledger_df: DataFrame, cadence_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Aggregate run counts and durations per process and data day, ignoring duplicate rows."""
    duration_micros = micros_between(F.col("started_at"), F.col("ended_at"))
    return (
        ledger_df.distinct()
        .withColumn(
            "seconds", F.when(duration_micros >= 0, duration_micros / MICROS_PER_SECOND)
        )
        .groupBy("process", F.col("data_datetime").cast("date").alias("data_day"))
        .agg(
            F.count("*").alias("runs"),
            F.count_distinct(*DELIVERY_KEY).alias("files"),
            F.count("seconds").alias("timed_runs"),
            F.median("seconds").alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
            F.count_if(F.col("seconds") > cadence_seconds).alias("overruns"),
        )
    )


def _upstream_deliveries(ledger_df: DataFrame, dependencies_df: DataFrame) -> DataFrame:
    files_df = ledger_df.selectExpr("process AS upstream", *DELIVERY_KEY).distinct()
    return compute_high_water_marks(ledger_df, dependencies_df).join(
        files_df, "upstream", "left"
    )
