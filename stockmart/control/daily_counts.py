"""Maintain the fact table's daily row counts and monitor the counts of all tables."""

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockmart.functions.times import date_literal, time_literal
from stockmart.plans.feed import FeedFile
from stockmart.schemas import FACT_NAME
from stockmart.sources.inputs import create_small_df
from stockmart.sources.tables import DatePartitionedTable
from stockmart.sources.warehouse import Warehouse

DATASET = "supply"
TABLE_KEY = ["dataset", "table_name"]
BASELINE_DAYS = 7
ALERT_FACTOR = 2.0
ALERT_HOUR = 23


def get_file_dates(files: Sequence[FeedFile]) -> set[date]:
    return {file.file_time.date() for file in files}


def count_rows_per_day(fact_df: DataFrame, days: Collection[date]) -> Counter[date]:
    """Count rows last updated on each given day. The date range is pushed down to the scan."""
    counts = dict(_count_updates(fact_df, days).collect())
    return Counter({day: counts.get(day, 0) for day in days})


def count_rows_per_partition(
    table: DatePartitionedTable, df: DataFrame, days: Collection[date]
) -> defaultdict[date, Counter[date]]:
    """Count rows per partition and update day, so partitions can be recounted independently."""
    counts = defaultdict(Counter)
    for partition, day, count in _count_updates(
        df, days, table.partition_value()
    ).collect():
        counts[partition][day] = count
    return counts


def _count_updates(
    fact_df: DataFrame, days: Collection[date], *group_cols: Column
) -> DataFrame:
    updated = F.col("source_updated_date")
    end = max(days) + timedelta(days=1)
    range_df = fact_df.filter(
        (updated >= time_literal(min(days))) & (updated < time_literal(end))
    )
    return range_df.groupBy(*group_cols, updated.cast("date")).count()


def upsert_counts(
    tracker: DatePartitionedTable, counts: Mapping[date, int], dataset: str = DATASET
) -> None:
    """Upsert the fact table's row counts, replacing existing counts for the same days."""
    rows = [(dataset, FACT_NAME, day, count) for day, count in counts.items()]
    is_replaced = (
        (F.col("dataset") == dataset)
        & (F.col("table_name") == FACT_NAME)
        & F.col("count_day").isin(*map(date_literal, counts))
    )
    existing_df = tracker.read_partitions({day.replace(day=1) for day in counts})
    unchanged_df = existing_df.filter(~is_replaced.eqNullSafe(True))
    tracker.rewrite(
        unchanged_df.union(create_small_df(tracker.spark, tracker.schema, rows))
    )


def refresh(
    tracker: DatePartitionedTable,
    fact_df: DataFrame,
    files: Sequence[FeedFile],
    dataset: str = DATASET,
) -> None:
    """Upsert the number of fact rows last updated on each file's date, including zero counts."""
    if files:
        upsert_counts(
            tracker, count_rows_per_day(fact_df, get_file_dates(files)), dataset
        )


def evaluate_daily_counts(tracker_df: DataFrame, day: date) -> DataFrame:
    """Compare each table's row count for ``day`` with the median of the previous seven days."""
    days_ago = F.datediff(date_literal(day), "count_day")
    row_count = F.col("row_count")
    return (
        tracker_df.filter(days_ago >= 0)
        .groupBy(*TABLE_KEY, "count_day")
        .agg(F.max(row_count).alias("row_count"))
        .groupBy(*TABLE_KEY)
        .agg(
            date_literal(day).alias("count_day"),
            F.max(F.when(days_ago == 0, row_count)).alias("row_count"),
            F.median(F.when(days_ago.between(1, BASELINE_DAYS), row_count)).alias(
                "baseline"
            ),
        )
        .withColumn("verdict", _classify_count(ALERT_FACTOR).otherwise("ok"))
    )


def check_day(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Check today's row counts in the live tracker and return a verdict per table.

    During the last hour of the day, verdicts other than 'ok' overwrite that day's partition of
    ``count_alerts``.
    """
    results_df = evaluate_daily_counts(warehouse.daily_counts.read(), now.date())
    if now.hour == ALERT_HOUR:
        schema = results_df.schema.toNullable()
        table = warehouse.table(
            DatePartitionedTable, "count_alerts", schema, dated_by="count_day"
        )
        alerts_df = results_df.filter(F.col("verdict") != "ok")
        if alerts_df.isEmpty():
            table.drop_partitions([now.date()])
        else:
            table.rewrite(alerts_df)
    return results_df


def _classify_count(factor: float) -> Column:
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    return (
        F.when(row_count.isNull(), "missing")
        .when(row_count < baseline / factor, "drop")
        .when(row_count > baseline * factor, "spike")
    )


def find_count_alerts(
    tracker_df: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    factor: float = ALERT_FACTOR,
) -> DataFrame:
    """Return days whose count is missing or off by more than ``factor`` from the rolling median."""
    day_window = Window.partitionBy(*TABLE_KEY).orderBy("count_day")
    counts_df = tracker_df.groupBy(*TABLE_KEY, "count_day").agg(
        F.max("row_count").alias("row_count")
    )

    gap_end = F.coalesce(
        F.date_sub(F.lead("count_day").over(day_window), 1), "count_day"
    )
    date_spine_df = (
        counts_df.withColumn("days", F.sequence("count_day", gap_end))
        .select(
            *TABLE_KEY,
            "row_count",
            F.posexplode("days").alias("days_since", "count_day")
        )
        .withColumn("row_count", F.when(F.col("days_since") == 0, F.col("row_count")))
    )

    baseline_window = day_window.rowsBetween(-baseline_days, -1)
    return (
        date_spine_df.withColumn(
            "baseline", F.percentile("row_count", 0.5).over(baseline_window)
        )
        .select(
            *TABLE_KEY,
            "count_day",
            "row_count",
            "baseline",
            _classify_count(factor).alias("alert")
        )
        .filter(F.col("alert").isNotNull())
    )
