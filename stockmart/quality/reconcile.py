"""Reconciliation checks between the feed, the ledger and the fact table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.control.ledger import get_file_states, get_recorded_files
from stockmart.operators.dedup import deduplicate_by_order
from stockmart.plans.feed import count_rows_per_file, filter_by_files
from stockmart.schemas import FACT_NAME, FILE_KEY, STOCK_KEY


def compare_feed_with_ledger(
    feed_df: DataFrame, ledger_df: DataFrame, today: date
) -> DataFrame:
    """Return the row counts and ``state`` of every file in the feed or the ledger."""
    return (
        count_rows_per_file(feed_df, today)
        .join(get_file_states(ledger_df), FILE_KEY, "full")
        .fillna({"feed_rows": 0, "accepted_rows": 0, "state": "unannounced"})
    )


def compare_fact_with_feed(
    fact_df: DataFrame, accepted_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Find stock keys whose latest loaded version is missing, duplicated or differs in the fact."""
    loaded_df = filter_by_files(accepted_df, get_recorded_files(ledger_df, FACT_NAME))
    expected_df = deduplicate_by_order(
        loaded_df, STOCK_KEY, [*FILE_KEY, "ingest_date"]
    ).selectExpr(*STOCK_KEY, "qty AS feed_qty", "updatetime AS feed_time")
    is_unique = F.count("*") == 1
    actual_df = fact_df.groupBy(*STOCK_KEY).agg(
        F.count("*").alias("rows"),
        F.when(is_unique, F.max("stock_qty")).alias("fact_qty"),
        F.when(is_unique, F.max("updated_datetime")).alias("fact_time"),
    )
    finding = (
        F.when(F.col("rows").isNull(), "missing")
        .when(F.col("rows") > 1, "repeated")
        .when(~F.expr("fact_qty <=> feed_qty AND fact_time <=> feed_time"), "differs")
    )
    return (
        expected_df.join(actual_df, STOCK_KEY, "left")
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
        .select(*STOCK_KEY, "finding", "feed_qty", "feed_time", "fact_qty", "fact_time")
    )
