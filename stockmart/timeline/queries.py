"""Named queries on the stock history in a snapshot's feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stockmart.inventory.holdings import availability
from stockmart.snapshot import Snapshot, Source
from stockmart.sources.warehouse import Warehouse
from stockmart.timeline import deliveries, levels, statuses


def feed_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Save and return a log of the changed columns per stock key and file."""
    changes = deliveries.build_change_log(Snapshot.of(spark, source).accepted)
    return Warehouse.fresh(spark).save("feed_change_log", changes)


def stale_overwrites(spark: SparkSession, source: Source) -> DataFrame:
    """Find late-arriving rows that overwrite newer data because the merge does not check recency."""
    return deliveries.find_stale_versions(Snapshot.of(spark, source).accepted)


def stock_version_history(spark: SparkSession, source: Source) -> DataFrame:
    """Save and return each record's SCD Type 2 history for point-in-time queries."""
    history = levels.build_scd2_history(Snapshot.of(spark, source).accepted)
    return Warehouse.fresh(spark).save("stock_version_history", history)


def daily_stock_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Save and return daily closing stock for the last full month, partitioned by day."""
    snapshot = Snapshot.of(spark, source)
    month_end = snapshot.today.replace(day=1) - timedelta(days=1)
    closing_stock = levels.compute_closing_stock(
        snapshot.accepted, month_end.replace(day=1), month_end
    )
    return Warehouse.fresh(spark).save(
        "daily_stock_snapshot", closing_stock, dated_by="snapshot_day"
    )


def stock_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily units in and out per centre and item."""
    return levels.movements(Snapshot.of(spark, source).accepted)


def days_of_cover(spark: SparkSession, source: Source) -> DataFrame:
    """Return days of cover per centre and item, based on the last four weeks of outflow."""
    snapshot = Snapshot.of(spark, source)
    movements = levels.compute_on_hand_movements(snapshot.accepted)
    return levels.compute_days_of_cover(
        availability(snapshot.fact), movements, snapshot.today
    )


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return status transition counts and dwell times per centre."""
    return statuses.transitions(Snapshot.of(spark, source).accepted)


def inbound_lead_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return putaway lead times per centre, with counts of inbound and arrived records."""
    return statuses.compute_lead_time_percentiles(Snapshot.of(spark, source).accepted)
