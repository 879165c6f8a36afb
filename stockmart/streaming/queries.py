"""Named queries that stream a snapshot's feed into a new warehouse and return the result."""

from pyspark.sql import DataFrame, SparkSession

from stockmart.plans.fact_rows import format_for_export
from stockmart.snapshot import Snapshot, Source
from stockmart.sources.warehouse import Warehouse
from stockmart.streaming.fact_upsert import FactUpsert
from stockmart.streaming.intake import AnnouncedRows, DropResends, EnrichFeed
from stockmart.streaming.job import StreamJob
from stockmart.streaming.monitors import HourlyActivity, RejectRate
from stockmart.streaming.pick_sessions import PickSessions
from stockmart.streaming.stockouts import StockoutAlerts


def stream_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the full feed stream into an empty fact table and return the table."""
    return format_for_export(_run(FactUpsert, spark, source))


def stream_enrich_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich accepted rows with centre and item surrogate keys; quarantine rejected rows."""
    return _run(EnrichFeed, spark, source)


def stream_drop_resends(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the feed to one row per distinct stock state."""
    return _run(DropResends, spark, source)


def stream_announced_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the accepted rows whose source file is announced in the ledger."""
    return _run(AnnouncedRows, spark, source)


def stream_hourly_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count stock updates per centre and event-time hour, including late-arriving rows."""
    return _run(HourlyActivity, spark, source)


def stream_reject_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the reject rate per source system over a three-hour sliding window."""
    return _run(RejectRate, spark, source)


def stream_stockout_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return an alert for each stockout or refill of active stock."""
    return _run(StockoutAlerts, spark, source)


def stream_pick_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Group the picks at each location into activity sessions."""
    return _run(PickSessions, spark, source)


def _run(job_class: type[StreamJob], spark: SparkSession, source: Source) -> DataFrame:
    snapshot = Snapshot.of(spark, source)
    return job_class(Warehouse.fresh(spark), snapshot, snapshot.run).process_available()
