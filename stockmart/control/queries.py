"""Named queries on the control tables of a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from stockmart.control import backlog, daily_counts, dependencies, ledger
from stockmart.schemas import FACT_NAME, FEED_NAME
from stockmart.snapshot import Snapshot, Source
from stockmart.sources.warehouse import Warehouse


def register_dependency(spark: SparkSession, source: Source) -> DataFrame:
    """Register the fact table's upstream, then return the exploded upstream lists of all tables."""
    table = Warehouse.fresh(spark).dependencies
    table.append(Snapshot.of(spark, source).dependencies)
    dependencies.register(table, FACT_NAME, [FEED_NAME])
    return dependencies.explode_upstreams(table.read())


def dependency_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's direct and transitive dependencies."""
    return dependencies.transitive_closure(Snapshot.of(spark, source).dependencies)


def dependency_load_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's topological load level and flag circular dependencies."""
    return dependencies.load_levels(Snapshot.of(spark, source).dependencies)


def high_water_marks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's high-water mark (or cold-start position) and its lag."""
    snapshot = Snapshot.of(spark, source)
    return backlog.compute_lag_per_table(snapshot.ledger, snapshot.dependencies)


def pending_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Return each table's pending deliveries in load order."""
    snapshot = Snapshot.of(spark, source)
    return backlog.pending(snapshot.ledger, snapshot.dependencies)


def skipped_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Return deliveries that a table will never load because its high-water mark is past them."""
    snapshot = Snapshot.of(spark, source)
    return backlog.skipped(snapshot.ledger, snapshot.dependencies)


def load_duration_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report run durations per process and day, including the number of runs over an hour."""
    return backlog.summarize_run_times(Snapshot.of(spark, source).ledger)


def refresh_daily_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute the fact table's row count for every loaded day and return the daily tracker."""
    snapshot = Snapshot.of(spark, source)
    tracker = Warehouse.fresh(spark).daily_counts
    tracker.replace(snapshot.daily_counts)
    daily_counts.refresh(
        tracker, snapshot.fact, ledger.get_recorded_files(snapshot.ledger, FACT_NAME)
    )
    return tracker.read()


def daily_count_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return days on which a table's recorded row count is missing, drops or spikes."""
    return daily_counts.find_count_alerts(Snapshot.of(spark, source).daily_counts)
