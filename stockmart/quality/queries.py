"""Named queries that run data quality checks on a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.plans import fact_rows, feed, legacy
from stockmart.quality import (
    dimension_checks,
    fact_checks,
    feed_checks,
    legacy_checks,
    reconcile,
)
from stockmart.snapshot import Snapshot, Source
from stockmart.sources.warehouse import Warehouse


def quarantine_feed_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Write rejected feed rows and their reasons to a quarantine table, and return them."""
    snapshot = Snapshot.of(spark, source)
    return Warehouse.fresh(spark).save(
        "feed_quarantine", feed.get_rejected_rows(snapshot.feed, snapshot.today)
    )


def repeated_keys_in_file(spark: SparkSession, source: Source) -> DataFrame:
    """Find stock keys repeated within a file, which duplicate fact rows or fail the merge."""
    return feed_checks.find_duplicate_keys(Snapshot.of(spark, source).accepted)


def key_spelling_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report raw centre, item and status values that normalization changes, truncates or merges."""
    return feed_checks.find_key_variants(Snapshot.of(spark, source).feed)


def feed_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each feed column by delivery date to detect missing values and format drift."""
    file_day = F.col("source_filedate").cast("date").alias("file_day")
    return feed_checks.profile_columns(Snapshot.of(spark, source).feed, file_day)


def arrival_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize how late each centre's stock updates arrive in the feed."""
    return feed_checks.summarize_lateness(Snapshot.of(spark, source).accepted)


def legacy_preflight(spark: SparkSession, source: Source) -> DataFrame:
    """Count legacy rows by outcome: dropped, superseded, loadable or fatal to the load."""
    snapshot = Snapshot.of(spark, source)
    return legacy_checks.run_preflight_checks(
        snapshot.legacy, snapshot.statuses, snapshot.today
    )


def reconcile_legacy_with_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each centre's legacy stock with the fact table for migration sign-off."""
    snapshot = Snapshot.of(spark, source)
    candidates_df = legacy.candidates(
        snapshot.legacy, snapshot.statuses, snapshot.today
    )
    return legacy_checks.compare_with_fact(candidates_df, snapshot.fact)


def dimension_interval_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find centre and item versions whose validity intervals overlap, have gaps or cannot match."""
    return dimension_checks.find_interval_errors(Snapshot.of(spark, source).dimensions)


def lookup_miss_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report feed centres and items that fail the point-in-time lookup, with the reason."""
    snapshot = Snapshot.of(spark, source)
    return dimension_checks.find_lookup_misses(snapshot.accepted, snapshot.dimensions)


def fact_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count uniqueness, accepted-value and foreign key violations per centre."""
    snapshot = Snapshot.of(spark, source)
    return fact_checks.check_integrity(snapshot.fact, snapshot.dimensions)


def superseded_status_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find fact rows superseded by a later status change."""
    return fact_checks.find_superseded_rows(Snapshot.of(spark, source).fact)


def hash_blind_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Find pending changes the merge will miss because the row hash has no column separator."""
    snapshot = Snapshot.of(spark, source)
    incoming_df = fact_rows.build_from_files(
        snapshot, snapshot.pending_files(), snapshot.run, deduplicate=True
    )
    existing_df = fact_rows.add_row_hash(snapshot.fact_of_pending_keys())
    return fact_checks.find_hash_collisions(incoming_df, existing_df)


def reconcile_feed_with_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Report each file's row counts and state: loaded, pending, skipped or unannounced."""
    snapshot = Snapshot.of(spark, source)
    return reconcile.compare_feed_with_ledger(
        snapshot.feed, snapshot.ledger, snapshot.today
    )


def reconcile_fact_with_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Find stock keys where the fact table differs from the files the ledger records as loaded."""
    snapshot = Snapshot.of(spark, source)
    return reconcile.compare_fact_with_feed(
        snapshot.fact, snapshot.accepted, snapshot.ledger
    )
