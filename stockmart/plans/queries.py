"""Named read-only queries that run individual load steps against a snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession

from stockmart.operators import merge
from stockmart.operators.key_filter import build_bloom_filter
from stockmart.plans import fact_rows, feed, legacy
from stockmart.plans.dimensions import TIME_ROLES
from stockmart.plans.fact_rows import MERGE_WHEN_CHANGED, format_for_export
from stockmart.schemas import FACT, FILE_KEY, ROW_HASH, STOCK_KEY
from stockmart.snapshot import Snapshot, Source
from stockmart.sources.shared import checkpoint


def filter_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feed rows that passed the upstream data quality check."""
    return feed.filter_quality(Snapshot.of(spark, source).feed)


def filter_lookback(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feed rows updated in the current year or the previous seven."""
    snapshot = Snapshot.of(spark, source)
    return feed.filter_lookback(snapshot.feed, snapshot.today)


def filter_legacy_lookback(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy rows with a valid update date in the current year or the previous seven."""
    snapshot = Snapshot.of(spark, source)
    return legacy.filter_lookback(snapshot.legacy, snapshot.today)


def join_status_priority(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy rows that match the status lookup table, with their status priority."""
    snapshot = Snapshot.of(spark, source)
    return legacy.join_status_priority(snapshot.legacy, snapshot.statuses).drop(
        "status"
    )


def conform_raw(spark: SparkSession, source: Source) -> DataFrame:
    """Return the accepted feed rows, cleaned and mapped to fact column names."""
    return format_for_export(feed.conform(Snapshot.of(spark, source).accepted))


def conform_legacy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full legacy extract as typed fact columns, with malformed rows flagged."""
    conformed_df = legacy.conform(
        legacy.add_stock_key(Snapshot.of(spark, source).legacy)
    )
    return format_for_export(conformed_df, "updated_datetime")


def lookup_surrogate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Look up all eight surrogate keys for every accepted feed row."""
    snapshot = Snapshot.of(spark, source)
    return snapshot.dimensions.lookup_all_keys(
        feed.conform(snapshot.accepted)
    ).selectExpr(
        *STOCK_KEY,
        "updated_datetime AS updatetime",
        "distribution_center_sk",
        "item_sk",
        *[f"{role}_{part}_sk" for role in TIME_ROLES for part in ("date", "time")],
    )


def row_hash(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the change detection hash of every fact row."""
    hashed_df = fact_rows.add_row_hash(Snapshot.of(spark, source).fact)
    return format_for_export(hashed_df).select(*STOCK_KEY, ROW_HASH)


def dedup_latest_file(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most recently delivered feed row for each stock key."""
    return feed.get_latest_delivered(Snapshot.of(spark, source).accepted)


def dedup_by_priority(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stock key's top legacy row by status priority and date, with a candidate count."""
    return legacy.deduplicate_by_priority(
        _get_valid_key_candidates(Snapshot.of(spark, source))
    )


def dedup_latest_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most recently ingested legacy row for each stock key."""
    return legacy.get_latest_ingested(
        _get_valid_key_candidates(Snapshot.of(spark, source))
    )


def prepare_batch(spark: SparkSession, source: Source) -> DataFrame:
    """Build the fact rows to merge from the pending files, each with its file time."""
    snapshot = Snapshot.of(spark, source)
    incoming_df = fact_rows.build_from_files(
        snapshot, snapshot.pending_files(), snapshot.run
    )
    return format_for_export(incoming_df.select(*FACT.names, "source_filedate"))


def classify_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Dry run: classify the merge action per stock key for each pending file independently."""
    snapshot = Snapshot.of(spark, source)
    incoming_df = fact_rows.build_from_files(
        snapshot, snapshot.pending_files(), snapshot.run
    )
    stored_df = fact_rows.add_row_hash(snapshot.fact_of_pending_keys())
    return merge.classify_changes(stored_df, incoming_df, FILE_KEY, MERGE_WHEN_CHANGED)


def merge_inserts(spark: SparkSession, source: Source) -> DataFrame:
    """Dry run: return the rows that merging the deduplicated backlog would insert."""
    _, incoming_df, matches_df = _prepare_backlog_merge(Snapshot.of(spark, source))
    return format_for_export(
        merge.merge_inserts(incoming_df, matches_df, MERGE_WHEN_CHANGED).select(
            FACT.names
        )
    )


def merge_updates(spark: SparkSession, source: Source) -> DataFrame:
    """Dry run: return the rows that the deduplicated backlog would update, with their new values."""
    _, incoming_df, matches_df = _prepare_backlog_merge(Snapshot.of(spark, source))
    return format_for_export(
        merge.merge_updates(incoming_df, matches_df, MERGE_WHEN_CHANGED).select(
            FACT.names
        )
    )


def scd1_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Dry run: return the full fact table after merging the deduplicated backlog."""
    snapshot = Snapshot.of(spark, source)
    key_filter, incoming_df, matches_df = _prepare_backlog_merge(snapshot)
    stored_df, unaffected_df = (
        fact_rows.add_row_hash(snapshot.fact.filter(c))
        for c in (key_filter, ~key_filter)
    )
    merged_df = merge.scd1_merge(stored_df, incoming_df, matches_df, MERGE_WHEN_CHANGED)
    return format_for_export(merged_df.unionByName(unaffected_df).select(FACT.names))


def _prepare_backlog_merge(snapshot: Snapshot) -> tuple[Column, DataFrame, DataFrame]:
    versions_df = fact_rows.build_from_files(
        snapshot, snapshot.pending_files(), snapshot.run, deduplicate=True
    )
    incoming_df = checkpoint(fact_rows.compute_net_changes(versions_df))
    key_filter = build_bloom_filter(incoming_df.select(STOCK_KEY))
    stored_df = fact_rows.add_row_hash(snapshot.fact.filter(key_filter))
    return (
        key_filter,
        incoming_df,
        checkpoint(merge.match_stored(stored_df, incoming_df, MERGE_WHEN_CHANGED)),
    )


def _get_valid_key_candidates(snapshot: Snapshot) -> DataFrame:
    candidates_df = legacy.candidates(
        snapshot.legacy, snapshot.statuses, snapshot.today
    )
    return candidates_df.filter(~legacy.has_malformed_index())
