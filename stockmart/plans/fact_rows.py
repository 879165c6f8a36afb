"""Build fact rows (surrogate keys, audit columns and row hash) and define their merge rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.functions.changes import row_hash
from stockmart.functions.times import NO_DATE, time_literal, time_text
from stockmart.operators.merge import MergeSpec, collapse_versions, is_newer
from stockmart.operators.skew import SHARE, SaltedPartitioner
from stockmart.plans import feed
from stockmart.plans.dimensions import Dimensions
from stockmart.run import Run
from stockmart.schemas import (
    FEED_NAME,
    FILE_KEY,
    INSERT_ONLY_COLUMNS,
    ROW_HASH,
    STOCK_KEY,
    TRACKED_COLUMNS,
)
from stockmart.sources.inputs import Inputs

# Default merge: update whenever the row hash differs, even if the incoming row is older.
MERGE_WHEN_CHANGED = MergeSpec(STOCK_KEY, INSERT_ONLY_COLUMNS, watched=ROW_HASH)
# For files loaded out of order: update only if the incoming row is newer.
MERGE_WHEN_NEWER = MergeSpec(
    STOCK_KEY, INSERT_ONLY_COLUMNS, watched="updated_datetime", overwrites=is_newer
)


def add_row_hash(df: DataFrame) -> DataFrame:
    """Add or recompute the hash of the tracked columns."""
    return df.withColumn(ROW_HASH, row_hash(TRACKED_COLUMNS))


def add_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    """Add audit columns as for a new insert. A merge preserves the existing created dates."""
    updated_at = F.coalesce("updated_datetime", time_literal(NO_DATE))
    null_string = F.lit(None).cast("string")
    now = time_literal(run.clock())
    actor = F.lit(run.actor).cast("string")
    return df.withColumns(
        {
            "source_created_date": updated_at,
            "source_updated_date": updated_at,
            "source_created_by": null_string,
            "source_updated_by": null_string,
            "pz_created_date": now,
            "pz_updated_date": now,
            "pz_created_by": actor,
            "pz_updated_by": actor,
        }
    )


def add_fact_columns(
    conformed_df: DataFrame, dimensions: Dimensions, run: Run
) -> DataFrame:
    """Add surrogate keys, audit columns and the row hash to conformed rows from any source."""
    return add_row_hash(
        add_audit_columns(dimensions.lookup_all_keys(conformed_df), run)
    )


def build_from_feed(
    accepted_df: DataFrame, dimensions: Dimensions, run: Run
) -> DataFrame:
    """Build fact rows from accepted feed rows, retaining ``source_filedate``.

    Duplicates are not removed, and overlapping dimension versions produce additional ones.
    """
    return add_fact_columns(feed.conform(accepted_df), dimensions, run)


def _build_deduplicated_rows(
    accepted_df: DataFrame, dimensions: Dimensions, run: Run
) -> DataFrame:
    """Build one fact row per stock key and file, with each key's rows in the same partition."""
    partitioner = SaltedPartitioner(accepted_df, "item_id")
    versions_df = feed.versions(partitioner.deal(accepted_df, STOCK_KEY))
    return build_from_feed(
        versions_df, dimensions.unambiguous().for_item_shares(partitioner), run
    )


def build_from_files(
    inputs: Inputs, files: Sequence[feed.FeedFile], run: Run, deduplicate: bool = False
) -> DataFrame:
    """Build fact rows from the accepted rows of the given files.

    ``deduplicate`` keeps one row per stock key and file, which prevents merge conflicts.
    """
    accepted_df = feed.filter_by_files(
        feed.accepted(inputs.read(FEED_NAME), run.today), files
    )
    dimensions = Dimensions.read(inputs)
    if deduplicate:
        return _build_deduplicated_rows(accepted_df, dimensions, run).drop(SHARE)
    return build_from_feed(accepted_df, dimensions, run)


def compute_net_changes(versions_df: DataFrame) -> DataFrame:
    """Collapse deduplicated fact rows across files into one row per key for a single merge."""
    return collapse_versions(versions_df, FILE_KEY, MERGE_WHEN_CHANGED).drop(
        "source_filedate"
    )


def compute_feed_net_changes(
    accepted_df: DataFrame, dimensions: Dimensions, run: Run
) -> DataFrame:
    """Deduplicate accepted feed rows, look up keys and compute net changes in one shuffle."""
    return compute_net_changes(
        _build_deduplicated_rows(accepted_df, dimensions, run)
    ).drop(SHARE)


def format_for_export(df: DataFrame, *extra_time_cols: str) -> DataFrame:
    """Format the hash as hex and timestamps that may be in year 1 as strings, for portability."""
    time_cols = ["last_pick_datetime", "expiration_datetime", *extra_time_cols]
    formatted_cols = {name: time_text(F.col(name)) for name in time_cols}
    if ROW_HASH in df.columns:
        formatted_cols[ROW_HASH] = F.lower(F.hex(ROW_HASH))
    return df.withColumns(formatted_cols)
