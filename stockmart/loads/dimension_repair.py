"""Repair SCD Type 2 site and item versions that cause duplicate or missing lookup matches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.functions.times import microsecond, time_literal
from stockmart.operators.dedup import deduplicate_by_order
from stockmart.operators.running import add_running_totals
from stockmart.operators.runs import collapse_runs
from stockmart.operators.skew import skew_join
from stockmart.plans import feed
from stockmart.schemas import CENTER, FEED_NAME
from stockmart.sources.inputs import Inputs
from stockmart.sources.shared import Staging, checkpoint
from stockmart.sources.warehouse import Warehouse

# Sentinel end date for a version that is still current.
OPEN_END_DATE = date(2199, 12, 31)


def repair_dimensions(warehouse: Warehouse, inputs: Inputs, today: date) -> DataFrame:
    """Save both repaired dimensions as new warehouse tables and return the action taken per row.

    Invalid and duplicate rows are written to ``<dimension>_quarantine``.
    """
    accepted_df = feed.accepted(inputs.read(FEED_NAME), today)
    window_start = date(today.year - feed.LOOKBACK_YEARS, 1, 1)
    reports = []
    with Staging(warehouse.spark) as staging:
        for table_name, feed_column in (("dim_site", CENTER), ("dim_item", "item_id")):
            source_df = inputs.read(table_name)
            versions_df = source_df.toDF("old_key", "natural_id", "old_from", "old_to")
            valid_df = versions_df.filter(
                "natural_id IS NOT NULL AND old_from <= nvl(old_to, old_from)"
            )
            deduped_df = staging.stage(
                deduplicate_by_order(valid_df, ["natural_id", "old_from"], ["old_key"])
            )
            feed_ids_df = accepted_df.select(
                F.col(feed_column).alias("natural_id")
            ).distinct()
            missing_ids_df = feed_ids_df.join(
                deduped_df.select("natural_id").distinct(), "natural_id", "left_anti"
            )
            placeholders_df = _build_placeholder_versions(
                missing_ids_df, versions_df, window_start
            )
            repaired_df = checkpoint(
                _close_validity_gaps(deduped_df, window_start).unionByName(
                    placeholders_df
                )
            )

            quarantined_df = versions_df.join(deduped_df, "old_key", "left_anti")
            warehouse.save(
                f"{table_name}_quarantine", quarantined_df.toDF(*source_df.columns)
            )
            output_df = repaired_df.select(
                "surrogate_key", "natural_id", "valid_from", "valid_to"
            )
            warehouse.save(table_name, output_df.toDF(*source_df.columns))
            reports.append(
                repaired_df.select(F.lit(table_name).alias("dimension"), "*")
            )
    return reports[0].union(reports[1])


def _close_validity_gaps(versions_df: DataFrame, window_start: date) -> DataFrame:
    """End each version just before the next, and extend each ID's first version back to ``window_start``."""
    first_starts_df = versions_df.groupBy("natural_id").agg(
        F.min("old_from").alias("first")
    )
    intervals_df = collapse_runs(
        versions_df, ["natural_id"], "old_from", ["old_key", "old_to"]
    )
    start, end = F.col("start"), F.col("state.old_to")
    valid_from = F.least(
        start, F.when(start == F.col("first"), time_literal(window_start))
    )
    valid_to = F.coalesce(
        F.col("next.start") - microsecond(), end, time_literal(OPEN_END_DATE)
    )
    action = F.when((valid_from == start) & (valid_to == end), "unchanged").otherwise(
        "adjusted"
    )
    return skew_join(intervals_df, first_starts_df, ["natural_id"], "inner").select(
        "natural_id",
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        "state.old_key",
        F.col("state.old_key").alias("surrogate_key"),
        action.alias("action"),
    )


def _build_placeholder_versions(
    missing_ids_df: DataFrame, versions_df: DataFrame, window_start: date
) -> DataFrame:
    """Build one placeholder version per missing ID, with surrogate keys above the existing maximum."""
    (max_key,) = versions_df.select(F.greatest(F.max("old_key"), F.lit(0))).first()
    return add_running_totals(
        missing_ids_df, [], ["natural_id"], {"ids": F.lit(1)}
    ).select(
        "natural_id",
        time_literal(window_start).alias("valid_from"),
        time_literal(OPEN_END_DATE).alias("valid_to"),
        F.lit(None).cast("bigint").alias("old_key"),
        (F.col("ids_before") + max_key + 1).alias("surrogate_key"),
        F.lit("added").alias("action"),
    )
