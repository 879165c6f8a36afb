"""Data quality checks on the versioned dimensions, intended for master data owners."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockmart.functions.times import microsecond
from stockmart.operators.lookups import VersionedDimension, is_usable_version
from stockmart.operators.running import add_running_totals
from stockmart.plans.dimensions import Dimensions
from stockmart.schemas import CENTER

# Sweep-line event types, in processing order for equal timestamps.
_OPENS, _ABOUT_TO_OPEN, _CLOSES = range(3)


def find_interval_errors(dimensions: Dimensions) -> DataFrame:
    """Find versions that can never match, overlap others of their natural key, or follow a gap.

    A sweep line avoids pairwise comparison by keeping running counts of interval starts and ends.
    A version overlaps those that start before it ends, minus those that end before it starts.
    """
    versions_df = _add_dimension_name(
        dimensions.sites.versions, "dim_site"
    ).unionByName(_add_dimension_name(dimensions.items.versions, "dim_item"))
    key_cols = ["dimension", "surrogate_key", "natural_id"]
    event_times = F.array("valid_from", F.col("valid_from") - microsecond(), "valid_to")
    events_df = versions_df.filter(is_usable_version()).select(
        *key_cols, F.posexplode(event_times).alias("event", "instant")
    )
    running_totals_df = add_running_totals(
        events_df,
        keys=["dimension", "natural_id"],
        order=["instant", "event", "surrogate_key"],
        amounts={
            "opened": (F.col("event") == _OPENS).cast("bigint"),
            "closed": (F.col("event") == _CLOSES).cast("bigint"),
        },
    )

    def count_before(event: int, counter: str) -> Column:
        return F.max(F.when(F.col("event") == event, F.col(f"{counter}_before")))

    prior_count = count_before(_ABOUT_TO_OPEN, "opened")
    errors_df = (
        running_totals_df.groupBy(*key_cols)
        .agg(
            F.lit(False).alias("unusable"),
            (
                count_before(_CLOSES, "opened") - count_before(_OPENS, "closed") - 1
            ).alias("overlap_count"),
            (
                (prior_count > 0)
                & (prior_count == count_before(_ABOUT_TO_OPEN, "closed"))
            ).alias("gap_before"),
        )
        .filter((F.col("overlap_count") > 0) | F.col("gap_before"))
    )
    unusable_df = versions_df.filter(~is_usable_version()).selectExpr(
        *key_cols, "true AS unusable", "0L AS overlap_count", "false AS gap_before"
    )
    return errors_df.unionByName(unusable_df)


def find_lookup_misses(accepted_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Find sites and items whose feed rows do not match exactly one version, with the reason."""
    return _add_dimension_name(
        _find_dimension_misses(accepted_df, CENTER, dimensions.sites), "dim_site"
    ).unionByName(
        _add_dimension_name(
            _find_dimension_misses(accepted_df, "item_id", dimensions.items), "dim_item"
        )
    )


def _find_dimension_misses(
    accepted_df: DataFrame, natural_key_col: str, dimension: VersionedDimension
) -> DataFrame:
    lookup_keys_df = accepted_df.select(
        F.col(natural_key_col).alias("natural_id"), "updatetime"
    )
    misses_df = (
        dimension.flattened()
        .lookup(lookup_keys_df, "natural_id", "updatetime", found="valid_versions")
        .filter(~F.col("found").eqNullSafe(1))
        .groupBy("natural_id", F.col("found").isNotNull().alias("ambiguous"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("updatetime").alias("first_seen"),
            F.max("updatetime").alias("last_seen"),
        )
    )
    known_ids_df = dimension.versions.select(
        "natural_id", F.lit(True).alias("known")
    ).distinct()
    reason = (
        F.when(F.col("ambiguous"), "ambiguous")
        .when(F.col("known"), "not_valid")
        .otherwise("unknown_id")
    )
    return misses_df.join(known_ids_df, "natural_id", "left").select(
        "natural_id", reason.alias("reason"), "row_count", "first_seen", "last_seen"
    )


def _add_dimension_name(df: DataFrame, dimension_name: str) -> DataFrame:
    return df.select(F.lit(dimension_name).alias("dimension"), "*")
