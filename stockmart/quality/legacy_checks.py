"""Data quality checks for the legacy extract, before and after the history load."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.functions.keys import is_blank
from stockmart.functions.parsing import parse_compact_date, whole_units
from stockmart.operators.dedup import deduplicate_by_order
from stockmart.plans import legacy
from stockmart.plans.feed import within_lookback
from stockmart.schemas import CENTER, LEGACY, STOCK_KEY, get_column_range

FATAL_OUTCOMES = ["malformed_index", "malformed_value"]


def run_preflight_checks(
    extract_df: DataFrame, statuses_df: DataFrame, today: date
) -> DataFrame:
    """Count rows per centre and expected history load outcome. Each row is counted once."""
    updated_at = parse_compact_date(F.col("zupdtime"))
    drop_reason = (
        F.when(is_blank(F.col("zupdtime")), "blank_date")
        .when(updated_at.isNull(), "malformed_date")
        .when(~within_lookback(updated_at, today), "too_old")
        .when(F.col("status").isNull(), "unlisted_status")
        .when(legacy.has_malformed_index(), "malformed_index")
    )
    df = legacy.join_status_priority(
        legacy.add_stock_key(extract_df), statuses_df, "left"
    )
    df = df.withColumn("dropped_as", drop_reason)
    deduped_df = deduplicate_by_order(
        df, [*STOCK_KEY, "dropped_as"], legacy.PRIORITY_ORDER, count_as="rows"
    )

    load_outcome = F.when(legacy.has_malformed_value(), "malformed_value").otherwise(
        "loadable"
    )
    retained = [F.coalesce("dropped_as", load_outcome), F.lit(1).cast("bigint")]
    duplicates = [F.coalesce("dropped_as", F.lit("superseded")), F.col("rows") - 1]
    return (
        deduped_df.select(
            CENTER, F.stack(F.lit(2), *retained, *duplicates).alias("outcome", "rows")
        )
        .filter(F.col("rows") > 0)
        .groupBy(CENTER, "outcome")
        .agg(F.sum("rows").alias("row_count"))
        .withColumn("fatal", F.col("outcome").isin(FATAL_OUTCOMES))
    )


def compare_with_fact(candidates_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Count legacy keys per centre that are missing, newer, equal or different in the fact table.

    Uses a union and aggregation instead of a join, so duplicate fact keys are pre-aggregated before
    each shuffle, however skewed they are.
    """
    pruned_df = candidates_df.drop(*get_column_range(LEGACY, "zorgqty", "zexpdat"))
    expected_df = legacy.deduplicate_by_priority(
        pruned_df.filter(~legacy.has_malformed_index())
    ).select(
        *STOCK_KEY,
        whole_units(F.col("zqty")).alias("stock_qty"),
        parse_compact_date(F.col("zupdtime")).cast("date").alias("legacy_day"),
    )
    actual_df = fact_df.select(
        *STOCK_KEY,
        "stock_qty",
        F.col("updated_datetime").cast("date").alias("fact_day"),
        F.lit(True).alias("stored"),
    )
    max_aggs = [
        F.max(name).alias(name) for name in ("legacy_day", "fact_day", "stored")
    ]
    per_key_df = (
        expected_df.unionByName(actual_df, allowMissingColumns=True)
        .groupBy(*STOCK_KEY, "stock_qty")
        .agg(*max_aggs)
        .groupBy(*STOCK_KEY)
        .agg(
            F.bool_or(F.col("stored") & F.col("legacy_day").isNotNull()).alias("equal"),
            *max_aggs,
        )
        .filter(F.col("legacy_day").isNotNull())
    )
    outcome = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("fact_day") > F.col("legacy_day"), "newer")
        .when(F.col("equal"), "equal")
        .otherwise("differing")
    )
    outcome_names = ["missing", "newer", "equal", "differing"]
    return per_key_df.groupBy(CENTER).agg(
        F.count("*").alias("legacy_keys"),
        *[F.count_if(outcome == name).alias(f"{name}_keys") for name in outcome_names],
    )
