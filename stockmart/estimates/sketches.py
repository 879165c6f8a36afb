"""Feed statistics computed from sketches whose size is independent of the row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockmart.schemas import CENTER, RECORD_KEY

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def daily_summaries(accepted: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of records and items per update ``day``."""

    def build_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), HLL_PRECISION)

    return accepted.groupBy(F.col("updatetime").cast("date").alias("day")).agg(
        F.count("*").alias("row_count"),
        build_sketch(*RECORD_KEY).alias("records"),
        build_sketch("item_id").alias("items"),
    )


def distinct_per_period(summaries: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct records and items per day, week and overall."""
    periods = "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL)"
    return (
        summaries.selectExpr(f"{periods} AS (period, period_start)", "*")
        .groupBy("period", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("records")).alias("approx_records"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("approx_items"),
        )
    )


def quantity_quantiles(
    accepted: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of reported quantities per centre and status.

    Each result is an observed quantity. The sketch stores doubles, so an estimate outside their
    exact integer range is mapped back to the group's smallest quantity that rounds to it.
    """
    group_cols = [CENTER, "stock_status"]
    qty_double = F.col("qty").cast("double")
    probabilities = [percent / 100 for percent in percents]
    estimates = (
        accepted.filter(F.col("qty").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(qty_double, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            *group_cols,
            "row_count",
            F.posexplode("estimates").alias("index", "estimate"),
        )
    )
    large_qty_lookup = (
        accepted.filter(~F.col("qty").between(1 - 2**53, 2**53 - 1))
        .groupBy(*group_cols, qty_double.alias("estimate"))
        .agg(F.min("qty").alias("exact"))
    )
    quantile = F.coalesce("exact", F.col("estimate").try_cast("bigint"))
    percentile_cols = [
        F.max(F.when(F.col("index") == index, quantile)).alias(f"p{percent}")
        for index, percent in enumerate(percents)
    ]
    resolved = estimates.join(large_qty_lookup, [*group_cols, "estimate"], "left")
    return resolved.groupBy(*group_cols, "row_count").agg(*percentile_cols)


def heavy_hitters(accepted: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return items whose fraction of all rows exceeds ``min_support``.

    The first pass uses a few counters per task to build a bounded candidate list with no false
    negatives. The second pass counts the candidates, so the long tail is never shuffled.
    """
    (candidates,) = accepted.freqItems(["item_id"], min_support / 2).first()
    item = F.col("item_id")
    counts = accepted.groupBy(
        F.when(item.isin(candidates), item).alias("item_id")
    ).count()
    return (
        counts.agg(
            F.collect_list(F.struct(item, F.col("count").alias("approx_rows"))).alias(
                "candidates"
            ),
            F.sum("count").alias("total_rows"),
        )
        .select(F.inline("candidates"), "total_rows")
        .filter(
            item.isNotNull()
            & (F.col("approx_rows") > F.col("total_rows") * min_support)
        )
    )
