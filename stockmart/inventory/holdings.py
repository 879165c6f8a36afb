"""Stock level reports by centre, merchandise category, item and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockmart.functions.keys import NOT_APPLICABLE
from stockmart.functions.numbers import all_positive_finite, total
from stockmart.operators.dedup import deduplicate_by_order
from stockmart.schemas import CENTER, KNOWN_STATUSES, ON_HAND_STATUSES, RECORD_KEY


def totals_by_status(fact: DataFrame) -> DataFrame:
    """Roll up row, item and unit counts per centre and status, per centre, and overall."""
    quantities = [
        total(name).alias(name) for name in ("stock_qty", "pick_qty", "allocation_qty")
    ]
    # Pre-aggregate by item so that only aggregated rows are expanded for each grouping set.
    per_item = fact.groupBy(CENTER, "stock_status", "item_id").agg(
        F.count("*").alias("row_count"), *quantities
    )
    measures = [
        total("row_count").alias("row_count"),
        F.count_distinct("item_id").alias("item_count"),
        *quantities,
    ]
    level = F.when(F.grouping("stock_status") == 1, "center").otherwise("status")
    per_center = per_item.groupingSets(
        [[CENTER, "stock_status"], [CENTER]], CENTER, "stock_status"
    ).agg(level.alias("total_level"), *measures)
    grand_total = per_item.agg(F.lit("all").alias("total_level"), *measures)
    return per_center.unionByName(grand_total, allowMissingColumns=True).select(
        "total_level", *per_center.drop("total_level").columns
    )


def merchandise_totals(fact: DataFrame) -> DataFrame:
    """Compute a cube of totals over merchandise group, type and status.

    The ``rolled_up`` bitmask (group = 4, type = 2, status = 1) tells subtotals from real nulls.
    """
    cube_cols = ["merchandise_group", "merchandise_type", "stock_status"]
    return (
        fact.groupBy(*cube_cols, "item_id")
        .agg(F.count("*").alias("row_count"), total("stock_qty").alias("stock_qty"))
        .cube(*cube_cols)
        .agg(
            F.grouping_id().alias("rolled_up"),
            total("row_count").alias("row_count"),
            F.count_distinct("item_id").alias("item_count"),
            total("stock_qty").alias("stock_qty"),
        )
        .select("rolled_up", *cube_cols, "row_count", "item_count", "stock_qty")
    )


def availability(fact: DataFrame) -> DataFrame:
    """Sum units per centre, item and status, using only the latest row for each record."""
    state_cols = ["updated_datetime", "stock_status", "stock_qty", "allocation_qty"]
    status = F.col("stock_status")
    on_hand = status.isin(ON_HAND_STATUSES)
    status_totals = [
        total("stock_qty", where=status == name).alias(
            f"{name.lower().replace(' ', '_')}_qty"
        )
        for name in KNOWN_STATUSES
    ]
    return (
        deduplicate_by_order(
            fact.select(*RECORD_KEY, *state_cols), RECORD_KEY, state_cols
        )
        .groupBy(CENTER, "item_id")
        .agg(
            *status_totals,
            total("stock_qty", where=~status.isin(KNOWN_STATUSES)).alias("other_qty"),
            (total("stock_qty", on_hand) - total("allocation_qty", on_hand)).alias(
                "available_qty"
            ),
        )
    )


def top_items(fact: DataFrame, limit: int = 10) -> DataFrame:
    """Return each centre's top ``limit`` items by units, with their share of the centre total."""
    per_item = (
        fact.filter((F.col("stock_qty") > 0) & (F.col("item_id") != NOT_APPLICABLE))
        .groupBy(CENTER, "item_id")
        .agg(F.sum("stock_qty").alias("stock_qty"))
    )
    per_center = per_item.groupBy(CENTER).agg(F.sum("stock_qty").alias("center_qty"))
    # Spark applies the limit per task before the shuffle, so no task receives an entire centre.
    rank_window = Window.partitionBy(CENTER).orderBy(F.desc("stock_qty"), "item_id")
    return (
        per_item.withColumn("ordinal", F.row_number().over(rank_window))
        .filter(F.col("ordinal") <= limit)
        .join(per_center, CENTER)
        .select(
            CENTER,
            "item_id",
            F.col("ordinal").cast("bigint"),
            "stock_qty",
            (F.col("stock_qty") / F.col("center_qty")).alias("share"),
        )
    )


def load_per_location(fact: DataFrame) -> DataFrame:
    """Summarize the stock in each location or container.

    Each input row is one case. Only fully measured cases count towards weight and volume.
    """
    is_measured = all_positive_finite(
        "case_weight", "case_height", "case_width", "case_length"
    )
    volume = F.col("case_height") * F.col("case_width") * F.col("case_length")
    return (
        fact.filter((F.col("stock_qty") > 0) & (F.col("parent_name") != ""))
        .groupBy(CENTER, "parent_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("item_id").alias("item_count"),
            total("stock_qty").alias("stock_qty"),
            F.count_if(~is_measured).alias("unmeasured_rows"),
            total("case_weight", where=is_measured).alias("total_weight"),
            total(volume, where=is_measured).alias("total_volume"),
        )
    )
