"""Stock levels per record over time. Late-arriving rows are ordered by update time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockmart.functions.numbers import total
from stockmart.functions.times import date_literal, microsecond, time_literal
from stockmart.operators.runs import collapse_runs
from stockmart.plans.feed import readings, drop_payload_after_qty
from stockmart.schemas import CENTER, ON_HAND_STATUSES, RECORD_KEY

# Plausibility limits on a record's quantity: an absolute cap and a multiple of the units received.
MAX_UNITS = 10_000_000
MAX_GROWTH = 5


def build_scd2_history(accepted: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each record's status, location and quantity."""
    tracked_columns = ["stock_status", "parentname", "qty"]
    return collapse_runs(
        readings(drop_payload_after_qty(accepted)),
        RECORD_KEY,
        "updatetime",
        tracked_columns,
    ).select(
        *RECORD_KEY,
        F.col("start").alias("valid_from"),
        (F.col("next.start") - microsecond()).alias("valid_to"),
        "state.stock_status",
        F.col("state.parentname").alias("parent_name"),
        F.col("state.qty").alias("stock_qty"),
        F.col("length").alias("readings"),
        F.col("next").isNull().alias("is_current"),
    )


def movements(accepted: DataFrame) -> DataFrame:
    """Sum units in and out per centre, item and day from the deltas between non-null quantities."""
    return _aggregate_qty_changes(
        readings(drop_payload_after_qty(accepted)).filter(F.col("qty").isNotNull())
    )


def compute_on_hand_movements(accepted: DataFrame) -> DataFrame:
    """Compute ``movements`` using only plausible readings of on-hand stock.

    Quantities that are negative, above ``MAX_UNITS`` or above ``MAX_GROWTH`` times the units
    received are excluded, so that correcting a corrupt value does not count as a movement.
    """
    growth_limit = F.when(
        F.col("origqty").between(1, MAX_UNITS), F.col("origqty") * MAX_GROWTH
    )
    is_plausible = F.col("qty").between(0, F.least(growth_limit, F.lit(MAX_UNITS)))
    readings_df = readings(
        accepted.select(*drop_payload_after_qty(accepted).columns, "origqty")
    )
    return _aggregate_qty_changes(
        readings_df.filter(is_plausible & F.col("stock_status").isin(ON_HAND_STATUSES))
    )


def _aggregate_qty_changes(readings_df: DataFrame) -> DataFrame:
    qty_delta = F.col("next.state.qty") - F.col("state.qty")
    return (
        collapse_runs(readings_df, RECORD_KEY, "updatetime", ["qty"])
        .filter(F.col("next").isNotNull())
        .groupBy(
            CENTER, "item_id", F.col("next.start").cast("date").alias("movement_day")
        )
        .agg(
            F.count("*").alias("movements"),
            total(qty_delta, where=qty_delta > 0).alias("units_in"),
            total(-qty_delta, where=qty_delta < 0).alias("units_out"),
        )
    )


def compute_days_of_cover(
    available: DataFrame, movements_df: DataFrame, today: date, lookback_days: int = 28
) -> DataFrame:
    """Compute days of cover per centre and item: available units divided by recent daily outflow.

    ``days_of_cover`` is null for an item with no recent outflow, and 0 if nothing is available.
    """
    is_recent = F.datediff(date_literal(today), "movement_day").between(
        1, lookback_days
    )
    outflow = (
        movements_df.filter(is_recent)
        .groupBy(CENTER, "item_id")
        .agg(total("units_out").alias("out"))
    )
    daily_outflow = F.coalesce("out", F.lit(0)) / lookback_days
    return available.join(outflow, [CENTER, "item_id"], "left").select(
        CENTER,
        "item_id",
        "available_qty",
        daily_outflow.alias("daily_outflow"),
        F.try_divide(F.greatest("available_qty", F.lit(0)), daily_outflow).alias(
            "days_of_cover"
        ),
    )


def compute_closing_stock(
    accepted: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute end-of-day record and unit totals per centre and status over an inclusive date range.

    Each record's last known state is carried forward. Records are aggregated by validity interval
    first, so only the aggregates are exploded into daily rows.
    """
    from_day = F.greatest(F.col("updatetime").cast("date"), date_literal(start_date))
    updates = (
        drop_payload_after_qty(accepted)
        .filter(F.col("updatetime") < time_literal(end_date + timedelta(days=1)))
        .withColumn("from_day", from_day)
    )
    day_order_window = Window.partitionBy(F.xxhash64(*RECORD_KEY), *RECORD_KEY).orderBy(
        "from_day"
    )
    to_day = F.coalesce(
        F.date_sub(F.lead("from_day").over(day_order_window), 1), date_literal(end_date)
    )
    return (
        readings(updates, per="from_day")
        .withColumn("to_day", to_day)
        .groupBy(CENTER, "stock_status", "from_day", "to_day")
        .agg(F.count("*").alias("records"), total("qty").alias("stock_qty"))
        .withColumn("snapshot_day", F.explode(F.sequence("from_day", "to_day")))
        .groupBy("snapshot_day", CENTER, "stock_status")
        .agg(total("records").alias("records"), total("stock_qty").alias("stock_qty"))
    )
