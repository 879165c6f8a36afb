"""Stock status transitions, dwell times and inbound lead times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockmart.functions.numbers import total
from stockmart.functions.times import MICROS_PER_HOUR, micros_between
from stockmart.operators.running import add_running_totals
from stockmart.operators.runs import collapse_runs
from stockmart.operators.skew import add_group_aggregates
from stockmart.plans.feed import readings, drop_payload_after_qty
from stockmart.schemas import CENTER, ON_HAND_STATUSES, RECORD_KEY

IN_TRANSIT = "On Way"


def transitions(accepted: DataFrame) -> DataFrame:
    """Count status transitions per centre, with the mean and max hours spent in the prior status."""
    dwell_micros = micros_between(F.col("start"), F.col("next.start"))
    return (
        collapse_runs(
            readings(drop_payload_after_qty(accepted)),
            RECORD_KEY,
            "updatetime",
            ["stock_status"],
        )
        .filter(F.col("next").isNotNull())
        .groupBy(
            CENTER,
            F.col("state.stock_status").alias("from_status"),
            F.col("next.state.stock_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            (F.avg(dwell_micros) / MICROS_PER_HOUR).alias("mean_hours"),
            (F.max(dwell_micros) / MICROS_PER_HOUR).alias("max_hours"),
        )
    )


def compute_lead_times(accepted: DataFrame) -> DataFrame:
    """Compute each inbound record's ``hours`` from first in transit to on hand (null if not arrived)."""
    updates = accepted.filter(
        F.col("status").isin(IN_TRANSIT, *ON_HAND_STATUSES)
    ).select(
        *RECORD_KEY, "updatetime", (F.col("status") == IN_TRANSIT).alias("in_transit")
    )
    updated_at = F.col("updatetime")
    in_transit = F.col("in_transit")
    shipped_at = F.col("shipped")
    first_in_transit = F.min(F.when(in_transit, updated_at)).alias("shipped")
    arrived_at = F.min(F.when(~in_transit & (updated_at > shipped_at), updated_at))
    return (
        add_group_aggregates(
            updates, RECORD_KEY, [first_in_transit], having=shipped_at.isNotNull()
        )
        .groupBy(*RECORD_KEY)
        .agg(
            (micros_between(F.min(shipped_at), arrived_at) / MICROS_PER_HOUR).alias(
                "hours"
            )
        )
    )


def compute_lead_time_percentiles(accepted: DataFrame) -> DataFrame:
    """Compute inbound and arrived record counts and exact p50 and p90 lead times per centre.

    Percentiles are derived from cumulative counts, so no task holds all of a centre's lead times.
    """
    arrived_count = F.when(F.col("hours").isNotNull(), F.col("count")).otherwise(0)
    cumulative_counts = add_running_totals(
        compute_lead_times(accepted).groupBy(CENTER, "hours").count(),
        keys=[CENTER],
        order=["hours"],
        amounts={"arrived": arrived_count},
        chunk=F.coalesce(F.floor("hours"), F.lit(-1)),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = (F.col("arrived_before") + arrived_count) * 100 >= F.col(
            "arrived_total"
        ) * percent
        return F.min(F.when(reaches_percentile, F.col("hours"))).alias(
            f"p{percent}_hours"
        )

    return cumulative_counts.groupBy(CENTER).agg(
        total("count").alias("inbound_records"),
        total(arrived_count).alias("arrived_records"),
        percentile(50),
        percentile(90),
    )
