"""Forecast each centre's picks for the coming week.

The daily forecast is the centre's weekly level multiplied by that weekday's share of weekly picks.
Recent weeks have higher weight. Low-volume centres have too few picks to estimate their own weekly
seasonality, so each centre's weekday shares are shrunk towards the network-wide shares.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockmart.functions.numbers import total
from stockmart.functions.times import date_literal, time_literal
from stockmart.schemas import CENTER, RECORD_KEY
from stockmart.sources.shared import checkpoint

DAYS_PER_WEEK = 7
# Exponential decay factor: the weight of a week relative to the following week.
WEEKLY_DECAY = 0.6
# Pick count at which a centre's own seasonality has the same weight as the network-wide prior.
PATTERN_PRIOR_PICKS = 2000


def daily_picks(accepted_df: DataFrame, before: date) -> DataFrame:
    """Count ``picks`` per centre and ``day``, deduplicating picks reported more than once."""
    return (
        accepted_df.filter(F.col("lastpicktime") < time_literal(before))
        .select(*RECORD_KEY, "lastpicktime")
        .distinct()
        .groupBy(CENTER, F.col("lastpicktime").cast("date").alias("day"))
        .agg(F.count("*").alias("picks"))
    )


def forecast_week_ahead(accepted_df: DataFrame, first_day: date) -> DataFrame:
    """Return seven days of forecast and actual picks from ``first_day``, using all earlier days."""
    offset = F.datediff("day", date_literal(first_day))
    weeks_ago = F.floor((-offset - 1) / DAYS_PER_WEEK)
    weighted_picks = F.col("picks") * F.pow(F.lit(WEEKLY_DECAY), weeks_ago)
    in_history = offset < 0
    days_ahead = F.col("ahead")
    same_weekday = F.pmod(offset, DAYS_PER_WEEK) == days_ahead

    picks_df = checkpoint(
        daily_picks(accepted_df, before=first_day + timedelta(days=DAYS_PER_WEEK))
    )
    weekly_df = (
        picks_df.filter(in_history)
        .groupBy(weeks_ago.alias("back"))
        .agg(F.sum("picks").alias("n"))
    )
    daily_df = (
        picks_df.withColumn("ahead", F.explode(F.lit(list(range(DAYS_PER_WEEK)))))
        .groupBy(CENTER, "ahead")
        .agg(
            total(weighted_picks, in_history & same_weekday).alias("on_day"),
            total(weighted_picks, in_history).alias("in_week"),
            total("picks", offset == days_ahead).alias("actual_picks"),
            F.bool_or(offset < 0).alias("has_history"),
        )
        .filter("has_history")
    )

    window = Window.partitionBy("ahead")
    network_share = F.try_divide(
        F.sum("on_day").over(window), F.sum("in_week").over(window)
    )
    weekday_share = (F.col("on_day") + PATTERN_PRIOR_PICKS * network_share) / (
        F.col("in_week") + PATTERN_PRIOR_PICKS
    )
    weekly_level = F.try_divide("in_week", _covered_weight(weekly_df))
    return daily_df.select(
        CENTER,
        F.date_add(date_literal(first_day), days_ahead).alias("pick_day"),
        "actual_picks",
        F.coalesce(weekly_level * weekday_share, F.lit(0.0)).alias("forecast_picks"),
    )


def _covered_weight(weekly_df: DataFrame) -> Column:
    """Sum the weekly decay weights, each scaled by the feed's coverage of that week.

    Only each record's last pick is known for the period before the feed began. A week gets full
    weight if its network-wide pick count reaches that of a typical week, and is prorated otherwise.
    """
    weight = F.pow(F.lit(WEEKLY_DECAY), "back")
    picks = F.col("n")
    typical_df = weekly_df.select(
        F.try_divide(F.sum(weight * picks * picks), F.sum(weight * picks))
    )
    coverage_df = weekly_df.withColumn(
        "covered", F.least(picks / typical_df.scalar(), F.lit(1.0))
    )
    return coverage_df.select(F.sum(weight * F.col("covered"))).scalar()
