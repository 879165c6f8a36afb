"""Pick activity reports, replenishment planning and transfer planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockmart.functions.keys import NOT_APPLICABLE
from stockmart.functions.numbers import total
from stockmart.functions.times import SECONDS_PER_HOUR, known_time
from stockmart.operators.running import add_running_totals
from stockmart.operators.skew import skew_join
from stockmart.plans.dimensions import Dimensions
from stockmart.schemas import CENTER, RECORD_KEY


def item_activity(fact: DataFrame) -> DataFrame:
    """Count rows, units held and units picked per known item, ignoring negative quantities."""
    return (
        fact.filter(F.col("item_id") != NOT_APPLICABLE)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("row_count"),
            total("stock_qty", where=F.col("stock_qty") > 0).alias("held_units"),
            total("pick_qty", where=F.col("pick_qty") > 0).alias("picked_units"),
        )
    )


def abc_classes(fact: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Rank items by units picked and classify each by the cumulative share of those above it."""
    ranked = add_running_totals(
        item_activity(fact).select("item_id", "picked_units"),
        keys=[],
        order=[F.desc("picked_units"), "item_id"],
        amounts={"items": F.lit(1), "units": F.col("picked_units")},
    )
    prior_qty, total_qty = (
        F.col(c).cast("decimal(20,0)") for c in ("units_before", "units_total")
    )
    abc_class = (
        F.when(prior_qty * 100 < total_qty * a_percent, "A")
        .when(prior_qty * 100 < total_qty * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "item_id",
        "picked_units",
        (F.col("items_before") + 1).alias("ordinal"),
        "units_before",
        abc_class.alias("abc_class"),
    )


def last_pick_times(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Count rows and picked units by site and last-pick weekday and hour, via surrogate keys."""
    days = dimensions.calendar.select(
        F.col("surrogate_key").alias("last_pick_date_sk"),
        (F.weekday("day") + 1).cast("bigint").alias("iso_weekday"),
    )
    hours = dimensions.clock.select(
        F.col("surrogate_key").alias("last_pick_time_sk"),
        F.floor(F.col("second") / SECONDS_PER_HOUR).alias("pick_hour"),
    )
    sites = dimensions.sites.versions.selectExpr(
        "surrogate_key AS distribution_center_sk", "natural_id AS site_id"
    )
    return (
        fact.join(days, "last_pick_date_sk")
        .join(hours, "last_pick_time_sk")
        .join(sites, "distribution_center_sk", "left")
        .groupBy("site_id", "iso_weekday", "pick_hour")
        .agg(F.count("*").alias("row_count"), total("pick_qty").alias("pick_qty"))
    )


def plan_replenishment(fact: DataFrame) -> DataFrame:
    """Plan moves from reserve to cover over-allocated active stock, earliest expiry first."""
    item_key = [CENTER, "item_id"]
    shortfalls = (
        fact.filter(F.col("stock_status") == "Active")
        .groupBy(*item_key)
        .agg((total("allocation_qty") - total("stock_qty")).alias("shortfall"))
        .filter(F.col("shortfall") > 0)
    )
    reserves = (
        fact.filter(_is_free_reserve())
        .groupBy(*RECORD_KEY)
        .agg(
            F.sum("stock_qty").alias("reserve_qty"),
            F.min(known_time(F.col("expiration_datetime"))).alias("expiry"),
        )
    )
    cumulative_reserves = add_running_totals(
        skew_join(reserves, shortfalls, item_key, "inner"),
        keys=item_key,
        order=[F.asc_nulls_last("expiry"), "stock_sequence_num"],
        amounts={"drawn": F.col("reserve_qty")},
    )
    unmet_qty = F.col("shortfall") - F.col("drawn_before")
    return cumulative_reserves.filter(unmet_qty > 0).select(
        *RECORD_KEY,
        "shortfall",
        "reserve_qty",
        F.least("reserve_qty", unmet_qty).alias("move_qty"),
    )


def plan_transfers(fact: DataFrame) -> DataFrame:
    """Plan transfers to centres whose own reserve cannot cover their shortfall, largest first.

    Running totals turn each item's deficits and surpluses into intervals. Each segment between
    consecutive endpoints matches one source to one destination, avoiding an all-pairs centre join.
    """
    active = F.col("stock_status") == "Active"
    shortfall = F.greatest(
        total("allocation_qty", active) - total("stock_qty", active), F.lit(0)
    )
    is_source = F.col("balance") > 0
    units = F.abs("balance")
    running_window = Window.partitionBy("item_id", is_source).orderBy(
        units.desc(), CENTER
    )
    site = F.struct(F.col(CENTER).alias("center"), units.alias("qty"))
    endpoints = (
        fact.filter(
            (F.col(CENTER) != NOT_APPLICABLE) & (F.col("item_id") != NOT_APPLICABLE)
        )
        .groupBy("item_id", CENTER)
        .agg((total("stock_qty", _is_free_reserve()) - shortfall).alias("balance"))
        .filter("balance != 0")
        .withColumn("end", F.sum(units).over(running_window))
        .groupBy("item_id", "end")
        .agg(
            F.max(F.when(is_source, site)).alias("giver"),
            F.max(F.when(~is_source, site)).alias("taker"),
        )
    )
    desc_window = Window.partitionBy("item_id").orderBy(F.desc("end"))
    return (
        endpoints.select(
            "item_id",
            *[
                F.last(side, True).over(desc_window).alias(side)
                for side in ("giver", "taker")
            ],
            (F.col("end") - F.lead("end", default=0).over(desc_window)).alias(
                "transfer_qty"
            ),
        )
        .dropna()
        .selectExpr(
            "item_id",
            "giver.center AS from_center_id",
            "taker.center AS to_center_id",
            "giver.qty AS surplus_qty",
            "taker.qty AS need_qty",
            "transfer_qty",
        )
    )


def _is_free_reserve() -> Column:
    is_unlocked = F.col("lock_code").isNull() | (F.col("lock_code") == "")
    return (F.col("stock_status") == "Reserve") & (F.col("stock_qty") > 0) & is_unlocked
