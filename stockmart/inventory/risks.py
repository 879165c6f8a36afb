"""Reports on at-risk stock: idle, expiring, locked or affected by a recall."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.functions.numbers import total
from stockmart.functions.times import date_literal, known_time, time_literal
from stockmart.operators.graph import connected_components
from stockmart.operators.skew import add_group_aggregates
from stockmart.schemas import CENTER, ON_HAND_STATUSES

CONTAINER_TYPES = ["RC", "TT"]


def summarize_by_age_band(fact: DataFrame, today: date) -> DataFrame:
    """Summarize stock per centre and status, bucketed by days since last activity."""
    age_days = F.datediff(date_literal(today), F.col("updated_datetime").cast("date"))
    age_band = (
        F.when(age_days.isNull(), "unknown")
        .when(age_days < 0, "future")
        .when(age_days <= 30, "0-30")
        .when(age_days <= 90, "31-90")
        .when(age_days <= 365, "91-365")
        .otherwise("over_365")
    )
    return (
        fact.filter(F.col("stock_qty") > 0)
        .groupBy(CENTER, "stock_status", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("row_count"),
            total("stock_qty").alias("stock_qty"),
            F.count_if(known_time(F.col("last_pick_datetime")).isNull()).alias(
                "never_picked"
            ),
        )
    )


def find_expiring_stock(
    fact: DataFrame, today: date, days_ahead: int = 30
) -> DataFrame:
    """Sum on-hand units per centre and item that are expired or expire within ``days_ahead``."""
    expiry = known_time(F.col("expiration_datetime")).cast("date")
    is_expired = expiry < date_literal(today)
    in_horizon = F.col("expiration_datetime") < time_literal(
        today + timedelta(days=days_ahead + 1)
    )
    return (
        fact.filter(
            (F.col("stock_qty") > 0) & F.col("stock_status").isin(ON_HAND_STATUSES)
        )
        .filter(in_horizon & expiry.isNotNull())
        .groupBy(CENTER, "item_id")
        .agg(
            total("stock_qty", where=is_expired).alias("expired_qty"),
            total("stock_qty", where=~is_expired).alias("expiring_qty"),
            F.min(F.when(~is_expired, expiry)).alias("next_expiry"),
        )
    )


def summarize_locked_stock(fact: DataFrame) -> DataFrame:
    """Summarize problem and locked stock per centre and lock code. Null codes become ''."""
    is_problem = F.col("stock_status") == "Problem"
    return (
        fact.filter(is_problem | (F.col("lock_code") != ""))
        .groupBy(CENTER, F.coalesce("lock_code", F.lit("")).alias("lock_code"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_problem).alias("problem_rows"),
            F.count_distinct("item_id").alias("item_count"),
            total("stock_qty").alias("stock_qty"),
            F.min("updated_datetime").alias("oldest_update"),
        )
    )


def find_recall_groups(fact: DataFrame) -> DataFrame:
    """Find connected components of shipping notices linked by shared cartons or totes.

    Each notice has an edge only to the minimum notice in its container, which yields the same
    components as linking all pairs. The group ID is the minimum notice in the component.
    """
    nodes = fact.withColumnRenamed("advanced_shipping_notice", "node").filter(
        F.col("node") != ""
    )
    container_key = [CENTER, "parent_type", "parent_name"]
    container_nodes = (
        nodes.filter(
            F.col("parent_type").isin(CONTAINER_TYPES) & (F.col("parent_name") != "")
        )
        .select(*container_key, "node")
        .distinct()
    )
    aggs = [F.min("node").alias("smallest"), F.count("*").alias("size")]
    edges = add_group_aggregates(
        container_nodes, container_key, aggs, having=F.col("size") > 1
    )
    components = connected_components(
        edges.selectExpr("node AS source", "smallest AS target")
    )
    groups = add_group_aggregates(components, ["component"], aggs)
    return (
        nodes.select("node")
        .distinct()
        .join(groups, "node", "left")
        .select(
            F.col("node").alias("advanced_shipping_notice"),
            F.coalesce("smallest", "node").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
