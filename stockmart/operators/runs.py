"""Gaps-and-islands operators: collapse runs of equal state and sessionize events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockmart.functions.times import time_slot

SLOT_SECONDS = 600


def collapse_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive rows with equal ``state_cols`` into one row per run.

    Timestamps must be unique per key. Returns the keys, ``start``, a ``state`` struct, the run's
    ``length`` in rows, and ``next``: the following run's ``start`` and ``state``, or null if none.

    Runs are first computed within short time slots. Only a slot's first and last run can cross its
    boundaries, so at most two rows per slot enter the key-level merge, regardless of slot size.
    """
    partial_runs = df.select(
        F.xxhash64(*keys).alias("_key_hash"),
        *keys,
        time_slot(F.col(time_col), SLOT_SECONDS).alias("_slot"),
        F.col(time_col).alias("start"),
        F.struct(*state_cols).alias("state"),
        F.lit(1).cast("bigint").alias("length"),
        F.lit(None).alias("next"),
    )
    group_cols = ["_key_hash", *keys, "_slot"]
    slot_runs = _merge_partial_runs(partial_runs, group_cols)
    regrouped_runs = slot_runs.withColumn(
        "_slot", F.when(~F.col("_at_edge"), F.col("_slot"))
    )
    return _merge_partial_runs(regrouped_runs, group_cols).select(
        *keys, "start", "state", "length", "next"
    )


def _merge_partial_runs(
    partial_runs: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge each partial run into its predecessor if that has equal state and a null ``next``."""
    window_spec = f"PARTITION BY {', '.join(group_cols)} ORDER BY start"
    window = f"OVER ({window_spec})"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return (
        partial_runs.selectExpr(
            "*",
            f"lag(next) {window} IS NULL AND lag(state) {window} <=> state AS continues",
            f"coalesce(next, lead(struct(start, state)) {window}) AS successor",
        )
        .selectExpr(
            "*",
            f"max(if(continues, NULL, start)) {running_window} AS run_start",
            f"sum(length) {running_window} AS rows_so_far",
        )
        .filter("NOT successor.state <=> state")
        .selectExpr("*", f"lag(rows_so_far, 1, 0) {window} AS rows_before")
        .selectExpr(
            *group_cols,
            "run_start AS start",
            "state",
            "rows_so_far - rows_before AS length",
            "successor AS next",
            "rows_before = 0 OR successor IS NULL AS _at_edge",
        )
    )


def aggregate_bursts(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into spans (``first``, ``last``, ``events``) by ``gap``-sized time slot.

    A key's events in one slot always share a session, so ``merge_spans`` needs one row per slot.
    """
    slot = time_slot(F.col(time_col), int(gap.total_seconds())).alias("_slot")
    return (
        events.groupBy(*keys, slot)
        .agg(
            F.min(time_col).alias("first"),
            F.max(time_col).alias("last"),
            F.count("*").alias("events"),
        )
        .drop("_slot")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's bursts or sessions that overlap or are at most ``gap`` apart."""
    key_window = Window.partitionBy(*keys).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", F.col("first") > max_previous_end + F.lit(gap))
        .withColumn("_session", F.count_if("_opens").over(key_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("_session")
    )
