"""Stockout and refill alerts for active stock."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockmart.operators.skew import skew_join
from stockmart.plans import feed
from stockmart.schemas import (
    BIGINT,
    FILE_KEY,
    RECORD_KEY,
    STRING,
    TIME,
    build_stock_schema,
)
from stockmart.streaming.job import StreamJob
from stockmart.streaming.logs import RevisionLog, VersionLog

STOCK_LEVEL_COLUMNS = [*RECORD_KEY, *FILE_KEY, "qty", "updatetime"]


def stockout_alerts(levels: DataFrame) -> DataFrame:
    """Return the rows where a record goes out of stock ('out') or back in stock ('refilled').

    Expects at most one stock level per record and file. Null quantities are skipped.
    """
    file_order_window = Window.partitionBy(
        F.xxhash64(*RECORD_KEY), *RECORD_KEY
    ).orderBy(*FILE_KEY)
    is_empty = F.col("qty") <= 0
    return (
        levels.filter(F.col("qty").isNotNull())
        .withColumn("was_empty", F.lag(is_empty, default=False).over(file_order_window))
        .filter(is_empty != F.col("was_empty"))
        .select(
            *STOCK_LEVEL_COLUMNS,
            F.when(is_empty, "out").otherwise("refilled").alias("alert"),
        )
    )


class StockoutAlerts(StreamJob):
    """Appends each alert once. A record's latest alert also serves as its stockout state.

    If a file arrives out of order, alerts for its records are recomputed from the version log, and
    those that no longer apply are retracted.
    """

    name = "stockout_alerts"

    @cached_property
    def output(self) -> RevisionLog:
        schema = build_stock_schema(
            *RECORD_KEY, *FILE_KEY, alert=STRING, qty=BIGINT, updatetime=TIME
        )
        return self.warehouse.table(
            RevisionLog, self.name, schema, keys=[*RECORD_KEY, *FILE_KEY]
        )

    def stream(self) -> DataFrame:
        return self.accepted_stream().filter(F.col("status") == "Active")

    def write(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        version_log = self.warehouse.table(
            VersionLog, f"{self.name}_versions", batch_df.schema
        )
        versions = version_log.append(feed.versions(batch_df), micro_batch_id)
        existing_alerts = self.output.standing_for(
            versions.select(RECORD_KEY), micro_batch_id
        )

        retained_alerts = existing_alerts
        replay_versions = version_log.overtaking(versions, micro_batch_id)
        if replay_versions is not None:
            versions = feed.versions(versions.unionByName(replay_versions))
            retained_alerts = skew_join(
                existing_alerts,
                replay_versions.select(RECORD_KEY),
                RECORD_KEY,
                "left_anti",
            )

        levels = retained_alerts.select(STOCK_LEVEL_COLUMNS).union(
            versions.select(STOCK_LEVEL_COLUMNS)
        )
        self.output.revise(existing_alerts, stockout_alerts(levels), micro_batch_id)

    def result(self) -> DataFrame:
        return self.output.current()
