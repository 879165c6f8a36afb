"""Sessionization of pick events by location."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.operators.runs import aggregate_bursts, merge_spans
from stockmart.schemas import BIGINT, CENTER, RECORD_KEY, TIME, build_stock_schema
from stockmart.sources.shared import Staging
from stockmart.streaming.job import StreamJob
from stockmart.streaming.logs import RevisionLog

LOCATION = [CENTER, "parent_name"]
SESSION_GAP = timedelta(minutes=30)


class PickSessions(StreamJob):
    """Groups each location's picks into sessions, using ``SESSION_GAP`` as the inactivity gap.

    New picks are merged with their location's stored sessions, so a late pick can extend a session
    or merge two. Spark's built-in session windows would require a watermark and drop such picks.
    """

    name = "pick_sessions"

    @cached_property
    def output(self) -> RevisionLog:
        schema = build_stock_schema(
            *LOCATION, first_pick=TIME, last_pick=TIME, picks=BIGINT
        )
        return self.warehouse.table(
            RevisionLog, self.name, schema, keys=[*LOCATION, "first_pick"]
        )

    def stream(self) -> DataFrame:
        return (
            self.accepted_stream()
            .filter(F.col("lastpicktime").isNotNull() & (F.col("parentname") != ""))
            .selectExpr(*RECORD_KEY, "parentname AS parent_name", "lastpicktime")
            .dropDuplicates()
        )

    def write(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        with Staging(self.warehouse.spark) as staging:
            new_sessions_df = staging.stage(
                aggregate_bursts(batch_df, LOCATION, "lastpicktime", SESSION_GAP)
            )
            current_df = self.output.standing_for(
                new_sessions_df.select(LOCATION), micro_batch_id
            )
            merged_df = merge_spans(
                new_sessions_df.union(current_df), LOCATION, SESSION_GAP
            )
            self.output.revise(
                current_df, merged_df.toDF(*current_df.columns), micro_batch_id
            )

    def result(self) -> DataFrame:
        return self.output.current()
