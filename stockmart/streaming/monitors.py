"""Running feed counts. Spark holds the aggregates in state, and each trigger upserts the changes."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.plans import feed
from stockmart.schemas import CENTER
from stockmart.sources.tables import DatePartitionedTable
from stockmart.streaming.job import StreamJob


class _RunningCounts(StreamJob):
    output_mode = "update"
    group: str
    window_start: str

    @cached_property
    def output(self) -> DatePartitionedTable:
        schema = self.stream().schema.toNullable()
        return self.warehouse.table(
            DatePartitionedTable,
            self.name,
            schema,
            dated_by=self.window_start,
            period="year",
        )

    def write(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        self.output.upsert(batch_df, [self.group, self.window_start])

    def result(self) -> DataFrame:
        return self.output.read()


class HourlyActivity(_RunningCounts):
    """Counts accepted rows per centre in one-hour tumbling windows on update time."""

    name = "hourly_activity"
    group = CENTER
    window_start = "hour_start"

    def stream(self) -> DataFrame:
        return (
            self.accepted_stream()
            .groupBy(CENTER, F.window("updatetime", "1 hour"))
            .agg(
                F.col("window.start").alias("hour_start"),
                F.count("*").alias("row_count"),
                F.count_if(F.col("status") == "Problem").alias("problem_rows"),
                F.count_if(F.col("qty") <= 0).alias("empty_rows"),
            )
            .drop("window")
        )


class RejectRate(_RunningCounts):
    """Computes the reject rate per source system in three-hour windows on file time, sliding hourly."""

    name = "reject_rate"
    group = "source_systemname"
    window_start = "window_start"

    def stream(self) -> DataFrame:
        return (
            self.feed_stream()
            .groupBy(
                F.window("source_filedate", "3 hours", "1 hour"), "source_systemname"
            )
            .agg(
                F.count("*").alias("row_count"),
                F.count(feed.reject_reason(self.run.today)).alias("rejected_rows"),
            )
            .selectExpr(
                "window.start AS window_start",
                "source_systemname",
                "row_count",
                "rejected_rows",
                "rejected_rows / row_count AS reject_rate",
            )
        )
