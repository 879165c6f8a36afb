"""Ingestion streams that enrich feed rows, deduplicate them, or buffer them until announced."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.operators.skew import skew_join
from stockmart.plans import feed
from stockmart.plans.dimensions import Dimensions
from stockmart.schemas import (
    FEED,
    FEED_NAME,
    FEED_PAYLOAD,
    FILE_KEY,
    STOCK_KEY,
    STRING,
    build_stock_schema,
)
from stockmart.streaming.job import StreamJob
from stockmart.streaming.logs import BatchLog

REPORT_COLUMNS = ["qty", "updatetime", *FILE_KEY]


class EnrichFeed(StreamJob):
    """Appends accepted rows with their centre and item surrogate keys, and quarantines rejected rows.

    Dimensions are reloaded for each micro-batch, so new versions take effect immediately.
    """

    name = "enriched_feed"

    @cached_property
    def output(self) -> BatchLog:
        schema = build_stock_schema(
            *STOCK_KEY, "distribution_center_sk", "item_sk", *REPORT_COLUMNS
        )
        return self.warehouse.table(BatchLog, self.name, schema)

    @cached_property
    def quarantine(self) -> BatchLog:
        schema = build_stock_schema(*FEED.names, reason=STRING)
        return self.warehouse.table(BatchLog, f"{self.name}_quarantine", schema)

    def stream(self) -> DataFrame:
        return self.feed_stream()

    def write(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        today = self.run.today
        dimensions = Dimensions.read(self.inputs)
        enriched_df = (
            feed.accepted(batch_df, today)
            .select(*STOCK_KEY, *REPORT_COLUMNS)
            .transform(dimensions.lookup_site_key, "updatetime")
            .transform(dimensions.lookup_item_key, "updatetime")
        )
        self.output.append(enriched_df, micro_batch_id)
        self.quarantine.append(feed.get_rejected_rows(batch_df, today), micro_batch_id)

    def result(self) -> DataFrame:
        return self.output.read()


class DropResends(StreamJob):
    """Deduplicates rows by stock key and payload, regardless of how late duplicates arrive.

    The state store key includes the full payload, so a hot stock key does not cause skew.
    """

    name = "distinct_states"

    @cached_property
    def output(self) -> BatchLog:
        return self.warehouse.table(
            BatchLog, self.name, build_stock_schema(*STOCK_KEY, *FEED_PAYLOAD)
        )

    def stream(self) -> DataFrame:
        # Normalize signed zeros and NaNs, because the state store compares keys byte by byte.
        normalized_columns = {
            name: F.nanvl(name, F.lit(float("nan"))) + 0.0 for name in feed.MEASUREMENTS
        }
        states_df = self.accepted_stream().select(*STOCK_KEY, *FEED_PAYLOAD)
        return states_df.withColumns(normalized_columns).dropDuplicates()

    def write(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        self.output.append(batch_df, micro_batch_id)

    def result(self) -> DataFrame:
        return self.output.read()


class AnnouncedRows(StreamJob):
    """Emits accepted rows once a ledger entry announces their file. Either may arrive first.

    A stream-stream join would keep every feed row in state indefinitely and send each file's rows
    to a single task. This job instead stores only the announcements and buffered rows, in tables.
    """

    name = "announced_rows"

    @cached_property
    def output(self) -> BatchLog:
        return self.warehouse.table(
            BatchLog, self.name, build_stock_schema(*STOCK_KEY, *REPORT_COLUMNS)
        )

    @cached_property
    def waiting(self) -> BatchLog:
        return self.warehouse.table(
            BatchLog, f"{self.name}_waiting", self.output.schema
        )

    @cached_property
    def announcements(self) -> BatchLog:
        return self.warehouse.table(
            BatchLog, f"{self.name}_files", build_stock_schema(*FILE_KEY)
        )

    def stream(self) -> DataFrame:
        announcements_df = (
            self.inputs.stream("process_tracker", self.files_per_trigger)
            .filter(F.col("process") == FEED_NAME)
            .selectExpr(
                "batch_id", "data_datetime AS source_filedate", "true AS announces"
            )
        )
        feed_df = self.accepted_stream().selectExpr(
            *STOCK_KEY, *REPORT_COLUMNS, "false AS announces"
        )
        return feed_df.unionByName(announcements_df, allowMissingColumns=True)

    def write(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        known_files_df = self.announcements.before(micro_batch_id)
        unseen_files_df = (
            batch_df.filter("announces")
            .select(FILE_KEY)
            .distinct()
            .join(known_files_df, FILE_KEY, "left_anti")
        )
        new_files_df = self.announcements.append(unseen_files_df, micro_batch_id)
        announced_files_df = known_files_df.union(new_files_df)

        feed_df = batch_df.filter("NOT announces").drop("announces")
        matched_df = skew_join(feed_df, announced_files_df, FILE_KEY, "left_semi")
        released_df = feed.filter_by_files(
            self.waiting.before(micro_batch_id), feed.list_files(new_files_df)
        )
        self.output.append(matched_df.unionByName(released_df), micro_batch_id)
        self.waiting.append(
            skew_join(feed_df, announced_files_df, FILE_KEY, "left_anti"),
            micro_batch_id,
        )

    def result(self) -> DataFrame:
        return self.output.read()
