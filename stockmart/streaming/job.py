"""Base class for streaming jobs, handling checkpointing and the query lifecycle."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockmart.plans import feed
from stockmart.run import Run
from stockmart.schemas import FEED_NAME
from stockmart.sources.inputs import Inputs
from stockmart.sources.warehouse import Warehouse

# State never expires, so use RocksDB to keep it off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# An availableNow run may end before Spark's maintenance task snapshots and closes the state store.
SINGLE_RUN_SETTINGS = {
    **STATE_SETTINGS,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

_SETTINGS_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that writes to warehouse tables. New instances resume from the checkpoint."""

    name: str
    output_mode = "append"

    def __init__(
        self,
        warehouse: Warehouse,
        inputs: Inputs,
        run: Run,
        files_per_trigger: int | None = None,
    ):
        self.warehouse = warehouse
        self.inputs = inputs
        self.run = run
        self.files_per_trigger = files_per_trigger

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write``."""

    @abstractmethod
    def write(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query. Without an interval such as '1 minute', process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with _apply_default_settings(
            self.warehouse.spark,
            STATE_SETTINGS if trigger_interval else SINGLE_RUN_SETTINGS,
        ):
            return (
                self.stream()
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self.write)
                .option(
                    "checkpointLocation",
                    f"{self.warehouse.root}/_checkpoints/{self.name}",
                )
                .trigger(**trigger)
                .start()
            )

    def follow(self, trigger_interval: str, poll_seconds: float = 1.0) -> None:
        """Run until stopped, restarting at year rollover because the load window is fixed at startup."""
        while True:
            start_year = self.run.today.year
            query = self.start(trigger_interval)
            while self.run.today.year == start_year:
                if query.awaitTermination(poll_seconds):
                    return
            query.stop()

    def process_available(self) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()

    def feed_stream(self) -> DataFrame:
        return self.inputs.stream(FEED_NAME, self.files_per_trigger)

    def accepted_stream(self) -> DataFrame:
        return feed.accepted(self.feed_stream(), self.run.today)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a query can copy them at startup."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
