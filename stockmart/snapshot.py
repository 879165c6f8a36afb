"""Read-only, point-in-time export of all tables, used as input to the named queries."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stockmart.control.ledger import PENDING, get_files_in_state
from stockmart.loads.deploy import move_in
from stockmart.operators.key_filter import build_bloom_filter
from stockmart.plans.dimensions import Dimensions
from stockmart.plans.feed import FeedFile, accepted, filter_by_files
from stockmart.run import Run
from stockmart.schemas import ROW_HASH, STOCK_KEY
from stockmart.sources.inputs import Inputs
from stockmart.sources.warehouse import Warehouse

SNAPSHOT_TIME = datetime(2024, 2, 1)

_WAREHOUSE_ATTR_BY_TABLE = {
    "fact_stock": "fact",
    "process_tracker": "ledger",
    "process_dependencies": "dependencies",
    "daily_tracker": "daily_counts",
}

type Source = str | Snapshot


@dataclass(frozen=True)
class Snapshot(Inputs):
    """An input directory with a fixed clock, so query results are reproducible.

    If ``live`` is set, the fact and control tables are read from that warehouse instead. Queries
    that modify tables always work on copies in a new warehouse.
    """

    taken_at: datetime = SNAPSHOT_TIME
    live: Warehouse | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Snapshot":
        return source if isinstance(source, Snapshot) else cls(spark, source)

    @property
    def run(self) -> Run:
        return Run("loader", lambda: self.taken_at)

    @property
    def today(self) -> date:
        return self.taken_at.date()

    def read(self, table_name: str) -> DataFrame:
        if self.live is not None and table_name in _WAREHOUSE_ATTR_BY_TABLE:
            return (
                getattr(self.live, _WAREHOUSE_ATTR_BY_TABLE[table_name])
                .read()
                .drop(ROW_HASH)
            )
        return super().read(table_name)

    @property
    def feed(self) -> DataFrame:
        return self.read("raw_stock")

    @property
    def accepted(self) -> DataFrame:
        return accepted(self.feed, self.today)

    @property
    def legacy(self) -> DataFrame:
        return self.read("legacy_stock")

    @property
    def statuses(self) -> DataFrame:
        return self.read("stock_status")

    @property
    def fact(self) -> DataFrame:
        return self.read("fact_stock")

    @property
    def dimensions(self) -> Dimensions:
        return Dimensions.read(self)

    @property
    def ledger(self) -> DataFrame:
        return self.read("process_tracker")

    @property
    def dependencies(self) -> DataFrame:
        return self.read("process_dependencies")

    @property
    def daily_counts(self) -> DataFrame:
        return self.read("daily_tracker")

    def pending_files(self) -> list[FeedFile]:
        """Return the announced files above the fact table's watermark, in load order."""
        return get_files_in_state(self.ledger, PENDING)

    def fact_of_pending_keys(self) -> DataFrame:
        """Return fact rows for stock keys in pending files, plus Bloom filter false positives."""
        pending_df = filter_by_files(self.accepted, self.pending_files())
        return self.fact.filter(build_bloom_filter(pending_df.select(STOCK_KEY)))

    def restore_fact(self) -> Warehouse:
        """Restore the exported fact table into a new warehouse."""
        warehouse = Warehouse.fresh(self.spark)
        move_in(warehouse, fact=self.fact)
        return warehouse

    def restore(self) -> Warehouse:
        """Restore the exported fact and control tables into a new warehouse."""
        warehouse = Warehouse.fresh(self.spark)
        move_in(warehouse, self.fact, self.ledger, self.dependencies, self.daily_counts)
        return warehouse
