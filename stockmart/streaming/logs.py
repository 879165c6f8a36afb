"""Append-only streaming tables, partitioned by micro-batch so a retry overwrites its own output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from stockmart.operators.dedup import deduplicate_by_order
from stockmart.operators.skew import skew_join
from stockmart.schemas import FILE_KEY, STOCK_KEY
from stockmart.sources.tables import Table

MICRO_BATCH = "micro_batch"
WITHDRAWN = "withdrawn"
# Number of micro-batches of revisions to accumulate before compacting them into a new snapshot.
COMPACT_EVERY = 16


def _written_before(micro_batch_id: int) -> Column:
    # A literal lets Spark optimize away all joins with the log in the first (and largest) micro-batch.
    return F.col(MICRO_BATCH) < micro_batch_id if micro_batch_id else F.lit(False)


class BatchLog(Table):
    """A table partitioned by micro-batch ID."""

    def __init__(self, spark: SparkSession, name: str, path: str, schema: StructType):
        super().__init__(
            spark, name, path, schema.toNullable(), f"{MICRO_BATCH} bigint"
        )

    def append(self, df: DataFrame, micro_batch_id: int) -> DataFrame:
        """Write ``df`` to the micro-batch's partition and read it back."""
        batch_df = self._checked(df).withColumn(MICRO_BATCH, F.lit(micro_batch_id))
        self.refresh()
        self._insert(batch_df, overwrite=True)
        return self._read_where(F.col(MICRO_BATCH) == micro_batch_id)

    def written_before(self, micro_batch_id: int) -> list[int]:
        """Return the IDs of earlier micro-batches that wrote rows to this table."""
        live, _ = self._partition_folders(self.path)
        written_ids = (int(name.split("=")[1]) for name in live)
        return [written_id for written_id in written_ids if written_id < micro_batch_id]

    def before(self, micro_batch_id: int) -> DataFrame:
        """Read rows from earlier micro-batches, excluding any from a failed attempt at this one."""
        return self._read_where(_written_before(micro_batch_id))


class VersionLog(BatchLog):
    """A log of accepted feed rows, used to replay versions in order when files arrive late."""

    def overtaking(self, arrived: DataFrame, micro_batch_id: int) -> DataFrame | None:
        """Return all previously logged versions of the out-of-order keys in ``arrived``, or None.

        A key is out of order when its file arrives after a later one, or is split across micro-batches.
        The check is cheap, because Parquet statistics let the scan skip earlier feed batches.
        """
        if micro_batch_id == 0:
            return None
        previous_df = self.before(micro_batch_id)
        (min_batch_id,) = arrived.agg(F.min("batch_id")).first()
        first_new_file_df = arrived.groupBy(*STOCK_KEY).agg(
            F.min(F.struct(*FILE_KEY)).alias("first_new")
        )
        late_keys_df = (
            previous_df.filter(F.col("batch_id") >= F.lit(min_batch_id))
            .join(first_new_file_df, STOCK_KEY)
            .filter(F.struct(*FILE_KEY) >= F.col("first_new"))
            .select(STOCK_KEY)
        )
        if late_keys_df.isEmpty():
            return None
        history_df = self._scan().filter(_written_before(micro_batch_id))
        late_key_history_df = history_df.join(late_keys_df, STOCK_KEY, "left_semi")
        applied_df = deduplicate_by_order(
            late_key_history_df, [*STOCK_KEY, *FILE_KEY, MICRO_BATCH], ["ingest_date"]
        )
        return applied_df.drop(MICRO_BATCH)


class RevisionLog(BatchLog):
    """A changelog for a keyed result that late data can update. Micro-batches write only changes.

    Consumers read the view ``<name>_current``: the latest row per key, unless it is a tombstone.
    The stream periodically snapshots that state, and reads only the snapshot and later revisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType,
        keys: Sequence[str],
    ):
        self.keys = list(keys)
        self.columns = schema.names
        log_schema = StructType([*schema, StructField(WITHDRAWN, BooleanType())])
        super().__init__(spark, name, path, log_schema)
        self._states = BatchLog(spark, f"{name}_state", f"{path}_state", log_schema)
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name}_current AS {self._standing_in(name)}"
        )

    def current(self) -> DataFrame:
        return self.spark.table(f"{self.name}_current")

    def standing_for(self, groups_df: DataFrame, micro_batch_id: int) -> DataFrame:
        """Return the rows matching ``groups_df`` that were current before the given micro-batch."""
        previous_df = self._entries_before(micro_batch_id)
        entries_df = skew_join(
            previous_df, groups_df.distinct(), groups_df.columns, "left_semi"
        )
        return self.spark.sql(self._standing_in("{entries}"), entries=entries_df)

    def revise(
        self, current_df: DataFrame, updated_df: DataFrame, micro_batch_id: int
    ) -> None:
        """Log new and changed rows in ``updated_df``, and tombstones for current rows missing from it."""
        old_df = current_df.select(*self.keys, F.struct(*self.columns).alias("old"))
        new_df = updated_df.select(*self.keys, F.struct(*self.columns).alias("new"))
        changes_df = (
            old_df.join(new_df, self.keys, "full")
            .filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(
                F.coalesce("new", "old").alias("row"),
                F.col("new").isNull().alias(WITHDRAWN),
            )
        )
        self.append(changes_df.select("row.*", WITHDRAWN), micro_batch_id)

    def _entries_before(self, micro_batch_id: int) -> DataFrame:
        """Read the latest snapshot and later revisions, compacting them into a new snapshot when due."""
        snapshot_id = max(self._states.written_before(micro_batch_id), default=-1)
        batch_column = F.col(MICRO_BATCH)
        entries_df = self._scan().filter(
            (batch_column > snapshot_id) & _written_before(micro_batch_id)
        )
        if snapshot_id >= 0:
            entries_df = entries_df.union(
                self._states._scan().filter(batch_column == snapshot_id)
            )
        if (
            sum(
                written_id > snapshot_id
                for written_id in self.written_before(micro_batch_id)
            )
            < COMPACT_EVERY
        ):
            return entries_df
        current_df = self.spark.sql(self._standing_in("{entries}"), entries=entries_df)
        snapshot_df = self._states.append(
            current_df.withColumn(WITHDRAWN, F.lit(False)), micro_batch_id - 1
        )
        return snapshot_df.withColumn(MICRO_BATCH, F.lit(micro_batch_id - 1))

    def _standing_in(self, entries: str) -> str:
        window_spec = f"PARTITION BY {', '.join(self.keys)} ORDER BY {MICRO_BATCH} DESC"
        return f"""
            SELECT {", ".join(self.columns)}
            FROM (SELECT *, row_number() OVER ({window_spec}) AS place FROM {entries})
            WHERE place = 1 AND NOT {WITHDRAWN}
        """
