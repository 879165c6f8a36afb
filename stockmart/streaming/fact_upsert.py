"""Streaming upsert that updates the fact table as files arrive instead of hourly."""

from pyspark.sql import DataFrame

from stockmart.loads.upsert import plan_upsert
from stockmart.operators.skew import skew_join
from stockmart.plans import fact_rows
from stockmart.plans.dimensions import Dimensions
from stockmart.schemas import STOCK_KEY
from stockmart.sources.shared import Staging
from stockmart.streaming.job import StreamJob
from stockmart.streaming.logs import VersionLog


class FactUpsert(StreamJob):
    """Upserts record versions in file order, with one merge per micro-batch.

    The fact table serves as the state. Keys whose files arrive out of order are replayed from the
    version log, so the inserted rows do not depend on arrival order or micro-batch boundaries.
    """

    name = "fact_upsert"

    def stream(self) -> DataFrame:
        return self.accepted_stream()

    def write(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        version_log = self.warehouse.table(
            VersionLog, "fact_upsert_versions", batch_df.schema
        )
        versions_df = version_log.append(batch_df, micro_batch_id)
        with Staging(self.warehouse.spark) as staging:
            replay_df = version_log.overtaking(versions_df, micro_batch_id)
            if replay_df is not None:
                replay_df = staging.stage(replay_df)
                self._take_back(replay_df)
                versions_df = versions_df.unionByName(replay_df)

            dimensions = Dimensions.read(self.inputs)
            changes_df = staging.stage(
                fact_rows.compute_feed_net_changes(versions_df, dimensions, self.run)
            )
            plan_upsert(self.warehouse.fact, changes_df, staging).write()

    def result(self) -> DataFrame:
        return self.warehouse.fact.read()

    def _take_back(self, versions_df: DataFrame) -> None:
        """Roll back the inserts made by these versions, as an earlier version may need to make them."""
        fact = self.warehouse.fact
        insert_keys_df = versions_df.selectExpr(
            *STOCK_KEY,
            "updatetime AS source_created_date",
            "source_systemname AS source_system_name",
        ).distinct()
        join_keys = insert_keys_df.columns
        affected_partitions = fact.partitions_of(
            skew_join(fact.read(), insert_keys_df, join_keys, "left_semi")
        )
        if affected_partitions:
            unchanged_df = skew_join(
                fact.read_partitions(affected_partitions),
                insert_keys_df,
                join_keys,
                "left_anti",
            )
            fact.rewrite(unchanged_df, vacate=affected_partitions)
