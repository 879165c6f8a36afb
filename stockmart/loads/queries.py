"""Named queries that run a load on a copy of a snapshot's tables and return the result."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.control import daily_counts, ledger
from stockmart.errors import LoadRefused
from stockmart.functions.numbers import total
from stockmart.functions.times import date_literal
from stockmart.loads import deploy, dimension_repair, history, maintenance
from stockmart.loads.backfill import backfill
from stockmart.loads.catch_up import MergeResult, catch_up
from stockmart.loads.feed_store import FeedStore
from stockmart.loads.incremental import load_file
from stockmart.loads.retract import retract
from stockmart.loads.run_report import catch_up_with_report
from stockmart.plans.fact_rows import format_for_export
from stockmart.schemas import FACT_NAME, ROW_HASH
from stockmart.snapshot import Snapshot, Source
from stockmart.sources.shared import checkpoint, new_scratch_path
from stockmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# A week of hourly deliveries.
FILES_PER_MERGE = 168


class SimulatedFailure(Exception):
    """Raised deliberately to abort a run and test restart recovery."""


def setup_fact_table(spark: SparkSession, source: Source) -> DataFrame:
    """Deploy the fact table, import the exported rows and return a summary per partition."""
    snapshot = Snapshot.of(spark, source)
    warehouse = Warehouse.fresh(spark)
    deploy.set_up(warehouse)
    deploy.move_in(warehouse, snapshot.fact, dependencies=snapshot.dependencies)
    return (
        warehouse.fact.read()
        .groupBy(warehouse.fact.partition_value().alias("source_created_day"))
        .agg(
            F.count("*").alias("row_count"),
            total("stock_qty").alias("stock_qty"),
            F.lower(F.hex(F.min(ROW_HASH))).alias("min_hash"),
        )
    )


def load_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fact table overwritten from the legacy extract, or unchanged if the load is rejected."""
    snapshot = Snapshot.of(spark, source)
    warehouse = snapshot.restore_fact()
    with _log_and_suppress_rejection():
        history.load_history(warehouse, snapshot, snapshot.run)
    return format_for_export(warehouse.fact.read())


def load_incremental(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the first pending feed file and return the fact table."""
    snapshot = Snapshot.of(spark, source)
    warehouse = snapshot.restore_fact()
    _load_first_pending(warehouse, snapshot)
    return format_for_export(warehouse.fact.read())


def publish_view(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the consumer view, load the next file and return the view's contents."""
    snapshot = Snapshot.of(spark, source)
    warehouse = snapshot.restore_fact()
    view_name = warehouse.publish_view()
    _load_first_pending(warehouse, snapshot)
    return format_for_export(spark.table(view_name))


def catch_up_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Run the hourly job, stopping at the first rejected file if any, and return the fact table."""
    snapshot = Snapshot.of(spark, source)
    warehouse = snapshot.restore()
    with _log_and_suppress_rejection():
        catch_up(warehouse, snapshot, snapshot.run)
    return format_for_export(warehouse.fact.read())


def catch_up_run_report(spark: SparkSession, source: Source) -> DataFrame:
    """Run the hourly job and return each pending file's outcome and its insert and update counts."""
    snapshot = Snapshot.of(spark, source)
    warehouse = Warehouse.fresh(spark)
    deploy.set_up(warehouse)
    deploy.move_in(warehouse, snapshot.fact, snapshot.ledger)
    return catch_up_with_report(warehouse, snapshot, snapshot.run)


def catch_up_restart(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate a failure before the first ledger write, rerun the job and return the fact table."""
    snapshot = Snapshot.of(spark, source)
    warehouse = Warehouse.fresh(spark)
    deploy.set_up(warehouse)
    deploy.move_in(
        warehouse, snapshot.fact, snapshot.ledger, daily_counts=snapshot.daily_counts
    )

    def inject_failure(result: MergeResult) -> None:
        raise SimulatedFailure(result.files)

    with suppress(SimulatedFailure):
        catch_up(
            warehouse,
            snapshot,
            snapshot.run,
            deduplicate=True,
            after_merge=inject_failure,
        )

    reopened = Warehouse(spark, warehouse.root)
    catch_up(
        reopened,
        snapshot,
        snapshot.run,
        deduplicate=True,
        files_per_merge=FILES_PER_MERGE,
    )
    return format_for_export(reopened.fact.read())


def backfill_skipped_files(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the files skipped by the hourly job and return the inserted or updated rows."""
    snapshot = Snapshot.of(spark, source)
    warehouse = Warehouse.fresh(spark)
    deploy.move_in(warehouse, snapshot.fact, snapshot.ledger)
    return format_for_export(backfill(warehouse, snapshot, snapshot.run))


def read_partition_range(
    spark: SparkSession,
    source: Source,
    start_date: date | None = date(2024, 1, 8),
    end_date: date | None = date(2024, 1, 14),
) -> DataFrame:
    """Return the fact rows created within the given date range."""
    fact = Snapshot.of(spark, source).restore_fact().fact
    return format_for_export(fact.read_range(start_date, end_date).drop(ROW_HASH))


def expire_partitions(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the retention policy and return each partition's row count before and after."""
    snapshot = Snapshot.of(spark, source)
    fact = snapshot.restore_fact().fact

    def get_partition_counts(count_column: str) -> DataFrame:
        return fact.partition_sizes().toDF("source_created_day", count_column)

    before_df = checkpoint(get_partition_counts("rows_before"))
    expired_partitions = [
        day.isoformat()
        for day in maintenance.drop_expired_partitions(fact, snapshot.today)
    ]
    return (
        before_df.withColumn(
            "expired",
            F.col("source_created_day").cast("string").isin(expired_partitions),
        )
        .join(get_partition_counts("rows_after"), "source_created_day", "left")
        .fillna(0, ["rows_after"])
    )


def restate_surrogate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Restate surrogate keys for late-arriving or corrected dimensions and return the changed rows."""
    snapshot = Snapshot.of(spark, source)
    return maintenance.restate_keys(snapshot.restore_fact().fact, snapshot.dimensions)


def repair_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the fact table and return each duplicated key's retained row and removed row count."""
    return format_for_export(
        maintenance.remove_duplicates(Snapshot.of(spark, source).restore_fact())
    )


def serve_sql_consumers(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the SQL range function, load a file, apply retention, then query three date ranges."""
    snapshot = Snapshot.of(spark, source)
    warehouse = snapshot.restore_fact()
    range_function = warehouse.publish_range_function()
    _load_first_pending(warehouse, snapshot)
    maintenance.drop_expired_partitions(warehouse.fact, snapshot.today)
    return warehouse.sql(f"""
        SELECT request, date(source_created_date) AS source_created_day, distribution_center_id,
            count(*) AS row_count, coalesce(sum(stock_qty), 0) AS stock_qty,
            max(batch_id) AS last_batch_id
        FROM (
            SELECT 'old' AS request, * FROM {range_function}(NULL, DATE '2016-12-31')
            UNION ALL SELECT 'week', * FROM {range_function}(DATE '2024-01-25', DATE '2024-01-31')
            UNION ALL SELECT 'new', * FROM {range_function}(DATE '2024-01-31', NULL)
        )
        GROUP BY ALL
    """)


def end_of_day_check(
    spark: SparkSession, source: Source, now: datetime = datetime(2024, 1, 31, 23, 10)
) -> DataFrame:
    """Run the day's last hourly load and return each table's daily row count and check result."""
    snapshot = replace(Snapshot.of(spark, source), taken_at=now)
    warehouse = snapshot.restore()
    with _log_and_suppress_rejection():
        catch_up(warehouse, snapshot, snapshot.run)
    return daily_counts.check_day(warehouse, now)


def retract_batches(
    spark: SparkSession, source: Source, batch_date: date = date(2024, 1, 2)
) -> DataFrame:
    """Roll back one day's batches and return the rows they last wrote, with the action taken."""
    snapshot = Snapshot.of(spark, source)
    warehouse = Warehouse.fresh(spark)
    deploy.move_in(warehouse, snapshot.fact, snapshot.ledger)
    loaded_files = ledger.get_recorded_files(snapshot.ledger, FACT_NAME)
    batch_ids = {
        file.batch_id for file in loaded_files if file.file_time.date() == batch_date
    }
    return format_for_export(
        retract(warehouse, snapshot, batch_ids, snapshot.run, since=batch_date)
    )


def repair_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Repair overlaps, gaps and missing IDs, and return the resulting site and item versions."""
    snapshot = Snapshot.of(spark, source)
    return dimension_repair.repair_dimensions(
        Warehouse.fresh(spark), snapshot, snapshot.today
    )


def compact_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Compact the fully loaded feed partitions and return a summary of every partition."""
    snapshot = Snapshot.of(spark, source)
    store = FeedStore(spark, new_scratch_path(spark, "feed"))
    pending_files = snapshot.pending_files()
    store.land(snapshot.feed)
    store.compact(pending_files)
    day = F.col("file_day")
    is_fully_loaded = day.isNotNull() & ~day.isin(
        [*map(date_literal, daily_counts.get_file_dates(pending_files))]
    )
    summary_df = store.summary()
    return summary_df.select(
        day, is_fully_loaded.alias("finished"), *summary_df.columns[1:]
    )


def _load_first_pending(warehouse: Warehouse, snapshot: Snapshot) -> None:
    pending_files = snapshot.pending_files()
    if pending_files:
        with _log_and_suppress_rejection():
            load_file(warehouse, snapshot, pending_files[0], snapshot.run)


@contextmanager
def _log_and_suppress_rejection() -> Iterator[None]:
    """Log and suppress ``LoadRefused`` so queries return the table even if a load is rejected."""
    try:
        yield
    except LoadRefused as error:
        logger.error("load refused: %s", error)
