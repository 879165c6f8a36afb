"""Read and write the append-only run ledger for the fact table load.

An upstream process row marks a file as available, and a fact process row marks it as loaded.
The ledger holds only a few rows per delivery, regardless of data volume.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.functions.times import time_literal
from stockmart.plans.feed import FeedFile, create_files_df, list_files
from stockmart.schemas import FACT_NAME, FEED_NAME, FILE_KEY
from stockmart.sources.tables import UnpartitionedTable

LOADED = "loaded"
PENDING = "pending"
SKIPPED = "skipped"


def get_recorded_files(ledger_df: DataFrame, process: str) -> list[FeedFile]:
    """Return the files recorded by a process, in load order."""
    recorded_df = ledger_df.filter(F.col("process") == process).select(
        "batch_id", "data_datetime"
    )
    return list_files(recorded_df)


def get_file_states(ledger_df: DataFrame, upstream: str = FEED_NAME) -> DataFrame:
    """Return the ``state`` of every file recorded by the upstream or fact process.

    A file not logged as loaded is skipped if its batch id is at or below the fact table's
    high-water mark (its highest batch id). Otherwise it is pending.
    """
    is_logged = F.col("process") == FACT_NAME
    high_water_mark = ledger_df.filter(is_logged).select(F.max("batch_id")).scalar()
    state = F.when(F.col("logged"), LOADED).when(
        F.col("batch_id") <= high_water_mark, SKIPPED
    )
    return (
        ledger_df.filter(F.col("process").isin(upstream, FACT_NAME))
        .groupBy("batch_id", F.col("data_datetime").alias("source_filedate"))
        .agg(F.bool_or(is_logged).alias("logged"))
        .select(*FILE_KEY, state.otherwise(PENDING).alias("state"))
    )


def get_files_in_state(
    ledger_df: DataFrame, *states: str, upstream: str = FEED_NAME
) -> list[FeedFile]:
    """Return the files in any of the given states, in load order."""
    matching_df = get_file_states(ledger_df, upstream).filter(
        F.col("state").isin(*states)
    )
    return list_files(matching_df.select(FILE_KEY))


def build_audit_rows(
    spark: SparkSession,
    files: Sequence[FeedFile],
    started_at: datetime,
    ended_at: datetime,
) -> DataFrame:
    """Build ledger rows that record the files as loaded into the fact table."""
    return create_files_df(spark, files).select(
        F.lit(FACT_NAME).alias("process"),
        F.col("source_filedate").alias("data_datetime"),
        "batch_id",
        time_literal(ended_at).alias("logged_at"),
        time_literal(started_at).alias("started_at"),
        time_literal(ended_at).alias("ended_at"),
    )


def append_audit(
    ledger: UnpartitionedTable,
    files: Sequence[FeedFile],
    started_at: datetime,
    ended_at: datetime,
) -> None:
    """Record the files as loaded in the ledger.

    The rows are written to a single Parquet file, because a partial write could advance the
    high-water mark past the files not yet recorded.
    """
    ledger.append(
        build_audit_rows(ledger.spark, files, started_at, ended_at).coalesce(1)
    )
