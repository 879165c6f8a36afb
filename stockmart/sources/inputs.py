"""Input tables, always read with explicit schemas."""

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockmart import schemas

INPUT_SCHEMAS = {
    "raw_stock": schemas.FEED,
    "legacy_stock": schemas.LEGACY,
    "fact_stock": schemas.PUBLISHED_FACT,
    "dim_site": schemas.SITES,
    "dim_item": schemas.ITEMS,
    "dim_calendar": schemas.CALENDAR,
    "dim_time": schemas.TIMES_OF_DAY,
    "stock_status": schemas.STATUSES,
    "process_tracker": schemas.LEDGER,
    "process_dependencies": schemas.DEPENDENCIES,
    "daily_tracker": schemas.DAILY_COUNTS,
}


def create_small_df(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Inputs:
    """Reader for tables stored as ``<folder>/<table_name>.parquet``, each a file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def stream(
        self, table_name: str, files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read the table as a streaming DataFrame that picks up files as they arrive."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table_name])
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{table_name}.parquet}}")
