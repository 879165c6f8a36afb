"""Feed storage, partitioned by file date, with one data file per delivery until compaction."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockmart.functions.numbers import total
from stockmart.plans.feed import FeedFile, has_file
from stockmart.schemas import BIGINT, DATE, FEED, FILE_KEY, build_stock_schema
from stockmart.sources.inputs import create_small_df

ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class FeedStore:
    """Parquet feed store. Rows missing a batch ID or file time form one delivery with a null date."""

    spark: SparkSession
    folder: str

    def land(self, df: DataFrame) -> None:
        """Append the rows, writing one data file per delivery."""
        partitioned_df = _add_delivery_columns(df).repartition("delivery")
        partitioned_df.write.parquet(
            self.folder, mode="append", partitionBy=["file_day", "delivery"]
        )

    def read(self, *days: date) -> DataFrame:
        """Read the given date partitions, or the entire feed if none are given."""
        paths = [f"{self.folder}/file_day={day}" for day in days] or [self.folder]
        return self.spark.read.schema(FEED).parquet(*paths, recursiveFileLookup=True)

    def summary(self) -> DataFrame:
        """Return the delivery count, row count, total quantity and data file count per file date."""
        df = _add_delivery_columns(
            self.read().withColumn("data_file", F.col("_metadata.file_path"))
        )
        return (
            df.groupBy("file_day", "delivery", "data_file")
            .agg(F.count("*").alias("row_count"), total("qty").alias("qty"))
            .groupBy("file_day")
            .agg(
                F.count_distinct("delivery").alias("deliveries"),
                F.sum("row_count").alias("row_count"),
                F.sum("qty").alias("qty"),
                F.count_distinct("data_file").alias("data_files"),
            )
        )

    def compact(
        self, pending_files: Sequence[FeedFile], rows_per_file: int = ROWS_PER_FILE
    ) -> set[date]:
        """Compact partitions with too many data files and no pending feed files, and return their dates.

        Partitions are replaced only after all have been written, so a failed job changes nothing.
        """
        fragmented_df = (
            self.summary()
            .withColumn("wanted", F.ceil(F.col("row_count") / rows_per_file))
            .filter("file_day IS NOT NULL AND data_files > wanted")
            .select("file_day", "wanted")
        )
        pending_days = {file.file_time.date() for file in pending_files}
        target_file_counts = {
            day: count
            for day, count in fragmented_df.collect()
            if day not in pending_days
        }
        if target_file_counts:
            schema = build_stock_schema(file_day=DATE, wanted=BIGINT)
            (
                _add_delivery_columns(self.read(*target_file_counts))
                .join(
                    F.broadcast(
                        create_small_df(self.spark, schema, target_file_counts.items())
                    ),
                    "file_day",
                )
                .repartition(
                    "file_day", F.pmod(F.xxhash64(*FEED.names), F.col("wanted"))
                )
                .select(*FEED.names, "file_day")
                .write.option("partitionOverwriteMode", "dynamic")
                .parquet(self.folder, mode="overwrite", partitionBy="file_day")
            )
        return set(target_file_counts)


def _add_delivery_columns(df: DataFrame) -> DataFrame:
    delivery_id = F.translate(
        F.concat_ws("_", *[F.col(column).cast("string") for column in FILE_KEY]),
        " :",
        "T",
    )
    return df.withColumns(
        {
            "file_day": F.when(has_file(), F.col("source_filedate").cast("date")),
            "delivery": F.when(has_file(), delivery_id).otherwise("none"),
        }
    )
