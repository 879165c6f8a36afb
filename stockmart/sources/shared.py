"""Checkpoint and stage intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from stockmart.sources.files import hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, initializing it if needed.

    It may be left unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="stockmart-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Use for results returned to the caller."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class Staging:
    """Temporary Parquet storage for intermediate results that a job reads several times.

    Unlike a checkpoint, staged data has size statistics for join planning and supports column
    pruning. Exiting the ``with`` block deletes only this instance's staging directory.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "staging")

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *_) -> None:
        staging_dir, fs = hadoop_path(self._spark, self._folder)
        fs.delete(staging_dir, True)

    def stage(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` to Parquet, optionally partitioned by ``partition_by``, and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        # Dictionary encoding slows the write and makes Spark greatly underestimate broadcast size.
        df.write.option("parquet.enable.dictionary", "false").parquet(
            path, partitionBy=partition_by
        )
        staged_df = self._spark.read.schema(df.schema).parquet(path)
        return staged_df.select(df.columns) if partition_by else staged_df
