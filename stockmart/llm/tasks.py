"""Shared operator utilities for running Python over Arrow batches and building row keys."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockmart.sources.files import hadoop_path
from stockmart.sources.shared import Staging, new_scratch_path

BATCH_BYTES = 4 << 20
_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}
_contexts_with_library = weakref.WeakSet()


class LowFootprintStaging(Staging):
    """Staging that uses small Arrow batches and cleans up shuffle files after each step."""

    def stage(self, df: DataFrame, by: str | None = None) -> DataFrame:
        conf = df.sparkSession.conf
        original_settings = {name: conf.get(name) for name in _LOW_FOOTPRINT_SETTINGS}
        try:
            for name, value in _LOW_FOOTPRINT_SETTINGS.items():
                conf.set(name, value)
            return super().stage(df, by)
        finally:
            for name, value in original_settings.items():
                conf.set(name, value)


def utf8(text_column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key from the id and a hash of the text, so ids may be null or non-unique."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def keyed_rows(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add a join ``key`` and nest the input columns in a ``row`` struct to avoid name conflicts."""
    return df.select(
        row_key(id_column, text_column).alias("key"), F.struct("*").alias("row")
    )


def sql_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and sort within partitions, ahead of compute-intensive work.

    The partition count is explicit so that adaptive query execution does not coalesce partitions
    that are small but expensive to process.
    """
    repartitioned = df.repartition(shuffle_partitions(df.sparkSession), *keys)
    return repartitioned.sortWithinPartitions(*keys)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in Arrow batches of a few megabytes."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: _tuples_to_batches(
            func(_batches_to_tuples(batches)), arrow_schema
        ),
        spark_schema,
    )


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        step = max(1, batch.num_rows * BATCH_BYTES // max(batch.nbytes, 1))
        for offset in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(offset, step).columns)
            )


def _tuples_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in chunked(rows, _row_bytes, BATCH_BYTES):
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _row_bytes(row: tuple) -> int:
    size = 64
    for value in row:
        if isinstance(value, (str, bytes)):
            size += len(value)
        elif isinstance(value, (list, np.ndarray)):
            size += 8 * len(value)
    return size


def chunked[T](
    items: Iterable[T], weight_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each once its weight reaches ``limit``."""
    chunk, weight = [], 0
    for item in items:
        chunk.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield chunk
            chunk, weight = [], 0
    if chunk:
        yield chunk


def ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so Python workers can import it without installing it."""
    package = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path, fs = hadoop_path(spark, new_scratch_path(spark, package.name) + ".zip")
    stream = fs.create(path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    _contexts_with_library.add(spark.sparkContext)
