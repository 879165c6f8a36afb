"""Parquet tables in the Spark catalog.

Tables are external, so a session without a metastore can re-register them from their directories.
The file system is the source of truth: every read first syncs the catalog with it, so different
applications can write to the same table. Concurrent writes to a table are not supported.
"""

import re
import uuid
import zlib
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockmart.errors import LoadRefused
from stockmart.functions.times import date_literal
from stockmart.operators.skew import get_broadcast_threshold, get_conf_bytes, skew_join
from stockmart.sources import files
from stockmart.sources.shared import Staging

# Marker file for a dropped (retired) partition. Spark skips files that start with an underscore.
RETIRED_MARKER = "_RETIRED"
# Commit marker for a full table replacement, created once all of its data is written.
COMPLETE_MARKER = "_COMPLETE"
# Compaction skips files above this size, and each partition's largest other file unless it is tiny.
SETTLED_FILE_BYTES = 4 << 20
TINY_FILE_BYTES = 64 << 10
SCAN_BYTES = 32 << 20
# A row's position within its partition: the file name and the row index in that file.
PLACE = ["_file", "_row"]
# Row positions are broadcast as a bitmap, split into blocks. This many blocks take about 64 MB.
MAX_BLOCKS = 1 << 18
BLOCK_ROWS = 1024

_EPOCH = date(1970, 1, 1)
_NULL_MESSAGE = "null in required column"
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_PLACE_SQL = ["_metadata.file_name AS _file", "_metadata.row_index AS _row"]


def to_sql_literal(text: str) -> str:
    """Escape and quote the text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_date_list(days: Collection[date]) -> str:
    return ", ".join(f"DATE'{day}'" for day in sorted(days)) or "NULL"


def enforce_not_null(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Fail the job on a null in a required column, since Parquet writes do not enforce NOT NULL."""
    checks = {
        name: f"coalesce({name}, raise_error('{_NULL_MESSAGE} {name}'))"
        for name in required
    }
    return df.withColumns({name: F.expr(check) for name, check in checks.items()})


@contextmanager
def _small_scan_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size, since a write sorts all of a task's rows."""
    original_split_size = spark.conf.get(_SPLIT_SETTING)
    spark.conf.set(
        _SPLIT_SETTING, min(get_conf_bytes(spark, _SPLIT_SETTING), SCAN_BYTES)
    )
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_split_size)


class Table:
    """A table with an explicit schema, registered in the catalog on construction if missing.

    Data is stored under ``path``. This is initially the given directory; each full replacement
    switches to a new sibling named ``<directory>.<number>-<random>``. ``varied`` lists the
    high-cardinality columns, for which Parquet dictionary encoding is disabled to save write time.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType,
        partition_ddl: str = "",
        varied: Sequence[str] = (),
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self._home = path
        self._partition_ddl = partition_ddl
        self._write_options = {
            f"parquet.enable.dictionary#{column}": "false" for column in varied
        }
        self.refresh()

    @property
    def path(self) -> str:
        return self._home + self._generation()[1]

    def read(self) -> DataFrame:
        """Read all rows, excluding the partition column."""
        return self._read_where(F.lit(True))

    def refresh(self) -> None:
        """Sync the catalog with the file system, including changes made by other applications."""
        path = self.path
        live, retired = self._partition_folders(path)
        description = f"Kept by stockmart in {path}"
        if self._catalog_description() != description:
            temp_table = f"{self.name}_{uuid.uuid4().hex}"
            self._declare(temp_table, path, description)
            self._add_partitions(temp_table, live)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self.spark.sql(f"ALTER TABLE {temp_table} RENAME TO {self.name}")
            self._update_live_view()
        elif (registered := self._listed()) != live:
            self._add_partitions(self.name, live - registered)
            if drop_clauses := ", ".join(map(_partition_clause, registered - live)):
                self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {drop_clauses}")
            self._update_live_view()
        self.spark.catalog.refreshTable(self.name)

    def live_view(self) -> str:
        """Create a view of the live partitions, kept up to date from now on, and return its name.

        The view excludes retired partitions even if a table repair adds them back to the catalog.
        """
        _, retired = self._partition_folders(self.path)
        values = ", ".join(
            to_sql_literal(name.split("=")[1]) for name in sorted(retired)
        )
        predicate = (
            f"{self._partition_ddl.split()[0]} NOT IN ({values})" if retired else "true"
        )
        view = f"{self.name}_live"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {self.name} WHERE {predicate}"
        )
        return view

    def stage(self, df: DataFrame, staging: Staging) -> DataFrame:
        """Stage rows for a later write, applying that write's validation up front."""
        with self._nulls_refused():
            return staging.stage(self._checked(df))

    def _update_live_view(self) -> None:
        if self.spark.catalog.tableExists(f"{self.name}_live"):
            self.live_view()

    def _scan(self) -> DataFrame:
        self.refresh()
        return self.spark.table(self.name)

    def _read_where(self, condition: Column) -> DataFrame:
        return self._scan().filter(condition).selectExpr(self.schema.names)

    def _generation(self) -> tuple[int, str]:
        """Return the generation number and directory suffix of the latest committed replacement."""
        markers = files.glob_suffixes(
            self.spark, self._home, f".[0-9]*-*/{COMPLETE_MARKER}"
        )
        suffixes = [marker.split("/")[0] for marker in markers]
        return max(
            ((int(name[1:].split("-")[0]), name) for name in suffixes), default=(0, "")
        )

    def _partition_folders(self, path: str) -> tuple[set[str], set[str]]:
        """Return the directory names of the live partitions and the retired partitions."""
        if not self._partition_ddl:
            return set(), set()
        stored, retired = (
            {
                suffix.split("/")[1]
                for suffix in files.glob_suffixes(self.spark, path, pattern)
            }
            for pattern in ("/*=*", f"/*=*/{RETIRED_MARKER}")
        )
        return stored - retired, retired

    def _listed(self) -> set[str]:
        """Return the names of the partitions registered in the catalog."""
        if not self._partition_ddl:
            return set()
        return {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def _catalog_description(self) -> str | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        description = self.spark.catalog.getTable(self.name).description or ""
        if not re.match(
            rf"Kept by stockmart in {re.escape(self._home)}($|\.\d+-)", description
        ):
            raise ValueError(
                f"{self.name} exists, but is not the table in {self._home}"
            )
        return description

    def _declare(self, name: str, path: str, description: str) -> None:
        files.make_directory(self.spark, path)
        partition_ddl = self._partition_ddl
        options = {"partitionOverwriteMode": "dynamic", **self._write_options}
        options_sql = ", ".join(
            f"{to_sql_literal(key)} {to_sql_literal(value)}"
            for key, value in options.items()
        )
        layout_sql = f"OPTIONS ({options_sql}) PARTITIONED BY ({partition_ddl})"
        self.spark.sql(
            f"CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet "
            f"{layout_sql if partition_ddl else ''} LOCATION {to_sql_literal(path)} "
            f"COMMENT {to_sql_literal(description)}"
        )

    def _add_partitions(self, table: str, partition_names: set[str]) -> None:
        if add_clauses := " ".join(map(_partition_clause, partition_names)):
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {add_clauses}")

    def _checked(self, df: DataFrame) -> DataFrame:
        required = [field.name for field in self.schema if not field.nullable]
        return enforce_not_null(df.selectExpr(self.schema.names), required)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        live, retired = self._partition_folders(self.path)
        if live - self._listed():
            raise LoadRefused(
                f"{self.name} was written by another application since it was read"
            )
        # Streaming queries write through a cloned session, and each session caches the table.
        df.sparkSession.catalog.refreshTable(self.name)
        with self._nulls_refused():
            df.write.insertInto(self.name, overwrite)
        self.spark.catalog.refreshTable(self.name)
        if retired:
            self._update_live_view()

    @contextmanager
    def _nulls_refused(self) -> Iterator[None]:
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            null_violation = re.search(
                rf"USER_RAISED_EXCEPTION] ({_NULL_MESSAGE} \w+)", str(error)
            )
            if null_violation:
                raise LoadRefused(f"{self.name}: {null_violation.group(1)}") from error
            raise


def _partition_clause(name: str) -> str:
    column, value = name.split("=")
    return f"PARTITION ({column} = '{value}')"


class UnpartitionedTable(Table):
    """An append-only table without partitions."""

    def append(self, df: DataFrame) -> None:
        self._insert(self._checked(df), overwrite=False)


class DatePartitionedTable(Table):
    """A table partitioned by the day, month or year of one of its columns.

    Rewrites use dynamic partition overwrite: Spark commits the new partitions only after all
    tasks have succeeded. A failed or rejected write therefore changes nothing, and a write may
    read the partitions that it replaces.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType,
        dated_by: str,
        period: str = "day",
        varied: Sequence[str] = (),
    ):
        self.dated_by = dated_by
        self.partition = f"stored_{period}"
        date_sql = f"CAST({dated_by} AS date)"
        self._partition_sql = (
            date_sql if period == "day" else f"trunc({date_sql}, '{period}')"
        )
        super().__init__(spark, name, path, schema, f"{self.partition} date", varied)

    def partition_value(self) -> Column:
        """Return the partition column expression: the first day of each row's period."""
        return F.expr(self._partition_sql).alias(self.partition)

    def partitions(self) -> set[date]:
        """Return the dates of the live partitions."""
        live, _ = self._partition_folders(self.path)
        return {date.fromisoformat(name.split("=")[1]) for name in live}

    def partitions_of(self, df: DataFrame) -> set[date]:
        """Collect the distinct partition values of ``df``, at most one per calendar day."""
        return {
            row[0] for row in df.select(self.partition_value()).distinct().collect()
        }

    def is_small(self) -> bool:
        """Return whether the total file size is within the session's broadcast threshold."""
        plan = (
            self._scan().filter(F.col(self.partition).isNotNull())._jdf.queryExecution()
        )
        return int(
            str(plan.optimizedPlan().stats().sizeInBytes())
        ) <= get_broadcast_threshold(self.spark)

    def partition_sizes(self) -> DataFrame:
        """Return the row ``count`` of each partition."""
        return self._scan().groupBy(self.partition).count()

    def belongs_in(self, partitions: Collection[date]) -> Column:
        """Return a predicate matching rows whose partition value is in ``partitions``."""
        return F.expr(f"{self._partition_sql} IN ({_format_date_list(partitions)})")

    def read_partitions(self, partitions: Collection[date]) -> DataFrame:
        return self._read_where(
            F.expr(f"{self.partition} IN ({_format_date_list(partitions)})")
        )

    def read_with_places(self, partitions: Collection[date] | None = None) -> DataFrame:
        """Read all or selected partitions with row positions (``PLACE``), valid until the next rewrite."""
        df = self._scan() if partitions is None else self._scan_of(partitions)
        return df.selectExpr(*self.schema.names, *_PLACE_SQL)

    def read_range(
        self, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Read the partitions from ``first`` to ``last`` inclusive, pruning all others.

        At least one bound is required, to prevent accidental full table scans.
        """
        if first is None and last is None:
            raise ValueError(f"reading {self.name} needs a first or a last day")
        bounds = date_literal(first or date.min), date_literal(last or date.max)
        return self._read_where(F.col(self.partition).between(*bounds))

    def rewrite(self, df: DataFrame, vacate: Collection[date] = ()) -> None:
        """Overwrite the partitions present in ``df``.

        Partitions in ``vacate`` are dropped if they receive no rows. All others are unchanged.
        """
        rebalanced_df = self._gathered(df)
        if not vacate:
            self._insert(rebalanced_df, overwrite=True)
            return
        observation = Observation()
        days_metric = F.collect_set(F.unix_date(self.partition)).alias("days")
        self._insert(rebalanced_df.observe(observation, days_metric), overwrite=True)
        written_partitions = {
            _EPOCH + timedelta(days=epoch_day) for epoch_day in observation.get["days"]
        }
        self.drop_partitions(set(vacate) - written_partitions)

    def amend(
        self,
        partitions: Collection[date],
        condition: Column,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite partitions, applying ``transform`` to the rows that match ``condition``.

        No partition may be left empty. Unchanged rows are written without a shuffle, except those
        in small files, which are compacted with the updated rows so small files do not accumulate.
        """
        target_df = self._scan_of(partitions)
        is_compacted = _is_compacted(self._files_of(target_df))
        updated_df = transform(
            target_df.filter(condition).selectExpr(self.schema.names)
        )
        small_files_df = target_df.filter(~is_compacted & ~condition)
        self._write_over(
            target_df.filter(is_compacted & ~condition), small_files_df, updated_df
        )

    def try_substitute(
        self, partitions: Collection[date], old_df: DataFrame, new_df: DataFrame
    ) -> bool:
        """Rewrite partitions in one scan, deleting the rows in ``old_df`` and inserting ``new_df``.

        ``old_df`` needs only the date and ``PLACE`` columns. No partition may be left empty.
        Returns False without writing if there are too many row positions to broadcast, or if a file
        was rewritten since they were read. ``amend`` has neither limitation, but scans twice.
        """
        target_df = self._scan_of(partitions)
        data_files = self._files_of(target_df)
        positions_df = old_df.select(self.partition_value(), *PLACE)
        block_estimate = F.expr(
            f"least(count(*), max(_row) DIV {BLOCK_ROWS} + 1) AS blocks"
        )
        affected_files = (
            positions_df.groupBy(self.partition, "_file").agg(block_estimate).collect()
        )
        missing_files = {file[:2] for file in affected_files} - {
            file[:2] for file in data_files
        }
        if missing_files or sum(file.blocks for file in affected_files) > MAX_BLOCKS:
            return False

        is_compacted = _is_compacted(data_files)
        compacted_df, small_files_df = (
            _without_places(
                target_df.filter(predicate).selectExpr("*", *_PLACE_SQL),
                positions_df,
                self.partition,
            )
            for predicate in (is_compacted, ~is_compacted)
        )
        self._write_over(compacted_df, small_files_df, new_df)
        return True

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table's contents with ``df``.

        Data is written to a new directory and committed with a marker file. The old directory is kept.
        """
        generation_path = (
            f"{self._home}.{self._generation()[0] + 1}-{uuid.uuid4().hex[:8]}"
        )
        with self._nulls_refused():
            writer = self._gathered(df).write.options(**self._write_options)
            writer.parquet(generation_path, partitionBy=self.partition)
        files.touch(self.spark, f"{generation_path}/{COMPLETE_MARKER}")
        self.refresh()

    def replace_keys(self, keys: DataFrame, df: DataFrame) -> None:
        """Delete the rows that match ``keys`` and insert ``df``.

        ``keys`` must include the date column and cover every partition present in ``df``.
        """
        affected_partitions = self.partitions_of(keys)
        if affected_partitions:
            unchanged_df = skew_join(
                self.read_partitions(affected_partitions),
                keys,
                keys.columns,
                "left_anti",
            )
            self.rewrite(unchanged_df.unionByName(df), vacate=affected_partitions)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``, which must include the date column."""
        with Staging(self.spark) as staging:
            staged_df = staging.stage(df)
            self.replace_keys(staged_df.select(*keys), staged_df)

    def drop_partitions(self, partitions: Collection[date]) -> None:
        """Soft-delete partitions by marking their directories as retired. The files are kept."""
        if not partitions:
            return
        path = self.path
        for value in self.partitions().intersection(partitions):
            files.touch(self.spark, f"{path}/{self.partition}={value}/{RETIRED_MARKER}")
        self.refresh()

    def _scan_of(self, partitions: Collection[date]) -> DataFrame:
        return self._scan().filter(
            f"{self.partition} IN ({_format_date_list(partitions)})"
        )

    def _files_of(self, scan_df: DataFrame) -> list[Row]:
        """Collect the partition, name, path and size of each non-empty file."""
        metadata_columns = [
            f"_metadata.file_{field}" for field in ("name", "path", "size")
        ]
        return (
            scan_df.filter("_metadata.row_index = 0")
            .select(self.partition, *metadata_columns)
            .collect()
        )

    def _write_over(
        self, compacted_df: DataFrame, small_files_df: DataFrame, new_df: DataFrame
    ) -> None:
        """Overwrite partitions with the union of the inputs, without shuffling ``compacted_df``."""
        rebalanced_df = self._gathered(
            small_files_df.selectExpr(self.schema.names).unionByName(new_df)
        )
        with _small_scan_partitions(self.spark):
            self._insert(
                self._placed(compacted_df).union(rebalanced_df), overwrite=True
            )

    def _placed(self, df: DataFrame) -> DataFrame:
        with_partition_df = self._checked(df).withColumn(
            self.partition, self.partition_value()
        )
        return enforce_not_null(with_partition_df, [self.partition])

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so each small partition becomes one file and large ones are split across tasks."""
        return self._placed(df).hint("rebalance", self.partition)


def _is_compacted(data_files: Sequence[Row]) -> Column:
    """Return a predicate matching files that need no compaction. Spark can use it to prune files."""
    medium_files = [
        file
        for file in data_files
        if TINY_FILE_BYTES <= file.file_size <= SETTLED_FILE_BYTES
    ]
    medium_files.sort(key=lambda file: file.file_size)
    largest_by_partition = {partition: path for partition, _, path, _ in medium_files}
    is_large = F.col("_metadata.file_size") > SETTLED_FILE_BYTES
    return is_large | F.col("_metadata.file_path").isin(
        list(largest_by_partition.values())
    )


def _without_places(
    df: DataFrame, positions_df: DataFrame, partition_column: str
) -> DataFrame:
    """Remove the rows at the given positions with an anti join against a broadcast bitmap."""
    word_index = f"int(_row % {BLOCK_ROWS} DIV 64)"
    bit_mask = "shiftleft(1L, int(_row % 64))"
    words_sql = ", ".join(
        f"bit_or(if({word_index} = {n}, {bit_mask}, 0L))"
        for n in range(BLOCK_ROWS // 64)
    )
    bitmap_df = (
        positions_df.groupBy(
            partition_column, "_file", F.expr(f"_row DIV {BLOCK_ROWS}")
        )
        .agg(F.expr(f"array({words_sql})"))
        .toDF("_in_partition", "_in_file", "_block", "_words")
    )
    is_deleted = (
        f"{partition_column} = _in_partition AND _file = _in_file AND _row DIV {BLOCK_ROWS} = _block "
        f"AND (get(_words, {word_index}) & {bit_mask}) != 0"
    )
    return df.join(F.broadcast(bitmap_df), F.expr(is_deleted), "left_anti")
