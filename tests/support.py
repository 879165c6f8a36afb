"""Test helpers for building small tables and comparing results."""

import io
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockmart.run import Run
from stockmart.sources.inputs import INPUT_SCHEMAS
from stockmart.sources.tables import Table
from stockmart.sources.warehouse import Warehouse

RUN = Run("loader", lambda: datetime(2024, 2, 1))


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def file_time(batch_id: int) -> datetime:
    return datetime(2024, 1, 31, batch_id)


def make_feed_row(batch_id: int = 1, **values) -> dict:
    """Build a feed row that passes validation."""
    return {
        "dc_identifier": "7",
        "idx": 1,
        "sku": "A",
        "status": "Active",
        "qty": 10,
        "updatetime": at("2024-01-20 08:00"),
        "source_systemname": "FLOOR",
        "dq_validation_flag": "Yes",
        "batch_id": batch_id,
        "source_filedate": file_time(batch_id),
        **values,
    }


def make_legacy_row(**values) -> dict:
    """Build a valid legacy row."""
    return {
        "zdc_id": "7",
        "zidx": "1",
        "zsku": "A",
        "zstatus": "Active",
        "zqty": Decimal(10),
        "zupdtime": "20230301",
        **values,
    }


def make_fact_row(**values) -> dict:
    """Build an exported fact row with the same merge key as ``make_feed_row``."""
    return {
        "distribution_center_sk": -1,
        "distribution_center_id": "0007",
        "stock_sequence_num": 1,
        "item_id": "A",
        "stock_status": "Active",
        "stock_qty": 5,
        "updated_datetime": at("2024-01-10 08:00"),
        "batch_id": 0,
        "source_system_name": "OLD",
        "source_created_date": at("2024-01-10 08:00"),
        "pz_created_date": at("2024-01-10 09:00"),
        "pz_updated_date": at("2024-01-10 09:00"),
        "pz_created_by": "earlier",
        "pz_updated_by": "earlier",
        **values,
    }


def make_ledger_row(process: str, batch_id: int) -> dict:
    return {
        "process": process,
        "batch_id": batch_id,
        "data_datetime": file_time(batch_id),
    }


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema.toNullable()))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are set to null."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_inputs(folder: Path, **tables: Iterable) -> str:
    """Write each input table as a directory with one Parquet file; omitted tables are empty."""
    for table_name in INPUT_SCHEMAS:
        land(folder, table_name, tables.get(table_name, []))
    return str(folder)


def land(folder: Path | str, table_name: str, rows: Iterable) -> None:
    """Append a Parquet file to an input table."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(
        make_arrow_table(INPUT_SCHEMAS[table_name], rows), table_dir / "_landing"
    )
    (table_dir / "_landing").rename(table_dir / f"part-{part_number}.parquet")


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')")
    return connection.sql(query).to_arrow_table()


def records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(tuple(row.values()) for row in records(df.select(*columns or "*")))


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that rows are equal as multisets, comparing floats to 12 significant digits."""

    def to_multiset(rows: Iterable[Mapping]) -> Counter:
        return Counter(
            tuple((name, _normalize_value(row[name])) for name in row) for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {sorted(unexpected, key=repr)[:2]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert actual_df.columns == expected.column_names
    assert_same_rows(records(actual_df), records(expected))


def data_files(table: Table) -> dict[str, set[str]]:
    """Return the table's Parquet file names, grouped by partition value."""
    partition_dirs = Path(table.path.removeprefix("file:")).glob("*=*")
    return {
        d.name.split("=")[1]: {file.name for file in d.glob("*.parquet")}
        for d in partition_dirs
    }


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from its directories, simulating a new process with no metastore."""
    return Warehouse(warehouse.spark, warehouse.root, f"reopened_{uuid.uuid4().hex}")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def _normalize_value(value):
    if not isinstance(value, float):
        return value
    return "NaN" if math.isnan(value) else float(f"{value:.12g}")


@contextmanager
def rows_shuffled(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that on exit holds the shuffle write record count of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In long sessions Spark evicts skipped stages first. They wrote no shuffle records.
        if tracker.getStageInfo(stage_id) is not None:
            counts.append(store.lastStageAttempt(stage_id).shuffleWriteRecords())
