from collections import Counter
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stockmart import schemas
from stockmart.errors import LoadRefused
from stockmart.loads import deploy
from stockmart.sources.shared import Staging, get_checkpoint_dir
from stockmart.sources.warehouse import Warehouse
from tests.support import (
    at,
    data_files,
    make_fact_row,
    make_dataframe,
    reopen_warehouse,
    to_row_multiset,
)

DAYS = [date(2024, 1, day) for day in (7, 8, 9)]


def make_published_fact_df(spark, *rows):
    return make_dataframe(spark, schemas.PUBLISHED_FACT, rows)


@pytest.fixture
def fact(spark, warehouse):
    """Return a fact table with one row per date in DAYS, using the day of month as its sequence number."""
    rows = [
        make_fact_row(stock_sequence_num=d.day, source_created_date=at(f"{d} 23:59"))
        for d in DAYS
    ]
    deploy.move_in(warehouse, make_published_fact_df(spark, *rows))
    return warehouse.fact


def collect_sequence_numbers(df) -> list[int]:
    return sorted(row[0] for row in df.select("stock_sequence_num").collect())


def test_set_up_creates_column_comments_upstream_dependency_and_view(spark, warehouse):
    view_name = deploy.set_up(warehouse)
    columns = [
        c for c in spark.catalog.listColumns(warehouse.fact.name) if not c.isPartition
    ]
    assert len(columns) == 42 and all(column.description for column in columns)
    assert sum(not field.nullable for field in schemas.FACT) == 12
    assert to_row_multiset(warehouse.dependencies.read()) == Counter(
        [("fact_stock", "raw_stock")]
    )
    assert spark.table(view_name).columns == schemas.PUBLISHED_FACT.names
    assert spark.catalog.getTable(view_name).tableType == "VIEW"

    assert spark.table(view_name).isEmpty()
    deploy.move_in(warehouse, make_published_fact_df(spark, make_fact_row()))
    assert spark.table(view_name).count() == 1


@pytest.mark.parametrize("column", [f.name for f in schemas.FACT if not f.nullable])
def test_null_in_non_nullable_column_is_rejected(fact, column):
    files_before = data_files(fact)
    invalid_df = fact.read().withColumn(
        column, F.when(F.col("stock_sequence_num") != 8, F.col(column))
    )
    with pytest.raises(LoadRefused, match=column):
        fact.replace(invalid_df)
    assert data_files(fact) == files_before
    assert collect_sequence_numbers(fact.read()) == [7, 8, 9]


def test_failed_write_preserves_data_and_is_not_reported_as_rejection(fact):
    failing_df = fact.read().withColumn(
        "flags", F.raise_error("disk on fire").cast("bigint")
    )
    with pytest.raises(Exception, match="disk on fire") as exc_info:
        fact.replace(failing_df)
    assert not isinstance(exc_info.value, LoadRefused)
    assert collect_sequence_numbers(fact.read()) == [7, 8, 9]


def test_read_range_requires_at_least_one_bound(fact):
    with pytest.raises(ValueError, match="needs a first or a last day"):
        fact.read_range()
    assert collect_sequence_numbers(fact.read_range(first=DAYS[1])) == [8, 9]
    assert collect_sequence_numbers(fact.read_range(last=DAYS[1])) == [7, 8]


def test_read_range_prunes_partitions(fact):
    # Deliberately corrupt an out-of-range partition so that any scan of it fails.
    for file in Path(fact.path.removeprefix("file:")).glob("*=2024-01-07/*.parquet"):
        file.write_bytes(b"not parquet")
    assert collect_sequence_numbers(fact.read_range(DAYS[1], DAYS[1])) == [8]


def test_replace_drops_partitions_missing_from_new_data(spark, warehouse, fact):
    deploy.move_in(
        warehouse,
        make_published_fact_df(spark, make_fact_row(source_created_date=datetime.min)),
    )
    deploy.move_in(
        warehouse,
        make_published_fact_df(spark, make_fact_row(source_created_date=datetime.min)),
    )
    assert fact.partitions() == {date.min}
    assert collect_sequence_numbers(reopen_warehouse(warehouse).fact.read()) == [1]

    deploy.move_in(warehouse, make_published_fact_df(spark))
    assert fact.read().isEmpty() and reopen_warehouse(warehouse).fact.read().isEmpty()


def test_rewriting_dropped_partition_does_not_restore_old_rows(warehouse, fact):
    fact.drop_partitions([DAYS[0]])
    backdated_df = fact.read_range(first=DAYS[2]).withColumn(
        "source_created_date", F.expr("source_created_date - INTERVAL 2 DAYS")
    )
    fact.rewrite(backdated_df)
    assert (
        collect_sequence_numbers(fact.read())
        == collect_sequence_numbers(reopen_warehouse(warehouse).fact.read())
        == [8, 9, 9]
    )


def test_upsert_replaces_all_rows_for_key_and_preserves_other_partitions(
    spark, warehouse
):
    daily_counts = warehouse.daily_counts
    december_row = ("d", "t", date(2023, 12, 1), 1)
    january_row = ("d", "t", DAYS[0], 1)
    daily_counts.replace(
        make_dataframe(
            spark,
            daily_counts.schema,
            [december_row, december_row, january_row, january_row],
        )
    )
    files_before = data_files(daily_counts)

    new_rows = [(*january_row[:3], 5), ("d", "t", DAYS[1], 6)]
    daily_counts.upsert(
        make_dataframe(spark, daily_counts.schema, new_rows),
        ["dataset", "table_name", "count_day"],
    )
    assert to_row_multiset(daily_counts.read()) == Counter(
        [december_row, december_row, *new_rows]
    )
    assert data_files(daily_counts)["2023-12-01"] == files_before["2023-12-01"]


def test_warehouse_root_supports_quotes_and_spaces(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a folder"))
    deploy.move_in(warehouse, make_published_fact_df(spark, make_fact_row()))
    assert reopen_warehouse(warehouse).fact.read().count() == 1


def test_table_name_conflicts_raise_instead_of_overwriting(
    spark, warehouse, fact, tmp_path
):
    with pytest.raises(ValueError, match="is not the table in"):
        deploy.set_up(Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database))
    with pytest.raises(ValueError, match="already has a table"):
        warehouse.save("fact_stock", spark.range(1))


def test_staging_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())
    with Staging(spark) as staging:
        assert staging.stage(spark.range(3)).count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
