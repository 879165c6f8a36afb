"""Test that a merge removes exactly the rows it overwrites, without shuffling the other stored rows."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockmart.loads.upsert import plan_upsert
from stockmart.plans.fact_rows import add_row_hash
from stockmart.schemas import PUBLISHED_FACT, HIGH_CARDINALITY_COLUMNS
from stockmart.sources import tables
from stockmart.sources.shared import Staging
from tests.support import (
    data_files,
    make_fact_row,
    make_dataframe,
    rows_shuffled,
    settings,
    to_row_multiset,
)
from tests.test_plans import NO_BROADCAST

ROW_COUNT = 10_000
# Keys on both sides of bitmap word and block boundaries, across two date partitions.
CHANGED_KEYS = [1, 63, 64, 1023, 1024, 4999, 5000, 7047, 9998]


@pytest.fixture
def staging(spark):
    with settings(spark, NO_BROADCAST), Staging(spark) as staging:
        yield staging


def populate_fact_table(fact, num_rows: int, key: str = "id", day: str = "0") -> None:
    """Overwrite the fact table with generated rows whose quantity equals their key."""
    template_df = F.broadcast(
        make_dataframe(fact.spark, PUBLISHED_FACT, [make_fact_row()])
    )
    column_overrides = {
        "stock_sequence_num": F.expr(key),
        "stock_qty": F.expr(key),
        "source_created_date": F.expr(
            f"source_created_date + make_dt_interval(int({day}))"
        ),
    }
    ids_df = fact.spark.range(num_rows, numPartitions=1)
    fact.replace(
        add_row_hash(ids_df.crossJoin(template_df).withColumns(column_overrides))
    )


def plan_negation_upsert(fact, keys: list[int], staging):
    selected_df = fact.read().filter(F.col("stock_sequence_num").isin(keys)).distinct()
    incoming_df = add_row_hash(selected_df.withColumn("stock_qty", -F.col("stock_qty")))
    return plan_upsert(fact, staging.stage(incoming_df), staging)


def stock(fact) -> Counter:
    return to_row_multiset(fact.read(), "stock_sequence_num", "stock_qty")


def get_expected_negated_rows(keys) -> Counter:
    return Counter((key, -key if key in CHANGED_KEYS else key) for key in keys)


def test_upsert_write_does_not_shuffle_unchanged_rows(spark, warehouse, staging):
    fact, num_duplicates = warehouse.fact, 3000
    populate_fact_table(
        fact,
        ROW_COUNT + num_duplicates,
        key=f"if(id < {ROW_COUNT}, id, 0)",
        day="id DIV 5000 % 2",
    )
    upsert = plan_negation_upsert(fact, [0, *CHANGED_KEYS], staging)
    with rows_shuffled(spark) as shuffle_row_counts:
        upsert.write()
    assert sum(shuffle_row_counts) < num_duplicates // 10
    assert stock(fact) == get_expected_negated_rows(
        [*range(ROW_COUNT), *[0] * num_duplicates]
    )


def test_partition_with_multiple_large_files_is_not_reshuffled(
    spark, warehouse, staging
):
    fact, num_rows = warehouse.fact, 260_000
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": str(num_rows // 2)}):
        populate_fact_table(fact, num_rows)
    assert len(data_files(fact)["2024-01-10"]) == 2
    upsert = plan_negation_upsert(fact, [1, num_rows - 1], staging)
    with rows_shuffled(spark) as shuffle_row_counts:
        upsert.write()
    assert sum(shuffle_row_counts) < num_rows // 10
    assert fact.read().count() == num_rows
    changed_df = fact.read().filter(F.abs("stock_qty").isin(1, num_rows - 1))
    assert to_row_multiset(changed_df, "stock_qty") == {(-1,): 1, (1 - num_rows,): 1}


@pytest.mark.parametrize("obstacle", ["rows moved", "too many places"])
def test_upsert_falls_back_to_value_matching_when_row_positions_are_unusable(
    warehouse, staging, monkeypatch, obstacle
):
    fact = warehouse.fact
    populate_fact_table(fact, ROW_COUNT)
    upsert = plan_negation_upsert(fact, CHANGED_KEYS, staging)
    if obstacle == "rows moved":
        fact.rewrite(fact.read())
    else:
        monkeypatch.setattr(tables, "MAX_BLOCKS", 1)
        monkeypatch.delattr(tables, "_without_places")
    upsert.write()
    assert stock(fact) == get_expected_negated_rows(range(ROW_COUNT))


def test_high_cardinality_columns_are_not_dictionary_encoded(warehouse):
    def get_dictionary_encoded_columns() -> set[str]:
        (file,) = Path(fact.path.removeprefix("file:")).glob("*=*/*.parquet")
        columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
        return {
            column["path_in_schema"]
            for column in columns
            if column["has_dictionary_page"]
        }

    fact = warehouse.fact
    populate_fact_table(fact, 100)
    assert get_dictionary_encoded_columns() & {
        "stock_status",
        *HIGH_CARDINALITY_COLUMNS,
    } == {"stock_status"}
    fact.rewrite(fact.read())
    assert get_dictionary_encoded_columns() & {
        "stock_status",
        *HIGH_CARDINALITY_COLUMNS,
    } == {"stock_status"}
