"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from stockmart.inventory.queries import top_items_per_center
from stockmart.operators import merge
from stockmart.operators.lookups import VersionedDimension
from stockmart.operators.skew import add_group_aggregates
from stockmart.plans.fact_rows import MERGE_WHEN_CHANGED
from stockmart.plans.queries import lookup_surrogate_keys, prepare_batch
from stockmart.snapshot import Snapshot
from stockmart.timeline.queries import stock_movements
from tests.support import get_executed_plan, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_SKEW_LIMITS = {
    **NO_BROADCAST,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def whole_scan_descriptions(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def find_file_scan(plan: str, table_name: str) -> str:
    return next(
        line for line in plan.splitlines() if "FileScan" in line and table_name in line
    )


def test_load_uses_predicate_pushdown_and_hash_joins(spark, messy_dir):
    plan = get_executed_plan(prepare_batch(spark, messy_dir))
    pushed_filters = find_file_scan(plan, "raw_stock").split("PushedFilters")[1]
    for predicate in (
        "LessThanOrEqual(batch_id",
        "In(dq_validation",
        "ThanOrEqual(updatetime",
    ):
        assert predicate in pushed_filters
    assert not re.search("NestedLoop|Cartesian|Python|SortMergeJoin", plan)
    assert plan.count("dim_calendar") == plan.count("dim_time") == 1


def test_dimensions_above_broadcast_threshold_use_sort_merge_join(spark, messy_dir):
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(lookup_surrogate_keys(spark, messy_dir))
    assert plan.count("SortMergeJoin") == 2
    assert plan.count("BroadcastHashJoin") == 6


def test_match_stored_prunes_scan_to_eight_columns(spark, messy_dir):
    stored_df = Snapshot(spark, messy_dir).restore_fact().fact.read()
    plan = get_executed_plan(
        merge.match_stored(
            stored_df, stored_df.filter("batch_id = 0"), MERGE_WHEN_CHANGED
        )
    )
    assert (
        max(
            schema.count(":") for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        )
        == 8
    )


def test_stock_movements_prunes_columns_not_needed_for_tie_breaking(spark, messy_dir):
    assert "lockcode" not in find_file_scan(
        get_executed_plan(stock_movements(spark, messy_dir)), "raw_stock"
    )


def test_top_items_applies_window_group_limit_before_shuffle(spark, messy_dir):
    plan = get_executed_plan(top_items_per_center(spark, messy_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_match_stored_splits_skewed_partitions(spark):
    spec = merge.MergeSpec(["key"], [], "hash")
    stored_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id < 200, id, 0) AS key", "hash(id) AS hash"
    )
    incoming_df = spark.range(200).selectExpr("id AS key", "0 AS hash")
    with settings(spark, SMALL_SKEW_LIMITS):
        assert "skew=true" in get_executed_plan(
            merge.match_stored(stored_df, incoming_df, spec)
        )


def test_versioned_lookup_splits_skewed_partitions(spark):
    timestamp_sql = "TIMESTAMP_NTZ '2024-01-01'"
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "string(if(id < 200, id, 0)) AS item",
        f"{timestamp_sql} AS time",
        "hash(id) AS payload",
    )
    versions_df = spark.range(200).selectExpr(
        "string(id) natural_id",
        "id surrogate_key",
        f"{timestamp_sql} valid_from",
        f"{timestamp_sql} valid_to",
    )
    with settings(spark, SMALL_SKEW_LIMITS):
        for dimension in (
            VersionedDimension(versions_df),
            VersionedDimension(versions_df).flattened(),
        ):
            result_df = dimension.lookup(df, "item", "time", key="surrogate_key")
            assert "skew=true" in get_executed_plan(result_df)


def test_group_aggregates_split_partitions_skewed_by_duplicate_rows(spark):
    df = spark.range(0, 400_000, 1, 8).selectExpr("if(id < 50, id, 0) AS key")
    with settings(spark, SMALL_SKEW_LIMITS):
        assert "skew=true" in get_executed_plan(
            add_group_aggregates(df, ["key"], [F.count("*")])
        )
