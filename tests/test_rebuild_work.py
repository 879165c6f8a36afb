"""Test the salted partitioning that lets a rebuild shuffle the feed only once."""

import pytest
from pyspark.sql import functions as F
from stockmart.operators import skew
from stockmart.operators.lookups import VersionedDimension
from tests.support import at, settings, to_row_multiset
from tests.test_growth import make_hourly_versions
from tests.test_plans import NO_BROADCAST


@pytest.mark.parametrize("history", [400, 2000])
def test_hot_key_is_salted_across_partitions_and_matches_its_versions(
    spark, monkeypatch, history
):
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 10)
    versions_df = make_hourly_versions(spark, history, 1)
    df = versions_df.selectExpr(
        "natural_id AS item", "valid_to AS time", "surrogate_key AS wanted"
    )
    partitioner = skew.SaltedPartitioner(df, "item")
    salted_df = partitioner.deal(df, ["item", "wanted"])
    assert (
        max(to_row_multiset(salted_df.select(F.spark_partition_id())).values())
        < history / 2
    )
    with settings(spark, NO_BROADCAST):
        item_dimension = VersionedDimension(versions_df).for_shares(partitioner)
        result_df = item_dimension.lookup(
            salted_df, "item", "time", key="surrogate_key"
        )
        assert to_row_multiset(result_df, "wanted", "key") == {
            (n, n): 1 for n in range(history)
        }
