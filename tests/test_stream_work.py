"""Test that the streaming upsert shuffles each micro-batch's rows only once."""

from stockmart.streaming.fact_upsert import FactUpsert
from tests.support import (
    RUN,
    at,
    make_feed_row,
    rows_shuffled,
    settings,
    to_row_multiset,
)


def test_micro_batch_rows_and_keys_are_each_shuffled_once(
    spark, snapshot_of, warehouse
):
    snapshot = snapshot_of(
        raw_stock=[
            make_feed_row(batch_id, idx=n, qty=batch_id)
            for batch_id in range(4)
            for n in range(500)
        ],
        dim_item=[
            (n, "A" * n, at("2020-01-01"), at("2030-01-01")) for n in range(1, 200)
        ],
    )
    job = FactUpsert(warehouse, snapshot, RUN)
    low_broadcast_threshold = {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    with settings(spark, low_broadcast_threshold), rows_shuffled(
        spark
    ) as shuffle_row_counts:
        job.write(snapshot.accepted, 0)
    assert sorted(count for count in shuffle_row_counts if count >= 500) == [500, 2000]
    assert to_row_multiset(job.result(), "item_sk", "stock_qty") == {(1, 3): 500}
