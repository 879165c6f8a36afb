"""Check that a merge's shuffle volume scales with its input file, not the whole backlog."""

from stockmart.loads.catch_up import catch_up
from tests.support import (
    RUN,
    at,
    make_fact_row,
    make_feed_row,
    rows_shuffled,
    settings,
    to_row_multiset,
)
from tests.test_catch_up import UPSTREAM, announced
from tests.test_plans import NO_BROADCAST


def test_merge_does_not_shuffle_target_rows_matched_only_by_later_files(
    spark, snapshot_of
):
    num_rows, other_day = 5000, at("2024-01-11")
    later_target_rows = [
        make_fact_row(stock_sequence_num=0, source_created_date=other_day)
    ] * num_rows
    snapshot = snapshot_of(
        fact_stock=[*later_target_rows, make_fact_row()],
        raw_stock=[
            make_feed_row(1),
            make_feed_row(2, idx=0, qty=11),
            make_feed_row(2, idx=0, qty=12),
        ],
        process_tracker=announced(1, 2),
        process_dependencies=UPSTREAM,
    )
    warehouse = snapshot.restore()

    def stop_shuffle_tracking(_):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    with settings(spark, NO_BROADCAST), rows_shuffled(spark) as shuffle_counts:
        catch_up(
            warehouse,
            snapshot,
            RUN,
            deduplicate=True,
            after_merge=stop_shuffle_tracking,
        )
    assert 0 < sum(shuffle_counts) < num_rows // 10
    assert to_row_multiset(warehouse.fact.read(), "stock_qty") == {
        (10,): 1,
        (12,): num_rows,
    }
