"""Test merging feed files sequentially with a single write to the fact table."""

import pytest

from stockmart.loads.catch_up import CatchUpError, catch_up
from stockmart.loads.run_report import catch_up_with_report
from stockmart.run import Run
from stockmart.sources.tables import DatePartitionedTable
from tests.support import (
    RUN,
    make_fact_row,
    make_feed_row,
    file_time,
    settings,
    to_row_multiset,
)
from tests.test_catch_up import UPSTREAM, announced
from tests.test_plans import NO_BROADCAST


def test_catch_up_with_report_writes_once_and_matches_catch_up(
    spark, snapshot_of, monkeypatch
):
    snapshot = snapshot_of(
        fact_stock=[make_fact_row(), make_fact_row(stock_sequence_num=9)],
        raw_stock=[
            make_feed_row(1),
            *[make_feed_row(1, idx=2, qty=qty) for qty in (1, 2)],
            make_feed_row(2, idx=2, updatetime=file_time(0)),
            *[make_feed_row(3, qty=qty) for qty in (3, 4)],
        ],
        process_tracker=announced(1, 2, 3),
        process_dependencies=UPSTREAM,
    )
    expected_warehouse = snapshot.restore()
    actual_warehouse = snapshot.restore()
    with pytest.raises(CatchUpError):
        catch_up(expected_warehouse, snapshot, RUN)

    writes = []

    def spy_insert(df, overwrite):
        writes.append(overwrite)
        DatePartitionedTable._insert(actual_warehouse.fact, df, overwrite)

    monkeypatch.setattr(actual_warehouse.fact, "_insert", spy_insert)
    with settings(spark, NO_BROADCAST):
        report_df = catch_up_with_report(actual_warehouse, snapshot, RUN)
    assert len(writes) == 1
    outcomes = to_row_multiset(report_df, "outcome", "inserted_rows", "updated_rows")
    assert outcomes == {("loaded", 2, 1): 1, ("loaded", 0, 2): 1, ("refused", 0, 0): 1}
    for name in ("fact", "ledger", "daily_counts"):
        assert to_row_multiset(
            getattr(actual_warehouse, name).read()
        ) == to_row_multiset(getattr(expected_warehouse, name).read())


def test_missing_required_value_rejects_only_the_affected_file(snapshot_of):
    snapshot = snapshot_of(
        raw_stock=[make_feed_row(2)],
        process_tracker=announced(1, 2),
        process_dependencies=UPSTREAM,
    )
    report_df = catch_up_with_report(snapshot.restore(), snapshot, Run(None, RUN.clock))
    assert to_row_multiset(report_df, "batch_id", "outcome") == {
        (1, "loaded"): 1,
        (2, "refused"): 1,
    }
