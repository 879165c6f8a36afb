"""Tests for daily row counts maintained per fact partition."""

from datetime import date

from stockmart.control import daily_counts
from stockmart.loads.catch_up import catch_up
from tests.support import (
    RUN,
    at,
    make_fact_row,
    make_feed_row,
    file_time,
    to_row_multiset,
)
from tests.test_catch_up import UPSTREAM, announced


def test_recounts_rewritten_partition_and_preserves_other_counts(snapshot_of):
    day = date(2024, 1, 31)
    recent_update = {"source_updated_date": file_time(0)}
    data = snapshot_of(
        fact_stock=[
            make_fact_row(**recent_update),
            make_fact_row(
                stock_sequence_num=2,
                source_created_date=at("2024-01-11"),
                **recent_update
            ),
        ],
        raw_stock=[make_feed_row(1)],
        process_tracker=announced(1),
        process_dependencies=UPSTREAM,
    )
    warehouse = data.restore()
    counts = daily_counts.count_rows_per_partition(
        warehouse.fact, warehouse.fact.read(), [day]
    )
    assert counts == {date(2024, 1, 10): {day: 1}, date(2024, 1, 11): {day: 1}}
    catch_up(warehouse, data, RUN)
    assert to_row_multiset(warehouse.daily_counts.read(), "count_day", "row_count") == {
        (day, 1): 1
    }
