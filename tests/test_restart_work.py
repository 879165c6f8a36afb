"""Test that interrupted runs and shared merges avoid redundant work."""

import pytest

from stockmart.loads.catch_up import catch_up
from stockmart.operators import merge
from tests.support import (
    RUN,
    make_feed_row,
    make_dataframe,
    rows_shuffled,
    settings,
    to_row_multiset,
)
from tests.test_catch_up import UPSTREAM, announced
from tests.test_plans import NO_BROADCAST


def test_failure_after_first_file_skips_key_lookups_for_later_files(spark, snapshot_of):
    later_rows = [
        make_feed_row(batch_id, idx=n) for batch_id in range(2, 22) for n in range(100)
    ]
    snapshot = snapshot_of(
        raw_stock=[make_feed_row(1), *later_rows],
        process_tracker=announced(*range(1, 22)),
        process_dependencies=UPSTREAM,
    )
    warehouse = snapshot.restore()

    def inject_failure(_):
        raise ConnectionError

    with rows_shuffled(spark) as shuffle_row_counts, pytest.raises(ConnectionError):
        catch_up(warehouse, snapshot, RUN, deduplicate=True, after_merge=inject_failure)
    assert max(shuffle_row_counts) < len(later_rows) / 2
    assert warehouse.fact.read().count() == 1


def test_merge_shuffles_incoming_rows_once(spark):
    spec = merge.MergeSpec(["key"], ["origin"], "hash")
    schema = "key int, hash int, origin string"
    stored_df = make_dataframe(spark, schema, [(0, 0, "old")])
    incoming_df = make_dataframe(
        spark, schema, [(key, 1, "new") for key in range(1000)]
    )
    matches_df = make_dataframe(
        spark, f"{schema}, action string", [(0, 0, "old", merge.UPDATE)]
    )
    with settings(spark, NO_BROADCAST), rows_shuffled(spark) as shuffle_row_counts:
        merged_rows = to_row_multiset(
            merge.scd1_merge(stored_df, incoming_df, matches_df, spec), "hash", "origin"
        )
    assert merged_rows == {(1, "old"): 1, (1, "new"): 999}
    assert shuffle_row_counts.count(1000) == 1
