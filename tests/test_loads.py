"""Tests for the hourly load, history load, rebuild and backfill using small handwritten datasets."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from stockmart.control import ledger
from stockmart.errors import LoadRefused
from stockmart.loads.backfill import backfill
from stockmart.loads.history import load_history
from stockmart.loads.incremental import load_file
from stockmart.plans.feed import FeedFile
from stockmart.run import Run
from tests.support import (
    RUN,
    at,
    data_files,
    make_fact_row,
    make_feed_row,
    file_time,
    make_ledger_row,
    make_legacy_row,
    records,
    to_row_multiset,
)

FIRST = FeedFile(1, file_time(1))
SECOND = FeedFile(2, file_time(2))
STATUSES = [("Active", 4), ("Reserve", 3)]
ALWAYS_VALID_RANGE = (at("2000-01-01"), at("2199-12-31"))


def test_update_applies_older_values_and_nulls_but_preserves_creation_metadata(
    snapshot_of,
):
    older_time = at("2024-01-02 03:04")
    data = snapshot_of(
        fact_stock=[make_fact_row(lock_code="QA")],
        raw_stock=[make_feed_row(updatetime=older_time)],
    )
    warehouse = data.restore_fact()
    assert load_file(warehouse, data, FIRST, RUN) == (0, 1)

    (row,) = records(warehouse.fact.read())
    assert (row["stock_qty"], row["lock_code"], row["batch_id"]) == (10, None, 1)
    assert (row["source_updated_date"], row["pz_updated_date"]) == (
        older_time,
        RUN.clock(),
    )
    assert (row["pz_created_by"], row["pz_updated_by"]) == ("loader", "loader")
    for preserved_column in (
        "source_system_name",
        "source_created_date",
        "pz_created_date",
    ):
        assert row[preserved_column] == make_fact_row()[preserved_column]


def test_rewrites_only_changed_partitions_and_ignores_redelivered_rows(snapshot_of):
    data = snapshot_of(
        fact_stock=[make_fact_row()],
        raw_stock=[
            make_feed_row(1, status="Reserve"),
            make_feed_row(2, status="Reserve", source_systemname="OTHER"),
            make_feed_row(1, idx=2, source_filedate=at("2024-01-31 01:00:01")),
        ],
    )
    warehouse = data.restore_fact()
    files_before = data_files(warehouse.fact)
    assert load_file(warehouse, data, FIRST, RUN) == (1, 0)
    files_after = data_files(warehouse.fact)
    assert files_after == {**files_before, "2024-01-20": files_after["2024-01-20"]}

    assert load_file(warehouse, data, SECOND, RUN) == (0, 0)
    assert data_files(warehouse.fact) == files_after
    stored = to_row_multiset(warehouse.fact.read(), "stock_status", "batch_id")
    assert stored == Counter([("Active", 0), ("Reserve", 1)])


def test_overlapping_dimension_versions_cause_duplicate_insert_then_merge_conflict(
    snapshot_of, warehouse
):
    data = snapshot_of(
        raw_stock=[make_feed_row(1), make_feed_row(2, qty=11), make_feed_row(2, idx=2)],
        dim_item=[(1, "A", *ALWAYS_VALID_RANGE), (2, "A", *ALWAYS_VALID_RANGE)],
    )
    assert load_file(warehouse, data, FIRST, RUN) == (2, 0)
    files_before = data_files(warehouse.fact)
    with pytest.raises(LoadRefused, match="several new rows"):
        load_file(warehouse, data, SECOND, RUN)
    assert data_files(warehouse.fact) == files_before

    assert load_file(warehouse, data, SECOND, RUN, deduplicate=True) == (1, 2)
    assert to_row_multiset(warehouse.fact.read(), "item_sk", "stock_qty") == {
        (2, 11): 2,
        (2, 10): 1,
    }


def test_rejects_load_without_actor(snapshot_of, warehouse):
    data = snapshot_of(raw_stock=[make_feed_row()])
    with pytest.raises(LoadRefused, match="pz_created_by"):
        load_file(warehouse, data, FIRST, Run(None, RUN.clock))
    assert warehouse.fact.read().isEmpty()


def test_history_load_overwrites_fact_table_and_preserves_ledger(snapshot_of):
    data = snapshot_of(
        fact_stock=[make_fact_row(item_id="hourly")],
        process_tracker=[make_ledger_row("fact_stock", 1)],
        stock_status=STATUSES,
        dim_time=[(77, "12:00:00 AM")],
        legacy_stock=[
            make_legacy_row(zqty=Decimal("2.5")),
            make_legacy_row(zdc_id="0007", zupdtime="20220101", zexpdat="20230230"),
            make_legacy_row(zstatus="Reserve"),
            make_legacy_row(zstatus="Unlisted", zidx="x"),
            make_legacy_row(zupdtime="20230230", zidx="9"),
        ],
    )
    warehouse = data.restore()
    for _ in range(2):
        load_history(warehouse, data, RUN)
        stored_df = warehouse.fact.read()
        assert to_row_multiset(stored_df, "stock_status", "stock_qty") == {
            ("Active", 3): 1,
            ("Reserve", 10): 1,
        }
    default_values = to_row_multiset(
        stored_df, "batch_id", "last_pick_datetime", "last_pick_time_sk"
    )
    assert default_values == {(-1, datetime.min, 77): 2}
    assert to_row_multiset(warehouse.ledger.read()) == to_row_multiset(data.ledger)


@pytest.mark.parametrize(
    "fault", [{"zidx": "12.0"}, {"zflags": ""}, {"zexpdat": "20230230"}]
)
def test_history_load_fails_on_malformed_latest_record_and_preserves_existing_rows(
    snapshot_of, fault
):
    data = snapshot_of(
        fact_stock=[make_fact_row()],
        stock_status=STATUSES,
        legacy_stock=[make_legacy_row(zsku="fine"), make_legacy_row(**fault)],
    )
    warehouse = data.restore_fact()
    with pytest.raises(LoadRefused, match="malformed"):
        load_history(warehouse, data, RUN)
    assert to_row_multiset(warehouse.fact.read(), "source_system_name") == {("OLD",): 1}


def test_backfill_overwrites_only_older_rows_and_records_files_in_ledger(snapshot_of):
    incoming_update_time = make_feed_row()["updatetime"]
    data = snapshot_of(
        fact_stock=[
            make_fact_row(stock_qty=1, updated_datetime=None),
            make_fact_row(stock_qty=2, updated_datetime=at("2024-01-01")),
            make_fact_row(stock_qty=3, updated_datetime=incoming_update_time),
        ],
        raw_stock=[
            make_feed_row(1),
            make_feed_row(2, qty=7, updatetime=at("2024-01-19")),
            make_feed_row(2, idx=2),
        ],
        process_tracker=[
            *(make_ledger_row("raw_stock", batch) for batch in (1, 2, 3, 4)),
            make_ledger_row("fact_stock", 3),
        ],
    )
    warehouse = data.restore()
    assert to_row_multiset(backfill(warehouse, data, RUN), "action") == {
        ("update",): 2,
        ("insert",): 1,
    }
    assert to_row_multiset(warehouse.fact.read(), "stock_qty") == {(10,): 3, (3,): 1}
    recorded_files = ledger.get_recorded_files(warehouse.ledger.read(), "fact_stock")
    assert [file.batch_id for file in recorded_files] == [1, 2, 3]

    files_before = data_files(warehouse.fact)
    assert backfill(warehouse, data, RUN).isEmpty()
    assert data_files(warehouse.fact) == files_before
