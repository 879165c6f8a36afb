"""Tests for fact table maintenance: retention, key restatement and deduplication."""

from datetime import date

from stockmart.loads import maintenance
from stockmart.plans.fact_rows import add_row_hash
from stockmart.schemas import ROW_HASH, STOCK_KEY
from stockmart.snapshot import Snapshot
from tests.support import (
    assert_same_rows,
    at,
    data_files,
    make_fact_row,
    records,
    reopen_warehouse,
    to_row_multiset,
)


def test_partition_expires_at_2922_days_old(snapshot_of):
    created_times = [at("2016-02-01 23:59"), at("2016-02-02"), at("2030-01-01")]
    data = snapshot_of(
        fact_stock=[make_fact_row(source_created_date=time) for time in created_times]
    )
    warehouse = data.restore_fact()
    files_before = data_files(warehouse.fact)

    assert maintenance.drop_expired_partitions(warehouse.fact, data.today) == {
        date(2016, 2, 1)
    }
    assert (
        maintenance.drop_expired_partitions(
            reopen_warehouse(warehouse).fact, data.today
        )
        == set()
    )
    assert set(to_row_multiset(warehouse.fact.read(), "source_created_date")) == set(
        zip(created_times[1:])
    )
    assert data_files(warehouse.fact) == files_before

    maintenance.drop_expired_partitions(warehouse.fact, date(2099, 1, 1))
    assert warehouse.fact.read().isEmpty()


def test_restate_keys_changes_only_center_key_item_key_and_row_hash(spark, messy_dir):
    data = Snapshot(spark, messy_dir)
    fact = data.restore_fact().fact
    assert not maintenance.restate_keys(fact, data.dimensions).isEmpty()

    restated_columns = ["distribution_center_sk", "item_sk", ROW_HASH]
    assert_same_rows(
        records(fact.read().drop(*restated_columns)),
        records(data.fact.drop(*restated_columns)),
    )
    assert_same_rows(records(fact.read()), records(add_row_hash(fact.read())))
    files_before = data_files(fact)
    assert maintenance.restate_keys(fact, data.dimensions).isEmpty()
    assert data_files(fact) == files_before


def test_quarantines_all_removed_duplicates(spark, messy_dir):
    warehouse = Snapshot(spark, messy_dir).restore_fact()
    original_rows = records(warehouse.fact.read())
    keys = set(to_row_multiset(warehouse.fact.read(), *STOCK_KEY))
    maintenance.remove_duplicates(warehouse)

    assert to_row_multiset(warehouse.fact.read(), *STOCK_KEY) == dict.fromkeys(keys, 1)
    assert maintenance.remove_duplicates(warehouse).isEmpty()
    quarantined_df = maintenance.get_duplicate_quarantine_table(warehouse).read()
    assert_same_rows(
        records(warehouse.fact.read()) + records(quarantined_df), original_rows
    )


def test_drops_partition_emptied_by_deduplication(snapshot_of):
    stale_row = make_fact_row(
        updated_datetime=None, source_created_date=at("2023-05-05")
    )
    warehouse = snapshot_of(fact_stock=[make_fact_row(), stale_row]).restore_fact()
    maintenance.remove_duplicates(warehouse)
    assert warehouse.fact.partitions() == {date(2024, 1, 10)}
