"""No stored row may be lost or revived by another application, a failure or a table repair."""

from datetime import date

import pytest

from stockmart.errors import LoadRefused
from stockmart.loads import maintenance
from stockmart.loads.history import load_history
from stockmart.loads.incremental import load_file
from stockmart.plans.feed import FeedFile
from stockmart.sources import files
from stockmart.sources.tables import DatePartitionedTable, Table
from stockmart.streaming.fact_upsert import FactUpsert
from tests.support import (
    RUN,
    at,
    make_fact_row,
    make_feed_row,
    file_time,
    land,
    make_legacy_row,
    reopen_warehouse,
    settings,
    to_row_multiset,
)

NEW_DAY = at("2024-01-25 08:00")


def stock(warehouse) -> list[tuple]:
    return sorted(
        to_row_multiset(
            warehouse.fact.read(), "stock_sequence_num", "stock_qty"
        ).elements()
    )


def load(warehouse, data, batch_id: int) -> tuple[int, int]:
    return load_file(warehouse, data, FeedFile(batch_id, file_time(batch_id)), RUN)


def fail(*_, **__):
    raise ConnectionError("injected")


@pytest.mark.parametrize("limit", ["10MB", "-1"])
def test_alternating_writers_preserve_each_others_rows(spark, snapshot_of, limit):
    upserts = [(2, 20), (3, 30), (3, 31), (4, 40)]
    rows = [
        make_feed_row(n, idx=idx, qty=qty, updatetime=NEW_DAY)
        for n, (idx, qty) in enumerate(upserts)
    ]
    data = snapshot_of(fact_stock=[make_fact_row()], raw_stock=rows)
    writer_a = data.restore_fact()
    writer_b = reopen_warehouse(writer_a)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        changes = [
            load(writer, data, n)
            for n, writer in enumerate([writer_b, writer_a, writer_b, writer_a])
        ]
    assert changes == [(1, 0), (1, 0), (0, 1), (1, 0)]
    assert stock(writer_a) == stock(writer_b) == [(1, 5), (2, 20), (3, 31), (4, 40)]


def test_running_stream_preserves_rows_from_another_writer(snapshot_of, warehouse):
    legacy_rows = [make_legacy_row(zidx="2", zupdtime="20240125")]
    data = snapshot_of(
        raw_stock=[make_feed_row()],
        legacy_stock=legacy_rows,
        stock_status=[("Active", 4)],
    )
    query = FactUpsert(warehouse, data, RUN).start("0 seconds")
    try:
        query.processAllAvailable()
        load_history(reopen_warehouse(warehouse), data, RUN)
        land(data.folder, "raw_stock", [make_feed_row(2, idx=3, updatetime=NEW_DAY)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert stock(warehouse) == [(2, 10), (3, 10)]


def test_rejects_write_if_partition_was_added_after_read(snapshot_of):
    data = snapshot_of(fact_stock=[make_fact_row()], raw_stock=[make_feed_row(idx=2)])
    warehouse = data.restore_fact()
    stale_df = warehouse.fact.read()
    load(reopen_warehouse(warehouse), data, 1)
    with pytest.raises(LoadRefused, match="another application"):
        warehouse.fact.rewrite(stale_df)


@pytest.mark.parametrize(
    "owner, step, survivors",
    [
        (files, "touch", [1, 2]),
        (Table, "_declare", [2]),
        (Table, "_add_partitions", [2]),
    ],
)
def test_replace_is_atomic_on_failure(snapshot_of, monkeypatch, owner, step, survivors):
    rows = [
        make_fact_row(),
        make_fact_row(stock_sequence_num=2, source_created_date=NEW_DAY),
    ]
    warehouse = snapshot_of(fact_stock=rows).restore_fact()
    replacement_df = warehouse.fact.read().filter("stock_sequence_num = 2")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(owner, step, fail)
        warehouse.fact.replace(replacement_df)
    assert (
        stock(warehouse)
        == stock(reopen_warehouse(warehouse))
        == [(seq_num, 5) for seq_num in survivors]
    )


def test_table_repair_does_not_restore_expired_partitions(spark, snapshot_of):
    expired_row = make_fact_row(
        stock_sequence_num=2, source_created_date=at("2015-01-01")
    )
    warehouse = snapshot_of(fact_stock=[make_fact_row(), expired_row]).restore_fact()
    other_writer = reopen_warehouse(warehouse)
    views = {writer: writer.publish_view() for writer in (warehouse, other_writer)}
    maintenance.drop_expired_partitions(warehouse.fact, date(2024, 2, 1))
    other_writer.fact.rewrite(other_writer.fact.read())
    for writer, view in views.items():
        spark.sql(f"MSCK REPAIR TABLE {writer.fact.name}")
        assert to_row_multiset(spark.table(view), "stock_sequence_num") == {(1,): 1}


def test_retry_after_failure_does_not_quarantine_rows_twice(snapshot_of, monkeypatch):
    warehouse = snapshot_of(fact_stock=[make_fact_row()] * 3).restore_fact()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DatePartitionedTable, "rewrite", fail)
        maintenance.remove_duplicates(warehouse)
    maintenance.remove_duplicates(warehouse)
    assert maintenance.get_duplicate_quarantine_table(warehouse).read().count() == 2
