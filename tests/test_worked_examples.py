"""Test small examples against hand-computed results rather than reference SQL."""

import hashlib
import re
from datetime import date
from pathlib import Path

import pytest

from stockmart import schemas
from stockmart.cli import main
from stockmart.functions.changes import row_hash
from stockmart.inventory import queries as inventory
from stockmart.loads import deploy
from stockmart.loads import queries as loads
from stockmart.loads.catch_up import catch_up
from stockmart.loads.dimension_repair import repair_dimensions
from stockmart.loads.feed_store import FeedStore
from stockmart.loads.retract import retract
from stockmart.plans import queries as plans
from stockmart.plans.feed import FeedFile
from stockmart.quality import queries as quality
from stockmart.timeline import queries as timeline
from tests.support import (
    RUN,
    at,
    data_files,
    get_executed_plan,
    make_fact_row,
    make_feed_row,
    file_time,
    make_dataframe,
    make_ledger_row,
    to_row_multiset,
)

UPSTREAM = [("fact_stock", "raw_stock")]
LAST_DAY = date(2024, 1, 31)


def collect_sorted_rows(df, *columns) -> list[tuple]:
    return sorted(to_row_multiset(df, *columns).elements(), key=repr)


def test_row_hash_covers_27_tracked_columns_in_order(spark, snapshot_of):
    time = at("2024-01-02 03:04:05")
    values = [
        1,
        "0007",
        1,
        2,
        "A",
        "Active",
        "a",
        "b",
        3,
        4,
        5,
        6,
        7,
        8,
        time,
        9,
        "c",
        None,
    ]
    values += ["e", "f", "g", 1.5, 2.5, 3.5, 4.5, 10, 11, time, 12, 13, time]
    row = make_fact_row(**dict(zip(schemas.PUBLISHED_FACT.names, values)))
    hash_input = f"12ab345678{time}9c~|*efg1.52.53.54.51011{time}1213{time}"
    hashed_df = plans.row_hash(spark, snapshot_of(fact_stock=[row]))
    assert collect_sorted_rows(hashed_df, schemas.ROW_HASH) == [
        (hashlib.sha256(hash_input.encode()).hexdigest(),)
    ]


def test_doubles_are_hashed_using_shortest_decimal_representation(spark):
    hash_inputs = {
        2e23: "2.0E23",
        1e23: "1.0E23",
        -5e-4: "-5.0E-4",
        0.25: "0.25",
        None: "~|*",
    }
    hashed_df = make_dataframe(spark, "x double", zip(hash_inputs)).select(
        "x", row_hash(["x"]).alias("hash")
    )
    assert set(to_row_multiset(hashed_df)) == {
        (x, hashlib.sha256(hash_inputs[x].encode()).digest()) for x in hash_inputs
    }


def test_digit_shifted_between_quantity_columns_causes_hash_collision(
    spark, snapshot_of
):
    case_measurements = dict.fromkeys(
        ["case_weight", "case_height", "case_width", "case_length"], 0.0
    )
    snapshot = snapshot_of(
        fact_stock=[
            make_fact_row(
                stock_qty=1, original_qty=23, lock_code="~|*", **case_measurements
            )
        ],
        raw_stock=[make_feed_row(qty=12, origqty=3, updatetime=at("2024-01-10 08:00"))],
        process_tracker=[make_ledger_row("raw_stock", 1)],
    )
    collisions_df = quality.hash_blind_changes(spark, snapshot)
    changed_columns = "stock_qty,original_qty,lock_code"
    assert collect_sorted_rows(
        collisions_df, "stored_qty", "new_qty", "changed_columns"
    ) == [(1, 12, changed_columns)]


def test_days_of_cover_ignores_corrupt_quantities_and_stock_not_on_hand(
    spark, snapshot_of
):
    days = [at(f"2024-01-{day}") for day in range(10, 15)]
    readings = [
        {"qty": 100},
        {"qty": 3_200_000_000},
        {"qty": -4},
        {"qty": 729, "origqty": 9},
    ]
    rows = [
        make_feed_row(updatetime=day, **reading)
        for day, reading in zip(days, [*readings, {"qty": 72}])
    ]
    rows += [
        make_feed_row(idx=2, status="On Way", qty=q, updatetime=d)
        for d, q in zip(days, [900, 0])
    ]
    cover_df = timeline.days_of_cover(
        spark, snapshot_of(raw_stock=rows, fact_stock=[make_fact_row(stock_qty=72)])
    )
    assert collect_sorted_rows(cover_df) == [("0007", "A", 72, 1.0, 72.0)]


def test_replenishment_uses_local_reserve_before_transfers(spark, snapshot_of):
    def make_reserve_row(center_id, sequence_num, qty, **overrides):
        keys = {"distribution_center_id": center_id, "stock_sequence_num": sequence_num}
        return make_fact_row(stock_status="Reserve", stock_qty=qty, **keys, **overrides)

    snapshot = snapshot_of(
        fact_stock=[
            make_fact_row(stock_qty=None, allocation_qty=13),
            make_reserve_row("0007", 2, 3, lock_code=""),
            make_reserve_row("0007", 3, 50, lock_code="QA"),
            make_fact_row(distribution_center_id="0008", stock_qty=1, allocation_qty=6),
            make_reserve_row("0002", 1, 6),
            make_reserve_row("0001", 1, 6),
            make_reserve_row("Not Applicable", 1, 99),
        ]
    )
    assert collect_sorted_rows(inventory.replenish_from_reserve(spark, snapshot)) == [
        ("0007", 2, "A", 13, 3, 3)
    ]
    assert collect_sorted_rows(inventory.transfer_between_centers(spark, snapshot)) == [
        ("A", "0001", "0007", 6, 10, 6),
        ("A", "0002", "0007", 6, 10, 4),
        ("A", "0002", "0008", 6, 5, 2),
    ]


@pytest.mark.parametrize("files_per_merge", [1, 168])
def test_daily_count_is_recorded_after_last_file_of_day(snapshot_of, files_per_merge):
    batch_times = dict(
        enumerate(map(at, ["2024-01-30 22:00", "2024-01-30 23:00", "2024-01-31 00:00"]))
    )
    snapshot = snapshot_of(
        fact_stock=[
            make_fact_row(item_id="untouched", source_updated_date=batch_times[0])
        ],
        raw_stock=[
            make_feed_row(n, updatetime=time, source_filedate=time)
            for n, time in batch_times.items()
        ],
        process_tracker=[("raw_stock", time, n) for n, time in batch_times.items()],
        process_dependencies=UPSTREAM,
    )
    warehouse = snapshot.restore()
    catch_up(
        warehouse, snapshot, RUN, deduplicate=True, files_per_merge=files_per_merge
    )
    counts = collect_sorted_rows(
        warehouse.daily_counts.read(), "count_day", "row_count"
    )
    assert counts == [(date(2024, 1, 30), 2), (LAST_DAY, 1)]


@pytest.fixture
def counted(snapshot_of):
    """Return a snapshot with daily row counts for four tables and a backlog whose second file is rejected."""
    counts_by_table = {
        "fact_stock": [4, 6, 99],
        "gone": [5, 5, None],
        "up": [1, 2, 4],
        "calm": [2, 2, 4],
    }
    return snapshot_of(
        fact_stock=[make_fact_row()],
        raw_stock=[
            make_feed_row(1, updatetime=file_time(0)),
            make_feed_row(2, qty=1),
            make_feed_row(2, qty=2),
        ],
        process_tracker=[
            make_ledger_row("raw_stock", 1),
            make_ledger_row("raw_stock", 2),
        ],
        process_dependencies=UPSTREAM,
        daily_tracker=[
            ("supply", table_name, date(2024, 1, day), count)
            for table_name, daily_counts in counts_by_table.items()
            for day, count in zip([23, 24, 30, 31], [1000, *daily_counts])
        ],
    )


def test_end_of_day_check_compares_every_count_to_its_baseline(spark, counted):
    result_df = loads.end_of_day_check(spark, counted)
    assert result_df.columns[:3] == ["dataset", "table_name", "count_day"]
    assert collect_sorted_rows(
        result_df, "table_name", "row_count", "baseline", "verdict"
    ) == [
        ("calm", 4, 2.0, "ok"),
        ("fact_stock", 1, 5.0, "drop"),
        ("gone", None, 5.0, "missing"),
        ("up", 4, 1.5, "spike"),
    ]


def test_cli_checks_and_reports_counts_on_live_warehouse(spark, counted, tmp_path):
    warehouse = counted.restore()
    warehouse_args = ["--warehouse", warehouse.root]
    alerts_table = f"{warehouse.database}.count_alerts"
    main(["check-counts", *warehouse_args, "--now", "2024-01-31T22:59"])
    assert not spark.catalog.tableExists(alerts_table)
    for _ in range(2):
        main(["check-counts", *warehouse_args, "--now", "2024-01-31T23:10"])
    assert collect_sorted_rows(spark.table(alerts_table), "table_name") == [
        ("fact_stock",),
        ("gone",),
        ("up",),
    ]

    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "daily_count_alerts",
            *warehouse_args,
            "--inputs",
            "unused",
            "--output",
            output_path,
        ]
    )
    report_df = spark.read.parquet(output_path).filter(
        "count_day = '2024-01-31' AND table_name = 'up'"
    )
    assert collect_sorted_rows(report_df, "row_count", "baseline", "alert") == [
        (4, 1.5, "spike")
    ]


def test_sql_range_query_prunes_partitions_and_requires_a_bound(snapshot_of):
    rows = [
        make_fact_row(),
        make_fact_row(source_created_date=at("2024-01-11 23:59"), stock_qty=6),
    ]
    warehouse = snapshot_of(fact_stock=rows).restore_fact()
    deploy.set_up(warehouse)
    result_df = warehouse.sql(
        "SELECT * FROM fact_stock_between(DATE '2024-01-11', NULL)"
    )
    assert result_df.columns == schemas.PUBLISHED_FACT.names
    assert collect_sorted_rows(result_df, "stock_qty") == [(6,)]
    assert re.search(
        r"PartitionFilters: \[[^]]*stored_day", get_executed_plan(result_df)
    )
    with pytest.raises(Exception, match="a first or a last day"):
        warehouse.sql("SELECT * FROM fact_stock_between(NULL, NULL)").collect()


def test_retract_restores_deletes_or_keeps_rows_and_is_idempotent(snapshot_of):
    created_dates = {
        "pz_created_date": file_time(2),
        "source_created_date": file_time(2),
    }
    snapshot = snapshot_of(
        fact_stock=[
            make_fact_row(batch_id=2),
            make_fact_row(batch_id=2, stock_sequence_num=2, **created_dates),
            make_fact_row(batch_id=2, stock_sequence_num=3),
            make_fact_row(batch_id=1, stock_sequence_num=4),
        ],
        raw_stock=[
            make_feed_row(1, qty=11),
            make_feed_row(2, qty=12),
            make_feed_row(3, qty=13),
        ],
        process_tracker=[
            make_ledger_row("fact_stock", 1),
            make_ledger_row("fact_stock", 2),
        ],
    )
    warehouse = snapshot.restore()
    actions = collect_sorted_rows(
        retract(warehouse, snapshot, [2], RUN), "stock_sequence_num", "action"
    )
    assert actions == [(1, "restored"), (2, "deleted"), (3, "unrecoverable")]
    stored_rows = collect_sorted_rows(
        warehouse.fact.read(), "stock_sequence_num", "stock_qty", "source_system_name"
    )
    assert stored_rows == [(1, 11, "OLD"), (3, 5, "OLD"), (4, 5, "OLD")]
    files_before = data_files(warehouse.fact)
    retract(warehouse, snapshot, [2], RUN)
    assert (
        data_files(warehouse.fact) == files_before
        and warehouse.ledger.read().count() == 2
    )


def test_dimension_repair_makes_versions_contiguous_and_quarantines_rejects(
    spark, snapshot_of, warehouse
):
    item_versions = [
        (1, "A", at("2020-01-01"), at("2020-06-01")),
        (2, "A", at("2020-01-01"), at("2022-01-01")),
        (3, "A", at("2021-01-01"), None),
        (4, "B", at("2021-01-01"), at("2020-01-01")),
    ]
    snapshot = snapshot_of(dim_item=item_versions, raw_stock=[make_feed_row(sku="B")])
    repair_dimensions(warehouse, snapshot, snapshot.today)
    assert collect_sorted_rows(spark.table(f"{warehouse.database}.dim_item")) == [
        (2, "A", at("2017-01-01"), at("2020-12-31 23:59:59.999999")),
        (3, "A", at("2021-01-01"), at("2199-12-31")),
        (5, "B", at("2017-01-01"), at("2199-12-31")),
    ]
    assert (
        collect_sorted_rows(spark.table(f"{warehouse.database}.dim_item_quarantine"))
        == item_versions[::3]
    )


def test_compaction_preserves_rows_and_skips_days_with_pending_files(spark, tmp_path):
    rows = [
        make_feed_row(n, source_filedate=at(f"2024-01-30 0{n}:00"))
        for n in (1, 2, 2, 3)
    ]
    rows += [make_feed_row(4), make_feed_row(5), make_feed_row(6, source_filedate=None)]
    store = FeedStore(spark, str(tmp_path))
    feed_df = make_dataframe(spark, schemas.FEED, rows)
    store.land(feed_df)
    files_before = set(Path(tmp_path).rglob("*.parquet"))

    assert store.compact([FeedFile(5, file_time(5))]) == {date(2024, 1, 30)}
    assert store.compact([FeedFile(5, file_time(5))]) == set()
    files_after = set(Path(tmp_path).rglob("*.parquet"))
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        6,
        4,
        3,
    )
    assert to_row_multiset(store.read()) == to_row_multiset(feed_df)
