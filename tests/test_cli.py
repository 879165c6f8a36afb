import pytest

from stockmart.cli import main
from tests.support import (
    at,
    make_fact_row,
    make_feed_row,
    make_ledger_row,
    make_legacy_row,
    to_row_multiset,
)


@pytest.fixture
def data(snapshot_of):
    expired_row = make_fact_row(item_id="B", source_created_date=at("2015-01-01"))
    upstream_entries = [make_ledger_row("raw_stock", batch) for batch in (1, 3, 4)]
    return snapshot_of(
        fact_stock=[make_fact_row(), make_fact_row(), expired_row],
        raw_stock=[
            make_feed_row(1, idx=3),
            make_feed_row(3),
            make_feed_row(4, qty=11),
            make_feed_row(4, qty=12),
        ],
        legacy_stock=[make_legacy_row()],
        stock_status=[("Active", 4)],
        process_tracker=[*upstream_entries, make_ledger_row("fact_stock", 2)],
    )


@pytest.fixture
def target(warehouse) -> list[str]:
    return ["--warehouse", warehouse.root]


@pytest.fixture
def load(data, target) -> list[str]:
    return [
        *target,
        "--inputs",
        data.folder,
        "--actor",
        "scheduler",
        "--now",
        "2024-02-01",
    ]


def test_cli_migrates_loads_and_maintains_warehouse(
    data, warehouse, target, load, caplog
):
    assert main(["setup", *target]) == 0
    assert main(["move-in", *target, "--inputs", data.folder]) == 0
    assert main(["move-in", *target, "--inputs", data.folder]) == 1
    assert main(["catch-up", *load]) == 1
    assert "batch 4 of 2024-01-31 04:00:00 was refused" in caplog.text

    assert main(["catch-up", *load, "--deduplicate"]) == 0
    assert main(["backfill", *load]) == 0
    assert main(["remove-duplicates", *target]) == 0
    assert main(["restate-keys", *target, "--inputs", data.folder]) == 0
    assert main(["expire", *target, "--now", "2024-02-01"]) == 0
    assert main(["refresh-counts", *target]) == 0
    stored = to_row_multiset(
        warehouse.fact.read(), "stock_sequence_num", "stock_qty", "pz_updated_by"
    )
    assert stored == {(1, 12, "scheduler"): 1, (3, 10, "scheduler"): 1}


def test_cli_loads_history_and_single_file(warehouse, load):
    assert main(["load-history", *load]) == 0
    assert main(["load-file", *load, "3", "2024-01-31T03:00"]) == 0
    assert to_row_multiset(warehouse.fact.read(), "source_system_name", "batch_id") == {
        ("HANA", 3): 1
    }


def test_multiple_files_per_merge_requires_deduplicate_flag(load, capsys):
    with pytest.raises(SystemExit):
        main(["catch-up", *load, "--files-per-merge", "5"])
    assert "needs --deduplicate" in capsys.readouterr().err


def test_stream_stops_after_processing_available_data(spark, warehouse, load):
    assert main(["stream", "distinct_states", *load]) == 0
    assert spark.table(f"{warehouse.database}.distinct_states").count() == 4


def test_query_writes_result_to_parquet(spark, data, tmp_path):
    output = str(tmp_path / "result")
    options = ["--inputs", data.folder, "--output", output]
    assert main(["query", "repeated_keys_in_file", *options]) == 0
    assert to_row_multiset(spark.read.parquet(output), "batch_id", "payloads") == {
        (4, 2): 1
    }
