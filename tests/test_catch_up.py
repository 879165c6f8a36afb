from datetime import date, timedelta
from itertools import count

import pytest

from stockmart.loads import queries
from stockmart.loads.catch_up import CatchUpError, catch_up, find_backlog
from stockmart.plans import sql
from stockmart.plans.fact_rows import MERGE_WHEN_CHANGED
from stockmart.quality.sql import RECONCILE_FEED_WITH_LEDGER
from stockmart.run import Run
from tests.merge_model import merge_rows
from tests.support import (
    RUN,
    assert_same_rows,
    make_fact_row,
    make_feed_row,
    file_time,
    make_dataframe,
    make_ledger_row,
    records,
    reopen_warehouse,
    run_sql,
    to_row_multiset,
)

UPSTREAM = [("fact_stock", "raw_stock")]


def announced(*batch_ids: int) -> list[dict]:
    return [make_ledger_row("raw_stock", batch_id) for batch_id in batch_ids]


def logged(warehouse) -> list[dict]:
    return records(
        warehouse.ledger.read().filter("process = 'fact_stock'").orderBy("batch_id")
    )


@pytest.fixture(scope="module")
def file_by_file(data_dir) -> tuple[list[dict], list[dict]]:
    """Compute the expected fact rows and run report for pending files using the reference merge."""
    fact_rows = records(
        run_sql(
            data_dir, f"WITH {sql.STORED_CTE} SELECT * {sql.TIMES_AS_TEXT} FROM stored"
        )
    )
    rows_by_file = {}
    for row in records(run_sql(data_dir, sql.PREPARE_BATCH)):
        rows_by_file.setdefault(
            (row["batch_id"], row.pop("source_filedate")), []
        ).append(row)
    pending_query = (
        f"FROM ({RECONCILE_FEED_WITH_LEDGER}) WHERE state = 'pending' ORDER BY ALL"
    )

    report, outcome = [], "loaded"
    for ordinal, file in enumerate(records(run_sql(data_dir, pending_query)), start=1):
        source_rows = rows_by_file.get((file["batch_id"], file["source_filedate"]), [])
        merged = merge_rows(fact_rows, source_rows, MERGE_WHEN_CHANGED)
        outcome = (
            "not_reached"
            if outcome != "loaded"
            else "refused" if merged is None else outcome
        )
        previous_rows, fact_rows = fact_rows, (
            merged if outcome == "loaded" else fact_rows
        )
        report.append(
            {
                "batch_id": file["batch_id"],
                "source_filedate": file["source_filedate"],
                "ordinal": ordinal,
                "outcome": outcome,
                "feed_rows": file["feed_rows"],
                "accepted_rows": file["accepted_rows"],
                "inserted_rows": len(fact_rows) - len(previous_rows),
                "updated_rows": sum(
                    old is not new for old, new in zip(previous_rows, fact_rows)
                ),
                "fact_rows": len(fact_rows),
            }
        )
    return fact_rows, report


def test_backlog_query_matches_reference_merge(spark, data_dir, file_by_file):
    assert_same_rows(
        records(queries.catch_up_backlog(spark, data_dir)), file_by_file[0]
    )


def test_run_report_matches_reference_merge(spark, data_dir, file_by_file):
    assert_same_rows(
        records(queries.catch_up_run_report(spark, data_dir)), file_by_file[1]
    )


def test_rejected_file_aborts_run_and_next_run_resumes_from_it(snapshot_of):
    snapshot = snapshot_of(
        fact_stock=[make_fact_row()],
        raw_stock=[
            make_feed_row(1, updatetime=file_time(0)),
            make_feed_row(2, qty=11),
            make_feed_row(2, qty=12),
            make_feed_row(3, idx=2),
        ],
        process_tracker=announced(1, 2, 3, 4),
        process_dependencies=UPSTREAM,
    )
    warehouse = snapshot.restore()
    seconds = count()
    run_context = Run("loader", lambda: RUN.clock() + timedelta(seconds=next(seconds)))
    with pytest.raises(CatchUpError) as exc_info:
        catch_up(warehouse, snapshot, run_context)

    assert exc_info.value.file.batch_id == 2
    assert to_row_multiset(warehouse.fact.read(), "stock_qty") == {(10,): 1}
    (entry,) = logged(warehouse)
    assert (entry["batch_id"], entry["data_datetime"]) == (1, file_time(1))
    assert entry["started_at"] < entry["ended_at"] == entry["logged_at"]
    daily_count_key = ("supply", "fact_stock", date(2024, 1, 31))
    assert to_row_multiset(warehouse.daily_counts.read()) == {(*daily_count_key, 1): 1}

    catch_up(warehouse, snapshot, RUN, deduplicate=True, files_per_merge=2)
    assert to_row_multiset(warehouse.fact.read(), "stock_qty") == {(12,): 1, (10,): 1}
    assert [entry["batch_id"] for entry in logged(warehouse)] == [1, 2, 3, 4]
    assert to_row_multiset(warehouse.daily_counts.read()) == {(*daily_count_key, 0): 1}


def test_next_run_recovers_from_crash_before_ledger_write(snapshot_of):
    snapshot = snapshot_of(
        fact_stock=[make_fact_row()],
        raw_stock=[
            make_feed_row(1),
            make_feed_row(1, idx=2),
            make_feed_row(2, idx=2, qty=11),
        ],
        process_tracker=announced(1, 2),
        process_dependencies=UPSTREAM,
    )
    warehouse = snapshot.restore()

    def simulate_crash(_):
        raise ConnectionError

    with pytest.raises(ConnectionError):
        catch_up(warehouse, snapshot, RUN, deduplicate=True, after_merge=simulate_crash)
    assert warehouse.fact.read().count() == 2 and logged(warehouse) == []

    warehouse = reopen_warehouse(warehouse)
    merge_results = catch_up(warehouse, snapshot, RUN, deduplicate=True)
    assert [(result.inserted, result.updated) for result in merge_results] == [
        (0, 0),
        (0, 1),
    ]
    assert [entry["batch_id"] for entry in logged(warehouse)] == [1, 2]
    assert catch_up(warehouse, snapshot, RUN) == []


def test_purged_files_are_logged_together(snapshot_of):
    snapshot = snapshot_of(
        raw_stock=[make_feed_row(4)],
        process_tracker=announced(1, 2, 3, 4),
        process_dependencies=UPSTREAM,
    )
    warehouse = snapshot.restore()
    merge_results = catch_up(warehouse, snapshot, RUN)
    assert [(len(result.files), result.inserted) for result in merge_results] == [
        (3, 0),
        (1, 1),
    ]
    assert [entry["batch_id"] for entry in logged(warehouse)] == [1, 2, 3, 4]


def test_long_lived_session_detects_external_ledger_appends(spark, snapshot_of):
    warehouse = snapshot_of(process_dependencies=UPSTREAM).restore()
    assert find_backlog(warehouse) == []
    reopen_warehouse(warehouse).ledger.append(
        make_dataframe(spark, warehouse.ledger.schema, announced(1))
    )
    assert find_backlog(warehouse) == [(1, file_time(1))]


@pytest.mark.parametrize(
    "lists, loaded, include_skipped, backlog",
    [
        (["raw_stock"], [], False, [5, 6, 7]),
        (["raw_stock"], [6], False, [7]),
        (["raw_stock"], [6], True, [5, 7]),
        (["zzz", None, "raw_stock,other"], [5], False, [6, 7]),
        ([" raw_stock"], [], False, []),
        ([None], [], False, []),
    ],
)
def test_backlog_respects_dependencies_and_watermark(
    snapshot_of, lists, loaded, include_skipped, backlog
):
    snapshot = snapshot_of(
        process_tracker=announced(7, 5, 6, 6)
        + [make_ledger_row("fact_stock", b) for b in loaded],
        process_dependencies=[("fact_stock", dependencies) for dependencies in lists],
    )
    assert [
        file.batch_id for file in find_backlog(snapshot.restore(), include_skipped)
    ] == backlog


def test_multi_file_merge_requires_deduplication(snapshot_of, warehouse):
    with pytest.raises(ValueError, match="deduplicated"):
        catch_up(warehouse, snapshot_of(), RUN, files_per_merge=2)
