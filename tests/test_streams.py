"""Test that streaming jobs produce the same rows regardless of arrival order or failures."""

import random
from datetime import timedelta
from itertools import batched

import pytest

from stockmart.plans.fact_rows import format_for_export
from stockmart.quality.sql import QUARANTINE_FEED_REJECTS
from stockmart.streaming import sql
from stockmart.streaming.fact_upsert import FactUpsert
from stockmart.streaming.intake import AnnouncedRows, DropResends, EnrichFeed
from stockmart.streaming.monitors import HourlyActivity, RejectRate
from stockmart.streaming.pick_sessions import PickSessions
from stockmart.streaming.stockouts import StockoutAlerts
from tests import messy
from tests.support import (
    RUN,
    assert_matches_sql,
    at,
    make_fact_row,
    make_feed_row,
    land,
    records,
    reopen_warehouse,
    run_sql,
    to_row_multiset,
)

STATEMENTS = {
    FactUpsert: sql.STREAM_UPSERT,
    EnrichFeed: sql.STREAM_ENRICH_FEED,
    DropResends: sql.STREAM_DROP_RESENDS,
    AnnouncedRows: sql.STREAM_ANNOUNCED_ROWS,
    HourlyActivity: sql.STREAM_HOURLY_ACTIVITY,
    RejectRate: sql.STREAM_REJECT_RATE,
    StockoutAlerts: sql.STREAM_STOCKOUT_ALERTS,
    PickSessions: sql.STREAM_PICK_SESSIONS,
}
DIMENSIONS = ["dim_site", "dim_item", "dim_calendar", "dim_time"]


def with_failure_after_write(job_class):
    """Return a job subclass that fails after each write, before Spark commits the micro-batch."""

    class FailingJob(job_class):
        def write(self, df, micro_batch_id):
            super().write(df, micro_batch_id)
            raise ConnectionError("lost before the commit")

    return FailingJob


@pytest.mark.parametrize("job", STATEMENTS)
def test_stream_matches_sql_after_out_of_order_data_and_restart(
    job, snapshot_of, warehouse, messy_dir
):
    snapshot = snapshot_of(
        **{name: records(run_sql(messy_dir, f"FROM {name}")) for name in DIMENSIONS}
    )
    rng = random.Random(5)
    feed_rows, ledger_rows = (
        rng.sample(rows, len(rows)) for rows in (messy.feed(rng), messy.ledger(rng))
    )

    for chunk_index in range(3):
        land(snapshot.folder, "raw_stock", feed_rows[chunk_index::3])
        land(snapshot.folder, "process_tracker", ledger_rows[chunk_index::3])
        if chunk_index == 1:
            with pytest.raises(Exception, match="lost before the commit"):
                with_failure_after_write(job)(
                    reopen_warehouse(warehouse), snapshot, RUN
                ).process_available()
        stream = job(reopen_warehouse(warehouse), snapshot, RUN)
        result_df = stream.process_available()

    exported_df = format_for_export(result_df) if job is FactUpsert else result_df
    assert_matches_sql(exported_df, snapshot.folder, STATEMENTS[job])
    if job is EnrichFeed:
        assert_matches_sql(
            stream.quarantine.read(), snapshot.folder, QUARANTINE_FEED_REJECTS
        )


def test_in_order_files_append_each_alert_once_without_retractions(
    snapshot_of, warehouse
):
    snapshot = snapshot_of()
    quantities = [0, None, -1, 5, 6, 0]
    for batches in batched(enumerate(quantities, start=1), 2):
        land(
            snapshot.folder,
            "raw_stock",
            [make_feed_row(batch_id, qty=qty) for batch_id, qty in batches],
        )
        stream = StockoutAlerts(warehouse, snapshot, RUN)
        stream.process_available()
    alerts = to_row_multiset(stream.output.read(), "batch_id", "alert", "withdrawn")
    assert alerts == {
        (1, "out", False): 1,
        (4, "refilled", False): 1,
        (6, "out", False): 1,
    }


def test_streaming_upsert_updates_preexisting_rows(snapshot_of):
    snapshot = snapshot_of(
        fact_stock=[make_fact_row()], raw_stock=[make_feed_row(2, qty=20)]
    )
    warehouse = snapshot.restore_fact()
    FactUpsert(warehouse, snapshot, RUN).process_available()
    land(snapshot.folder, "raw_stock", [make_feed_row(3, qty=20)])
    land(snapshot.folder, "raw_stock", [make_feed_row(1, qty=10)])
    fact_df = FactUpsert(
        warehouse, snapshot, RUN, files_per_trigger=1
    ).process_available()
    assert to_row_multiset(fact_df, "stock_qty", "batch_id", "source_system_name") == {
        (20, 2, "OLD"): 1
    }


def test_late_arriving_pick_merges_two_sessions(snapshot_of, warehouse):
    times = [
        at("2020-01-01 08:00") + timedelta(minutes=minutes) for minutes in (0, 30, 60)
    ]
    first_pick, late_pick, last_pick = (
        make_feed_row(parentname="A1", lastpicktime=time) for time in times
    )
    snapshot = snapshot_of(raw_stock=[first_pick, last_pick])
    assert PickSessions(warehouse, snapshot, RUN).process_available().count() == 2

    land(snapshot.folder, "raw_stock", [late_pick, first_pick])
    sessions_df = PickSessions(warehouse, snapshot, RUN).process_available()
    assert to_row_multiset(sessions_df) == {("0007", "A1", times[0], times[2], 3): 1}


def test_deduplication_normalizes_signed_zeros_and_nans(snapshot_of, warehouse):
    weights = [0.0, -0.0, float("nan"), -float("nan"), None]
    snapshot = snapshot_of(
        raw_stock=[make_feed_row(caseweight=weight) for weight in weights]
    )
    assert DropResends(warehouse, snapshot, RUN).process_available().count() == 3


def test_starting_stream_preserves_session_config(spark, snapshot_of, warehouse):
    original_conf = spark.conf.getAll
    assert RejectRate(warehouse, snapshot_of(), RUN).process_available().isEmpty()
    assert spark.conf.getAll == original_conf
