"""Tests that processing cost scales with the incoming batch rather than the total stored data."""

from datetime import datetime, timedelta
from itertools import chain, repeat
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stockmart.loads.incremental import load_file
from stockmart.operators import lookups
from stockmart.operators.key_filter import build_bloom_filter
from stockmart.plans.feed import FeedFile
from stockmart.run import Run
from stockmart.schemas import BIGINT, build_stock_schema
from stockmart.streaming import logs
from stockmart.streaming.monitors import RejectRate
from tests.support import (
    RUN,
    data_files,
    make_fact_row,
    make_feed_row,
    file_time,
    make_dataframe,
    rows_shuffled,
    settings,
    to_row_multiset,
)


@pytest.mark.parametrize("max_words, most_passed", [(1 << 21, 2000), (2, 100_000)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_words, most_passed
):
    df = spark.range(100_000).selectExpr("id", "string(nullif(id % 7, 0)) AS part")
    filtered_df = df.filter(build_bloom_filter(df.filter("id < 1000"), max_words))
    assert filtered_df.filter("id < 1000").count() == 1000
    assert filtered_df.count() <= most_passed


def test_merges_limit_shuffled_rows_and_file_count(spark, snapshot_of):
    data = snapshot_of(
        fact_stock=[
            make_fact_row(stock_sequence_num=n, stock_qty=n) for n in range(20_000)
        ],
        raw_stock=[make_feed_row(n // 10, idx=n, qty=-1) for n in range(30)],
    )
    warehouse = data.restore_fact()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch_id in range(3):
            with rows_shuffled(spark) as shuffle_row_counts:
                load_file(warehouse, data, FeedFile(batch_id, file_time(batch_id)), RUN)
            assert 10 <= sum(shuffle_row_counts) < 2000
    assert len(data_files(warehouse.fact)["2024-01-10"]) == 2
    expected = {(n, n if n >= 30 else -1): 1 for n in range(20_000)}
    assert (
        to_row_multiset(warehouse.fact.read(), "stock_sequence_num", "stock_qty")
        == expected
    )


def make_hourly_versions(spark, num_versions: int, num_ids: int):
    start_expr = (
        "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, if(id = 0, -400000, int(id)))"
    )
    return spark.range(num_versions).selectExpr(
        f"string(id % {num_ids}) AS natural_id",
        "id AS surrogate_key",
        f"{start_expr} AS valid_from",
        f"{start_expr} + INTERVAL 59 MINUTES AS valid_to",
    )


def test_outlier_valid_from_does_not_skew_time_slices(spark):
    slices_df = lookups.VersionedDimension(
        make_hourly_versions(spark, 40_000, 1)
    )._pieces()
    assert slices_df.groupBy("_slice").count().agg(F.max("count")).first()[0] <= 100


def test_lookup_resolves_ids_beyond_max_sliced_ids(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_SLICED_IDS", 1)
    versions_df = make_hourly_versions(spark, 600, 3)
    input_df = versions_df.selectExpr(
        "natural_id AS item", "valid_to AS time", "surrogate_key AS wanted"
    )
    result_df = lookups.VersionedDimension(versions_df).lookup(
        input_df, "item", "time", key="surrogate_key"
    )
    assert to_row_multiset(result_df, "wanted", "key") == {
        (n, n): 1 for n in range(600)
    }


def test_micro_batch_reads_compacted_state_instead_of_full_revision_log(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(logs, "COMPACT_EVERY", 2)
    schema = build_stock_schema(key=BIGINT, value=BIGINT)
    log = warehouse.table(logs.RevisionLog, "revisions", schema, keys=["key"])
    keys_df = spark.range(3).toDF("key")
    for micro_batch_id in [0, 1, 2, 2, 3, 4]:
        updates_df = make_dataframe(
            spark, schema, [(0, micro_batch_id), (1 + micro_batch_id % 2, 7)]
        )
        log.revise(
            log.standing_for(keys_df, micro_batch_id), updates_df, micro_batch_id
        )
    assert (
        to_row_multiset(log.standing_for(keys_df, 5))
        == to_row_multiset(log.current())
        == {(0, 4): 1, (1, 7): 1}
    )
    assert (log.read().count(), log._entries_before(5).count()) == (14, 5)


def test_stream_restarts_with_new_load_window_on_year_rollover(monkeypatch):
    year_end = datetime(2024, 12, 31, 23, 59)
    timestamps = chain([year_end] * 3, repeat(year_end + timedelta(minutes=1)))
    job = RejectRate(None, None, Run("loader", lambda: next(timestamps)))
    events = []

    def fake_start(_trigger_interval):
        events.append(job.run.today.year)
        return SimpleNamespace(
            awaitTermination=lambda _: len(events) > 1,
            stop=lambda: events.append("stopped"),
        )

    monkeypatch.setattr(job, "start", fake_start)
    job.follow("1 minute")
    assert events == [2024, "stopped", 2025]
