"""Test the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from stockmart.operators import graph
from stockmart.operators.dedup import deduplicate_by_order
from stockmart.operators.lookups import VersionedDimension, lookup_dates
from stockmart.operators.running import add_running_totals
from stockmart.operators.runs import aggregate_bursts, collapse_runs, merge_spans
from stockmart.operators.skew import (
    get_broadcast_threshold,
    skew_join,
    add_group_aggregates,
)
from tests.support import at, make_dataframe, records, settings, to_row_multiset

START = at("2024-01-01")
VERSIONS_SCHEMA = "natural_id string, surrogate_key long, valid_from timestamp_ntz, valid_to timestamp_ntz"
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def timestamp_at_minute(minute: float):
    return START + timedelta(minutes=minute)


def test_deduplication_breaks_ties_in_column_order(spark):
    rows = [
        ("k", "z", 9.0, None),
        ("k", None, 9.0, 1),
        ("k", "a", math.inf, 1),
        ("k", "a", math.nan, 1),
        (None, None, None, None),
    ]
    df = make_dataframe(
        spark, "key string, text string, size double, rank bigint", rows
    ).repartition(3)
    deduped = {
        row["key"]: row
        for row in records(deduplicate_by_order(df, ["key"], ["rank"], "rows"))
    }
    assert (deduped["k"]["text"], deduped["k"]["rows"], deduped[None]["rows"]) == (
        "a",
        4,
        1,
    )
    assert math.isnan(deduped["k"]["size"])


def test_skew_join_is_null_safe(spark):
    df = make_dataframe(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", "")]
    )
    lookup_df = make_dataframe(
        spark, "a string, b string, found bigint", [("x", None, 1)]
    )
    joined_df = skew_join(df, lookup_df, ["a", "b"], "left")
    assert to_row_multiset(joined_df) == Counter(
        [("x", None, 1), (None, "x", None), ("x", "", None)]
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="cast"):
        skew_join(
            spark.range(1), make_dataframe(spark, "id int", [(0,)]), ["id"], "inner"
        )


def test_group_aggregates_are_added_without_duplicating_rows(spark):
    rows = [("hot", n % 700) for n in range(3000)] + [
        (None, 1),
        (None, 1),
        ("single", 5),
    ]
    df = make_dataframe(spark, "key string, value bigint", rows)
    result_df = add_group_aggregates(
        df, ["key"], [F.count("*").alias("size")], F.col("size") > 1
    )
    group_sizes = Counter(key for key, _ in rows)
    assert to_row_multiset(result_df) == Counter(
        (k, v, group_sizes[k]) for k, v in rows if group_sizes[k] > 1
    )


@pytest.mark.parametrize(
    "setting, limit", [("-1", -1), ("10MB", 10 * 2**20), ("512b", 512)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, setting, limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit


@pytest.mark.parametrize("chunk", [None, "position DIV 7"])
@pytest.mark.parametrize("budget", [None, 100])
def test_running_totals_continue_across_chunks(spark, chunk, budget):
    rng = random.Random(0)
    rows = [(rng.choice("aaab"), position, rng.randrange(5)) for position in range(400)]
    with settings(spark, NO_PARTITION_COALESCING):
        totals_df = add_running_totals(
            make_dataframe(spark, "key string, position bigint, amount bigint", rows),
            keys=["key"],
            order=["position"],
            amounts={"sum": F.col("amount")},
            chunk=F.expr(chunk) if chunk else None,
            until=F.col("sum_before") >= budget if budget else None,
        )
        actual = to_row_multiset(totals_df, "position", "sum_before", "sum_total")

    expected = Counter()
    for key, position, _ in rows:
        sum_before = sum(amount for k, p, amount in rows if k == key and p < position)
        if budget is None or sum_before < budget:
            expected[
                position, sum_before, sum(amount for k, _, amount in rows if k == key)
            ] += 1
    assert actual == expected


@pytest.mark.parametrize("minutes", [5, 200, 20_000])
def test_runs_are_merged_across_time_buckets(spark, minutes):
    rng = random.Random(minutes)
    rows, expected = [], Counter()
    for key, states in {
        "busy": [1, 2, None],
        "calm": [1] * 30 + [2],
        "flat": [None],
    }.items():
        times = sorted(
            {timestamp_at_minute(rng.uniform(0, minutes)) for _ in range(300)}
        )
        readings = [(key, time, rng.choice(states)) for time in times]
        runs = [
            list(run) for _, run in groupby(readings, key=lambda reading: reading[2])
        ]
        for run, next_run in pairwise([*runs, [(key, None, None)]]):
            expected[(*run[0], len(run), *next_run[0][1:])] += 1
        rows += readings

    df = make_dataframe(spark, "key string, time timestamp_ntz, level bigint", rows)
    result_df = collapse_runs(df, ["key"], "time", ["level"]).selectExpr(
        "key",
        "start",
        "state.level",
        "length",
        "next.start AS until",
        "next.state.level AS then",
    )
    assert to_row_multiset(result_df) == expected


def test_gap_equal_to_timeout_keeps_session_open(spark):
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    times = [
        timestamp_at_minute(0),
        timestamp_at_minute(0),
        timestamp_at_minute(29),
        timestamp_at_minute(59),
        timestamp_at_minute(89) + epsilon,
    ]
    events_df = make_dataframe(
        spark, "key string, time timestamp_ntz", [("k", time) for time in times]
    )
    sessions_df = merge_spans(
        aggregate_bursts(events_df, ["key"], "time", gap), ["key"], gap
    )
    assert to_row_multiset(sessions_df) == Counter(
        [("k", times[0], times[3], 4), ("k", times[4], times[4], 1)]
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
@pytest.mark.parametrize("depth", [5, 400])
def test_versioned_lookup_finds_every_valid_version(spark, depth, threshold):
    rng = random.Random(depth)
    periods = [
        (rng.randrange(500), rng.choice([-1, 0, 1, 3, 200])) for _ in range(depth)
    ]
    versions = [
        ("deep", key, timestamp_at_minute(m), timestamp_at_minute(m + n))
        for key, (m, n) in enumerate(periods)
    ]
    versions += [
        ("stacked", 1000 + key, timestamp_at_minute(0), timestamp_at_minute(250))
        for key in range(depth // 10)
    ]
    versions += [
        ("open", -1, timestamp_at_minute(0), None),
        ("plain", -2, timestamp_at_minute(0), timestamp_at_minute(100)),
    ]
    natural_ids = ["deep", "stacked", "open", "plain", "absent"]
    rows = [
        (natural_id, timestamp_at_minute(m))
        for natural_id in natural_ids
        for m in range(-5, 710, 3)
    ]
    valid_keys = {
        (natural_id, time): [
            key
            for version_natural_id, key, start, end in versions
            if version_natural_id == natural_id and end and start <= time <= end
        ]
        for natural_id, time in rows
    }

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        dimension = VersionedDimension(make_dataframe(spark, VERSIONS_SCHEMA, versions))
        df = make_dataframe(spark, "id string, time timestamp_ntz", rows)
        all_matches = to_row_multiset(
            dimension.lookup(df, "id", "time", key="surrogate_key")
        )
        flattened = dimension.flattened()
        max_key_matches = to_row_multiset(
            flattened.lookup(df, "id", "time", key="surrogate_key", n="valid_versions")
        )

    assert all_matches == Counter(
        (*row, key) for row in rows for key in valid_keys[row] or [None]
    )
    assert max_key_matches == Counter(
        (*row, max(valid_keys[row], default=None), len(valid_keys[row]) or None)
        for row in rows
    )


def test_duplicate_calendar_dates_do_not_fan_out_rows(spark):
    calendar_df = make_dataframe(
        spark, "day date, surrogate_key long", [(START.date(), 1), (START.date(), 2)]
    )
    df = make_dataframe(
        spark, "time timestamp_ntz", [(timestamp_at_minute(5),), (None,)]
    )
    assert to_row_multiset(
        lookup_dates(df, calendar_df, {"key": "time"}), "key"
    ) == Counter([(2,), (None,)])


def test_connected_components_handles_long_chains_and_hubs(spark):
    components = [list(range(-30_000, 0)), list(range(1000, 1200)), [2000, 2001]]
    edges = [*pairwise(components[0]), *((1199, spoke) for spoke in components[1])]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]
    labels = records(
        graph.connected_components(
            make_dataframe(spark, "source int, target int", edges)
        )
    )
    nodes_by_component = {}
    for row in labels:
        nodes_by_component.setdefault(row["component"], []).append(row["node"])
    assert sorted(map(sorted, nodes_by_component.values())) == components


@pytest.mark.parametrize(
    "paths, best", [(graph.shortest_paths, min), (graph.longest_paths, max)]
)
def test_shortest_and_longest_paths_match_brute_force(spark, paths, best):
    rng = random.Random(0)
    edges = {
        *pairwise(range(40)),
        *(tuple(sorted(rng.sample(range(40), 2))) for _ in range(8)),
    }
    if best is min:
        edges |= {(30, 5), (2, 2)}

    expected, frontier = {}, set(edges)
    for hops in range(1, 41):
        expected |= {pair: best(hops, expected.get(pair, hops)) for pair in frontier}
        frontier = {(a, d) for a, b in frontier for c, d in edges if b == c}
    actual = to_row_multiset(
        paths(make_dataframe(spark, "source int, target int", edges))
    )
    assert actual == Counter((*pair, hops) for pair, hops in expected.items())
