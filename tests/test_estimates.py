"""Tests that compare sketches with exact results and evaluate models on held-out data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockmart import schemas
from stockmart.estimates import queries
from stockmart.estimates.case_weights import predict_weights
from stockmart.estimates.item_segments import MEASURES, cluster_items
from stockmart.estimates.pick_forecast import forecast_week_ahead
from stockmart.estimates.sampling import sample_stratified_keys
from stockmart.plans.sql import ACCEPTED_CTE, KEY_COLUMNS, RECORD_KEY_COLUMNS
from stockmart.schemas import CENTER, STOCK_KEY
from stockmart.snapshot import Snapshot
from tests.support import (
    at,
    make_fact_row,
    make_feed_row,
    make_dataframe,
    records,
    run_sql,
    to_row_multiset,
)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module", params=["large", "messy"])
def any_dir(request, large_dir, messy_dir) -> str:
    return large_dir if request.param == "large" else messy_dir


def exact(data_dir: str, sql: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in records(run_sql(data_dir, f"WITH {ACCEPTED_CTE} {sql}"))
    ]


def test_distinct_counts_are_within_five_percent(spark, any_dir):
    periods = {
        "day": "updatetime",
        "week": "date_trunc('week', updatetime)",
        "all": "NULL",
    }
    sql = " UNION ALL ".join(
        f"""SELECT '{period}', {start_expr}::DATE AS start, count(*), count(DISTINCT ({RECORD_KEY_COLUMNS})),
        count(DISTINCT item_id) FROM accepted GROUP BY start"""
        for period, start_expr in periods.items()
    )
    exact_counts = {row[:2]: row[2:] for row in exact(any_dir, sql)}
    estimates = {
        row[:2]: row[2:]
        for row in to_row_multiset(queries.approx_distinct_stock(spark, any_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    for period, (row_count, *distinct_counts) in estimates.items():
        assert row_count == exact_counts[period][0]
        assert distinct_counts == pytest.approx(
            exact_counts[period][1:], rel=0.05, abs=2
        )


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, any_dir):
    sql = f"""SELECT {CENTER}, stock_status, list(qty ORDER BY qty)
        FROM accepted WHERE qty IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in exact(any_dir, sql)}
    estimates = list(
        to_row_multiset(queries.approx_quantity_quantiles(spark, any_dir)).elements()
    )
    assert len(estimates) == len(groups)
    for center, status, size, *quantiles in estimates:
        values = groups[center, status]
        assert size == len(values) and quantiles == sorted(quantiles)
        for rank, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert bisect_right(values, quantile) >= (rank - 0.01) * size - 1
            assert bisect_left(values, quantile) <= (rank + 0.01) * size + 1


def test_finds_all_heavy_hitters(spark, any_dir):
    sql = """SELECT item_id, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total
        FROM accepted GROUP BY 1 QUALIFY n > 0.002 * total"""
    heavy_hitters = to_row_multiset(queries.heavy_hitter_items(spark, any_dir))
    assert heavy_hitters == dict.fromkeys(exact(any_dir, sql), 1)


def test_samples_two_percent_spread_across_each_stratum(spark, any_dir):
    strata, sampled_positions = {}, {}
    for key in sorted(exact(any_dir, f"SELECT DISTINCT {KEY_COLUMNS} FROM fact_stock")):
        strata.setdefault((key[0], key[3]), []).append(key)
    for *key, size in to_row_multiset(
        queries.cycle_count_sample(spark, any_dir)
    ).elements():
        assert size == len(strata[key[0], key[3]])
        sampled_positions.setdefault((key[0], key[3]), []).append(
            strata[key[0], key[3]].index(tuple(key))
        )

    for stratum, keys in strata.items():
        positions = sampled_positions[stratum]
        assert len(positions) == len(set(positions)) == -(-len(keys) // 50)
        if len(positions) >= 40:
            assert 0.25 <= np.mean(np.array(positions) < len(keys) / 2) <= 0.75


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, messy_dir):
    fact_df = Snapshot(spark, messy_dir).fact
    sample = to_row_multiset(sample_stratified_keys(fact_df))
    assert (
        to_row_multiset(
            sample_stratified_keys(
                fact_df.union(fact_df.where("stock_qty > 0")).repartition(5)
            )
        )
        == sample
    )
    assert to_row_multiset(sample_stratified_keys(fact_df, seed=1)) != sample


def test_forecast_outperforms_daily_mean_baseline(spark, large_dir):
    sql = f"""SELECT {CENTER}, lastpicktime::DATE, count(DISTINCT ({RECORD_KEY_COLUMNS}, lastpicktime))
        FROM accepted WHERE lastpicktime IS NOT NULL GROUP BY ALL"""
    picks = {row[:2]: row[2] for row in exact(large_dir, sql)}
    first_day = date(2024, 1, 24)
    forecasts = list(
        to_row_multiset(queries.forecast_daily_picks(spark, large_dir)).elements()
    )
    assert len(forecasts) == 7 * len(
        {center for center, day in picks if day < first_day}
    )

    model_error = baseline_error = 0
    for center, day, actual, forecast in forecasts:
        assert actual == picks.get((center, day), 0) and forecast >= 0
        history = [
            picks.get((center, first_day - timedelta(lag)), 0) for lag in range(1, 22)
        ]
        model_error += abs(forecast - actual)
        baseline_error += abs(np.mean(history) - actual)
    assert model_error <= 0.85 * baseline_error


def test_forecast_reproduces_weekly_seasonality_without_lookahead(snapshot_of):
    fridays = [at("2024-01-05 09:00"), at("2024-01-12 09:00"), at("2024-01-19 09:00")]
    rows = [
        make_feed_row(idx=idx, lastpicktime=time)
        for time in fridays * 2
        for idx in range(4)
    ]
    rows += [make_feed_row(idx=idx, lastpicktime=at("2024-01-24")) for idx in range(50)]
    rows += [
        make_feed_row(dc_identifier="8", lastpicktime=at("2019-01-01")),
        make_feed_row(),
    ]
    rows += [make_feed_row(dc_identifier="9", lastpicktime=at("2024-01-25"))]
    forecast_df = forecast_week_ahead(
        snapshot_of(raw_stock=rows).accepted, date(2024, 1, 24)
    )
    centers, _, actual, forecast = zip(*sorted(to_row_multiset(forecast_df)))
    assert centers == ("0007",) * 7 + ("0008",) * 7
    assert actual == (50,) + (0,) * 13
    assert forecast == pytest.approx((0, 0, 4) + (0,) * 11)


def test_reject_scores_meet_auc_threshold_on_holdout(spark, large_dir):
    scored_pdf = queries.predict_quality_reject(spark, large_dir).toArrow().to_pandas()
    holdout_count_sql = (
        "SELECT count(*) FROM raw_stock WHERE source_filedate >= '2024-01-25'"
    )
    assert [(len(scored_pdf),)] == exact(large_dir, holdout_count_sql)
    assert scored_pdf.reject_score.between(0, 1).all()

    labelled_pdf = scored_pdf.dropna(subset="label")
    num_failed = (labelled_pdf.label == 1).sum()
    num_passed = (labelled_pdf.label == 0).sum()
    rank_sum = labelled_pdf.reject_score.rank()[labelled_pdf.label == 1].sum()
    assert (rank_sum - num_failed * (num_failed + 1) / 2) / (
        num_failed * num_passed
    ) >= 0.68


@pytest.mark.parametrize("earlier_verdicts", [[], ["Yes"], ["Yes", "No", "Warn"]])
def test_reject_scores_have_no_label_leakage(spark, snapshot_of, earlier_verdicts):
    def make_labelled_rows(file_date, dq_flags):
        return [
            {"source_filedate": at(file_date), "dq_validation_flag": flag}
            for flag in dq_flags
        ]

    rows = make_labelled_rows("2024-01-02", earlier_verdicts) + make_labelled_rows(
        "2024-01-25", ["No", "Warn", "no"]
    )
    scored_rows = records(
        queries.predict_quality_reject(spark, snapshot_of(raw_stock=rows).folder)
    )
    assert [row["label"] for row in scored_rows] == [1, 0, None]
    (score,) = {row["reject_score"] for row in scored_rows}
    assert 0 < score < 1


def test_predicted_weights_halve_median_baseline_error(spark, large_dir):
    cases_pdf = queries.impute_case_weight(spark, large_dir).toArrow().to_pandas()
    holdout_pdf = cases_pdf[~cases_pdf.is_training].dropna(subset="known_weight")
    median_weight = cases_pdf.known_weight[cases_pdf.is_training].median()
    model_mae = (holdout_pdf.predicted_weight - holdout_pdf.known_weight).abs().mean()
    assert model_mae <= 0.5 * (median_weight - holdout_pdf.known_weight).abs().mean()


def test_predicts_positive_finite_weight_for_every_case_with_valid_size(
    spark, messy_dir
):
    positive_finite_sql = "{0} > 0 AND isfinite({0})".format
    sql = f"""SELECT {KEY_COLUMNS}, CASE WHEN {positive_finite_sql("case_weight")} THEN case_weight END AS known,
            known IS NOT NULL AND source_created_date < '2024-01-15'
        FROM fact_stock
        WHERE {positive_finite_sql("case_height")} AND {positive_finite_sql("case_width")}
            AND {positive_finite_sql("case_length")}"""
    cases = list(
        to_row_multiset(queries.impute_case_weight(spark, messy_dir)).elements()
    )
    assert Counter(case[:-1] for case in cases) == Counter(exact(messy_dir, sql))
    assert all(0 < case[-1] < np.inf for case in cases)


def test_weight_model_is_fitted_on_training_rows_only(spark):
    def make_case_row(seq_num, side_length, weight, group):
        case_dimensions = dict.fromkeys(
            ["case_height", "case_width", "case_length"], side_length
        )
        return make_fact_row(
            stock_sequence_num=seq_num,
            case_weight=weight,
            merchandise_group=group,
            **case_dimensions,
        )

    rows = [
        make_case_row(1, 1.0, 3.0, "known"),
        make_case_row(2, 2.0, 999.0, "known"),
        make_case_row(3, 2.0, 0.0, "unseen"),
    ]
    fact_df = make_dataframe(spark, schemas.PUBLISHED_FACT, rows)
    cases_df = predict_weights(fact_df, F.col("stock_sequence_num") == 1)
    predicted = [
        row["predicted_weight"] for row in records(cases_df.orderBy(STOCK_KEY))
    ]
    assert predicted == pytest.approx([3, 24, 24])


def test_item_clusters_are_compact_and_non_empty(spark, large_dir):
    items_pdf = queries.segment_items(spark, large_dir).toArrow().to_pandas()
    sql = """SELECT item_id, count(*), sum(greatest(stock_qty, 0)), sum(greatest(pick_qty, 0))
        FROM fact_stock WHERE item_id != 'Not Applicable' GROUP BY 1"""
    activity = items_pdf[["item_id", *MEASURES]].values
    assert sorted(map(tuple, activity)) == sorted(exact(large_dir, sql))

    features = np.log1p(items_pdf[MEASURES].to_numpy(float))
    assert set(items_pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[items_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    within_cluster_sse = squared_distances[
        np.arange(len(items_pdf)), items_pdf.segment
    ].sum()
    assert within_cluster_sse <= 0.5 * ((features - features.mean(axis=0)) ** 2).sum()
    assert (squared_distances.argmin(axis=1) == items_pdf.segment).mean() >= 0.9


@pytest.mark.parametrize("items", ["", "AB"])
def test_clustering_handles_fewer_points_than_clusters(spark, items):
    fact_df = make_dataframe(
        spark, schemas.PUBLISHED_FACT, [make_fact_row(item_id=item) for item in items]
    )
    assert to_row_multiset(cluster_items(fact_df), "item_id", "segment") == {
        (item, 0): 1 for item in items
    }


def test_flags_injected_anomalies_against_per_item_baseline(spark, snapshot_of):
    rng = random.Random(0)
    baseline_by_item = {"rings": 5, "screws": 5000, "soap": 60}
    rows = [
        make_feed_row(
            idx=0, sku=item, qty=round(baseline_qty * rng.lognormvariate(0, 0.3))
        )
        for item, baseline_qty in baseline_by_item.items()
        for _ in range(300)
    ]
    rows += [
        make_feed_row(idx=1, sku="rings", qty=5000),
        make_feed_row(idx=2, sku="soap", qty=-2),
        make_feed_row(idx=3, sku="soap", qty=64, origqty=8),
        make_feed_row(idx=4, sku="seen once", qty=3_200_000_000, origqty=32),
        make_feed_row(idx=5, sku="rings", qty=5000, origqty=5000),
        make_feed_row(idx=6, sku="soap", qty=None),
        make_feed_row(idx=7, sku="rings", qty=3_200_000_000, origqty=3_200_000_000),
        *[
            make_feed_row(idx=8, sku="by the pallet", qty=qty, origqty=900)
            for qty in [4] * 200 + [900]
        ],
    ]
    anomalies_df = queries.detect_quantity_anomalies(
        spark, snapshot_of(raw_stock=rows).folder
    )
    reasons = dict(to_row_multiset(anomalies_df, "stock_sequence_num", "reason").keys())
    assert reasons.keys() == {1, 2, 3, 4, 5, 7}
    assert [reasons[seq_num] for seq_num in (1, 2, 3)] == [
        "above_usual",
        "negative",
        "above_receipt",
    ]


def test_anomalies_are_rare_and_include_extreme_outliers(spark, large_dir):
    anomalies = to_row_multiset(
        queries.detect_quantity_anomalies(spark, large_dir), *STOCK_KEY, "qty"
    )
    outlier_filter = "qty < 0 OR (origqty > 0 AND qty >= 100 * origqty)"
    assert set(
        exact(
            large_dir, f"SELECT {KEY_COLUMNS}, qty FROM accepted WHERE {outlier_filter}"
        )
    ) <= set(anomalies)
    assert (
        anomalies.total()
        < 0.01 * exact(large_dir, "SELECT count(*) FROM accepted")[0][0]
    )


def test_quantiles_preserve_values_beyond_double_precision(spark, snapshot_of):
    qty_by_status = {"Active": 9007199254740993, "Reserve": 2**63 - 1}
    data = snapshot_of(
        raw_stock=[
            make_feed_row(status=status, qty=qty)
            for status, qty in qty_by_status.items()
        ]
    )
    result_df = queries.approx_quantity_quantiles(spark, data)
    assert set(to_row_multiset(result_df, "stock_status", "p50", "p99")) == {
        (s, q, q) for s, q in qty_by_status.items()
    }


def test_forecast_uses_full_pick_history(snapshot_of):
    rows = [
        make_feed_row(idx=idx, lastpicktime=at("2023-12-15 09:00")) for idx in range(6)
    ]
    forecast_df = forecast_week_ahead(
        snapshot_of(raw_stock=rows).accepted, date(2024, 1, 24)
    )
    assert [row[3] for row in sorted(to_row_multiset(forecast_df))] == pytest.approx(
        [0, 0, 6, 0, 0, 0, 0]
    )
