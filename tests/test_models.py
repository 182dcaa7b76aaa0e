"""Models beat their baselines on the holdout period, avoid data leakage and handle edge cases."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from math import isfinite, log
from statistics import fmean, median

import numpy as np
import pytest

from branchbook.models.amounts import estimate_typical_amounts
from branchbook.queries import predictions
from branchbook.queries import shared_sql as sql
from tests.building import (
    ts,
    build_edge_case_tables,
    clean_facts,
    create_df,
    write_tables,
)
from tests.comparing import assert_rows_equal, collect_rows, run_sql

CUTOFF = ts("2024-02-08")
IS_RECENT = "event_time >= TIMESTAMP '2024-02-08'"


def select(data_dir, statement):
    return collect_rows(
        run_sql(data_dir, f"WITH RECURSIVE {sql.JOINED_CTE} {statement}")
    )


def is_positive(notional):
    return notional is not None and isfinite(notional) and notional > 0


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Edge-case tables with every fact at or after the cutoff duplicated and given a different amount and load time."""
    tables = build_edge_case_tables()
    train_facts = [fact for fact in tables["facts"] if fact[2] and fact[2] < CUTOFF]
    holdout_facts = [
        (pk, 77.0, time, ts("2024-03-01"))
        for pk, _, time, _ in tables["facts"]
        if time and time >= CUTOFF
    ]
    return write_tables(
        tmp_path_factory.mktemp("other_future"),
        **tables | {"facts": train_facts + holdout_facts * 2},
    )


@pytest.fixture(scope="module")
def no_past(tmp_path_factory):
    facts = [(1, 5.0, ts("2024-02-08 10:00"), ts("2024-02-08 11:00"))]
    return write_tables(
        tmp_path_factory.mktemp("no_past"), nodes=[(1, None, "a")], facts=facts
    )


def test_forecast_beats_weekly_mean_baseline(spark, delivered):
    data_dir = f"{delivered}/sf0.01"
    in_last_week = f"event_time >= '2024-02-01' AND NOT {IS_RECENT}"
    last_week_counts = select(
        data_dir,
        f"SELECT root_pk, count(*) FROM joined WHERE {in_last_week} GROUP BY ALL",
    )
    baseline = defaultdict(
        float, {root: count / 168 for root, count in last_week_counts}
    )
    forecasts = collect_rows(predictions.forecast_hourly_volume(spark, data_dir))
    error = sum(abs(actual - forecast) for _, _, actual, forecast in forecasts)
    assert error <= 0.6 * sum(
        abs(actual - baseline[root]) for root, _, actual, _ in forecasts
    )


def test_forecast_covers_every_hour_without_data_leakage(
    spark, awkward, other_future, no_past
):
    fact_counts = Counter(select(awkward, "SELECT root_pk, partition_time FROM joined"))
    roots = {root for root, hour in fact_counts if hour < CUTOFF}
    forecast_keys = [
        (root, CUTOFF + timedelta(hours=n)) for root in roots for n in range(48)
    ]
    forecast_df = predictions.forecast_hourly_volume(spark, awkward)
    assert_rows_equal(
        forecast_df.drop("forecast_rows"),
        [(*key, fact_counts[key]) for key in forecast_keys],
    )
    assert all(
        0 <= forecast < float("inf") for *_, forecast in collect_rows(forecast_df)
    )
    perturbed_df = predictions.forecast_hourly_volume(spark, other_future)
    assert_rows_equal(
        perturbed_df.drop("actual_rows"), collect_rows(forecast_df.drop("actual_rows"))
    )
    assert predictions.forecast_hourly_volume(spark, no_past).isEmpty()


def test_forecast_trains_on_history_regardless_of_age(spark, tmp_path):
    facts = [
        (1, 1.0, ts("2023-01-01") + timedelta(hours=n), ts("2023-02-01"))
        for n in range(240)
    ]
    forecast_df = predictions.forecast_hourly_volume(
        spark, write_tables(tmp_path, facts=facts, nodes=[(1, None, "a")])
    )
    assert_rows_equal(forecast_df.select("forecast_rows"), [(1.0,)] * 48)


def test_lateness_risk_meets_auc_threshold(spark, delivered):
    scored_rows = collect_rows(
        predictions.predict_late_facts(spark, f"{delivered}/sf0.01").select(
            "late", "risk"
        )
    )
    late_scores, on_time_scores = (
        np.array([risk for is_late, risk in scored_rows if is_late == label])
        for label in (True, False)
    )
    assert (np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2 >= 0.6


def test_risk_is_a_probability_independent_of_holdout_load_times(
    spark, awkward, tmp_path
):
    scored_df = predictions.predict_late_facts(spark, awkward)
    is_late_sql = "load_time > event_day + INTERVAL 1 DAY"
    expected = select(
        awkward,
        f"SELECT pk, notional, event_time, {is_late_sql} FROM joined WHERE {IS_RECENT}",
    )
    assert_rows_equal(scored_df.drop("risk"), expected)
    assert all(0 <= risk <= 1 for *_, risk in collect_rows(scored_df))

    tables = build_edge_case_tables()
    facts = [
        (*fact[:3], fact[2]) if fact[2] and fact[2] >= CUTOFF else fact
        for fact in tables["facts"]
    ]
    perturbed_df = predictions.predict_late_facts(
        spark, write_tables(tmp_path, **tables | {"facts": facts})
    )
    assert_rows_equal(perturbed_df.drop("late"), collect_rows(scored_df.drop("late")))


def test_no_training_data_gives_neutral_risk_and_null_estimate(spark, no_past):
    assert_rows_equal(
        predictions.predict_late_facts(spark, no_past).select("risk"), [(0.5,)]
    )
    assert_rows_equal(
        predictions.expected_notional(spark, no_past).select("estimate"), [(None,)]
    )


def test_amount_estimates_beat_global_median_baseline(spark, delivered):
    data_dir = f"{delivered}/sf0.01"
    train_rows = select(data_dir, f"SELECT notional FROM joined WHERE NOT {IS_RECENT}")
    global_median = median(n for (n,) in train_rows if is_positive(n))
    estimates = collect_rows(predictions.expected_notional(spark, data_dir))
    eval_pairs = [(n, estimate) for _, n, _, estimate in estimates if is_positive(n)]
    error = fmean(abs(log(estimate / n)) for n, estimate in eval_pairs)
    assert error <= 0.8 * fmean(abs(log(global_median / n)) for n, _ in eval_pairs)


def test_amount_estimates_are_positive_without_data_leakage(
    spark, awkward, other_future
):
    estimates_df = predictions.expected_notional(spark, awkward)
    expected_sql = f"SELECT pk, notional, event_time FROM joined WHERE {IS_RECENT} OR isfinite(notional) IS NOT TRUE"
    assert_rows_equal(estimates_df.drop("estimate"), select(awkward, expected_sql))
    estimates = dict(collect_rows(estimates_df.select("pk", "estimate")))
    assert all(map(is_positive, estimates.values()))
    perturbed_df = predictions.expected_notional(spark, other_future)
    assert dict(collect_rows(perturbed_df.select("pk", "estimate"))) == pytest.approx(
        estimates
    )


def test_node_without_history_falls_back_to_branch_estimate(spark):
    edges = [
        (1, None),
        (2, 1),
        (3, 1),
        *[(pk, pk // 100) for pk in (*range(200, 230), *range(300, 330))],
    ]
    history = [
        (pk, 10.0 if pk < 300 else 1000.0, "2024-02-01")
        for pk, _ in edges
        if pk % 100 > 3
    ] * 20
    nodes_df = create_df(spark, edges, "pk BIGINT, fk BIGINT")
    estimates = dict(
        collect_rows(
            estimate_typical_amounts(clean_facts(spark, *history), nodes_df).rows
        )
    )
    assert [estimates[pk] for pk in (200, 1, 300)] == pytest.approx(
        [10, 100, 1000], rel=0.3
    )


def compute_activity_profiles(data_dir):
    counts = defaultdict(lambda: np.zeros(24, int))
    for pk, hour, count in select(
        data_dir, "SELECT pk, hour(event_time), count(*) FROM joined GROUP BY ALL"
    ):
        counts[pk][hour] = count
    return {
        pk: hourly_counts
        for pk, hourly_counts in counts.items()
        if hourly_counts.sum() >= 24
    }


def test_clusters_explain_profile_variance(spark, delivered):
    counts = compute_activity_profiles(f"{delivered}/sf0.01")
    clusters = defaultdict(list)
    for pk, n_rows, _, cluster_id in collect_rows(
        predictions.cluster_activity_profiles(spark, f"{delivered}/sf0.01")
    ):
        clusters[cluster_id].append(counts[pk] / n_rows)

    def compute_inertia(profiles):
        return np.var(profiles, axis=0).sum() * len(profiles)

    assert sorted(clusters) == [0, 1, 2, 3]
    assert sum(map(compute_inertia, clusters.values())) <= 0.75 * compute_inertia(
        sum(clusters.values(), [])
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_fewer_profiles_than_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clusters_df = predictions.cluster_activity_profiles(spark, data_dir)
    assert clusters_df.dtypes == [
        ("pk", "bigint"),
        ("n_rows", "bigint"),
        ("peak_hour", "int"),
        ("cluster_id", "int"),
    ]
    expected = [
        (pk, int(counts.sum()), int(counts.argmax()))
        for pk, counts in compute_activity_profiles(data_dir).items()
    ]
    assert_rows_equal(clusters_df.drop("cluster_id"), expected)
