"""Tests for sketches and sampling against exact results computed in Python."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from math import isfinite

import pytest
from pyspark.sql import functions as F

from branchbook.functions.times import HOUR_COLUMN, DateRange, start_of_day
from branchbook.operators.ranges import aggregate_over_ranges, hour_to_slot
from branchbook.operators.sampling import sample_per_stratum
from branchbook.queries import quality, totals
from branchbook.queries import shared_sql as sql
from branchbook.reports.loads import find_hot_keys
from tests.building import create_df
from tests.comparing import assert_rows_equal, collect_rows, run_sql


@pytest.fixture(params=["awkward", "empty", "delivered"])
def folder(request):
    data_dir = request.getfixturevalue(request.param)
    return f"{data_dir}/sf0.01" if request.param == "delivered" else data_dir


def select(folder, columns, table="joined"):
    return collect_rows(
        run_sql(
            folder, f"WITH RECURSIVE {sql.JOINED_CTE} SELECT {columns} FROM {table}"
        )
    )


def assert_quantiles(values, count, quantiles):
    """Assert that each quantile is an input value with a rank error of at most 0.5% plus one position."""
    values = sorted(values)
    assert count == len(values)
    assert quantiles == sorted(quantiles)
    for probability, quantile in zip((0.5, 0.95, 0.99), quantiles, strict=True):
        min_rank = bisect_left(values, quantile) + 1
        max_rank = bisect_right(values, quantile)
        assert min_rank <= max_rank
        assert (
            min_rank - (0.005 * count + 1)
            <= probability * count
            <= max_rank + 0.005 * count + 1
        )


def test_subtree_quantiles(spark, folder):
    notionals_by_pk = defaultdict(list)
    for path, notional in select(folder, "pk_path, notional"):
        for pk in path if notional is not None and isfinite(notional) else []:
            notionals_by_pk[pk].append(notional)
    actual = collect_rows(totals.approx_subtree_quantiles(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(notionals_by_pk)
    for pk, count, *quantiles in actual:
        assert_quantiles(notionals_by_pk[pk], count, quantiles)


def test_load_delays(spark, folder):
    delays = defaultdict(list)
    for event_time, load_time in select(folder, "event_time, load_time", "clean"):
        delays[event_time.date()].append((load_time - event_time).total_seconds())
    actual = collect_rows(quality.approx_load_delays(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(delays)
    for day, count, max_delay, *quantiles in actual:
        assert max_delay == max(delays[day])
        assert_quantiles(delays[day], count, quantiles)


def assert_hot_keys(actual, counts):
    n_rows = counts.total()
    assert {pk for pk, count in counts.items() if count >= 0.001 * n_rows} <= {
        row[0] for row in actual
    }
    for pk, estimate, reported_total in actual:
        assert reported_total == n_rows
        assert counts[pk] >= 0.0005 * n_rows >= abs(estimate - counts[pk])


def test_hot_keys(spark, folder):
    counts = Counter(pk for (pk,) in select(folder, "pk", "clean"))
    assert_hot_keys(collect_rows(quality.approx_hot_keys(spark, folder)), counts)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN bigint(sqrt(id % 250000)) ELSE id END AS pk"
    facts_df = spark.range(600_000, numPartitions=8).selectExpr(key_expr)
    assert_hot_keys(
        collect_rows(find_hot_keys(facts_df, 0.001)),
        Counter(pk for (pk,) in collect_rows(facts_df)),
    )


def test_active_locations(spark, folder):
    facts = select(folder, "pk, partition_time")
    requests = {
        request_id: bounds
        for request_id, *bounds in select(
            folder, "request_id, from_date, to_date", "export_requests"
        )
    }
    actual = collect_rows(totals.approx_active_locations(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(requests)
    for request_id, n_rows, estimate in actual:
        keys = [
            pk
            for pk, hour in facts
            if all(requests[request_id]) and hour in DateRange(*requests[request_id])
        ]
        assert n_rows == len(keys)
        assert abs(estimate - len(set(keys))) <= (
            max(0.05 * len(set(keys)), 2) if keys else 0
        )


def test_sample_covers_every_stratum_and_is_subset_of_facts(spark, folder):
    facts = select(folder, "root_pk, event_day, pk, notional + 0, event_time, location")
    stratum_sizes = Counter(fact[:2] for fact in facts)
    actual = collect_rows(totals.sample_joined_facts(spark, folder))
    assert Counter(row[:3] for row in actual) == {
        (*stratum, size): min(size, 20) for stratum, size in stratum_sizes.items()
    }
    assert Counter(repr(row[:2] + row[3:]) for row in actual) <= Counter(
        map(repr, facts)
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(2000).selectExpr("id % 4 AS stratum", "id % 700 AS value")
    sample = sorted(collect_rows(sample_per_stratum(df, ["stratum"], 20, seed=1)))
    assert sample == sorted(
        collect_rows(sample_per_stratum(df.repartition(5), ["stratum"], 20, seed=1))
    )
    assert sample != sorted(
        collect_rows(sample_per_stratum(df, ["stratum"], 20, seed=2))
    )


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    value_expr = "CASE WHEN id % 100 < 40 THEN NULL WHEN id % 100 < 45 THEN -1 ELSE id END AS value"
    df = spark.range(100_000).selectExpr("id DIV 100 AS stratum", value_expr)
    sample_counts = Counter(
        value
        for _, value, _ in collect_rows(sample_per_stratum(df, ["stratum"], 10, seed=3))
    )
    assert sample_counts.total() == 10_000
    assert sample_counts[None] == pytest.approx(4000, abs=200)
    assert sample_counts[-1] == pytest.approx(500, abs=90)


def test_sample_is_uniform_with_many_rows_per_bucket(spark):
    df = spark.range(400_000).selectExpr(
        "id % 200 AS stratum", "IF(id % 3 = 0, -1, id) AS value"
    )
    sample = collect_rows(sample_per_stratum(df, ["stratum"], 5, seed=4))
    assert Counter((stratum, size) for stratum, _, size in sample) == {
        (stratum, 2000): 5 for stratum in range(200)
    }
    unique_values = [value for _, value, _ in sample if value >= 0]
    assert len(set(unique_values)) == len(unique_values) == pytest.approx(667, abs=60)
    assert sum(value < 200_000 for value in unique_values) == pytest.approx(333, abs=60)


@pytest.mark.parametrize("n_days", [0, 15, 16, 511, 512, 1500])
def test_sums_over_random_ranges(spark, n_days):
    rng = random.Random(n_days)
    start_date = date(2020, 1, 1)
    period = DateRange(start_date, start_date + timedelta(days=n_days))
    hours = [
        start_of_day(start_date) + timedelta(hours=hour)
        for hour in range(0, 24 * n_days + 1, 8)
    ]
    measures = [(hour, rng.randrange(10**9)) for hour in hours]
    days = [
        None,
        date.min,
        date.max,
        *[start_date + timedelta(days=day) for day in range(-2, n_days + 3)],
    ]
    requests = [
        (-1, start_date, period.to_date),
        *[(request_id, *rng.choices(days, k=2)) for request_id in range(150)],
    ]

    def compute_expected_sum(start: date | None, end: date | None) -> int | None:
        start, end = (
            (start_of_day(start), start_of_day(end))
            if start and end
            else (datetime.max, datetime.min)
        )
        values_in_range = [n for hour, n in measures if start <= hour <= end]
        return sum(values_in_range) if values_in_range else None

    actual_df = aggregate_over_ranges(
        create_df(spark, requests, "request_id INT, from_date DATE, to_date DATE"),
        create_df(spark, measures, f"{HOUR_COLUMN} TIMESTAMP_NTZ, n BIGINT").select(
            hour_to_slot(HOUR_COLUMN, period), "n"
        ),
        {"n": F.sum},
        period,
    )
    assert_rows_equal(
        actual_df,
        [(*request, compute_expected_sum(*request[1:])) for request in requests],
    )
