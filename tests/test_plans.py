"""Physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from datetime import datetime

from branchbook.functions.times import HOUR_COLUMN, ONE_HOUR, is_in_hours
from branchbook.plans.restate import get_latest_versions
from branchbook.queries import quality, steps, totals
from branchbook.queries.dataset import Dataset
from branchbook.sources.tables import create_hours_df
from tests.comparing import get_physical_plan, collect_rows


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_validation_and_date_range_filters_are_pushed_down(spark, awkward):
    plan = get_physical_plan(quality.missing_hours(spark, awkward))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert all(
        predicate in pushed_filters
        for predicate in (
            "IsNotNull(pk)",
            "LessThanOrEqual(event_time",
            "GreaterThanOrEqual(event",
        )
    )
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<pk:bigint,event_time:timestamp_ntz>"
    ]


def test_lines_are_split_once_without_python_udfs(spark, awkward):
    plan = get_physical_plan(quality.scan_fact_csv(spark, awkward).where("pk > 0"))
    assert plan.count("split(") == 1
    assert "Python" not in plan


def test_small_tree_enrichment_uses_one_broadcast_join_and_no_shuffle(spark, awkward):
    operators = get_plan_operators(steps.enrich_by_tree(spark, awkward))
    assert operators.count("BroadcastHashJoin") == 1
    assert "Exchange" not in operators


def test_top_n_applies_partial_window_limit_before_shuffle(spark, awkward):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(totals.top_locations_daily(spark, awkward)),
    )


def test_salted_join_preserves_predicate_pushdown_and_column_pruning(
    spark, awkward, no_broadcast
):
    plan = get_physical_plan(
        steps.enrich_by_tree(spark, awkward).where("notional > 7").select("location")
    )
    assert "_salt" in plan
    assert any(
        "GreaterThan(notional" in pushed_filters
        for pushed_filters in re.findall(r"PushedFilters: (.*)", plan)
    )
    assert "notional" not in get_physical_plan(
        steps.enrich_by_tree(spark, awkward).select("location")
    )


def test_hour_predicate_stays_compact_for_multi_year_ranges(spark):
    hours = [datetime(2010, 1, 1) + n * ONE_HOUR for n in range(124_000)]
    selected_hours = hours[:90:3] + hours[100:60_000] + hours[60_001:-1]
    predicate = is_in_hours(HOUR_COLUMN, selected_hours)
    assert len(str(predicate)) < 5_000
    assert collect_rows(
        create_hours_df(spark, hours).where(predicate).sort(HOUR_COLUMN)
    ) == [(hour,) for hour in selected_hours]
    assert (
        create_hours_df(spark, [])
        .union(create_hours_df(spark, hours[:1]).where(is_in_hours(HOUR_COLUMN, [])))
        .isEmpty()
    )


def test_get_latest_versions_shuffles_once(spark, awkward):
    assert (
        get_plan_operators(
            get_latest_versions(Dataset(spark, awkward).clean_facts())
        ).count("Exchange")
        == 1
    )
