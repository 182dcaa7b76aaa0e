"""Load reports for validated facts: duplicates, gaps, restatements, delays and hot keys."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.functions.times import (
    HOUR_COLUMN,
    ONE_HOUR,
    DateRange,
    to_utc_date,
    load_delay_seconds,
)
from branchbook.operators.lookup import join_lookup
from branchbook.plans.restate import get_latest_deliveries
from branchbook.sources.checkpoints import checkpoint
from branchbook.sources.tables import create_hours_df

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def find_duplicate_facts(facts: DataFrame) -> DataFrame:
    """Return duplicate (key, event time) pairs with their counts of rows, distinct amounts and loads."""
    key_cols = ["pk", "event_time"]
    # Distinct counts multiply the rows shuffled, so compute them only for duplicate keys.
    duplicate_keys = checkpoint(
        facts.groupBy(key_cols).count().where("count > 1").select(key_cols)
    )
    return (
        join_lookup(
            facts.select(*key_cols, "notional", "load_time"),
            duplicate_keys,
            key_cols,
            "left_semi",
        )
        .groupBy(key_cols)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(
                "count(DISTINCT notional) + max(IF(notional IS NULL, 1, 0)) AS n_amounts"
            ),
            F.expr("count(DISTINCT load_time) AS n_loads"),
            F.expr("min(load_time) AS first_load"),
            F.expr("max(load_time) AS last_load"),
        )
    )


def find_hour_gaps(facts: DataFrame, period: DateRange) -> DataFrame:
    """Return each maximal range of consecutive hours in the period that has no facts."""
    sentinel_hours = create_hours_df(
        facts.sparkSession, [period.first_hour - ONE_HOUR, period.last_hour + ONE_HOUR]
    )
    populated_hours = (
        facts.select(HOUR_COLUMN)
        .distinct()
        .where(period.covers(HOUR_COLUMN))
        .union(sentinel_hours)
    )
    # The unpartitioned window has one row per populated hour: under 9,000 a year, regardless of fact volume.
    return (
        populated_hours.selectExpr(
            HOUR_COLUMN,
            f"lead({HOUR_COLUMN}) OVER (ORDER BY {HOUR_COLUMN}) AS next_hour",
        )
        .selectExpr(
            f"{HOUR_COLUMN} + INTERVAL 1 HOUR AS first_hour",
            "next_hour - INTERVAL 1 HOUR AS last_hour",
            f"CAST(CAST(next_hour - {HOUR_COLUMN} AS INTERVAL HOUR) AS BIGINT) - 1 AS n_hours",
        )
        .where("n_hours > 0")
    )


def compute_refresh_costs(facts: DataFrame) -> DataFrame:
    """For each load, count the hourly partitions it creates or updates and the rows written to rebuild them."""
    hourly_counts = facts.groupBy("load_time", HOUR_COLUMN).agg(F.expr("count(*) AS n"))
    hourly_counts = hourly_counts.selectExpr(
        "*", f"sum(n) OVER (PARTITION BY {HOUR_COLUMN} ORDER BY load_time) AS n_so_far"
    )
    return hourly_counts.groupBy("load_time").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("count(*) AS n_hours"),
        F.expr(f"min({HOUR_COLUMN}) AS oldest_hour"),
        F.expr("count_if(n_so_far > n) AS n_reopened"),
        F.expr("sum(n_so_far) AS n_rewritten"),
    )


def diff_restatements(facts: DataFrame, restated: DataFrame) -> DataFrame:
    """Return facts whose occurrence count differs between an hour's original data and its latest restatement."""
    latest_deliveries = get_latest_deliveries(restated).for_join()
    fact_cols = ["pk", "notional", "event_time", HOUR_COLUMN]
    old_facts = facts.join(latest_deliveries, HOUR_COLUMN, "left_semi").selectExpr(
        *fact_cols, "false AS is_new"
    )
    new_facts = restated.join(
        latest_deliveries, [HOUR_COLUMN, "load_time"], "left_semi"
    ).selectExpr(*fact_cols, "true AS is_new")
    count_aggs = [
        F.expr("count_if(NOT is_new) AS n_old"),
        F.expr("count_if(is_new) AS n_new"),
    ]
    return (
        old_facts.union(new_facts)
        .groupBy(fact_cols)
        .agg(*count_aggs)
        .where("n_old != n_new")
    )


def compute_load_delays(facts: DataFrame) -> DataFrame:
    """Return the maximum and approximate quantiles of event-to-load delay per event date, in seconds."""
    delays = facts.select(
        to_utc_date("event_time").alias("event_day"),
        load_delay_seconds().alias("delay"),
    )
    daily_stats = delays.groupBy("event_day").agg(
        F.expr("count(*) AS n_values"),
        F.expr("max(delay) AS max_delay"),
        F.expr(
            f"percentile_approx(delay, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY}) AS p"
        ),
    )
    return daily_stats.selectExpr(
        "event_day",
        "n_values",
        "max_delay",
        "p[0] AS p50",
        "p[1] AS p95",
        "p[2] AS p99",
    )


def find_hot_keys(facts: DataFrame, min_share: float) -> DataFrame:
    """Return all keys with at least ``min_share`` of the facts, and none with less than half that share.

    Each task builds a fixed-size frequent-items sketch, so keys are never shuffled. The estimation error is
    below ``0.25 * min_share``, and the reporting threshold is ``0.75 * min_share``.
    """
    n_tracked = ceil(12 / min_share)
    n_candidates = ceil(2 / min_share)
    # Merge sketches in two stages so that no single task receives a sketch from every partition.
    sketches = facts.groupBy(F.expr("spark_partition_id() DIV 256")).agg(
        F.expr(f"approx_top_k_accumulate(pk, {n_tracked}) AS sketch"),
        F.expr("count(*) AS n"),
    )
    merged = sketches.groupBy(F.expr("n > 0")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {n_candidates}) AS top"
        ),
        F.expr("sum(n) AS n_all"),
    )
    candidates = merged.selectExpr("inline(top) AS (pk, approx_rows)", "n_all")
    return candidates.where(f"approx_rows >= {0.75 * min_share} * n_all")
