"""Batch evaluation of users' date-range requests.

A request covers the hours from ``from_date`` through midnight of ``to_date``, inclusive. A null bound or an
inverted range covers no hours. ``period`` is the date range that contains the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.functions.amounts import count_and_total_aggs
from branchbook.functions.merges import SUM_AGGREGATIONS
from branchbook.functions.times import HOUR_COLUMN, DateRange
from branchbook.operators.forest import traverse_ancestors
from branchbook.operators.lookup import join_lookup
from branchbook.operators.ranges import (
    join_covered_hours,
    aggregate_over_ranges,
    hour_to_slot,
)
from branchbook.sources.checkpoints import checkpoint
from branchbook.sources.tables import create_hours_df

ACTIVITY_SUMMARY_SCHEMA = (
    (HOUR_COLUMN, "TIMESTAMP"),
    ("n_rows", "BIGINT"),
    ("keys", "BINARY"),
)

# 2 ** 14 HyperLogLog buckets: at most 16 KB per hour, and a standard error of 0.8%.
_SKETCH_BITS = 14


def answer_subtree_requests(
    requests: DataFrame, facts: DataFrame, nodes: DataFrame, period: DateRange
) -> DataFrame:
    """Return each request's ``status`` and, if ``ok``, the fact count and total for its subtree and date range."""
    forest = traverse_ancestors(nodes.select("pk", "fk"), keep_hops=True)
    node_totals = facts.groupBy("pk", hour_to_slot(HOUR_COLUMN, period)).agg(
        *count_and_total_aggs()
    )
    requested_nodes = checkpoint(
        forest.keys.rows.join(requests.select("pk").distinct(), "pk", "left_semi")
    )
    subtree_totals = forest.roll_up(node_totals, SUM_AGGREGATIONS, per=["slot"]).join(
        requested_nodes.for_join(), "pk", "left_semi"
    )
    status_sql = """CASE WHEN is_reached IS NULL THEN 'unknown_node' WHEN NOT is_reached THEN 'cut_off'
                     WHEN from_date <= to_date THEN 'ok' ELSE 'bad_range' END AS status"""
    classified_requests = join_lookup(requests, requested_nodes, how="left").selectExpr(
        "request_id", "pk", "from_date", "to_date", status_sql
    )
    return aggregate_over_ranges(
        classified_requests, subtree_totals, SUM_AGGREGATIONS, period, on=["pk"]
    ).selectExpr(
        "request_id",
        "status",
        "IF(status = 'ok', coalesce(n_rows, 0), NULL) AS n_rows",
        "IF(status = 'ok', coalesce(total, 0), NULL) AS total",
    )


def compute_export_staleness(
    requests: DataFrame, facts: DataFrame, period: DateRange
) -> DataFrame:
    """Compare each request's current fact count with the count that was published when it was served.

    A fact is published once it is loaded and the first midnight at or after its event time has passed.
    """
    next_midnight = (
        "CAST(date_add(event_time - INTERVAL 1 MICROSECOND, 1) AS TIMESTAMP_NTZ)"
    )
    published_counts = facts.groupBy(
        HOUR_COLUMN, F.expr(f"greatest(load_time, {next_midnight}) AS published_at")
    ).count()
    published_counts = checkpoint(published_counts, hours=f"collect_set({HOUR_COLUMN})")
    hours = create_hours_df(facts.sparkSession, published_counts.figures["hours"])
    counts = (
        join_lookup(
            published_counts.rows,
            checkpoint(join_covered_hours(requests, hours, period)),
            [HOUR_COLUMN],
        )
        .groupBy("request_id")
        .agg(
            F.expr("sum(IF(published_at <= requested_at, count, 0)) AS n_served"),
            F.expr("sum(count) AS n_now"),
            F.expr(
                f"count(DISTINCT IF(published_at > requested_at, {HOUR_COLUMN}, NULL)) AS n_stale_hours"
            ),
        )
    )
    request_counts = (
        requests.select("request_id").join(counts, "request_id", "left").fillna(0)
    )
    return request_counts.selectExpr("*", "n_now > n_served AS stale")


def summarize_activity(facts: DataFrame) -> DataFrame:
    """Return the fact count and a HyperLogLog sketch of distinct keys for each hour."""
    return facts.groupBy(HOUR_COLUMN).agg(
        F.expr("count(*) AS n_rows"), F.hll_sketch_agg("pk", _SKETCH_BITS).alias("keys")
    )


def estimate_active_locations(
    requests: DataFrame, summaries: DataFrame, period: DateRange
) -> DataFrame:
    """Return each request's exact fact count and approximate distinct key count, using only hourly summaries."""
    hourly_summaries = summaries.select(
        hour_to_slot(HOUR_COLUMN, period), "n_rows", "keys"
    )
    merged = aggregate_over_ranges(
        requests, hourly_summaries, {"n_rows": F.sum, "keys": F.hll_union_agg}, period
    )
    return merged.selectExpr(
        "request_id",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(hll_sketch_estimate(keys), 0) AS approx_locations",
    )
