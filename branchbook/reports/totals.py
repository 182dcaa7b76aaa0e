"""Hierarchical totals and quantiles of validated facts.

Facts are pre-aggregated by key before joining the tree, so a hot key contributes only a few rows to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchbook.functions.amounts import (
    finite_notional,
    count_and_total_aggs,
    merged_count_and_total_aggs,
)
from branchbook.functions.merges import SUM_AGGREGATIONS
from branchbook.functions.times import HOUR_COLUMN, to_utc_date
from branchbook.operators.ancestry import get_node_roots
from branchbook.operators.forest import traverse_ancestors
from branchbook.operators.lookup import join_lookup
from branchbook.operators.sampling import sample_per_stratum

# A KLL sketch of this size has a rank error of about 0.2% at 99% confidence.
_SKETCH_SIZE = 1600


def compute_subtree_totals(facts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return fact counts and totals for each reachable node and for its entire subtree."""
    forest = traverse_ancestors(nodes, keep_hops=True)
    node_totals = facts.groupBy("pk").agg(*count_and_total_aggs())
    metric_cols = ["own_rows", "own_total", "subtree_rows", "subtree_total"]
    return (
        forest.reached.rows.select("pk", "location", "depth")
        .join(node_totals.toDF("pk", *metric_cols[:2]), "pk", "left")
        .join(
            forest.roll_up(node_totals, SUM_AGGREGATIONS).toDF("pk", *metric_cols[2:]),
            "pk",
            "left",
        )
        .fillna(0, metric_cols)
    )


def compute_daily_subtree_totals(facts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return daily and running subtree totals for each reachable node, omitting days without facts."""
    forest = traverse_ancestors(nodes.select("pk", "fk"), keep_hops=True)
    return forest.roll_up(
        _aggregate_by_key_and_day(facts), SUM_AGGREGATIONS, per=["event_day"]
    ).selectExpr(
        "*",
        "sum(total) OVER (PARTITION BY pk ORDER BY event_day ROWS UNBOUNDED PRECEDING) AS running_total",
    )


def compute_root_totals(facts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return totals and active key counts per root and overall (null root) at ``hour``, ``day`` and ``all`` grain.

    Each key has one root and is counted only in its first active hour of a period, which makes distinct key
    counts additive like the other metrics.
    """
    # Each window partition has one row per hour, regardless of how many facts the key has.
    per_key = facts.groupBy("pk", HOUR_COLUMN).agg(*count_and_total_aggs())
    per_key = per_key.withColumn(
        "previous",
        F.lag(HOUR_COLUMN).over(Window.partitionBy("pk").orderBy(HOUR_COLUMN)),
    )
    hourly_totals = (
        per_key.join(get_node_roots(nodes).for_join(), "pk")
        .groupBy("root_pk", HOUR_COLUMN)
        .agg(
            *merged_count_and_total_aggs(),
            F.expr("count(*) AS n_keys"),
            F.expr(
                f"count_if(previous IS NULL OR date(previous) < date({HOUR_COLUMN})) AS n_new_that_day"
            ),
            F.expr("count_if(previous IS NULL) AS n_new_ever"),
        )
    )
    grains_sql = f"""stack(3, 'hour', {HOUR_COLUMN}, n_keys,
                          'day', CAST(date({HOUR_COLUMN}) AS TIMESTAMP_NTZ), n_new_that_day,
                          'all', NULL, n_new_ever) AS (grain, period_start, n_locations)"""
    period_cols = ["grain", "period_start"]
    return (
        hourly_totals.selectExpr("root_pk", "n_rows", "total", grains_sql)
        .groupingSets([["root_pk", *period_cols], period_cols], "root_pk", *period_cols)
        .agg(*merged_count_and_total_aggs(), F.expr("sum(n_locations) AS n_locations"))
    )


def rank_top_locations(facts: DataFrame, nodes: DataFrame, n_places: int) -> DataFrame:
    """Return the top ``n_places`` nodes per root and day by their own total, breaking ties by ascending key."""
    locations = traverse_ancestors(nodes).reached.select("pk", "root_pk", "location")
    # Spark applies the rank limit in each task before the shuffle, so no task receives all rows of a large root.
    rank_window = Window.partitionBy("root_pk", "event_day").orderBy(
        F.desc("total"), "pk"
    )
    return (
        _aggregate_by_key_and_day(facts)
        .join(locations.for_join(), "pk")
        .withColumn("place", F.row_number().over(rank_window))
        .where(f"place <= {n_places}")
        .select("root_pk", "event_day", "place", "pk", "location", "n_rows", "total")
    )


def estimate_subtree_quantiles(facts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 of the finite amounts in each reachable node's subtree.

    Each key's amounts are summarized in a bounded-size sketch, and the sketches are rolled up instead of the facts.
    """
    forest = traverse_ancestors(nodes.select("pk", "fk"), keep_hops=True)
    values = facts.select("pk", finite_notional().alias("value")).where(
        "value IS NOT NULL"
    )
    node_sketches = values.groupBy("pk").agg(
        F.kll_sketch_agg_float("value", _SKETCH_SIZE).alias("sketch")
    )
    subtree_sketches = forest.roll_up(
        node_sketches,
        {"sketch": lambda name: F.kll_merge_agg_float(name, _SKETCH_SIZE)},
    )
    quantiles = subtree_sketches.selectExpr(
        "pk",
        "kll_sketch_get_n_float(sketch) AS n_values",
        "CAST(kll_sketch_get_quantile_float(sketch, array(0.5D, 0.95D, 0.99D)) AS ARRAY<DOUBLE>) AS p",
    )
    return quantiles.selectExpr(
        "pk", "n_values", "p[0] AS p50", "p[1] AS p95", "p[2] AS p99"
    )


def sample_facts(facts: DataFrame, nodes: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a reproducible random sample of joined facts, stratified by root and day, with each stratum's size."""
    reachable_nodes = traverse_ancestors(nodes).reached
    stratum_cols = ["root_pk", "event_day"]
    facts = facts.select(
        "pk", "notional", "event_time", to_utc_date("event_time").alias("event_day")
    )
    return (
        sample_per_stratum(
            join_lookup(facts, reachable_nodes.select("pk", "root_pk")),
            stratum_cols,
            size,
            seed,
        )
        .join(reachable_nodes.select("pk", "location").for_join(), "pk")
        .select(*stratum_cols, "n_stratum", "pk", "notional", "event_time", "location")
    )


def _aggregate_by_key_and_day(facts: DataFrame) -> DataFrame:
    return facts.groupBy("pk", to_utc_date("event_time").alias("event_day")).agg(
        *count_and_total_aggs()
    )
