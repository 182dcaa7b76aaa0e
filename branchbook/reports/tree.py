"""Reports on tree integrity and structure, and on the facts affected by tree defects and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.functions.amounts import (
    count_and_total_aggs,
    merged_count_and_total_aggs,
)
from branchbook.operators.ancestry import get_node_roots, with_child_counts
from branchbook.operators.breaks import find_unreachable_nodes
from branchbook.operators.forest import traverse_ancestors
from branchbook.operators.lookup import join_lookup
from branchbook.operators.versions import TreeVersions, build_validity_intervals
from branchbook.session import run_concurrently
from branchbook.sources.checkpoints import checkpoint


def audit_tree(tree: DataFrame) -> DataFrame:
    """Return each key's violations of the join's assumptions: unique keys, a single parent, referential integrity."""
    distinct_rows = checkpoint(
        tree.groupBy("pk", "fk", "location").agg(F.expr("count(*) AS n"))
    )
    parent_lookup = distinct_rows.narrow(
        lambda df: df.selectExpr("pk AS fk", "true AS has_parent").distinct()
    )
    issue_conditions = {
        "repeated_row": "max(n) > 1",
        "several_parents": _has_multiple_values_sql("fk"),
        "several_locations": _has_multiple_values_sql("location"),
        "own_parent": "bool_or(fk = pk)",
        "missing_parent": "bool_or(fk IS NOT NULL AND has_parent IS NULL)",
    }
    issues_sql = ", ".join(
        f"IF({condition}, '{issue}', NULL)"
        for issue, condition in issue_conditions.items()
    )
    return (
        join_lookup(distinct_rows.rows, parent_lookup, ["fk"], "left")
        .groupBy("pk")
        .agg(F.expr(f"array({issues_sql}) AS issues"), F.expr("sum(n) AS n_rows"))
        .selectExpr("pk", "explode(issues) AS issue", "n_rows")
        .where("issue IS NOT NULL")
    )


def _has_multiple_values_sql(column: str) -> str:
    """Build a SQL predicate that tests a group for multiple values, including null, without a distinct count."""
    return (
        f"min({column}) < max({column}) OR count({column}) BETWEEN 1 AND count(*) - 1"
    )


def shape(nodes: DataFrame) -> DataFrame:
    """Return node count, leaf count and maximum fan-out per root and depth. A ragged level mixes leaves and parents."""
    return (
        with_child_counts(traverse_ancestors(nodes.select("pk", "fk")).reached)
        .rows.groupBy("root_pk", "depth")
        .agg(
            F.expr("count(*) AS n_nodes"),
            F.expr("count_if(n_children = 0) AS n_leaves"),
            F.expr("max(n_children) AS max_children"),
            F.expr("min(n_children) = 0 AND max(n_children) > 0 AS ragged"),
        )
    )


def summarize_unmatched_facts(facts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Summarize facts dropped by the join per key: ``unknown_key`` if not in the tree, ``cut_off`` if unreachable."""
    tree_keys = traverse_ancestors(nodes.select("pk", "fk")).keys
    per_key = facts.groupBy("pk").agg(
        *count_and_total_aggs(),
        F.expr("min(event_time) AS first_event"),
        F.expr("max(event_time) AS last_event"),
    )
    cause_sql = "IF(is_reached IS NULL, 'unknown_key', 'cut_off') AS cause"
    unmatched = per_key.join(tree_keys.for_join(), "pk", "left").where(
        "is_reached IS NOT TRUE"
    )
    return unmatched.selectExpr(
        "pk", cause_sql, "n_rows", "total", "first_event", "last_event"
    )


def summarize_broken_branches(facts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Summarize the nodes and facts excluded from the join by each missing parent or cycle."""
    unreachable_nodes = checkpoint(find_unreachable_nodes(nodes.select("pk", "fk")))
    per_key = facts.groupBy("pk").agg(*count_and_total_aggs())
    return (
        unreachable_nodes.rows.join(per_key, "pk", "left")
        .groupBy(
            "break_key", F.expr("IF(cause = 'missing_parent', cause, 'cycle') AS kind")
        )
        .agg(
            F.expr("nullif(count_if(cause = 'on_cycle'), 0) AS cycle_length"),
            F.expr("count(*) AS n_nodes"),
            *merged_count_and_total_aggs(),
        )
    )


def compute_root_transfers(
    facts: DataFrame, old_nodes: DataFrame, new_nodes: DataFrame
) -> DataFrame:
    """Summarize facts whose root changes between two trees. A null root means the key is unmatched in that tree."""
    old_roots, new_roots = run_concurrently(
        facts.sparkSession,
        lambda: get_node_roots(old_nodes),
        lambda: get_node_roots(new_nodes),
    )
    return (
        facts.groupBy("pk")
        .agg(*count_and_total_aggs())
        .join(old_roots.select("pk", "root_pk AS old_root_pk").for_join(), "pk", "left")
        .join(new_roots.select("pk", "root_pk AS new_root_pk").for_join(), "pk", "left")
        .where("NOT old_root_pk <=> new_root_pk")
        .groupBy("old_root_pk", "new_root_pk")
        .agg(F.expr("count(*) AS n_keys"), *merged_count_and_total_aggs())
    )


def compute_delivery_impact(facts: DataFrame, versions: TreeVersions) -> DataFrame:
    """Summarize the nodes and facts the join ``gained`` or ``lost`` with each dump, relative to the previous version."""
    per_key = facts.groupBy("pk").agg(*count_and_total_aggs())
    change_events_sql = "stack(2, first_version, 'gained', last_version + 1, 'lost') AS (version, effect)"
    return (
        build_validity_intervals(versions)
        .rows.selectExpr("pk", change_events_sql)
        .where(f"version BETWEEN 1 AND {len(versions.dump_times)}")
        .join(per_key, "pk", "left")
        .groupBy(versions.dump_time_of("version").alias("dump_time"), "effect")
        .agg(F.expr("count(*) AS n_nodes"), *merged_count_and_total_aggs())
    )
