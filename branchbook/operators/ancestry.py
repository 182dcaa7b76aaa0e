"""Derive paths, closure tables, subtree sizes, nested sets and inherited locations from a tree with unique keys.

Results include only reachable nodes: the roots and their descendants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.functions import folds
from branchbook.operators.forest import traverse_ancestors
from branchbook.operators.lookup import join_lookup
from branchbook.operators.running import with_running_sum
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint


def get_node_locations(nodes: DataFrame) -> MeasuredFrame:
    """Return the ``pk`` to ``location`` lookup table that facts are joined to."""
    return traverse_ancestors(nodes).reached.select("pk", "location")


def get_node_roots(nodes: DataFrame) -> MeasuredFrame:
    """Return the ``pk`` and ``root_pk`` of each node."""
    return traverse_ancestors(nodes.select("pk", "fk")).reached.select("pk", "root_pk")


def build_paths(nodes: DataFrame) -> DataFrame:
    """Return each node's root, depth, and root-to-node key and location paths."""
    initial = nodes.selectExpr(
        "pk", "fk", "array(pk) AS pk_path", "array(location) AS location_path"
    )
    forest = traverse_ancestors(
        initial, folds={"pk_path": folds.fold_path, "location_path": folds.fold_path}
    )
    return forest.reached.rows.select(
        "pk", "root_pk", "depth", "pk_path", "location_path"
    )


def build_closure_table(nodes: DataFrame) -> DataFrame:
    """Return every ancestor-descendant pair with its distance, including self-pairs."""
    initial = nodes.selectExpr("pk", "fk", "array(pk) AS pk_path")
    return explode_ancestor_pairs(
        traverse_ancestors(initial, folds={"pk_path": folds.fold_path}).reached.rows
    )


def explode_ancestor_pairs(nodes: DataFrame) -> DataFrame:
    """Explode each node's ``pk_path`` into ancestor-descendant pairs."""
    pairs = nodes.selectExpr(
        "pk", "posexplode(reverse(pk_path)) AS (distance, ancestor_pk)"
    )
    return pairs.select("ancestor_pk", "pk", "distance")


def flatten_top_levels(nodes: DataFrame, n_levels: int) -> MeasuredFrame:
    """Flatten the first ``n_levels`` locations of each path into ``level_0``, ...; null beyond the node's depth."""
    initial = nodes.selectExpr("pk", "fk", "location", "array(location) AS names")
    forest = traverse_ancestors(
        initial,
        folds={
            "names": lambda paths: f"slice({folds.fold_path(paths)}, 1, {n_levels})"
        },
    )
    level_exprs = [f"get(names, {level}) AS level_{level}" for level in range(n_levels)]
    return forest.reached.select("pk", "location", "depth", "root_pk", *level_exprs)


def inherited_locations(nodes: DataFrame) -> DataFrame:
    """Fill null or blank locations from the nearest ancestor that has one, or with null if none does."""
    initial = nodes.selectExpr(
        "pk", "fk", "location", "IF(trim(location) != '', pk, NULL) AS source_pk"
    )
    reachable = traverse_ancestors(
        initial, folds={"source_pk": folds.fold_first}
    ).reached
    named = reachable.where("source_pk <=> pk")
    unnamed = reachable.rows.where("NOT source_pk <=> pk").select(
        "pk", "source_pk", "depth"
    )
    filled = join_lookup(
        unnamed,
        named.select("source_pk", "location", "depth AS source_depth"),
        ["source_pk"],
        "left",
    )
    return named.rows.selectExpr("pk", "location", "source_pk", "0 AS distance").union(
        filled.selectExpr(
            "pk", "location", "source_pk", "depth - source_depth AS distance"
        )
    )


def with_child_counts(nodes: MeasuredFrame) -> MeasuredFrame:
    """Add ``n_children`` to the given reachable nodes."""
    counts = nodes.narrow(
        lambda df: df.groupBy(F.expr("fk AS pk")).agg(F.expr("count(*) AS n_children"))
    )
    return nodes.narrow(
        lambda df: df.join(counts.for_join(), "pk", "left").fillna(0, "n_children")
    )


def subtree_sizes(nodes: DataFrame) -> DataFrame:
    """Return each node's child, descendant and leaf counts and its subtree height."""
    forest = traverse_ancestors(nodes.select("pk", "fk"), keep_hops=True)
    node_stats = checkpoint(
        with_child_counts(forest.reached).rows.select("pk", "depth", "n_children")
    )
    subtree_stats = forest.roll_up(
        node_stats.rows.selectExpr(
            "pk",
            "1L AS n_nodes",
            "IF(n_children = 0, 1L, 0L) AS n_leaves",
            "depth AS deepest",
        ),
        {"n_nodes": F.sum, "n_leaves": F.sum, "deepest": F.max},
    )
    return subtree_stats.join(node_stats.for_join(), "pk").selectExpr(
        "pk",
        "n_children",
        "n_nodes - 1 AS n_descendants",
        "n_leaves",
        "deepest - depth AS height",
    )


def build_nested_sets(nodes: DataFrame) -> DataFrame:
    """Number nodes in pre-order, siblings by ascending key, so a subtree spans ``first_pos`` through ``last_pos``.

    No depth-first traversal is needed. A node's offset from its parent is one plus the subtree sizes of its
    preceding siblings, and its position is the sum of these offsets along its path.
    """
    forest = traverse_ancestors(nodes.select("pk", "fk"), keep_hops=True)
    sizes = forest.roll_up(
        forest.reached.rows.selectExpr("pk", "1L AS size"), {"size": F.sum}
    )
    siblings = sizes.join(forest.reached.select("pk", "fk").for_join(), "pk")
    siblings = with_running_sum(
        siblings, "through", value="size", group="fk", order="pk"
    )
    offsets = checkpoint(
        siblings.selectExpr("pk", "fk", "size", "through - size + 1 AS first_pos")
    )
    numbered = traverse_ancestors(
        offsets, folds={"first_pos": folds.fold_sum}
    ).reached.rows
    return numbered.selectExpr("pk", "first_pos", "first_pos + size - 1 AS last_pos")
