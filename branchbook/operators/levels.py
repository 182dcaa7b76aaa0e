"""Level assignment for a raw tree, which may contain duplicate keys and keys with multiple parents.

Level 0 contains the rows without a parent. Each subsequent level contains the rows whose parent is in the
previous level. A key with multiple parents (a *junction*) can appear on multiple levels, as can its
descendants. All other keys are resolved to their root or nearest junction in a single ancestor traversal,
so only the few edges between junctions need to be traversed one hop at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.errors import TreeCycleError
from branchbook.functions import folds
from branchbook.operators.forest import traverse_ancestors
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint


def roots(tree: DataFrame) -> DataFrame:
    """Return the root rows (level 0)."""
    return tree.where("fk IS NULL")


def get_children(tree: DataFrame, level_df: DataFrame) -> DataFrame:
    """Return the rows whose parent is in the given level."""
    parents = checkpoint(level_df.selectExpr("pk AS fk").distinct())
    return join_lookup(tree, parents, ["fk"], "left_semi").select(tree.columns)


def assign_levels(tree: DataFrame) -> MeasuredFrame:
    """Return each row once per level it appears on, with that level as ``depth``.

    Raises ``TreeCycleError`` if a cycle is reachable from a root.
    """
    columns = [f"`{name}`" for name in tree.columns]
    key_stats_df = tree.groupBy("pk").agg(
        F.expr("min(fk) AS fk"),
        F.expr(
            "count(fk) > 0 AND (count(fk) < count(*) OR min(fk) < max(fk)) AS is_junction"
        ),
        F.expr("count(*) > 1 AS repeats"),
    )
    key_stats = checkpoint(
        key_stats_df,
        any_repeats="bool_or(repeats)",
        n_junctions="count_if(is_junction)",
    )
    if not key_stats.figures["any_repeats"]:
        return traverse_ancestors(tree).reached.select(*columns, "depth")

    distances_df = _compute_junction_distances(tree, key_stats)
    junctions = MeasuredFrame(
        key_stats.rows.where("is_junction").select("pk"),
        key_stats.figures["n_junctions"],
        0,
    )
    junction_edges_df = (
        join_lookup(distances_df, junctions, how="left_semi")
        .select("pk", "_junction", "_distance")
        .distinct()
    )
    joined_df = join_lookup(
        distances_df, _compute_junction_depths(junction_edges_df), ["_junction"], "left"
    )
    joined_df = joined_df.where("_junction IS NULL OR depth IS NOT NULL")
    return checkpoint(
        joined_df.selectExpr(*columns, "coalesce(depth, 0) + _distance AS depth")
    )


def _compute_junction_distances(tree: DataFrame, key_stats: MeasuredFrame) -> DataFrame:
    """Compute each row's ``_distance`` from its nearest ancestor ``_junction``, or from its root if that is null."""
    edges = key_stats.select(
        "pk",
        "IF(is_junction, NULL, fk) AS fk",
        "IF(is_junction, pk, NULL) AS _junction",
    )
    resolved = traverse_ancestors(edges, folds={"_junction": folds.fold_first}).reached
    distances_df = join_lookup(
        tree,
        resolved.select("pk AS fk", "_junction", "depth + 1 AS _distance"),
        ["fk"],
        "left",
    )
    return distances_df.where("fk IS NULL OR _distance IS NOT NULL").fillna(
        0, "_distance"
    )


def _compute_junction_depths(junction_edges_df: DataFrame) -> MeasuredFrame:
    """Compute every ``depth`` of each ``_junction`` reachable from a root, given the junctions' incoming edges.

    Cycles are detected with Brent's algorithm: at steps 1, 2, 4, ... each path is marked with its current
    junction. Merging paths keep the larger mark, and a path that returns to its mark contains a cycle.
    """
    edges = checkpoint(junction_edges_df, any_nested="bool_or(_junction IS NOT NULL)")
    frontier = edges.where("_junction IS NULL").select(
        "pk AS _junction", "_distance AS depth", "pk AS mark"
    )
    if not edges.figures["any_nested"]:
        return frontier.select("_junction", "depth")

    depths, step = frontier, 1
    while frontier.max_rows:
        mark_column = "_junction" if step.bit_count() == 1 else "mark"
        paths_df = join_lookup(edges.rows, frontier, ["_junction"])
        paths_df = paths_df.selectExpr(
            "pk AS _junction", "depth + _distance AS depth", f"{mark_column} AS mark"
        )
        frontier = checkpoint(
            paths_df.groupBy("_junction", "depth").agg(F.expr("max(mark) AS mark")),
            on_cycle="min(IF(_junction = mark, _junction, NULL))",
        )
        if frontier.figures["on_cycle"] is not None:
            raise TreeCycleError(
                f"key {frontier.figures['on_cycle']} lies on a cycle that a root reaches"
            )
        depths, step = depths.union(frontier), step + 1
    return depths.select("_junction", "depth").distinct()
