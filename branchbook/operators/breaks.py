"""Detect the missing parents and cycles that prevent parent chains from reaching a root."""

from __future__ import annotations

from pyspark.sql import DataFrame

from branchbook.functions import folds
from branchbook.operators.forest import Forest, traverse_ancestors
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint


def find_unreachable_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that are unreachable from any root, each with its ``cause`` and ``break_key``.

    For ``missing_parent``, the break key is the missing key. For ``on_cycle`` and ``below_cycle``, it is the
    smallest key on the cycle.
    """
    forest = traverse_ancestors(
        nodes.selectExpr("*", "pk AS lowest"), folds={"lowest": folds.fold_min}
    )
    orphans = forest.orphaned.rows.selectExpr(
        *nodes.columns, "'missing_parent' AS cause", "missing_pk AS break_key"
    )
    while not _are_complete_cycles(cycles := _find_cycle_candidates(forest)):
        forest = forest.extend()
    looping = join_lookup(
        forest.looping.rows,
        cycles.select("pk AS next_pk", "lowest AS break_key"),
        ["next_pk"],
    )
    looping = looping.join(
        cycles.select("pk", "true AS is_on_cycle").for_join(), "pk", "left"
    )
    cause_expr = "IF(is_on_cycle, 'on_cycle', 'below_cycle') AS cause"
    return orphans.unionByName(
        looping.selectExpr(*nodes.columns, cause_expr, "break_key")
    )


def _find_cycle_candidates(forest: Forest) -> MeasuredFrame:
    """Return the nodes that unfinished chains point to. After enough passes, these are the nodes on cycles."""
    targets = forest.looping.select("next_pk AS pk").distinct()
    return checkpoint(
        forest.looping.rows.select("pk", "next_pk", "lowest").join(
            targets.for_join(), "pk", "left_semi"
        )
    )


def _are_complete_cycles(candidates: MeasuredFrame) -> bool:
    """Check whether every candidate is the ``next_pk`` of a candidate with the same minimum key.

    If so, ``next_pk`` is a permutation of the candidates, so all lie on cycles, and the chains covering each cycle
    agree on its smallest key.
    """
    successors = candidates.select("next_pk AS pk", "lowest").for_join()
    return candidates.rows.join(successors, ["pk", "lowest"], "left_anti").isEmpty()
