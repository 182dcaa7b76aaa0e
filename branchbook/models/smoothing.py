"""Hierarchical smoothing of per-node means, including for nodes with few or no facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.operators.forest import traverse_ancestors
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint

# Prior weight of the parent's estimate in a branch's estimate, measured in well-observed nodes.
_PARENT_WEIGHT = 2


def smoothed_means(
    observations: DataFrame, nodes: DataFrame, smoothing_weight: int
) -> MeasuredFrame:
    """Return the smoothed ``mean`` of ``value`` for each reachable node, or null if no node has observations.

    A node's mean is shrunk towards its branch mean, with equal weights at ``smoothing_weight`` observations.
    A branch mean averages the nodes in its subtree and is shrunk towards the parent branch mean, recursively up to
    the global mean. Each node's weight is at most one, so a hot key cannot dominate its neighbours' estimates.
    """
    forest = traverse_ancestors(nodes.select("pk", "fk"), keep_hops=True)
    node_stats = observations.groupBy("pk").agg(
        F.expr(f"count(value) / (count(value) + {smoothing_weight}) AS trust"),
        F.expr(f"sum(value) / (count(value) + {smoothing_weight}) AS evidence"),
    )
    node_stats = (
        forest.reached.rows.select("pk", "fk")
        .join(node_stats, "pk", "left")
        .fillna(0, ["trust", "evidence"])
    )
    node_stats = checkpoint(node_stats, overall="try_divide(sum(evidence), sum(trust))")
    subtrees = forest.roll_up(node_stats.rows, {"trust": F.sum, "evidence": F.sum})
    blend_expr = f"""named_struct('own_part', evidence / (trust + {_PARENT_WEIGHT}),
                             'parent_share', {_PARENT_WEIGHT} / (trust + {_PARENT_WEIGHT})) AS blend"""
    branches = traverse_ancestors(
        subtrees.selectExpr("pk", blend_expr).join(node_stats.for_join(), "pk"),
        folds={"blend": _compose_blends},
    ).reached
    branch_mean = F.col("blend.own_part") + F.col("blend.parent_share") * F.lit(
        node_stats.figures["overall"]
    )
    mean = F.col("evidence") + (1 - F.col("trust")) * branch_mean
    return branches.narrow(lambda df: df.select("pk", mean.alias("mean")))


def _compose_blends(blends: Sequence[str]) -> str:
    """Compose consecutive blends into a single affine map: ``own_part + parent_share * <parent mean>``."""
    parent_shares = [f"coalesce({blend}.parent_share, 1)" for blend in blends]
    own_part = "0"
    for blend, parent_share in zip(reversed(blends), reversed(parent_shares)):
        own_part = f"coalesce({blend}.own_part, 0) + {parent_share} * ({own_part})"
    return f"named_struct('own_part', {own_part}, 'parent_share', {' * '.join(parent_shares)})"
