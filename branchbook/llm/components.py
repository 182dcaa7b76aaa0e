"""Distributed connected components for graphs with too many edges to fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint_as_table
from branchbook.sources.tables import create_empty_df


def connected_components(
    edges_df: DataFrame, components: MeasuredFrame | None = None
) -> MeasuredFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Nodes that map to themselves are omitted.

    Edges are undirected pairs of longs ``a`` and ``b``. Pass an earlier result as ``components`` to extend it.
    Each iteration hooks every node to its smallest neighbour and contracts the resulting trees. Two iterations at
    least halve the nodes that still have edges. High-degree nodes are only aggregated or looked up, avoiding skew.
    """
    if components is None:
        components = MeasuredFrame(
            create_empty_df(
                edges_df.sparkSession, [("node", "BIGINT"), ("component", "BIGINT")]
            ),
            0,
            0,
        )
    remaining_edges = _contract_edges(edges_df, components)
    while remaining_edges.max_rows:
        roots = _find_roots(
            remaining_edges.rows.groupBy(F.col("a").alias("node")).agg(
                F.min("b").alias("component")
            )
        )
        if components.max_rows:
            components = checkpoint_as_table(
                with_component(components.rows, "component", roots).unionByName(
                    roots.rows
                )
            )
        else:
            components = roots
        remaining_edges = _contract_edges(remaining_edges.rows, roots)
    return components


def with_component(
    df: DataFrame,
    node_column: str,
    components: MeasuredFrame,
    output_column: str = "component",
) -> DataFrame:
    """Set ``output_column`` to each node's component ID, defaulting to the node's own ID."""
    if not components.max_rows:
        return df.withColumn(output_column, F.col(node_column))
    joined_df = join_lookup(
        df,
        components.select(f"node AS {node_column}", "component AS _reached"),
        [node_column],
        "left",
    )
    return joined_df.withColumn(
        output_column, F.coalesce("_reached", node_column)
    ).drop("_reached")


def _contract_edges(edges_df: DataFrame, components: MeasuredFrame) -> MeasuredFrame:
    """Return the edges between different components, directed from the larger ID to the smaller."""
    relabeled_df = with_component(
        with_component(edges_df.select("a", "b"), "a", components, "a"),
        "b",
        components,
        "b",
    )
    return checkpoint_as_table(
        relabeled_df.where("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
    )


def _find_roots(parents_df: DataFrame) -> MeasuredFrame:
    """Find each node's root by pointer jumping, doubling the distance covered in each iteration."""
    # Parents always have smaller IDs, so this sum stops decreasing exactly when every node points to its root.
    convergence_metrics = {"total": "sum(CAST(component AS DECIMAL(38)))"}
    current = checkpoint_as_table(parents_df, **convergence_metrics)
    while True:
        updated = checkpoint_as_table(
            with_component(current.rows, "component", current), **convergence_metrics
        )
        if updated.figures["total"] == current.figures["total"]:
            return updated
        current = updated
