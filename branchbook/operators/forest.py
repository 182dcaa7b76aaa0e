"""Traverse every node's parent chain in a logarithmic number of passes using pointer jumping.

A top-down traversal costs one Spark job per level, so this module traverses upward from all nodes at once. Each
node tracks a path *segment* from itself up to ``_top``, ``_steps`` edges long, where ``_above`` is the parent of
``_top``. A *hop* joins a segment to the one starting at its ``_above``. Both have grown at the same rate, so every
pass multiplies the segment length, and neither long chains nor cycles need a depth limit.

If the target segments are small enough to broadcast, a pass makes many hops without a shuffle, and a typical
tree takes a single pass. Otherwise, a pass is one salted shuffle join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.functions.folds import Fold
from branchbook.functions.merges import MergeAggregations, merge_aggregates
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import (
    MeasuredFrame,
    checkpoint,
    checkpoint_as_table,
    measure_size,
)

# Hops per broadcast pass. The long first pass aims to resolve a typical tree without further passes.
_HOPS_IN_LONG_PASS = 22
_HOPS_IN_SHORT_PASS = 7


@dataclass(frozen=True)
class _TraversalPass:
    """The path segments extended by one pass. Unfinished segments contain ``span`` nodes."""

    stretches: MeasuredFrame
    span: int


@dataclass(frozen=True)
class Forest:
    """The path segments of all nodes, as returned by ``traverse_ancestors``."""

    by: tuple[str, ...]
    folds: Mapping[str, Fold]
    keep_hops: bool
    passes: tuple[_TraversalPass, ...] = ()

    @cached_property
    def reached(self) -> MeasuredFrame:
        """The roots and their descendants, with ``root_pk`` and ``depth``."""
        renames = {"_top": "root_pk", "_steps": "depth"}
        finished = self._stretches.where("_above IS NULL")
        return finished.narrow(lambda df: df.drop("_above").withColumnsRenamed(renames))

    @property
    def orphaned(self) -> MeasuredFrame:
        """The nodes whose chain ends at a missing parent, with that parent's key as ``missing_pk``."""
        finished = self._stretches.where(
            f"_above IS NOT NULL AND NOT ({_is_unfinished(self._span)})"
        )
        return finished.select(
            "* EXCEPT (_top, _steps, _above)", "_above AS missing_pk"
        )

    @property
    def looping(self) -> MeasuredFrame:
        """The nodes on or below a cycle, with the first key beyond the segment folded so far as ``next_pk``."""
        return self._open.select("* EXCEPT (_top, _steps, _above)", "_above AS next_pk")

    @property
    def keys(self) -> MeasuredFrame:
        """The key of every node, with an ``is_reached`` flag."""
        return self._stretches.select(*self._node, "_above IS NULL AS is_reached")

    def extend(self) -> Forest:
        """Run one more pass over the unfinished segments."""
        return self._lengthen(self._open, self._stretches)

    def roll_up(
        self,
        metrics: DataFrame,
        aggregations: MergeAggregations,
        per: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate per-node metrics over each reachable node's subtree, grouped by the ``per`` columns.

        Any distance is a sum of at most one hop from each pass, so propagating metrics along the hops of
        every pass reaches each ancestor exactly once. Metrics are aggregated after each pass, so the full set of
        ancestor-descendant pairs is never materialised, even for long chains.
        """
        if not self.keep_hops:
            raise ValueError("rolling up needs a forest climbed with keep_hops=True")
        # Start with the latest pass, which identifies its unreachable nodes and drops them before they propagate.
        for pass_ in reversed(self.passes):
            condition = (
                "_above IS NULL"
                if pass_ is self.passes[-1]
                else f"_above IS NULL OR {_is_unfinished(pass_.span)}"
            )
            targets = pass_.stretches.select(
                *self._node, f"IF({condition}, _visited, array()) AS _receivers"
            )
            joined = metrics.join(
                targets.for_join(),
                self._node,
                "inner" if pass_ is self.passes[0] else "left",
            )
            propagated = joined.withColumn(
                "pk", F.expr("explode(coalesce(_receivers, array(pk)))")
            )
            metrics = merge_aggregates(propagated, [*self._node, *per], aggregations)
        return metrics

    @property
    def _node(self) -> list[str]:
        return [*self.by, "pk"]

    @property
    def _span(self) -> int:
        return self.passes[-1].span if self.passes else 1

    @cached_property
    def _stretches(self) -> MeasuredFrame:
        """One row per node, with its segment from the last pass that processed it."""
        *earlier, latest = self.passes
        finished = [
            pass_.stretches.where(f"NOT ({_is_unfinished(pass_.span)})")
            for pass_ in earlier
        ]
        combined = reduce(MeasuredFrame.union, finished, latest.stretches)
        return MeasuredFrame(
            combined.rows.drop("_visited"),
            self.passes[0].stretches.max_rows,
            combined.variable_bytes,
        )

    @property
    def _open(self) -> MeasuredFrame:
        latest = self.passes[-1].stretches
        unfinished = latest.rows.where(_is_unfinished(self._span)).drop("_visited")
        return MeasuredFrame(
            unfinished, latest.figures["n_open"], latest.variable_bytes
        )

    def _lengthen(self, segments: MeasuredFrame, all_segments: MeasuredFrame) -> Forest:
        """Run one pass, extending ``segments`` by joining them to ``all_segments``."""
        lookup = all_segments.select(
            *self._node, "_top", "_steps", "_above", *self.folds
        )
        if not lookup.is_tiny:
            # Prune the lookup to the nodes that a segment points to. This set shrinks with every pass.
            targets = segments.select(*self.by, "_above AS pk").distinct()
            lookup = checkpoint(
                lookup.rows.join(targets.for_join(), self._node, "left_semi")
            )

        if lookup.fits_broadcast:
            n_hops = self._hops_per_broadcast(segments)
            extended = self._hop_by_broadcast(segments.rows, lookup, n_hops)
        else:
            n_hops = 1
            extended = self._hop_by_shuffle(segments.rows, lookup)

        span = self._span * (n_hops + 1)
        checkpoint_func = checkpoint_as_table if self.passes else checkpoint
        checkpointed = checkpoint_func(
            extended,
            n_open=f"count_if({_is_unfinished(span)})",
            ended_at_last_hop=f"bool_or(_steps = IF(_above IS NULL, {span - 1}, {span - 2}))",
        )
        return replace(self, passes=(*self.passes, _TraversalPass(checkpointed, span)))

    def _hops_per_broadcast(self, segments: MeasuredFrame) -> int:
        # Codegen puts all hops of a pass in one JVM method. If each reads more than the parent links, many hops
        # make the method too large to compile, which is acceptable only for a tiny tree.
        allow_long_pass = segments.is_tiny or not (self.by or self.folds)
        return (
            _HOPS_IN_LONG_PASS
            if allow_long_pass and not self.passes
            else _HOPS_IN_SHORT_PASS
        )

    def _hop_by_broadcast(
        self, segments: DataFrame, lookup: MeasuredFrame, n_hops: int
    ) -> DataFrame:
        """Join all hops in one SQL statement, so Spark plans it once and reuses a single broadcast."""
        joins = [
            f"LEFT JOIN {{upper}} hop{i} ON hop{i}.pk = hop{i - 1}._above"
            + "".join(f" AND hop{i}.{name} = hop0.{name}" for name in self.by)
            for i in range(1, n_hops + 1)
        ]
        statement = f"SELECT {', '.join(self._spliced(segments, n_hops))} FROM {{lower}} hop0 {' '.join(joins)}"
        return segments.sparkSession.sql(
            statement, lower=segments, upper=F.broadcast(lookup.rows)
        )

    def _hop_by_shuffle(self, segments: DataFrame, lookup: MeasuredFrame) -> DataFrame:
        hops = lookup.select(*self.by, "pk AS _above", "struct(*) AS hop1")
        return (
            join_lookup(segments, hops, [*self.by, "_above"], "left")
            .alias("hop0")
            .selectExpr(*self._spliced(segments, 1))
        )

    def _spliced(self, segments: DataFrame, n_hops: int) -> list[str]:
        """Build the select expressions that concatenate segment ``hop0`` with the matched segments ``hop1``, ..."""
        hops = [f"hop{i}" for i in range(n_hops + 1)]

        def hop_columns(name: str) -> list[str]:
            return [f"{hop}.{name}" for hop in hops]

        def select_last_match(values: Sequence[str]) -> str:
            cases = [
                f"WHEN {next_hop}.pk IS NULL THEN {value}"
                for value, next_hop in zip(values, hops[1:])
            ]
            return f"CASE {' '.join(cases)} ELSE {values[-1]} END"

        # Before the first pass each segment is a single node, so ``_top`` and ``_steps`` need not be read.
        top_keys, steps = (
            (hop_columns("_top"), hop_columns("_steps"))
            if self.passes
            else (hop_columns("pk"), ["0"] * len(hops))
        )
        merged_exprs = {
            "_top": f"coalesce({', '.join(reversed(top_keys))})",
            "_steps": select_last_match(
                [f"{i * self._span} + {hop_steps}" for i, hop_steps in enumerate(steps)]
            ),
            "_above": select_last_match(hop_columns("_above")),
            **{name: fold(hop_columns(name)) for name, fold in self.folds.items()},
        }
        columns = [
            f"{merged_exprs.get(name, f'hop0.`{name}`')} AS `{name}`"
            for name in segments.columns
        ]
        visited_expr = (
            f"array_compact(array({', '.join(hop_columns('pk'))})) AS _visited"
        )
        return [*columns, visited_expr] if self.keep_hops else columns


def traverse_ancestors(
    nodes: DataFrame | MeasuredFrame,
    folds: Mapping[str, Fold] | None = None,
    by: Sequence[str] = (),
    keep_hops: bool = False,
) -> Forest:
    """Follow ``fk`` upward from every ``pk`` until only chains that enter a cycle remain unfinished.

    Keys must be unique within each tree; the non-null ``by`` columns identify separate trees. Columns in
    ``folds`` are aggregated along the chain, and all others keep the node's own value. ``keep_hops`` enables
    ``roll_up``. The nodes are read more than once, so checkpoint them if they are expensive to compute.
    """
    measured = nodes if isinstance(nodes, MeasuredFrame) else measure_size(nodes)
    initial = measured.select("*", "pk AS _top", "0 AS _steps", "fk AS _above")
    forest = Forest(tuple(by), folds or {}, keep_hops)._lengthen(initial, initial)
    # Any longer chain that terminates must pass through a node whose segment finished on the very last hop. If
    # there is no such node, every unfinished segment leads into a cycle.
    while all(
        forest.passes[-1].stretches.figures[metric]
        for metric in ("n_open", "ended_at_last_hop")
    ):
        forest = forest.extend()
    return forest


def _is_unfinished(span: int) -> str:
    return f"_above IS NOT NULL AND _steps = {span - 1}"
