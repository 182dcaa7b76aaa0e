"""Version history of a tree that is delivered as a series of full dumps."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchbook.functions.times import timestamp_lit, timestamp_sql, timestamp_list_sql
from branchbook.operators.forest import traverse_ancestors
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint
from branchbook.sources.tables import collect_distinct_values


@dataclass(frozen=True)
class TreeVersions:
    """A versioned tree. Version 0 is ``first``; version n is the rows of ``dumps`` with the n-th ``dump_time``."""

    first: DataFrame
    dumps: DataFrame

    @cached_property
    def dump_times(self) -> list[datetime]:
        """The distinct dump timestamps in ascending order."""
        return collect_distinct_values(self.dumps, "dump_time")

    def dump(self, dump_time: datetime | None) -> DataFrame:
        """Return the dump with the given timestamp."""
        return self.dumps.where(F.col("dump_time") == timestamp_lit(dump_time)).drop(
            "dump_time"
        )

    def newest_dump(self) -> DataFrame:
        """Return the latest dump, or an empty DataFrame if there are no dumps."""
        return self.dump(max(self.dump_times, default=None))

    def stacked(self) -> DataFrame:
        """Return the union of all versions' nodes, with a ``version`` column."""
        versioned_dumps_df = self.dumps.withColumn(
            "version", self.version_at("dump_time")
        ).drop("dump_time")
        return self.first.selectExpr("*", "0 AS version").unionByName(
            versioned_dumps_df
        )

    def version_at(self, time_column: str) -> Column:
        """Return the version as of ``time_column``, using a binary search expression to avoid a range join."""

        def build_search_sql(low: int, high: int) -> str:
            if low == high:
                return str(low)
            mid = (low + high) // 2
            is_before_mid = f"`{time_column}` < {timestamp_sql(self.dump_times[mid])}"
            return f"IF({is_before_mid}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

        return F.expr(build_search_sql(0, len(self.dump_times)))

    def dump_time_of(self, version_column: str) -> Column:
        """Return the dump timestamp of a version, or null for version 0."""
        return F.expr(
            f"get(array({timestamp_list_sql([None, *self.dump_times])}), `{version_column}`)"
        )


def diff_versions(versions: TreeVersions) -> DataFrame:
    """Return the nodes that each dump added, removed, moved or renamed relative to the previous version.

    All comparisons share one shuffle by key: each node is compared with its row in the previous
    version, and a node missing from the next version also emits a removal for that version.
    """
    window_sql = "OVER (PARTITION BY pk ORDER BY version)"
    nodes_df = versions.stacked().selectExpr(
        "pk", "version", "struct(fk, location) AS node"
    )
    windowed_df = nodes_df.selectExpr(
        "*",
        f"IF(lag(version) {window_sql} = version - 1, lag(node) {window_sql}, NULL) AS before",
        f"lead(version) {window_sql} <=> version + 1 OR version = {len(versions.dump_times)} AS stays",
    )
    transitions_df = windowed_df.selectExpr(
        "pk",
        """inline(array(named_struct('step', version, 'old', before, 'new', node),
                        named_struct('step', version + 1, 'old', IF(stays, NULL, node), 'new', NULL)))""",
    )
    return (
        transitions_df.where("step > 0 AND NOT old <=> new")
        .withColumn("dump_time", versions.dump_time_of("step"))
        .selectExpr(
            "dump_time",
            "pk",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                    WHEN old.location <=> new.location THEN 'moved' WHEN old.fk <=> new.fk THEN 'renamed'
                    ELSE 'moved_and_renamed' END AS change_kind""",
            "old.fk AS old_fk",
            "new.fk AS new_fk",
            "old.location AS old_location",
            "new.location AS new_location",
        )
    )


def build_validity_intervals(
    versions: TreeVersions, *tracked_columns: str
) -> MeasuredFrame:
    """Return each key's maximal intervals (``first_version`` through ``last_version``) where it is reachable and unchanged.

    Only changes to ``tracked_columns`` count. These may include ``root_pk`` and ``depth``.
    """
    node_columns = ["pk", *tracked_columns]
    # Gaps and islands: version minus row number is constant across consecutive versions.
    island_id = F.col("version") - F.row_number().over(
        Window.partitionBy(node_columns).orderBy("version")
    )
    nodes_df = (
        versions.stacked()
        if "location" in tracked_columns
        else versions.stacked().drop("location")
    )
    reachable_df = traverse_ancestors(nodes_df, by=["version"]).reached.rows.withColumn(
        "run", island_id
    )
    bounds = [
        F.expr("min(version) AS first_version"),
        F.expr("max(version) AS last_version"),
    ]
    return checkpoint(
        reachable_df.groupBy(*node_columns, "run").agg(*bounds).drop("run")
    )


def join_tree_as_of(facts_df: DataFrame, versions: TreeVersions) -> DataFrame:
    """Join each fact to the tree as of its event time, dropping facts with no reachable node in that version.

    The lookup has one row per node change rather than one per node and version, so it stays
    about as small as a single tree.
    """
    intervals = build_validity_intervals(versions, "location", "root_pk", "depth")
    return (
        join_lookup(
            facts_df.withColumn("version", versions.version_at("event_time")), intervals
        )
        .where("version BETWEEN first_version AND last_version")
        .select(
            *facts_df.columns,
            versions.dump_time_of("version").alias("dump_time"),
            "location",
            "root_pk",
            "depth",
        )
    )
