"""History and closure tables derived from the tree, updated incrementally for each new tree version."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.functions import folds
from branchbook.functions.times import timestamp_lit, timestamp_sql
from branchbook.operators.ancestry import explode_ancestor_pairs
from branchbook.operators.forest import traverse_ancestors
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import checkpoint
from branchbook.sources.layers import LayeredTable
from branchbook.sources.schemas import get_column_names
from branchbook.sources.tables import PartitionedTable, create_empty_df

CLOSURE_SCHEMA = (("ancestor_pk", "BIGINT"), ("pk", "BIGINT"), ("distance", "INT"))

_CURRENT_RECORD_SCHEMA = (
    ("pk", "BIGINT"),
    ("version_no", "INT"),
    ("fk", "BIGINT"),
    ("location", "STRING"),
    ("valid_from", "TIMESTAMP"),
)
HISTORY_SCHEMA = (*_CURRENT_RECORD_SCHEMA, ("valid_to", "TIMESTAMP"))


@dataclass(frozen=True)
class TreeHistory:
    """SCD Type 2 history of the tree, with one record per interval in which a node was unchanged.

    Each node's latest record is stored separately, and new snapshots are compared only against those records.
    Closed records are written once, partitioned by the time of the snapshot that closed them.
    """

    spark: SparkSession
    path: str

    @property
    def last_runs(self) -> LayeredTable:
        return LayeredTable(
            self.spark,
            f"{self.path}/last",
            (*_CURRENT_RECORD_SCHEMA, ("is_open", "BOOLEAN")),
            ["pk"],
        )

    @property
    def ended_runs(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.path}/ended", HISTORY_SCHEMA, "valid_to"
        )

    def start(self, nodes: DataFrame) -> None:
        """Initialize the history with version 1 of each node and a null (unbounded) ``valid_from``."""
        self.ended_runs.replace(
            create_empty_df(self.spark, HISTORY_SCHEMA), balance=False
        )
        initial_df = nodes.selectExpr(
            "*",
            "1 AS version_no",
            f"{timestamp_sql(None)} AS valid_from",
            "true AS is_open",
        )
        self.last_runs.replace(initial_df)

    def merge(self, snapshot: DataFrame, snapshot_time: datetime) -> None:
        """Merge the latest full snapshot of the tree into the history. The merge is idempotent.

        Closes the records of deleted or changed nodes, and opens a record for every node that is new, changed
        or re-added after a deletion.
        """

        def process_changes(latest_df: DataFrame) -> DataFrame:
            joined_df = latest_df.join(
                snapshot.selectExpr("pk", "struct(fk, location) AS node"), "pk", "full"
            )
            changed_df = checkpoint(
                joined_df.where("NOT IF(is_open, struct(fk, location), NULL) <=> node")
            ).rows
            self.ended_runs.overwrite(
                changed_df.where("is_open").withColumn(
                    "valid_to", timestamp_lit(snapshot_time)
                ),
                balance=False,
            )
            return changed_df.selectExpr(
                "pk",
                "nvl(version_no, 0) + int(node IS NOT NULL) AS version_no",
                "node.*",
                f"{timestamp_sql(snapshot_time)} AS valid_from",
                "node IS NOT NULL AS is_open",
                "false AS removed",
            )

        self.last_runs.update(
            (snapshot_time - datetime.min) // timedelta.resolution, process_changes
        )

    def read(self) -> DataFrame:
        open_df = (
            self.last_runs.read()
            .where("is_open")
            .withColumn("valid_to", timestamp_lit(None))
        )
        return self.ended_runs.read().union(
            open_df.select(get_column_names(HISTORY_SCHEMA))
        )


def open_closure_table(spark: SparkSession, path: str) -> LayeredTable:
    """Open the closure table of ancestor-descendant pairs."""
    return LayeredTable(spark, path, CLOSURE_SCHEMA, ["ancestor_pk", "pk"])


def compute_closure_changes(closure_df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the pairs to insert, update or delete so that ``closure_df`` matches a new tree.

    Pairs are generated and compared only for nodes with a changed parent link on their path to the root.
    """
    old_link_expr = F.expr(
        "struct(max(ancestor_pk) FILTER (WHERE distance = 1) AS fk) AS old_link"
    )
    old_links = checkpoint(
        closure_df.where("distance <= 1").groupBy("pk").agg(old_link_expr)
    )
    seed_df = nodes.join(old_links.for_join(), "pk", "left").selectExpr(
        "pk", "fk", "array(pk) AS pk_path", "NOT struct(fk) <=> old_link AS relinked"
    )
    reachable_nodes = traverse_ancestors(
        seed_df, folds={"pk_path": folds.fold_path, "relinked": folds.fold_any}
    ).reached
    unchanged_keys = reachable_nodes.where("NOT relinked").select("pk").for_join()
    affected_keys = checkpoint(
        old_links.rows.select("pk").join(unchanged_keys, "pk", "left_anti")
    )
    old_pairs = join_lookup(
        closure_df, affected_keys, how="left_semi", spread_by=["ancestor_pk"]
    )
    new_pairs = explode_ancestor_pairs(reachable_nodes.rows.where("relinked"))
    return (
        old_pairs.withColumnRenamed("distance", "old_distance")
        .join(
            new_pairs.withColumnRenamed("distance", "new_distance"),
            ["ancestor_pk", "pk"],
            "full",
        )
        .where("NOT old_distance <=> new_distance")
    )


def update_closure(table: LayeredTable, nodes: DataFrame) -> DataFrame:
    """Update the closure table to match a new tree, and return the applied changes."""
    changes = checkpoint(compute_closure_changes(table.read(), nodes)).rows
    delta_df = changes.selectExpr(
        "ancestor_pk",
        "pk",
        "new_distance AS distance",
        "new_distance IS NULL AS removed",
    )
    table.update(table.last_update() + 1, lambda _: delta_df)
    return changes
