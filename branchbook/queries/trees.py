"""Queries that flatten the location tree, profile its structure and track changes across versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchbook.operators import ancestry, breaks, levels, versions
from branchbook.plans import tree_tables
from branchbook.queries import shared_sql as sql
from branchbook.queries.dataset import Dataset
from branchbook.reports import tree


def tree_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw tree row at every depth where it occurs. Fails if a cycle is reachable from a root."""
    return levels.assign_levels(Dataset(spark, folder).tree_rows()).rows


TREE_LEVELS_SQL = f"WITH RECURSIVE {sql.TREE_LEVELS_CTE} SELECT * FROM tree_levels"


def unreached_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes unreachable from any root, each with the missing parent or cycle that disconnects it."""
    return breaks.find_unreachable_nodes(Dataset(spark, folder)["nodes"])


UNREACHED_NODES_SQL = f"WITH RECURSIVE {sql.UNREACHABLE_CTE} SELECT * FROM nodes JOIN unreached USING (pk)"


def tree_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's root, depth and full path."""
    return ancestry.build_paths(Dataset(spark, folder)["nodes"])


TREE_PATHS_SQL = f"WITH RECURSIVE {sql.REACHABLE_CTE} SELECT pk, root_pk, depth, pk_path, location_path FROM reached"


def tree_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the ancestor-descendant closure table, so that any subtree can be queried with one join."""
    data = Dataset(spark, folder)
    table = tree_tables.open_closure_table(spark, f"{data.work}/closure")
    table.replace(ancestry.build_closure_table(data["nodes"]))
    return table.read()


TREE_CLOSURE_SQL = (
    f"WITH RECURSIVE {sql.REACHABLE_CTE}, {sql.CLOSURE_CTE} SELECT * FROM pairs"
)


def subtree_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the child, descendant and leaf counts and the height of each location's subtree."""
    return ancestry.subtree_sizes(Dataset(spark, folder)["nodes"])


_FAMILIES = "families AS (SELECT *, (SELECT count(*) FROM nodes c WHERE c.fk = r.pk) AS children FROM reached r)"

SUBTREE_SIZES_SQL = f"""
WITH RECURSIVE {sql.REACHABLE_CTE}, {sql.CLOSURE_CTE}, {_FAMILIES}
SELECT ancestor_pk AS pk, count(*) FILTER (distance = 1) AS n_children, count(*) - 1 AS n_descendants,
    count(*) FILTER (children = 0) AS n_leaves, max(distance) AS height
FROM pairs JOIN families USING (pk) GROUP BY ancestor_pk"""


def tree_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the nodes by root and depth, to test the assumption that the tree has a uniform shape."""
    return tree.shape(Dataset(spark, folder)["nodes"])


TREE_SHAPE_SQL = f"""
WITH RECURSIVE {sql.REACHABLE_CTE}, {_FAMILIES}
SELECT root_pk, depth, count(*) AS n_nodes, count(*) FILTER (children = 0) AS n_leaves,
    max(children) AS max_children, n_leaves BETWEEN 1 AND n_nodes - 1 AS ragged
FROM families GROUP BY root_pk, depth"""


def tree_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Build a nested set model: a depth-first numbering in which every subtree is a contiguous range."""
    return ancestry.build_nested_sets(Dataset(spark, folder)["nodes"])


TREE_INTERVALS_SQL = f"""
WITH RECURSIVE {sql.REACHABLE_CTE}, {sql.CLOSURE_CTE},
numbered AS (SELECT pk, row_number() OVER (ORDER BY pk_path) AS pos FROM reached)
SELECT ancestor_pk AS pk, min(pos) AS first_pos, max(pos) AS last_pos
FROM pairs JOIN numbered USING (pk) GROUP BY ancestor_pk"""


def inherit_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's location, falling back to its nearest named ancestor to avoid blanks in exports."""
    return ancestry.inherited_locations(Dataset(spark, folder)["nodes"])


INHERIT_LOCATION_SQL = f"""
WITH RECURSIVE {sql.REACHABLE_CTE}, {sql.CLOSURE_CTE},
nearest AS (
    SELECT pairs.pk, location, ancestor_pk AS source_pk, distance
    FROM pairs JOIN nodes ON ancestor_pk = nodes.pk WHERE replace(location, ' ', '') != ''
    QUALIFY distance = min(distance) OVER (PARTITION BY pairs.pk))
SELECT pk, nearest.location, source_pk, distance FROM reached LEFT JOIN nearest USING (pk)"""


def tree_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes added, removed, moved or renamed in each tree snapshot."""
    return versions.diff_versions(Dataset(spark, folder).tree_versions())


TREE_DIFF_SQL = f"""
WITH RECURSIVE {sql.VERSIONS_CTE}
SELECT coalesce(n.dump_time, o.next_time) AS dump_time, coalesce(n.pk, o.pk) AS pk,
    CASE WHEN o.pk IS NULL THEN 'added' WHEN n.pk IS NULL THEN 'removed'
         WHEN o.fk IS NOT DISTINCT FROM n.fk THEN 'renamed'
         WHEN o.location IS NOT DISTINCT FROM n.location THEN 'moved' ELSE 'moved_and_renamed' END AS change_kind,
    o.fk AS old_fk, n.fk AS new_fk, o.location AS old_location, n.location AS new_location
FROM (FROM version_nodes WHERE next_time IS NOT NULL) o
FULL JOIN node_dumps n ON o.pk = n.pk AND o.next_time = n.dump_time
WHERE o.pk IS NULL OR n.pk IS NULL OR o.fk IS DISTINCT FROM n.fk OR o.location IS DISTINCT FROM n.location"""


def tree_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each tree snapshot into an SCD Type 2 node history table, and return it."""
    data = Dataset(spark, folder)
    history = tree_tables.TreeHistory(spark, f"{data.work}/history")
    tree_versions = data.tree_versions()
    history.start(tree_versions.first)
    for dump_time in tree_versions.dump_times:
        history.merge(tree_versions.dump(dump_time), dump_time)
    return history.read()


TREE_HISTORY_SQL = f"""
WITH RECURSIVE {sql.VERSIONS_CTE},
runs AS (
    SELECT *, version - row_number() OVER (PARTITION BY pk, fk, location ORDER BY version) AS run FROM version_nodes)
SELECT pk, (row_number() OVER (PARTITION BY pk ORDER BY min(version)))::INT AS version_no, fk, location,
    first(dump_time ORDER BY version) AS valid_from, last(next_time ORDER BY version) AS valid_to
FROM runs GROUP BY pk, fk, location, run"""


def closure_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Update the closure table to the latest tree snapshot, and return the ancestor-descendant pairs that changed."""
    data = Dataset(spark, folder)
    table = tree_tables.open_closure_table(spark, f"{data.work}/closure")
    table.replace(ancestry.build_closure_table(data["nodes"]))
    return tree_tables.update_closure(table, data.tree_versions().newest_dump())


CLOSURE_DELTA_SQL = f"""
WITH RECURSIVE {sql.REACHABLE_CTE}, {sql.CLOSURE_CTE}, {sql.NEW_REACHABLE_CTE}, {sql.NEW_CLOSURE_CTE}
SELECT ancestor_pk, pk, o.distance AS old_distance, n.distance AS new_distance
FROM pairs o FULL JOIN new_pairs n USING (ancestor_pk, pk) WHERE o.distance IS DISTINCT FROM n.distance"""
