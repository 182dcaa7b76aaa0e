"""Individual job steps run in isolation, to inspect their effect on the typed tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from branchbook.functions.times import HOUR_COLUMN, DateRange
from branchbook.operators import levels, rules
from branchbook.operators.forest import traverse_ancestors
from branchbook.operators.lookup import join_lookup
from branchbook.queries import shared_sql as sql
from branchbook.queries.dataset import RUN_DATE, Dataset
from branchbook.sources.checkpoints import checkpoint
from branchbook.sources.exports import read_export, write_export
from branchbook.sources.schemas import (
    JOINED_FACT_SCHEMA,
    RAW_FACT_SCHEMA,
    VALID_FACT_SCHEMA,
)

FIRST_WEEK_OF_FEBRUARY = DateRange(date(2024, 2, 1), date(2024, 2, 8))


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts with no nulls in required columns."""
    return rules.enforce_not_null(Dataset(spark, folder)["facts"], RAW_FACT_SCHEMA)


FILTER_NOT_NULL_SQL = (
    "SELECT * FROM facts WHERE pk IS NOT NULL AND event_time IS NOT NULL"
)


def filter_no_future(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts with an event time at or before the start of the run date."""
    return rules.drop_future_rows(
        Dataset(spark, folder)["facts"], RAW_FACT_SCHEMA, RUN_DATE
    )


FILTER_NO_FUTURE_SQL = "SELECT * FROM facts WHERE event_time <= TIMESTAMP '2024-02-10'"


def bucket_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Add the hourly partition column to every fact. It is null when the event time is null."""
    return rules.add_event_hour(Dataset(spark, folder)["facts"])


BUCKET_HOUR_SQL = (
    "SELECT *, date_trunc('hour', event_time) AS partition_time FROM facts"
)


def filter_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return one week of facts, including the entire first hour of the end date."""
    return rules.add_event_hour(
        rules.filter_date_range(Dataset(spark, folder)["facts"], FIRST_WEEK_OF_FEBRUARY)
    )


FILTER_TIME_RANGE_SQL = (
    f"{BUCKET_HOUR_SQL} WHERE partition_time BETWEEN '2024-02-01' AND '2024-02-08'"
)


def tree_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes without a parent."""
    return levels.roots(Dataset(spark, folder)["nodes"])


TREE_ROOTS_SQL = "SELECT * FROM nodes WHERE fk IS NULL"


def tree_children(spark: SparkSession, folder: str) -> DataFrame:
    """Return the direct children of the root nodes."""
    nodes = Dataset(spark, folder)["nodes"]
    return levels.get_children(nodes, levels.roots(nodes))


TREE_CHILDREN_SQL = (
    "SELECT * FROM nodes WHERE fk IN (SELECT pk FROM nodes WHERE fk IS NULL)"
)


def levels_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw tree's keys that have no level because they are unreachable from any root."""
    tree = Dataset(spark, folder).tree_rows().select("pk", "fk")
    return tree.select("pk").subtract(levels.assign_levels(tree).rows.select("pk"))


LEVELS_DIFFERENCE_SQL = f"WITH RECURSIVE {sql.TREE_LEVELS_CTE} SELECT pk FROM tree_rows EXCEPT SELECT pk FROM tree_levels"


def enrich_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean facts of the roots' direct children, enriched with their locations."""
    child_nodes = checkpoint(tree_children(spark, folder).drop("fk"))
    return join_lookup(
        Dataset(spark, folder).clean_facts().drop("load_time"), child_nodes
    )


ENRICH_LEVEL_SQL = f"WITH RECURSIVE {sql.JOINED_CTE} SELECT {sql.JOINED_COLUMNS} FROM joined WHERE depth = 1"


def enrich_by_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the clean facts at all levels with their node's location and depth in a single join."""
    data = Dataset(spark, folder)
    return join_lookup(
        data.clean_facts().drop("load_time"),
        traverse_ancestors(data["nodes"]).reached.select("pk", "location", "depth"),
    )


ENRICH_BY_TREE_SQL = (
    f"WITH RECURSIVE {sql.JOINED_CTE} SELECT {sql.JOINED_COLUMNS}, depth FROM joined"
)


def sink_parquet_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean facts partitioned by hour and read them back, deriving the hour from the partition paths."""
    data = Dataset(spark, folder)
    table = data.hourly_table("facts", VALID_FACT_SCHEMA)
    table.overwrite(data.clean_facts())
    return table.read()


SINK_PARQUET_PARTITIONED_SQL = (
    f"WITH {sql.CLEAN_CTE} SELECT pk, notional, event_time, partition_time FROM clean"
)


def export_csv_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write all joined facts in the export format and read them back."""
    data = Dataset(spark, folder)
    write_export(
        join_lookup(data.clean_facts().drop("load_time"), data.places()),
        f"{data.work}/export",
        HOUR_COLUMN,
    )
    return read_export(spark, f"{data.work}/export", JOINED_FACT_SCHEMA)


EXPORT_CSV_PARTITIONED_SQL = (
    f"WITH RECURSIVE {sql.JOINED_CTE} SELECT {sql.EXPORTED_COLUMNS} FROM joined"
)
