"""Source tables, run date and date range shared by the queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from branchbook.functions.times import DateRange
from branchbook.operators.ancestry import get_node_locations, get_node_roots
from branchbook.operators.lookup import join_lookup
from branchbook.operators.rules import enforce_not_null, validate
from branchbook.operators.versions import TreeVersions
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint
from branchbook.sources.lines import parse_lines
from branchbook.sources.schemas import (
    JOINED_FACT_SCHEMA,
    RAW_FACT_SCHEMA,
    TREE_SCHEMA,
    VALID_FACT_SCHEMA,
    Columns,
)
from branchbook.sources.scratch import create_scratch_folder
from branchbook.sources.tables import PartitionedTable, UnpartitionedTable

RUN_DATE = date(2024, 2, 10)
HISTORY_RANGE = DateRange(date(2010, 1, 1), RUN_DATE)

_FACTS_DDL = (
    "pk BIGINT, notional FLOAT, event_time TIMESTAMP_NTZ, load_time TIMESTAMP_NTZ"
)
TABLE_SCHEMAS = {
    "fact_lines": "line_id BIGINT, file_name STRING, load_time TIMESTAMP_NTZ, raw_line STRING",
    "node_lines": "line_id BIGINT, raw_line STRING",
    "facts": _FACTS_DDL,
    "restated_facts": _FACTS_DDL,
    "nodes": "pk BIGINT, fk BIGINT, location STRING",
    "node_dumps": "pk BIGINT, fk BIGINT, location STRING, dump_time TIMESTAMP_NTZ",
    "export_requests": "request_id BIGINT, from_date DATE, to_date DATE, requested_at TIMESTAMP_NTZ",
    "subtree_requests": "request_id BIGINT, pk BIGINT, from_date DATE, to_date DATE",
}


def filter_clean_facts(facts: DataFrame) -> DataFrame:
    """Return facts with a non-null key and an event time from the start of ``HISTORY_RANGE`` through 00:00 on ``RUN_DATE``."""
    return validate(facts, RAW_FACT_SCHEMA, RUN_DATE, HISTORY_RANGE)


@dataclass(frozen=True)
class Dataset:
    """A source directory with one ``<name>.parquet`` per ``TABLE_SCHEMAS`` entry, plus a per-query scratch directory."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def clean_facts(self) -> DataFrame:
        """Return the typed facts that pass validation, with the hour partition column added."""
        return filter_clean_facts(self["facts"])

    def tree_rows(self) -> DataFrame:
        """Return the valid rows of the raw tree feed, checkpointed to avoid reparsing. May contain duplicate keys."""
        return checkpoint(
            enforce_not_null(
                parse_lines(self["node_lines"].select("raw_line"), TREE_SCHEMA),
                TREE_SCHEMA,
            )
        ).rows

    def tree_versions(self) -> TreeVersions:
        """Return the initial tree and its later snapshots."""
        return TreeVersions(self["nodes"], self["node_dumps"])

    def roots(self) -> MeasuredFrame:
        """Return ``pk`` and ``root_pk`` for each node reachable from a root."""
        return get_node_roots(self["nodes"])

    def reached_facts(self) -> DataFrame:
        """Return the clean facts whose node is reachable from a root."""
        return join_lookup(
            self.clean_facts(), self.roots().select("pk"), how="left_semi"
        )

    def places(self) -> MeasuredFrame:
        """Return ``pk`` and ``location`` for each node reachable from a root."""
        return get_node_locations(self["nodes"])

    def newest_places(self) -> MeasuredFrame:
        """Return the node locations from the latest tree snapshot."""
        return get_node_locations(self.tree_versions().newest_dump())

    @cached_property
    def work(self) -> str:
        """Scratch directory for the query's output tables."""
        return create_scratch_folder(self.spark, "query")

    def hourly_table(self, name: str, columns: Columns) -> PartitionedTable:
        """Return an hour-partitioned table in the scratch directory."""
        return PartitionedTable(self.spark, f"{self.work}/{name}", columns)

    def whole_table(self, name: str, columns: Columns) -> UnpartitionedTable:
        """Return an unpartitioned table in the scratch directory."""
        return UnpartitionedTable(self.spark, f"{self.work}/{name}", columns)

    def store_clean(self) -> PartitionedTable:
        """Write all clean facts to an hour-partitioned table."""
        table = self.hourly_table("clean", VALID_FACT_SCHEMA)
        table.overwrite(self.clean_facts())
        return table

    def store_joined(self, locations: MeasuredFrame) -> PartitionedTable:
        """Inner join the clean facts to ``locations`` and write the result to an hour-partitioned table."""
        table = self.hourly_table("joined", JOINED_FACT_SCHEMA)
        table.overwrite(join_lookup(self.clean_facts(), locations))
        return table
