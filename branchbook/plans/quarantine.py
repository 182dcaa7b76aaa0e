"""Quarantine for lines rejected by validation, so that they can be fixed upstream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from branchbook.functions.times import DateRange, to_utc_date
from branchbook.reports.feed import classify_lines
from branchbook.sources.tables import PartitionedTable, collect_distinct_values

QUARANTINE_COLUMNS = (
    ("line_id", "BIGINT"),
    ("file_name", "STRING"),
    ("raw_line", "STRING"),
    ("reason", "STRING"),
    ("load_day", "DATE"),
)


def quarantine(
    lines_df: DataFrame, path: str, run_date: date, period: DateRange
) -> PartitionedTable:
    """Store the rejected lines with their rejection reasons. ``lines_df`` must contain complete load days.

    Those days' partitions are overwritten, so a rerun creates no duplicates and removes lines that have become valid.
    """
    table = PartitionedTable(
        lines_df.sparkSession, path, QUARANTINE_COLUMNS, "load_day"
    )
    lines_df = lines_df.withColumn("load_day", to_utc_date("load_time"))
    table.rebuild(
        collect_distinct_values(lines_df, "load_day"),
        classify_lines(lines_df, run_date, period).where("reason IS NOT NULL"),
    )
    return table
