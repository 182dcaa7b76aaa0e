"""The export job: write date ranges of the joined table as CSV, partitioned by hour."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.functions.times import HOUR_COLUMN, DateRange
from branchbook.operators.lookup import join_lookup
from branchbook.operators.ranges import join_covered_hours
from branchbook.plans.tasks import Step, Task, require_columns
from branchbook.sources.checkpoints import checkpoint
from branchbook.sources.exports import write_export
from branchbook.sources.files import list_names
from branchbook.sources.snapshots import open_table
from branchbook.sources.tables import PartitionedTable, Table, create_hours_df

_COPIES_PER_TASK = 8


def check(task: Task) -> None:
    """Check that the input is a single Parquet fact table with the hour column."""
    task.require_inputs("parquet", ["facts"])
    require_columns(task.inputs[0], task.hour_column)


def steps(
    spark: SparkSession, task: Task, run_date: date, finished: Collection[str] = ()
) -> list[Step]:
    """Return a single step that exports the current state of the requested hours without a shuffle."""
    if finished:
        return []
    (source,) = task.inputs
    table = open_table(spark, source.path, source.columns, task.hour_column).pinned()
    hours = table.hours_in(task.period)

    def export() -> None:
        write_export(
            table.read_partitions(hours), task.target, task.hour_column, balance=False
        )
        _drop_stale_partitions(table, task.target, hours, task.period)

    return [Step(export)]


def export_requests(
    table: Table, period: DateRange, requests_df: DataFrame, target: str
) -> None:
    """Export each request's date range to ``<target>/request_id=N`` in one pass over the requested hours.

    Each hour is read once, however many requests cover it. Requests with a null bound or a reversed range export no rows.
    Re-exporting a request replaces its previous output.
    """
    table = table.pinned()
    existing_exports = set(list_names(table.spark, target))
    hours_df = create_hours_df(table.spark, table.hours_in(period))
    request_hours_df = join_covered_hours(requests_df, hours_df, period).select(
        "request_id", HOUR_COLUMN
    )
    request_hours = checkpoint(request_hours_df, hours=f"collect_set({HOUR_COLUMN})")
    export_df = join_lookup(
        table.read_partitions(request_hours.figures["hours"]),
        request_hours,
        [HOUR_COLUMN],
    )
    # Each task writes all copies of the rows it reads, unless the fan-out is high enough to need a rebalancing shuffle.
    skip_rebalance = (
        request_hours.fits_broadcast
        and request_hours.max_rows
        <= _COPIES_PER_TASK * len(request_hours.figures["hours"])
    )
    write_export(
        export_df, target, "request_id", HOUR_COLUMN, balance=not skip_rebalance
    )
    if existing_exports:
        exported_hours_df = requests_df.select("request_id").join(
            request_hours.for_join(), "request_id", "left"
        )
        for request_id, hours in (
            exported_hours_df.groupBy("request_id")
            .agg(F.collect_set(HOUR_COLUMN))
            .toLocalIterator()
        ):
            if f"request_id={request_id}" in existing_exports:
                _drop_stale_partitions(
                    table, f"{target}/request_id={request_id}", hours, period
                )


def _drop_stale_partitions(
    table: Table, export: str, hours: Collection[datetime], period: DateRange
) -> None:
    """Delete previously exported partitions that are within the period but not in ``hours``."""
    export_table = PartitionedTable(
        table.spark, export, table.columns, table.partition_column
    )
    export_table.remove(
        {hour for hour in export_table.folders() if hour in period} - set(hours)
    )
