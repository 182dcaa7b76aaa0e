"""Validation job: read raw CSV and write one validated Parquet table per input to ``<target>/<input name>``."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from branchbook.functions.times import HOUR_COLUMN, DateRange
from branchbook.operators.rules import validate
from branchbook.plans.tasks import Input, Step, Task
from branchbook.session import run_concurrently
from branchbook.sources.lines import parse_lines, read_lines
from branchbook.sources.schemas import Columns, has_column
from branchbook.sources.snapshots import open_table
from branchbook.sources.tables import Table, UnpartitionedTable


def check(task: Task) -> None:
    """Check that every input is declared as CSV."""
    task.require_inputs("csv")


def steps(
    spark: SparkSession, task: Task, run_date: date, finished: Collection[str] = ()
) -> list[Step]:
    """Return a single step that validates all inputs concurrently, or no steps if it has already completed."""

    def validate_input(source: Input) -> None:
        parsed_df = parse_lines(read_lines(spark, source.path), source.columns)
        write_valid_rows(
            parsed_df,
            source.columns,
            f"{task.target}/{source.name}",
            run_date,
            task.period,
            task.hour_column,
        )

    validate_all = partial(
        run_concurrently,
        spark,
        *[partial(validate_input, source) for source in task.inputs],
    )
    return [] if finished else [Step(validate_all)]


def write_valid_rows(
    rows: DataFrame,
    columns: Columns,
    path: str,
    run_date: date,
    period: DateRange,
    hour_column: str = HOUR_COLUMN,
) -> Table | UnpartitionedTable:
    """Write the rows that pass validation, partitioned by hour if the schema has ``event_time``, else unpartitioned."""
    valid_df = validate(rows, columns, run_date, period, hour_column)
    if not has_column(columns, "event_time"):
        unpartitioned_table = UnpartitionedTable(rows.sparkSession, path, columns)
        unpartitioned_table.replace(valid_df)
        return unpartitioned_table
    partitioned_table = open_table(
        rows.sparkSession,
        path,
        get_validated_columns(columns, hour_column),
        hour_column,
    )
    partitioned_table.overwrite(valid_df)
    return partitioned_table


def get_validated_columns(columns: Columns, hour_column: str) -> Columns:
    """Return the output schema: the declared columns, plus the hour partition column if it is missing."""
    return (
        columns
        if has_column(columns, hour_column)
        else (*columns, (hour_column, "TIMESTAMP NOT NULL"))
    )
