"""Validation rules, derived from the declared schema rather than a hard-coded list of columns."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from branchbook.functions.times import (
    HOUR_COLUMN,
    DateRange,
    truncate_to_hour,
    to_utc_ntz,
    timestamp_lit,
)
from branchbook.sources.schemas import Columns, has_column, to_struct_type


def enforce_not_null(df: DataFrame, columns: Columns) -> DataFrame:
    """Drop rows with a null in any column declared NOT NULL. NaN does not count as null."""
    for field in to_struct_type(columns):
        if not field.nullable:
            df = df.where(f"`{field.name}` IS NOT NULL")
    return df


def is_not_future(df: DataFrame, columns: Columns, run_date: date) -> Column:
    """Test that all declared timestamps (LTZ or NTZ) are at or before the run date's UTC midnight. Nulls do not pass."""
    tz_aware_columns = _zoned_columns(df, columns)
    timestamp_columns = [
        field.name
        for field in to_struct_type(columns)
        if isinstance(field.dataType, TimestampNTZType)
    ]
    conditions = [
        (to_utc_ntz(name) if name in tz_aware_columns else F.col(name))
        <= timestamp_lit(run_date)
        for name in timestamp_columns
    ]
    return reduce(and_, conditions, F.lit(True))


def drop_future_rows(df: DataFrame, columns: Columns, run_date: date) -> DataFrame:
    """Keep rows whose declared timestamps are all at or before the run date's UTC midnight."""
    return df.where(is_not_future(df, columns, run_date))


def add_event_hour(df: DataFrame, hour_column: str = HOUR_COLUMN) -> DataFrame:
    """Add ``event_time`` truncated to the hour, or null if ``event_time`` is null."""
    return df.withColumn(hour_column, truncate_to_hour("event_time"))


def filter_date_range(df: DataFrame, period: DateRange) -> DataFrame:
    """Keep rows whose event hour is within the date range."""
    return df.where(period.covers("event_time"))


def validate(
    df: DataFrame,
    columns: Columns,
    run_date: date,
    period: DateRange,
    hour_column: str = HOUR_COLUMN,
) -> DataFrame:
    """Apply all rules in UTC. Only inputs with ``event_time`` get an hour column and are filtered to the date range."""
    if tz_aware_columns := _zoned_columns(df, columns):
        df = df.withColumns({name: to_utc_ntz(name) for name in tz_aware_columns})
    df = drop_future_rows(enforce_not_null(df, columns), columns, run_date)
    if has_column(columns, "event_time"):
        df = add_event_hour(filter_date_range(df, period), hour_column)
    return df


def _zoned_columns(df: DataFrame, columns: Columns) -> list[str]:
    tz_aware_columns = {
        field.name.lower()
        for field in df.schema
        if isinstance(field.dataType, TimestampType)
    }
    return [name for name, _ in columns if name.lower() in tz_aware_columns]
