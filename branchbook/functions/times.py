"""Timestamp, date and date range helpers.

All timestamps are ``timestamp_ntz`` values in UTC. They are never converted to a timezone-aware type, so
neither the session nor the system time zone can shift a fact into a different hour.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_COLUMN = "partition_time"
ONE_HOUR = timedelta(hours=1)

# Range predicates are evaluated one by one, whereas an IN list of any size needs a single lookup.
_MAX_RANGES = 16


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the given day."""
    return datetime.combine(day, time())


def timestamp_sql(value: date | datetime | None) -> str:
    """Format a value as a SQL timestamp literal. Dates are treated as midnight."""
    return (
        "CAST(NULL AS TIMESTAMP_NTZ)"
        if value is None
        else f"TIMESTAMP_NTZ '{value.isoformat()}'"
    )


def timestamp_list_sql(timestamps: Collection[datetime | None]) -> str:
    """Format timestamps as comma-separated SQL literals."""
    return ", ".join(map(timestamp_sql, timestamps))


def timestamp_lit(value: date | datetime | None) -> Column:
    """Return a timestamp literal column. ``F.lit`` would interpret the value in the system time zone."""
    return F.expr(timestamp_sql(value))


def to_utc_ntz(column: str) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC. A cast would use the session time zone."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros(`{column}`)"
    )


def truncate_to_hour(column: str) -> Column:
    """Truncate to the hour, preserving nulls. ``date_trunc`` would convert through the session time zone."""
    return F.expr(
        f"CAST(date(`{column}`) AS TIMESTAMP_NTZ) + INTERVAL 1 HOUR * hour(`{column}`)"
    )


def to_utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"CAST(`{column}` AS DATE)")


def is_weekend(column: str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return F.expr(f"weekday(`{column}`) >= 5")


def is_in_hours(column: str, hours: Collection[datetime]) -> Column:
    """Check whether an hour-truncated column is in ``hours``. The longest runs use BETWEEN to keep the plan small."""
    grouped_hours = groupby(
        enumerate(sorted(set(hours))),
        lambda pair: pair[1] - datetime.min - pair[0] * ONE_HOUR,
    )
    runs = sorted(
        ([hour for _, hour in run] for _, run in grouped_hours), key=len, reverse=True
    )
    predicates = [
        f"BETWEEN {timestamp_sql(run[0])} AND {timestamp_sql(run[-1])}"
        for run in runs[:_MAX_RANGES]
    ]
    if remaining_hours := [hour for run in runs[_MAX_RANGES:] for hour in run]:
        predicates.append(f"IN ({timestamp_list_sql(remaining_hours)})")
    return F.expr(
        " OR ".join(f"`{column}` {predicate}" for predicate in predicates) or "false"
    )


def hour_sequence(start: datetime, n_hours: int) -> Column:
    """Return an array of ``n_hours`` consecutive hourly timestamps beginning at ``start``."""
    return F.expr(
        f"transform(sequence(0, {n_hours - 1}), n -> timestampadd(HOUR, n, {timestamp_sql(start)}))"
    )


def load_delay_seconds() -> Column:
    """Return the seconds from ``event_time`` to ``load_time``, negative if the load precedes the event."""
    return F.expr(
        "double(CAST(CAST(load_time - event_time AS INTERVAL SECOND) AS DECIMAL(18, 6)))"
    )


def days_late() -> Column:
    """Return the days from the end of the event day to ``load_time``, rounded up, or 0 if on time."""
    return F.expr(
        "greatest(datediff(load_time - INTERVAL 1 MICROSECOND, event_time), 0)"
    )


@dataclass(frozen=True)
class DateRange:
    """Inclusive range of hours between two midnights. Equal dates cover one hour; a reversed range is empty."""

    from_date: date
    to_date: date

    @property
    def first_hour(self) -> datetime:
        return start_of_day(self.from_date)

    @property
    def last_hour(self) -> datetime:
        return start_of_day(self.to_date)

    def __contains__(self, hour: datetime) -> bool:
        return self.first_hour <= hour <= self.last_hour

    def covers(self, column: str) -> Column:
        """Check whether the column's hour is in range, using plain comparisons to allow predicate pushdown."""
        end = timestamp_lit(self.last_hour + (ONE_HOUR - timedelta.resolution))
        return F.col(column).between(timestamp_lit(self.first_hour), end)
