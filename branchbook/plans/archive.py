"""Archival of old hourly partitions to a monthly table that still supports reads and late-arriving facts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.functions.times import (
    DateRange,
    to_utc_date,
    is_in_hours,
    timestamp_lit,
)
from branchbook.sources.files import list_names, make_folder
from branchbook.sources.tables import PartitionedTable, Table, collect_distinct_values

MONTH_COLUMN = "archive_month"

_CUTOFF_FORMAT = "%Y%m%dT%H%M%S"


@dataclass(frozen=True)
class ArchivedTable:
    """An hourly table with an archive of its older hours at ``archive_path``, partitioned by UTC month.

    If an interrupted move or another job leaves an hour in both tables, the hourly table takes precedence.
    """

    hourly: Table
    archive_path: str

    @property
    def archive(self) -> PartitionedTable:
        return PartitionedTable(
            self.hourly.spark,
            self.archive_path,
            (*self.hourly.columns, (MONTH_COLUMN, "DATE")),
            MONTH_COLUMN,
        )

    def cutoff(self) -> datetime:
        """Return the latest recorded cutoff. Hours before it belong in the archive."""
        markers = list_names(self.hourly.spark, f"{self.archive_path}/_cutoffs")
        return (
            datetime.strptime(markers[-1], _CUTOFF_FORMAT) if markers else datetime.min
        )

    def move(self, cutoff: datetime) -> list[datetime]:
        """Archive the hours before the cutoff and return them. Appends to their monthly partitions, leaving others untouched."""
        make_folder(
            self.hourly.spark,
            f"{self.archive_path}/_cutoffs/{cutoff.strftime(_CUTOFF_FORMAT)}",
        )
        return self._move_old_hours()

    def add(self, facts_df: DataFrame, batch_id: str | int) -> None:
        """Append new facts to the archive or the hourly table by hour. Retrying the latest ``batch_id`` adds no rows."""
        self._move_old_hours()
        is_before_cutoff = F.col(self.hourly.partition_column) < timestamp_lit(
            self.cutoff()
        )
        self.archive.append_once(
            self._with_month(facts_df.where(is_before_cutoff)), batch_id
        )
        self.hourly.append_once(facts_df.where(~is_before_cutoff), batch_id)

    def read_range(self, period: DateRange) -> DataFrame:
        """Read a date range from both tables. ``archive_month`` is null for rows from the hourly table."""
        hour_column = self.hourly.partition_column
        hours = self.hourly.hours_in(period)
        months = [
            month
            for month in self.archive.folders()
            if _start_of_month(period.from_date) <= month <= period.to_date
        ]
        cutoff = self.cutoff()
        is_in_hourly_table = is_in_hours(
            hour_column, [hour for hour in hours if hour < cutoff]
        )
        archived_df = self.archive.read_partitions(months).where(
            period.covers(hour_column) & ~is_in_hourly_table
        )
        return self.hourly.read_partitions(hours).unionByName(
            archived_df, allowMissingColumns=True
        )

    def _move_old_hours(self) -> list[datetime]:
        hour_column = self.hourly.partition_column
        cutoff = self.cutoff()
        if hours_to_archive := sorted(
            hour for hour in self.hourly.folders() if hour < cutoff
        ):
            self.archive.recover()
            is_superseded = is_in_hours(hour_column, hours_to_archive)
            superseded_df = self.archive.read_partitions(
                {*map(_start_of_month, hours_to_archive)}
            ).where(is_superseded)
            self.archive.rewrite(
                collect_distinct_values(superseded_df, MONTH_COLUMN),
                lambda df: df.where(~is_superseded),
            )
            self.archive.append(
                self._with_month(self.hourly.read_partitions(hours_to_archive))
            )
            self.hourly.remove(hours_to_archive)
        return hours_to_archive

    def _with_month(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            MONTH_COLUMN, F.trunc(to_utc_date(self.hourly.partition_column), "month")
        )


def _start_of_month(day: date) -> date:
    return date(day.year, day.month, 1)
