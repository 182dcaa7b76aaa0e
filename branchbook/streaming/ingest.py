"""Streaming jobs that ingest facts into hourly tables. They use no watermark, so late data is never dropped.

The tables use the same layout as the batch jobs, so they can be exported and compacted between micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from branchbook.functions.times import HOUR_COLUMN, DateRange, to_utc_date, is_in_hours
from branchbook.operators.lookup import join_lookup
from branchbook.operators.rules import validate
from branchbook.plans.refresh import refresh_affected_partitions
from branchbook.sources.checkpoints import MeasuredFrame
from branchbook.sources.lines import parse_lines
from branchbook.sources.schemas import (
    JOINED_FACT_SCHEMA,
    RAW_FACT_SCHEMA,
    VALID_FACT_SCHEMA,
    get_column_names,
)
from branchbook.sources.tables import PartitionedTable, collect_distinct_values
from branchbook.streaming.sinks import StreamJob, read_or_empty


@dataclass(frozen=True)
class LineValidator(StreamJob):
    """Validates incoming raw fact lines and appends valid rows with their ``line_id``, partitioned by event hour."""

    run_date: date
    period: DateRange

    @property
    def table(self) -> PartitionedTable:
        return self._table(
            "validated", (("line_id", "BIGINT"), *VALID_FACT_SCHEMA), HOUR_COLUMN
        )

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        valid_df = validate(
            parse_lines(lines_df, RAW_FACT_SCHEMA),
            RAW_FACT_SCHEMA,
            self.run_date,
            self.period,
        )
        return self._appending(valid_df, self.table)

    def read(self) -> DataFrame:
        return read_or_empty(self.table)


@dataclass(frozen=True)
class FactJoiner(StreamJob):
    """Joins each micro-batch of valid facts to the ``places`` lookup and appends new files to the hourly partitions."""

    places: MeasuredFrame

    @property
    def table(self) -> PartitionedTable:
        return self._table("joined", JOINED_FACT_SCHEMA, HOUR_COLUMN)

    def writer(self, facts_df: DataFrame) -> DataStreamWriter:
        return self._each_batch(facts_df, self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append_once(join_lookup(batch_df, self.places), batch_id)

    def read(self) -> DataFrame:
        return read_or_empty(self.table)


@dataclass(frozen=True)
class HourRebuilder(StreamJob):
    """Stores valid facts by hour and uses them to rebuild every joined partition affected by a micro-batch.

    It writes more data than ``FactJoiner``, but its joined partitions need no compaction.
    """

    places: MeasuredFrame

    @property
    def facts(self) -> PartitionedTable:
        return self._table("facts", VALID_FACT_SCHEMA, HOUR_COLUMN)

    @property
    def table(self) -> PartitionedTable:
        return self._table("joined", JOINED_FACT_SCHEMA, HOUR_COLUMN)

    def writer(self, facts_df: DataFrame) -> DataStreamWriter:
        return self._each_batch(
            facts_df.select(get_column_names(VALID_FACT_SCHEMA)), self.process
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.facts.append_once(batch_df, batch_id)
        refresh_affected_partitions(self.table, self.facts, batch_df, self.places)

    def read(self) -> DataFrame:
        return read_or_empty(self.table)


@dataclass(frozen=True)
class FactDeduplicator(StreamJob):
    """Deduplicates valid facts, no matter how far apart the duplicates arrive.

    Without a watermark, the state store would grow to hold every fact, so the output table serves as the state
    instead. Duplicates share an event hour, so each micro-batch is compared only with stored facts from its own hours.
    """

    @property
    def table(self) -> PartitionedTable:
        return self._table(
            "distinct", (*VALID_FACT_SCHEMA, ("event_day", "DATE")), "event_day"
        )

    def writer(self, facts_df: DataFrame) -> DataStreamWriter:
        return self._each_batch(
            facts_df.select(get_column_names(VALID_FACT_SCHEMA)), self.process
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        fact_columns = get_column_names(VALID_FACT_SCHEMA)
        existing_df = self._possible_originals(batch_df).selectExpr(
            *fact_columns, "false AS is_new"
        )
        combined_df = existing_df.union(
            batch_df.selectExpr(*fact_columns, "true AS is_new")
        )
        new_df = (
            combined_df.groupBy(fact_columns)
            .agg(F.expr("bool_and(is_new) AS is_new"))
            .where("is_new")
        )
        self.table.append_once(
            new_df.withColumn("event_day", to_utc_date("event_time")), batch_id
        )

    def _possible_originals(self, batch_df: DataFrame) -> DataFrame:
        """Return the previously stored facts that this micro-batch may duplicate."""
        counts_by_hour = dict(batch_df.groupBy(HOUR_COLUMN).count().collect())
        existing_df = self.table.read_partitions(
            {hour.date() for hour in counts_by_hour}
        )
        candidates_df = existing_df.where(is_in_hours(HOUR_COLUMN, counts_by_hour))

        # Prefilter with a broadcast semi join to avoid shuffling entire hours for a few late facts.
        overlapping_hours = collect_distinct_values(candidates_df, HOUR_COLUMN)
        key_hash = F.xxhash64("pk", "event_time")
        late_keys_df = batch_df.where(
            is_in_hours(HOUR_COLUMN, overlapping_hours)
        ).select(key_hash.alias("late_key"))
        if MeasuredFrame(
            late_keys_df,
            max_rows=sum(counts_by_hour[hour] for hour in overlapping_hours),
            variable_bytes=0,
        ).fits_broadcast:
            return candidates_df.join(
                F.broadcast(late_keys_df), key_hash == F.col("late_key"), "left_semi"
            )
        return candidates_df

    def read(self) -> DataFrame:
        return read_or_empty(self.table).select(get_column_names(VALID_FACT_SCHEMA))
