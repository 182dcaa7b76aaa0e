"""Streaming jobs that incrementally aggregate valid facts and update the results when late data arrives."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from branchbook.functions.amounts import finite_notional, count_and_total_aggs
from branchbook.functions.merges import SUM_AGGREGATIONS, merge_aggregates
from branchbook.functions.times import (
    HOUR_COLUMN,
    to_utc_date,
    days_late,
    timestamp_lit,
)
from branchbook.operators.lookup import aggregate_with_lookup
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint
from branchbook.sources.layers import LayeredTable
from branchbook.sources.schemas import RAW_FACT_SCHEMA
from branchbook.sources.tables import PartitionedTable
from branchbook.streaming.sinks import StreamJob, read_or_empty

_ALWAYS, _FOREVER = datetime.min, datetime.max
_TOTALS_FIELDS = (("n_rows", "BIGINT"), ("total", "DOUBLE"))
_EVENT_DAY_FIELD = ("event_day", "DATE")


@dataclass(frozen=True)
class HourlyTotals(StreamJob):
    """Maintains the fact count, total notional and maximum notional per root and hour.

    ``roots`` maps each reachable ``pk`` to its ``root_pk``. A streaming aggregation would have to join every fact to
    the tree first, and could not mitigate key skew once the tree is too large to broadcast. Instead, each micro-batch
    is aggregated separately and merged into the output table, which serves as the state.
    """

    roots: MeasuredFrame

    @property
    def table(self) -> PartitionedTable:
        columns = (
            ("root_pk", "BIGINT"),
            (HOUR_COLUMN, "TIMESTAMP"),
            *_TOTALS_FIELDS,
            ("max_notional", "FLOAT"),
            _EVENT_DAY_FIELD,
        )
        return self._table("totals", columns, "event_day")

    def writer(self, facts_df: DataFrame) -> DataStreamWriter:
        return self._each_batch(
            facts_df.select("pk", "notional", HOUR_COLUMN), self.process
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        amounts_df = batch_df.select(
            "pk", HOUR_COLUMN, finite_notional().alias("max_notional")
        )
        metrics_df = amounts_df.selectExpr(
            "*", "1L AS n_rows", "coalesce(double(max_notional), 0D) AS total"
        )
        aggregations = {**SUM_AGGREGATIONS, "max_notional": F.max}
        updates_df = aggregate_with_lookup(
            metrics_df, self.roots, ["root_pk", HOUR_COLUMN], aggregations
        ).withColumn("event_day", to_utc_date(HOUR_COLUMN))

        def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return merge_aggregates(
                existing_df.unionByName(new_df),
                ["root_pk", HOUR_COLUMN, "event_day"],
                aggregations,
            )

        self._merge_batch(self.table, updates_df, batch_id, merge_totals)

    def read(self) -> DataFrame:
        return read_or_empty(self.table).drop("event_day")


@dataclass(frozen=True)
class FeedGaps(StreamJob):
    """Tracks gaps of more than an hour between consecutive events for each root.

    An event affects only the gap it falls in, so the gaps are the only state, including open-ended ones before a
    root's first event and after its last. No gap fits within a clock hour, so only the first and last event of each
    hour in a micro-batch matter. Each batch writes only the gaps that it splits, shortens or removes.
    """

    roots: MeasuredFrame

    @property
    def table(self) -> LayeredTable:
        columns = (
            ("root_pk", "BIGINT"),
            ("silent_from", "TIMESTAMP"),
            ("silent_to", "TIMESTAMP"),
        )
        return LayeredTable(
            self.spark, f"{self.folder}/silences", columns, ["root_pk", "silent_from"]
        )

    def writer(self, facts_df: DataFrame) -> DataStreamWriter:
        return self._each_batch(
            facts_df.select("pk", "event_time", HOUR_COLUMN), self.process
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.update(batch_id, partial(self._changes, batch_df))

    def _changes(self, batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        event_times_df = batch_df.selectExpr(
            "pk", HOUR_COLUMN, "event_time AS first", "event_time AS last"
        )
        hourly_bounds = checkpoint(
            aggregate_with_lookup(
                event_times_df,
                self.roots,
                ["root_pk", HOUR_COLUMN],
                {"first": F.min, "last": F.max},
            )
        )
        root_bounds = hourly_bounds.narrow(
            lambda df: merge_aggregates(
                df, ["root_pk"], {"first": F.min, "last": F.max}
            )
        )
        # A root with no previous events starts with a single unbounded gap.
        gaps_df = existing_df.join(root_bounds.rows, "root_pk", "right").withColumns(
            {
                "silent_from": F.nvl("silent_from", timestamp_lit(_ALWAYS)),
                "silent_to": F.nvl("silent_to", timestamp_lit(_FOREVER)),
            }
        )
        gaps_df = gaps_df.where("silent_from < last AND silent_to > first").select(
            existing_df.columns
        )
        events_df = hourly_bounds.rows.selectExpr(
            "root_pk", "explode(array(first, last)) AS silent_from"
        )
        gap_starts_df = merge_aggregates(
            gaps_df.unionByName(events_df, allowMissingColumns=True),
            self.table.key,
            {"silent_to": F.max},
        )

        window_sql = "OVER (PARTITION BY root_pk ORDER BY silent_from)"
        split_gaps_df = gap_starts_df.selectExpr(
            "*",
            f"least(max(silent_to) {window_sql}, lead(silent_from) {window_sql}) AS cut_at",
        )
        return (
            split_gaps_df.withColumn(
                "in_silence", F.expr(f"silent_from < max(silent_to) {window_sql}")
            )
            .withColumn("removed", F.expr("cut_at <= silent_from + INTERVAL 1 HOUR"))
            .where(
                "in_silence AND IF(silent_to IS NULL, NOT removed, cut_at != silent_to)"
            )
            .withColumn("silent_to", F.col("cut_at"))
        )

    def read(self) -> DataFrame:
        is_bounded = (F.col("silent_from") > timestamp_lit(_ALWAYS)) & (
            F.col("silent_to") < timestamp_lit(_FOREVER)
        )
        return self.table.read().where(is_bounded)


@dataclass(frozen=True)
class LatestFacts(StreamJob):
    """Maintains the latest fact and fact count per key. State is one row per key; a batch writes only updated keys."""

    places: MeasuredFrame

    @property
    def table(self) -> LayeredTable:
        columns = (
            *RAW_FACT_SCHEMA,
            ("load_time", "TIMESTAMP"),
            ("location", "STRING"),
            ("n_rows", "BIGINT"),
        )
        return LayeredTable(self.spark, f"{self.folder}/latest", columns, ["pk"])

    def writer(self, facts_df: DataFrame) -> DataStreamWriter:
        latest_df = facts_df.groupBy("pk").agg(
            F.expr("max(struct(event_time, load_time, notional)) AS latest"),
            F.expr("count(*) AS n_rows"),
        )
        return self._each_batch(
            latest_df.select("pk", "latest.*", "n_rows"), self.process
        ).outputMode("update")

    def process(self, updates_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only if the whole batch is consumed, so materialize it even on a retry that writes nothing.
        enriched_df = (
            checkpoint(updates_df)
            .rows.join(self.places.for_join(), "pk")
            .withColumn("removed", F.lit(False))
        )
        self.table.update(batch_id, lambda _: enriched_df)

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class LateFacts(StreamJob):
    """Maintains totals by event day and days late, and writes late facts to a side table for review."""

    @property
    def table(self) -> PartitionedTable:
        columns = (
            _EVENT_DAY_FIELD,
            ("days_late", "INT"),
            *_TOTALS_FIELDS,
            ("last_load", "TIMESTAMP"),
        )
        return self._table("lateness", columns, "event_day")

    @property
    def side_table(self) -> PartitionedTable:
        columns = (
            *RAW_FACT_SCHEMA,
            ("load_time", "TIMESTAMP"),
            ("days_late", "INT"),
            ("load_day", "DATE"),
        )
        return self._table("late_facts", columns, "load_day")

    def writer(self, facts_df: DataFrame) -> DataStreamWriter:
        totals_df = facts_df.groupBy(
            to_utc_date("event_time").alias("event_day"), days_late().alias("days_late")
        ).agg(*count_and_total_aggs(), F.expr("max(load_time) AS last_load"))
        return self._each_batch(totals_df, self.process).outputMode("update")

    def side_writer(self, facts_df: DataFrame) -> DataStreamWriter:
        late_df = facts_df.withColumns(
            {"days_late": days_late(), "load_day": to_utc_date("load_time")}
        ).where("days_late > 0")
        return self._appending(late_df, self.side_table)

    def process(self, updates_df: DataFrame, batch_id: int) -> None:
        self._upsert_batch(self.table, updates_df, batch_id, ["event_day", "days_late"])

    def read(self) -> DataFrame:
        return read_or_empty(self.table)
