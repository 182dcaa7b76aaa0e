"""Queries that run the streaming jobs by replaying the input tables in arrival order.

Rows are replayed in three batches. The stream stops after each batch and restarts from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from branchbook.queries import shared_sql as sql
from branchbook.queries.dataset import (
    HISTORY_RANGE,
    RUN_DATE,
    Dataset,
    filter_clean_facts,
)
from branchbook.streaming.arrivals import Replay, run_available_now
from branchbook.streaming.ingest import (
    FactJoiner,
    HourRebuilder,
    LineValidator,
    FactDeduplicator,
)
from branchbook.streaming.sinks import StreamJob
from branchbook.streaming.summaries import (
    FeedGaps,
    HourlyTotals,
    LateFacts,
    LatestFacts,
)
from branchbook.streaming.waiting import PendingFacts

WAVE_CUTOFFS = (datetime(2024, 2, 2), datetime(2024, 2, 7))


def _prepare_replay(
    data: Dataset, table: str, time_column: str = "load_time"
) -> Replay:
    return Replay.prepare(
        data[table], time_column, WAVE_CUTOFFS, f"{data.work}/{table}"
    )


def _deliver_batches(replay: Replay) -> Iterator[DataFrame]:
    return map(replay.deliver, range(len(WAVE_CUTOFFS) + 1))


def _run_on_facts(data: Dataset, job: StreamJob) -> DataFrame:
    for facts in _deliver_batches(_prepare_replay(data, "facts")):
        run_available_now(data.spark, job.writer(filter_clean_facts(facts)))
    return job.read()


def stream_validate_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw fact lines as their files arrive, append the valid rows to the hourly table, and return it."""
    data = Dataset(spark, folder)
    job = LineValidator(spark, data.work, RUN_DATE, HISTORY_RANGE)
    for lines in _deliver_batches(_prepare_replay(data, "fact_lines")):
        run_available_now(spark, job.writer(lines))
    return job.read()


STREAM_VALIDATE_FACTS_SQL = f"""
WITH {sql.FACT_LINES_CTE} SELECT line_id, pk, notional, event_time, partition_time FROM valid_lines"""


def stream_refresh_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Update the joined table by appending each micro-batch to the affected hourly partitions."""
    data = Dataset(spark, folder)
    return _run_on_facts(data, FactJoiner(spark, data.work, data.places()))


STREAM_REFRESH_HOURS_SQL = (
    f"WITH RECURSIVE {sql.JOINED_CTE} SELECT {sql.JOINED_COLUMNS} FROM joined"
)


def refresh_late_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Update and compact the joined table by rebuilding the hourly partitions affected by each micro-batch."""
    data = Dataset(spark, folder)
    return _run_on_facts(data, HourRebuilder(spark, data.work, data.places()))


REFRESH_LATE_PARTITIONS_SQL = STREAM_REFRESH_HOURS_SQL


def stream_drop_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the fact stream, even when the source resends facts days later."""
    data = Dataset(spark, folder)
    return _run_on_facts(data, FactDeduplicator(spark, data.work))


STREAM_DROP_REPEATS_SQL = f"WITH {sql.CLEAN_CTE} SELECT DISTINCT pk, notional, event_time, partition_time FROM clean"


def stream_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain totals per root and hour, updating earlier hours when late facts arrive."""
    data = Dataset(spark, folder)
    return _run_on_facts(data, HourlyTotals(spark, data.work, data.roots()))


STREAM_HOURLY_TOTALS_SQL = f"""
WITH RECURSIVE {sql.JOINED_CTE}
SELECT root_pk, partition_time, count(*) AS n_rows, {sql.TOTAL_EXPR} AS total,
    max(notional) FILTER (isfinite(notional)) AS max_notional
FROM joined GROUP BY ALL"""


def stream_feed_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Track gaps of over an hour in each root's feed, retracting gaps that late facts fill."""
    data = Dataset(spark, folder)
    return _run_on_facts(data, FeedGaps(spark, data.work, data.roots()))


STREAM_FEED_SILENCES_SQL = f"""
WITH RECURSIVE {sql.JOINED_CTE}
SELECT root_pk, event_time AS silent_from, lead(event_time) OVER (PARTITION BY root_pk ORDER BY event_time) AS silent_to
FROM joined QUALIFY silent_to > silent_from + INTERVAL 1 HOUR"""


def stream_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest fact for each location, handling out-of-order arrivals."""
    data = Dataset(spark, folder)
    return _run_on_facts(data, LatestFacts(spark, data.work, data.places()))


STREAM_LATEST_PER_KEY_SQL = f"""
WITH RECURSIVE {sql.JOINED_CTE}
SELECT pk, notional, event_time, load_time, location, count(*) OVER (PARTITION BY pk) AS n_rows
FROM joined
QUALIFY row_number() OVER (PARTITION BY pk ORDER BY event_time DESC, load_time DESC, notional DESC NULLS LAST) = 1"""


def stream_late_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write facts that miss their daily publication to a side output, and return totals by event date and days late."""
    data = Dataset(spark, folder)
    job = LateFacts(spark, data.work)
    for facts in map(
        filter_clean_facts, _deliver_batches(_prepare_replay(data, "facts"))
    ):
        run_available_now(spark, job.writer(facts), job.side_writer(facts))
    return job.read()


STREAM_LATE_FACTS_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT event_day,
    greatest((epoch_us(load_time) - epoch_us(event_day::TIMESTAMP) - 1) // (24 * 3600 * 1000000::BIGINT), 0)::INT
        AS days_late,
    count(*) AS n_rows, {sql.TOTAL_EXPR} AS total, max(load_time) AS last_load
FROM clean GROUP BY ALL"""


def stream_waiting_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Buffer facts with no reachable node in the initial tree, and release them once a later snapshot has one."""
    data = Dataset(spark, folder)
    job = PendingFacts(spark, data.work, data.roots().select("pk"))
    for facts, snapshots in zip(
        _deliver_batches(_prepare_replay(data, "facts")),
        _deliver_batches(_prepare_replay(data, "node_dumps", "dump_time")),
    ):
        run_available_now(spark, job.writer(filter_clean_facts(facts), snapshots))
    return job.read()


STREAM_WAITING_FACTS_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE}, {sql.VERSIONS_CTE},
earliest AS (FROM version_reached QUALIFY version = min(version) OVER (PARTITION BY pk))
SELECT pk, notional, event_time, dump_time AS released_at, location
FROM clean LEFT JOIN earliest USING (pk) WHERE version IS DISTINCT FROM 1"""
