"""Table maintenance queries for late-arriving facts, restatements and tree changes."""

from __future__ import annotations

from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.functions.amounts import count_and_total_aggs
from branchbook.functions.times import (
    HOUR_COLUMN,
    ONE_HOUR,
    DateRange,
    to_utc_date,
    is_in_hours,
    start_of_day,
    timestamp_lit,
)
from branchbook.operators.lookup import join_lookup, find_hot_keys
from branchbook.operators.rules import validate
from branchbook.plans import compact, export, refresh, restate
from branchbook.plans.archive import ArchivedTable
from branchbook.plans.hourly import publish
from branchbook.queries import shared_sql as sql
from branchbook.queries import tasks
from branchbook.queries.dataset import (
    HISTORY_RANGE,
    RUN_DATE,
    Dataset,
    filter_clean_facts,
)
from branchbook.reports.stored import audit_hours
from branchbook.session import run_concurrently
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint
from branchbook.sources.exports import read_export
from branchbook.sources.schemas import (
    JOINED_FACT_SCHEMA,
    LOADED_FACT_SCHEMA,
    TREE_SCHEMA,
    VALID_FACT_SCHEMA,
)
from branchbook.sources.snapshots import SnapshotTable
from branchbook.sources.tables import UnpartitionedTable

BACKFILL_RANGE = DateRange(date(2024, 2, 5), date(2024, 2, 8))
ARCHIVE_CUTOFF = datetime(2024, 2, 3)


def refresh_late_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Build the joined table as of 00:00 on the run date, then rebuild the partitions with late-arriving facts."""
    dataset = Dataset(spark, folder)
    table = dataset.hourly_table("joined", JOINED_FACT_SCHEMA)
    facts = dataset.clean_facts()
    is_late = F.col("load_time") > timestamp_lit(RUN_DATE)

    def run_initial_load() -> MeasuredFrame:
        table.overwrite(
            join_lookup(facts.where(~is_late), locations := dataset.places())
        )
        return locations

    source_table, locations = run_concurrently(
        spark, dataset.store_clean, run_initial_load
    )
    rebuilt_hours = refresh.refresh_affected_partitions(
        table, source_table, facts.where(is_late), locations
    )
    return table.read().withColumn("rebuilt", is_in_hours(HOUR_COLUMN, rebuilt_hours))


REFRESH_LATE_HOURS_SQL = f"""
WITH RECURSIVE {sql.JOINED_CTE}
SELECT {sql.JOINED_COLUMNS}, max(load_time) OVER (PARTITION BY partition_time) > '2024-02-10' AS rebuilt FROM joined"""


def audit_stored_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Build the joined table as of 00:00 on the run date, then reconcile each partition with the current source."""
    dataset = Dataset(spark, folder)
    table = dataset.hourly_table("joined", JOINED_FACT_SCHEMA)
    facts = dataset.clean_facts()
    locations = dataset.places()
    get_hot_keys = cache(partial(find_hot_keys, facts))
    table.overwrite(
        join_lookup(
            facts.where(F.col("load_time") <= timestamp_lit(RUN_DATE)),
            locations,
            hot_keys=get_hot_keys,
        )
    )
    return audit_hours(
        table.read(), join_lookup(facts, locations, hot_keys=get_hot_keys)
    )


AUDIT_STORED_HOURS_SQL = f"""
WITH RECURSIVE {sql.JOINED_CTE}
SELECT partition_time, count(*) FILTER (load_time <= '2024-02-10') AS n_stored, count(*) AS n_expected,
    CASE n_stored WHEN 0 THEN 'missing' WHEN n_expected THEN 'current' ELSE 'stale' END AS status
FROM joined GROUP BY partition_time"""


def backfill_range(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill three days of the joined table using the latest tree, leaving all other partitions unchanged."""
    dataset = Dataset(spark, folder)
    old_locations, new_locations = run_concurrently(
        spark, dataset.places, dataset.newest_places
    )
    table = dataset.store_joined(old_locations)
    refresh.backfill(table, dataset.clean_facts(), new_locations, BACKFILL_RANGE)
    return table.read()


BACKFILL_RANGE_SQL = f"""
WITH RECURSIVE {sql.JOINED_CTE}, {sql.NEW_REACHABLE_CTE},
again AS (SELECT * FROM clean JOIN new_reached USING (pk) WHERE partition_time BETWEEN '2024-02-05' AND '2024-02-08')
SELECT {sql.JOINED_COLUMNS} FROM again
UNION ALL
SELECT {sql.JOINED_COLUMNS} FROM joined ANTI JOIN again USING (partition_time)"""


def refresh_after_tree_change(spark: SparkSession, folder: str) -> DataFrame:
    """Update the joined table to the latest tree, rebuilding only the affected partitions."""
    dataset = Dataset(spark, folder)
    source_table, old_locations, new_locations = run_concurrently(
        spark, dataset.store_clean, dataset.places, dataset.newest_places
    )
    table = dataset.store_joined(old_locations)
    rebuilt_hours = refresh.refresh_for_tree_change(
        table, source_table, old_locations, new_locations
    )
    return table.read().withColumn("rebuilt", is_in_hours(HOUR_COLUMN, rebuilt_hours))


REFRESH_AFTER_TREE_CHANGE_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE}, {sql.REACHABLE_CTE}, {sql.NEW_REACHABLE_CTE},
changed AS (
    SELECT pk FROM reached o FULL JOIN new_reached n USING (pk)
    WHERE o.depth IS NULL OR n.depth IS NULL OR o.location IS DISTINCT FROM n.location)
SELECT {sql.JOINED_COLUMNS}, partition_time IN (SELECT partition_time FROM clean JOIN changed USING (pk)) AS rebuilt
FROM clean JOIN new_reached USING (pk)"""


def replace_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite one table with each tree version in order, and return its final contents: the latest version."""
    dataset = Dataset(spark, folder)
    table = dataset.whole_table("tree", TREE_SCHEMA)
    versions = dataset.tree_versions()
    for tree in (versions.first, *map(versions.dump, versions.dump_times)):
        table.replace(tree)
    return table.read()


REPLACE_TREE_SQL = f"WITH RECURSIVE {sql.VERSIONS_CTE} SELECT pk, fk, location FROM version_nodes WHERE next_time IS NULL"


def overwrite_restated_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean facts, then overwrite the partitions covered by each restated delivery."""
    dataset = Dataset(spark, folder)
    table = dataset.hourly_table("facts", LOADED_FACT_SCHEMA)
    table.overwrite(dataset.clean_facts())
    restate.overwrite_deliveries(table, filter_clean_facts(dataset["restated_facts"]))
    return table.read()


OVERWRITE_RESTATED_HOURS_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.RESTATED_CTE}
SELECT pk, notional, event_time, partition_time, load_time FROM clean ANTI JOIN restated USING (partition_time)
UNION ALL
SELECT pk, notional, event_time, partition_time, load_time FROM restated
QUALIFY load_time = max(load_time) OVER (PARTITION BY partition_time)"""


def clear_emptied_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Apply restatements that may empty a partition, and report each partition's row count before and after."""
    dataset = Dataset(spark, folder)
    table = dataset.hourly_table("facts", VALID_FACT_SCHEMA)
    table.overwrite(dataset.clean_facts())
    counts_before = checkpoint(
        table.read().groupBy(HOUR_COLUMN).agg(F.expr("count(*) AS n_before"))
    )
    restatements = validate(
        dataset["restated_facts"],
        [("event_time", "TIMESTAMP")],
        RUN_DATE,
        HISTORY_RANGE,
    )
    restated_hours = restate.replace_restated_hours(table, restatements)
    counts_after = table.read().groupBy(HOUR_COLUMN).agg(F.expr("count(*) AS n_after"))
    hourly_counts = (
        counts_before.rows.join(
            restatements.select(HOUR_COLUMN).distinct(), HOUR_COLUMN, "full"
        )
        .join(counts_after, HOUR_COLUMN, "left")
        .fillna(0)
    )
    change_type = F.expr(
        "CASE WHEN n_after = 0 THEN 'cleared' WHEN n_before = 0 THEN 'created' ELSE 'replaced' END"
    )
    return hourly_counts.withColumn(
        "outcome",
        F.when(is_in_hours(HOUR_COLUMN, restated_hours), change_type).otherwise("kept"),
    )


CLEAR_EMPTIED_HOURS_SQL = f"""
WITH {sql.CLEAN_CTE},
claims AS (
    SELECT date_trunc('hour', event_time) AS partition_time, load_time, count(pk) AS n
    FROM restated_facts WHERE {sql.IN_HISTORY} GROUP BY ALL),
claimed AS (SELECT partition_time, arg_max(n, load_time) AS n_new FROM claims GROUP BY ALL),
stored AS (SELECT partition_time, count(*) AS n_old FROM clean GROUP BY ALL)
SELECT partition_time, coalesce(n_old, 0) AS n_before, coalesce(n_new, n_old) AS n_after,
    CASE WHEN n_new IS NULL THEN 'kept' WHEN n_new = 0 THEN 'cleared'
         WHEN n_old IS NULL THEN 'created' ELSE 'replaced' END AS outcome
FROM stored FULL JOIN claimed USING (partition_time)"""


def upsert_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated facts, then upsert the restated facts."""
    dataset = Dataset(spark, folder)
    table = dataset.hourly_table("facts", LOADED_FACT_SCHEMA)
    table.overwrite(restate.get_latest_versions(dataset.clean_facts()), balance=False)
    restate.upsert(table, filter_clean_facts(dataset["restated_facts"]))
    return table.read()


UPSERT_CORRECTIONS_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.RESTATED_CTE}
SELECT pk, notional, event_time, partition_time, load_time FROM (FROM clean UNION ALL FROM restated)
QUALIFY row_number() OVER (PARTITION BY pk, event_time ORDER BY load_time DESC, notional DESC NULLS LAST) = 1"""


def compact_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean facts in separate files per load date, compact them, and return per-partition statistics."""
    dataset = Dataset(spark, folder)
    table = dataset.hourly_table("facts", LOADED_FACT_SCHEMA)
    compact.append_loads(table, dataset.clean_facts())
    compact.compact(table)
    partition_stats = (
        table.read()
        .groupBy(HOUR_COLUMN)
        .agg(
            *count_and_total_aggs(),
            F.expr("min(event_time) AS first_event"),
            F.expr("max(event_time) AS last_event"),
            F.count_distinct(to_utc_date("load_time")).alias("n_load_days"),
        )
    )
    return partition_stats.join(compact.files_per_hour(table), HOUR_COLUMN).drop(
        "n_bytes"
    )


# Assumes that each partition fits in a single file.
COMPACT_HOURS_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT partition_time, count(*) AS n_rows, {sql.TOTAL_EXPR} AS total, min(event_time) AS first_event,
    max(event_time) AS last_event, count(DISTINCT load_time::DATE) AS n_load_days, 1::BIGINT AS n_files
FROM clean GROUP BY ALL"""


def archive_old_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Move old joined partitions to a monthly archive, add late-arriving facts, and read both live and archived rows."""
    dataset = Dataset(spark, folder)
    table = ArchivedTable(
        SnapshotTable(spark, f"{dataset.work}/joined", JOINED_FACT_SCHEMA),
        f"{dataset.work}/archive",
    )
    joined_df = join_lookup(dataset.clean_facts(), dataset.places())
    is_late = F.col("load_time") > timestamp_lit(RUN_DATE)
    table.hourly.overwrite(joined_df.where(~is_late))
    table.move(ARCHIVE_CUTOFF)
    table.add(joined_df.where(is_late), "late")
    return table.read_range(HISTORY_RANGE)


ARCHIVE_OLD_HOURS_SQL = f"""
WITH RECURSIVE {sql.JOINED_CTE}
SELECT {sql.JOINED_COLUMNS},
    IF(partition_time < '2024-02-03', date_trunc('month', partition_time)::DATE, NULL) AS archive_month
FROM joined"""


def export_during_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full history while an hourly run overwrites some partitions, and read the export back.

    The export reads a consistent snapshot of the table as of the time it was requested.
    """
    dataset = Dataset(spark, folder)
    join_task = tasks.build_join_task(dataset, frequency="hourly")
    export_task = tasks.build_export_task(dataset, "export", HISTORY_RANGE)
    validated_table = SnapshotTable(spark, join_task.inputs[0].path, VALID_FACT_SCHEMA)
    validated_table.overwrite(dataset.clean_facts())
    UnpartitionedTable(spark, join_task.inputs[1].path, TREE_SCHEMA).replace(
        dataset["nodes"]
    )
    publish(spark, [join_task], start_of_day(RUN_DATE))

    def run_hourly_refresh() -> None:
        restate.overwrite_deliveries(
            validated_table, filter_clean_facts(dataset["restated_facts"])
        )
        publish(spark, [join_task], start_of_day(RUN_DATE) + ONE_HOUR)

    (export_step,) = export.steps(spark, export_task, RUN_DATE)
    run_concurrently(spark, run_hourly_refresh, export_step.run)
    return read_export(spark, export_task.target, JOINED_FACT_SCHEMA)


EXPORT_DURING_REFRESH_SQL = (
    f"WITH RECURSIVE {sql.JOINED_CTE} SELECT {sql.EXPORTED_COLUMNS} FROM joined"
)
