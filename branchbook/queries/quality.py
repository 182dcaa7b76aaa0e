"""Data quality queries for the feeds, including the rows dropped by validation and the join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchbook.plans.join import build_join_lookup
from branchbook.plans.quarantine import quarantine
from branchbook.queries import shared_sql as sql
from branchbook.queries.dataset import (
    HISTORY_RANGE,
    RUN_DATE,
    Dataset,
    filter_clean_facts,
)
from branchbook.reports import feed, loads, tree
from branchbook.sources.lines import parse_lines
from branchbook.sources.schemas import RAW_FACT_SCHEMA

HOT_KEY_SHARE = 0.001


def scan_fact_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the well-formed fact lines into typed rows without applying validation rules.

    Column pruning does not affect which rows are returned.
    """
    return parse_lines(
        Dataset(spark, folder)["fact_lines"].select("line_id", "raw_line"),
        RAW_FACT_SCHEMA,
    )


SCAN_FACT_CSV_SQL = f"""
WITH {sql.FACT_LINES_CTE} SELECT line_id, pk, notional, event_time FROM judged_lines WHERE fault IS NULL"""


def quarantine_fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected fact lines and their rejection reasons to the quarantine table, and return it."""
    data = Dataset(spark, folder)
    return (
        quarantine(
            data["fact_lines"], f"{data.work}/quarantine", RUN_DATE, HISTORY_RANGE
        )
        .read()
        .drop("load_day")
    )


QUARANTINE_FACT_LINES_SQL = f"""
WITH {sql.FACT_LINES_CTE} SELECT line_id, file_name, raw_line, reason FROM judged_lines WHERE reason IS NOT NULL"""


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and rejected lines per input file, to identify bad deliveries."""
    return feed.summarize_file_quality(
        feed.classify_lines(
            Dataset(spark, folder)["fact_lines"], RUN_DATE, HISTORY_RANGE
        )
    )


FILE_QUALITY_REPORT_SQL = f"""
WITH {sql.FACT_LINES_CTE}
SELECT file_name, count(*) AS n_lines, count(fault) AS n_malformed,
    count(*) FILTER (reason IN ('null_pk', 'null_time')) AS n_incomplete,
    count(*) FILTER (reason = 'future') AS n_future, count(*) FILTER (reason = 'too_early') AS n_too_early,
    count(*) FILTER (reason IS NULL) AS n_kept,
    min(event_time) FILTER (reason IS NULL) AS first_event, max(event_time) FILTER (reason IS NULL) AS last_event
FROM judged_lines GROUP BY ALL"""


def bad_time_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid event times by load date and error type, to diagnose a source's formatting errors."""
    return feed.count_event_time_errors(Dataset(spark, folder)["fact_lines"], RUN_DATE)


BAD_TIME_KINDS_SQL = f"""
WITH {sql.FACT_LINES_CTE},
kinds AS (
    SELECT *, trim(coalesce(text_c, ''), ' ') AS bare,
        CASE WHEN event_time > TIMESTAMP '2024-02-10' THEN 'future' WHEN event_time IS NOT NULL THEN NULL
             WHEN bare = '' THEN 'missing' WHEN bare = 'NaN' THEN 'nan'
             WHEN regexp_full_match(bare, '[0-9]+') THEN 'number'
             WHEN regexp_matches(bare, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'out_of_bounds'
             WHEN regexp_matches(bare, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN 'day_first' ELSE 'other' END AS kind
    FROM judged_lines WHERE has_three)
SELECT load_time::DATE AS load_day, kind, count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
    min(line_id) AS first_line_id
FROM kinds WHERE kind IS NOT NULL GROUP BY ALL"""


def stage_row_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts across stages: rejected lines, unmatched facts and join fan-out from duplicate nodes."""
    data = Dataset(spark, folder)
    return feed.reconcile_row_counts(
        feed.classify_lines(data["fact_lines"], RUN_DATE, HISTORY_RANGE),
        build_join_lookup(data.tree_rows()),
    )


STAGE_ROW_BALANCE_SQL = f"""
WITH RECURSIVE {sql.FACT_LINES_CTE}, {sql.TREE_LEVELS_CTE},
lines AS (
    SELECT line_id, load_time, reason, count(depth) AS n
    FROM judged_lines l LEFT JOIN tree_levels n ON l.pk = n.pk AND reason IS NULL GROUP BY ALL)
SELECT load_time::DATE AS load_day, count(*) AS n_lines, count(reason) AS n_rejected,
    count(*) FILTER (reason IS NULL) AS n_validated, count(*) FILTER (reason IS NULL AND n = 0) AS n_unmatched,
    sum(greatest(n - 1, 0))::BIGINT AS n_extra, sum(n)::BIGINT AS n_joined
FROM lines GROUP BY ALL"""


def tree_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw tree's keys that have duplicate rows, conflicting values or an invalid parent."""
    return tree.audit_tree(Dataset(spark, folder).tree_rows())


TREE_LINE_AUDIT_SQL = f"""
WITH {sql.TREE_ROWS_CTE},
checks AS (
    SELECT pk, count(*) AS n_rows, count(DISTINCT (fk, location)) < count(*) AS repeated_row,
        count(DISTINCT [fk]) > 1 AS several_parents, count(DISTINCT [location]) > 1 AS several_locations,
        bool_or(fk = pk) AS own_parent, bool_or(fk NOT IN (SELECT pk FROM tree_rows)) AS missing_parent
    FROM tree_rows GROUP BY pk)
SELECT pk, issue, n_rows
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (pk, n_rows)) INTO NAME issue VALUE applies) WHERE applies"""


def unmatched_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the clean facts that the join silently drops, by key and cause."""
    data = Dataset(spark, folder)
    return tree.summarize_unmatched_facts(data.clean_facts(), data["nodes"])


UNMATCHED_FACTS_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE}, {sql.REACHABLE_CTE}
SELECT pk, CASE WHEN pk IN (SELECT pk FROM nodes) THEN 'cut_off' ELSE 'unknown_key' END AS cause,
    count(*) AS n_rows, {sql.TOTAL_EXPR} AS total, min(event_time) AS first_event, max(event_time) AS last_event
FROM clean ANTI JOIN reached USING (pk) GROUP BY pk"""


def broken_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Report each missing parent and cycle in the tree, with the nodes and amounts it excludes from the join."""
    data = Dataset(spark, folder)
    return tree.summarize_broken_branches(data.clean_facts(), data["nodes"])


BROKEN_BRANCHES_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE}, {sql.UNREACHABLE_CTE}
SELECT break_key, CASE WHEN cause = 'missing_parent' THEN cause ELSE 'cycle' END AS kind,
    nullif(count(DISTINCT pk) FILTER (cause = 'on_cycle'), 0) AS cycle_length, count(DISTINCT pk) AS n_nodes,
    count(event_time) AS n_rows, {sql.TOTAL_EXPR} AS total
FROM unreached LEFT JOIN clean USING (pk) GROUP BY break_key, kind"""


def tree_delivery_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nodes and facts that each tree snapshot adds to or removes from the join, to detect bad snapshots."""
    data = Dataset(spark, folder)
    return tree.compute_delivery_impact(data.clean_facts(), data.tree_versions())


TREE_DELIVERY_IMPACT_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE}, {sql.VERSIONS_CTE},
effects AS (
    SELECT coalesce(n.dump_time, o.next_time) AS dump_time, coalesce(n.pk, o.pk) AS pk,
        CASE WHEN o.pk IS NULL THEN 'gained' ELSE 'lost' END AS effect
    FROM version_reached o FULL JOIN version_reached n ON o.pk = n.pk AND o.version + 1 = n.version
    WHERE o.pk IS NULL OR n.pk IS NULL)
SELECT dump_time, effect, count(DISTINCT pk) AS n_nodes, count(event_time) AS n_rows, {sql.TOTAL_EXPR} AS total
FROM effects LEFT JOIN clean USING (pk) WHERE dump_time IS NOT NULL GROUP BY ALL"""


def repeated_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate facts by key and event time. More than one distinct amount indicates a conflict."""
    return loads.find_duplicate_facts(Dataset(spark, folder).clean_facts())


REPEATED_FACTS_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT pk, event_time, count(*) AS n_rows, count(DISTINCT [notional]) AS n_amounts,
    count(DISTINCT load_time) AS n_loads, min(load_time) AS first_load, max(load_time) AS last_load
FROM clean GROUP BY ALL HAVING n_rows > 1"""


def reconcile_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Diff each restated hour against the original, reporting added and removed rows and counting duplicates."""
    data = Dataset(spark, folder)
    return loads.diff_restatements(
        data.clean_facts(), filter_clean_facts(data["restated_facts"])
    )


RECONCILE_RESTATEMENTS_SQL = f"""
WITH {sql.CLEAN_CTE}, {sql.RESTATED_CTE},
sides AS (
    SELECT *, 'old' AS side FROM clean SEMI JOIN restated USING (partition_time)
    UNION ALL
    SELECT *, 'new' FROM restated QUALIFY load_time = max(load_time) OVER (PARTITION BY partition_time))
SELECT pk, notional, event_time, partition_time,
    count(*) FILTER (side = 'old') AS n_old, count(*) FILTER (side = 'new') AS n_new
FROM sides GROUP BY ALL HAVING n_old != n_new"""


def missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the history: ranges of consecutive hours with no facts."""
    return loads.find_hour_gaps(Dataset(spark, folder).clean_facts(), HISTORY_RANGE)


MISSING_HOURS_SQL = f"""
WITH {sql.CLEAN_CTE},
missing AS (
    SELECT partition_time, partition_time - to_hours(row_number() OVER (ORDER BY partition_time)) AS stretch
    FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2024-02-10', INTERVAL 1 HOUR) AS hours (partition_time)
    ANTI JOIN clean USING (partition_time))
SELECT min(partition_time) AS first_hour, max(partition_time) AS last_hour, count(*) AS n_hours
FROM missing GROUP BY stretch"""


def hours_touched_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count the existing hourly partitions that each load affects and the rows that a refresh must rewrite."""
    return loads.compute_refresh_costs(Dataset(spark, folder).clean_facts())


HOURS_TOUCHED_BY_LOAD_SQL = f"""
WITH {sql.CLEAN_CTE},
cells AS (SELECT load_time, partition_time, count(*) AS n FROM clean GROUP BY ALL),
compared AS (
    SELECT *, (SELECT sum(n) FROM cells e
               WHERE e.partition_time = c.partition_time AND e.load_time < c.load_time) AS older
    FROM cells c)
SELECT load_time, sum(n)::BIGINT AS n_rows, count(*) AS n_hours, min(partition_time) AS oldest_hour,
    count(older) AS n_reopened, sum(n + coalesce(older, 0))::BIGINT AS n_rewritten
FROM compared GROUP BY ALL"""


def approx_load_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ingestion latency per event date, to choose the lookback window for runs."""
    return loads.compute_load_delays(Dataset(spark, folder).clean_facts())


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys that account for at least 0.1% of the clean facts and would skew a shuffle join."""
    return loads.find_hot_keys(Dataset(spark, folder).clean_facts(), HOT_KEY_SHARE)
