"""Queries that join facts to the tree, roll them up the hierarchy and match them to user requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchbook.operators.ancestry import flatten_top_levels
from branchbook.operators.lookup import join_lookup
from branchbook.operators.versions import join_tree_as_of
from branchbook.queries import shared_sql as sql
from branchbook.queries.dataset import HISTORY_RANGE, Dataset
from branchbook.reports import requests, totals, tree

_FACT = ("pk", "notional", "event_time")


def facts_with_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each joined fact with its depth, root and the location names of the top three levels of its path."""
    data = Dataset(spark, folder)
    return join_lookup(
        data.clean_facts().select(*_FACT), flatten_top_levels(data["nodes"], n_levels=3)
    )


FACTS_WITH_LEVELS_SQL = f"""
WITH RECURSIVE {sql.JOINED_CTE}
SELECT pk, notional, event_time, location, depth, root_pk,
    location_path[1] AS level_0, location_path[2] AS level_1, location_path[3] AS level_2
FROM joined"""


def attach_locations_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each fact to the tree as of its event time, so that later changes don't alter historical results."""
    data = Dataset(spark, folder)
    return join_tree_as_of(data.clean_facts().select(*_FACT), data.tree_versions())


ATTACH_LOCATIONS_AS_OF_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE}, {sql.VERSIONS_CTE}
SELECT pk, notional, event_time, dump_time, location, root_pk, depth
FROM clean JOIN version_reached USING (pk)
WHERE coalesce(event_time >= dump_time, true) AND coalesce(event_time < next_time, true)"""


def root_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the facts and amounts that the latest tree snapshot moves between roots, or into or out of the join."""
    data = Dataset(spark, folder)
    return tree.compute_root_transfers(
        data.clean_facts(), data["nodes"], data.tree_versions().newest_dump()
    )


ROOT_TRANSFERS_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE}, {sql.REACHABLE_CTE}, {sql.NEW_REACHABLE_CTE}
SELECT o.root_pk AS old_root_pk, n.root_pk AS new_root_pk, count(DISTINCT pk) AS n_keys, count(*) AS n_rows,
    {sql.TOTAL_EXPR} AS total
FROM clean LEFT JOIN reached o USING (pk) LEFT JOIN new_reached n USING (pk)
WHERE o.root_pk IS DISTINCT FROM n.root_pk GROUP BY ALL"""


def rollup_notional(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fact counts and total amounts for each location and for its entire subtree."""
    data = Dataset(spark, folder)
    return totals.compute_subtree_totals(data.clean_facts(), data["nodes"])


ROLLUP_NOTIONAL_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE}, {sql.REACHABLE_CTE}, {sql.CLOSURE_CTE}
SELECT ancestor_pk AS pk, location, depth, count(event_time) FILTER (distance = 0) AS own_rows,
    coalesce(sum(notional::DOUBLE) FILTER (isfinite(notional) AND distance = 0), 0) AS own_total,
    count(event_time) AS subtree_rows, {sql.TOTAL_EXPR} AS subtree_total
FROM pairs LEFT JOIN clean USING (pk) JOIN reached ON reached.pk = ancestor_pk
GROUP BY ancestor_pk, location, depth"""


def rollup_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and running totals for each location's subtree."""
    data = Dataset(spark, folder)
    return totals.compute_daily_subtree_totals(data.clean_facts(), data["nodes"])


ROLLUP_DAILY_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE}, {sql.REACHABLE_CTE}, {sql.CLOSURE_CTE},
days AS (
    SELECT ancestor_pk AS pk, event_day, count(*) AS n_rows, {sql.TOTAL_EXPR} AS total
    FROM pairs JOIN clean USING (pk) GROUP BY ancestor_pk, event_day)
SELECT *, sum(total) OVER (PARTITION BY pk ORDER BY event_day) AS running_total FROM days"""


def root_time_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly, daily and all-time totals per root. A null root marks the total across all roots."""
    data = Dataset(spark, folder)
    return totals.compute_root_totals(data.clean_facts(), data["nodes"])


ROOT_TIME_TOTALS_SQL = f"""
WITH RECURSIVE {sql.JOINED_CTE}
SELECT root_pk, CASE grouping(event_day, partition_time) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'all' END AS grain,
    coalesce(partition_time, event_day::TIMESTAMP) AS period_start, count(*) AS n_rows, {sql.TOTAL_EXPR} AS total,
    count(DISTINCT pk) AS n_locations
FROM joined GROUP BY ROLLUP (root_pk), ROLLUP (event_day, partition_time) HAVING n_rows > 0"""


def top_locations_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten locations by total amount for each root and day."""
    data = Dataset(spark, folder)
    return totals.rank_top_locations(data.clean_facts(), data["nodes"], n_places=10)


TOP_LOCATIONS_DAILY_SQL = f"""
WITH RECURSIVE {sql.JOINED_CTE},
days AS (SELECT root_pk, event_day, pk, location, count(*) AS n_rows, {sql.TOTAL_EXPR} AS total FROM joined GROUP BY ALL)
SELECT root_pk, event_day, (row_number() OVER (PARTITION BY root_pk, event_day ORDER BY total DESC, pk))::INT AS place,
    pk, location, n_rows, total
FROM days QUALIFY place <= 10"""


def approx_subtree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of the amounts in each location's subtree."""
    data = Dataset(spark, folder)
    return totals.estimate_subtree_quantiles(data.clean_facts(), data["nodes"])


def sample_joined_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic stratified sample of the joined facts: 20 rows per root and day."""
    data = Dataset(spark, folder)
    return totals.sample_facts(data.clean_facts(), data["nodes"], size=20, seed=0)


def subtree_request_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fact count and total amount for each request's date range and location subtree."""
    data = Dataset(spark, folder)
    return requests.answer_subtree_requests(
        data["subtree_requests"], data.clean_facts(), data["nodes"], HISTORY_RANGE
    )


SUBTREE_REQUEST_TOTALS_SQL = f"""
WITH RECURSIVE {sql.CLEAN_CTE}, {sql.REACHABLE_CTE}, {sql.CLOSURE_CTE},
hours AS (
    SELECT ancestor_pk, partition_time, count(*) AS n, {sql.TOTAL_EXPR} AS amount
    FROM pairs JOIN clean USING (pk) GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN pk IS NULL OR pk NOT IN (SELECT pk FROM nodes) THEN 'unknown_node'
                   WHEN pk NOT IN (SELECT pk FROM reached) THEN 'cut_off'
                   WHEN from_date IS NULL OR to_date IS NULL OR from_date > to_date THEN 'bad_range'
                   ELSE 'ok' END AS status
    FROM subtree_requests)
SELECT request_id, status, CASE WHEN status = 'ok' THEN coalesce(sum(n), 0)::BIGINT END AS n_rows,
    CASE WHEN status = 'ok' THEN coalesce(sum(amount), 0) END AS total
FROM judged LEFT JOIN hours ON ancestor_pk = pk AND {sql.IN_REQUEST} GROUP BY request_id, status"""


def stale_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each served export as stale if it is missing facts that were published later."""
    data = Dataset(spark, folder)
    return requests.compute_export_staleness(
        data["export_requests"], data.reached_facts(), HISTORY_RANGE
    )


STALE_EXPORTS_SQL = f"""
WITH RECURSIVE {sql.JOINED_CTE},
covered AS (
    SELECT request_id, partition_time,
        load_time <= requested_at AND event_time <= date_trunc('day', requested_at) AS served
    FROM export_requests LEFT JOIN joined ON {sql.IN_REQUEST})
SELECT request_id, count(*) FILTER (served) AS n_served, count(partition_time) AS n_now,
    count(DISTINCT partition_time) FILTER (NOT served) AS n_stale_hours, n_now > n_served AS stale
FROM covered GROUP BY request_id"""


def approx_active_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Write compact hourly summaries and use them to estimate the distinct location count for each request."""
    data = Dataset(spark, folder)
    summary_table = data.whole_table("activity", requests.ACTIVITY_SUMMARY_SCHEMA)
    summary_table.replace(requests.summarize_activity(data.reached_facts()))
    return requests.estimate_active_locations(
        data["export_requests"], summary_table.read(), HISTORY_RANGE
    )
