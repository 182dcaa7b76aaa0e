"""Shared common table expressions (CTEs) used to build the queries' SQL statements (DuckDB dialect)."""

from __future__ import annotations

TOTAL_EXPR = "coalesce(sum(notional::DOUBLE) FILTER (isfinite(notional)), 0)"
IN_HISTORY = "event_time BETWEEN TIMESTAMP '2010-01-01' AND TIMESTAMP '2024-02-10'"
IN_REQUEST = "partition_time BETWEEN from_date::TIMESTAMP AND to_date::TIMESTAMP"
JOINED_COLUMNS = "pk, notional, event_time, partition_time, location"
EXPORTED_COLUMNS = """pk, notional, date_trunc('millisecond', event_time) AS event_time, partition_time,
    nullif(location, '') AS location"""


def _build_clean_cte(name: str, table: str) -> str:
    return f"""{name} AS (
    SELECT *, date_trunc('hour', event_time) AS partition_time, event_time::DATE AS event_day
    FROM {table} WHERE pk IS NOT NULL AND {IN_HISTORY})"""


def _build_reachable_cte(name: str, table: str) -> str:
    return f"""{name} AS (
    SELECT pk, fk, location, pk AS root_pk, 0 AS depth, [pk] AS pk_path, [location] AS location_path
    FROM {table} WHERE fk IS NULL
    UNION ALL
    SELECT n.pk, n.fk, n.location, root_pk, depth + 1,
        list_append(pk_path, n.pk), list_append(location_path, n.location)
    FROM {table} n JOIN {name} parent ON n.fk = parent.pk)"""


def _build_closure_cte(name: str, reachable_table: str) -> str:
    return f"""{name} AS (
    SELECT unnest(pk_path) AS ancestor_pk, pk, unnest(range(depth, -1, -1))::INT AS distance FROM {reachable_table})"""


def _build_fields_cte(name: str, table: str) -> str:
    field_pattern = r"""("(?:[^"\\]|\\.)*"|[^",][^,]*|)"""
    line_pattern = f"(?s)^{field_pattern},{field_pattern},{field_pattern}$"
    field_exprs = [rf"""nullif(CASE WHEN starts_with(f.{field}, '"')
                         THEN regexp_replace(substr(f.{field}, 2, length(f.{field}) - 2), '\\(["\\])', '\1', 'g')
                         ELSE f.{field} END, '') AS text_{field}""" for field in "abc"]
    return f"""{name} AS (
    SELECT * EXCLUDE (f), regexp_matches(raw_line, '{line_pattern}') AS has_three, {", ".join(field_exprs)}
    FROM (SELECT *, regexp_extract(raw_line, '{line_pattern}', ['a', 'b', 'c']) AS f FROM {table}))"""


def _parse_key_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+') THEN TRY_CAST({column} AS BIGINT) END"


CLEAN_CTE = _build_clean_cte("clean", "facts")
RESTATED_CTE = _build_clean_cte("restated", "restated_facts")
REACHABLE_CTE = _build_reachable_cte("reached", "nodes")
CLOSURE_CTE = _build_closure_cte("pairs", "reached")
JOINED_CTE = f"{CLEAN_CTE}, {REACHABLE_CTE}, joined AS (SELECT * FROM clean JOIN reached USING (pk))"

NEW_REACHABLE_CTE = f"""newest AS (SELECT * FROM node_dumps WHERE dump_time = (SELECT max(dump_time) FROM node_dumps)),
{_build_reachable_cte("new_reached", "newest")}"""
NEW_CLOSURE_CTE = _build_closure_cte("new_pairs", "new_reached")

VERSIONS_CTE = """versions AS (
    SELECT dump_time, row_number() OVER in_order AS version, lead(dump_time) OVER in_order AS next_time
    FROM (SELECT NULL::TIMESTAMP AS dump_time UNION SELECT dump_time FROM node_dumps)
    WINDOW in_order AS (ORDER BY dump_time NULLS FIRST)),
version_nodes AS (
    SELECT v.*, pk, fk, location
    FROM (FROM nodes UNION ALL BY NAME FROM node_dumps) n
    JOIN versions v ON n.dump_time IS NOT DISTINCT FROM v.dump_time),
version_reached AS (
    SELECT *, pk AS root_pk, 0 AS depth FROM version_nodes WHERE fk IS NULL
    UNION ALL
    SELECT n.*, root_pk, depth + 1
    FROM version_nodes n JOIN version_reached parent ON n.fk = parent.pk AND n.version = parent.version)"""

UNREACHABLE_CTE = f"""{REACHABLE_CTE},
above AS (
    SELECT pk, fk AS ancestor FROM nodes ANTI JOIN reached USING (pk)
    UNION
    SELECT above.pk, nodes.fk FROM above JOIN nodes ON above.ancestor = nodes.pk),
on_cycle AS (SELECT pk FROM above WHERE pk = ancestor),
unreached AS (
    SELECT pk, 'missing_parent' AS cause, ancestor AS break_key FROM above WHERE ancestor NOT IN (SELECT pk FROM nodes)
    UNION ALL
    SELECT pk, CASE WHEN bool_or(pk = ancestor) THEN 'on_cycle' ELSE 'below_cycle' END, min(ancestor)
    FROM above WHERE ancestor IN (SELECT pk FROM on_cycle) GROUP BY pk)"""

_TIMESTAMP_PATTERN = (
    r"^([0-9]{4})(?:(-[0-9]{2}-[0-9]{2})(?:[T ]((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)"
    r"(?:Z|([+-])([0-9]{2}):([0-5][0-9]))?)?)?$"
)
FACT_LINES_CTE = rf"""{_build_fields_cte("fact_fields", "fact_lines")},
time_parts AS (
    SELECT *, regexp_extract(trim(text_c, ' '), '{_TIMESTAMP_PATTERN}', ['year', 'day', 'clock', 'sign', 'hours', 'minutes']) AS t
    FROM fact_fields),
typed_lines AS (
    SELECT *, {_parse_key_sql("text_a")} AS pk,
        coalesce(TRY_CAST(t.sign || t.hours AS INT) * 60 + TRY_CAST(t.sign || t.minutes AS INT), 0) AS shift,
        CASE WHEN regexp_full_match(trim(text_b, ' '), 'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trim(text_b, ' ') AS FLOAT) END AS notional,
        CASE WHEN t.year > '0000' AND abs(shift) <= 18 * 60
             THEN TRY_CAST(t.year || coalesce(nullif(t.day, ''), '-01-01') || ' '
                           || coalesce(nullif(t.clock, ''), '00:00:00') AS TIMESTAMP) - to_minutes(shift)
        END AS event_time
    FROM time_parts),
judged_lines AS (
    SELECT *, CASE WHEN trim(raw_line, ' ') = '' THEN 'blank'
                   WHEN NOT has_three THEN 'field_count'
                   WHEN pk IS NULL AND text_a IS NOT NULL THEN 'bad_pk'
                   WHEN notional IS NULL AND text_b IS NOT NULL THEN 'bad_notional'
                   WHEN event_time IS NULL AND text_c IS NOT NULL THEN 'bad_time' END AS fault,
        coalesce(fault, CASE WHEN pk IS NULL THEN 'null_pk'
                             WHEN event_time IS NULL THEN 'null_time'
                             WHEN event_time > TIMESTAMP '2024-02-10' THEN 'future'
                             WHEN event_time < TIMESTAMP '2010-01-01' THEN 'too_early' END) AS reason
    FROM typed_lines),
valid_lines AS (SELECT *, date_trunc('hour', event_time) AS partition_time FROM judged_lines WHERE reason IS NULL)"""

TREE_ROWS_CTE = f"""{_build_fields_cte("node_fields", "node_lines")},
tree_rows AS (
    SELECT {_parse_key_sql("text_a")} AS pk, {_parse_key_sql("text_b")} AS fk, text_c AS location
    FROM node_fields WHERE has_three AND pk IS NOT NULL AND (fk IS NOT NULL OR text_b IS NULL))"""

TREE_LEVELS_CTE = f"""{TREE_ROWS_CTE},
tree_levels AS (
    SELECT *, 0 AS depth FROM tree_rows WHERE fk IS NULL
    UNION ALL
    SELECT r.*, depth + 1
    FROM tree_rows r JOIN (SELECT DISTINCT pk, depth FROM tree_levels) parent ON r.fk = parent.pk)"""
