"""Queries that run the three batch jobs: raw CSV validation, the join, and user exports."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.functions.times import HOUR_COLUMN, DateRange, timestamp_lit
from branchbook.plans.export import export_requests
from branchbook.plans.hourly import publish
from branchbook.plans.runner import run_tasks
from branchbook.plans.tasks import Input, Task
from branchbook.plans.validate import write_valid_rows
from branchbook.queries import shared_sql as sql
from branchbook.queries.dataset import HISTORY_RANGE, RUN_DATE, Dataset
from branchbook.queries.tasks import (
    build_export_task,
    build_fact_input,
    build_join_task,
    build_tree_input,
    build_validate_task,
)
from branchbook.session import run_concurrently
from branchbook.sources.checkpoints import checkpoint
from branchbook.sources.exports import read_export
from branchbook.sources.lines import write_lines
from branchbook.sources.schemas import (
    JOINED_FACT_SCHEMA,
    RAW_FACT_SCHEMA,
    TREE_SCHEMA,
    VALID_FACT_SCHEMA,
)
from branchbook.sources.snapshots import SnapshotTable

EXPORT_RANGES = (
    DateRange(date(2010, 1, 7), date(2010, 1, 8)),
    DateRange(date(2010, 3, 10), date(2010, 3, 11)),
    HISTORY_RANGE,
)
RUN_TIMES = (datetime(2024, 2, 8, 23), datetime(2024, 2, 9, 0), datetime(2024, 2, 9, 1))


def _fact_input(dataset: Dataset) -> Input:
    write_lines(dataset["fact_lines"], build_fact_input(dataset).path)
    return build_fact_input(dataset)


def _tree_input(dataset: Dataset) -> Input:
    write_lines(dataset["node_lines"], build_tree_input(dataset).path)
    return build_tree_input(dataset)


def _build_export_task(dataset: Dataset, run_id: int) -> Task:
    return build_export_task(dataset, f"exports/run_id={run_id}", EXPORT_RANGES[run_id])


def validate_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw fact files and return the hour-partitioned output table."""
    dataset = Dataset(spark, folder)
    run_tasks(spark, [build_validate_task(dataset, _fact_input(dataset))], RUN_DATE)
    return dataset.hourly_table("validated/facts", VALID_FACT_SCHEMA).read()


VALIDATE_FACTS_SQL = f"WITH {sql.FACT_LINES_CTE} SELECT pk, notional, event_time, partition_time FROM valid_lines"


def validate_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the raw tree file and return the fully overwritten output table."""
    dataset = Dataset(spark, folder)
    run_tasks(spark, [build_validate_task(dataset, _tree_input(dataset))], RUN_DATE)
    return dataset.whole_table("validated/tree", TREE_SCHEMA).read()


VALIDATE_TREE_SQL = f"WITH {sql.TREE_ROWS_CTE} SELECT * FROM tree_rows"


def validate_declared_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Validate typed facts against a schema with a non-nullable ``notional`` and two timestamp columns."""
    dataset = Dataset(spark, folder)
    schema = [
        ("pk", "BIGINT NOT NULL"),
        ("notional", "FLOAT not null"),
        ("event_time", "TIMESTAMP"),
        ("load_time", "TIMESTAMP"),
    ]
    return write_valid_rows(
        dataset["facts"],
        schema,
        f"{dataset.work}/validated",
        RUN_DATE,
        HISTORY_RANGE,
        HOUR_COLUMN,
    ).read()


VALIDATE_DECLARED_SCHEMA_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT pk, notional, event_time, load_time, partition_time
FROM clean WHERE notional IS NOT NULL AND load_time <= TIMESTAMP '2024-02-10'"""


def attach_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the validated facts and tree, run the join job, and return the hour-partitioned joined table."""
    dataset = Dataset(spark, folder)
    run_concurrently(
        spark,
        partial(
            write_valid_rows,
            dataset["facts"],
            RAW_FACT_SCHEMA,
            f"{dataset.work}/validated/facts",
            RUN_DATE,
            HISTORY_RANGE,
        ),
        partial(
            write_valid_rows,
            dataset["nodes"],
            TREE_SCHEMA,
            f"{dataset.work}/validated/tree",
            RUN_DATE,
            HISTORY_RANGE,
        ),
    )
    run_tasks(spark, [build_join_task(dataset)], RUN_DATE)
    return dataset.hourly_table("joined", JOINED_FACT_SCHEMA).read()


ATTACH_LOCATIONS_SQL = (
    f"WITH RECURSIVE {sql.JOINED_CTE} SELECT {sql.JOINED_COLUMNS} FROM joined"
)


def retrieve_range(spark: SparkSession, folder: str) -> DataFrame:
    """Export one day from the stored joined table and read the CSV back."""
    dataset = Dataset(spark, folder)
    dataset.store_joined(dataset.places())
    task = _build_export_task(dataset, 0)
    run_tasks(spark, [task], RUN_DATE)
    return read_export(spark, task.target, JOINED_FACT_SCHEMA)


RETRIEVE_RANGE_SQL = f"""
WITH RECURSIVE {sql.JOINED_CTE}
SELECT {sql.EXPORTED_COLUMNS} FROM joined WHERE partition_time BETWEEN '2010-01-07' AND '2010-01-08'"""


def raw_to_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end on the raw files and read back its three exports, identified by ``run_id``."""
    dataset = Dataset(spark, folder)
    export_tasks = [
        _build_export_task(dataset, run_id) for run_id in range(len(EXPORT_RANGES))
    ]
    run_tasks(
        spark,
        [
            build_validate_task(dataset, _fact_input(dataset), _tree_input(dataset)),
            build_join_task(dataset),
            *export_tasks,
        ],
        RUN_DATE,
    )
    return read_export(
        spark, f"{dataset.work}/exports", [("run_id", "INT"), *JOINED_FACT_SCHEMA]
    )


RAW_TO_EXPORT_SQL = f"""
WITH RECURSIVE {sql.FACT_LINES_CTE}, {sql.TREE_LEVELS_CTE}
SELECT run_id, {sql.EXPORTED_COLUMNS}
FROM valid_lines JOIN tree_levels USING (pk)
JOIN (VALUES (0, '2010-01-07', '2010-01-08'), (1, '2010-03-10', '2010-03-11'), (2, '2010-01-01', '2024-02-10'))
    AS exports (run_id, from_date, to_date) ON {sql.IN_REQUEST}"""


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a run after half the joined partitions are written, resume it, and return the joined table."""
    dataset = Dataset(spark, folder)
    tasks = [
        build_validate_task(dataset, _fact_input(dataset), _tree_input(dataset)),
        build_join_task(dataset, n_steps=2),
    ]
    run_tasks(spark, tasks, RUN_DATE, progress=f"{dataset.work}/progress", max_steps=2)
    run_tasks(spark, tasks, RUN_DATE, progress=f"{dataset.work}/progress")
    return dataset.hourly_table("joined", JOINED_FACT_SCHEMA).read()


RESUME_AFTER_STOP_SQL = f"""
WITH RECURSIVE {sql.FACT_LINES_CTE}, {sql.TREE_LEVELS_CTE}
SELECT {sql.JOINED_COLUMNS} FROM valid_lines JOIN tree_levels USING (pk)"""


def hourly_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Execute three hourly runs spanning midnight and return the row counts per partition after each run."""
    dataset = Dataset(spark, folder)
    fact_input = build_fact_input(dataset)
    join_task = build_join_task(dataset, frequency="hourly")
    tasks = [
        build_validate_task(
            dataset, fact_input, _tree_input(dataset), frequency="hourly"
        ),
        join_task,
    ]
    validated_table, joined_table = (
        SnapshotTable(spark, path, VALID_FACT_SCHEMA)
        for path in (join_task.inputs[0].path, join_task.target)
    )
    counts = []
    for previous_run_time, run_time in pairwise([datetime.min, *RUN_TIMES]):
        is_new = (F.col("load_time") > timestamp_lit(previous_run_time)) & (
            F.col("load_time") <= timestamp_lit(run_time)
        )
        write_lines(dataset["fact_lines"].where(is_new), fact_input.path)
        publish(spark, tasks, run_time)
        combined_df = (
            validated_table.read()
            .selectExpr(HOUR_COLUMN, "false AS is_joined")
            .union(joined_table.read().selectExpr(HOUR_COLUMN, "true"))
        )
        hourly_counts = combined_df.groupBy(
            timestamp_lit(run_time).alias("run_time"), HOUR_COLUMN
        ).agg(
            F.expr("count_if(NOT is_joined) AS n_validated"),
            F.expr("count_if(is_joined) AS n_joined"),
        )
        counts.append(checkpoint(hourly_counts).rows)
    return reduce(DataFrame.union, counts)


HOURLY_RERUN_SQL = f"""
WITH RECURSIVE {sql.FACT_LINES_CTE}, {sql.TREE_LEVELS_CTE}
SELECT run_time, partition_time, count(DISTINCT line_id) AS n_validated, count(depth) AS n_joined
FROM generate_series(TIMESTAMP '2024-02-08 23:00', TIMESTAMP '2024-02-09 01:00', INTERVAL 1 HOUR) AS runs (run_time)
JOIN valid_lines ON load_time <= run_time AND event_time <= date_trunc('day', run_time)
LEFT JOIN tree_levels USING (pk)
GROUP BY ALL"""


def serve_export_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Export each user request from the joined table to its own directory, and read all exports back."""
    dataset = Dataset(spark, folder)
    export_requests(
        dataset.store_joined(dataset.places()),
        HISTORY_RANGE,
        dataset["export_requests"],
        f"{dataset.work}/exports",
    )
    return read_export(
        spark,
        f"{dataset.work}/exports",
        [("request_id", "BIGINT"), *JOINED_FACT_SCHEMA],
    )


SERVE_EXPORT_REQUESTS_SQL = f"""
WITH RECURSIVE {sql.JOINED_CTE}
SELECT request_id, {sql.EXPORTED_COLUMNS} FROM joined JOIN export_requests ON {sql.IN_REQUEST}"""
