"""The hourly run: incrementally update a task list's tables to match a full rebuild from the landing directories.

A run reads only new or changed fact files, and writes only the hours affected by those files, by facts that are no
longer future-dated or by tree changes. The hourly tables are snapshot tables. Each commits its data together with its
lineage metadata, so the next run recovers from a failure at any point, and exports can run at any time.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.functions.hashes import checksum
from branchbook.operators.lookup import join_lookup
from branchbook.operators.rules import is_not_future, validate
from branchbook.plans.join import build_join_lookup, joined_columns
from branchbook.plans.refresh import (
    find_changed_keys,
    find_affected_hours,
    rejoin_hours,
)
from branchbook.plans.runner import validate_tasks, run_tasks
from branchbook.plans.tasks import Input, Task
from branchbook.plans.validate import get_validated_columns
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint, measure_size
from branchbook.sources.files import exists, make_folder
from branchbook.sources.lines import parse_lines, read_named_lines
from branchbook.sources.schemas import has_column
from branchbook.sources.snapshots import SnapshotTable, open_table
from branchbook.sources.tables import UnpartitionedTable, list_files

_FILE_COLUMN = "source_file"
_MANIFEST_COLUMNS = (
    (_FILE_COLUMN, "STRING"),
    ("length", "BIGINT"),
    ("modified", "BIGINT"),
    ("hours", "ARRAY<TIMESTAMP>"),
)

_log = logging.getLogger(__name__)


def publish(spark: SparkSession, tasks: Sequence[Task], run_time: datetime) -> None:
    """Validate all tasks, then run them in order. Hourly tasks are refreshed on every call; the others run only once."""
    validate_tasks(tasks)
    for task in tasks:
        if task.frequency is None:
            if not exists(spark, marker := f"{task.target}/_ran/{task.digest()}"):
                run_tasks(spark, [task], run_time.date())
                make_folder(spark, marker)
        elif task.job == "validate":
            feeds = [
                source
                for source in task.inputs
                if has_column(source.columns, "event_time")
            ]
            for feed in feeds:
                sync_feed_table(spark, task, feed, run_time.date())
            if full_refresh_inputs := [
                source for source in task.inputs if source not in feeds
            ]:
                run_tasks(
                    spark, [replace(task, inputs=full_refresh_inputs)], run_time.date()
                )
        elif task.job == "join":
            sync_join_target(spark, task)
        else:
            run_tasks(spark, [task], run_time.date())


def sync_feed_table(
    spark: SparkSession, task: Task, feed: Input, run_date: date
) -> list[datetime]:
    """Sync a feed's validated table with its landing directory, and return the rebuilt hours.

    A manifest records each file's length and modification time, so changes are detected regardless of file age. Every
    row records its source file: redelivering a file replaces its rows, and deleting it removes them. Valid but
    future-dated facts are deferred in a side table. A changed task definition, an earlier run date or a write by
    another job triggers a full rebuild.
    """
    columns = (
        *get_validated_columns(feed.columns, task.hour_column),
        (_FILE_COLUMN, "STRING"),
    )
    table = SnapshotTable(
        spark, f"{task.target}/{feed.name}", columns, task.hour_column
    )
    version = table.latest_version()
    prev_metadata = table.notes()
    metadata = {
        "task": task.digest(),
        "version": version + 1,
        "run_date": run_date.isoformat(),
    }
    is_last_writer = (
        prev_metadata.get("task") == metadata["task"]
        and prev_metadata["version"] == version
    )
    is_incremental = (
        is_last_writer and prev_metadata["run_date"] <= metadata["run_date"]
    )
    base_snapshot = table.pinned(version if is_incremental else 0)

    manifest_df = base_snapshot.side_table("ledger", _MANIFEST_COLUMNS)
    changed_files = _find_changed_files(list_files(spark, feed.path), manifest_df)
    if (
        is_incremental
        and not changed_files.max_rows
        and prev_metadata["run_date"] == metadata["run_date"]
    ):
        return []

    def exclude_changed_files(df: DataFrame) -> DataFrame:
        return join_lookup(
            df, changed_files.select(_FILE_COLUMN), [_FILE_COLUMN], "left_anti"
        )

    lines_df = read_named_lines(
        spark, feed.path, changed_files.figures["to_read"]
    ).withColumnRenamed("file_name", _FILE_COLUMN)
    incoming_df = validate(
        parse_lines(lines_df, feed.columns),
        feed.columns,
        date.max,
        task.period,
        task.hour_column,
    )
    pending = incoming_df.unionByName(
        exclude_changed_files(base_snapshot.side_table("held", columns))
    )
    pending = checkpoint(
        pending.withColumn("_is_due", is_not_future(pending, feed.columns, run_date)),
        hours=f"collect_set(IF(_is_due, `{task.hour_column}`, NULL))",
    )
    hours = sorted(
        {
            *pending.figures["hours"],
            *(
                changed_files.figures["old_hours"]
                if is_incremental
                else table.folders()
            ),
        }
    )
    ready_df = pending.rows.where("_is_due").drop("_is_due")
    file_hours_df = pending.rows.groupBy(_FILE_COLUMN).agg(
        F.collect_set(task.hour_column).alias("hours")
    )
    manifest_updates_df = (
        changed_files.rows.where("length IS NOT NULL")
        .drop("hours")
        .join(file_hours_df, _FILE_COLUMN, "left")
    )
    table.commit(
        hours,
        exclude_changed_files(base_snapshot.read_partitions(hours)).unionByName(
            ready_df
        ),
        notes=metadata,
        ledger=exclude_changed_files(manifest_df).unionByName(manifest_updates_df),
        held=pending.rows.where("NOT _is_due").drop("_is_due"),
    )
    _log.info(
        "%s: %d files changed, %d hours rebuilt",
        feed.name,
        changed_files.max_rows,
        len(hours),
    )
    return hours


def _find_changed_files(listing_df: DataFrame, manifest_df: DataFrame) -> MeasuredFrame:
    """Return new, modified and deleted files with their current ``length`` and ``modified`` and previous ``hours``."""
    known_files_df = manifest_df.selectExpr(
        _FILE_COLUMN, "struct(length, modified) AS known", "hours"
    )
    joined_df = listing_df.withColumnRenamed("file_name", _FILE_COLUMN).join(
        known_files_df, _FILE_COLUMN, "full"
    )
    return checkpoint(
        joined_df.where("NOT struct(length, modified) <=> known").drop("known"),
        to_read=f"collect_list(IF(length IS NULL, NULL, {_FILE_COLUMN}))",
        old_hours="array_distinct(flatten(collect_list(hours)))",
    )


def sync_join_target(spark: SparkSession, task: Task) -> list[datetime]:
    """Sync a join task's target table with its inputs, and return the rebuilt hours.

    An hour is rebuilt if its fact partition was replaced since the last run, or if it contains a key whose lookup rows
    changed. An unchanged tree is not traversed again. A non-snapshot fact table has no change history, so
    all of its hours are joined.
    """
    facts, tree = task.inputs
    source = open_table(spark, facts.path, facts.columns, task.hour_column)
    target = SnapshotTable(spark, task.target, joined_columns(task), task.hour_column)
    nodes_df = UnpartitionedTable(spark, tree.path, tree.columns).read()
    ((tree_checksum,),) = nodes_df.selectExpr(checksum(nodes_df.columns)).collect()
    metadata = {"task": task.digest(), "tree": str(tree_checksum)}
    prev_metadata = target.notes()
    if isinstance(source, SnapshotTable):
        source = source.pinned()
        metadata["facts"] = source.version
    is_incremental = (
        prev_metadata.get("task") == metadata["task"]
        and "facts" in metadata
        and "facts" in prev_metadata
    )
    if is_incremental and metadata.items() <= prev_metadata.items():
        return []

    source_hours = source.hours_in(task.period)
    changed_keys = None
    if not is_incremental:
        lookup = build_join_lookup(nodes_df)
        hours = {*source_hours, *target.folders()}
    else:
        changed_partitions = (
            source.folders().items()
            ^ source.pinned(prev_metadata["facts"]).folders().items()
        )
        hours = {hour for hour, _ in changed_partitions if hour in task.period}
        lookup_columns = [
            column for column in tree.columns if column[0].lower() != "fk"
        ]
        lookup = prev_lookup = measure_size(target.side_table("places", lookup_columns))
        if prev_metadata["tree"] != metadata["tree"]:
            lookup = build_join_lookup(nodes_df)
            changed_keys = find_changed_keys(prev_lookup, lookup)
            unchanged_facts_df = source.read_partitions(set(source_hours) - hours)
            hours.update(
                find_affected_hours(unchanged_facts_df, changed_keys, task.hour_column)
            )

    joined_df = rejoin_hours(
        target, source, hours & set(source_hours), lookup, changed_keys
    )
    side_tables = (
        {}
        if is_incremental and prev_metadata["tree"] == metadata["tree"]
        else {"places": lookup.rows}
    )
    target.commit(hours, joined_df, balance=False, notes=metadata, **side_tables)
    _log.info("%s: %d hours joined", task.target, len(hours))
    return sorted(hours)
