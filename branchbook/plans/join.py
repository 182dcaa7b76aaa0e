"""The join job: enrich each validated fact with the columns of its node, at any level of the tree.

All levels are joined and written together. If written separately, they would overwrite each other
in every hourly partition they share.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime
from functools import cache, partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from branchbook.errors import InputError
from branchbook.operators.levels import assign_levels
from branchbook.operators.lookup import join_lookup, find_hot_keys
from branchbook.plans.tasks import Input, Step, Task, require_columns
from branchbook.sources.checkpoints import MeasuredFrame
from branchbook.sources.schemas import Columns, has_column
from branchbook.sources.snapshots import open_table
from branchbook.sources.tables import UnpartitionedTable


def check(task: Task) -> None:
    """Check that the inputs are two Parquet tables, facts then tree, that share only the join key ``pk``."""
    task.require_inputs("parquet", ["facts", "tree"])
    facts, tree = task.inputs
    require_columns(facts, "pk", task.hour_column)
    require_columns(tree, "pk", "fk")
    conflicting_columns = [
        name for name, _ in _lookup_columns(tree) if has_column(facts.columns, name)
    ]
    if conflicting_columns:
        raise InputError(
            f"{facts.name} and {tree.name} both declare {', '.join(conflicting_columns)}"
        )


def steps(
    spark: SparkSession, task: Task, run_date: date, finished: Collection[str] = ()
) -> list[Step]:
    """Return the steps that join the source hours in the date range, skipping those in ``finished``.

    Tree traversal and hot key detection run lazily and at most once. Facts are not shuffled as long as the tree
    is small enough to broadcast.
    """
    facts, tree = task.inputs
    source = open_table(spark, facts.path, facts.columns, task.hour_column)
    target = open_table(spark, task.target, joined_columns(task), task.hour_column)
    source_hours = source.hours_in(task.period)
    pending_hours = [hour for hour in source_hours if hour.isoformat() not in finished]
    get_lookup = cache(
        lambda: build_join_lookup(
            UnpartitionedTable(spark, tree.path, tree.columns).read()
        )
    )
    get_hot_keys = cache(lambda: find_hot_keys(source.read_partitions(pending_hours)))

    def join_hours(batch: list[datetime]) -> None:
        joined_df = join_lookup(
            source.read_partitions(batch), get_lookup(), hot_keys=get_hot_keys
        )
        target.overwrite(joined_df, balance=not get_lookup().fits_broadcast)

    if not source_hours:
        return [] if finished else [Step(partial(join_hours, []))]
    batch_size = ceil(len(source_hours) / task.n_steps)
    batches = [
        pending_hours[start : start + batch_size]
        for start in range(0, len(pending_hours), batch_size)
    ]
    return [
        Step(partial(join_hours, batch), [hour.isoformat() for hour in batch])
        for batch in batches
    ]


def joined_columns(task: Task) -> Columns:
    """Return the schema of the task's target table."""
    facts, tree = task.inputs
    return (*facts.columns, *_lookup_columns(tree))


def build_join_lookup(tree: DataFrame) -> MeasuredFrame:
    """Build the lookup table for the fact join: each tree row, without ``fk``, once per level it appears on."""
    return assign_levels(tree).narrow(lambda df: df.drop("fk", "depth"))


def _lookup_columns(tree: Input) -> Columns:
    return [
        (name, data_type)
        for name, data_type in tree.columns
        if name.lower() not in ("pk", "fk")
    ]
