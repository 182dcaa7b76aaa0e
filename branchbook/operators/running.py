"""Running sums and maxima over groups too large for one task.

A window function would sort an entire group in one task. Instead, rows are range-partitioned into evenly sized blocks
and aggregated within each block. When a group spans blocks, its result is carried over from one block to the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchbook.sources.checkpoints import checkpoint


def with_running_sum(
    df: DataFrame, output_column: str, value: str, group: str, order: str
) -> DataFrame:
    """Add the running sum of ``value`` per group. ``order`` must be unique within a group."""
    return _with_running_aggregate(
        df,
        output_column,
        value,
        group,
        order,
        F.sum,
        lambda local_sum, offset: local_sum + F.zeroifnull(offset),
    )


def with_running_max(
    df: DataFrame, output_column: str, value: str, group: str, order: str
) -> DataFrame:
    """Add the running maximum of ``value`` per group. It is null until the group's first non-null value."""
    return _with_running_aggregate(
        df, output_column, value, group, order, F.max, F.greatest
    )


def _with_running_aggregate(
    df: DataFrame,
    output_column: str,
    value: str,
    group: str,
    order: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    blocks_df = checkpoint(
        df.repartitionByRange(group, order).withColumn("_block", F.spark_partition_id())
    ).rows
    preceding_blocks_window = (
        Window.partitionBy("_group")
        .orderBy("_into")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first group in a block can continue from an earlier block, so this has at most one row per block.
    carryover_df = (
        blocks_df.groupBy(F.col(group).alias("_group"), F.col("_block").alias("_into"))
        .agg(aggregate(value).alias("_own"))
        .select(
            "_group",
            "_into",
            aggregate("_own").over(preceding_blocks_window).alias("_carried"),
        )
        .where("_carried IS NOT NULL")
    )
    block_window = (
        Window.partitionBy(group, "_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks_df.join(
        F.broadcast(carryover_df),
        F.expr(f"_block = _into AND `{group}` <=> _group"),
        "left",
    ).select(
        *df.columns,
        combine(aggregate(value).over(block_window), F.col("_carried")).alias(
            output_column
        ),
    )
