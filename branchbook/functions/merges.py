"""Partial aggregates that can be merged in any order and over any number of stages."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each metric column to the function that merges its partial aggregates, such as ``F.sum`` or ``F.max``.
MergeAggregations = Mapping[str, Callable[[str], Column]]

SUM_AGGREGATIONS: MergeAggregations = {"n_rows": F.sum, "total": F.sum}


def merge_aggregates(
    df: DataFrame, group_columns: Sequence[str], aggregations: MergeAggregations
) -> DataFrame:
    """Merge partial aggregates into one row per group, preserving the metric column names."""
    return df.groupBy(*group_columns).agg(
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    )
