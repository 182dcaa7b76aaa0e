"""Range joins between many date ranges and hourly metrics, implemented as equi-joins.

A request runs from one midnight through another, inclusive, so each day has two *slots*: the midnight
hour and the rest of the day. Slots are grouped into blocks of 1, 32, 1024, ... slots. Any range is
the disjoint union of a few blocks, so a request joins to a bounded number of rows regardless of its
length. This also avoids subtracting aggregates, which loses precision and is impossible for sketches.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchbook.functions.merges import MergeAggregations, merge_aggregates
from branchbook.functions.times import HOUR_COLUMN, DateRange
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import checkpoint

_BLOCK_GROWTH = 32
_BLOCK_KEY = ["_size", "_block"]


def hour_to_slot(hour_column: str, period: DateRange) -> Column:
    """Return the ``slot`` index of an hour, relative to the start of the period."""
    day_offset = f"datediff(`{hour_column}`, DATE '{period.from_date}')"
    return F.expr(f"2 * {day_offset} + IF(hour(`{hour_column}`) = 0, 0, 1) AS slot")


def aggregate_over_ranges(
    requests_df: DataFrame,
    metrics_df: DataFrame,
    merges: MergeAggregations,
    period: DateRange,
    on: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the metrics over the slots each distinct request covers. Metrics are null if no rows match.

    Requests must have ``from_date`` and ``to_date``, and metrics must have a ``slot`` within the period.
    The ``on`` columns are additional join keys between requests and metrics.
    """
    block_metrics = checkpoint(
        merge_aggregates(
            _expand_slots_to_blocks(metrics_df, period), [*on, *_BLOCK_KEY], merges
        )
    )
    joined_df = join_lookup(
        _split_ranges_into_blocks(requests_df, period),
        block_metrics,
        [*on, *_BLOCK_KEY],
        "left",
    )
    return merge_aggregates(joined_df, requests_df.columns, merges)


def join_covered_hours(
    requests_df: DataFrame, hours_df: DataFrame, period: DateRange
) -> DataFrame:
    """Join each request to the given hours of the period that fall within its date range."""
    blocks_df = _expand_slots_to_blocks(
        hours_df.select(HOUR_COLUMN, hour_to_slot(HOUR_COLUMN, period)), period
    )
    return (
        _split_ranges_into_blocks(requests_df, period)
        .join(blocks_df, _BLOCK_KEY)
        .select(*requests_df.columns, HOUR_COLUMN)
    )


def _n_slots(period: DateRange) -> int:
    return max(2 * (period.to_date - period.from_date).days + 1, 1)


def _explode_block_sizes(period: DateRange) -> str:
    sizes = takewhile(
        lambda size: size <= _n_slots(period),
        (_BLOCK_GROWTH**level for level in count()),
    )
    return f"explode(array({', '.join(map(str, sizes))})) AS _size"


def _expand_slots_to_blocks(df: DataFrame, period: DateRange) -> DataFrame:
    """Explode each row into one row per block size, with the block that contains its slot."""
    return df.selectExpr("*", _explode_block_sizes(period)).selectExpr(
        "*", "slot DIV _size AS _block"
    )


def _split_ranges_into_blocks(requests_df: DataFrame, period: DateRange) -> DataFrame:
    """Split each request's range into the largest blocks that fit. ``_block`` is null for unused block sizes."""

    def range_sql(start: str, stop: str) -> str:
        return f"IF({start} < {stop}, sequence({start}, {stop} - 1), array())"

    start_slot = f"greatest(2 * datediff(from_date, DATE '{period.from_date}'), 0)"
    stop_slot = f"least(2 * datediff(to_date, DATE '{period.from_date}') + 1, {_n_slots(period)})"
    boundary_blocks = f"concat({range_sql('_start', '_inner_start')}, {range_sql('_inner_stop', '_stop')})"
    return (
        requests_df.selectExpr("*", _explode_block_sizes(period))
        .selectExpr(
            "*",
            f"({start_slot} + _size - 1) DIV _size AS _start",
            f"IF(from_date <= to_date, {stop_slot}, 0) DIV _size AS _stop",
        )
        .selectExpr(
            "*",
            f"_start + pmod(-_start, {_BLOCK_GROWTH}) AS _inner_start",
            f"_stop - pmod(_stop, {_BLOCK_GROWTH}) AS _inner_stop",
        )
        .selectExpr(
            *requests_df.columns,
            "_size",
            f"explode_outer(IF(_inner_start < _inner_stop, {boundary_blocks}, {range_sql('_start', '_stop')})) AS _block",
        )
    )
