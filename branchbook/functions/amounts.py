"""Aggregations over ``notional``. Null, NaN and infinite amounts are included in row counts but not in totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FINITE_NOTIONAL_SQL = "IF(abs(notional) < double('inf'), notional, NULL)"


def finite_notional() -> Column:
    """Return ``notional`` if it is finite, otherwise null."""
    return F.expr(_FINITE_NOTIONAL_SQL)


def count_and_total_aggs() -> list[Column]:
    """Return the aggregations that compute ``n_rows`` and ``total`` for a group of facts."""
    return [
        F.expr("count(*) AS n_rows"),
        F.expr(f"coalesce(sum(double({_FINITE_NOTIONAL_SQL})), 0D) AS total"),
    ]


def merged_count_and_total_aggs() -> list[Column]:
    """Return the aggregations that sum partial ``n_rows`` and ``total`` values, defaulting to 0."""
    return [
        F.expr("coalesce(sum(n_rows), 0L) AS n_rows"),
        F.expr("coalesce(sum(total), 0D) AS total"),
    ]
