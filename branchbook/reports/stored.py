"""Reconciliation of a stored hourly table against its expected contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.functions.hashes import checksum
from branchbook.functions.times import HOUR_COLUMN


def audit_hours(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return each hour's row counts and ``status`` in the table: ``current``, ``stale``, ``missing`` or ``surplus``.

    Hours are compared by checksums over the stored columns, which detects changed values without shuffling facts.
    """

    def summarize_by_hour(df: DataFrame, side: str) -> DataFrame:
        aggs = [
            F.expr(f"count(*) AS n_{side}"),
            F.expr(f"{checksum(stored.columns)} AS {side}_checksum"),
        ]
        return df.groupBy(HOUR_COLUMN).agg(*aggs)

    status_sql = """CASE WHEN n_stored IS NULL THEN 'missing' WHEN n_expected IS NULL THEN 'surplus'
                     WHEN stored_checksum = expected_checksum THEN 'current' ELSE 'stale' END AS status"""
    comparison = summarize_by_hour(stored, "stored").join(
        summarize_by_hour(expected, "expected"), HOUR_COLUMN, "full"
    )
    return comparison.selectExpr(
        HOUR_COLUMN,
        "coalesce(n_stored, 0) AS n_stored",
        "coalesce(n_expected, 0) AS n_expected",
        status_sql,
    )
