"""Assertion helpers that compare results on column names, types and rows, including duplicate counts."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from branchbook.queries.dataset import TABLE_SCHEMAS


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return pa.table(connection.sql(query))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order. Floats allow for rounding error in sums; NaN equals NaN."""
    left = sorted(collect_rows(actual), key=_sort_key)
    right = sorted(map(tuple, expected), key=_sort_key)
    for found, wanted in zip(left, right):
        assert len(found) == len(wanted) and all(
            map(_values_equal, found, wanted)
        ), f"{found} != {wanted}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(folder, query)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows_equal(actual, collect_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding error in a sum cannot change which rows are compared."""
    non_float_key = repr([None if isinstance(value, float) else value for value in row])
    return non_float_key, [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
