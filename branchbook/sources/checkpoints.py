"""Reliable checkpoints with size metrics, so broadcast decisions are based on measured sizes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from branchbook.session import get_auto_broadcast_threshold, get_broadcast_limit
from branchbook.sources.files import WRITE_OPTIONS
from branchbook.sources.scratch import create_scratch_folder, get_scratch_root


@dataclass(frozen=True)
class MeasuredFrame:
    """A DataFrame with upper bounds on its row count and the byte size of its variable-length data.

    ``figures`` holds additional metrics computed in the same pass.
    """

    rows: DataFrame
    max_rows: int
    variable_bytes: int
    figures: Mapping[str, Any] = field(default_factory=dict)

    @cached_property
    def max_bytes(self) -> int:
        """An upper bound on the uncompressed size."""
        schema = self.rows.schema
        return self.max_rows * _fixed_bytes(schema) + (
            self.variable_bytes if _variable_size_exprs("", schema) else 0
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the data fits on every executor and can be broadcast to avoid shuffling a much larger table."""
        return self.max_bytes <= get_broadcast_limit(self.rows.sparkSession)

    @property
    def is_tiny(self) -> bool:
        """Whether the data is small enough to be worth broadcasting in any join."""
        return (
            self.max_bytes <= get_auto_broadcast_threshold(self.rows.sparkSession)
            and self.fits_broadcast
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame for a join without key skew, adding a broadcast hint only if ``is_tiny``."""
        return F.broadcast(self.rows) if self.is_tiny else self.rows

    def narrow(self, transform: Callable[[DataFrame], DataFrame]) -> MeasuredFrame:
        """Apply a transformation and keep the size bounds. It must not add rows or variable-length data."""
        return MeasuredFrame(transform(self.rows), self.max_rows, self.variable_bytes)

    def select(self, *expressions: str) -> MeasuredFrame:
        """Select or rename columns, or derive numeric columns from them."""
        return self.narrow(lambda rows: rows.selectExpr(*expressions))

    def where(self, condition: str | Column) -> MeasuredFrame:
        """Filter rows by a condition."""
        return self.narrow(lambda rows: rows.where(condition))

    def distinct(self) -> MeasuredFrame:
        """Remove duplicate rows."""
        return self.narrow(lambda rows: rows.distinct())

    def union(self, other: MeasuredFrame) -> MeasuredFrame:
        """Union two frames by column name and sum their size bounds."""
        rows = self.rows.unionByName(other.rows)
        return MeasuredFrame(
            rows,
            self.max_rows + other.max_rows,
            self.variable_bytes + other.variable_bytes,
        )


def checkpoint(rows: DataFrame, **figures: str) -> MeasuredFrame:
    """Checkpoint the rows to shared storage, computing their size and the given SQL aggregates in the same pass."""
    get_scratch_root(rows.sparkSession)
    return _save_with_metrics(rows, figures, lambda observed: observed.checkpoint())


def checkpoint_as_table(rows: DataFrame, **figures: str) -> MeasuredFrame:
    """Like ``checkpoint``, but write a Parquet table for use in iterative self-joins.

    A checkpoint retains the size estimate of its source plan, and joins multiply estimates, so repeated self-joins
    soon leave the planner with estimates millions of digits long. A table resets the estimate to its actual size.
    """

    def save(observed: DataFrame) -> DataFrame:
        path = create_scratch_folder(rows.sparkSession, "table")
        observed.write.mode("append").options(**WRITE_OPTIONS).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    return _save_with_metrics(rows, figures, save)


def measure_size(rows: DataFrame, **figures: str) -> MeasuredFrame:
    """Measure a DataFrame that is cheap to reread, such as a stored table, without materializing a copy."""
    (metrics,) = rows.select(_build_metric_columns(rows, figures)).collect()
    return MeasuredFrame(rows, metrics.n_rows, metrics.variable_bytes, metrics.asDict())


def _save_with_metrics(
    rows: DataFrame, figures: Mapping[str, str], save: Callable[[DataFrame], DataFrame]
) -> MeasuredFrame:
    observation = Observation()
    saved = save(rows.observe(observation, *_build_metric_columns(rows, figures)))
    metrics = observation.get
    return MeasuredFrame(saved, metrics["n_rows"], metrics["variable_bytes"], metrics)


def _build_metric_columns(rows: DataFrame, figures: Mapping[str, str]) -> list[Column]:
    variable_bytes_sql = " + ".join(["0L", *_variable_size_exprs("", rows.schema)])
    size_aggs = {
        "n_rows": "count(*)",
        "variable_bytes": f"coalesce(sum({variable_bytes_sql}), 0)",
    }
    return [
        F.expr(f"{aggregate} AS {name}")
        for name, aggregate in {**size_aggs, **figures}.items()
    ]


def _fixed_bytes(data_type: DataType) -> int:
    """Return the fixed part of a value's in-memory size, in bytes, for the given type."""
    if isinstance(data_type, StructType):
        return 16 + sum(
            _fixed_bytes(struct_field.dataType) for struct_field in data_type
        )
    return 24 if isinstance(data_type, (ArrayType, MapType, DecimalType)) else 8


def _variable_size_exprs(expr: str, data_type: DataType) -> list[str]:
    """Return SQL terms that sum to a value's variable-length size in bytes. An empty ``expr`` means the whole row."""
    if isinstance(data_type, (StringType, BinaryType)):
        return [f"coalesce(octet_length({expr}) + 7, 0)"]
    if isinstance(data_type, StructType):
        prefix = f"{expr}." if expr else ""
        return [
            term
            for struct_field in data_type
            for term in _variable_size_exprs(
                f"{prefix}`{struct_field.name}`", struct_field.dataType
            )
        ]
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _variable_size_exprs(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        terms = [
            f"coalesce(array_size({expr}) * {_fixed_bytes(data_type.elementType)}L, 0)"
        ]
        if element_size_sql := " + ".join(
            _variable_size_exprs("item", data_type.elementType)
        ):
            terms.append(
                f"coalesce(aggregate({expr}, 0L, (so_far, item) -> so_far + {element_size_sql}), 0)"
            )
        return terms
    return []
