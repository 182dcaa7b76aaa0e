"""Schemas declared as (column name, DDL type) pairs. Schema inference is never used."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql.types import StructType

from branchbook.functions.times import HOUR_COLUMN

Columns = Sequence[tuple[str, str]]

RAW_FACT_SCHEMA = (
    ("pk", "BIGINT NOT NULL"),
    ("notional", "FLOAT"),
    ("event_time", "TIMESTAMP NOT NULL"),
)
VALID_FACT_SCHEMA = (*RAW_FACT_SCHEMA, (HOUR_COLUMN, "TIMESTAMP NOT NULL"))
LOADED_FACT_SCHEMA = (*VALID_FACT_SCHEMA, ("load_time", "TIMESTAMP NOT NULL"))
JOINED_FACT_SCHEMA = (*VALID_FACT_SCHEMA, ("location", "STRING"))
TREE_SCHEMA = (("pk", "BIGINT NOT NULL"), ("fk", "BIGINT"), ("location", "STRING"))

_TIMESTAMP_TYPE_PATTERN = re.compile(r"\bTIMESTAMP(_LTZ)?\b", re.IGNORECASE)
_parse_ddl = cache(StructType.fromDDL)


def get_column_names(columns: Columns) -> list[str]:
    """Return the column names in declaration order."""
    return [name for name, _ in columns]


def has_column(columns: Columns, column_name: str) -> bool:
    """Return whether a column is declared, ignoring case."""
    return any(name.lower() == column_name.lower() for name, _ in columns)


def to_struct_type(columns: Columns) -> StructType:
    """Convert declared columns to a Spark schema. All timestamp types become ``TIMESTAMP_NTZ``, interpreted as UTC."""
    return _parse_ddl(
        ", ".join(
            f"`{name}` {_TIMESTAMP_TYPE_PATTERN.sub('TIMESTAMP_NTZ', ddl_type)}"
            for name, ddl_type in columns
        )
    )
