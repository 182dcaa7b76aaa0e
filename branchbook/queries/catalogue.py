"""Registry of all queries by name, with their equivalent SQL statements where available."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmodule, isfunction

from pyspark.sql import DataFrame, SparkSession

from branchbook.queries import (
    batch,
    maintenance,
    predictions,
    quality,
    steps,
    streams,
    totals,
    trees,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        batch,
        maintenance,
        quality,
        trees,
        totals,
        streams,
        predictions,
        steps,
    )
    for name, member in vars(module).items()
    if isfunction(member) and getmodule(member) is module and not name.startswith("_")
}

STATEMENTS: dict[str, str] = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(getmodule(query), f"{name.upper()}_SQL", None))
}
