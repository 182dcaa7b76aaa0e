"""Task definitions for the built-in queries, with tables stored in each query's working directory."""

from __future__ import annotations

from branchbook.functions.times import DateRange
from branchbook.plans.tasks import Input, Task
from branchbook.queries.dataset import HISTORY_RANGE, Dataset
from branchbook.sources.schemas import (
    JOINED_FACT_SCHEMA,
    RAW_FACT_SCHEMA,
    TREE_SCHEMA,
    VALID_FACT_SCHEMA,
)


def build_fact_input(data: Dataset) -> Input:
    """Build the input for the raw fact CSV directory."""
    return Input("facts", "facts", "csv", f"{data.work}/raw/facts", RAW_FACT_SCHEMA)


def build_tree_input(data: Dataset) -> Input:
    """Build the input for the raw tree CSV directory."""
    return Input("tree", "tree", "csv", f"{data.work}/raw/tree", TREE_SCHEMA)


def build_validate_task(
    data: Dataset, *inputs: Input, frequency: str | None = None
) -> Task:
    """Build a task that validates the given inputs."""
    return Task(
        "validate", inputs, f"{data.work}/validated", HISTORY_RANGE, frequency=frequency
    )


def build_join_task(
    data: Dataset, n_steps: int = 1, frequency: str | None = None
) -> Task:
    """Build a task that joins the validated fact and tree tables."""
    fact_input = Input(
        "facts", "facts", "parquet", f"{data.work}/validated/facts", VALID_FACT_SCHEMA
    )
    tree_input = Input(
        "tree", "tree", "parquet", f"{data.work}/validated/tree", TREE_SCHEMA
    )
    return Task(
        "join",
        [fact_input, tree_input],
        f"{data.work}/joined",
        HISTORY_RANGE,
        n_steps=n_steps,
        frequency=frequency,
    )


def build_export_task(data: Dataset, output_name: str, period: DateRange) -> Task:
    """Build a task that exports the joined table for the given date range."""
    joined_input = Input(
        "joined", "facts", "parquet", f"{data.work}/joined", JOINED_FACT_SCHEMA
    )
    return Task("export", [joined_input], f"{data.work}/{output_name}", period)
