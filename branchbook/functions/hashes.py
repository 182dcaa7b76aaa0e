"""Row hashes and aggregate checksums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str], seed: int = 0) -> str:
    """Return SQL that hashes the columns. Spark's hash skips nulls, so null flags are added to avoid collisions."""
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return f"xxhash64({seed}L, {hash_inputs})"


def checksum(columns: Sequence[str]) -> str:
    """Return SQL for an order-independent checksum of a group of rows, including duplicates."""
    return f"coalesce(sum(CAST({row_hash(columns)} AS DECIMAL(28))), 0)"


def salt_hash(df: DataFrame) -> Column:
    """Return a uniformly distributed hash for salting.

    Including the partition ID spreads even exact duplicates. Unlike a random number, the hash is
    deterministic across task retries, so no rows are lost or duplicated.
    """
    return F.xxhash64(F.spark_partition_id(), *df.columns)
