"""Idempotent Parquet sinks that allow a micro-batch to be safely retried after a failure."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from branchbook.sources.checkpoints import checkpoint
from branchbook.sources.files import exists
from branchbook.sources.schemas import Columns
from branchbook.sources.staging import stage_update
from branchbook.sources.tables import (
    PartitionedTable,
    UnpartitionedTable,
    create_empty_df,
)

BATCH_ID_FIELD = ("batch_id", "BIGINT")
BUCKET_FIELD = ("bucket", "INT")


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under one directory.

    Jobs with custom micro-batch writes implement ``process``, which must be idempotent for the latest batch.
    """

    spark: SparkSession
    folder: str

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for the input streams, ready to be started with any trigger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def _table(
        self, name: str, columns: Columns, partition_column: str
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", columns, partition_column
        )

    def _each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.folder}/progress"
        )

    def _appending(
        self, stream: DataFrame, table: PartitionedTable
    ) -> DataStreamWriter:
        """Build a writer that appends each micro-batch to ``table``, using its own checkpoint location."""
        return stream.writeStream.foreachBatch(table.append_once).option(
            "checkpointLocation", f"{table.path}_progress"
        )

    def _merge_batch(
        self,
        table: PartitionedTable,
        updates_df: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by the updates with ``merge(existing_df, updates_df)``."""
        updates = checkpoint(
            updates_df, touched=f"collect_set({table.partition_column})"
        )
        partitions = updates.figures["touched"]
        staging = UnpartitionedTable(
            self.spark, f"{self.folder}/progress/staged", table.columns
        )
        table.overwrite(
            stage_update(
                staging,
                batch_id,
                lambda: merge(table.read_partitions(partitions), updates.rows),
            )
        )

    def _upsert_batch(
        self,
        table: PartitionedTable,
        updates_df: DataFrame,
        batch_id: int,
        keys: list[str],
    ) -> None:
        """Upsert the updates, replacing any existing rows that match on ``keys``."""
        self._merge_batch(
            table,
            updates_df,
            batch_id,
            lambda old, new: old.join(new, keys, "left_anti").unionByName(new),
        )


def read_or_empty(table: PartitionedTable) -> DataFrame:
    """Read the table, or return an empty DataFrame if it does not exist yet."""
    return (
        table.read()
        if exists(table.spark, table.path)
        else create_empty_df(table.spark, table.columns)
    )


def compute_bucket(key_column: str, n_buckets: int) -> Column:
    """Return a ``bucket`` column that hashes the key into one of ``n_buckets`` buckets."""
    return F.expr(f"int(pmod(xxhash64({key_column}), {n_buckets})) AS bucket")
