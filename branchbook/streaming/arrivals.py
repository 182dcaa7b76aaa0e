"""File source streams and utilities for replaying an archived table as a stream."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from branchbook.functions.times import timestamp_sql
from branchbook.sources.files import WRITE_OPTIONS, exists, make_folder, move
from branchbook.sources.tables import balanced_writes


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, limiting each micro-batch to about ``max_bytes`` if given."""
    rate_limit_options = {} if max_bytes is None else {"maxBytesPerTrigger": max_bytes}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **rate_limit_options)
        .parquet(path)
    )


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Start the streaming queries from their checkpoints, process all available data, and stop."""
    queries = []
    try:
        with balanced_writes(spark):
            queries.extend(
                writer.trigger(availableNow=True).start() for writer in writers
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class Replay:
    """Replays an archived table by splitting it on arrival time and moving one batch at a time into ``inbox``."""

    spark: SparkSession
    folder: str
    schema: StructType

    @classmethod
    def prepare(
        cls, df: DataFrame, time_column: str, cutoffs: Sequence[datetime], folder: str
    ) -> Replay:
        """Write one ``wave`` partition per batch. Cutoffs are inclusive upper bounds; the last batch holds the rest."""
        batch_index_sql = " + ".join(
            [
                "0",
                *[
                    f"int({time_column} > {timestamp_sql(cutoff)})"
                    for cutoff in cutoffs
                ],
            ]
        )
        writer = df.selectExpr("*", f"{batch_index_sql} AS wave").write.partitionBy(
            "wave"
        )
        writer.options(**WRITE_OPTIONS).parquet(f"{folder}/waves")
        make_folder(df.sparkSession, f"{folder}/inbox")
        return cls(df.sparkSession, folder, df.schema)

    @property
    def inbox(self) -> str:
        return f"{self.folder}/inbox"

    def deliver(self, batch_index: int) -> DataFrame:
        """Move a batch (numbered from 0) into ``inbox`` in one step and return a stream over that directory."""
        source_path = f"{self.folder}/waves/wave={batch_index}"
        if exists(self.spark, source_path):
            move(self.spark, source_path, f"{self.inbox}/{batch_index}")
        return read_file_stream(self.spark, self.inbox, self.schema)

    def delivered(self) -> DataFrame:
        """Read all rows delivered so far."""
        return self.spark.read.schema(self.schema).parquet(
            self.inbox, recursiveFileLookup="true"
        )
