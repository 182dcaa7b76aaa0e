"""Append-only loads, and compaction of the small files they leave in each hourly partition."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.functions.hashes import salt_hash
from branchbook.functions.times import to_utc_date
from branchbook.session import get_shuffle_partitions
from branchbook.sources.checkpoints import checkpoint
from branchbook.sources.tables import PartitionedTable, list_files, create_empty_df

TARGET_FILE_BYTES = 128 << 20
_ROWS_PER_WRITER = 5_000_000


def append_loads(table: PartitionedTable, facts_df: DataFrame) -> None:
    """Append facts in a single write, with separate files per load day. Existing files are not modified."""
    facts_df = facts_df.withColumn("load_day", to_utc_date("load_time"))
    # Give each load day dedicated writer tasks in proportion to its row count. One row per day is safe to broadcast.
    writers_per_day = facts_df.groupBy(F.col("load_day").alias("_day")).agg(
        F.ceil(F.count("*") / _ROWS_PER_WRITER).alias("_n_own")
    )
    writers_per_day = checkpoint(
        writers_per_day.selectExpr("*", "sum(_n_own) OVER (ORDER BY _day) AS _through"),
        n_writers="max(_through)",
    )
    partition_id = (F.col("_through") - 1 - F.pmod(salt_hash(facts_df), "_n_own")).cast(
        "int"
    )
    assigned_df = facts_df.join(
        F.broadcast(writers_per_day.rows), F.expr("load_day <=> _day")
    ).withColumn("_task", partition_id)
    table.append(
        assigned_df.repartitionById(writers_per_day.figures["n_writers"] or 1, "_task")
    )


def files_per_hour(table: PartitionedTable) -> DataFrame:
    """Return ``n_files`` and ``n_bytes`` for each hourly partition. Files are listed but not opened."""
    partition_schema = [(table.partition_column, "TIMESTAMP")]
    empty_df = create_empty_df(table.spark, [*partition_schema, ("length", "BIGINT")])
    files_df = (
        list_files(table.spark, table.path, partition_schema)
        if table.folders()
        else empty_df
    )
    return files_df.groupBy(table.partition_column).agg(
        F.expr("count(*) AS n_files"), F.expr("sum(length) AS n_bytes")
    )


def compact(
    table: PartitionedTable, file_bytes: int = TARGET_FILE_BYTES
) -> list[datetime]:
    """Compact the partitions that have more files than their size requires, and return their hours. Rows are unchanged."""
    table.recover()
    hour_column = table.partition_column
    file_stats_df = files_per_hour(table).selectExpr(
        "*", f"ceil(n_bytes / {file_bytes}) AS n_needed"
    )
    fragmented = checkpoint(
        file_stats_df.where("n_files > n_needed"),
        hours=f"collect_set(`{hour_column}`)",
        n_bytes="sum(n_bytes)",
    )

    def repartition_to_target_size(df: DataFrame) -> DataFrame:
        salted_df = df.join(fragmented.for_join(), hour_column).withColumn(
            "_part", F.pmod(salt_hash(df), "n_needed")
        )
        n_partitions = max(
            get_shuffle_partitions(table.spark),
            fragmented.figures["n_bytes"] // file_bytes,
        )
        return salted_df.repartition(n_partitions, hour_column, "_part")

    hours = sorted(fragmented.figures["hours"])
    table.rewrite(hours, repartition_to_target_size, balance=False)
    return hours
