"""Path-based Parquet tables, read with an explicit schema."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchbook.functions.times import HOUR_COLUMN, DateRange
from branchbook.session import override_settings
from branchbook.sources.files import (
    WRITE_OPTIONS,
    exists,
    list_names,
    make_folder,
    move,
)
from branchbook.sources.schemas import Columns, get_column_names, to_struct_type

PartitionValue = datetime | date | int

# Parsers for the partition value in a directory name, keyed by column type.
_FOLDER_VALUES = {
    "timestamp_ntz": datetime.fromisoformat,
    "date": date.fromisoformat,
    "int": int,
    "bigint": int,
}
_LISTING = "path STRING, modificationTime TIMESTAMP_LTZ, length BIGINT, content BINARY"


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the declared columns."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in to_struct_type(columns)
    ]
    return spark.sql(f"SELECT {', '.join(nulls)} WHERE false")


def create_hours_df(spark: SparkSession, hours: Collection[datetime]) -> DataFrame:
    """Create a DataFrame with one row per given hour, using a single string literal to keep the query plan small."""
    if not hours:
        return create_empty_df(spark, [(HOUR_COLUMN, "TIMESTAMP")])
    hour_strings = F.split(F.lit(",".join(hour.isoformat() for hour in hours)), ",")
    return spark.sql("SELECT 1").select(
        F.explode(hour_strings.cast("ARRAY<TIMESTAMP_NTZ>")).alias(HOUR_COLUMN)
    )


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Columns,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the declared columns, in order, from the files under the given paths."""
    if not paths:
        return create_empty_df(spark, columns)
    with _limit_listing_parallelism(spark):
        df = spark.read.load(
            list(paths), file_format, to_struct_type(columns), **options
        )
    return df.selectExpr(*[f"`{name}`" for name in get_column_names(columns)])


def list_files(
    spark: SparkSession, path: str, folder_columns: Columns = ()
) -> DataFrame:
    """List ``file_name``, ``length``, ``modified`` and partition columns of non-empty files without opening them."""
    schema = StructType(
        [
            *StructType.fromDDL(_LISTING),
            *(to_struct_type(folder_columns) if folder_columns else []),
        ]
    )
    with _limit_listing_parallelism(spark):
        files_df = spark.read.load(path, "binaryFile", schema)
    modified_micros = F.unix_micros("modificationTime").alias("modified")
    return files_df.select(
        "_metadata.file_name",
        "length",
        modified_micros,
        *get_column_names(folder_columns),
    )


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap partition discovery tasks. By default, Spark starts one per directory regardless of the core count."""
    n_tasks = str(spark.sparkContext.defaultParallelism)
    return override_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks}
    )


def balanced_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to spread even small writes over all cores, as file creation dominates their cost."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.files.openCostInBytes": "128k",
    }
    return override_settings(spark, settings)


@contextmanager
def partitioned_writer(
    rows: DataFrame, *folders: str, balance: bool = True
) -> Iterator[DataFrameWriter]:
    """Yield a dynamic partition overwrite writer, partitioned by the columns in ``folders``.

    Rebalancing writes one file per small partition and splits large partitions across tasks by size. Rows read
    without a shuffle from a table with the same partitioning already have this layout and can use ``balance=False``.
    """
    with balanced_writes(rows.sparkSession):
        writer = (rows.hint("rebalance", *folders) if balance else rows).write
        yield writer.partitionBy(*folders).mode("overwrite").options(
            partitionOverwriteMode="dynamic", **WRITE_OPTIONS
        )


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as hours or delivery times."""
    return sorted(value for (value,) in rows.select(column).distinct().collect())


@dataclass(frozen=True)
class UnpartitionedTable:
    """An unpartitioned table that is fully overwritten on every write."""

    spark: SparkSession
    path: str
    columns: Columns

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return read_files(self.spark, [self.path], self.columns)

    def replace(self, rows: DataFrame) -> None:
        rows.select(get_column_names(self.columns)).write.mode("overwrite").options(
            **WRITE_OPTIONS
        ).parquet(self.path)


@dataclass(frozen=True)
class Table(ABC):
    """A table partitioned by one column, by default the event hour. Concurrent writers are not supported.

    Partition reads list files only in the requested directories, so their cost does not grow with table history.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_column: str = HOUR_COLUMN

    @abstractmethod
    def folders(self) -> dict[PartitionValue, str]:
        """Return the path of each existing partition, keyed by partition value."""

    @abstractmethod
    def read_partitions(self, partitions: Collection[PartitionValue]) -> DataFrame:
        """Read the given partitions, skipping any that do not exist."""

    @abstractmethod
    def rebuild(
        self,
        partitions: Collection[PartitionValue],
        rows: DataFrame,
        balance: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop any of ``partitions`` that receive no rows."""

    @abstractmethod
    def rewrite(
        self,
        partitions: Collection[PartitionValue],
        transform: Callable[[DataFrame], DataFrame],
        balance: bool = True,
    ) -> None:
        """Rewrite partitions by applying ``transform`` to their rows, with no data loss if interrupted."""

    @abstractmethod
    def append_once(self, rows: DataFrame, name: str | int) -> None:
        """Append rows. Retrying the latest append with the same ``name`` completes it without adding duplicates."""

    def recover(self) -> None:
        """Complete an interrupted write. Called at the start of every write."""

    def pinned(self) -> Table:
        """Return a snapshot isolated from later writes, or the table itself if it does not support snapshots."""
        return self

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.read_partitions(self.folders())

    def hours_in(self, period: DateRange) -> list[datetime]:
        """List the existing hourly partitions in a date range. The table must exist."""
        if not exists(self.spark, self.path):
            raise FileNotFoundError(f"no table at {self.path}")
        return sorted(hour for hour in self.folders() if hour in period)

    def read_range(self, period: DateRange) -> DataFrame:
        """Read the rows in a date range."""
        return self.read_partitions(self.hours_in(period))

    def overwrite(self, rows: DataFrame, balance: bool = True) -> None:
        """Overwrite the partitions present in ``rows``, leaving the files of all other partitions untouched."""
        self.rebuild((), rows, balance)

    def remove(self, partitions: Collection[PartitionValue]) -> None:
        """Drop the given partitions."""
        self.rebuild(
            partitions, create_empty_df(self.spark, self.columns), balance=False
        )

    def _partitions_named(self, names: Collection[str]) -> dict[PartitionValue, str]:
        column = self.partition_column.lower()
        (data_type,) = [
            field.dataType
            for field in to_struct_type(self.columns)
            if field.name.lower() == column
        ]
        parse = _FOLDER_VALUES[data_type.simpleString()]
        return {
            parse(unquote(name.partition("=")[2])): name
            for name in names
            if name.lower().startswith(f"{column}=")
        }


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A Hive-partitioned Parquet table that any tool can read. Batch jobs, streams and compaction share this layout."""

    def folders(self) -> dict[PartitionValue, str]:
        partition_dirs = self._partitions_named(list_names(self.spark, self.path))
        return {
            partition: f"{self.path}/{name}"
            for partition, name in partition_dirs.items()
        }

    def read(self) -> DataFrame:
        return read_files(self.spark, [self.path], self.columns)

    def read_partitions(self, partitions: Collection[PartitionValue]) -> DataFrame:
        partition_paths = self.folders()
        paths = [
            partition_paths[partition]
            for partition in sorted(partition_paths.keys() & set(partitions))
        ]
        return read_files(self.spark, paths, self.columns, basePath=self.path)

    def replace(self, rows: DataFrame, balance: bool = True) -> None:
        """Overwrite the entire table with ``rows``."""
        with partitioned_writer(
            rows.select(get_column_names(self.columns)),
            self.partition_column,
            balance=balance,
        ) as writer:
            writer.option("partitionOverwriteMode", "static").parquet(self.path)

    def rebuild(
        self,
        partitions: Collection[PartitionValue],
        rows: DataFrame,
        balance: bool = True,
    ) -> None:
        self.recover()
        if not partitions:
            self._overwrite(rows, balance)
            return
        metrics = Observation()
        rows = rows.select(get_column_names(self.columns))
        # Observe after the shuffle, because Spark prunes empty stages along with their observations.
        rows = rows.hint("rebalance", self.partition_column) if balance else rows
        self._overwrite(
            rows.observe(
                metrics, F.collect_set(self.partition_column).alias("partitions")
            ),
            balance=False,
        )
        self._overwrite_with_nothing(set(partitions) - set(metrics.get["partitions"]))

    def rewrite(
        self,
        partitions: Collection[PartitionValue],
        transform: Callable[[DataFrame], DataFrame],
        balance: bool = True,
    ) -> None:
        """Rewrite partitions via a staging table that ``recover`` can reapply, as Spark's overwrite is not atomic."""
        self.recover()
        if partitions:
            staging = self._stage("rewrite")
            staging.replace(transform(self.read_partitions(partitions)), balance)
            make_folder(self.spark, f"{staging.path}/_pending")
            self.recover()
            self._overwrite_with_nothing(set(partitions) - staging.folders().keys())

    def append(self, rows: DataFrame) -> None:
        """Append the rows as new files, one per task and partition."""
        self.recover()
        writer = rows.select(get_column_names(self.columns)).write.partitionBy(
            self.partition_column
        )
        writer.mode("append").options(**WRITE_OPTIONS).parquet(self.path)

    def append_once(self, rows: DataFrame, name: str | int) -> None:
        """Append idempotently by staging files and renaming them into their partitions. Existing rows are not read."""
        self.recover()
        staging = self._stage("append")
        if not exists(self.spark, f"{staging.path}/_applied/{name}"):
            staging.replace(rows)
            make_folder(self.spark, f"{staging.path}/_named/{name}")
            move(self.spark, f"{staging.path}/_named", f"{staging.path}/_pending")
            self.recover()

    def remove(self, partitions: Collection[PartitionValue]) -> None:
        self.recover()
        self._overwrite_with_nothing(partitions)

    def recover(self) -> None:
        for kind, apply_staged in (
            ("rewrite", self._copy_from),
            ("append", self._take_files_from),
        ):
            staging = self._stage(kind)
            if exists(self.spark, f"{staging.path}/_pending"):
                apply_staged(staging)
                move(self.spark, f"{staging.path}/_pending", f"{staging.path}/_applied")

    def _stage(self, kind: str) -> PartitionedTable:
        return replace(self, path=f"{self.path}/_staged/{kind}")

    def _copy_from(self, staging: PartitionedTable) -> None:
        self._overwrite(staging.read(), balance=False)

    def _take_files_from(self, staging: PartitionedTable) -> None:
        partition_paths = self.folders()
        for partition, staged_path in staging.folders().items():
            if partition not in partition_paths:
                move(
                    self.spark,
                    staged_path,
                    self.path + staged_path.removeprefix(staging.path),
                )
                continue
            for name in list_names(self.spark, staged_path):
                move(
                    self.spark,
                    f"{staged_path}/{name}",
                    f"{partition_paths[partition]}/{name}",
                )

    def _overwrite(self, rows: DataFrame, balance: bool) -> None:
        with partitioned_writer(
            rows.select(get_column_names(self.columns)),
            self.partition_column,
            balance=balance,
        ) as writer:
            writer.parquet(self.path)

    def _overwrite_with_nothing(self, partitions: Collection[PartitionValue]) -> None:
        """Drop partitions with a static overwrite, since a dynamic overwrite skips partitions that receive no rows."""
        if not (partitions_to_drop := sorted(self.folders().keys() & set(partitions))):
            return
        # INSERT OVERWRITE reads its mode from the session config, so use a new session to avoid affecting other threads.
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        empty_query = (
            f"SELECT {', '.join(['NULL'] * (len(self.columns) - 1))} WHERE false"
        )
        with _limit_listing_parallelism(session):
            session.read.schema(to_struct_type(self.columns)).parquet(
                self.path
            ).createTempView("stored")
            for partition in partitions_to_drop:
                session.sql(
                    f"INSERT OVERWRITE stored PARTITION (`{self.partition_column}` = '{partition}') {empty_query}"
                )
