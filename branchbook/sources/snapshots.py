"""A versioned hourly table with snapshot isolation, so it can be read while partitions are overwritten."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from branchbook.errors import InputError
from branchbook.functions.times import HOUR_COLUMN, DateRange
from branchbook.sources.files import (
    WRITE_OPTIONS,
    exists,
    list_names,
    read_bytes,
    write_bytes,
)
from branchbook.sources.schemas import Columns, get_column_names
from branchbook.sources.tables import (
    PartitionValue,
    PartitionedTable,
    Table,
    read_files,
)

# Spark skips underscore-prefixed directories, so a plain read cannot load all versions as one table.
_VERSIONS = "_versions"


def open_table(
    spark: SparkSession,
    path: str,
    columns: Columns,
    partition_column: str = HOUR_COLUMN,
) -> Table:
    """Open a ``SnapshotTable`` if the path is versioned, or a ``PartitionedTable`` if it is unversioned or new."""
    table_cls = (
        SnapshotTable if exists(spark, f"{path}/{_VERSIONS}") else PartitionedTable
    )
    return table_cls(spark, path, columns, partition_column)


@dataclass(frozen=True)
class SnapshotTable(Table):
    """A copy-on-write table: each write adds a version with the replaced partitions and modifies no existing file.

    A version is committed by writing its manifest, a small file that maps each partition to a single directory.
    Writes are therefore atomic, and readers need only one manifest regardless of the number of versions.
    ``version`` pins reads to a snapshot; by default, the latest is read.
    """

    version: int | None = None

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 before the first write."""
        version_dirs = list_names(self.spark, f"{self.path}/{_VERSIONS}")
        max_version = max(
            (int(name.partition("=")[2]) for name in version_dirs), default=1
        )
        return (
            max_version
            if exists(self.spark, f"{self._folder(max_version)}/_manifest")
            else max_version - 1
        )

    def pinned(self, version: int | None = None) -> SnapshotTable:
        """Return a snapshot pinned to ``version``, which defaults to the version this table currently reads."""
        if version is None:
            version = self.latest_version() if self.version is None else self.version
        return replace(self, version=version)

    def folders(self) -> dict[PartitionValue, str]:
        version_by_dir = self._manifest()["folders"]
        partition_dirs = self._partitions_named(version_by_dir)
        return {
            partition: f"{self._folder(version_by_dir[name])}/{name}"
            for partition, name in partition_dirs.items()
        }

    def read(self) -> DataFrame:
        return Table.read(self.pinned())

    def read_range(self, period: DateRange) -> DataFrame:
        return Table.read_range(self.pinned(), period)

    def read_partitions(self, partitions: Collection[PartitionValue]) -> DataFrame:
        partition_paths = self.folders()
        paths = [
            partition_paths[partition]
            for partition in sorted(partition_paths.keys() & set(partitions))
        ]
        return read_files(
            self.spark, paths, self.columns, basePath=f"{self.path}/{_VERSIONS}"
        )

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata that writers have recorded in the manifest."""
        return self._manifest()["notes"]

    def side_table(self, name: str, columns: Columns) -> DataFrame:
        """Read the side table last committed under ``name``, or return an empty DataFrame if there is none."""
        version = self._manifest()["side_tables"].get(name)
        return read_files(
            self.spark,
            [f"{self._folder(version)}/_side/{name}"] if version else [],
            columns,
        )

    def commit(
        self,
        partitions: Collection[PartitionValue],
        rows: DataFrame,
        balance: bool = True,
        notes: Mapping[str, Any] | None = None,
        **side_tables: DataFrame,
    ) -> None:
        """Atomically rebuild partitions and record the metadata and side tables that track the writer's progress."""
        base_version = self.latest_version()
        if not base_version and self._partitions_named(
            list_names(self.spark, self.path)
        ):
            raise InputError(
                f"{self.path} holds a plain table, which cannot be given versions"
            )
        manifest = self.pinned(base_version)._manifest()
        version_path = self._folder(base_version + 1)
        # The overwrite also removes files left by a failed attempt to commit this version.
        PartitionedTable(
            self.spark, version_path, self.columns, self.partition_column
        ).replace(rows, balance)
        for name, side_df in side_tables.items():
            side_df.write.options(**WRITE_OPTIONS).parquet(
                f"{version_path}/_side/{name}"
            )

        written_dirs = self._partitions_named(list_names(self.spark, version_path))
        existing_dirs = self._partitions_named(manifest["folders"])
        for partition in existing_dirs.keys() & {*partitions, *written_dirs}:
            del manifest["folders"][existing_dirs[partition]]
        manifest["folders"] |= dict.fromkeys(written_dirs.values(), base_version + 1)
        manifest["side_tables"] |= dict.fromkeys(side_tables, base_version + 1)
        manifest["notes"] |= notes or {}
        write_bytes(
            self.spark, f"{version_path}/_manifest", json.dumps(manifest).encode()
        )

    def rebuild(
        self,
        partitions: Collection[PartitionValue],
        rows: DataFrame,
        balance: bool = True,
    ) -> None:
        self.commit(partitions, rows, balance)

    def rewrite(
        self,
        partitions: Collection[PartitionValue],
        transform: Callable[[DataFrame], DataFrame],
        balance: bool = True,
    ) -> None:
        if partitions:
            self.commit(
                partitions, transform(self.read_partitions(partitions)), balance
            )

    def append_once(self, rows: DataFrame, name: str | int) -> None:
        """Append idempotently, rewriting each affected partition so that it stays in a single directory."""
        if self.notes().get("appended") != name:
            partitions = [
                partition
                for (partition,) in rows.select(self.partition_column)
                .distinct()
                .collect()
            ]
            combined_df = self.read_partitions(partitions).union(
                rows.select(get_column_names(self.columns))
            )
            self.commit(partitions, combined_df, notes={"appended": name})

    def superseded(self, oldest_version_in_use: int) -> list[str]:
        """List the directories a retention job can delete without affecting ``oldest_version_in_use`` or later."""
        oldest_snapshot = self.pinned(oldest_version_in_use)
        side_tables = oldest_snapshot._manifest()["side_tables"].items()
        referenced_paths = {
            f"{self._folder(version)}/_side/{name}" for name, version in side_tables
        }
        referenced_paths.update(oldest_snapshot.folders().values())
        candidates = []
        for path in map(self._folder, range(1, oldest_version_in_use)):
            candidates += [
                f"{path}/{name}"
                for name in self._partitions_named(
                    list_names(self.spark, path)
                ).values()
            ]
            candidates += [
                f"{path}/_side/{name}"
                for name in list_names(self.spark, f"{path}/_side")
            ]
        return sorted(set(candidates) - referenced_paths)

    def _manifest(self) -> dict[str, dict]:
        if version := self.pinned().version:
            return json.loads(
                read_bytes(self.spark, f"{self._folder(version)}/_manifest")
            )
        return {"folders": {}, "side_tables": {}, "notes": {}}

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSIONS}/version={version}"
