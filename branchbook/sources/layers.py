"""A keyed merge-on-read table whose update cost scales with the size of the changes, not of the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchbook.sources.files import is_complete, list_names
from branchbook.sources.schemas import Columns, get_column_names
from branchbook.sources.tables import (
    PartitionedTable,
    UnpartitionedTable,
    create_empty_df,
    read_files,
)

_TOMBSTONE_FIELD = ("removed", "BOOLEAN")


@dataclass(frozen=True)
class LayeredTable:
    """A table stored as a ``base=N`` snapshot at version N and a ``changes=N`` delta for each later version.

    Reads merge the deltas into the base, keeping the latest row per key. More than ``max_layers`` deltas trigger
    compaction into a new base. Updates never modify existing files, so an interruption leaves the table consistent.
    """

    spark: SparkSession
    path: str
    columns: Columns
    key: Sequence[str]
    max_layers: int = 24

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and reset its version history."""
        layers = PartitionedTable(
            self.spark, self.path, (*self.columns, ("base", "BIGINT")), "base"
        )
        layers.replace(create_empty_df(self.spark, layers.columns), balance=False)
        UnpartitionedTable(self.spark, f"{self.path}/base=-1", self.columns).replace(df)

    def last_update(self) -> int:
        """Return the version of the latest committed update, or -1 if there is none."""
        base_versions, delta_versions = self._layers()
        return max([-1, *base_versions, *delta_versions])

    def update(
        self, version: int, compute_changes: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Write ``compute_changes(current rows)`` as a delta: at most one upsert or ``removed`` tombstone per key.

        Versions must not decrease. Replaying a committed update is a no-op.
        """
        if version <= self.last_update():
            return
        UnpartitionedTable(
            self.spark,
            f"{self.path}/changes={version}",
            (*self.columns, _TOMBSTONE_FIELD),
        ).replace(compute_changes(self.read()))
        if len(self._layers()[1]) > self.max_layers:
            UnpartitionedTable(
                self.spark, f"{self.path}/base={version}", self.columns
            ).replace(self.read())

    def read(self) -> DataFrame:
        """Return the current row for each key, or an empty DataFrame before the first write."""
        base_versions, delta_versions = self._layers()
        base_rows = read_files(
            self.spark,
            [f"{self.path}/base={version}" for version in base_versions],
            self.columns,
        )
        if not delta_versions:
            return base_rows
        delta_paths = [f"{self.path}/changes={version}" for version in delta_versions]
        changes = read_files(
            self.spark,
            delta_paths,
            (*self.columns, _TOMBSTONE_FIELD, ("changes", "BIGINT")),
            basePath=self.path,
        )
        latest_changes = (
            changes.groupBy(*self.key)
            .agg(F.max_by(F.struct("*"), "changes").alias("newest"))
            .select("newest.*")
        )
        unchanged = base_rows.join(changes, list(self.key), "left_anti").select(
            get_column_names(self.columns)
        )
        return unchanged.union(
            latest_changes.where("NOT removed").select(get_column_names(self.columns))
        )

    def _layers(self) -> tuple[list[int], list[int]]:
        """Return the latest committed base version, if any, and the committed delta versions after it."""
        name_parts = [name.partition("=") for name in list_names(self.spark, self.path)]
        base_versions, delta_versions = (
            sorted(int(n) for name, _, n in name_parts if name == kind)
            for kind in ("base", "changes")
        )
        while base_versions and not is_complete(
            self.spark, f"{self.path}/base={base_versions[-1]}"
        ):
            base_versions.pop()
        uncompacted_versions = [
            version
            for version in delta_versions
            if not base_versions or version > base_versions[-1]
        ]
        return base_versions[-1:], [
            version
            for version in uncompacted_versions
            if is_complete(self.spark, f"{self.path}/changes={version}")
        ]
