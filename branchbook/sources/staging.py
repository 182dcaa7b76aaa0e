"""Crash-safe staging for updates that read from and write to the same table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from branchbook.sources.files import exists, make_folder
from branchbook.sources.tables import UnpartitionedTable


def stage_update(
    staging: UnpartitionedTable, update_id: str | int, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize an update in ``staging`` before its target is modified, and return the staged rows.

    A retry of the latest update reuses these rows instead of recomputing them from a target that may
    already be partly or fully overwritten, so each update is applied exactly once.
    """
    marker_path = f"{staging.path}/_ready_{update_id}"
    if not exists(staging.spark, marker_path):
        staging.replace(compute())
        make_folder(staging.spark, marker_path)
    return staging.read()
