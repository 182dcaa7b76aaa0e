"""Comparing the members of buckets of any size in tasks of bounded size.

An entry of a bucket *seeks* partners, *hosts* those who seek, or does both. A bucket is cut into a grid, with its
seekers dealt over the rows and its hosts over the columns. Every seeker meets every host in exactly one tile, so a
hot bucket becomes many small tasks and no pair is left out. Pairs exist only inside a task, never as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.llm.workers import map_batches
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import checkpoint_as_table

TILE_KEY = ("bucket", "tile")


def union_probe_and_build(seekers: DataFrame, hosts: DataFrame) -> DataFrame:
    """Entries that only seek together with entries that only host."""
    seeking = seekers.selectExpr("*", "true AS seeks", "false AS hosts")
    return seeking.unionByName(hosts.selectExpr("*", "false AS seeks", "true AS hosts"))


def assign_tiles(entries: DataFrame, member: Sequence[str], side: int) -> DataFrame:
    """Copy each entry (``bucket``, ``seeks``, ``hosts``) into its tiles, with its roles in that ``tile``.

    A tile has about ``side`` seekers and as many hosts at most. The ``member`` columns tell entries apart. Buckets
    in which nobody can meet anybody are left out.
    """
    grids = checkpoint_as_table(
        entries.groupBy("bucket")
        .agg(
            F.count_if("seeks").alias("n_seekers"),
            F.count_if("hosts").alias("n_hosts"),
            F.count("*").alias("n"),
        )
        .where("n > 1 AND n_seekers > 0 AND n_hosts > 0")
        .selectExpr(
            "bucket",
            f"ceil(n_seekers / {side}) AS n_rows",
            f"ceil(n_hosts / {side}) AS n_columns",
        )
    )
    draw = F.xxhash64("bucket", *member)
    own_row = "IF(seeks, sequence(row * n_columns, (row + 1) * n_columns - 1), array())"
    own_column = "IF(hosts, sequence(column, (n_rows - 1) * n_columns + column, n_columns), array())"
    return (
        join_lookup(entries, grids, ["bucket"], spread_by=member)
        .withColumns(
            {"row": F.pmod(draw, "n_rows"), "column": F.pmod(draw, "n_columns")}
        )
        .withColumn("tile", F.expr(f"explode(array_union({own_row}, {own_column}))"))
        .withColumn("seeks", F.expr("seeks AND tile DIV n_columns = row"))
        .withColumn("hosts", F.expr("hosts AND tile % n_columns = column"))
        .drop("n_rows", "n_columns", "row", "column")
    )


def map_tiles(
    entries: DataFrame,
    compute: Callable[[pa.RecordBatch, np.ndarray], Iterator[dict]],
    schema: str,
    keys: Sequence[str] = TILE_KEY,
) -> DataFrame:
    """Give ``compute`` many whole tiles at a time, with the offsets between them."""

    def over_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, offsets in _rebatch_by_group(batches, keys):
            yield from map(pa.record_batch, compute(tiles, offsets))

    return map_batches(
        entries.repartition(*keys).sortWithinPartitions(*keys), over_tiles, schema
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Cut sorted batches again, so that no group of rows with equal keys is split."""
    unfinished = None
    for batch in filter(len, batches):
        rows = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        changes = np.any([np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0)
        offsets = np.flatnonzero(np.concatenate([[True], changes]))
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
        unfinished = rows[offsets[-1] :]
    if unfinished is not None:
        yield unfinished, np.array([0, len(unfinished)])
