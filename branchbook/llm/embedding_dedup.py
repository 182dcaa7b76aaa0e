"""Near-duplicate vector detection with cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash rotates a vector with three rounds of random sign flips and a fast Hadamard transform, then returns the
nearest signed axis. A bucket key combines several such hashes. In every table, a vector is indexed in its primary
bucket and also probes the next most likely ones. Candidate pairs are verified by double-precision cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchbook.llm.arrays import RaggedArray, mix64, random_bits, iter_bounded_slices
from branchbook.llm.components import connected_components
from branchbook.llm.frames import join_results
from branchbook.llm.tiles import TILE_KEY, assign_tiles, map_tiles
from branchbook.llm.workers import map_batches
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import checkpoint_as_table

_ROTATION_ROUNDS = 3
_MIN_AXES = 64
_VALUES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-probe cross-polytope LSH, configured by a cosine similarity threshold and hash table parameters.

    The defaults are tuned for 0.98; a lower threshold needs more tables or probes. Three hashes give each label at
    least two million buckets per table. Use four hashes and more probes for labels with billions of vectors.
    ``tile_side`` limits the work per task and does not affect the result.
    """

    threshold: float = 0.98
    n_tables: int = 8
    hashes_per_table: int = 3
    n_probes: int = 4
    tile_side: int = 512
    seed: int = 0

    def buckets(self, vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per vector and table, primary bucket first. Groups do not share buckets."""
        n_axes = max(_MIN_AXES, 1 << (vectors.shape[1] - 1).bit_length())
        column_vectors = np.zeros((n_axes, len(vectors)), np.float32)
        column_vectors[: vectors.shape[1]] = _l2_normalize(vectors).T
        shape = (self.n_tables, self.hashes_per_table, _ROTATION_ROUNDS, n_axes, 1)
        signs = (
            np.where(random_bits(self.seed, int(np.prod(shape))) & 1, 1, -1)
            .astype(np.float32)
            .reshape(shape)
        )
        seeds = random_bits(self.seed + 1, self.n_tables)
        tables = [
            self._probes(column_vectors, rotations, mix64(groups ^ seed))
            for rotations, seed in zip(signs, seeds)
        ]
        return np.stack(tables, axis=1)

    def _probes(
        self, column_vectors: np.ndarray, rotations: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Return one table's lowest-cost buckets. An axis's cost is its squared projection gap to the nearest axis."""
        keys = seeds[:, None]
        costs = np.zeros((len(seeds), 1), np.float32)
        for signs in rotations:
            rotated = rotate(column_vectors, signs).T
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.n_probes]
            projections = np.take_along_axis(rotated, axes, 1)
            vertices = (2 * axes + (projections < 0)).astype(np.uint64)
            keys = mix64(keys[:, :, None] + vertices[:, None, :]).reshape(
                len(seeds), -1
            )
            costs = (
                costs[:, :, None]
                + (np.abs(projections[:, :1]) - np.abs(projections))[:, None, :] ** 2
            ).reshape(keys.shape)
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            keys = np.take_along_axis(keys, best_indices, 1)
            costs = np.take_along_axis(costs, best_indices, 1)
        return keys


def rotate(column_vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply sign flips and a fast Hadamard transform for each round of ``signs``, in ``O(d log d)`` per column."""
    for round_signs in signs:
        column_vectors = np.ascontiguousarray(
            column_vectors * (round_signs / len(column_vectors) ** 0.5)
        )
        for level in range(len(column_vectors).bit_length() - 1):
            halves = column_vectors.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return column_vectors


def mark_similar_vectors(
    df: DataFrame,
    method: CrossPolytopeHash = CrossPolytopeHash(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Add ``n_links`` (number of direct neighbours), ``component_id`` (smallest reachable ID) and ``kept``.

    Vectors are compared only within the same dimension and, if a label column is given, the same label. A row has
    no neighbours if its label is null, or its vector is null, empty, zero or has a null or non-finite element. A
    row with a null ID has no neighbours or component and is kept. Rows with the same ID, label and vector count as
    one. Different vectors with the same ID count separately and share a component. Other columns pass through
    unless overwritten by an output column.
    """
    vector_id = F.col(id_column).cast("long")
    vector = F.col(vector_column)
    label = F.col(label_column) if label_column else F.lit(0)
    fingerprint = F.struct(
        *[
            F.xxhash64(F.lit(half), label, vector).alias(half)
            for half in ("high", "low")
        ]
    )
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        vector_id.isNotNull()
        & label.isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    valid_df = df.where(is_valid).select(
        vector_id.alias("node"),
        fingerprint.alias("key"),
        F.xxhash64(label, F.array_size(vector)).alias("group"),
        vector.alias("vector"),
    )

    members_df = checkpoint_as_table(valid_df.select("key", "node").distinct()).rows
    group_stats_df = members_df.groupBy("key").agg(
        F.min("node").alias("leader"), F.count("*").alias("weight")
    )
    duplicate_groups = checkpoint_as_table(group_stats_df)
    edges_df = _find_edges(
        valid_df.drop("node").distinct().join(duplicate_groups.for_join(), "key"),
        method,
    )
    duplicate_edges_df = join_lookup(members_df, duplicate_groups, ["key"]).selectExpr(
        "node AS a", "leader AS b"
    )
    components = connected_components(
        edges_df.selectExpr("leader AS a", "linked_to AS b")
        .distinct()
        .union(duplicate_edges_df)
    )

    degrees = (
        edges_df.select("key", "n_links")
        .union(duplicate_groups.rows.selectExpr("key", "weight - 1"))
        .where("n_links > 0")
    )
    degrees = checkpoint_as_table(
        degrees.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    )
    with_degrees_df = join_results(
        df,
        F.when(is_valid, fingerprint),
        degrees,
        lambda result: {"n_links": F.zeroifnull(result["n_links"])},
    )

    def build_columns(result: Column) -> dict[str, Column]:
        component = F.coalesce(result["component"], vector_id)
        return {"component_id": component, "kept": vector_id.eqNullSafe(component)}

    return join_results(
        with_degrees_df,
        vector_id,
        components.select("node AS key", "component"),
        build_columns,
    )


def _find_edges(distinct_df: DataFrame, method: CrossPolytopeHash) -> DataFrame:
    """Return, per tile and vector, the ``n_links`` counted in that tile and the smallest ``leader`` they reach."""
    schema = f"{distinct_df.schema.toDDL()}, buckets ARRAY<BIGINT>"
    hashed_df = checkpoint_as_table(
        map_batches(distinct_df, partial(_hash_vectors, method), schema)
    ).rows
    probes_df = hashed_df.selectExpr("key", "posexplode(buckets) AS (probe, bucket)")
    probes_df = probes_df.selectExpr(
        "key", "bucket", "true AS seeks", f"probe % {method.n_probes} = 0 AS hosts"
    )
    tiles_df = assign_tiles(probes_df, ["key"], method.tile_side).join(hashed_df, "key")
    schema = "key STRUCT<high: BIGINT, low: BIGINT>, leader BIGINT, n_links BIGINT, linked_to BIGINT"
    return checkpoint_as_table(
        map_tiles(
            tiles_df,
            partial(_verify_candidates, method),
            schema,
            keys=[*TILE_KEY, "group"],
        )
    ).rows


def _hash_vectors(
    method: CrossPolytopeHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            for chunk in (
                dim_batch[row_slice]
                for row_slice in iter_bounded_slices(
                    np.full(len(dim_batch), dim), _VALUES_PER_BATCH
                )
            ):
                vectors = chunk["vector"].flatten().to_numpy().reshape(len(chunk), dim)
                buckets = method.buckets(
                    vectors, chunk["group"].to_numpy().view(np.uint64)
                )
                yield chunk.append_column(
                    "buckets",
                    RaggedArray.of_rows(buckets.reshape(len(chunk), -1)).to_lists(),
                )


def _verify_candidates(
    method: CrossPolytopeHash, tiles: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[dict]:
    values = tiles["vector"].values.to_numpy()
    value_offsets = tiles["vector"].offsets.to_numpy()
    probes = (
        tiles["buckets"]
        .flatten()
        .to_numpy()
        .reshape(len(tiles), method.n_tables, method.n_probes)
    )
    buckets, leaders, weights, is_query, is_indexed = (
        tiles[name].to_numpy(zero_copy_only=False)
        for name in ("bucket", "leader", "weight", "seeks", "hosts")
    )
    sort_keys = tiles["key"].field("high").to_numpy()
    n_links = np.zeros(len(tiles), np.int64)
    linked_to = leaders.copy()
    for start, stop in pairwise(offsets.tolist()):
        vectors = _l2_normalize(
            values[value_offsets[start] : value_offsets[stop]].reshape(stop - start, -1)
        )
        queries = np.flatnonzero(is_query[start:stop])
        candidates = np.flatnonzero(is_indexed[start:stop])
        matches = np.nonzero(
            vectors[queries] @ vectors[candidates].T >= method.threshold
        )
        edges = _filter_first_collisions(
            start + queries[matches[0]],
            start + candidates[matches[1]],
            buckets[start],
            probes,
            sort_keys,
        )
        for src, dst in (edges, edges[::-1]):
            np.add.at(n_links, src, weights[dst])
        while (linked_to[edges[0]] != linked_to[edges[1]]).any():
            for src, dst in (edges, edges[::-1]):
                np.minimum.at(linked_to, src, linked_to[dst])
    matched_indices = np.flatnonzero(n_links)
    columns = {
        "key": tiles["key"],
        "leader": leaders,
        "n_links": n_links,
        "linked_to": linked_to,
    }
    yield {name: column.take(matched_indices) for name, column in columns.items()}


def _filter_first_collisions(
    queries: np.ndarray,
    candidates: np.ndarray,
    bucket: int,
    probes: np.ndarray,
    sort_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs that first collide in this bucket, so each edge is counted once without shuffling pairs.

    Tables are checked in order. If both vectors probe each other's bucket, the query with the lower sort key is kept.
    """
    is_not_self = queries != candidates
    queries = queries[is_not_self]
    candidates = candidates[is_not_self]
    for table in probes.transpose(1, 0, 2):
        if not len(candidates):
            break
        has_reverse_collision = (table[candidates] == table[queries, :1]).any(axis=1)
        if table[candidates[0], 0] == bucket:
            keep_mask = ~has_reverse_collision | (
                sort_keys[queries] < sort_keys[candidates]
            )
            return queries[keep_mask], candidates[keep_mask]
        no_collision = ~has_reverse_collision & (
            table[queries] != table[candidates, :1]
        ).all(axis=1)
        queries = queries[no_collision]
        candidates = candidates[no_collision]
    return queries, candidates


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length in double precision. Rows are rescaled first to avoid overflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
