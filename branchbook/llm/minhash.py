"""Near-duplicate document detection with min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

Each permutation of the shingles yields two signature values, its minimum and its maximum. Each value matches between
two sets with a probability equal to their Jaccard similarity. This halves the number of permutations needed, and
because the two matches are negatively correlated, it also lowers the variance of the estimate. Documents that match
on an entire band share an LSH bucket, and candidate pairs are verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchbook.llm.arrays import RaggedArray, TokenizedTexts, mix64, random_bits
from branchbook.llm.components import connected_components, with_component
from branchbook.llm.frames import checkpoint_after_cleanup, join_results
from branchbook.llm.set_filters import (
    find_top_candidates,
    exact_threshold,
    parity_sketches,
)
from branchbook.llm.tiles import assign_tiles, union_probe_and_build, map_tiles
from branchbook.llm.workers import map_texts, make_text_udf
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import (
    MeasuredFrame,
    checkpoint_as_table,
    measure_size,
)

_SKETCH_BITS_PER_SHINGLE = 3
_MAX_SKETCH_WORDS = 128
# Minimum share of a component a bucket must hold to be merged, so a long chain of duplicates can't form one huge bucket.
_MIN_MERGED_SHARE = 1 / 16


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hashing parameters: words per shingle, Jaccard similarity threshold and signature dimensions.

    With the defaults, the probability that a pair shares no bucket is about one in two million at the threshold, and
    one in seven billion at a similarity of 0.85. ``tile_side`` bounds the work per task and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 48
    permutations_per_band: int = 3
    tile_side: int = 1024
    seed: int = 0

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return each text's shingle set as sorted 64-bit hashes."""
        return TokenizedTexts(texts).hashes().ngrams(self.shingle_words).sorted_sets()

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return one uint64 per permutation and set: the minimum in the high 32 bits, the maximum in the low 32."""
        hash_params = random_bits(self.seed, self.n_bands * self.permutations_per_band)
        hashes = shingle_sets.values.astype(np.uint32)
        permuted = RaggedArray(np.empty_like(hashes), shingle_sets.offsets)
        signatures = np.empty((len(hash_params), len(shingle_sets)), np.uint64)
        for row, multiplier, increment in zip(
            signatures,
            hash_params.astype(np.uint32) | 1,
            (hash_params >> 32).astype(np.uint32),
        ):
            np.add(
                np.multiply(hashes, multiplier, out=permuted.values),
                increment,
                out=permuted.values,
            )
            row[:] = permuted.reduce(np.minimum).astype(
                np.uint64
            ) << 32 | permuted.reduce(np.maximum)
        return signatures

    def buckets(self, shingle_sets: RaggedArray) -> RaggedArray:
        """Return each set's LSH bucket key for every band."""
        keys = random_bits(self.seed + 1, self.n_bands)[:, None]
        for values in self.signatures(shingle_sets).reshape(
            self.permutations_per_band, self.n_bands, len(shingle_sets)
        ):
            keys = mix64(keys ^ values)
        return RaggedArray.of_rows(keys.T)


def mark_near_duplicates(
    documents: DataFrame,
    method: MinMaxHash = MinMaxHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept`` to every row.

    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. A text shorter than one
    shingle becomes a single shingle; a null or blank text has no shingles and matches nothing. Rows that share an id
    are treated as one document with the matches of all its texts. A row with a null id matches nothing, has a null
    component and is kept. Other columns are preserved unless a result column overwrites them.
    """
    components = _find_components(
        _select_texts(documents, id_column, text_column), method
    ).select("node AS key", "component")
    count_shingles = make_text_udf(
        documents.sparkSession,
        lambda texts: pa.array(method.shingles(texts).sizes),
        "BIGINT",
    )
    doc_id = F.col(id_column).cast("long")

    def build_result_columns(match: Column) -> dict[str, Column]:
        component = F.coalesce(match["component"], doc_id)
        return {"component_id": component, "kept": doc_id.eqNullSafe(component)}

    return join_results(
        documents.withColumn("n_shingles", count_shingles(text_column)),
        doc_id,
        components,
        build_result_columns,
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: MinMaxHash = MinMaxHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` marks as kept, with their columns unchanged."""
    duplicates = _find_components(
        _select_texts(documents, id_column, text_column), method
    ).select("node")
    duplicate_ids = (
        F.broadcast(duplicates.rows) if duplicates.fits_broadcast else duplicates.rows
    )
    return documents.join(
        duplicate_ids, documents[id_column] == duplicate_ids["node"], "left_anti"
    )


def _select_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = documents.select(
        F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text")
    )
    return texts.where("node IS NOT NULL")


def _find_components(texts: DataFrame, method: MinMaxHash) -> MeasuredFrame:
    """Build connected components from identical sets, matches with bucket leaders, and remaining in-bucket matches."""
    schema = "node BIGINT, size BIGINT, fingerprint BINARY, buckets ARRAY<BIGINT>"
    signatures = checkpoint_as_table(
        map_texts(texts, partial(_compute_signatures, method), schema).where("size > 0")
    ).rows
    distinct_sets = checkpoint_as_table(
        signatures.groupBy("fingerprint").agg(
            F.min("node").alias("node"),
            F.first("buckets").alias("buckets"),
            F.count("*").alias("n_copies"),
        )
    ).rows
    canonical_nodes = checkpoint_as_table(
        distinct_sets.where("n_copies > 1").selectExpr("fingerprint", "node AS b")
    )
    exact_edges = join_lookup(
        signatures.selectExpr("fingerprint", "node AS a"),
        canonical_nodes,
        ["fingerprint"],
    ).select("a", "b")

    members = _filter_shared_buckets(
        distinct_sets.select("node", F.explode("buckets").alias("bucket"))
    )
    leaders = checkpoint_as_table(
        members.groupBy("node").agg(
            F.mode("leader", True).alias("usual"), F.min("leader").alias("first")
        )
    )
    candidate_docs = join_lookup(
        texts, leaders.select("node"), ["node"], "left_semi"
    ).distinct()
    schema = "node BIGINT, text STRING, size BIGINT, sketch BINARY"
    candidate_docs = checkpoint_after_cleanup(
        map_texts(candidate_docs, partial(_compute_sketches, method), schema).where(
            "size > 0"
        )
    )
    leader_pairs = leaders.rows.selectExpr(
        "node AS a", "explode(array_distinct(array(usual, first))) AS b"
    ).where("a > b")
    components = connected_components(
        exact_edges.union(_verify_pairs(leader_pairs, candidate_docs, method))
    )
    return _search_buckets(
        members.select("bucket", "node"), candidate_docs, components, method
    )


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Drop singleton buckets and add ``leader``: the bucket's smallest node, or null for that node itself."""
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    leaders = checkpoint_as_table(bucket_stats.where("size > 1").drop("size"))
    return checkpoint_after_cleanup(
        join_lookup(members, leaders, ["bucket"]).withColumn(
            "leader", F.nullif("leader", "node")
        )
    ).rows


def _search_buckets(
    members: DataFrame,
    candidate_docs: MeasuredFrame,
    components: MeasuredFrame,
    method: MinMaxHash,
) -> MeasuredFrame:
    """Merge components that have a matching pair within a bucket, regardless of bucket size.

    Only members outside a bucket's largest component, its ``anchor``, need to probe. Each checks its best candidates
    first, with a higher limit on every pass, until it has merged with the anchor or has no candidates left.
    """
    mixed_buckets = _find_multi_component_buckets(members, components)
    build_side = mixed_buckets.rows
    probe_side = mixed_buckets.where("component != anchor")
    limit = 4
    while probe_side.max_rows:
        tiles = assign_tiles(
            union_probe_and_build(probe_side.rows, build_side),
            ["node"],
            method.tile_side,
        )
        tiles_with_sketches = tiles.join(
            candidate_docs.rows.selectExpr("node", "size", "sketch", "0 AS position"),
            "node",
        )
        schema = "bucket BIGINT, anchor BIGINT, node BIGINT, partner BIGINT, has_more BOOLEAN"
        candidates_df = map_tiles(
            tiles_with_sketches, partial(_generate_candidates, method, limit), schema
        )
        candidates = checkpoint_after_cleanup(
            candidates_df, has_more="bool_or(has_more)"
        )
        if candidates.max_rows:
            by_unordered_pair = candidates.rows.groupBy(
                F.greatest("node", "partner"), F.least("node", "partner")
            )
            pairs = by_unordered_pair.agg(
                F.max("node").alias("a"), F.min("partner").alias("b")
            ).select("a", "b")
            components = connected_components(
                _verify_pairs(pairs, candidate_docs, method), components
            )
        if not candidates.figures["has_more"]:
            break
        pending = (
            candidates.rows.where("has_more")
            .select("bucket", "anchor", "node")
            .distinct()
        )
        pending = with_component(
            with_component(pending, "node", components), "anchor", components, "anchor"
        )
        probe_side = checkpoint_as_table(pending.where("component != anchor"))
        build_side = with_component(mixed_buckets.rows, "node", components)
        limit = limit * 32
    return components


def _find_multi_component_buckets(
    members: DataFrame, components: MeasuredFrame
) -> MeasuredFrame:
    """Return the members of buckets spanning several components, with their ``component`` and the bucket's ``anchor``.

    A cluster of duplicates shares a bucket in nearly every band. These buckets are merged so it is searched only once.
    """
    member_components = with_component(members, "node", components)
    anchors = (
        member_components.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count AS n_inside, component AS anchor)) AS largest"),
            F.sum("count").alias("size"),
        )
        .select("bucket", "size", "largest.*")
        .where("n_inside < size")
    )
    component_sizes = components.narrow(
        lambda rows: rows.groupBy(F.col("component").alias("anchor")).count()
    )
    merge_condition = (
        f"2 * n_inside >= size AND n_inside >= {_MIN_MERGED_SHARE} * coalesce(count, 0)"
    )
    anchors = join_lookup(
        anchors, component_sizes, ["anchor"], "left", spread_by=["bucket"]
    ).selectExpr(
        "bucket", "anchor", f"IF({merge_condition}, xxhash64(anchor), bucket) AS merged"
    )
    mixed_buckets = join_lookup(
        member_components, checkpoint_as_table(anchors), ["bucket"]
    )
    return checkpoint_as_table(
        mixed_buckets.selectExpr(
            "merged AS bucket", "anchor", "node", "component"
        ).distinct()
    )


def _verify_pairs(
    pairs: DataFrame, candidate_docs: MeasuredFrame, method: MinMaxHash
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold. ``b``, chosen per ``a``, may be a hot key.

    Pairs are joined to the texts of ``a`` first. If they are small enough to broadcast, only texts they reference move.
    """
    measured_pairs = measure_size(pairs)
    right_texts = candidate_docs.select("node AS b", "text AS other_text")
    if measured_pairs.fits_broadcast:
        right_texts = measure_size(
            join_lookup(
                right_texts.rows, measured_pairs.select("b"), ["b"], "left_semi"
            )
        )
    with_left_text = join_lookup(
        candidate_docs.rows.selectExpr("node AS a", "text"), measured_pairs, ["a"]
    )
    with_both_texts = join_lookup(with_left_text, right_texts, ["b"], spread_by=["a"])
    return map_texts(
        with_both_texts, partial(_verify_pair_batch, method), "a BIGINT, b BIGINT"
    )


def _compute_signatures(method: MinMaxHash, rows: pa.RecordBatch) -> dict:
    shingle_sets = method.shingles(rows["text"])
    buckets = method.buckets(shingle_sets).to_lists()
    return {
        "node": rows["node"],
        "size": shingle_sets.sizes,
        "fingerprint": shingle_sets.fingerprints(),
        "buckets": buckets,
    }


def _compute_sketches(method: MinMaxHash, rows: pa.RecordBatch) -> dict:
    shingle_sets = method.shingles(rows["text"])
    sketches = parity_sketches(
        shingle_sets, _SKETCH_BITS_PER_SHINGLE, _MAX_SKETCH_WORDS
    )
    return {
        "node": rows["node"],
        "text": rows["text"],
        "size": shingle_sets.sizes,
        "sketch": sketches,
    }


def _generate_candidates(
    method: MinMaxHash, limit: int, tiles: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[dict]:
    components = tiles["component"].to_numpy()

    def in_different_components(
        probe_indices: np.ndarray, build_indices: np.ndarray
    ) -> np.ndarray:
        return components[probe_indices] != components[build_indices]

    threshold = exact_threshold(method.threshold)
    for probe_indices, build_indices, _, has_more in find_top_candidates(
        tiles, offsets, threshold, in_different_components, limit
    ):
        probe_columns = {
            name: tiles[name].take(probe_indices)
            for name in ("bucket", "anchor", "node")
        }
        yield probe_columns | {
            "partner": tiles["node"].take(build_indices),
            "has_more": has_more,
        }


def _verify_pair_batch(method: MinMaxHash, pairs: pa.RecordBatch) -> dict:
    left = method.shingles(pairs["text"])
    right = method.shingles(pairs["other_text"])
    n_common = np.array(
        [
            len(np.intersect1d(*set_pair, assume_unique=True))
            for set_pair in zip(left, right)
        ]
    )
    numerator, denominator = exact_threshold(method.threshold).as_integer_ratio()
    is_match = denominator * n_common >= numerator * (
        left.sizes + right.sizes - n_common
    )
    return {"a": pairs["a"].filter(is_match), "b": pairs["b"].filter(is_match)}
