"""Test cross-polytope LSH against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np

from branchbook.llm.embedding_dedup import (
    CrossPolytopeHash,
    mark_similar_vectors,
    rotate,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    find_components,
    create_df,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_rotation_equals_product_of_sign_and_hadamard_matrices():
    rng = np.random.default_rng(0)
    columns = rng.normal(size=(16, 5))
    signs = rng.choice([-1.0, 1.0], (3, 16, 1))
    hadamard = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert np.allclose(
        rotate(columns, signs),
        hadamard
        @ (signs[2] * (hadamard @ (signs[1] * (hadamard @ (signs[0] * columns))))),
    )


def test_pairs_at_threshold_collide_and_orthogonal_pairs_do_not():
    rng, n = np.random.default_rng(0), 5000
    base = l2_normalize(rng.normal(size=(n, 64)))
    noise = rng.normal(size=(n, 64))
    orthogonal = l2_normalize(noise - base * (noise * base).sum(axis=1, keepdims=True))

    def compute_collision_rate(candidates, lsh=CrossPolytopeHash()):
        left, right = (
            lsh.buckets(vectors, np.zeros(n, np.uint64))
            for vectors in (base, candidates)
        )
        return (
            ((left == right[:, :, :1]) | (right == left[:, :, :1]))
            .any(axis=(1, 2))
            .mean()
        )

    similar = 0.98 * base + (1 - 0.98**2) ** 0.5 * orthogonal
    assert (
        compute_collision_rate(similar)
        >= 0.9995
        > compute_collision_rate(similar, CrossPolytopeHash(n_probes=1))
    )
    assert compute_collision_rate(orthogonal) < 0.001


def test_edge_counts_and_components_match_brute_force(spark, either_join):
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(80, 48)))[
        np.where(np.arange(450) % 3 == 0, 0, rng.integers(80, size=450))
    ]
    noise_scale = rng.choice([0, 0.01, 0.02, 0.025], (450, 1))
    vectors = (centroids + noise_scale * rng.normal(size=centroids.shape)).astype(
        np.float32
    )
    ids = rng.permutation(450).tolist()
    labels = rng.choice(2, 450, p=[0.8, 0.2])
    normalized = l2_normalize(vectors.astype(np.float64))
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(450, dtype=bool)
    )
    components = find_components(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )

    vectors_df = create_df(
        spark, zip(ids, vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    marked_df = mark_similar_vectors(vectors_df, CrossPolytopeHash(tile_side=20))
    n_links = dict(zip(ids, adjacency.sum(axis=1).tolist()))
    assert_rows_equal(
        marked_df.select(RESULT_COLUMNS),
        [(n, n_links[n], components[n], components[n] == n) for n in ids],
    )


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ]
    cases = [
        ((n, vector, 1), (0, n))
        for n, vector in enumerate(invalid_vectors * 2, start=100)
    ] + [
        ((1, [1.0, 2.0], 1), (3, 1)),
        ((1, [1.0, 2.0], 1), (3, 1)),
        ((2, [1.0, 2.0], 1), (3, 1)),
        ((3, [1e38, 2e38], 1), (3, 1)),
        ((4, [1e-40, 2e-40], 1), (3, 1)),
        ((4, [9.0, -1.0], 1), (1, 1)),
        ((5, [9.0, -1.1], 1), (1, 1)),
        ((6, [-1.0, -2.0], 1), (0, 6)),
        ((7, [1.0, 2.0, 0.0], 1), (0, 7)),
        ((8, [1.0, 2.0], 2), (0, 8)),
        ((9, [1.0, 2.0], None), (0, 9)),
        ((10, [1.0, 2.0], None), (0, 10)),
        ((None, [1.0, 2.0], 1), (0, None)),
        ((11, [1.0] * 3000, 1), (1, 11)),
        ((12, [2.0] * 3000, 1), (1, 11)),
    ]
    marked_df = mark_similar_vectors(
        with_conflicting_columns(
            create_df(spark, [row for row, _ in cases], VECTOR_SCHEMA)
        )
    )
    assert_rows_equal(
        marked_df.select(RESULT_COLUMNS),
        [
            (row[0], n_links, min_id, row[0] == min_id)
            for row, (n_links, min_id) in cases
        ],
    )
    assert_conflicting_columns_preserved(marked_df)


def test_handles_empty_input(spark):
    assert (
        mark_similar_vectors(create_df(spark, [], VECTOR_SCHEMA), label_column=None)
        .select(RESULT_COLUMNS)
        .collect()
        == []
    )
