"""Tests for min-max hashing against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from branchbook.llm.minhash import (
    MinMaxHash,
    _verify_pairs,
    drop_near_duplicates,
    mark_near_duplicates,
)
from branchbook.session import BROADCAST_LIMIT_SETTING, override_settings
from branchbook.sources.checkpoints import checkpoint_as_table
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    find_components,
    apply_random_edits,
    create_df,
    generate_words,
    meets_jaccard_threshold,
    with_conflicting_columns,
    split_words,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def brute_force(rows, n):
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingle_sets[doc_id] = {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }
    component_ids = find_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    ]


def generate_near_duplicates(seed):
    """Generate clusters spanning the similarity threshold (one with a third of the rows) and a chain of edits."""
    rng, texts = random.Random(seed), []
    for cluster_size, n_words in [
        (120, 80),
        (30, 30),
        (20, 8),
        (5, 600),
        *[(4, rng.randint(1, 90)) for _ in range(35)],
    ]:
        original = generate_words(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + n_words // 8))
            for _ in range(cluster_size)
        ]
    texts.append(generate_words(rng, 100))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


def test_components_match_brute_force(spark, either_join):
    rows = generate_near_duplicates(1)
    marked_df = mark_near_duplicates(
        create_df(spark, rows), MinMaxHash(shingle_words=2, tile_side=16)
    )
    assert_rows_equal(marked_df.select(RESULT_COLUMNS), brute_force(rows, 2))


def test_drop_near_duplicates_keeps_lowest_id_using_five_word_shingles(spark):
    rows = generate_near_duplicates(2)
    expected_ids = {doc_id for doc_id, _, _, is_kept in brute_force(rows, 5) if is_kept}
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows))
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [row for row in rows if row[0] in expected_ids],
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_components_match_when_pairs_fit_broadcast_but_texts_do_not(spark):
    rows = generate_near_duplicates(3)
    with override_settings(spark, {BROADCAST_LIMIT_SETTING: "20k"}):
        marked_df = mark_near_duplicates(
            create_df(spark, rows), MinMaxHash(shingle_words=2)
        )
        assert_rows_equal(marked_df.select(RESULT_COLUMNS), brute_force(rows, 2))


def test_verifying_few_pairs_does_not_shuffle_text(spark):
    texts_df = spark.range(2000).selectExpr(
        "id AS node", "repeat(concat('w', id DIV 2, ' '), 50) AS text"
    )
    pairs_df = create_df(spark, [(1, 0), (2, 0), (6, 7)], "a BIGINT, b BIGINT")
    with override_settings(spark, {BROADCAST_LIMIT_SETTING: "20k"}):
        candidates = checkpoint_as_table(texts_df)
        verified_df = _verify_pairs(pairs_df, candidates, MinMaxHash())
        assert not candidates.fits_broadcast
        assert "hashpartitioning" not in get_physical_plan(verified_df)
        assert_rows_equal(verified_df, [(1, 0), (6, 7)])


def test_edge_case_rows(spark):
    long_doc_words = [f"w{n}" for n in range(300_000)]
    rows = [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \t\n"),
            (5, "One"),
            (6, "one\n"),
            (7, "É"),
            (8, "é"),
        ],
        *[(10, "a b c d e"), (11, "a b c d e f"), (12, "k l m n"), (13, "k l m n o")],
        *[
            (20, "x y"),
            (20, "x y"),
            (20, "p q"),
            (19, "p q"),
            (21, "x y"),
            (None, "x y"),
        ],
        *[
            (30, " ".join(long_doc_words)),
            (31, " ".join(long_doc_words[:-9])),
            (32, " ".join(long_doc_words[:200_000])),
        ],
    ]
    marked_df = mark_near_duplicates(
        with_conflicting_columns(create_df(spark, rows)), MinMaxHash(shingle_words=2)
    )
    expected = [
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 0, 4),
            (5, 1, 5),
            (6, 1, 5),
            (7, 1, 7),
            (8, 1, 8),
        ],
        *[(10, 4, 10), (11, 5, 10), (12, 3, 12), (13, 4, 13)],
        *[
            (20, 1, 19),
            (20, 1, 19),
            (20, 1, 19),
            (19, 1, 19),
            (21, 1, 19),
            (None, 1, None),
        ],
        *[(30, 299_999, 30), (31, 299_990, 30), (32, 199_999, 32)],
    ]
    assert_rows_equal(
        marked_df.select(RESULT_COLUMNS), [(*row, row[0] == row[2]) for row in expected]
    )
    assert_conflicting_columns_preserved(marked_df)


def test_empty_input(spark):
    assert (
        mark_near_duplicates(create_df(spark, [])).select(RESULT_COLUMNS).collect()
        == []
    )


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    texts = pa.array(
        [
            " ".join(f"{pair_id}.{n}" for n in word_ids)
            for pair_id in range(3000)
            for word_ids in ((0, 1, 2), (1, 2, 3))
        ]
    )
    hasher = MinMaxHash(shingle_words=1, n_bands=8, permutations_per_band=2)
    signatures = hasher.signatures(hasher.shingles(texts)).T.copy().view(np.uint32)
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert signatures.shape[1] == 32
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.8 * (0.5 * 0.5 / 32)
