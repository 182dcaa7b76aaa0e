"""Test the filtered similarity join for line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest

from branchbook.llm.line_dedup import remove_similar_lines
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    create_df,
    generate_words,
    meets_jaccard_threshold,
    with_conflicting_columns,
    split_words,
)

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed"]


def brute_force(rows, threshold):
    seen_word_sets, result = [], []
    for doc_id, text in sorted(rows):
        lines, unique_lines = text.split("\n"), []
        for line in lines:
            words = set(split_words(line))
            if not any(
                meets_jaccard_threshold(words, other, threshold)
                for other in seen_word_sets
            ):
                unique_lines.append(line)
            seen_word_sets.append(words)
        result.append(
            (
                doc_id,
                "\n".join(unique_lines),
                len(lines),
                len(lines) - len(unique_lines),
            )
        )
    return result


def generate_corpus(seed):
    """Build a small-vocabulary corpus. A third of lines are near-duplicates of one line; many are near the threshold."""
    rng = random.Random(seed)
    hot_line = generate_words(rng, 30, 200)
    base_lines = [
        generate_words(rng, n_words, 200)
        for n_words in [0, 1, 2, 3, 4, 5, 5, 6, 9, 14, 20, 45, 400] * 4
    ]

    def generate_line():
        if rng.random() < 1 / 3:
            return " ".join([*hot_line, f"id{rng.random()}"])
        words = rng.choice(base_lines)
        return " ".join(
            apply_random_edits(rng, words, rng.randint(0, 1 + len(words) // 4))
        )

    ids = rng.sample(range(-99, 999), 170)
    return [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 9))))
        for doc_id in ids
    ]


@pytest.mark.parametrize(
    ("threshold", "tile_side", "counter_bits"),
    [("0.8", 4096, 22), ("0.8", 8, 4), ("0.5", 16, 12)],
)
def test_matches_brute_force(spark, threshold, tile_side, counter_bits):
    rows = generate_corpus(tile_side)
    cleaned_df = remove_similar_lines(
        create_df(spark, rows),
        float(threshold),
        tile_side=tile_side,
        counter_bits=counter_bits,
    )
    assert_rows_equal(cleaned_df.select(RESULT_COLUMNS), brute_force(rows, threshold))


def test_matches_brute_force_without_broadcast_joins(spark, no_broadcast):
    rows = generate_corpus(3)
    cleaned_df = remove_similar_lines(
        create_df(spark, rows), tile_side=200, counter_bits=12
    )
    assert_rows_equal(cleaned_df.select(RESULT_COLUMNS), brute_force(rows, "0.8"))


def test_handles_edge_case_rows(spark):
    long_line = " ".join(f"w{n}" for n in range(100_000))
    many_lines = "\n".join(f"line{n}" for n in range(30_000))
    cases = [
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 1, 0)),
        ((3, "\n \n\n"), ("\n \n\n", 4, 0)),
        (
            (4, "a b c d\n\nD c B a a\r\n\na b c d e\na b c x"),
            ("a b c d\n\n\na b c x", 6, 2),
        ),
        ((5, "a b c d e f"), ("", 1, 1)),
        ((6, "same row"), ("same row", 1, 0)),
        ((6, "same row"), ("same row", 1, 0)),
        ((6, "same id\na b c d"), ("same id", 2, 1)),
        ((None, "no id\na b c d"), ("no id\na b c d", 2, 0)),
        ((7, "no id\nÉ\né"), ("no id\nÉ\né", 3, 0)),
        ((8, f"{long_line}\n{long_line} more"), (long_line, 2, 1)),
        ((9, f"{many_lines}\nline0"), (many_lines, 30_001, 1)),
        ((10, "k l m n\nK\vL\fM\tN o o\r"), ("k l m n", 2, 1)),
        ((11, "p q r s\np q r\xa0s"), ("p q r s\np q r\xa0s", 2, 0)),
    ]
    cleaned_df = remove_similar_lines(
        with_conflicting_columns(create_df(spark, [row for row, _ in cases])),
        counter_bits=12,
    )
    assert_rows_equal(
        cleaned_df.select(RESULT_COLUMNS),
        [(row[0], *expected) for row, expected in cases],
    )
    assert_conflicting_columns_preserved(cleaned_df)


def test_handles_empty_input(spark):
    assert (
        remove_similar_lines(create_df(spark, []), counter_bits=4)
        .select(RESULT_COLUMNS)
        .collect()
        == []
    )
