"""Test benchmark n-gram matching against a brute-force word-by-word search."""

from __future__ import annotations

import random
import re

from branchbook.llm.decontamination import drop_contaminated, mark_contamination
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    create_df,
    generate_words,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id BIGINT, text STRING"
RESULT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(doc_id, text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        n = min(len(item), 10)
        ngrams = [item[start : start + n] for start in range(len(item) - n + 1) if n]
        for start in (
            start for start in range(len(words)) if words[start : start + n] in ngrams
        ):
            hit_positions.update(range(start, start + n))
            matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


def test_contamination_matches_brute_force(spark, either_join):
    rng = random.Random(0)
    passages = [
        generate_words(rng, n_words) for n_words in (1, 2, 3, 9, 10, 11, 25, 40)
    ]
    items = [(n, ", ".join(words)) for n, words in enumerate(passages)]
    items += [
        (20, items[7][1]),
        (20, items[7][1]),
        (20, "Ünï code_7"),
        (21, None),
        (22, "?!"),
        (None, "no id"),
    ]
    rows = [
        (1000, None),
        (1001, ""),
        (None, "ÜNÏ code 7 Ünï CODE-7"),
        (1002, "No, id!"),
        (1002, "No, id!"),
        (1002, "id"),
    ]
    for doc_id in range(150):
        passage = rng.choice(passages)[rng.randint(0, 2) : rng.randint(8, 40)]
        words = [
            *generate_words(rng, rng.randint(0, 9)),
            *passage * rng.randint(0, 2),
            *generate_words(rng, rng.randint(0, 2)),
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    rng.choice([word, word.upper()]) + rng.choice(" \n.[`")
                    for word in words
                ),
            )
        )
    docs_df = with_conflicting_columns(create_df(spark, rows))
    benchmark_df = with_conflicting_columns(create_df(spark, items, ITEM_SCHEMA))

    marked_df = mark_contamination(docs_df, benchmark_df)
    assert_rows_equal(
        marked_df.select(RESULT_COLUMNS), [brute_force(*row, items) for row in rows]
    )
    assert_conflicting_columns_preserved(marked_df)
    assert not re.search("Python|Arrow", get_physical_plan(marked_df))
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in rows if not brute_force(*row, items)[-1]],
    )


def test_removes_contaminated_spans_from_short_and_long_texts(spark):
    filler = "x " * 100_000
    rows = [
        (1, "-- Keep; one TWO three four, and this.\nTwo three four"),
        (2, "one two"),
        (3, None),
    ]
    rows.append((4, filler + "one two three. " * 20_000 + "end"))
    marked_df = mark_contamination(
        create_df(spark, rows),
        create_df(spark, [(7, "one two three four")], ITEM_SCHEMA),
        window_words=3,
    )
    expected = [
        (1, 7, "-- Keep; and this.\n"),
        (2, 0, "one two"),
        (3, 0, None),
        (4, 60_000, filler + "end"),
    ]
    assert_rows_equal(marked_df.select("doc_id", "n_hit", "clean_text"), expected)


def test_matches_all_separators_without_slow_regex_ranges(spark):
    rows = [
        (code_point, f"one{chr(code_point)}two")
        for code_point in (*range(258), 0x2028, 0x1F600)
    ]
    items = [(7, "one two")]
    marked_df = mark_contamination(
        create_df(spark, rows), create_df(spark, items, ITEM_SCHEMA)
    )
    assert_rows_equal(
        marked_df.select(RESULT_COLUMNS), [brute_force(*row, items) for row in rows]
    )
    char_classes = re.findall(r"\[\^?\\x00[^]]*]", get_physical_plan(marked_df))
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_long_words_and_separator_runs_are_not_split(spark):
    word = "aé\U0001f600" * 100_000
    gap = " ." * 100_000
    marked_df = mark_contamination(
        create_df(spark, [(1, f"{gap}{word} one{gap}end")]),
        create_df(spark, [(7, "one")], ITEM_SCHEMA),
    )
    assert_rows_equal(
        marked_df.select("n_words", "n_hit", "clean_text"), [(3, 1, f"{gap}{word} end")]
    )


def test_handles_empty_input(spark):
    assert (
        mark_contamination(
            create_df(spark, []), create_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert_rows_equal(
        mark_contamination(
            create_df(spark, [(1, "a")]), create_df(spark, [], ITEM_SCHEMA)
        ).select(RESULT_COLUMNS),
        [(1, 1, 0, [], False)],
    )
