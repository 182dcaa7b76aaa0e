"""Detect and remove benchmark contamination in training text using only built-in Spark functions.

Benchmark items are split into word n-grams and their hashes are broadcast. Each document n-gram is looked up by
hash, and candidate matches are verified against the actual words. Only matches are shuffled.

Words are sequences of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Texts are never
truncated, and null texts have no words. An item shorter than the n-gram size yields one n-gram; an item without words
yields none. Items that share an ID count as one, and items with a null ID still match but are not listed. Each
document row is evaluated on its own text, whether its ID is null, unique or duplicated. Other columns pass through
unless overwritten by an output column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchbook.llm.frames import (
    ascii_lower,
    evaluate_once,
    row_key,
    unique_column_name,
    join_results,
)
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint_as_table

# List characters individually so the JVM uses a lookup table. Ranges are tested one by one, which is much slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_GAP_PATTERN = f"[{_SEPARATORS}]*"


def mark_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag documents that share an n-gram with the benchmark, which must have ``item_id`` and ``text`` columns.

    Adds ``n_words``, ``n_hit`` (words covered by a matching n-gram), ``item_ids`` (sorted IDs of the matching
    items), ``contaminated``, and ``clean_text`` (the text without matched words and their trailing separators).
    """
    hits = _find_hits(documents_df, benchmark_df, window_words, id_column, text_column)
    empty_item_ids = F.array().cast(hits.rows.schema["item_ids"].dataType)

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "n_hit": F.zeroifnull(F.array_size(result["positions"])).cast("long"),
            "item_ids": F.coalesce(result["item_ids"], empty_item_ids),
            "contaminated": result.isNotNull(),
            "clean_text": F.when(result.isNull(), F.col(text_column)).otherwise(
                _remove_words(F.col(text_column), result["positions"])
            ),
        }

    n_words = F.regexp_count(
        F.ifnull(text_column, F.lit("")), F.lit(_WORD_PATTERN)
    ).cast("long")
    return join_results(
        documents_df.withColumn("n_words", n_words),
        row_key(id_column, text_column),
        hits,
        build_columns,
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, leaving the columns unchanged."""
    hits = _find_hits(
        documents_df, benchmark_df, window_words, id_column, text_column
    ).select("key", "true AS is_hit")
    is_clean_column = unique_column_name(documents_df, "is_clean")
    flagged_df = join_results(
        documents_df,
        row_key(id_column, text_column),
        hits,
        lambda result: {is_clean_column: result.isNull()},
    )
    return flagged_df.where(is_clean_column).drop(is_clean_column)


def _find_hits(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int,
    id_column: str,
    text_column: str,
) -> MeasuredFrame:
    """Return the sorted ``positions`` of matched words and the ``item_ids`` for each ``key`` with a match."""
    benchmark_ngrams = _build_benchmark_ngrams(benchmark_df, window_words)
    tokenized_df = documents_df.select(
        evaluate_once(key=row_key(id_column, text_column), words=_words(text_column))
    )
    ngrams_df = _extract_ngrams(
        tokenized_df, sorted(benchmark_ngrams.figures["lengths"]) or [window_words]
    )
    # If the hashes are small enough to broadcast, the phrase is only computed for n-grams that pass the semi join.
    candidates_df = join_lookup(
        ngrams_df,
        benchmark_ngrams.select("hash"),
        ["hash"],
        "left_semi",
        spread_by=["key", "start"],
    )
    phrases_df = candidates_df.groupBy("key", "phrase").agg(
        F.collect_set("start").alias("starts")
    )
    verified_df = join_lookup(
        phrases_df,
        benchmark_ngrams.select("phrase", "length", "item_ids"),
        ["phrase"],
        spread_by=["key"],
    )
    positions = F.expr(
        "flatten(transform(starts, start -> sequence(start, start + length - 1)))"
    )
    return checkpoint_as_table(
        verified_df.groupBy("key").agg(
            _array_union_agg(positions).alias("positions"),
            _array_union_agg(F.col("item_ids")).alias("item_ids"),
        )
    )


def _build_benchmark_ngrams(
    benchmark_df: DataFrame, window_words: int
) -> MeasuredFrame:
    """Return each distinct n-gram's ``phrase``, ``length`` and ``hash``, with the ``item_ids`` that contain it."""
    tokenized_df = benchmark_df.select("item_id", evaluate_once(words=_words("text")))
    ngrams_df = _extract_ngrams(
        tokenized_df.withColumn("n_words", F.array_size("words")),
        range(1, window_words + 1),
    )
    longest_ngrams_df = ngrams_df.where(
        F.col("length") == F.least("n_words", F.lit(window_words))
    )
    distinct_df = longest_ngrams_df.groupBy("hash", "phrase", "length").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    return checkpoint_as_table(distinct_df, lengths="collect_set(length)")


def _extract_ngrams(tokenized_df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into n-grams of the given lengths, with ``start``, ``length``, ``hash`` and ``phrase``."""

    def build_hash_clause(length: int) -> str:
        words_sql = ", ".join(
            f"get(words, start + {offset})" for offset in range(length)
        )
        return f"WHEN {length} THEN xxhash64({words_sql})"

    return (
        tokenized_df.selectExpr("*", "posexplode(words) AS (start, first_word)")
        .withColumn("length", F.explode(F.lit(list(lengths))))
        .where("start + length <= array_size(words)")
        .withColumn(
            "hash",
            F.expr(
                f"CASE length {' '.join(map(build_hash_clause, lengths))} ELSE 0 END"
            ),
        )
        .withColumn(
            "phrase", F.expr("array_join(slice(words, start + 1, length), ' ')")
        )
        .drop("words", "first_word")
    )


def _words(text_column: str) -> Column:
    return F.regexp_extract_all(ascii_lower(text_column), F.lit(_WORD_PATTERN), 0)


def _array_union_agg(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_list(arrays))))


def _remove_words(text: Column, positions: Column) -> Column:
    """Remove the words at ``positions``, which must be ascending. Runs in time linear in the text length."""
    deltas = F.array_compact(
        F.zip_with(
            positions, F.array_prepend(positions, -1), lambda curr, prev: curr - prev
        )
    )
    hit_mask = F.flatten(
        F.transform(
            deltas,
            lambda delta: F.array_append(F.array_repeat(F.lit(False), delta - 1), True),
        )
    )
    segments = F.regexp_extract_all(text, F.lit(_WORD_PATTERN + _GAP_PATTERN), 0)
    clean_segments = F.zip_with(
        segments,
        hit_mask,
        lambda segment, is_hit: F.when(~is_hit.eqNullSafe(True), segment),
    )
    return F.concat(
        F.regexp_extract(text, rf"\A{_GAP_PATTERN}", 0),
        F.array_join(clean_segments, ""),
    )
