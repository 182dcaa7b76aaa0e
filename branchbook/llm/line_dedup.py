"""Near-duplicate line removal using an exact set-similarity join (Xiao, Wang, Lin and Yu, 2008).

Each line is represented as a set of words, sorted by ascending corpus frequency. Two lines that meet the threshold
must share a word in their *prefixes* (their first few words), so lines are only compared within prefix-word buckets.
Length, position and sketch filters prune the candidate pairs, and the rest are verified against the actual words.

A line is keyed by ``doc`` and ``spot``. ``spot`` packs the document's text hash into the high 32 bits and the line
number into the low bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchbook.functions.merges import merge_aggregates
from branchbook.llm.arrays import RaggedArray, TokenizedTexts, concat_ranges
from branchbook.llm.frames import (
    evaluate_once,
    checkpoint_after_cleanup,
    unique_column_name,
)
from branchbook.llm.set_filters import (
    find_top_candidates,
    exact_threshold,
    parity_sketches,
)
from branchbook.llm.tiles import assign_tiles, union_probe_and_build, map_tiles
from branchbook.llm.workers import count_slots, map_texts
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import MeasuredFrame, checkpoint_as_table

_LINE_KEY = ["doc", "spot"]
_FIRST_LINE_ID_SQL = "shiftleft(bigint(hash(text)), 32)"
_LINE_NUMBER_SQL = "int(spot & 2147483647)"
_MAX_SKETCH_WORDS = 32
_CANDIDATE_SCHEMA = "bucket BIGINT, doc BIGINT, spot BIGINT, earlier_doc BIGINT, earlier_spot BIGINT, slack BIGINT, has_more BOOLEAN"

# A word's rank has its frequency class in the top byte and its hash in the rest. Its bucket is the top six bytes.
_CLASS_SHIFT = 56
_BUCKET_SHIFT = 16


def remove_similar_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_columns: tuple[str, str] = ("n_lines", "n_removed"),
    counter_bits: int = 22,
    tile_side: int = 4096,
) -> DataFrame:
    """Remove each line whose word-level Jaccard similarity to any earlier line, kept or not, meets the threshold.

    Lines are split on line feeds and ordered by document id, then line number. Words are split on ASCII whitespace
    and ASCII-lowercased. Texts and lines are never truncated. Every row is returned with its deduplicated text and
    its original and removed line counts in ``count_columns``. Other columns pass through unless overwritten by these.

    Blank lines are preserved. A null text stays null and has zero lines. Rows with the same id and text are treated
    as one document and get the same result. Different texts with the same id are ordered by hash. Rows with a null
    id are excluded from deduplication.

    Corpus word frequencies are estimated with ``2 ** counter_bits`` counters, broadcast at one byte each.
    ``counter_bits`` and ``tile_side`` (the number of lines compared at once) affect performance, never the result.
    """
    doc_id = F.col(id_column).cast("long")
    texts = documents.select(
        doc_id.alias("doc"), F.col(text_column).alias("text")
    ).dropna()
    similarity_join = _SimilarityJoin(texts, exact_threshold(threshold), tile_side)
    lines = similarity_join.distinct_lines(counter_bits)
    retained_lines = checkpoint_after_cleanup(
        join_lookup(
            lines.select(_LINE_KEY),
            similarity_join.later_matches(lines),
            _LINE_KEY,
            "left_anti",
        )
        .groupBy(F.expr("struct(doc, int(shiftright(spot, 32)) AS text_hash) AS key"))
        .agg(F.expr(f"sort_array(collect_list({_LINE_NUMBER_SQL})) AS numbers"))
    )

    key_col, numbers_col, before_col, after_col = (
        unique_column_name(documents, name)
        for name in ("key", "numbers", "before", "after")
    )
    deduped = F.when(doc_id.isNull(), F.col(before_col)).otherwise(
        _filter_lines(F.col(before_col), F.col(numbers_col))
    )
    n_before, n_after = (
        F.zeroifnull(F.array_size(name)).cast("long")
        for name in (before_col, after_col)
    )
    # retained_lines has a row for nearly every document, so like the corpus it is too large to broadcast.
    return (
        documents.withColumn(
            key_col,
            F.struct(doc_id.alias("doc"), F.hash(text_column).alias("text_hash")),
        )
        .join(retained_lines.rows.toDF(key_col, numbers_col), key_col, "left")
        .select("*", evaluate_once(**{before_col: F.split(text_column, "\n")}))
        .select("*", evaluate_once(**{after_col: deduped}))
        .withColumns(dict(zip(count_columns, (n_before, n_before - n_after))))
        .withColumn(text_column, F.array_join(after_col, "\n"))
        .drop(key_col, numbers_col, before_col, after_col)
    )


def _filter_lines(lines: Column, line_numbers: Column) -> Column:
    """Keep blank lines and those in ``line_numbers`` (sorted ascending), in time linear in the text length."""
    gaps = F.zip_with(
        line_numbers,
        F.array_prepend(line_numbers, -1),
        lambda number, previous: number - previous - 1,
    )
    mask_runs = F.transform(
        F.array_compact(gaps),
        lambda gap: F.array_append(F.array_repeat(F.lit(False), gap), True),
    )
    keep_mask = F.coalesce(F.flatten(mask_runs), F.array())
    return F.array_compact(
        F.zip_with(
            lines, keep_mask, lambda line, keep: F.when(keep | ~line.rlike(r"\S"), line)
        )
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    texts: DataFrame
    threshold: Fraction
    tile_side: int

    def distinct_lines(self, counter_bits: int) -> DataFrame:
        """Return the first line for each distinct word set, with the set's ``size``, ``sketch`` and ``prefix``."""
        counts = count_slots(
            self.texts.select("text"),
            partial(_counter_indices, counter_bits),
            1 << counter_bits,
        )
        classes = self.texts.sparkSession.sparkContext.broadcast(
            _frequency_class(counts)
        )
        texts = self.texts.withColumn("first_spot", F.expr(_FIRST_LINE_ID_SQL))
        schema = "fingerprint BINARY, doc BIGINT, spot BIGINT, size BIGINT, sketch BINARY, prefix ARRAY<BIGINT>"
        signatures = map_texts(
            texts, partial(_build_line_signatures, self.threshold, classes), schema
        )
        first = F.min(F.struct(*_LINE_KEY, "size", "sketch", "prefix")).alias("first")
        return checkpoint_after_cleanup(
            signatures.where("size > 0")
            .groupBy("fingerprint")
            .agg(first)
            .select("first.*")
        ).rows

    def later_matches(self, lines: DataFrame) -> MeasuredFrame:
        """Return the keys of lines that are near-duplicates of an earlier line.

        One match is enough to drop a line, so each line is first verified against only its best candidate, chosen
        within a random block if the bucket is skewed. This resolves a large cluster of near-duplicates in linear
        time. Lines that remain unresolved are then checked against every candidate in every block.
        """
        skewed_buckets = self._crowded_buckets(lines)
        results = self._try_closest(_explode_postings(lines), skewed_buckets)
        current_skewed = skewed_buckets
        while current_skewed.max_rows:
            unmatched = join_lookup(
                lines, _select_matched_lines(results), _LINE_KEY, "left_anti"
            )
            next_skewed = self._crowded_buckets(unmatched)
            if (
                2 * (next_skewed.figures["n_blocks"] or 0)
                > current_skewed.figures["n_blocks"]
            ):
                break
            postings = join_lookup(
                _explode_postings(unmatched),
                current_skewed.select("bucket"),
                ["bucket"],
                "left_semi",
                spread_by=_LINE_KEY,
            )
            results = results.union(self._try_closest(postings, next_skewed))
            current_skewed = next_skewed
        return _select_matched_lines(results).union(
            self._try_all(lines, results, skewed_buckets)
        )

    def _crowded_buckets(self, lines: DataFrame) -> MeasuredFrame:
        """Return ``n_blocks`` for each skewed bucket that exceeds one tile. Only frequent words can qualify."""
        min_frequent_bucket = int(_frequency_class(np.array(self.tile_side))) << (
            _CLASS_SHIFT - _BUCKET_SHIFT
        )
        sizes = (
            _explode_postings(lines)
            .where(F.col("bucket") >= min_frequent_bucket)
            .groupBy("bucket")
            .count()
        )
        blocks = sizes.selectExpr(
            "bucket", f"ceil(count / {self.tile_side}) AS n_blocks"
        ).where("n_blocks > 1")
        return checkpoint_as_table(blocks, n_blocks="sum(n_blocks)")

    def _try_closest(
        self, postings: DataFrame, skewed_buckets: MeasuredFrame
    ) -> MeasuredFrame:
        """Verify the best candidate of each line that has one.

        ``matched`` holds the outcome. If the line has other candidates, ``untried`` lists its candidate buckets.
        """
        salted_bucket = F.xxhash64(
            "bucket", F.pmod(F.xxhash64("bucket", *_LINE_KEY), "n_blocks")
        )
        blocks = join_lookup(
            postings, skewed_buckets, ["bucket"], "left", spread_by=_LINE_KEY
        )
        blocks = blocks.withColumn(
            "bucket", F.nvl2("n_blocks", salted_bucket, F.col("bucket"))
        ).drop("n_blocks")
        candidates = map_tiles(
            blocks,
            partial(_generate_candidates, self.threshold),
            _CANDIDATE_SCHEMA,
            keys=["bucket"],
        )
        earlier_key = F.struct("earlier_doc", "earlier_spot")
        has_more = F.bool_or("has_more") | (F.min(earlier_key) != F.max(earlier_key))
        best_candidates = candidates.groupBy(_LINE_KEY).agg(
            F.max_by(earlier_key, "slack").alias("closest"),
            F.when(has_more, F.collect_list("bucket")).alias("untried"),
        )
        pairs = checkpoint_after_cleanup(
            best_candidates.select(*_LINE_KEY, "closest.*", "untried")
        ).rows

        texts = self._texts_of(
            pairs.select(_LINE_KEY).union(pairs.select("earlier_doc", "earlier_spot"))
        )
        earlier_texts = texts.select(
            "doc AS earlier_doc", "spot AS earlier_spot", "text AS earlier_text"
        )
        text_pairs = join_lookup(
            pairs.join(texts.for_join(), _LINE_KEY),
            earlier_texts,
            ["earlier_doc", "earlier_spot"],
            spread_by=_LINE_KEY,
        )
        schema = "doc BIGINT, spot BIGINT, untried ARRAY<BIGINT>, matched BOOLEAN"
        return checkpoint_after_cleanup(
            map_texts(text_pairs, partial(_verify_candidates, self.threshold), schema)
        )

    def _try_all(
        self, lines: DataFrame, results: MeasuredFrame, skewed_buckets: MeasuredFrame
    ) -> MeasuredFrame:
        """Check unresolved lines against all their candidates and return those with a match.

        Line texts are joined to the tiles so that candidate pairs are never materialized as rows.
        """
        merge_funcs = {
            "matched": F.bool_or,
            "untried": lambda name: F.flatten(F.collect_list(name)),
        }
        merged_results = checkpoint_as_table(
            merge_aggregates(results.rows, _LINE_KEY, merge_funcs)
        )
        unmatched = _explode_postings(
            join_lookup(lines, merged_results, _LINE_KEY, "left").where(
                "matched IS NOT TRUE"
            )
        )
        probe_side = checkpoint_as_table(
            join_lookup(
                unmatched, skewed_buckets, ["bucket"], "left", spread_by=_LINE_KEY
            )
            .where("n_blocks IS NOT NULL OR array_contains(untried, bucket)")
            .drop("matched", "untried", "n_blocks")
        )
        if not probe_side.max_rows:
            return probe_side.select(*_LINE_KEY)

        numerator, denominator = self.threshold.as_integer_ratio()
        size_aggs = [F.min("size").alias("least"), F.max("size").alias("most")]
        size_bounds = probe_side.narrow(
            lambda rows: rows.groupBy("bucket").agg(*size_aggs)
        )
        build_side = join_lookup(
            _explode_postings(lines), size_bounds, ["bucket"], spread_by=_LINE_KEY
        )
        build_side = build_side.where(
            f"{denominator} * size >= {numerator} * least AND {numerator} * size <= {denominator} * most"
        )
        postings = checkpoint_as_table(
            union_probe_and_build(probe_side.rows, build_side.drop("least", "most"))
        ).rows
        tiles = assign_tiles(postings, _LINE_KEY, self.tile_side).join(
            self._texts_of(postings).rows, _LINE_KEY
        )
        return checkpoint_after_cleanup(
            map_tiles(
                tiles, partial(_search_tiles, self.threshold), "doc BIGINT, spot BIGINT"
            )
        )

    def _texts_of(self, lines: DataFrame) -> MeasuredFrame:
        """Look up the ``text`` of each of the given lines."""
        line_ids_by_doc = checkpoint_as_table(
            lines.groupBy("doc").agg(F.collect_set("spot").alias("spots"))
        )
        split_columns = evaluate_once(
            first_spot=F.expr(_FIRST_LINE_ID_SQL), lines=F.split("text", "\n")
        )
        return checkpoint_as_table(
            join_lookup(self.texts, line_ids_by_doc, ["doc"])
            .select("doc", "spots", split_columns)
            .withColumn("spot", F.explode("spots"))
            .where(f"spot = first_spot + {_LINE_NUMBER_SQL}")
            .selectExpr(*_LINE_KEY, f"get(lines, {_LINE_NUMBER_SQL}) AS text")
        )


def _explode_postings(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("*", "posexplode(prefix) AS (position, bucket)").drop(
        "prefix"
    )


def _select_matched_lines(results: MeasuredFrame) -> MeasuredFrame:
    return results.where("matched").select(*_LINE_KEY)


def _frequency_class(counts: np.ndarray) -> np.ndarray:
    """Quantize each count to one byte on a log scale, with four classes per doubling."""
    return (4 * np.log2(counts + 1, dtype=np.float32)).astype(np.uint8)


def _counter_indices(counter_bits: int, rows: pa.RecordBatch) -> np.ndarray:
    return TokenizedTexts(rows["text"]).hashes().values.view(np.int64) & (
        (1 << counter_bits) - 1
    )


def _build_line_signatures(
    threshold: Fraction, classes: Broadcast, texts: pa.RecordBatch
) -> dict:
    lines = pc.split_pattern(texts["text"], "\n")
    hashes = TokenizedTexts(lines.flatten()).hashes()
    freq_classes = classes.value[
        hashes.values.view(np.int64) & (len(classes.value) - 1)
    ].astype(np.uint64)
    word_sets = RaggedArray(
        freq_classes << _CLASS_SHIFT | hashes.values >> (64 - _CLASS_SHIFT),
        hashes.offsets,
    ).sorted_sets()
    min_overlap = -(-word_sets.sizes * threshold.numerator // threshold.denominator)
    prefixes = word_sets.heads(
        np.minimum(word_sets.sizes - min_overlap + 1, word_sets.sizes)
    )
    return {
        "fingerprint": word_sets.fingerprints(),
        "doc": texts["doc"].take(lines.value_parent_indices()),
        "spot": concat_ranges(
            texts["first_spot"].to_numpy(), lines.value_lengths().to_numpy()
        ),
        "size": word_sets.sizes,
        "sketch": parity_sketches(
            word_sets, 4 * float(1 - threshold), _MAX_SKETCH_WORDS
        ),
        "prefix": RaggedArray(
            prefixes.values >> _BUCKET_SHIFT, prefixes.offsets
        ).to_lists(),
    }


def _find_earlier_candidates(
    tiles: pa.RecordBatch, offsets: np.ndarray, threshold: Fraction, limit: int | None
) -> Iterator[tuple[np.ndarray, ...]]:
    docs, line_ids = (tiles[name].to_numpy() for name in _LINE_KEY)

    def is_after(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(
            docs[left] == docs[right],
            line_ids[left] > line_ids[right],
            docs[left] > docs[right],
        )

    return find_top_candidates(tiles, offsets, threshold, is_after, limit)


def _generate_candidates(
    threshold: Fraction, tiles: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[dict]:
    for later, earlier, slack, has_more in _find_earlier_candidates(
        tiles, offsets, threshold, limit=1
    ):
        later_columns = {
            name: tiles[name].take(later) for name in ("bucket", *_LINE_KEY)
        }
        earlier_columns = {
            f"earlier_{name}": tiles[name].take(earlier) for name in _LINE_KEY
        }
        yield later_columns | earlier_columns | {"slack": slack, "has_more": has_more}


def _verify_candidates(threshold: Fraction, pairs: pa.RecordBatch) -> dict:
    later, earlier = (
        map(_word_set, pairs[name].cast(pa.binary()).to_pylist())
        for name in ("text", "earlier_text")
    )
    matched = [
        _are_similar(words, other_words, threshold)
        for words, other_words in zip(later, earlier)
    ]
    return {name: pairs[name] for name in (*_LINE_KEY, "untried")} | {
        "matched": matched
    }


def _search_tiles(
    threshold: Fraction, tiles: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[dict]:
    texts = tiles["text"].cast(pa.binary()).to_pylist()
    matched = set()
    for later, earlier, _, _ in _find_earlier_candidates(
        tiles, offsets, threshold, limit=None
    ):
        for line, pairs in groupby(
            zip(later.tolist(), earlier.tolist()), itemgetter(0)
        ):
            words = _word_set(texts[line])
            if any(
                _are_similar(words, _word_set(texts[candidate]), threshold)
                for _, candidate in pairs
            ):
                matched.add(line)
    yield {name: tiles[name].take(np.fromiter(matched, np.int64)) for name in _LINE_KEY}


def _word_set(line: bytes) -> set[bytes]:
    return set(line.lower().split())


def _are_similar(
    words: set[bytes], other_words: set[bytes], threshold: Fraction
) -> bool:
    n_common = len(words & other_words)
    return threshold.denominator * n_common >= threshold.numerator * (
        len(words) + len(other_words) - n_common
    )
