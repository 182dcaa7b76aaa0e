"""Test n-gram hashing, slot counting, tiling and connected components against naive reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from branchbook.llm.arrays import TokenizedTexts
from branchbook.llm.components import connected_components
from branchbook.llm.tiles import assign_tiles, map_tiles
from branchbook.llm.workers import count_slots
from branchbook.session import override_settings
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import find_components, create_df, split_words

FRAGMENTS = st.sampled_from(
    ["a", "A", "b", " ", " ", "\n", "\x0b", "\x00", "\xa0", "É", "é", "x" * 7, "y" * 63]
)
TEXTS = st.lists(
    st.none() | st.lists(FRAGMENTS, max_size=14).map("".join), min_size=1, max_size=8
)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None, max_examples=300)
def test_ngram_hashes_match_iff_words_match(texts, n):
    hashed = (
        TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
        .hashes()
        .ngrams(n)
    )
    pairs = set()
    for words, hashes, distinct in zip(
        map(split_words, texts), hashed, hashed.sorted_sets(), strict=True
    ):
        ngrams = [
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, bool(words)))
        ]
        pairs |= set(zip(ngrams, hashes.tolist(), strict=True))
        assert distinct.tolist() == sorted(set(hashes.tolist()))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_count_slots_aggregates_across_partitions(spark):
    df = spark.range(50_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 7, id) AS slot", "'' AS text"
    )
    counts = count_slots(df, lambda batch: batch["slot"].to_numpy(), 60_000)
    assert np.array_equal(
        counts,
        np.bincount([7 if n % 3 == 0 else n for n in range(50_000)], minlength=60_000),
    )


def test_tiles_are_bounded_and_cover_each_candidate_pair_once(spark, either_join):
    entries = [
        (0 if n % 3 == 0 else n % 40, n, n % 4 != 0, n % 5 != 0) for n in range(600)
    ]
    tiles = defaultdict(list)
    tiled_df = assign_tiles(
        create_df(
            spark, entries, "bucket BIGINT, member BIGINT, seeks BOOLEAN, hosts BOOLEAN"
        ),
        ["member"],
        20,
    )
    for row in tiled_df.collect():
        tiles[row.bucket, row.tile].append(row)
    pair_counts = Counter(
        (a.member, b.member)
        for rows in tiles.values()
        for a, b in product(rows, rows)
        if a.seeks and b.hosts
    )
    assert pair_counts == Counter(
        (a[1], b[1])
        for a, b in product(entries, entries)
        if a[0] == b[0] and a[2] and b[3]
    )
    assert max(map(len, tiles.values())) < 70


def test_tiles_are_not_split_across_arrow_batches(spark):
    def compute_sizes(tiles, offsets):
        yield {"bucket": tiles["bucket"].take(offsets[:-1]), "size": np.diff(offsets)}

    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS bucket", "0 AS tile")
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_rows_equal(
            map_tiles(df, compute_sizes, "bucket BIGINT, size BIGINT"),
            [(n, 2 * n + 1) for n in range(20)],
        )


def test_connected_components_on_chain_star_and_incremental_edges(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    initial_edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (1000, 1000),
        (1001, 1002),
    ]
    new_edges = [(1002, 799), (2000, 2001)]
    initial_components = connected_components(
        create_df(spark, initial_edges, "a BIGINT, b BIGINT")
    )
    expected = find_components(
        {node for edge in initial_edges + new_edges for node in edge},
        initial_edges + new_edges,
    )
    actual_df = connected_components(
        create_df(spark, new_edges, "a BIGINT, b BIGINT"), initial_components
    ).rows.select("node", "component")
    assert sorted(collect_rows(actual_df)) == sorted(
        (node, min_id) for node, min_id in expected.items() if node != min_id
    )
