"""Tests for wavelet matrices and the token store built on them against plain token ID arrays."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from branchbook.llm.pieces import get_tokenizer_path
from branchbook.llm.token_store import TokenStore
from branchbook.llm.wavelet import WaveletMatrix
from branchbook.session import override_settings
from tests.comparing import assert_rows_equal
from tests.llm.corpus import create_df, generate_words, with_conflicting_columns


@pytest.mark.parametrize(
    ("length", "n_ids"),
    [(1, 1), (511, 2), (512, 256), (513, 257), (9000, 5), (200_000, 150_000)],
)
def test_access_rank_and_select(length, n_ids):
    rng = np.random.default_rng(length)
    ids = (3 * rng.permutation(np.arange(length) % n_ids)).astype(np.uint32)
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix.load(original.alphabet, original.packed_planes(), length)
    assert np.array_equal(matrix.unpack(), ids)
    positions = np.unique([0, length - 1, *rng.integers(length, size=600)])
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token_id in (ids[0], ids[-1], 1):
        assert np.array_equal(
            matrix.occurrences(token_id), np.flatnonzero(ids == token_id)
        )
        assert np.array_equal(
            matrix.rank(token_id, positions + 1), np.cumsum(ids == token_id)[positions]
        )


def test_store_queries_match_raw_token_ids(spark, tmp_path):
    rng = random.Random(0)
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    rows = [
        (None, "no id"),
        (-5, None),
        (-4, ""),
        (-3, "Twice"),
        (-3, "Twice"),
        (-2, "é <|endoftext|> " * 20_000),
    ]
    rows += [(7 * n, " ".join(generate_words(rng, 40))) for n in range(200)]
    store = TokenStore(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(
            with_conflicting_columns(create_df(spark, rng.sample(rows, len(rows)))),
            tokenizer_path,
            end_id=1,
            shard_tokens=3000,
        )
    assert (
        len(list(tmp_path.glob("shards/*.zstd.parquet")))
        == spark.read.parquet(f"{tmp_path}/shards").count()
        > 6
    )

    documents, tokens = [], []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        documents.append(
            (doc_id, len(tokens), len(ids), np.array(ids, "<u4").tobytes())
        )
        tokens += [
            (len(tokens) + offset, doc_id, offset, token_id)
            for offset, token_id in enumerate(ids)
        ]
    assert_rows_equal(store.documents(), documents)
    sampled_tokens = [tokens[0], tokens[-1], *rng.sample(tokens[1:-1], 30)]
    assert_rows_equal(
        store.tokens_at([-1, len(tokens), *(token[0] for token in sampled_tokens)]),
        sampled_tokens,
    )
    counts = Counter(token[3] for token in tokens)
    target_id = tokens[-2][3]
    assert_rows_equal(
        store.count([1, target_id, 48_000]),
        [(1, counts[1]), (target_id, counts[target_id])],
    )
    assert_rows_equal(
        store.occurrences(target_id),
        [token[:3] for token in tokens if token[3] == target_id],
    )


def test_text_is_not_split_for_context_dependent_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(
        create_df(spark, [(1, "one, two.\nthree")]),
        str(tmp_path / "tokenizer.json"),
        end_id=0,
    )
    assert np.frombuffer(store.documents().first().packed_ids, "<u4").tolist() == [
        *tokenizer.encode("one, two.\nthree").ids,
        0,
    ]


def test_empty_input_creates_empty_store_that_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    store.write(create_df(spark, []), tokenizer_path, end_id=1)
    assert (
        store.documents().collect()
        == store.count([1]).collect()
        == store.tokens_at([]).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(create_df(spark, []), tokenizer_path, end_id=1)
