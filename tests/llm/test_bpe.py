"""Test the streaming BPE transducer against the tokenizers library and a sequential merge implementation."""

from __future__ import annotations

import random
from functools import cache
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from branchbook.llm.bpe import decode_ids, encode_texts, round_trip
from branchbook.llm.pieces import PieceEncoder, get_tokenizer_path
from branchbook.llm.transducer import MergeList, Transducer
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    with_conflicting_columns,
)

parametrize_vocabularies = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json"]
)

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "'",
    "'re",
    "'ll",
    "s",
    "e",
    "\u0301",
    "\u0338",
]
EDGE_CASE_FRAGMENTS += [
    "\u1100",
    "\u1161",
    " ",
    " ",
    "\n",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
    ".",
    ",",
    "!",
    "Σ",
    "İ",
]
EDGE_CASE_FRAGMENTS += ["the", "ßÿ", "ÀÞ", "×", "÷", "7", "😀", "語", "=", "\x00"]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=50
).map("".join)


@cache
def load_tokenizers(name):
    path = get_tokenizer_path(name)
    return Transducer(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def split_into_chunks(sequence, size):
    return [sequence[start : start + size] for start in range(0, len(sequence), size)]


def apply_merges_sequentially(symbols, merges):
    for left, right, merged in merges:
        output = []
        for symbol in symbols:
            if output[-1:] == [left] and symbol == right:
                output[-1] = merged
            else:
                output.append(symbol)
        symbols = output
    return symbols


def test_chained_merges_require_computed_lookahead():
    chain = MergeList([(4 - n, 5 - n, 10 + n) for n in range(5)])
    assert chain.apply([0, 1, 2, 3, 4])[0] != chain.apply([0, 1, 2, 3, 4, 5])[0]
    assert chain.lookahead == 5
    with pytest.raises(ValueError, match="later merge"):
        MergeList([(10, 0, 11), (0, 1, 10)])


def test_tokens_before_lookahead_window_are_stable():
    rng = random.Random(0)
    for _ in range(400):
        pairs = {}
        while len(pairs) < 6:
            pairs.setdefault(
                (rng.randrange(3 + len(pairs)), rng.randrange(3 + len(pairs) // 2)),
                3 + len(pairs),
            )
        rules = [(*pair, merged) for pair, merged in pairs.items()]
        merges, symbols = MergeList(rules), rng.choices(range(3), k=60)
        all_tokens = merges.apply(symbols)
        assert all_tokens == apply_merges_sequentially(symbols, rules)
        for length in range(merges.lookahead, 60):
            tokens = merges.apply(symbols[:length])
            n_stable = (
                np.cumsum([merges.widths[token] for token in tokens])
                <= length - merges.lookahead
            ).sum()
            assert tokens[:n_stable] == all_tokens[:n_stable]


@parametrize_vocabularies
@given(text=TEXTS, size=st.integers(1, 30))
@settings(deadline=None, database=None, max_examples=400)
def test_chunked_encode_and_decode_match_reference_tokenizer(name, text, size):
    transducer, reference = load_tokenizers(name)
    ids = reference.encode(text, add_special_tokens=False).ids
    assert list(transducer.encode(split_into_chunks(text, size))) == ids
    piece_encoder = PieceEncoder(
        lambda pieces: [
            np.fromiter(transducer.encode_piece(piece), "<u4").tobytes()
            for piece in pieces
        ]
    )
    assert [
        encoded.tolist() for encoded in piece_encoder(pa.array([text, None, text]))
    ] == [ids, [], ids]
    for token_ids in (ids, ids[1::2]):
        assert "".join(
            transducer.decode(split_into_chunks(np.array(token_ids), size))
        ) == reference.decode(token_ids, skip_special_tokens=False)


@parametrize_vocabularies
@pytest.mark.parametrize("characters", ["a", "etaoinsh", "!'.", " ", "語é"])
def test_encodes_words_much_longer_than_lookahead(name, characters):
    transducer, reference = load_tokenizers(name)
    text = (
        "".join(
            random.Random(0).choices(characters, k=12 * transducer.merges.lookahead)
        )
        + "s"
    )
    assert (
        list(transducer.encode(split_into_chunks(text, 101)))
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_encodes_unbounded_word_with_bounded_buffer():
    transducer, _ = load_tokenizers("word_bpe_49k.json")
    chunk_counter = count()
    tokens = islice(transducer.encode("never" * 20 for _ in chunk_counter), 20_000)
    n_emitted = sum(transducer.merges.widths[token] for token in tokens)
    assert 100 * next(chunk_counter) - n_emitted < 4 * transducer.merges.lookahead + 400


@parametrize_vocabularies
def test_handles_edge_case_rows(spark, name):
    path = get_tokenizer_path(name)
    reference = load_tokenizers(name)[1]
    rows = [
        (1, None),
        (2, ""),
        (3, "Twice, twice."),
        (3, "Twice, twice."),
        (None, "".join(EDGE_CASE_FRAGMENTS)),
    ]
    rows.append((4, "long wörd " * 40_000))
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    texts = [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in ids
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    assert_rows_equal(
        decode_ids(encode_texts(docs_df, path), path).select("token_ids", "decoded"),
        zip(ids, texts),
    )
    packed = [np.array(token_ids, "<u4").tobytes() for token_ids in ids]
    assert_rows_equal(
        round_trip(docs_df, path, packed=True).select("token_ids", "decoded"),
        zip(packed, texts),
    )
    assert_conflicting_columns_preserved(round_trip(docs_df, path))


def test_handles_null_ids_unknown_ids_and_empty_input(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    ids_df = create_df(
        spark,
        [(None,), ([],), ([64, None, -1, 9_999_999, 65],)],
        "token_ids ARRAY<INT>",
    )
    assert_rows_equal(
        decode_ids(ids_df, path).select("decoded"), [("",), ("",), ("ab",)]
    )
    assert round_trip(create_df(spark, []), path).collect() == []
