"""Piecewise tokenization with caching, so that each distinct word is encoded only once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Mapping
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from branchbook.llm.arrays import RaggedArray

# Larger than the default slice size, so that more words repeat within a slice.
SLICE_BYTES = 2 << 20

_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 48
_MAX_TOKENIZER_BYTES = 64 << 20

# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + index)
    for index, byte in enumerate(sorted({*range(0x100)} - {*_PRINTABLE}))
}

# The split pattern used by vocabularies with end-of-word suffixes.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LATIN_WORD = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file, so that the file only has to exist on the driver."""
    if Path(path).stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def supports_piecewise_encoding(spec: Mapping) -> bool:
    """Return whether the spec describes a byte-level tokenizer known to never look across piece boundaries."""
    *splitters, last_step = (spec["pre_tokenizer"] or {}).get(
        "pretokenizers", [spec["pre_tokenizer"] or {}]
    )
    word_splitter = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    added_tokens = RaggedArray.of_bytes(
        pa.array([token["content"] for token in spec["added_tokens"]], pa.string())
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        all(normalizer in _LOCAL_NORMALIZERS for normalizer in _get_normalizers(spec))
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and splitters == ([] if last_step.get("use_regex", True) else [word_splitter])
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        and np.array_equal(_piece_offsets(added_tokens), added_tokens.offsets)
    )


def build_fast_pretokenizer(spec: Mapping) -> Callable[[str], str | None]:
    """Build a fast path that maps a single Latin word to the input a supported tokenizer would pass to its BPE merges.

    Most pieces are such words and can skip the expensive normalization and splitting. Other pieces map to ``None``.
    """
    drops_spaces = len(spec["pre_tokenizer"].get("pretokenizers", ())) > 1
    match_word = re.compile(
        rf"[ \n]?({_LATIN_WORD})" if drops_spaces else rf"( ?{_LATIN_WORD})"
    ).fullmatch
    normalize = str.lower if {"type": "Lowercase"} in _get_normalizers(spec) else str
    return lambda piece: (match := match_word(piece)) and normalize(match[1])


def _get_normalizers(spec: Mapping) -> list[Mapping]:
    return (spec["normalizer"] or {"normalizers": []}).get(
        "normalizers", [spec["normalizer"]]
    )


class PieceEncoder:
    """Encodes texts by passing their pieces to ``encode_pieces``, keeping the results in a bounded cache.

    ``encode_pieces`` must return each piece's token ids as little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]]):
        self._encode_pieces = encode_pieces
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text has no tokens."""
        text_bytes = RaggedArray.of_bytes(texts)
        offsets = _piece_offsets(text_bytes)
        pieces = RaggedArray(text_bytes.values, offsets).to_bytes().dictionary_encode()
        encoded = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_ids = RaggedArray.of_bytes(
            pa.array(encoded, pa.large_binary()).take(pieces.indices), "<u4"
        )
        return RaggedArray(
            token_ids.values,
            token_ids.offsets[np.searchsorted(offsets, text_bytes.offsets)],
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_PIECES:
            # Frequent pieces tend to appear early, so evict the newest entries.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_PIECES * 3 // 4))
        encoded = list(map(self._known.get, pieces))
        cache_misses = [
            index for index, token_ids in enumerate(encoded) if token_ids is None
        ]
        newly_encoded = self._encode_pieces(
            [pieces[index].decode(errors="replace") for index in cache_misses]
        )
        for index, token_ids in zip(cache_misses, newly_encoded, strict=True):
            encoded[index] = token_ids
            if len(pieces[index]) <= _MAX_CACHED_PIECE_LENGTH:
                self._known[pieces[index]] = token_ids
        return encoded


def _piece_offsets(texts: RaggedArray) -> np.ndarray:
    """Return piece boundaries: text starts, a space or line feed after a word, and punctuation after a letter."""
    text_bytes = texts.values
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    before, after = text_bytes[:-1], text_bytes[1:]
    is_boundary[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (
        before > ord(" ")
    )
    # Non-ASCII whitespace has one of these UTF-8 lead bytes and must not be split from a following space.
    is_boundary[2:-1] &= text_bytes[:-2] != 0xC2
    is_boundary[3:-1] &= (text_bytes[:-3] < 0xE1) | (text_bytes[:-3] > 0xE3)
    follows_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    # The characters from À to ÿ are letters, except × and ÷.
    follows_letter[1:] |= (text_bytes[:-2] == 0xC3) & ((before[1:] | 0x20) != 0xB7)
    is_boundary[1:-1] |= follows_letter & (after >= ord("!")) & (after <= ord("/"))
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
