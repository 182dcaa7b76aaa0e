"""Byte-pair encoding and decoding as a streaming transducer (after Berglund and van der Merwe, 2023).

Later input can change an earlier token only through a chain of merges that runs leftwards in ascending rank. The
longest such chain in a merge list is a *sufficient lookahead*: a token that ends further than that from the end of
the input so far is final. The encoder therefore needs only a fixed-size buffer, regardless of word length.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from branchbook.llm.arrays import RaggedArray
from branchbook.llm.pieces import (
    BYTE_TO_CHAR,
    build_fast_pretokenizer,
    supports_piecewise_encoding,
)

_CHAR_TO_BYTE = {char: byte for byte, char in BYTE_TO_CHAR.items()}

# The pre-tokenizer patterns need fewer than this many characters to determine a word boundary.
_SPLIT_LOOKAHEAD = 4
_CHUNK_SIZE = 4096
# Apart from combining marks, only these Hangul vowels and final consonants compose with the preceding character.
_TRAILING_HANGUL = range(0x1160, 0x1200)


class MergeList:
    """BPE merges ``(left, right, merged)`` of token ids in rank order. Tokens that no merge produces are base symbols."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merges = merges
        self.widths = defaultdict(lambda: 1)
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        # How many symbols before the end of the input a token can start and still be changed by later input.
        lookaheads = defaultdict(int)
        for rank, (left, right, merged) in enumerate(merges):
            if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) > rank:
                raise ValueError(
                    f"merge {rank} uses a token that a later merge makes, so no lookahead is sufficient"
                )
            self.widths[merged] = self.widths[left] + self.widths[right]
            lookaheads[left] = max(
                lookaheads[left], lookaheads[right] + self.widths[left]
            )
            lookaheads[merged] = max(lookaheads[merged], lookaheads[left])
        self.lookahead = max(lookaheads.values(), default=0)
        self.widest = max(self.widths.values(), default=1)

    def apply(self, symbols: list[int]) -> list[int]:
        """Apply all possible merges, lowest rank first, breaking ties by leftmost position."""
        get_rank = self._ranks.get
        tokens = [*symbols, None]
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
            if rank is not None
        ]
        heapify(heap)
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(tokens)))
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = self._merges[rank]
            if tokens[pos] != left or tokens[next_pos[pos]] != right:
                continue
            tokens[pos], tokens[next_pos[pos]] = merged, None
            successor = next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[successor] = pos
            if (rank := get_rank((tokens[prev_pos[pos]], merged))) is not None:
                heappush(heap, (rank, prev_pos[pos]))
            if (rank := get_rank((merged, tokens[successor]))) is not None:
                heappush(heap, (rank, pos))
        return [token for token in tokens if token is not None]

    def drain(self, buffer: list[int]) -> Iterator[int]:
        """Yield a partial word's leading tokens that later input cannot change, removing them from the buffer."""
        # Exclude the last symbol, since it changes if it turns out to end the word.
        window_size = 4 * self.lookahead + self.widest
        while len(buffer) > window_size:
            n_stable = 0
            for token in self.apply(buffer[:window_size]):
                if n_stable + self.widths[token] > window_size - self.lookahead:
                    break
                n_stable += self.widths[token]
                yield token
            del buffer[:n_stable]


class Transducer:
    """Streaming encoder and decoder that exactly matches a byte-level BPE tokenizer from the ``tokenizers`` library.

    The library is used only to normalize and pre-tokenize short spans, so that its Unicode tables classify characters.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or not supports_piecewise_encoding(spec):
            raise ValueError(
                "only byte-level BPE tokenizers that work word by word can be streamed"
            )
        if any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ):
            raise ValueError(
                "dropout, subword prefixes and ignored merges cannot be streamed"
            )
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("the decoder must be byte-level, or absent")

        vocab = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = MergeList(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._symbols = [vocab[BYTE_TO_CHAR[byte]] for byte in range(0x100)]
        self._at_word_end = {
            vocab[char]: vocab[char + (model["end_of_word_suffix"] or "")]
            for char in _CHAR_TO_BYTE
        }
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        specials_by_length = sorted(self._specials, key=len, reverse=True)
        self._find_special = re.compile(
            "|".join(map(re.escape, specials_by_length)) or "(?!)"
        ).search
        self._special_lookahead = (
            len(specials_by_length[0]) if specials_by_length else 1
        )

        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._plain_word = build_fast_pretokenizer(spec)

        # Without a decoder, tokens are emitted verbatim and separated by spaces.
        self._joint = b"" if spec["decoder"] else b" "
        to_bytes = (
            (lambda token: bytes(map(_CHAR_TO_BYTE.get, token)))
            if spec["decoder"]
            else str.encode
        )
        bytes_by_id = {
            id_: to_bytes(token)
            for token, id_ in vocab.items()
            if token not in self._specials
        }
        bytes_by_id |= {id_: token.encode() for token, id_ in self._specials.items()}
        all_ids = range(max(bytes_by_id) + 1)
        self._spelled = pa.array(
            [
                self._joint + bytes_by_id[id_] if id_ in bytes_by_id else b""
                for id_ in all_ids
            ]
        )

    def encode(self, chunks: Iterable[str]) -> Iterator[int]:
        """Encode arbitrarily split text chunks to token ids. Memory use scales with chunk size, not text length."""
        raw, pending, buffer = "", "", []
        for chunk in chunks:
            if n_ready := self._ready_length(raw):
                pending = yield from self._words(
                    pending + self._normalize(raw[:n_ready]), buffer, more_follows=True
                )
            raw = raw[n_ready:] + chunk
            while special_match := self._find_special(raw):
                pending = yield from self._words(
                    pending + self._normalize(raw[: special_match.start()]), buffer
                )
                yield self._specials[special_match[0]]
                raw = raw[special_match.end() :]
        yield from self._words(pending + self._normalize(raw), buffer)

    def encode_piece(self, piece: str) -> Iterable[int]:
        """Encode an in-memory string, using a fast path if it is a single plain word."""
        if len(piece) < _CHUNK_SIZE and (word := self._plain_word(piece)):
            return self._end_word(list(map(self._symbols.__getitem__, word.encode())))
        return self.encode(iter_chunks(piece))

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode chunks of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.

        The only state is whether a token has been seen, and up to three bytes of an incomplete character.
        """
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        bytes_to_skip = len(self._joint)
        for ids in chunks:
            token_bytes = RaggedArray.of_bytes(
                self._spelled.take(ids[(ids >= 0) & (ids < len(self._spelled))])
            ).values
            if len(token_bytes):
                yield utf8_decoder.decode(token_bytes[bytes_to_skip:].tobytes())
                bytes_to_skip = 0
        yield utf8_decoder.decode(b"", final=True)

    def _ready_length(self, raw: str) -> int:
        """Return the length of the prefix that can neither start a special token nor compose with later characters."""
        for pos in range(len(raw) - self._special_lookahead, 0, -1):
            if (
                not unicodedata.category(raw[pos]).startswith("M")
                and ord(raw[pos]) not in _TRAILING_HANGUL
            ):
                return pos
        return 0

    def _words(
        self, text: str, buffer: list[int], more_follows: bool = False
    ) -> Iterator[int]:
        """Encode normalized text word by word via the buffer. Return the suffix whose word boundaries may still change."""
        for _, (start, end) in self._split(text):
            if more_follows and end > len(text) - _SPLIT_LOOKAHEAD:
                stable_end = max(start, end - _SPLIT_LOOKAHEAD)
                buffer += map(
                    self._symbols.__getitem__, text[start:stable_end].encode()
                )
                yield from self.merges.drain(buffer)
                return text[stable_end:]
            buffer += map(self._symbols.__getitem__, text[start:end].encode())
            yield from self.merges.drain(buffer)
            yield from self._end_word(buffer)
            buffer.clear()
        return ""

    def _end_word(self, buffer: list[int]) -> list[int]:
        buffer[-1] = self._at_word_end[buffer[-1]]
        return self.merges.apply(buffer)


def iter_chunks(sequence: str | np.ndarray) -> Iterator:
    """Iterate over a string or token id array in chunks of at most ``_CHUNK_SIZE``."""
    return (
        sequence[start : start + _CHUNK_SIZE]
        for start in range(0, len(sequence), _CHUNK_SIZE)
    )
