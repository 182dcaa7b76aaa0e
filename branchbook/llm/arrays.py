"""Vectorized tokenization and word hashing for use on executors, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def random_bits(seed: int, count: int) -> np.ndarray:
    """Generate pseudorandom uint64 values that depend only on the seed, regardless of the NumPy version."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + mix64(np.array([seed], np.uint64))
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: str = "u1") -> RaggedArray:
        """Build a ragged array from the bytes of each string or binary value. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_bytes(self) -> pa.Array:
        """Convert each row to a binary value."""
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], data]
        )

    def to_lists(self) -> pa.Array:
        """Convert each row to a list, reinterpreting the values as signed integers."""
        return pa.ListArray.from_arrays(
            self.offsets, self.values.view(f"i{self.values.itemsize}")
        )

    @classmethod
    def of_rows(cls, matrix: np.ndarray) -> RaggedArray:
        """Build a ragged array from the rows of a matrix."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row to a single value, or zero if the row is empty."""
        reduced = np.zeros(len(self), self.values.dtype)
        is_nonempty = self.sizes > 0
        reduced[is_nonempty] = ufunc.reduceat(
            self.values, self.offsets[:-1][is_nonempty]
        )
        return reduced

    def heads(self, sizes: np.ndarray) -> RaggedArray:
        """Return the first ``sizes[i]`` values of each row ``i``."""
        return RaggedArray(
            self.values[concat_ranges(self.offsets[:-1], sizes)],
            sizes_to_offsets(sizes),
        )

    def sorted_sets(self) -> RaggedArray:
        """Return a copy with each row sorted in ascending order and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(sorted_rows.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return RaggedArray(
            sorted_rows.values[unique_indices],
            np.searchsorted(unique_indices, self.offsets),
        )

    def ngrams(self, n: int) -> RaggedArray:
        """Hash every n-gram in each row of hashes. A non-empty row shorter than ``n`` is hashed as a single n-gram."""
        padded = np.concatenate([self.values, np.zeros(n, np.uint64)])
        short_rows = np.flatnonzero((self.sizes > 0) & (self.sizes < n))
        hashes = self.values.copy()
        for step in range(1, n):
            finished_offsets = self.offsets[short_rows[self.sizes[short_rows] <= step]]
            finished_hashes = hashes[finished_offsets]
            hashes *= GOLDEN_GAMMA
            hashes += padded[step : step + len(hashes)]
            hashes[finished_offsets] = finished_hashes
        ngram_hashes = RaggedArray(hashes, self.offsets).heads(
            np.maximum(self.sizes - n + 1, self.sizes > 0)
        )
        return RaggedArray(mix64(ngram_hashes.values), ngram_hashes.offsets)

    def fingerprints(self) -> pa.Array:
        """Compute an order-independent 128-bit fingerprint for each row of hashes."""
        mixed = mix64(self.values + GOLDEN_GAMMA)
        halves = [
            RaggedArray(half, self.offsets).reduce(np.add)
            for half in (mixed, mix64(mixed))
        ]
        return RaggedArray.of_rows(np.column_stack(halves)).to_bytes()


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace. Null texts have no words."""

    def __init__(self, texts: pa.Array, fold_case: bool = True):
        """Tokenize the texts, lowercasing ASCII letters if ``fold_case`` is set."""
        texts = texts.cast(pa.string()).fill_null("")
        # Padding terminates each text's last word and makes it safe to read any word eight bytes at a time.
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if fold_case else texts, " " * 8, ""
        )
        text_bytes = RaggedArray.of_bytes(padded)
        self.bytes = text_bytes.values
        in_word = (self.bytes != ord(" ")) & (
            (self.bytes < ord("\t")) | (self.bytes > ord("\r"))
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, text_bytes.offsets)

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each full word, with one row per text."""
        blocks = np.ndarray(
            max(len(self.bytes) - 7, 0), "<u8", self.bytes, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            (lengths.view(np.uint64) * GOLDEN_GAMMA)
            ^ (blocks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_blocks = blocks[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ next_blocks)
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.bytes[self.starts[word_index] : self.ends[word_index]]
            )
        return RaggedArray(hashes, self.offsets)
