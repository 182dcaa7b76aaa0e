"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a self-indexed sequence of ids stored as bit planes.

The first plane stores the most significant bit of each symbol. The symbols are then stably sorted by that bit, the
second plane stores their next bit, and so on. *Rank* (counting bits) maps a position down through the planes, and
*select* (finding the n-th bit) maps it back up. Each lookup takes one step per plane.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_BLOCK_WORDS = 8


@dataclass(frozen=True)
class BitPlane:
    """A bit vector packed LSB first into 64-bit words, zero-padded to whole blocks with at least one padding bit."""

    words: np.ndarray
    length: int

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        """The rank directory: the number of set bits before each 512-bit block."""
        block_counts = (
            np.bitwise_count(self.words)
            .reshape(-1, _BLOCK_WORDS)
            .sum(axis=1, dtype=np.int64)
        )
        return np.cumsum(block_counts) - block_counts

    @cached_property
    def n_zeros(self) -> int:
        return self.length - int(np.bitwise_count(self.words).sum())

    def unpack(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, 64 * _BLOCK_WORDS)
        n_bits = np.clip(offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64).astype(
            np.uint64
        )
        masked_words = self.words.reshape(-1, _BLOCK_WORDS)[block] & (
            (np.uint64(1) << n_bits) - np.uint64(1)
        )
        return self._ones_before_block[block] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        ones = self._ones_before_block
        block_ranks = ones if bit else np.arange(len(ones)) * 64 * _BLOCK_WORDS - ones
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.words.reshape(-1, _BLOCK_WORDS)[block]
        words = words if bit else ~words
        counts = np.bitwise_count(words).astype(np.int64)
        remaining = ranks - block_ranks[block]
        is_skipped = np.cumsum(counts, axis=1) <= remaining[:, None]
        n_skipped = is_skipped.sum(axis=1)
        word = words[np.arange(len(ranks)), n_skipped]
        remaining = remaining - (counts * is_skipped).sum(axis=1)
        positions = 64 * (block * _BLOCK_WORDS + n_skipped)
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(word & np.uint64((1 << half_width) - 1))
            in_upper_half = remaining >= lower_count
            word = np.where(in_upper_half, word >> np.uint64(half_width), word)
            remaining = remaining - in_upper_half * lower_count
            positions = positions + in_upper_half * half_width
        return positions

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.n_zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """An id sequence whose planes store indices into ``alphabet``, the distinct ids by descending frequency."""

    alphabet: np.ndarray
    planes: tuple[BitPlane, ...]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Index a non-empty sequence. Frequent ids get codes with leading zeros, so the upper planes compress well."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, packed = id_to_symbol.take(ids), []
        for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            is_set = symbols & (1 << shift) != 0
            packed.append(
                np.packbits(is_set, bitorder="little")
                .tobytes()
                .ljust(_plane_bytes(len(ids)), b"\0")
            )
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        return cls.load(alphabet, b"".join(packed), len(ids))

    @classmethod
    def load(
        cls, alphabet: np.ndarray, packed_planes: bytes, length: int
    ) -> WaveletMatrix:
        words = np.frombuffer(packed_planes, "<u8").reshape(
            -1, _plane_bytes(length) // 8
        )
        return cls(
            alphabet.astype("<u4"), tuple(BitPlane(plane, length) for plane in words)
        )

    def packed_planes(self) -> bytes:
        return b"".join(plane.words.tobytes() for plane in self.planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits(positions)
            symbols = 2 * symbols + bits
            positions = plane.descend(bits, positions)
        return self.alphabet[symbols]

    def rank(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token_id`` before each position."""
        if (path := self._path(token_id)) is None:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._descend(path, np.concatenate([[0], positions]))
        return leaf_positions[1:] - leaf_positions[0]

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        if (path := self._path(token_id)) is None:
            return np.zeros(0, np.int64)
        positions = np.arange(
            *self._descend(path, np.array([0, self.planes[0].length]))
        )
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def unpack(self) -> np.ndarray:
        """Decode the full sequence. Inverting each plane's sort in bulk is much cheaper than per-position lookups."""
        symbols = np.zeros(
            self.planes[0].length, np.min_scalar_type(len(self.alphabet))
        )
        for shift, plane in enumerate(reversed(self.planes)):
            is_set = plane.unpack()
            unsorted = np.empty_like(symbols)
            unsorted[np.flatnonzero(~is_set)] = symbols[: plane.n_zeros]
            unsorted[np.flatnonzero(is_set)] = symbols[plane.n_zeros :] | (1 << shift)
            symbols = unsorted
        return self.alphabet.take(symbols)

    def _path(self, token_id: int) -> list[tuple[BitPlane, int]] | None:
        """Return the (plane, bit) pairs that encode ``token_id``, or None if it does not occur."""
        if not len(indices := np.flatnonzero(self.alphabet == token_id)):
            return None
        return list(
            zip(self.planes, map(int, np.binary_repr(indices[0], len(self.planes))))
        )

    @staticmethod
    def _descend(path: list[tuple[BitPlane, int]], positions: np.ndarray) -> np.ndarray:
        for plane, bit in path:
            positions = plane.descend(bit, positions)
        return positions


def _plane_bytes(length: int) -> int:
    return (length // (64 * _BLOCK_WORDS) + 1) * 8 * _BLOCK_WORDS
