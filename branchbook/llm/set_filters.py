"""Filters that prune set pairs that cannot reach a Jaccard threshold, with no false negatives.

Sets A and B reach ``t`` only if their symmetric difference has at most ``(|A| + |B|) (1 - t) / (1 + t)`` elements.

- Length filter: their sizes cannot differ by more than this bound.
- Positional filter: the number of elements before their first common element cannot exceed it.
- Parity sketch: every element flips one bit. Common elements cancel, so the Hamming distance cannot exceed it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from branchbook.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    iter_bounded_slices,
)

_PAIRS_PER_BATCH = 1 << 17
_SKETCH_WORDS_PER_BATCH = 1 << 18


def exact_threshold(threshold: float) -> Fraction:
    """Convert the threshold to a fraction without floating-point error, so that 4 out of 5 reaches 0.8."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a Jaccard threshold lies in (0, 1], not at {threshold}")
    return Fraction(threshold).limit_denominator(10_000)


def parity_sketches(
    sets: RaggedArray, bits_per_element: float, max_words: int
) -> pa.Array:
    """Sketch each set of hashes. The 64-bit word count is a power of two, so it can be XOR-folded to narrower widths."""
    target_words = np.clip(sets.sizes * bits_per_element / 64, 1, max_words)
    n_bits = 64 << np.ceil(np.log2(target_words)).astype(np.int64)
    offsets = sizes_to_offsets(n_bits)
    bit_indices = (
        sets.values.view(np.int64) & np.repeat(n_bits - 1, sets.sizes)
    ) + np.repeat(offsets[:-1], sets.sizes)
    parities = np.bincount(bit_indices, minlength=offsets[-1]).astype(np.uint8) & 1
    return RaggedArray(np.packbits(parities), offsets // 8).to_bytes()


class _Sketches:
    """Variable-width parity sketches, each also XOR-folded to all narrower widths."""

    def __init__(self, column: pa.Array):
        sketches = RaggedArray.of_bytes(column, "u8")
        self._widths = sketches.sizes
        self._rows = np.empty(len(sketches), np.int64)
        self._folded: dict[int, np.ndarray] = {}
        width = int(self._widths.max())
        wider = np.empty((0, 2 * width), np.uint64)
        while width:
            indices = np.flatnonzero(self._widths == width)
            self._rows[indices] = len(wider) + np.arange(len(indices))
            words = sketches.values[sketches.offsets[indices, None] + np.arange(width)]
            wider = self._folded[width] = np.concatenate(
                [wider[:, :width] ^ wider[:, width:], words]
            )
            width //= 2

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's sketch Hamming distance, a lower bound on the size of its symmetric difference."""
        widths = np.minimum(self._widths[left], self._widths[right])
        distances = np.empty(len(left), np.int64)
        for width, words in self._folded.items():
            indices = np.flatnonzero(widths == width)
            for pairs in np.array_split(
                indices, 1 + len(indices) * width // _SKETCH_WORDS_PER_BATCH
            ):
                diff_bits = words.take(self._rows[left[pairs]], 0) ^ words.take(
                    self._rows[right[pairs]], 0
                )
                distances[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
        return distances


def find_top_candidates(
    tiles: pa.RecordBatch,
    offsets: np.ndarray,
    threshold: Fraction,
    pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    limit: int | None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each probe row, find up to ``limit`` build rows in its tile that pass all filters, highest slack first.

    Each row has its set's ``size`` and ``sketch``, and the ``position`` of the bucket's element within that set.
    Without the ``seeks`` and ``hosts`` columns, every row is on both the probe and build sides. Yields probe row
    indices, build row indices, each pair's slack (how many more unshared elements it could tolerate), and whether
    the limit truncated the probe row's candidates.
    """
    sizes, positions = (
        tiles[name].to_numpy().astype(np.int64) for name in ("size", "position")
    )
    probe_rows, build_rows = (
        (
            np.flatnonzero(tiles[role])
            if role in tiles.column_names
            else np.arange(len(tiles))
        )
        for role in ("seeks", "hosts")
    )
    sketches = _Sketches(tiles["sketch"])
    numer, denom = threshold.as_integer_ratio()

    min_match_size = -(-sizes * numer // denom)
    max_match_size = np.clip(
        (sizes - positions) * (denom + numer) // numer - sizes, 0, (1 << 32) - 1
    )
    tile_keys = np.repeat(np.arange(len(offsets) - 1) << 32, np.diff(offsets))
    build_rows = build_rows[np.argsort((tile_keys + sizes)[build_rows])]
    build_keys = (tile_keys + sizes)[build_rows]
    starts = np.searchsorted(
        build_keys, (tile_keys + min_match_size)[probe_rows], "left"
    )
    n_pairs = np.maximum(
        np.searchsorted(build_keys, (tile_keys + max_match_size)[probe_rows], "right")
        - starts,
        0,
    )

    for batch in iter_bounded_slices(n_pairs, _PAIRS_PER_BATCH):
        probe = np.repeat(probe_rows[batch], n_pairs[batch])
        build = build_rows[concat_ranges(starts[batch], n_pairs[batch])]
        selected = np.flatnonzero(sizes[probe] <= max_match_size[build])
        selected = selected[pair_filter(probe[selected], build[selected])]
        probe, build = probe[selected], build[selected]
        slack = (sizes[probe] + sizes[build]) * (denom - numer) // (
            denom + numer
        ) - sketches.distances(probe, build)
        selected = np.flatnonzero(slack >= 0)
        if not len(selected):
            continue
        selected = selected[
            np.argsort((probe[selected] << 32) - slack[selected], kind="stable")
        ]
        group_starts = np.flatnonzero(np.diff(probe[selected], prepend=-1))
        n_passed = np.diff(group_starts, append=len(selected))
        n_selected = n_passed if limit is None else np.minimum(n_passed, limit)
        selected = selected[concat_ranges(group_starts, n_selected)]
        yield probe[selected], build[selected], slack[selected], np.repeat(
            n_selected < n_passed, n_selected
        )
