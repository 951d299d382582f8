"""Prune candidate set pairs by size and bitmap before fetching any text.

A *signature* consists of a set's size, its ``reach`` (see ``tiles``) and a bitmap in which each
token flips one bit. It takes under one byte per token, so a task can hold the signatures of many
blocks in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from clickvalue.llm.words import lengths_to_bounds, expand_runs, from_bytes

_TOKENS_PER_WORD = 16


def bitmap_words(size: int) -> int:
    """Return a set's bitmap width in 64-bit words, a power of two so wider bitmaps fold to it."""
    return 1 << (max(size - 1, 0) // _TOKENS_PER_WORD).bit_length()


def parity_bitmaps(tokens: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a parity bitmap for each set of distinct token hashes delimited by ``bounds``.

    Shared tokens cancel under XOR, so two bitmaps differ only by the sets' symmetric difference.
    """
    sizes = np.diff(bounds)
    widths = np.fromiter(map(bitmap_words, sizes.tolist()), np.int64, len(sizes))
    offsets, (set_indices, _) = lengths_to_bounds(widths), expand_runs(sizes)
    words = np.zeros(offsets[-1], np.uint64)
    word_indices = offsets[set_indices] + (
        (tokens >> 6).view(np.int64) & (widths[set_indices] - 1)
    )
    np.bitwise_xor.at(words, word_indices, np.uint64(1) << (tokens & 63))
    return from_bytes(words, 8 * offsets).cast(pa.binary())


class SignatureFilter:
    """An index of set signatures to probe for candidates. Input must be in ascending size order."""

    def __init__(
        self,
        sizes: np.ndarray,
        reaches: np.ndarray,
        bitmaps: Sequence[bytes],
        threshold: Fraction,
    ) -> None:
        self._sizes = sizes.astype(np.int64)
        self._reaches = reaches.astype(np.int64)
        self._bitmaps = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
        self._threshold = threshold.as_integer_ratio()
        self._folds: dict[int, np.ndarray] = {}

    def partners(self, size: int, reach: int, bitmap: bytes) -> np.ndarray:
        """Return the indices of the sets that pass the length, positional and bitmap filters."""
        num, denom = self._threshold
        min_size = -(-size * num // denom)
        start, stop = self._sizes.searchsorted(
            [min_size, size * denom // num + 1]
        ).tolist()
        if start == stop:
            return np.empty(0, np.int64)
        width = bitmap_words(min_size)
        folded = self._folded_to(width)
        offset = len(self._sizes) - len(folded)
        diff_bits = folded[start - offset : stop - offset] ^ _fold_bitmap(bitmap, width)
        size_sums = self._sizes[start:stop] + size
        bitmap_bound = (
            size_sums - np.bitwise_count(diff_bits).sum(1, dtype=np.int64)
        ) >> 1
        max_overlap = np.minimum(
            bitmap_bound, np.minimum(self._reaches[start:stop], reach)
        )
        return start + np.flatnonzero(max_overlap * (num + denom) >= size_sums * num)

    def _folded_to(self, width: int) -> np.ndarray:
        if width not in self._folds:
            foldable = (bitmap for bitmap in self._bitmaps if len(bitmap) >= width)
            self._folds[width] = np.array(
                [_fold_bitmap(bitmap, width) for bitmap in foldable]
            )
        return self._folds[width]


def _fold_bitmap(bitmap: bytes | np.ndarray, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint64).reshape(-1, width))
