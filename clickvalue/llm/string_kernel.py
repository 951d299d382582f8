"""The gap-weighted subsequence kernel between words (Lodhi et al., 2002).

Two words are similar if they share short character subsequences, contiguous or not. Each skipped
character decays a subsequence's weight, so a word remains similar to variants with inserted
letters. The start and end of a word count as characters.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickvalue.llm.words import expand_runs, run_starts, mix64, text_bytes

SUBSEQUENCE_LENGTH = 4
DECAY = 0.9

# Subsequences that skip more characters are ignored, which keeps the cost linear in word length.
MAX_SKIPPED = 2

# Exponent applied to the cosine similarity to downweight incidental overlap between words.
KERNEL_DEGREE = 2

# Each occurrence is packed into one integer sort key: word index, subsequence hash and skip count.
_WORD_BITS, _HASH_BITS, _SKIP_BITS = 11, 50, 3

_BLOCK_WORDS = 1024


class LandmarkIndex:
    """An inverted subsequence index over a few landmark words, queried with any number of words."""

    def __init__(self, words: list[str]) -> None:
        if len(words) > 2**_WORD_BITS:
            raise ValueError(f"There can be {2**_WORD_BITS} landmarks at most")
        self.words = words
        word_ids, hashes, weights = _subsequences(pa.array(words, pa.string()))
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(run_starts(hashes[order]))
        self._hashes = hashes[order][starts]
        self._bounds = np.append(starts, len(order))
        self._owners = word_ids[order]
        self._weights = weights[order]

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix of words (rows) by landmarks (columns), with values in [0, 1]."""
        matrix = np.zeros((len(words), len(self.words)))
        for rows, columns, values in self.matches(words):
            matrix[rows, columns] = values
        return matrix

    def weigh(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``similarities(words) @ coefficients`` without materializing the matrix."""
        totals = np.zeros(len(words))
        for rows, columns, values in self.matches(words):
            np.add.at(totals, rows, values * coefficients[columns])
        return totals

    def matches(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the nonzero ``similarities`` as (rows, columns, values), in row-major order."""
        for start in range(0, len(words), _BLOCK_WORDS):
            word_ids, hashes, weights = _subsequences(
                words[start : start + _BLOCK_WORDS]
            )
            slots = pc.index_in(hashes, pa.array(self._hashes)).fill_null(-1).to_numpy()
            matched = np.flatnonzero(slots >= 0)
            hits, offsets = expand_runs(np.diff(self._bounds)[slots[matched]])
            query_idx = matched[hits]
            landmark_idx = self._bounds[slots[query_idx]] + offsets
            cells = word_ids[query_idx] << _WORD_BITS | self._owners[landmark_idx]
            sorted_keys = np.sort(cells << 40 | np.arange(len(cells)))
            cell_starts = np.flatnonzero(run_starts(sorted_keys >> 40))
            products = (weights[query_idx] * self._weights[landmark_idx])[
                sorted_keys & 2**40 - 1
            ]
            rows, columns = np.divmod(sorted_keys[cell_starts] >> 40, 2**_WORD_BITS)
            yield start + rows, columns, np.add.reduceat(
                products, cell_starts
            ) ** KERNEL_DEGREE


def _subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct subsequence's word index, hash and weight (L2-normalized per word)."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    word_ids, positions = expand_runs(lengths := pc.utf8_length(padded).to_numpy())
    remaining = lengths[word_ids] - positions - 1
    codepoints = np.frombuffer(
        text_bytes(padded)[0].decode().encode("utf-32-le"), "<u4"
    )
    char_hashes = [
        mix64(codepoints * SUBSEQUENCE_LENGTH + pos)
        for pos in range(SUBSEQUENCE_LENGTH)
    ]
    word_ids = word_ids.astype(np.uint64) << 64 - _WORD_BITS

    def pack_occurrences(offsets: tuple[int, ...]) -> np.ndarray:
        count = max(len(codepoints) - offsets[-1], 0)
        hashes = sum(
            hashed[offset : offset + count]
            for hashed, offset in zip(char_hashes, (0, *offsets))
        )
        skipped = offsets[-1] - len(offsets)
        packed = word_ids[:count] | hashes >> 64 - _HASH_BITS << _SKIP_BITS | skipped
        return packed[remaining[:count] >= offsets[-1]]

    patterns = itertools.combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_SKIPPED), SUBSEQUENCE_LENGTH - 1
    )
    occurrences = np.sort(np.concatenate(list(map(pack_occurrences, patterns))))
    starts = np.flatnonzero(run_starts(occurrences >> _SKIP_BITS))
    decays = DECAY ** np.arange(MAX_SKIPPED + 1)
    weights = np.add.reduceat(
        decays[(occurrences & 2**_SKIP_BITS - 1).view(np.int64)], starts
    )
    distinct = occurrences[starts] >> _SKIP_BITS
    word_ids = (distinct >> _HASH_BITS).view(np.int64)
    norms = np.sqrt(np.bincount(word_ids, weights * weights))
    return word_ids, distinct & 2**_HASH_BITS - 1, weights / norms[word_ids]
