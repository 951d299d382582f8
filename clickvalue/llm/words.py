"""Vectorised word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Lookup tables marking which byte values are part of a word.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))

# Texts are processed in chunks of about this size to bound task memory. A text is never split.
CHUNK_BYTES = 2 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that mixes all 64 bits."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - lengths_to_bounds(counts)[run_ids]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis; empty segments sum to 0."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return sums


def text_chunks(texts: pa.Array) -> list[slice]:
    """Return slices of consecutive rows whose texts start in the same ``CHUNK_BYTES`` block."""
    starts = lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // CHUNK_BYTES)) + 1
    return [
        slice(*pair)
        for pair in itertools.pairwise([0, *split_points.tolist(), len(texts)])
    ]


def batch_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying ``text_chunks`` to its ``text`` column."""
    for batch in batches:
        for rows in text_chunks(batch["text"]):
            yield batch[rows]


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


def from_bytes(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data``, using ``bounds`` as the offsets."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lines and each text's line bounds. A null text yields one empty line."""
    lines = pc.split_pattern(texts.cast(pa.large_binary()).fill_null(b""), "\n")
    return lines.flatten(), lengths_to_bounds(lines.value_lengths().to_numpy())


class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``bounds[t]`` to
    ``bounds[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array, lower: bool = False, alphabet: bytes = NON_SPACE
    ) -> None:
        data, self.byte_bounds = text_bytes(texts)
        self.data = data.lower() if lower else data
        in_word = np.frombuffer(data.translate(alphabet), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(in_word > continues_word[:-1])
        self.ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        padded = self.data + bytes(8)
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_block(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            excess_bits = 64 - 8 * np.minimum(remaining, 8)
            return mix64((blocks[starts] << excess_bits) + remaining * _GOLDEN_RATIO)

        lengths = self.ends - self.starts
        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        run_ids, positions = expand_runs((lengths[long_words] - 1) // 8)
        word_ids = long_words[run_ids]
        offsets = 8 * (positions + 1)
        np.add.at(
            hashes,
            word_ids,
            hash_block(self.starts[word_ids] + offsets, lengths[word_ids] - offsets),
        )
        return hashes


def window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and start position of each ``width``-word shingle in a text."""
    text_ids, starts = expand_runs(np.maximum(np.diff(bounds) - width + 1, 0))
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + num_windows]
    return mix64(combined[bounds[text_ids] + starts]), text_ids, starts
