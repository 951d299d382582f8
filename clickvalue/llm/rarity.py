"""A global token ordering from rare to common, small enough to broadcast for any corpus.

Tokens from all documents are counted in a fixed-size hash table, so several may share a counter.
Prefix filtering is exact under any ordering that is consistent across sets, so collisions cost
some speed but never cause a missed match.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickvalue.llm.packing import BUCKET, Batches, read_buckets, shuffle_to_buckets
from clickvalue.llm.words import batch_chunks, run_starts

_COUNT_DTYPE = np.dtype([BUCKET, ("counter", "<u2"), ("count", "<i8")])
_SLICE_BITS = 13

_NUM_RARITY_LEVELS = 256
_HASH_BITS = 56


def count_token_hashes(
    texts: DataFrame, hash_tokens: Callable[[pa.Array], np.ndarray], counter_bits: int
) -> np.ndarray:
    """Count the hashes returned by ``hash_tokens`` in a table of ``2**counter_bits`` counters."""
    num_counters = 1 << max(counter_bits, _SLICE_BITS)

    def count_partition(batches: Batches) -> Iterator[np.ndarray]:
        table = np.zeros(num_counters, np.int64)
        for chunk in batch_chunks(batches):
            np.add.at(
                table, _counter_index(hash_tokens(chunk["text"]), num_counters), 1
            )
        nonzero_indices = np.flatnonzero(table)
        records = np.empty(len(nonzero_indices), _COUNT_DTYPE)
        records["bucket"], records["counter"] = np.divmod(
            nonzero_indices, 1 << _SLICE_BITS
        )
        records["count"] = table[nonzero_indices]
        yield records

    def merge_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for bucket_chunks in read_buckets(batches, lambda _: _COUNT_DTYPE):
            sums = np.zeros(1 << _SLICE_BITS)
            for chunk in bucket_chunks:
                sums += np.bincount(chunk["counter"], chunk["count"], len(sums))
            counts = [sums.astype(np.float32).tobytes()]
            yield pa.record_batch(
                {"slice": chunk["bucket"][:1].copy(), "counts": counts}
            )

    table = np.zeros((num_counters >> _SLICE_BITS, 1 << _SLICE_BITS), np.float32)
    shuffled = shuffle_to_buckets(texts, count_partition, len(table))
    for row in shuffled.mapInArrow(merge_counts, "slice int, counts binary").collect():
        table[row.slice] = np.frombuffer(row.counts, np.float32)
    return table.reshape(-1)


def rarity_levels(counts: np.ndarray) -> np.ndarray:
    """Quantise counts into ascending one-byte levels that cover similar numbers of occurrences."""
    sorted_counts = np.sort(counts)
    cumulative = np.cumsum(sorted_counts, dtype=np.float64)
    bin_edges = sorted_counts[
        np.searchsorted(
            cumulative,
            cumulative[-1] * np.arange(1, _NUM_RARITY_LEVELS) / _NUM_RARITY_LEVELS,
        )
    ]
    return np.searchsorted(bin_edges, counts).astype(np.uint8)


def sort_by_rarity(
    hashes: np.ndarray, bounds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each hash's top byte with its rarity level, then sort and deduplicate each run."""
    sort_keys = levels[_counter_index(hashes, len(levels))].astype(np.uint64)
    sort_keys <<= _HASH_BITS
    sort_keys |= hashes & ((1 << _HASH_BITS) - 1)
    return sort_and_deduplicate_runs(sort_keys, bounds)


def sort_and_deduplicate_runs(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's sorted distinct values and the new bounds. Sorts ``values`` in place."""
    for start, stop in itertools.pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_distinct = np.append(run_starts(values), True)
    is_distinct[bounds] = True
    distinct_indices = np.flatnonzero(is_distinct[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, bounds)


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return (hashes & (num_counters - 1)).view(np.int64)
