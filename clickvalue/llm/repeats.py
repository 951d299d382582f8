"""Match each duplicate fingerprint in a corpus to an earlier occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickvalue.llm.packing import (
    BUCKET,
    Batches,
    bucket_count,
    read_buckets,
    shuffle_to_buckets,
)
from clickvalue.llm.words import batch_chunks, run_starts, mix64

# Occurrences are ordered by document, then by position. Callers may add fields.
OCCURRENCE_FIELDS = [BUCKET, ("key", "<u8"), ("doc_id", "<i8"), ("position", "<i4")]


def shuffle_occurrences(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], np.ndarray],
    expected: int,
) -> DataFrame:
    """Shuffle occurrences by key for ``read_repeats``; ``expected`` is their estimated count.

    Each chunk of texts sends only its first occurrence of a key to that key's bucket. Duplicates
    within the chunk are resolved in a separate bucket, so even a hot key present in a third of all
    documents does not cause skew.
    """
    num_buckets = bucket_count(texts, expected)

    def assign_buckets(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in batch_chunks(batches):
            records = extract_occurrences(chunk)
            duplicate_indices, earliest_indices = _pair_with_earliest(records)
            local_matches = records.take(
                np.union1d(duplicate_indices, earliest_indices)
            )
            local_matches["bucket"] = (
                num_buckets + mix64(local_matches["doc_id"][:1]) % num_buckets
            )
            first_occurrences = _drop_indices(records, duplicate_indices)
            first_occurrences["bucket"] = first_occurrences["key"] % num_buckets
            yield from (local_matches, first_occurrences)

    # Sort so that a retried task produces the same chunks and bucket assignments.
    return shuffle_to_buckets(
        texts.sortWithinPartitions("doc_id"), assign_buckets, 2 * num_buckets
    )


def read_repeats(
    batches: Batches, dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each duplicate occurrence, once or twice, paired with an earlier one of its key."""
    for bucket_chunks in read_buckets(batches, lambda _: dtype):
        first_occurrences = None
        for chunk in bucket_chunks:
            records = (
                chunk
                if first_occurrences is None
                else np.concatenate([first_occurrences, chunk])
            )
            duplicate_indices, earliest_indices = _pair_with_earliest(records)
            yield records.take(duplicate_indices), records.take(earliest_indices)
            first_occurrences = _drop_indices(records, duplicate_indices)


def _pair_with_earliest(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate records and, for each, of its key's earliest record."""
    keys = np.ascontiguousarray(records["key"])
    order = np.argsort(keys)
    is_first = run_starts(keys[order])
    repeated_indices = order[~(is_first & np.roll(is_first, -1))]
    sort_keys = (
        records["position"][repeated_indices],
        records["doc_id"][repeated_indices],
    )
    repeated_indices = repeated_indices[
        np.lexsort((*sort_keys, keys[repeated_indices]))
    ]
    is_first = run_starts(keys[repeated_indices])
    earliest_indices = repeated_indices[is_first][np.cumsum(is_first) - 1]
    return repeated_indices[~is_first], earliest_indices[~is_first]


def _drop_indices(records: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return records.take(np.delete(np.arange(len(records)), indices))
