"""Shuffle small per-word records without the overhead of one Spark row per word.

Records are NumPy structured arrays whose first field is ``BUCKET``. All records from one input
chunk that belong to the same bucket are packed into a single compressed row.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickvalue.llm.groups import get_shuffle_partitions
from clickvalue.llm.words import run_starts

BUCKET = ("bucket", "<i4")

# Approximate number of records a task holds in memory at once.
BUCKET_RECORDS = 500_000

# Above this many buckets, packed rows would hold too few records, so the shuffle is multi-stage.
FAN_OUT = 2048

Batches = Iterable[pa.RecordBatch]
Emitter = Callable[[Batches], Iterator[np.ndarray]]


def bucket_count(df: DataFrame, records: int) -> int:
    """Return a bucket count that keeps buckets small and is at least twice the shuffle partitions."""
    return max(math.ceil(records / BUCKET_RECORDS), 2 * get_shuffle_partitions(df))


def shuffle_to_buckets(df: DataFrame, emit: Emitter, buckets: int) -> DataFrame:
    """Apply ``emit`` to each partition and shuffle its records by bucket for ``read_buckets``."""
    buckets_per_group = math.ceil(buckets / FAN_OUT)

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            _pack(records, buckets_per_group)
            for records in emit(batches)
            if len(records)
        )

    packed = df.mapInArrow(
        pack_partition, "bucket int, width int, records int, payload binary"
    )
    shuffled = packed.repartition("bucket").sortWithinPartitions("bucket", "width")
    return (
        shuffled
        if buckets_per_group == 1
        else shuffle_to_buckets(shuffled, _forward_records, buckets_per_group)
    )


def read_buckets(
    batches: Batches, layout: Callable[[int], np.dtype]
) -> Iterator[Iterator[np.ndarray]]:
    """Yield an iterator of bounded-size record chunks for each bucket and record width.

    ``layout`` maps a record width in bytes to its dtype.
    """
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (_, width), group in itertools.groupby(rows, lambda row: row[:2]):
        yield _unpack(group, layout(width))


def _pack(records: np.ndarray, buckets_per_group: int) -> pa.RecordBatch:
    group_ids = records["bucket"] // buckets_per_group
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max())), kind="stable"
    )
    group_ids = group_ids[order]
    starts = np.flatnonzero(run_starts(group_ids))
    parts = np.split(
        records.take(order).view(np.uint8).reshape(len(records), -1), starts[1:]
    )
    codec = pa.Codec("zstd", 1)
    return pa.record_batch(
        {
            "bucket": group_ids[starts],
            "width": np.full(len(parts), records.itemsize, np.int32),
            "records": np.array([len(part) for part in parts], np.int32),
            # Transpose the bytes (byte shuffle) so that the high-order bytes of ids compress well.
            "payload": [
                codec.compress(part.T.tobytes(), asbytes=True) for part in parts
            ],
        }
    )


def _unpack(rows: Iterable[tuple], dtype: np.dtype) -> Iterator[np.ndarray]:
    def concat_records(parts: list[np.ndarray]) -> np.ndarray:
        return np.ascontiguousarray(np.hstack(parts).T).reshape(-1).view(dtype)

    codec = pa.Codec("zstd")
    parts, num_buffered = [], 0
    for _, width, count, payload in rows:
        if num_buffered >= 2 * BUCKET_RECORDS:
            yield concat_records(parts)
            parts, num_buffered = [], 0
        decompressed = np.frombuffer(codec.decompress(payload, width * count), np.uint8)
        parts.append(decompressed.reshape(width, count))
        num_buffered += count
    yield concat_records(parts)


def _forward_records(batches: Batches) -> Iterator[np.ndarray]:
    for chunks in read_buckets(
        batches, lambda width: np.dtype([BUCKET, ("", f"V{width - 4}")])
    ):
        yield from chunks
