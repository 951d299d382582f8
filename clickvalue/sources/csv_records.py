"""Split CSV files across tasks even when their quoted values contain newlines.

A newline terminates a record only after an even number of quotes. A first pass therefore counts
the quotes in each input split, and their cumulative parity identifies the splits that start inside
a quoted value. Each task can then reassemble the records contained entirely in its split. Only
records that span a split boundary are shuffled, using the fragments buffered in the first pass.
"""

from __future__ import annotations

import csv
import itertools
import sys
from collections.abc import Collection, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickvalue.functions.expressions import aliased_columns
from clickvalue.sources.workspace import materialize_as_parquet, with_fixed_partitions

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum record fragment buffered at either end of a split. A file that needs more is not split.
MAX_PIECE_BYTES = 4 << 20

FILE_ID = "xxhash64(_metadata.file_path)"

_OPENS_VALUE = r'(?:^|,)"(?:[^"]|"")*$'

# Schema of the per-split summary. An *odd* line has an odd number of quotes. ``head`` holds the
# lines through the first odd line, and ``tail`` those from the last odd line onward. A *stray*
# quote appears in the middle of an unquoted value and would invalidate the parity check.
_SPLIT = pa.schema(
    {
        "file": pa.int64(),
        "start": pa.int64(),
        "header": pa.binary(),
        "odd_lines": pa.int64(),
        "has_return": pa.bool_(),
        "stray_if_outside": pa.bool_(),
        "stray_if_inside": pa.bool_(),
        "head": pa.binary(),
        "tail": pa.binary(),
    }
)


class CsvLayout(NamedTuple):
    """The read strategy for each CSV file, identified by its ``FILE_ID``.

    ``by_line`` lists files with one record per line, and ``whole`` lists files that cannot be split
    safely. ``records`` holds the raw text of each ``record`` in the remaining files, or is ``None``
    if there are none.
    """

    by_line: list[int]
    whole: list[int]
    records: DataFrame | None


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read each ``line`` with its ``file`` ID and split ``start`` offset, in fixed partitions."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        *aliased_columns(
            file=FILE_ID,
            start="_metadata.file_block_start",
            line="CAST(value AS binary)",
        )
    )
    return with_fixed_partitions(lines_df)


def detect_csv_layout(
    lines_df: DataFrame, expected_columns: Sequence[str]
) -> CsvLayout:
    """Scan ``lines_df`` once to choose a read strategy for each file.

    A file is split only if its header matches ``expected_columns``.
    """
    splits_df = materialize_as_parquet(
        lines_df.mapInArrow(_summarize_splits, from_arrow_schema(_SPLIT))
    )
    preceding_window = """OVER (
        PARTITION BY file ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    quote_state_df = splits_df.selectExpr(
        "* EXCEPT (head, tail)",
        "head IS NULL AS lacks_head",
        "tail IS NULL AND odd_lines > 0 AS lacks_tail",
        f"coalesce(sum(odd_lines) {preceding_window}, 0) % 2 = 1 AS starts_inside",
        f"max(if(odd_lines > 0, start, NULL)) {preceding_window} AS opened_in",
    ).withColumn("ends_inside", F.expr("starts_inside != (odd_lines % 2 = 1)"))
    unsafe_split_expr = """if(starts_inside, stray_if_inside OR lacks_head, stray_if_outside)
        OR ends_inside AND lacks_tail"""
    file_stats_df = quote_state_df.groupBy("file").agg(
        *aliased_columns(
            header="max(header)",
            is_doubtful=f"bool_or({unsafe_split_expr}) OR sum(odd_lines) % 2 = 1",
            has_breaks="bool_or(odd_lines > 0 OR has_return)",
            inside="collect_list(start) FILTER (WHERE starts_inside)",
        )
    )

    single_line_files = []
    unsplittable_files = []
    in_quote_offsets = {}
    crlf_files = []
    for row in file_stats_df.collect():
        if row.is_doubtful or not _header_matches(row.header, expected_columns):
            unsplittable_files.append(row.file)
        elif not row.has_breaks:
            single_line_files.append(row.file)
        else:
            in_quote_offsets[row.file] = set(row.inside)
            crlf_files += [row.file] * row.header.endswith(b"\r")
    if not in_quote_offsets:
        return CsvLayout(single_line_files, unsplittable_files, None)

    cross_split_df = _merge_cross_split_records(
        splits_df, quote_state_df.where(is_in_file_ids("file", in_quote_offsets))
    )
    raw_records_df = _extract_intra_split_records(
        lines_df, in_quote_offsets
    ).unionByName(cross_split_df)
    # Match Spark's CSV reader: in CRLF files, convert line endings inside values to LF.
    record_col = F.col("record").cast("string")
    normalized_col = F.when(
        is_in_file_ids("file", crlf_files),
        F.replace(record_col, F.lit("\r\n"), F.lit("\n")),
    )
    records_df = raw_records_df.select(
        F.rtrim(normalized_col.otherwise(record_col), F.lit("\r")).alias("record")
    )
    return CsvLayout(
        single_line_files, unsplittable_files, records_df.where("record != ''")
    )


def is_in_file_ids(file: str, file_ids: Collection[int]) -> Column:
    """Return a predicate that checks whether the SQL expression ``file`` is in ``file_ids``."""
    id_literals = ", ".join(f"{file_id}L" for file_id in file_ids)
    return F.expr(f"{file} IN ({id_literals})" if file_ids else "false")


def _header_matches(header: bytes | None, expected_columns: Sequence[str]) -> bool:
    line = (header or b"").decode(errors="replace").removesuffix("\r")
    return "\r" not in line and next(csv.reader([line])) == list(expected_columns)


def _extract_intra_split_records(
    lines_df: DataFrame, inside: dict[int, set[int]]
) -> DataFrame:
    """Return the records that start and end within a single split.

    ``inside`` maps each file ID to the offsets of its splits that start inside a quoted value.
    Files not in the mapping are skipped.
    """

    def reassemble_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file_id, start), chunks in _group_by_split(batches):
            if file_id not in inside:
                continue
            in_quotes = start in inside[file_id]
            num_to_skip = int(in_quotes or start == 0)
            pending_chunks = []
            for chunk in chunks:
                record_ends = (
                    np.flatnonzero(
                        (np.cumsum(is_odd := _has_odd_quote_count(chunk)) + in_quotes)
                        % 2
                        == 0
                    )
                    + 1
                )
                in_quotes = (is_odd.sum() + in_quotes) % 2
                if len(record_ends):
                    record_offsets = np.append(
                        0, record_ends + sum(map(len, pending_chunks))
                    )
                    records = _concat_lines(
                        pa.concat_arrays([*pending_chunks, chunk]), record_offsets
                    )[num_to_skip:]
                    yield pa.record_batch(
                        {"file": np.full(len(records), file_id), "record": records}
                    )
                    num_to_skip = 0
                    pending_chunks = []
                    chunk = chunk[record_ends[-1] :]
                pending_chunks.append(chunk)

    return lines_df.mapInArrow(reassemble_records, "file bigint, record binary")


def _merge_cross_split_records(
    splits_df: DataFrame, quote_state_df: DataFrame
) -> DataFrame:
    """Concatenate the tail of a record's first split with the heads of the splits it extends to."""
    boundary_splits_df = quote_state_df.where("starts_inside OR ends_inside").select(
        "file", "start", "starts_inside", "ends_inside", "opened_in"
    )
    # The driver already holds metadata for every split, so one row per split is safe to broadcast.
    fragments_df = splits_df.join(
        F.broadcast(boundary_splits_df), ["file", "start"]
    ).selectExpr(
        "file",
        "start",
        """stack(2, opened_in, if(starts_inside, head, NULL), start, if(ends_inside, tail, NULL))
           AS (opened_in, piece)""",
    )
    sorted_fragments_expr = (
        "sort_array(collect_list(struct(start, string(piece) AS text))).text"
    )
    grouped_fragments = fragments_df.where("piece IS NOT NULL").groupBy(
        "file", "opened_in"
    )
    return grouped_fragments.agg(
        *aliased_columns(record=rf"binary(array_join({sorted_fragments_expr}, '\n'))")
    ).drop("opened_in")


def _summarize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file_id, start), chunks in _group_by_split(batches):
        summary = {"file": file_id, "start": start, "odd_lines": 0, "has_return": False}
        head = _LineBuffer()
        tail = _LineBuffer()
        stray_quote_flags = np.zeros(2, bool)
        for chunk in chunks:
            if start == 0 and "header" not in summary:
                summary["header"] = chunk[0].as_py()[: csv.field_size_limit()]
            odd_indices = np.flatnonzero(_has_odd_quote_count(chunk))
            if not summary["odd_lines"]:
                head.extend(chunk[: odd_indices[0] + 1] if len(odd_indices) else chunk)
            if len(odd_indices):
                tail = _LineBuffer()
                opens_value = pc.match_substring_regex(
                    chunk.take(odd_indices), _OPENS_VALUE
                )
                stray_quote_flags[
                    (summary["odd_lines"] + np.flatnonzero(pc.invert(opens_value))) % 2
                ] = True
                summary["odd_lines"] += len(odd_indices)
            if summary["odd_lines"]:
                tail.extend(chunk[odd_indices[-1] :] if len(odd_indices) else chunk)
            line_lengths = pc.binary_length(chunk).to_numpy()
            first_cr_positions = pc.find_substring_regex(chunk, "\r").to_numpy()
            has_embedded_cr = (first_cr_positions >= 0) & (
                first_cr_positions + 1 < line_lengths
            )
            summary["has_return"] |= bool(has_embedded_cr.any())
        summary |= dict(
            zip(["stray_if_outside", "stray_if_inside"], stray_quote_flags.tolist())
        )
        summary |= {"head": head.text(), "tail": tail.text()}
        yield pa.RecordBatch.from_pylist([summary], _SPLIT)


class _LineBuffer:
    """A buffer of consecutive lines that discards its contents once over ``MAX_PIECE_BYTES``."""

    def __init__(self) -> None:
        self._blocks, self._size = [], 0

    def extend(self, lines: pa.Array) -> None:
        self._size += lines.nbytes
        self._blocks = [*self._blocks, lines] if self._size <= MAX_PIECE_BYTES else []

    def text(self) -> bytes | None:
        return (
            b"\n".join(pa.concat_arrays(self._blocks).to_pylist())
            if self._blocks
            else None
        )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Iterator[pa.Array]]]:
    """Yield the ``(file, start)`` key of each split in a task, with its lines in chunks."""

    def iter_keyed_chunks() -> Iterator[tuple[tuple[int, int], pa.Array]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch["file"], batch["start"]])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start_idx, end_idx in itertools.pairwise([0, *boundaries, len(batch)]):
                yield tuple(keys[start_idx].tolist()), batch["line"][start_idx:end_idx]

    for key, group in itertools.groupby(iter_keyed_chunks(), lambda item: item[0]):
        yield key, (lines for _, lines in group)


def _has_odd_quote_count(lines: pa.Array) -> np.ndarray:
    _, offsets_buffer, data_buffer = (lines := lines.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(lines) + 1, 8 * lines.offset)
    line_bytes = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return (
        np.diff(
            np.flatnonzero(line_bytes == ord('"')).searchsorted(offsets - offsets[0])
        )
        % 2
    )


def _concat_lines(lines: pa.Array, record_offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(record_offsets, lines), pa.scalar(b"\n", lines.type)
    )
