"""Line-level near-duplicate removal across a corpus.

Implements an exact set-similarity join based on PPJoin (Xiao et al., 2008). Exact duplicates are
found first and excluded from the join. For each remaining line, the distinct words are sorted by
rarity and a prefix of them is emitted as postings. Lines that share a posted word must pass a
length filter, a positional filter and a bitmap bound. The remaining candidates are verified on
their actual word sets. Posting lists of very frequent words are split across tasks (see
``tiles``), where the length and positional filters are applied.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.expressions import aliased_columns
from clickvalue.llm import tiles
from clickvalue.llm.corpus import Corpus
from clickvalue.llm.packing import Batches
from clickvalue.llm.rarity import (
    count_token_hashes,
    sort_by_rarity,
    rarity_levels,
    sort_and_deduplicate_runs,
)
from clickvalue.llm.repeats import OCCURRENCE_FIELDS, shuffle_occurrences, read_repeats
from clickvalue.llm.rows import compute_text_fields, unwrap_rows
from clickvalue.llm.signatures import parity_bitmaps
from clickvalue.llm.tiles import POSTING, read_tiles, ceil_multiply
from clickvalue.llm.words import (
    Words,
    lengths_to_bounds,
    expand_runs,
    run_starts,
    split_lines,
)
from clickvalue.sources.workspace import materialize_as_parquet

_LINE_DTYPE = np.dtype([*OCCURRENCE_FIELDS, ("rest_of_key", "<u8")])

# Bitmap widths in 64-bit words. Lines are compared at the narrowest width that suits their size.
_BITMAP_WIDTHS = (1, 2, 4, 8, 16, 32)

_CANDIDATE_BATCH_SIZE = 250_000


def remove_repeated_lines(
    documents: DataFrame, threshold: float = 0.75, counter_bits: int = 22
) -> DataFrame:
    """Remove each line of ``text`` that is a near-duplicate of an earlier line in the corpus.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. Words are split on
    ASCII whitespace, with A-Z lower-cased. Two lines match if the Jaccard similarity of their word
    sets is at least ``threshold``. Matching runs against the input, so a line is removed even if
    its only earlier match is also removed. Adds ``n_lines``, ``n_removed`` and ``removed_lines``
    (zero-based), overwriting any existing columns with those names.

    Blank lines are always kept, and long lines are never truncated. A null text stays null and has
    no lines. Rows with the same id count as one document (see ``deduplicate_by_doc_id``), rows with
    a null id pass through unchanged, and empty input gives empty output. Increase ``counter_bits``
    for larger vocabularies (see ``rarity``).
    """
    corpus = Corpus(documents)
    duplicates = _find_duplicate_lines(
        corpus, tiles.exact_threshold(threshold), counter_bits
    )
    removed_by_doc = duplicates.groupBy("doc_id").agg(
        *aliased_columns(removed="sort_array(collect_set(line))")
    )
    kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), line -> lines[line])"
    return unwrap_rows(
        corpus.join_rows(removed_by_doc).withColumn("lines", F.split("row.text", "\n")),
        text=f"if(removed IS NULL, row.text, array_join({kept_lines_sql}, chr(10)))",
        n_lines="CAST(coalesce(array_size(lines), 0) AS bigint)",
        n_removed="CAST(coalesce(array_size(removed), 0) AS bigint)",
        removed_lines="coalesce(removed, array())",
    )


def _find_duplicate_lines(
    corpus: Corpus, threshold: Fraction, counter_bits: int
) -> DataFrame:
    texts = corpus.texts
    token_counts = count_token_hashes(
        texts, lambda chunk: Words(chunk, lower=True).hashes(), counter_bits
    )
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(
        rarity_levels(token_counts)
    )
    num_words = int(token_counts.sum())
    exact_duplicates = materialize_as_parquet(_find_exact_duplicates(texts, num_words))
    duplicates_by_doc = exact_duplicates.groupBy("doc_id").agg(
        *aliased_columns(copied="collect_set(line)")
    )
    candidate_groups = tiles.build_candidate_groups(
        corpus.join_texts(duplicates_by_doc, "left"),
        post=lambda chunk: _prefix_postings(chunk, broadcast_levels.value, threshold),
        settle=lambda postings: _filter_candidates(postings, threshold),
        layout=lambda itemsize: _posting_dtype(
            (itemsize - _posting_dtype(0).itemsize) // 8
        ),
        expected=int(num_words * (1.05 - threshold)),
    )
    members = tiles.assign_blocks(candidate_groups)
    near_duplicates = materialize_as_parquet(
        _verify_candidates(corpus, tiles.tiles_within_blocks(members), threshold)
    )
    multi_block_members = members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        resolved = near_duplicates.distinct().withColumn("open", F.lit(False))
        flagged_members = multi_block_members.join(
            resolved, ["doc_id", "line"], "left"
        ).fillna(True, ["open"])
        flagged_members = flagged_members.withColumn("label", F.lit(0))
        tile_assignments = tiles.tiles_across_blocks(
            corpus, flagged_members, _with_signatures, _is_earlier_line, threshold
        )
        near_duplicates = near_duplicates.union(
            _verify_candidates(corpus, tile_assignments, threshold)
        )
    return exact_duplicates.union(near_duplicates)


def _with_signatures(documents: DataFrame) -> DataFrame:
    def compute_signatures(lines: pa.Array) -> dict:
        words = Words(lines, lower=True)
        return {
            "bitmap": parity_bitmaps(
                *sort_and_deduplicate_runs(words.hashes(), words.bounds)
            )
        }

    signature = compute_text_fields(compute_signatures, {"bitmap": "binary"}, "text")
    return _explode_line_entries(documents, "members").withColumn(
        "bitmap", signature["bitmap"]
    )


def _is_earlier_line(line: np.void, others: np.ndarray) -> np.ndarray:
    same_document = others["doc_id"] == line["doc_id"]
    return np.where(
        same_document, others["line"] < line["line"], others["doc_id"] < line["doc_id"]
    )


def _explode_line_entries(documents: DataFrame, entries_col: str) -> DataFrame:
    """Explode ``entries_col`` into one row per entry, with the ``text`` of that entry's ``line``."""
    with_lines = documents.withColumn("lines", F.split("text", "\n"))
    exploded = with_lines.selectExpr("doc_id", "lines", f"inline({entries_col})")
    return exploded.withColumn("text", F.expr("lines[line]")).drop("lines")


def _find_exact_duplicates(texts: DataFrame, num_words: int) -> DataFrame:
    """Return the non-blank lines whose 128-bit hash matches that of an earlier line."""

    def hash_lines(chunk: pa.RecordBatch) -> np.ndarray:
        lines, bounds = split_lines(chunk["text"])
        stripped = [line.strip() for line in lines.to_numpy(zero_copy_only=False)]
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, stripped)), np.uint64
        )
        records = np.empty(len(lines), _LINE_DTYPE)
        doc_indices, records["position"] = expand_runs(np.diff(bounds))
        records["doc_id"] = chunk["doc_id"].to_numpy()[doc_indices]
        records["key"], records["rest_of_key"] = digests[0::2], digests[1::2]
        return records.compress(np.fromiter(map(bool, stripped), bool, len(stripped)))

    def emit_duplicates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for later, earlier in read_repeats(batches, _LINE_DTYPE):
            is_duplicate = later["rest_of_key"] == earlier["rest_of_key"]
            columns = {
                "doc_id": later["doc_id"][is_duplicate],
                "line": later["position"][is_duplicate],
            }
            yield pa.record_batch(columns)

    shuffled = shuffle_occurrences(texts, hash_lines, expected=num_words // 4)
    return shuffled.mapInArrow(emit_duplicates, "doc_id long, line int")


def _posting_dtype(width: int) -> np.dtype:
    return np.dtype(
        [*POSTING, ("key", "<u4"), ("place", "<i4"), ("bitmap", "<u8", (width,))]
    )


def _prefix_postings(
    chunk: pa.RecordBatch, levels: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield one array of prefix postings per bitmap width, skipping exact duplicates (``copied``)."""
    lines, line_bounds = split_lines(chunk["text"])
    doc_indices, line_numbers = expand_runs(np.diff(line_bounds))
    words = Words(lines, lower=True)
    tokens, bounds = sort_by_rarity(words.hashes(), words.bounds, levels)
    sizes = np.diff(bounds)
    exact_duplicates = chunk["copied"]
    sizes[
        line_bounds[exact_duplicates.value_parent_indices().to_numpy()]
        + exact_duplicates.flatten().to_numpy()
    ] = 0

    # A pair is compared at the bitmap width of its smaller line, so each line also emits postings
    # at every width down to that of its smallest possible match.
    min_overlap = ceil_multiply(sizes, threshold)
    min_width = _bitmap_width(min_overlap, threshold)
    max_width = _bitmap_width(sizes, threshold)
    for width in _BITMAP_WIDTHS:
        selected = np.flatnonzero(
            (sizes > 0) & (min_width <= width) & (width <= max_width)
        )
        line_records = np.zeros(len(selected), _posting_dtype(width))
        line_records["doc_id"] = chunk["doc_id"].to_numpy()[doc_indices[selected]]
        line_records["line"], line_records["size"] = (
            line_numbers[selected],
            sizes[selected],
        )
        line_records["bitmap"] = _parity_bitmaps(
            tokens, bounds[selected], sizes[selected], width
        )
        line_indices, positions = expand_runs((sizes - min_overlap + 1)[selected])
        postings = line_records.take(line_indices)
        # Collisions on this 32-bit key only cause extra comparisons.
        postings["key"] = tokens[bounds[selected][line_indices] + positions] >> 24
        postings["place"] = positions
        yield postings


def _bitmap_width(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Choose a width where similar lines differ in a quarter of the bits and others in about half."""
    max_differing_words = sizes * float(2 * (1 - threshold) / (1 + threshold))
    widths = np.array(_BITMAP_WIDTHS)
    return widths.take(np.searchsorted(16 * widths, max_differing_words), mode="clip")


def _parity_bitmaps(
    tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Build a parity bitmap for each line.

    Each word toggles one bit, so only words in the symmetric difference of two lines can make their
    bitmaps differ.
    """
    line_indices, positions = expand_runs(sizes)
    bit_indices = tokens[starts[line_indices] + positions] & (64 * width - 1)
    bit_counts = np.bincount(
        64 * width * line_indices + bit_indices.view(np.int64),
        minlength=64 * width * len(sizes),
    )
    return (
        np.packbits(bit_counts.astype(np.uint8) & 1).view(np.uint64).reshape(-1, width)
    )


def _filter_candidates(
    postings: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings in pairs that pass all filters, and their connected component labels."""
    sort_keys = postings["key"].astype(np.int64) << 31 | postings["size"]
    order = np.argsort(sort_keys)
    postings = postings.take(order)
    sort_keys = sort_keys[order]
    sizes = postings["size"].astype(np.int64)
    suffix_lengths = sizes - postings["place"]
    bitmaps = np.ascontiguousarray(postings["bitmap"].T)
    overlap_ratio = threshold / (1 + threshold)

    # Prefix filter: in the smaller line of a pair, the first shared word falls within an even
    # shorter prefix, so only that prefix is indexed.
    indexed = np.flatnonzero(
        (suffix_lengths >= ceil_multiply(sizes, 2 * overlap_ratio))
        & (_bitmap_width(sizes, threshold) == len(bitmaps))
    )
    # The length filter and the positional filter on the larger line both bound the candidate size.
    min_sizes = ceil_multiply(sizes, threshold)
    max_sizes = np.clip(
        suffix_lengths * overlap_ratio.denominator // overlap_ratio.numerator - sizes,
        0,
        sizes,
    )
    range_starts = np.searchsorted(sort_keys[indexed], sort_keys - sizes + min_sizes)
    range_stops = np.searchsorted(
        sort_keys[indexed], sort_keys - sizes + max_sizes, "right"
    )
    range_stops = np.minimum(
        range_stops, np.searchsorted(indexed, np.arange(len(postings)))
    )
    candidate_counts = np.maximum(range_stops - range_starts, 0)

    labels = np.arange(len(postings))
    batch_starts = np.flatnonzero(
        run_starts(lengths_to_bounds(candidate_counts)[:-1] // _CANDIDATE_BATCH_SIZE)
    )
    for start, counts in zip(
        batch_starts, np.split(candidate_counts, batch_starts[1:])
    ):
        larger, offsets = expand_runs(counts)
        larger += start
        smaller = indexed[range_starts[larger] + offsets]
        size_sums = sizes[larger] + sizes[smaller]
        twice_max_overlap = size_sums.copy()
        for column in bitmaps:
            twice_max_overlap -= np.bitwise_count(column[larger] ^ column[smaller])
        candidates = np.flatnonzero(
            twice_max_overlap * overlap_ratio.denominator
            >= 2 * overlap_ratio.numerator * size_sums
        )
        # Apply the positional filter to the smaller line.
        candidates = candidates[
            suffix_lengths[smaller[candidates]]
            >= ceil_multiply(size_sums[candidates], overlap_ratio)
        ]
        _union_components(labels, larger[candidates], smaller[candidates])
    has_candidate = np.bincount(labels, minlength=1)[labels] > 1
    return postings.compress(has_candidate), labels[has_candidate]


def _union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each pair in place (union-find), keeping the smaller label."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots := labels[labels], labels):
            labels[:] = roots


def _verify_candidates(
    corpus: Corpus, tile_assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the probe-side lines that match an earlier line in any of their tiles."""
    overlap_ratio = threshold / (1 + threshold)
    numerator, denominator = overlap_ratio.as_integer_ratio()

    def to_word_sets(lines: pa.Array) -> Iterator[set[bytes]]:
        return (
            set(line.lower().split())
            for line in lines.cast(pa.large_binary()).to_pylist()
        )

    def has_match(
        words: set[bytes], max_overlap: int, earlier_lines: list[tuple]
    ) -> bool:
        size = len(words)
        max_size = max_candidate_size(words, max_overlap)
        return any(
            len(words & other_words) * denominator >= (size + other_size) * numerator
            for other_words, other_size, other_max_size in earlier_lines
            if other_size <= max_size and size <= other_max_size
        )

    def max_candidate_size(words: set[bytes], max_overlap: int) -> int:
        """Return the largest candidate size that passes the positional filter.

        This reduces to the length filter when ``max_overlap`` covers the whole line.
        """
        return max_overlap * denominator // numerator - len(words)

    def emit_duplicates(batches: Batches) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"doc_id": pa.int64(), "line": pa.int32()})
        duplicates = []
        for tile in read_tiles(batches, to_word_sets):
            earlier_lines = []
            for row in tile:
                words, max_overlap = row["tokens"], row["reach"]
                if row["probing"] and has_match(words, max_overlap, earlier_lines):
                    duplicates.append({"doc_id": row["doc_id"], "line": row["line"]})
                if row["probed"]:
                    earlier_lines.append(
                        (words, len(words), max_candidate_size(words, max_overlap))
                    )
            if len(duplicates) >= 10_000:
                yield pa.RecordBatch.from_pylist(duplicates, schema)
                duplicates = []
        yield pa.RecordBatch.from_pylist(duplicates, schema)

    return (
        _explode_line_entries(
            tiles.join_texts(corpus, tile_assignments, "line", "reach"), "places"
        )
        .repartition("tile")
        # If a line appears twice in a tile, its probe row sorts first, which prevents a self-match.
        .sortWithinPartitions("tile", "doc_id", "line", "probed")
        .mapInArrow(emit_duplicates, "doc_id long, line int")
    )
