"""Substring deduplication: remove long word sequences that also occur earlier in the corpus.

Documents are streamed through suffix automata built on reference shards, and the matching
statistics give the spans to remove. Probing every shard with every document would be quadratic in
corpus size, so window fingerprints first identify the candidate sources of each document. Only
source spans are indexed, and each shard is probed only by the spans that may duplicate it. Long
sources are distributed across shards in overlapping pieces, so no single document can make an
automaton large.

The most heavily probed automata are broadcast, up to a size limit. The other shards are shuffled
together with their probe spans, and salted into as many partitions (lanes) as their load requires.
"""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickvalue.functions.expressions import aliased_columns
from clickvalue.llm.corpus import Corpus
from clickvalue.llm.groups import get_shuffle_partitions, with_group_aggregates
from clickvalue.llm.packing import (
    BUCKET,
    Batches,
    bucket_count,
    read_buckets,
    shuffle_to_buckets,
)
from clickvalue.llm.repeats import OCCURRENCE_FIELDS, shuffle_occurrences, read_repeats
from clickvalue.llm.rows import compute_text_fields, unwrap_rows
from clickvalue.llm.suffix_automaton import Passage, SuffixAutomaton
from clickvalue.llm.words import (
    WORD,
    Words,
    lengths_to_bounds,
    from_bytes,
    run_starts,
    mix64,
    segment_sum,
    window_hashes,
)
from clickvalue.sources.workspace import checkpoint, materialize_as_parquet

# Upper bound on the average number of words that one task streams through one shard.
LANE_WORDS = 500_000

_BYTES_PER_WORD = 6
_MOST_BROADCAST_SHARDS = 100
_PIECES_PER_SHARD = 32

_WINDOW = np.dtype(OCCURRENCE_FIELDS)
_LEAD = np.dtype(
    [
        BUCKET,
        ("doc_id", "<i8"),
        ("source", "<i8"),
        ("start", "<i4"),
        ("source_start", "<i4"),
    ]
)
_RESULT = {
    "text": "string",
    "n_words": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<start: bigint, stop: bigint>>",
}


def remove_repeated_spans(
    documents: DataFrame,
    min_words: int = 20,
    shard_words: int = 40_000,
    broadcast_words: int = 160_000,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also occurs earlier.

    An occurrence is earlier if, in the input, it is in a document with a lower id or starts at a
    lower position in the same document. Words are split on ASCII whitespace and compared exactly;
    a word is removed together with its trailing whitespace. Adds ``n_words``, ``n_removed`` and
    ``removed_spans``, replacing any existing columns with those names. Each span's ``start`` and
    ``stop`` are zero-based word offsets into the input. Fingerprint matches are always verified
    before removal, and a duplicate window is missed only on a 64-bit hash collision.

    A null text stays null and has zero words; long texts are never truncated. Rows that share an
    id count as one document (see ``deduplicate_by_doc_id``), rows with a null id are unchanged,
    and empty input gives empty output. ``shard_words`` is the approximate limit on words indexed
    per shard, and ``broadcast_words`` caps the total across broadcast automata; neither affects
    the result.
    """
    if min_words < 1:
        raise ValueError(f"A span has at least one word, got {min_words}")
    corpus = Corpus(documents)
    shard_spans = plan_shard_spans(corpus.texts, min_words, shard_words)
    broadcast_shards = _select_broadcast_shards(shard_spans, broadcast_words)
    passages = materialize_as_parquet(_extract_passages(corpus, shard_spans))
    is_broadcast = F.col("shard").isin(broadcast_shards)
    spans = _match_by_broadcast(passages.filter(is_broadcast), min_words).union(
        _match_by_salted_shuffle(passages.filter(~is_broadcast), min_words)
    )

    doc_spans = spans.groupBy("doc_id").agg(
        *aliased_columns(spans="sort_array(collect_set((start, stop)))")
    )
    rows = corpus.join_rows(doc_spans)
    cleaned = rows.withColumn(
        "cleaned", compute_text_fields(_remove_spans, _RESULT, "row.text", "spans")
    )
    result_exprs = {name: f"cleaned.{name}" for name in _RESULT}
    return unwrap_rows(
        cleaned, **result_exprs | {"text": "nvl2(row.text, cleaned.text, NULL)"}
    )


def plan_shard_spans(texts: DataFrame, width: int, shard_words: int) -> DataFrame:
    """Return the spans assigned to each ``shard``, either to be ``indexed`` or to probe it.

    A span is a ``doc_id`` with a ``start`` and a ``stop``, and covers only words in repeated
    windows. Each row also has its shard's ``load`` (probe word count) and ``lanes`` (salt count).
    """
    sources = _find_source_spans(
        texts, width, max(shard_words // _PIECES_PER_SHARD, width)
    )
    source_spans = sources.selectExpr(
        "source", "piece", "source_start AS start", "source_stop AS stop"
    )
    references = checkpoint(_merge_overlapping_spans(source_spans, "source", "piece"))
    indexed_words, probe_words = (
        df.agg(F.expr("sum(stop - start)")).first()[0] or 1
        for df in (references, sources)
    )
    num_tasks = 2 * get_shuffle_partitions(sources)
    num_shards = max(math.ceil(indexed_words / shard_words), num_tasks)
    span_exprs = (
        f"pmod(xxhash64(source, piece), {num_shards}) AS shard",
        "start",
        "stop",
    )
    all_spans = sources.selectExpr("doc_id", "false AS indexed", *span_exprs).union(
        references.selectExpr("source", "true", *span_exprs)
    )
    merged_spans = _merge_overlapping_spans(all_spans, "doc_id", "shard", "indexed")
    load = F.expr("if(indexed, 0, stop - start)")
    with_load = with_group_aggregates(
        merged_spans, "shard", "doc_id", load=(F.sum, load)
    )
    words_per_lane = min(LANE_WORDS, 2 * probe_words / num_tasks)
    return checkpoint(
        with_load.withColumn("lanes", F.ceil(F.col("load") / words_per_lane))
    )


def _find_source_spans(texts: DataFrame, width: int, piece_words: int) -> DataFrame:
    """Pair each repeated span with its candidate match in a ``piece`` of a ``source`` document."""
    estimated_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    num_buckets = bucket_count(texts, estimated_words // 4)

    def fingerprint_windows(chunk: pa.RecordBatch) -> np.ndarray:
        words = Words(chunk["text"])
        keys, doc_indices, starts = window_hashes(words.hashes(), words.bounds, width)
        windows = np.empty(len(keys), _WINDOW)
        windows["key"], windows["position"] = keys, starts
        windows["doc_id"] = chunk["doc_id"].to_numpy()[doc_indices]
        return windows

    def bucket_by_document(batches: Batches) -> Iterator[np.ndarray]:
        for later, earlier in read_repeats(batches, _WINDOW):
            matches = np.empty(len(later), _LEAD)
            matches["bucket"] = mix64(later["doc_id"]) % num_buckets
            matches["doc_id"], matches["start"] = later["doc_id"], later["position"]
            matches["source"], matches["source_start"] = (
                earlier["doc_id"],
                earlier["position"],
            )
            yield matches.take(np.argsort(matches["doc_id"]))

    def merge_windows(batches: Batches) -> Iterator[pa.RecordBatch]:
        for matches in itertools.chain.from_iterable(
            read_buckets(batches, lambda _: _LEAD)
        ):
            yield _merge_adjacent_windows(matches, width, piece_words)

    matches = shuffle_to_buckets(
        shuffle_occurrences(texts, fingerprint_windows, estimated_words),
        bucket_by_document,
        num_buckets,
    )
    schema = (
        "doc_id long, source long, piece int, start int, stop int, "
        "source_start int, source_stop int"
    )
    return checkpoint(matches.mapInArrow(merge_windows, schema))


def _merge_adjacent_windows(
    matches: np.ndarray, width: int, piece_words: int
) -> pa.RecordBatch:
    """Merge windows that overlap or are adjacent in both the document and the source piece."""
    pieces = matches["source_start"] // piece_words
    order = np.lexsort((matches["start"], pieces, matches["source"], matches["doc_id"]))
    matches, pieces = matches.take(order), pieces[order]
    is_new_span = (
        run_starts(matches["doc_id"])
        | run_starts(matches["source"])
        | run_starts(pieces)
    )
    for name in ("start", "source_start"):
        is_new_span[1:] |= np.abs(np.diff(matches[name])) > width
    first_idx = np.flatnonzero(is_new_span)
    spans = {name: matches[name][first_idx] for name in ("doc_id", "source")} | {
        "piece": pieces[first_idx]
    }
    for prefix in ("", "source_"):
        spans[f"{prefix}start"] = np.minimum.reduceat(
            matches[f"{prefix}start"], first_idx
        )
        spans[f"{prefix}stop"] = (
            np.maximum.reduceat(matches[f"{prefix}start"], first_idx) + width
        )
    return pa.record_batch(spans)


def _merge_overlapping_spans(stretches: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans that have the same ``keys``.

    Spans with the same start are aggregated first, so a passage shared by most documents sends
    few rows to the window function.
    """
    longest = stretches.groupBy(*keys, "start").agg(*aliased_columns(stop="max(stop)"))
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = longest.withColumn("after_gap", F.col("start") > prev_max_stop)
    islands = gaps.withColumn("run", F.count_if("after_gap").over(window)).groupBy(
        *keys, "run"
    )
    return islands.agg(*aliased_columns(start="min(start)", stop="max(stop)")).drop(
        "run"
    )


def _select_broadcast_shards(stretches: DataFrame, broadcast_words: int) -> list[int]:
    indexed = stretches.filter("indexed").groupBy("shard", "load")
    shards = indexed.agg(*aliased_columns(words="sum(stop - start)")).orderBy(
        F.desc("load"), "shard"
    )
    selected, remaining_words = [], broadcast_words
    for shard in shards.take(_MOST_BROADCAST_SHARDS):
        if shard.words <= remaining_words:
            selected.append(shard.shard)
            remaining_words -= shard.words
    return selected


def _extract_passages(corpus: Corpus, stretches: DataFrame) -> DataFrame:
    span_expr = "struct(shard, lanes, indexed, start, stop)"
    doc_spans = stretches.groupBy("doc_id").agg(
        *aliased_columns(stretches=f"collect_list({span_expr})")
    )
    rows = corpus.join_texts(doc_spans)
    rows = rows.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), 0))
    return rows.selectExpr("doc_id", "words", "inline(stretches)").selectExpr(
        "shard",
        "lanes",
        "indexed",
        "doc_id",
        "start",
        "CAST(array_join(slice(words, start + 1, stop - start), ' ') AS binary) AS text",
    )


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.build(
            sorted(map(_row_to_passage, shard.to_pylist()))
        )
        return pa.table(
            {"shard": shard["shard"][:1], "states": [pickle.dumps(tuple(automaton))]}
        )

    shards = passages.filter("indexed").groupBy("shard")
    serialized = shards.applyInArrow(
        build_automaton, "shard long, states binary"
    ).collect()
    automata = passages.sparkSession.sparkContext.broadcast(dict(serialized))

    def match_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard, rows in itertools.groupby(_rows(batches), lambda row: row["shard"]):
            automaton = SuffixAutomaton(*pickle.loads(automata.value[shard]))
            yield from _stream_matches(automaton, rows, min_words)

    probes = (
        passages.filter("NOT indexed")
        .repartition("doc_id")
        .sortWithinPartitions("shard")
    )
    return probes.mapInArrow(match_partition, "doc_id long, start long, stop long")


def _match_by_salted_shuffle(passages: DataFrame, min_words: int) -> DataFrame:
    def match_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        groups = itertools.groupby(
            _rows(batches), lambda row: (row["shard"], row["lane"], row["indexed"])
        )
        for (*_, indexed), rows in groups:
            if indexed:
                automaton = SuffixAutomaton.build(map(_row_to_passage, rows))
            else:
                yield from _stream_matches(automaton, rows, min_words)

    salt_expr = "explode(if(indexed, sequence(0L, lanes - 1), array(pmod(xxhash64(1, doc_id), lanes))))"
    return (
        passages.selectExpr("*", f"{salt_expr} AS lane")
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", F.desc("indexed"), "doc_id", "start")
        .mapInArrow(match_partition, "doc_id long, start long, stop long")
    )


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _row_to_passage(row: dict) -> Passage:
    return Passage(row["doc_id"], row["start"], row["text"].split())


def _stream_matches(
    automaton: SuffixAutomaton, rows: Iterable[dict], min_words: int
) -> Iterator[pa.RecordBatch]:
    spans = (
        (passage.doc_id, *span)
        for passage in map(_row_to_passage, rows)
        for span in automaton.repeated_spans(passage, min_words)
    )
    for batch in itertools.batched(spans, 10_000):
        yield pa.record_batch(
            [list(column) for column in zip(*batch)], ["doc_id", "start", "stop"]
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    """Merge each text's sorted word spans and remove the corresponding byte ranges."""
    words = Words(texts)
    doc_indices = spans.value_parent_indices().to_numpy()
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    doc_offsets = words.bounds[doc_indices]
    max_stops = np.maximum.accumulate(doc_offsets + stops)
    is_new_span = run_starts(doc_indices) | (
        doc_offsets + starts > np.roll(max_stops, 1)
    )
    starts = starts[is_new_span]
    stops = (max_stops - doc_offsets)[np.roll(is_new_span, -1)]
    doc_indices = doc_indices[is_new_span]
    doc_offsets = doc_offsets[is_new_span]
    span_bounds = np.searchsorted(doc_indices, np.arange(len(texts) + 1))

    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[doc_offsets + starts]
    byte_stops = np.minimum(
        word_starts[doc_offsets + stops], words.byte_bounds[doc_indices + 1]
    )
    retained_ranges = zip(
        [0, *byte_stops.tolist()], [*byte_starts.tolist(), len(words.data)]
    )
    data = b"".join(words.data[start:stop] for start, stop in retained_ranges)
    byte_bounds = (
        words.byte_bounds - lengths_to_bounds(byte_stops - byte_starts)[span_bounds]
    )
    merged = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return {
        "text": from_bytes(data, byte_bounds).cast(pa.string(), safe=False),
        "n_words": np.diff(words.bounds),
        "n_removed": segment_sum(stops - starts, span_bounds),
        "removed_spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), merged),
    }
