"""Token alignment between two tokenizers, as needed for cross-tokenizer model transfer.

A token of A and a token of B that end at the same byte offset form a *link*, which closes an
alignment *group*. Most groups are a single token with identical bytes on both sides. These
*regular* links are determined by the A id alone, so they are counted in dense vocabulary-sized
vectors; only irregular links are counted as id pairs.

In every link, one token is a suffix of the other. The number of distinct pairs is therefore roughly
bounded by the vocabularies' size in bytes, regardless of the corpus, so their counts can be
broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvalue.functions.expressions import aliased_columns
from clickvalue.llm.rows import unwrap_rows, wrap_rows
from clickvalue.llm.tokenizing import JointEncoder, Vocabulary
from clickvalue.llm.words import (
    lengths_to_bounds,
    from_bytes,
    segment_sum,
    text_bytes,
    text_chunks,
)
from clickvalue.sources.workspace import materialize_as_parquet

# Count vectors are summed in slices of this many ids to spread the aggregation across tasks.
_SLICE_IDS = 256

_TOKEN_ID_COLUMNS = ("a_ids", "b_ids")
_PAIR_COUNTS_SCHEMA = "a_id bigint, b_id bigint, links bigint"


class IdentityMap:
    """Maps each A id to the B id with the ``same`` bytes (-1 if none) and stores token lengths."""

    def __init__(self, a: Vocabulary, b: Vocabulary) -> None:
        # If a byte has both a fallback and an ordinary token, the ordinary one is later and wins.
        b_id_by_token = {token: token_id for token_id, token in enumerate(b.tokens)}
        self.same = np.array(
            [b_id_by_token.get(token, -1) for token in a.tokens], np.int32
        )
        self.lengths = [
            np.fromiter(map(len, vocab.tokens), np.int32) for vocab in (a, b)
        ]
        self.id_types = [a.id_type, b.id_type]


@dataclass(frozen=True)
class TokenizerPair:
    """Broadcasts of two vocabularies and their identity map, bounded by the tokenizer file sizes."""

    vocabularies: Broadcast[list[Vocabulary]]
    identity: Broadcast[IdentityMap]

    @classmethod
    def load(cls, spark: SparkSession, a_path: str, b_path: str) -> TokenizerPair:
        """Load both tokenizers with ``Vocabulary.from_file`` and broadcast them."""
        vocabs = [Vocabulary.from_file(a_path), Vocabulary.from_file(b_path)]
        return cls(*map(spark.sparkContext.broadcast, (vocabs, IdentityMap(*vocabs))))


class _AlignmentGroups:
    """Alignment groups for a batch of encoded texts. Text ``t`` starts at group ``bounds[t]``.

    For each tokenizer, group ``g`` covers ``ids`` from ``cuts[g]`` to ``cuts[g + 1]``.
    """

    def __init__(self, identity: IdentityMap, *id_columns: pa.Array) -> None:
        self.ids, self.sizes, token_ends = [], [], []
        for packed, id_type, lengths in zip(
            id_columns, identity.id_types, identity.lengths
        ):
            data, bounds = text_bytes(packed)
            self.ids.append(np.frombuffer(data, id_type).astype(np.int64))
            self.sizes.append(np.diff(bounds) // id_type.itemsize)
            token_ends.append(lengths_to_bounds(lengths[self.ids[-1]]))
        end_counts = np.zeros(token_ends[0][-1] + 1, np.uint8)
        end_counts[token_ends[0]] = 1
        end_counts[token_ends[1]] += 1
        self.cuts = [np.flatnonzero(end_counts[ends] == 2) for ends in token_ends]
        self.offsets = token_ends[0][self.cuts[0]]
        self.bounds = self.cuts[0].searchsorted(lengths_to_bounds(self.sizes[0]))

        self.last_a, self.last_b = (
            ids[cuts[1:] - 1] for ids, cuts in zip(self.ids, self.cuts)
        )
        # Identical tokens with the same end offset also share a start, so they form a whole group.
        self.is_regular = identity.same[self.last_a] == self.last_b
        self.irregular_pairs = (self.last_a << 32 | self.last_b)[~self.is_regular]


def encode_documents(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add ``a_ids`` and ``b_ids``: the token ids of the untruncated text with a leading space.

    Both columns are binary, with ids packed as the vocabulary's ``id_type``. Special-token strings
    are treated as plain text. Both are null if the text is null or empty, or does not round-trip
    byte for byte through both tokenizers. Rows are encoded independently, so document ids, ties and
    duplicates have no effect, and empty input gives empty output. Throughout this module, added
    columns overwrite existing columns of the same name.

    Encoding is the expensive step: persist the result if it is reused.
    """

    def make_batch_fn() -> Callable:
        encoder = JointEncoder(tokenizers.vocabularies.value)
        return lambda texts: [ids.cast(pa.binary()) for ids in encoder.encode(texts)]

    return _add_columns(
        documents, make_batch_fn, dict.fromkeys(_TOKEN_ID_COLUMNS, "binary"), "text"
    )


def with_alignment_groups(encoded: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add ``groups``: token ids ``a`` and ``b`` and the ``end`` offset in the space-prefixed text."""

    def align_batch(*id_columns: pa.Array) -> list:
        groups = _AlignmentGroups(tokenizers.identity.value, *id_columns)
        text_starts = np.repeat(
            groups.offsets[groups.bounds[:-1]], np.diff(groups.bounds)
        )
        a, b = map(pa.ListArray.from_arrays, groups.cuts, groups.ids)
        rows = pa.StructArray.from_arrays(
            [a, b, groups.offsets[1:] - text_starts], ["a", "b", "end"]
        )
        return [pa.ListArray.from_arrays(groups.bounds, rows)]

    fields = {"groups": "array<struct<a array<bigint>, b array<bigint>, end bigint>>"}
    return _add_columns(encoded, lambda: align_batch, fields, *_TOKEN_ID_COLUMNS)


def link_counts(encoded: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count the ``links`` per (``a_id``, ``b_id``) pair over all rows, including duplicates."""
    identity = tokenizers.identity

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_size = len(identity.value.same)
        regular_counts = np.zeros(vocab_size + -vocab_size % _SLICE_IDS, np.int64)
        pairs = links = np.zeros(0, np.int64)
        for id_columns in _iter_chunks(batch.columns for batch in batches):
            groups = _AlignmentGroups(identity.value, *id_columns)
            regular_counts += np.bincount(
                groups.last_a[groups.is_regular], minlength=len(regular_counts)
            )
            chunk_pairs, chunk_counts = np.unique(
                groups.irregular_pairs, return_counts=True
            )
            pairs, inverse = np.unique(
                np.concatenate([pairs, chunk_pairs]), return_inverse=True
            )
            links = np.bincount(inverse, np.concatenate([links, chunk_counts])).astype(
                np.int64
            )
        slices = regular_counts.reshape(-1, _SLICE_IDS)
        nonzero_slices = np.flatnonzero(slices.any(axis=1))
        vectors = pa.array(list(slices[nonzero_slices]), pa.list_(pa.int64()))
        tables = [
            pa.table({"a_id": pairs >> 32, "b_id": pairs & 0xFFFFFFFF, "links": links}),
            pa.table({"a_id": nonzero_slices * _SLICE_IDS, "vector": vectors}),
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()

    def sum_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_to_b = identity.value.same.astype(np.int64)
        totals = np.zeros(len(a_to_b) + _SLICE_IDS, np.int64)
        for batch in batches:
            ids = batch["a_id"].to_numpy()[:, None] + np.arange(_SLICE_IDS)
            np.add.at(totals, ids.ravel(), batch["vector"].flatten().to_numpy())
        a_ids = np.flatnonzero(totals)
        yield pa.record_batch(
            {"a_id": a_ids, "b_id": a_to_b[a_ids], "links": totals[a_ids]}
        )

    schema = f"{_PAIR_COUNTS_SCHEMA}, vector array<bigint>"
    partial_counts = materialize_as_parquet(
        encoded.select(*_TOKEN_ID_COLUMNS).mapInArrow(count_partition, schema)
    )
    vectors = (
        partial_counts.filter("b_id IS NULL")
        .select("a_id", "vector")
        .repartition("a_id")
    )
    irregular = partial_counts.filter("b_id IS NOT NULL").groupBy("a_id", "b_id")
    regular = vectors.mapInArrow(sum_vectors, _PAIR_COUNTS_SCHEMA)
    return irregular.agg(*aliased_columns(links="sum(links)")).union(regular)


def score_links(
    encoded: DataFrame, tokenizers: TokenizerPair, counts: DataFrame
) -> DataFrame:
    """Summarise each text's alignment and score its links against the output of ``link_counts``.

    Adds the token counts ``n_a`` and ``n_b``; ``n_links``; ``n_best``, the number of links with the
    highest count for their B id, including ties; ``count_sum``, the sum of the links' counts; and
    ``notation``, the groups formatted as ``a1,a2|b1;a3|b2,b3``. A text without tokens gets zeros
    and an empty notation. A pair missing from ``counts`` has count 0 and is never best.
    """
    identity = tokenizers.identity
    table = counts.select("a_id", "b_id", "links").toArrow()
    a, b, links = (column.to_numpy().astype(np.int64) for column in table.columns)
    is_regular = identity.value.same[a] == b
    count_by_a, max_by_b = (
        np.zeros(len(lengths), np.int64) for lengths in identity.value.lengths
    )
    count_by_a[a[is_regular]] = links[is_regular]
    np.maximum.at(max_by_b, b, links)
    irregular = (a << 32 | b)[~is_regular], np.append(links[~is_regular], 0)
    broadcast_counts = encoded.sparkSession.sparkContext.broadcast(
        (count_by_a, np.maximum(max_by_b, 1), *irregular)
    )

    def make_batch_fn() -> Callable:
        count_by_a, max_by_b, pairs, count_by_pair = broadcast_counts.value
        id_strings = _build_id_strings(max(len(count_by_a), len(max_by_b)))

        def score_batch(*id_columns: pa.Array) -> list:
            groups = _AlignmentGroups(identity.value, *id_columns)
            frequencies = count_by_a[groups.last_a]
            pair_indices = pc.index_in(
                groups.irregular_pairs, pa.array(pairs)
            ).fill_null(-1)
            frequencies[~groups.is_regular] = count_by_pair[pair_indices.to_numpy()]
            return [
                *groups.sizes,
                np.diff(groups.bounds),
                segment_sum(frequencies == max_by_b[groups.last_b], groups.bounds),
                segment_sum(frequencies, groups.bounds),
                _format_groups(groups, id_strings),
            ]

        return score_batch

    fields = dict.fromkeys(["n_a", "n_b", "n_links", "n_best", "count_sum"], "bigint")
    return _add_columns(
        encoded, make_batch_fn, fields | {"notation": "string"}, *_TOKEN_ID_COLUMNS
    )


# Separator after an id: between one tokenizer's ids, between A and B, between groups, at text end.
_SEPARATORS = (",", "|", ";", "")


def _build_id_strings(vocab_size: int) -> pa.Array:
    ids = pa.array(np.arange(vocab_size).repeat(len(_SEPARATORS))).cast(pa.string())
    separators = pa.array(_SEPARATORS).take(
        np.tile(np.arange(len(_SEPARATORS)), vocab_size)
    )
    return pc.binary_join_element_wise(ids, separators, "")


def _format_groups(groups: _AlignmentGroups, id_strings: pa.Array) -> pa.Array:
    (a, b), (a_cuts, b_cuts) = groups.ids, groups.cuts
    indices = np.empty(len(a) + len(b), np.int64)
    indices[np.arange(len(a)) + np.repeat(b_cuts[:-1], np.diff(a_cuts))] = a * len(
        _SEPARATORS
    )
    indices[np.arange(len(b)) + np.repeat(a_cuts[1:], np.diff(b_cuts))] = b * len(
        _SEPARATORS
    )
    group_bounds = a_cuts + b_cuts
    text_bounds = group_bounds[groups.bounds]
    indices[a_cuts[1:] + b_cuts[:-1] - 1] += _SEPARATORS.index("|")
    indices[group_bounds[1:] - 1] += _SEPARATORS.index(";")
    indices[np.unique(text_bounds)[1:] - 1] += _SEPARATORS.index(
        ""
    ) - _SEPARATORS.index(";")
    data, offsets = text_bytes(id_strings.take(indices))
    return from_bytes(data, offsets[text_bounds]).cast(pa.string())


def _iter_chunks(batches: Iterable[list[pa.Array]]) -> Iterator[list[pa.Array]]:
    for columns in batches:
        for rows in text_chunks(columns[0]):
            yield [column[rows] for column in columns]


def _add_columns(
    df: DataFrame,
    make_batch_fn: Callable[[], Callable],
    fields: dict[str, str],
    *columns: str,
) -> DataFrame:
    """Add ``fields`` using a function that is built once per task and applied to each chunk."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for chunk in _iter_chunks(batch.flatten() for batch in batches):
            yield pa.StructArray.from_arrays(batch_fn(*chunk), list(fields))

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    udf = F.arrow_udf(apply_in_chunks, f"struct<{schema}>").asNondeterministic()
    wrapped = wrap_rows(df, found=udf(F.struct(*columns)))
    return unwrap_rows(wrapped, **{name: f"found.{name}" for name in fields})
