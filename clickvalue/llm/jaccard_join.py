"""Exact Jaccard similarity self-join of documents on their word shingle sets.

1. Documents with identical sets are deduplicated, with the minimum id as the representative.
2. Representatives are partitioned into tiles by size band. Prefix filtering groups only those that
   also share one of their rarest shingles, which avoids comparing whole bands and misses no pairs.
3. Within a tile, each set is hashed into a bitmap. The Hamming distance between two bitmaps gives
   an upper bound on the overlap, and sorted arrays are intersected only if it is high enough.
   Across the blocks of a large group, only bitmaps are shuffled at first; texts are then joined in
   for the pairs that pass this filter.

Text is split into words on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit
hash. A text shorter than the shingle width forms a single shingle. A text that is null or has no
words has no shingles and matches nothing. Texts are never truncated. The similarity threshold is
inclusive. Rows with the same id count as one document (see ``deduplicate_by_doc_id``), and rows
with a null id are not compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickvalue.functions.expressions import aliased_columns
from clickvalue.llm import tiles
from clickvalue.llm.corpus import Corpus
from clickvalue.llm.groups import connected_components
from clickvalue.llm.packing import Batches
from clickvalue.llm.rarity import (
    count_token_hashes,
    sort_by_rarity,
    rarity_levels,
    sort_and_deduplicate_runs,
)
from clickvalue.llm.rows import with_text_fields, compute_text_fields, unwrap_rows
from clickvalue.llm.signatures import parity_bitmaps
from clickvalue.llm.tiles import read_tiles, ceil_multiply
from clickvalue.llm.words import (
    Words,
    lengths_to_bounds,
    expand_runs,
    run_starts,
    window_hashes,
)
from clickvalue.operators.joins import join_lookup
from clickvalue.sources.workspace import checkpoint, materialize_as_parquet

_POSTING_DTYPE = np.dtype([*tiles.POSTING, ("key", "<u8")])

# Extend each prefix by this fraction of the set size. Similar sets then share that many more
# prefix shingles, which filters out the many documents that share one or two by chance.
_PREFIX_SURPLUS = Fraction(1, 16)

_BITS_PER_SHINGLE = 4


def similarity_components(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    counter_bits: int = 20,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum id in the document's connected component.

    Pairs that are already connected are skipped, so the cost of a large near-duplicate cluster is
    roughly linear in its size. Both columns are null for rows with a null id, and overwrite
    existing columns with the same names. Empty input gives empty output. Increase ``counter_bits``
    for larger corpora (see ``rarity``).
    """
    join = _JaccardJoin.prepare(documents, threshold, shingle_words, counter_bits)
    components = connected_components(join.links_within_blocks(every_pair=False))
    multi_block_members = join.members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        labelled = multi_block_members.join(components, "doc_id", "left").withColumn(
            "label", F.coalesce("leader", "doc_id")
        )
        label_counts = labelled.groupBy("group", "label").count()
        largest = label_counts.groupBy("group").agg(
            *aliased_columns(largest="max_by(label, struct(count, label))")
        )
        flagged = join_lookup(labelled, largest, ["group"]).withColumn(
            "open", F.expr("label <> largest")
        )
        cross_block_edges = checkpoint(
            join.links_across_blocks(checkpoint(flagged), every_pair=False)
        )
        if not cross_block_edges.isEmpty():
            components = connected_components(components.union(cross_block_edges))

    assignments = join_lookup(
        join.classes,
        components.toDF("representative_id", "leader"),
        ["representative_id"],
    ).selectExpr("doc_id", "coalesce(leader, representative_id) AS leader")
    duplicates = assignments.filter("leader <> doc_id")
    # Grouping tells Catalyst that ids are unique, so it can eliminate this join when it is unused.
    shingle_counts = join.classes.groupBy("doc_id").agg(
        *aliased_columns(n_shingles="max(n_shingles)")
    )
    return unwrap_rows(
        join.corpus.join_rows(duplicates).join(shingle_counts, "doc_id", "left"),
        n_shingles="if(doc_id IS NULL, NULL, coalesce(n_shingles, 0))",
        component_id="coalesce(leader, doc_id)",
    )


def find_similar_pairs(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    counter_bits: int = 20,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    The first DataFrame has ``doc_id``, a smaller ``other_id`` and their ``similarity``. The second
    has ``doc_id``, ``n_shingles`` and ``representative_id`` for every document with an id and text.
    """
    join = _JaccardJoin.prepare(documents, threshold, shingle_words, counter_bits)
    multi_block_members = join.members.filter("blocks > 1").selectExpr(
        "*", "doc_id AS label", "true AS open"
    )
    pairs = join.links_within_blocks(every_pair=True).union(
        join.links_across_blocks(multi_block_members, every_pair=True)
    )
    return pairs.distinct(), join.classes


@dataclass(frozen=True)
class _JaccardJoin:
    corpus: Corpus
    classes: DataFrame
    members: DataFrame
    threshold: Fraction
    width: int

    @classmethod
    def prepare(
        cls, documents: DataFrame, min_similarity: float, width: int, counter_bits: int
    ) -> _JaccardJoin:
        if width < 1:
            raise ValueError(f"A shingle has at least one word, got {width}")
        threshold = tiles.exact_threshold(min_similarity)
        corpus = Corpus(documents)
        classes = _group_identical_sets(corpus.texts, width)
        duplicate_ids = classes.filter("doc_id <> representative_id").select("doc_id")
        distinct_texts = corpus.join_texts(duplicate_ids, "anti")
        candidates = _group_by_rare_shingles(
            distinct_texts, threshold, width, counter_bits
        )
        members = tiles.assign_blocks(_split_by_size_band(candidates, threshold))
        return cls(corpus, classes, members, threshold, width)

    def links_within_blocks(self, every_pair: bool) -> DataFrame:
        members = self.members.withColumn("label", F.col("doc_id"))
        return self._links(tiles.tiles_within_blocks(members), every_pair)

    def links_across_blocks(self, members: DataFrame, every_pair: bool) -> DataFrame:
        width = self.width

        def compute_bitmaps(texts: pa.Array) -> dict:
            return {
                "bitmap": parity_bitmaps(
                    *sort_and_deduplicate_runs(*_hash_shingles(texts, width))
                )
            }

        def add_signatures(documents: DataFrame) -> DataFrame:
            signature = compute_text_fields(
                compute_bitmaps, {"bitmap": "binary"}, "text"
            )
            with_bitmaps = documents.withColumn("bitmap", signature["bitmap"])
            return with_bitmaps.selectExpr("doc_id", "bitmap", "inline(members)")

        assignments = tiles.tiles_across_blocks(
            self.corpus,
            members,
            add_signatures,
            _in_different_component,
            self.threshold,
        )
        return self._links(assignments, every_pair)

    def _links(self, assignments: DataFrame, every_pair: bool) -> DataFrame:
        threshold, width = self.threshold, self.width

        def find_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
            for tile in read_tiles(batches, lambda texts: _shingle_sets(texts, width)):
                if pairs := list(_find_tile_links(tile, threshold, every_pair)):
                    columns = [list(column) for column in zip(*pairs)]
                    yield pa.record_batch(columns, ["doc_id", "other_id", "similarity"])

        with_texts = tiles.join_texts(self.corpus, assignments, "label")
        tile_rows = with_texts.selectExpr("doc_id", "text", "inline(places)")
        pairs = (
            tile_rows.repartition("tile")
            .sortWithinPartitions("tile", "doc_id")
            .mapInArrow(find_pairs, "doc_id long, other_id long, similarity double")
        )
        return pairs if every_pair else pairs.drop("similarity")


def _in_different_component(document: np.void, others: np.ndarray) -> np.ndarray:
    return others["label"] != document["label"]


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and the offsets that delimit each text."""
    words = Words(texts, lower=True)
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    hashes, text_indices, _ = window_hashes(
        padded, lengths_to_bounds(word_counts + padding), width
    )
    return hashes, np.searchsorted(text_indices, np.arange(len(texts) + 1))


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    hashes, bounds = sort_and_deduplicate_runs(*_hash_shingles(texts, width))
    return np.split(hashes, bounds[1:])[:-1]


def _group_identical_sets(texts: DataFrame, width: int) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> dict:
        shingle_sets = _shingle_sets(texts, width)
        return {
            "n_shingles": np.array([len(hashes) for hashes in shingle_sets], np.int64),
            "digest": [
                hashlib.blake2b(hashes, digest_size=16).digest()
                for hashes in shingle_sets
            ],
        }

    fields = {"n_shingles": "long", "digest": "binary"}
    fingerprints = materialize_as_parquet(
        with_text_fields(texts, compute_fingerprints, fields).drop("text")
    )
    by_digest = fingerprints.filter("n_shingles > 0").groupBy("digest")
    duplicate_groups = (
        by_digest.agg(*aliased_columns(least="min(doc_id)", n="count(*)"))
        .filter("n > 1")
        .drop("n")
    )
    return join_lookup(fingerprints, duplicate_groups, ["digest"]).selectExpr(
        "doc_id", "n_shingles", "coalesce(least, doc_id) AS representative_id"
    )


def _group_by_rare_shingles(
    texts: DataFrame, threshold: Fraction, width: int, counter_bits: int
) -> DataFrame:
    counts = count_token_hashes(
        texts, lambda batch: _hash_shingles(batch, width)[0], counter_bits
    )
    rarity_broadcast = texts.sparkSession.sparkContext.broadcast(rarity_levels(counts))

    def build_postings(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        shingles, bounds = sort_by_rarity(
            *_hash_shingles(batch["text"], width), rarity_broadcast.value
        )
        sizes = np.diff(bounds)
        prefix_lengths = (
            sizes
            - ceil_multiply(sizes, threshold)
            + ceil_multiply(sizes, _PREFIX_SURPLUS)
        )
        doc_indices, positions = expand_runs(np.minimum(prefix_lengths, sizes))
        postings = np.zeros(len(doc_indices), _POSTING_DTYPE)
        postings["key"] = shingles[bounds[doc_indices] + positions]
        postings["doc_id"] = batch["doc_id"].to_numpy()[doc_indices]
        postings["size"] = sizes[doc_indices]
        yield postings

    def group_postings(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        postings = postings.take(np.argsort(postings["key"]))
        postings, _ = _drop_singleton_runs(postings, run_starts(postings["key"]))
        postings = postings.take(np.lexsort((postings["size"], postings["key"])))
        exceeds_size_ratio = ceil_multiply(postings["size"], threshold) > np.roll(
            postings["size"], 1
        )
        return _drop_singleton_runs(
            postings, run_starts(postings["key"]) | exceeds_size_ratio
        )

    estimated_postings = int(counts.sum() * float(1 - threshold + _PREFIX_SURPLUS))
    members = tiles.build_candidate_groups(
        texts,
        build_postings,
        group_postings,
        lambda _: _POSTING_DTYPE,
        estimated_postings,
    )
    return _drop_weak_memberships(members, threshold)


def _drop_weak_memberships(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop group memberships based on only a few shingles, which most documents share by chance.

    A matching document has at least ``threshold * size`` shingles, and the pair shares at least as
    many as its prefix surplus. A document with fewer postings than that minimum cannot match. Any
    other document can drop its weakest groups as long as their postings total less than half the
    minimum, which still leaves every matching pair with a group in common.
    """
    min_fraction = threshold * min(_PREFIX_SURPLUS, threshold)
    required = F.col("size").cast("long") * min_fraction.numerator
    doc_window = Window.partitionBy("doc_id")
    total = F.sum("postings").over(doc_window) * min_fraction.denominator
    running_total = (
        F.sum("postings").over(doc_window.orderBy("postings", "group"))
        * min_fraction.denominator
    )
    return members.withColumn(
        "kept", (total >= required) & (2 * running_total >= required)
    ).filter("kept")


def _drop_singleton_runs(
    postings: np.ndarray, is_run_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings in runs of two or more, along with their run ids."""
    keep_mask = ~(is_run_start & np.roll(is_run_start, -1))
    return postings.compress(keep_mask), np.cumsum(is_run_start)[keep_mask]


def _split_by_size_band(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Split groups into pairs of adjacent size bands, each wider than a match's max size ratio."""
    band_expr = f"floor(ln(size) / {math.log(1.01 / threshold)!r}D)"
    banded = members.selectExpr(
        "*", f"explode(array({band_expr}, {band_expr} + 1)) AS band"
    )
    return banded.withColumn("group", F.xxhash64("group", "band"))


def _find_tile_links(
    tile: list[dict], threshold: Fraction, every_pair: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield the tile's similar pairs whose labels differ.

    If ``every_pair`` is false, yield only enough pairs to form the connected components.
    """
    shingle_sets = [row["tokens"] for row in tile]
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    labels = np.array([row["label"] for row in tile])
    is_pending = np.array([row["probed"] for row in tile])
    bitmaps = _parity_bitmaps(
        shingle_sets, 64 * math.ceil(_BITS_PER_SHINGLE * sizes.max() / 64)
    )
    min_overlap_ratio = threshold / (1 + threshold)
    for i, row in enumerate(tile):
        if not row["probing"]:
            continue
        is_pending[i] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[i]))
        if not len(candidates):
            continue
        size_sums = sizes[i] + sizes[candidates]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            1, dtype=np.int64
        )
        passes_filter = (size_sums - hamming_distances) // 2 >= ceil_multiply(
            size_sums, min_overlap_ratio
        )
        for j, size_sum in zip(
            candidates[passes_filter].tolist(), size_sums[passes_filter].tolist()
        ):
            if labels[j] == labels[i]:
                continue
            overlap = _intersection_size(shingle_sets[i], shingle_sets[j])
            if (
                overlap * min_overlap_ratio.denominator
                >= size_sum * min_overlap_ratio.numerator
            ):
                ids = row["doc_id"], tile[j]["doc_id"]
                yield max(ids), min(ids), overlap / (size_sum - overlap)
                if not every_pair:
                    labels[labels == labels[j]] = labels[i]


def _parity_bitmaps(shingle_sets: list[np.ndarray], num_bits: int) -> np.ndarray:
    """Build one bitmap per set by toggling a bit per shingle, so shared shingles cancel in XOR."""
    bucket_counts = (
        np.bincount((hashes % num_bits).view(np.int64), minlength=num_bits)
        for hashes in shingle_sets
    )
    return np.array([np.packbits(counts & 1) for counts in bucket_counts]).view(
        np.uint64
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
