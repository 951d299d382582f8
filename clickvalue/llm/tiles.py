"""Use prefix filtering to assign sets to bounded-size tiles that co-locate similar sets.

A set is keyed by ``doc_id`` and ``line`` and has a ``size``. Sets that share a prefix token form a
*group*. Groups with the same minimum member hash are merged, so near-duplicates are compared once
rather than once per token. A small group is a single tile. A large group is split into *blocks*,
and its members are first compared within blocks. Members that remain unresolved (``open``) are
checked against the signatures of the other blocks, and a text is shuffled to a cross-block tile
only if it has a candidate match there.

A member's ``reach`` is its number of tokens from the first one that put it in the group onward.
This is an upper bound on its overlap with any set whose first shared token falls in that group.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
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
from clickvalue.llm.signatures import SignatureFilter
from clickvalue.llm.words import batch_chunks, mix64
from clickvalue.sources.workspace import checkpoint

# A posting is one prefix token of one set. Callers may add fields; an optional ``place`` field
# (the token's position in the set) is subtracted from the reach.
POSTING = [
    BUCKET,
    ("crowded", "?"),
    ("doc_id", "<i8"),
    ("line", "<i4"),
    ("size", "<i4"),
]

# Hot-key thresholds, in postings per chunk and per bucket. A hot key's postings are not collected
# in a single task; they all form one group, which is split into blocks like any other.
CHUNK_CROWD = 16
BUCKET_CROWD = 20_000

# Upper bounds on average block size. Smaller blocks replicate each unresolved member more often.
BLOCK_SETS = 256
BLOCK_TOKENS = 400_000

# Number of blocks whose signatures are filtered together as one bundle.
BUNDLE_BLOCKS = 32

_MEMBER = ["doc_id", "line", "size"]
_SIGNED = np.dtype(
    [
        (name, "<i8")
        for name in ("group", *_MEMBER, "reach", "label", "block", "open_block")
    ]
)

CandidateFilter = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
EligibilityPredicate = Callable[[np.void, np.ndarray], np.ndarray]


def exact_threshold(threshold: float) -> Fraction:
    """Convert a Jaccard threshold to a fraction so that a similarity exactly equal to it passes."""
    if not 0.001 <= threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies between 0.001 and 1, got {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def ceil_multiply(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    """Compute ``ceil(ratio * sizes)`` using integer arithmetic."""
    return -(-sizes.astype(np.int64) * ratio.numerator // ratio.denominator)


def build_candidate_groups(
    texts: DataFrame,
    post: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    settle: CandidateFilter,
    layout: Callable[[int], np.dtype],
    expected: int,
) -> DataFrame:
    """Return each set's ``group`` memberships, with the number of supporting ``postings``.

    ``post`` maps chunks of texts to postings with a ``key`` field, about ``expected`` in total.
    ``settle`` receives all postings for a subset of keys. It returns those that may have a match,
    along with labels that are equal for matching postings.
    """
    num_buckets = bucket_count(texts, expected)

    def emit_postings(batches: Batches) -> Iterator[np.ndarray]:
        for chunk in batch_chunks(batches):
            yield from (
                _route_postings(postings, num_buckets) for postings in post(chunk)
            )

    def group_postings(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunks in read_buckets(batches, layout):
            yield from _group_bucket(chunks, settle)

    # Sort so that a retried task produces the same chunks and bucket assignments.
    shuffled = shuffle_to_buckets(
        texts.sortWithinPartitions("doc_id"), emit_postings, num_buckets
    )
    members = shuffled.mapInArrow(
        group_postings, "group long, doc_id long, line int, size int, reach int"
    )
    counts = checkpoint(
        members.groupBy("group", *_MEMBER).agg(
            *aliased_columns(postings="count(*)", reach="max(reach)")
        )
    )
    member_hash = F.xxhash64("doc_id", "line")
    with_min_hash = with_group_aggregates(
        counts, "group", member_hash, least=(F.min, member_hash)
    )
    return with_min_hash.groupBy(F.col("least").alias("group"), *_MEMBER).agg(
        *aliased_columns(postings="sum(postings)", reach="max(reach)")
    )


def assign_blocks(members: DataFrame) -> DataFrame:
    """Add each group's number of ``blocks`` and each member's ``block``.

    Singleton groups are dropped, and groups with identical members are deduplicated.
    """
    member_hash = F.xxhash64("doc_id", "line")
    aggs = {
        "sets": (F.sum, F.lit(1)),
        "tokens": (F.sum, "size"),
        "digest": (F.bit_xor, member_hash),
    }
    with_totals = with_group_aggregates(members, "group", member_hash, **aggs).filter(
        "sets > 1"
    )
    keys = aliased_columns(
        group="xxhash64(digest, sets, tokens)", blocks=_block_count_sql()
    )
    distinct = with_totals.groupBy(*keys, *_MEMBER).agg(
        *aliased_columns(reach="max(reach)")
    )
    return checkpoint(
        distinct.withColumn("block", F.expr(_block_assignment_sql("blocks", draw=0)))
    )


def tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Create one tile per block, replicating each member to a second block to connect blocks."""
    blocks_expr = f"explode(array_distinct(array(block, {_block_assignment_sql('blocks', draw=1)}))) AS visited"
    return members.selectExpr("*", blocks_expr).withColumns(
        {
            "tile": F.xxhash64("group", "visited"),
            "probing": F.lit(True),
            "probed": F.lit(True),
        }
    )


def tiles_across_blocks(
    corpus: Corpus,
    members: DataFrame,
    compute_signatures: Callable[[DataFrame], DataFrame],
    is_eligible: EligibilityPredicate,
    threshold: Fraction,
) -> DataFrame:
    """Create tiles in which each ``open`` member is ``probing`` the blocks that may hold a match.

    ``compute_signatures`` takes documents with their ``text`` and a list of ``members``, and
    returns one row per member with its ``bitmap``. ``is_eligible`` uses ids and ``label`` to
    decide which candidates an open member must be compared with.
    """
    is_open = F.col("open").cast("long")
    aggs = {"sets": (F.sum, is_open), "tokens": (F.sum, is_open * F.col("size"))}
    with_totals = with_group_aggregates(
        members, "group", F.xxhash64("doc_id", "line"), **aggs
    ).filter("sets > 0")
    with_totals = with_totals.withColumn("open_blocks", F.expr(_block_count_sql()))
    with_totals = with_totals.withColumn(
        "open_block", F.expr(_block_assignment_sql("open_blocks", draw=2))
    )
    fields = [name for name in _SIGNED.names if name != "doc_id"]
    member_list = F.collect_list(F.struct(*fields, "open", "blocks", "open_blocks"))
    signatures = compute_signatures(
        corpus.join_texts(
            with_totals.groupBy("doc_id").agg(*aliased_columns(members=member_list))
        )
    )
    bundle_size = BUNDLE_BLOCKS

    def filter_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, pair_rows in itertools.groupby(rows, lambda row: row[0]):
            yield from _filter_bundle_pair(
                list(pair_rows), is_eligible, threshold, bundle_size
            )

    bundle_pairs_expr = f"""inline(concat(
        transform(
            sequence(0L, (open_blocks - 1) DIV {bundle_size}),
            other -> struct(
                xxhash64(group, other, block DIV {bundle_size}) AS meeting, false AS probing)),
        transform(
            if(open, sequence(0L, (blocks - 1) DIV {bundle_size}), array()),
            other -> struct(
                xxhash64(group, open_block DIV {bundle_size}, other) AS meeting, true AS probing))))"""
    assignments = (
        signatures.selectExpr(bundle_pairs_expr, "bitmap", *_SIGNED.names)
        # Signatures are small but CPU-intensive, so Spark must not coalesce these partitions.
        .repartition(get_shuffle_partitions(signatures), "meeting")
        .sortWithinPartitions("meeting", "size")
        .mapInArrow(
            filter_candidates,
            "".join(f"{name} long, " for name in _SIGNED.names) + "probing boolean",
        )
    )
    return assignments.withColumns(
        {
            "tile": F.xxhash64("group", "open_block", "block"),
            "probed": ~F.col("probing"),
        }
    )


def join_texts(corpus: Corpus, places: DataFrame, *columns: str) -> DataFrame:
    """Return the documents assigned to any tile, with their assignments listed in ``places``."""
    assignment = F.struct("tile", "probing", "probed", *columns)
    doc_assignments = places.groupBy("doc_id").agg(
        *aliased_columns(places=F.collect_list(assignment))
    )
    return corpus.join_texts(doc_assignments)


def read_tiles(
    batches: Batches, tokenize: Callable[[pa.Array], Iterable]
) -> Iterator[list[dict]]:
    """Yield the rows of each tile, replacing ``text`` with the ``tokens`` from ``tokenize``."""
    rows = (
        row | {"tokens": tokens}
        for chunk in batch_chunks(batches)
        for row, tokens in zip(
            chunk.drop_columns("text").to_pylist(), tokenize(chunk["text"])
        )
    )
    return (list(tile) for _, tile in itertools.groupby(rows, lambda row: row["tile"]))


def _filter_bundle_pair(
    rows: list[tuple],
    is_eligible: EligibilityPredicate,
    threshold: Fraction,
    bundle_size: int,
) -> Iterator[pa.RecordBatch]:
    """Emit each member of a bundle pair once per block of the other bundle that may hold a match."""

    def select_side(probing: bool) -> tuple[np.ndarray, list[bytes]]:
        side_rows = [row for row in rows if row[1] == probing]
        return np.array([row[3:] for row in side_rows], _SIGNED), [
            row[2] for row in side_rows
        ]

    (probes, probe_bitmaps), (targets, target_bitmaps) = select_side(True), select_side(
        False
    )
    signature_filter = SignatureFilter(
        targets["size"], targets["reach"], target_bitmaps, threshold
    )
    probe_mask, target_mask = (
        np.zeros((len(members), bundle_size), bool) for members in (probes, targets)
    )
    for i, (probe, bitmap) in enumerate(zip(probes, probe_bitmaps)):
        candidates = signature_filter.partners(
            int(probe["size"]), int(probe["reach"]), bitmap
        )
        candidates = candidates[is_eligible(probe, targets.take(candidates))]
        probe_mask[i, targets["block"][candidates] % bundle_size] = True
        target_mask[candidates, probe["open_block"] % bundle_size] = True
    if not probe_mask.any():
        return
    sides = (probes, probe_mask, targets, "block", True), (
        targets,
        target_mask,
        probes,
        "open_block",
        False,
    )
    for members, mask, other_side, block_field, probing in sides:
        indices, block_offsets = np.nonzero(mask)
        assignments = {name: members[name][indices] for name in _SIGNED.names}
        assignments[block_field] = (
            other_side[block_field][0] // bundle_size * bundle_size + block_offsets
        )
        yield pa.record_batch(
            {**assignments, "probing": np.full(len(indices), probing)}
        )


def _block_count_sql() -> str:
    return f"least(ceil(greatest(sets / {BLOCK_SETS}, tokens / {BLOCK_TOKENS})), sets DIV 2 + 1)"


def _block_assignment_sql(blocks: str, draw: int) -> str:
    return f"pmod(xxhash64({draw}, group, doc_id, line), {blocks})"


def _find_hot_keys(postings: np.ndarray, limit: int) -> np.ndarray:
    keys = np.sort(postings["key"])
    return np.unique(keys[limit:][keys[limit:] == keys[:-limit]])


def _member_hashes(postings: np.ndarray) -> np.ndarray:
    return mix64(mix64(postings["doc_id"]) + postings["line"].astype(np.uint64))


def _route_postings(postings: np.ndarray, buckets: int) -> np.ndarray:
    """Assign postings to buckets by key, salting hot keys to avoid skew.

    One posting per hot key stays in the key's own bucket to flag the key as hot there.
    """
    postings["bucket"] = postings["key"] % buckets
    postings["crowded"] = np.isin(
        postings["key"], _find_hot_keys(postings, CHUNK_CROWD)
    )
    hot_idx = np.flatnonzero(postings["crowded"])
    salted_idx = np.delete(
        hot_idx, np.unique(postings["key"][hot_idx], return_index=True)[1]
    )
    postings["bucket"][salted_idx] = _member_hashes(postings.take(salted_idx)) % buckets
    return postings


def _group_bucket(
    chunks: Iterable[np.ndarray], settle: CandidateFilter
) -> Iterator[pa.RecordBatch]:
    buffered = hot_keys = None
    for chunk in chunks:
        buffered = chunk if buffered is None else np.concatenate([buffered, chunk])
        new_hot_keys = np.union1d(
            buffered["key"][buffered["crowded"]], _find_hot_keys(buffered, BUCKET_CROWD)
        )
        hot_keys = (
            new_hot_keys if hot_keys is None else np.union1d(hot_keys, new_hot_keys)
        )
        is_hot = np.isin(buffered["key"], hot_keys)
        yield _build_membership_batch(
            buffered.compress(is_hot), mix64(buffered["key"][is_hot])
        )
        buffered = buffered.compress(~is_hot)
    candidates, labels = settle(buffered)
    min_hashes = np.full(labels.max(initial=0) + 1, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_hashes, labels, _member_hashes(candidates))
    yield _build_membership_batch(candidates, min_hashes[labels])


def _build_membership_batch(postings: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    members = {name: postings[name].copy() for name in _MEMBER}
    reach = members["size"] - (
        postings["place"] if "place" in postings.dtype.names else 0
    )
    return pa.record_batch({"group": groups.view(np.int64), **members, "reach": reach})
