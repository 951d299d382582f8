"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

A document's *strength* is a linear function of its text signals and hashed n-grams, and it is
preferred to another with probability ``sigmoid(difference of strengths)``. Preferences determine
strengths only up to a constant, so the decision threshold is chosen afterwards, as a quantile of
the corpus strengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.expressions import aliased_columns, number_literal
from clickvalue.llm import ngrams
from clickvalue.llm.optimize import minimize, sigmoid
from clickvalue.llm.packing import Batches
from clickvalue.llm.rows import with_text_fields
from clickvalue.llm.signals import compute_line_counts, compute_signals, sum_line_counts
from clickvalue.llm.words import (
    batch_chunks,
    expand_runs,
    from_bytes,
    mix64,
    text_bytes,
)
from clickvalue.operators.ordering import percentile, with_running_totals
from clickvalue.sources.workspace import checkpoint

# Each signal expands into hinge features at these knots, so small values need not be penalised.
_KNOTS = (0.0, 0.1, 0.3, 0.6)

_PAIRING_ROUNDS = 8

# Sample features are computed in small batches and fetched one partition at a time.
_FEATURE_BATCH_SIZE = 500
_SAMPLE_PARTITIONS = 16


def preferences_from_labels(labels: DataFrame, max_pairs: int = 8000) -> DataFrame:
    """Sample up to ``max_pairs`` pairs of a ``winner`` (``quality`` 1) and a ``loser`` (0).

    Labelled ids are hashed into buckets over several rounds, and each bucket yields at most one
    pair. Null labels and ids are dropped; if either class is missing, the result is empty.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    minority_count = min(
        valid_labels.selectExpr(
            "count_if(quality = 0)", "count_if(quality = 1)"
        ).first()
    )
    num_rounds = min(_PAIRING_ROUNDS, max_pairs)
    num_buckets = max(min(minority_count, max_pairs // num_rounds), 1)
    candidates = valid_labels.selectExpr(
        "*", f"explode(sequence(1, {num_rounds})) AS deal"
    )
    candidates = candidates.withColumn("draw", F.xxhash64("deal", "doc_id"))
    pairs = candidates.groupBy("deal", F.pmod("draw", F.lit(num_buckets))).agg(
        *aliased_columns(
            winner="min_by(doc_id, draw) FILTER (WHERE quality = 1)",
            loser="min_by(doc_id, draw) FILTER (WHERE quality = 0)",
        )
    )
    return pairs.select("winner", "loser").dropna()


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 8000,
    l2_penalty: float = 0.1,
    max_garbled: int = 1000,
) -> np.ndarray:
    """Fit the weights that minimise the logistic loss on pairwise feature differences.

    ``preferences`` has the id columns ``winner`` and ``loser``; up to ``max_pairs`` distinct pairs
    are sampled. Annotators rarely rate pure noise, so for up to ``max_garbled`` of those pairs the
    winner is also preferred to its ``garbled`` copy. These two limits bound memory use, at 8 kB
    per pair.

    Pairs with a null or unknown id are dropped. For duplicate ids, the text that sorts first is
    used. If there are no pairs, all weights are 0.
    """
    distinct_pairs = preferences.select("winner", "loser").dropna().distinct()
    pairs = checkpoint(
        distinct_pairs.orderBy(F.xxhash64("winner", "loser")).limit(max_pairs)
    )
    feature_diffs = _pairwise_feature_diffs(documents, pairs, max_garbled)
    blocks = np.array_split(feature_diffs, len(feature_diffs) // 64 + 1)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = l2_penalty * (weights @ weights) / 2
        gradient = l2_penalty * weights
        for block in blocks:
            block = block.astype(float)
            margins = block @ weights
            loss += np.logaddexp(0, -margins).sum()
            gradient -= sigmoid(-margins) @ block
        return loss, gradient

    return minimize(objective, np.zeros(feature_diffs.shape[1]))


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: signal features followed by n-gram frequencies."""
    return np.hstack([_signal_features(texts), ngrams.ngram_features(texts)])


def garbled(texts: pa.Array) -> pa.Array:
    """Replace each letter a-z with a pseudorandom one, giving gibberish with the same layout."""
    data, bounds = text_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    text_indices, positions = expand_runs(np.diff(bounds))
    random_letters = mix64(np.diff(bounds)[text_indices] << 32 | positions) % 26 + ord(
        "a"
    )
    is_letter = (byte_values >= ord("a")) & (byte_values <= ord("z"))
    return from_bytes(
        np.where(is_letter, random_letters.astype(np.uint8), byte_values), bounds
    )


def rank_documents(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace the ``strength`` column, scoring each text without truncation.

    Strength depends only on the text, with null treated as empty, so identical texts tie
    regardless of id. Empty input gives empty output.
    """

    def compute_strength(texts: pa.Array) -> dict:
        signal_scores = (
            _signal_features(texts) * weights[: -ngrams.NUM_NGRAM_FEATURES]
        ).sum(1)
        return {
            "strength": signal_scores
            + ngrams.score_ngrams(texts, weights[-ngrams.NUM_NGRAM_FEATURES :])
        }

    return with_text_fields(documents, compute_strength, {"strength": "double"})


def find_best_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all documents to reject that minimises errors against ``labels``.

    Ties go to the most central of the tied quantiles, then to the smallest. Returns 0 if no
    document has ``quality`` 0.
    """
    doc_labels = labels.groupBy("doc_id").agg(*aliased_columns(quality="min(quality)"))
    joined = ranked.select("doc_id", "strength").join(doc_labels, "doc_id", "left")
    counts = joined.groupBy("strength").agg(
        *aliased_columns(
            n="count(*)", good="count_if(quality = 1)", bad="count_if(quality = 0)"
        )
    )
    # Each strength represents a candidate threshold midway between it and the next lower one.
    candidates = with_running_totals(counts, [], ["strength"], ["n", "good", "bad"])
    candidates = candidates.filter("bad_total > 0").selectExpr(
        "good_before + bad_total - bad_before AS errors",
        "greatest(try_divide(n_before - 0.5D, n_total - 1), 0D) AS quantile",
    )
    midpoint_expr = "(min(quantile) + max(quantile)) / 2"
    best = (
        candidates.groupBy("errors")
        .agg(*aliased_columns(quantile=midpoint_expr))
        .orderBy("errors")
        .first()
    )
    if best is None:
        return 0.0
    distance = F.abs(F.col("quantile") - best.quantile)
    return (
        candidates.filter(F.col("errors") == best.errors)
        .orderBy(distance, "quantile")
        .first()
        .quantile
    )


def threshold_at_quantile(ranked: DataFrame, quantile: float) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns.

    The score is the probability of being preferred to a document at the exact ``quantile`` of all
    strengths. Documents at or above that quantile score at least 0.5 and have ``predicted`` 1.
    """
    threshold = number_literal(percentile(ranked, "strength", quantile) or 0.0)
    scored = ranked.withColumn(
        "score", F.expr(f"1 / (1 + exp({threshold} - strength))")
    )
    return scored.withColumn("predicted", F.expr("CAST(score >= 0.5 AS int)"))


def _signal_features(texts: pa.Array) -> np.ndarray:
    signals = compute_signals(sum_line_counts(*compute_line_counts(texts))).values()
    return np.column_stack(
        [np.maximum(signal - knot, 0) for signal in signals for knot in _KNOTS]
    )


def _pairwise_feature_diffs(
    documents: DataFrame, pairs: DataFrame, max_garbled: int
) -> np.ndarray:
    """Return the winner's features minus the loser's features for each pair."""
    ids = pairs.selectExpr("explode(array(winner, loser)) AS doc_id")
    sampled = documents.select("doc_id", "text").join(
        F.broadcast(ids), "doc_id", "semi"
    )
    by_id = sampled.groupBy(*aliased_columns(doc_id="CAST(doc_id AS bigint)"))
    texts = checkpoint(
        by_id.agg(*aliased_columns(text="min(text)")).repartition(
            _SAMPLE_PARTITIONS, "doc_id"
        )
    )
    known_ids = {doc_id for (doc_id,) in texts.select("doc_id").collect()}
    valid_pairs = [pair for pair in pairs.collect() if known_ids >= set(pair)]
    comparisons = [((winner, False), (loser, False)) for winner, loser in valid_pairs]
    ids_to_garble = [winner for winner, _ in valid_pairs[:max_garbled]]
    comparisons += [((winner, False), (winner, True)) for winner in ids_to_garble]

    def extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in batch_chunks(batches):
            for start in range(0, len(chunk), _FEATURE_BATCH_SIZE):
                rows = chunk[start : start + _FEATURE_BATCH_SIZE]
                yield _build_feature_batch(rows["doc_id"], rows["text"], False)
                if len(rows := rows.filter(np.isin(rows["doc_id"], ids_to_garble))):
                    yield _build_feature_batch(
                        rows["doc_id"], garbled(rows["text"]), True
                    )

    comparisons_by_doc = {}
    for index, comparison in enumerate(comparisons):
        for doc_key, sign in zip(comparison, (1, -1)):
            comparisons_by_doc.setdefault(doc_key, []).append((index, sign))
    feature_diffs = np.zeros(
        (len(comparisons), text_features(pa.array([""])).shape[1]), np.float32
    )
    features_df = texts.mapInArrow(
        extract_features, "doc_id long, garbled boolean, features binary"
    )
    for doc_id, is_garbled, features in checkpoint(features_df).toLocalIterator():
        for index, sign in comparisons_by_doc.get((doc_id, is_garbled), ()):
            feature_diffs[index] += sign * np.frombuffer(features, np.float32)
    return feature_diffs


def _build_feature_batch(
    ids: pa.Array, texts: pa.Array, is_garbled: bool
) -> pa.RecordBatch:
    features = [row.tobytes() for row in text_features(texts).astype(np.float32)]
    flags = [is_garbled] * len(ids)
    return pa.record_batch({"doc_id": ids, "garbled": flags, "features": features})
