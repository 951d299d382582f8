"""Hashed n-gram frequency features that capture the vocabulary and spelling of a text.

One block of hash buckets holds word unigrams and bigrams, and another holds UTF-8 byte bigrams.
A-Z are lower-cased, and n-grams never cross text boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clickvalue.llm.words import Words, expand_runs, segment_sum

_HASH_BUCKET_BITS = 10
_NUM_HASH_BUCKETS = 1 << _HASH_BUCKET_BITS
NUM_NGRAM_FEATURES = 2 * _NUM_HASH_BUCKETS

# Relative frequencies are small compared with the signal features, so they are scaled up. Word
# n-grams get a smaller factor because they are noisier.
_WORD_SCALE = 2.0
_BYTE_SCALE = 8.0

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return ``NUM_NGRAM_FEATURES`` features per text, all zero for a null or empty text."""
    features = np.zeros((len(texts), NUM_NGRAM_FEATURES))
    for buckets, bounds, scales in _extract_ngrams(texts):
        text_indices, _ = expand_runs(np.diff(bounds))
        counts = np.bincount(
            text_indices * (NUM_NGRAM_FEATURES + 1) + buckets,
            minlength=len(texts) * (NUM_NGRAM_FEATURES + 1),
        )
        features += (
            counts.reshape(-1, NUM_NGRAM_FEATURES + 1)[:, :NUM_NGRAM_FEATURES]
            * scales[:, None]
        )
    return features


def score_ngrams(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute ``ngram_features(texts) @ weights`` without materialising the feature matrix."""
    weights = np.append(weights, 0.0)
    return sum(
        segment_sum(weights[buckets], bounds) * scales
        for buckets, bounds, scales in _extract_ngrams(texts)
    )


def _extract_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    words = Words(texts, lower=True)
    hashes = words.hashes().astype(np.uint32)
    yield _hash_ngrams(hashes, words.bounds, 1, 0, _WORD_SCALE)
    yield _hash_ngrams(hashes, words.bounds, 2, 0, _WORD_SCALE)
    yield _hash_ngrams(
        np.frombuffer(words.data, np.uint8),
        words.byte_bounds,
        2,
        _NUM_HASH_BUCKETS,
        _BYTE_SCALE,
    )


def _hash_ngrams(
    tokens: np.ndarray, bounds: np.ndarray, n: int, bucket_offset: int, scale: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket of the n-gram starting at each token, ``bounds``, and per-text weights.

    Positions too close to the end of a text to start an n-gram get the sentinel bucket
    ``NUM_NGRAM_FEATURES``, which maps to no feature.
    """
    hashes = np.zeros(len(tokens), np.uint32)
    for offset in range(n):
        shifted = tokens[offset:]
        hashes[: len(shifted)] += shifted
        hashes *= _HASH_MULTIPLIER
    buckets = (hashes >> (32 - _HASH_BUCKET_BITS)).astype(np.int64) + bucket_offset
    token_counts = np.diff(bounds)
    for remaining in range(1, n):
        buckets[bounds[1:][token_counts >= remaining] - remaining] = NUM_NGRAM_FEATURES
    return buckets, bounds, scale / np.maximum(token_counts - n + 1, 1)
