"""Toxic sentence detection with a string-kernel support vector machine.

A sentence is a bag of words and takes the maximum word margin, as in multiple-instance SVMs
(Andrews et al., 2002). Words are compared with the subsequence kernel in ``string_kernel``,
approximated using a few *landmark* words (the Nyström method: Williams and Seeger, 2001), so
each distinct word is compared with the landmarks only once. A text takes its highest sentence score.

Obfuscation is handled in two ways: words are normalised to their letters, including words that are
s p a c e d out, and the kernel tolerates inserted letters.
"""

from __future__ import annotations

import random
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickvalue.functions.expressions import constant, aliased_columns
from clickvalue.llm.optimize import sigmoid
from clickvalue.llm.rows import with_text_fields
from clickvalue.llm.string_kernel import LandmarkIndex
from clickvalue.llm.words import (
    Words,
    lengths_to_bounds,
    expand_runs,
    from_bytes,
    run_starts,
    mix64,
    segment_sum,
    window_hashes,
)
from clickvalue.sources.workspace import materialize_as_parquet

# Each task caches the margins of the first distinct words it sees, up to about this many.
WORD_CACHE_SIZE = 500_000

# Sigmoid slope at which a word with an SVM margin of 1 scores about 0.95.
_SCORE_SLOPE = 3.0

# Maximum number of sentences labelled toxic per toxic text. The top-ranked one needs only a
# fraction of the usual evidence, because the text's label implies that at least one is toxic.
_TOXIC_SENTENCES = 3
_INITIAL_EVIDENCE_THRESHOLD = 0.3

# Minimum lift of a toxic word in toxic over clean texts. Topic and language effects are smaller.
_MIN_LIFT = 8

_NUM_MINHASHES = 4

# Each toxic word is augmented with this many obfuscations, which share a fraction of its weight.
_NUM_OBFUSCATIONS = 12
_OBFUSCATION_WEIGHT = 0.3

# Clean training words per landmark. Those far from every toxic word cannot be support vectors.
_CLEAN_PER_LANDMARK = 16

_MAY_BE_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_ENDS_SENTENCE = np.array([chr(byte) in ".!?" for byte in range(256)])


class Sentences:
    """Sentence segmentation of a batch of texts.

    Sentence ``s`` contains the words ``vocabulary[codes[bounds[s]:bounds[s + 1]]]`` and covers the
    byte range ``spans[s]`` of text ``owners[s]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        tokens = Words(texts, lower=True)
        data = np.frombuffer(tokens.data, np.uint8)
        is_letter = _MAY_BE_LETTER[data]
        token_bounds = np.append(tokens.starts, len(data))
        text_ids, positions = expand_runs(np.diff(tokens.bounds))

        is_one_letter = (
            segment_sum(is_letter & (data & 0xC0 != 0x80), token_bounds) == 1
        )
        word_starts = np.flatnonzero(
            ~(is_one_letter & np.roll(is_one_letter, 1)) | (positions == 0)
        )
        letter_bounds = lengths_to_bounds(segment_sum(is_letter, token_bounds))
        words = from_bytes(
            data[is_letter], letter_bounds[np.append(word_starts, len(positions))]
        )
        dict_array = words.dictionary_encode()
        self.vocabulary = _letters_only(dict_array.dictionary)
        self.codes = dict_array.indices.to_numpy()

        ends_sentence = _ENDS_SENTENCE[data[tokens.ends - 1]] | (
            segment_sum(data == 10, token_bounds) > 0
        )
        sentence_starts = np.flatnonzero(
            (np.roll(ends_sentence, 1) | (positions == 0))[word_starts]
        )
        first_tokens = word_starts[sentence_starts]
        last_tokens = np.append(first_tokens, len(positions))[1:] - 1
        self.owners = text_ids[first_tokens]
        self.bounds = np.append(sentence_starts, len(word_starts))
        self.spans = np.column_stack(
            [tokens.starts[first_tokens], tokens.ends[last_tokens]]
        )
        self.spans -= tokens.byte_bounds[self.owners, None]


def _letters_only(words: pa.Array) -> pa.Array:
    try:
        words = words.cast(pa.string())
    except pa.ArrowInvalid:
        words = pa.array(
            [word.decode(errors="ignore") for word in words.to_pylist()], pa.string()
        )
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", "")


@dataclass(frozen=True)
class ToxicityModel:
    """Word-level SVM: margin = landmark similarities weighted by ``coefficients``, plus ``bias``."""

    landmarks: LandmarkIndex
    coefficients: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's margin; a non-negative margin means toxic."""
        return self.landmarks.weigh(words, self.coefficients) + self.bias


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_texts: int = 3000,
    max_bytes: int = 6 << 20,
    num_landmarks: int = 384,
    penalty: float = 0.02,
) -> ToxicityModel:
    """Fit a model on sentences or whole documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Every sentence of a clean text is labelled clean. In a toxic text, the sentences whose words are
    most associated with toxic texts are labelled toxic. Exact and near duplicates count once.

    Each class is sampled by hash, up to ``max_texts`` texts and ``max_bytes`` in total. Rows with a
    null id, label or text are dropped, and an id with both labels is treated as toxic. If a class
    is missing or no word discriminates between the classes, the model flags nothing as toxic.
    """
    sample = _drop_near_duplicates(
        _sample_labeled_texts(documents, labels, max_texts, max_bytes)
    )
    is_toxic = sample["toxic"].to_numpy() == 1
    sentences = Sentences(sample["text"].combine_chunks())
    words = sentences.vocabulary
    clean_freq, toxic_freq = _document_frequencies(sentences, is_toxic)
    toxic_ids = _select_indicator_words(
        sentences,
        is_toxic,
        _toxic_log_likelihood_ratio(clean_freq, toxic_freq, is_toxic),
    )
    if not len(toxic_ids):
        return ToxicityModel(LandmarkIndex([]), np.zeros(0), -1.0)

    toxic_ids = toxic_ids[np.argsort(-toxic_freq[toxic_ids], kind="stable")]
    toxic_words = words.take(toxic_ids).to_pylist()
    toxic_landmarks = LandmarkIndex(toxic_words[: num_landmarks * 2 // 3])
    similarity = toxic_landmarks.weigh(words, np.ones(len(toxic_landmarks.words))) * (
        clean_freq > 0
    )
    hard_negatives = np.argsort(-similarity, kind="stable")[
        : num_landmarks * _CLEAN_PER_LANDMARK
    ]
    clean_words = words.take(hard_negatives).to_pylist()
    landmarks = LandmarkIndex(
        list(dict.fromkeys(toxic_landmarks.words + clean_words))[:num_landmarks]
    )
    whitening = _inverse_sqrt(landmarks.similarities(pa.array(landmarks.words)))

    rng = random.Random(0)
    obfuscated = [
        variant for word in toxic_words for variant in _generate_obfuscations(word, rng)
    ]
    # The empty string has no similarity to any word, so it represents all omitted clean words.
    examples = pa.array([*toxic_words, *obfuscated, *clean_words, ""])
    signed_weights = np.concatenate(
        [
            toxic_freq[toxic_ids],
            np.repeat(
                toxic_freq[toxic_ids] * _OBFUSCATION_WEIGHT / _NUM_OBFUSCATIONS,
                _NUM_OBFUSCATIONS,
            ),
            -clean_freq[hard_negatives],
            [clean_freq[hard_negatives].sum() - clean_freq.sum() - 1],
        ]
    )
    features = np.column_stack(
        [landmarks.similarities(examples) @ whitening, np.ones(len(examples))]
    )
    weights = fit_svm(features, signed_weights, penalty)
    return ToxicityModel(landmarks, whitening @ weights[:-1], float(weights[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] and ``toxic_spans``, toxic sentences' UTF-8 byte ranges.

    The score is at least 0.5 if and only if the text has a toxic sentence. Every sentence is
    scored, regardless of text length. Null and empty texts get the minimum score, that of a word
    with no similarity to any landmark. Scores depend only on the text, not on document ids, and
    empty input gives empty output. Existing columns of the same name are overwritten.
    """
    cache = [pa.array([], pa.string()), np.zeros(0)]

    def get_margins(words: pa.Array) -> np.ndarray:
        num_cached = len(cache[0])
        dict_array = pa.concat_arrays([cache[0], words]).dictionary_encode()
        margins = np.append(cache[1], model.margins(dict_array.dictionary[num_cached:]))
        if num_cached < WORD_CACHE_SIZE:
            cache[:] = dict_array.dictionary, margins
        return margins[dict_array.indices[num_cached:].to_numpy()]

    def score_batch(texts: pa.Array) -> dict:
        sentences = Sentences(texts)
        word_scores = sigmoid(_SCORE_SLOPE * get_margins(sentences.vocabulary))
        scores = np.maximum.reduceat(
            word_scores[sentences.codes], sentences.bounds[:-1]
        )
        max_scores = np.full(len(texts), sigmoid(_SCORE_SLOPE * model.bias))
        np.maximum.at(max_scores, sentences.owners, scores)
        spans = pa.StructArray.from_arrays(
            sentences.spans[scores >= 0.5].T, ["start", "end"]
        )
        bounds = sentences.owners[scores >= 0.5].searchsorted(np.arange(len(texts) + 1))
        return {
            "toxicity": max_scores,
            "toxic_spans": pa.ListArray.from_arrays(bounds, spans),
        }

    fields = {
        "toxicity": "double",
        "toxic_spans": "array<struct<start long, end long>>",
    }
    return with_text_fields(documents, score_batch, fields)


def fit_svm(
    features: np.ndarray, signed_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the squared hinge loss with Newton's method (Keerthi and DeCoste, 2005).

    The sign of an example's weight gives its class. Each step uses only the support vectors.
    """
    signed_features = features * np.sign(signed_weights)[:, None]
    weights = np.abs(signed_weights)

    def loss(coef: np.ndarray) -> float:
        return (
            weights @ np.maximum(1 - signed_features @ coef, 0) ** 2
            + penalty * coef @ coef
        )

    coef = np.zeros(features.shape[1])
    while True:
        is_support = signed_features @ coef < 1
        weighted_support = signed_features[is_support].T * weights[is_support]
        hessian = weighted_support @ signed_features[is_support] + penalty * np.eye(
            len(coef)
        )
        step, current_loss = np.linalg.solve(
            hessian, weighted_support.sum(1)
        ) - coef, loss(coef)
        candidates = (coef + step / 2**halvings for halvings in range(20))
        next_coef = next(
            (c for c in candidates if loss(c) < current_loss * (1 - 1e-9)), None
        )
        if next_coef is None:
            return coef
        coef = next_coef


def _sample_labeled_texts(
    documents: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    valid_labels = labels.select("doc_id", "toxic").filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *aliased_columns(toxic="CAST(max(toxic) AS int)")
    )
    hashed = doc_labels.withColumn("draw", F.xxhash64("doc_id"))
    clean, toxic = (
        hashed.filter(F.col("toxic") == label).orderBy("draw").limit(max_texts)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", "text").filter(
        F.octet_length("text") <= max_bytes
    )
    labeled = texts.join(F.broadcast(clean.union(toxic)), "doc_id")
    candidates = materialize_as_parquet(
        labeled.select(F.xxhash64("draw", "text").alias("draw"), "toxic", "text")
    )
    sizes = (
        candidates.select("draw", "toxic", F.octet_length("text"))
        .distinct()
        .orderBy("draw")
    )
    bytes_by_label, selected_keys = [0, 0], set()
    for sample_key, label, size in sizes.take(2 * max_texts):
        bytes_by_label[label] += size
        if bytes_by_label[label] <= max_bytes:
            selected_keys.add(sample_key)
    sample = candidates.filter(
        F.array_contains(constant(list(selected_keys), "array<bigint>"), F.col("draw"))
    )
    return sample.dropDuplicates(["draw"]).toArrow().sort_by("draw")


def _drop_near_duplicates(sample: pa.Table) -> pa.Table:
    """Drop texts that share a MinHash with an earlier text of the same class.

    Otherwise every word of a heavily duplicated toxic text would look toxic.
    """
    words = Words(sample["text"].combine_chunks())
    hashes, text_ids, _ = window_hashes(words.hashes(), words.bounds, 5)
    is_first = np.ones(len(sample), bool)
    for _ in range(_NUM_MINHASHES):
        hashes = mix64(hashes)
        minhashes = ~np.arange(len(sample), dtype=np.uint64) << 1
        np.minimum.at(minhashes, text_ids, hashes)
        _, first_indices = np.unique(
            minhashes ^ (sample["toxic"].to_numpy() == 1), return_index=True
        )
        is_first &= np.isin(np.arange(len(sample)), first_indices)
    return sample.filter(is_first)


def _document_frequencies(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return each word's document frequency in clean texts and in toxic texts."""
    text_ids = np.repeat(sentences.owners, np.diff(sentences.bounds))
    pairs = np.sort(text_ids << 32 | sentences.codes)
    pairs = pairs[run_starts(pairs)]
    bins = 2 * (pairs & 0xFFFFFFFF) + is_toxic[pairs >> 32]
    return np.bincount(bins, minlength=2 * len(sentences.vocabulary)).reshape(-1, 2).T


def _toxic_log_likelihood_ratio(
    clean_freq: np.ndarray, toxic_freq: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood ratio against the base toxic rate; 0 below ``_MIN_LIFT``."""
    if is_toxic.all() or not is_toxic.any():
        return np.zeros(len(clean_freq))
    base_rate = is_toxic.mean()
    word_rate = toxic_freq / (clean_freq + toxic_freq)
    word_rate = np.clip(word_rate, base_rate, 1 - 1e-9)
    llr = toxic_freq * np.log(word_rate / base_rate) + clean_freq * np.log(
        (1 - word_rate) / (1 - base_rate)
    )
    return llr * (toxic_freq * (1 - base_rate) >= _MIN_LIFT * clean_freq * base_rate)


def _select_indicator_words(
    sentences: Sentences, is_toxic: np.ndarray, llr: np.ndarray
) -> np.ndarray:
    """Return the distinct ids of the top-scoring word in each sentence labelled toxic.

    The threshold grows with vocabulary size, because some words always score highly by chance.
    """
    sentence_ids, _ = expand_runs(np.diff(sentences.bounds))
    ranked_ids = np.argsort(-llr, kind="stable")
    best_ranks = np.full(len(sentences.owners), len(ranked_ids))
    np.minimum.at(best_ranks, sentence_ids, ranked_ids.argsort()[sentences.codes])
    pairs = np.unique((sentences.owners << 32 | best_ranks)[is_toxic[sentences.owners]])
    word_ids, (_, rank_in_text) = ranked_ids[pairs & 0xFFFFFFFF], expand_runs(
        np.bincount(pairs >> 32)
    )
    thresholds = np.where(rank_in_text == 0, _INITIAL_EVIDENCE_THRESHOLD, 1) * np.log1p(
        len(llr)
    )
    return np.unique(
        word_ids[(rank_in_text < _TOXIC_SENTENCES) & (llr[word_ids] > thresholds)]
    )


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    """Return the map from similarities to features whose dot products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_positive = eigenvalues > 1e-8
    return eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])


def _generate_obfuscations(word: str, rng: random.Random) -> list[str]:
    """Return variants of ``word``, each with a random letter inserted, at evenly spaced positions."""
    positions = (
        (len(word) + 1) * step // _NUM_OBFUSCATIONS for step in range(_NUM_OBFUSCATIONS)
    )
    return [
        word[:pos] + rng.choice(string.ascii_lowercase) + word[pos:]
        for pos in positions
    ]
