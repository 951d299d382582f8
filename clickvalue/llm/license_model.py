"""Multi-label logistic regression that predicts a paragraph's license families from word n-grams.

Each family is predicted independently, so a paragraph can have several. A paragraph with none is
classified as unknown.
"""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickvalue.llm.license_templates import (
    COMMERCIAL_CC_FAMILIES,
    LEAD_IN_PHRASES,
    NEGATIONS,
    NON_COMMERCIAL_WORDS,
)
from clickvalue.llm.optimize import minimize, sigmoid
from clickvalue.llm.words import (
    ALPHANUMERIC,
    Words,
    run_starts,
    segment_sum,
    window_hashes,
)

UNKNOWN = "unknown"

_NGRAM_WIDTHS = (1, 2, 3)
_FILTER_BITS = 18

# Background paragraphs containing at least this fraction of a notice's n-grams may be notices
# themselves, so they are excluded from training.
_CANDIDATE_MIN_SHARE = 0.6

# Templates with at least this many words are clauses and allow fuzzy matches. Shorter templates
# are license names and must match exactly.
_CLAUSE_WORDS = 11

# Words that may appear between a negation and the license name it negates.
_LINKING_WORDS = {"a", "an", "be", *" ".join(LEAD_IN_PHRASES).split()}

_EXAMPLES_PER_FAMILY = 120
_HOLDOUT_FRACTION = 0.2
_REGULARIZATION = 0.05

# Probabilities are calibrated for a corpus with this many non-license paragraphs per notice.
_NEGATIVES_PER_NOTICE = 20


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """Binary matrix in CSR format. Row ``i`` has ones at ``columns[bounds[i]:bounds[i + 1]]``."""

    columns: np.ndarray
    bounds: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix."""
        return segment_sum(matrix[self.columns], self.bounds)

    def transposed(self, num_columns: int) -> SparseBinaryMatrix:
        """Return the transpose, given that this matrix has ``num_columns`` columns."""
        order = np.argsort(self.columns, kind="stable")
        rows = np.searchsorted(self.bounds, order, "right") - 1
        return SparseBinaryMatrix(
            rows, np.searchsorted(self.columns[order], np.arange(num_columns + 1))
        )


@dataclass(frozen=True)
class TemplateIndex:
    """Tokenized license templates, their sorted n-gram hashes and per-template n-gram weights."""

    families: np.ndarray
    ngrams: np.ndarray
    shares: np.ndarray
    wordings: list[tuple[str, ...]]

    @classmethod
    def of(cls, notices: Sequence[tuple[str, str]]) -> TemplateIndex:
        """Build an index from ``(family, text)`` pairs."""
        families, texts = zip(*notices)
        words = _tokenize_batch(texts)
        windows = [
            window_hashes(words.hashes(), words.bounds, width)
            for width in _NGRAM_WIDTHS
        ]
        hashes, template_indices, _ = map(np.concatenate, zip(*windows))
        ngrams, columns = np.unique(hashes, return_inverse=True)
        incidence = np.zeros((len(ngrams), len(texts)), np.float32)
        incidence[columns, template_indices] = 1
        return cls(
            np.array(families),
            ngrams,
            incidence / incidence.sum(0),
            list(map(_tokenize, texts)),
        )

    def features(self, hashes: np.ndarray, bounds: np.ndarray) -> SparseBinaryMatrix:
        """Return a binary matrix of the indexed n-grams present in each segment of word hashes."""
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.ngrams >> (64 - _FILTER_BITS)] = True
        flat_indices = []
        for width in _NGRAM_WIDTHS:
            windows, rows, _ = window_hashes(hashes, bounds, width)
            candidates = np.flatnonzero(
                prefilter[(windows >> (64 - _FILTER_BITS)).view(np.int64)]
            )
            columns = np.searchsorted(self.ngrams, windows[candidates]) % len(
                self.ngrams
            )
            in_vocabulary = self.ngrams[columns] == windows[candidates]
            flat_indices.append(
                (rows[candidates] * len(self.ngrams) + columns)[in_vocabulary]
            )
        flat_indices = np.sort(np.concatenate(flat_indices))
        rows, columns = np.divmod(
            flat_indices[run_starts(flat_indices)], len(self.ngrams)
        )
        return SparseBinaryMatrix(
            columns, np.searchsorted(rows, np.arange(len(bounds)))
        )

    def features_of(self, paragraphs: Sequence[str]) -> SparseBinaryMatrix:
        """Tokenize a small batch of paragraphs and return their ``features``."""
        words = _tokenize_batch(paragraphs)
        return self.features(words.hashes(), words.bounds)

    def families_within(self, text: str) -> list[str]:
        """Return the family of each template that appears in full in a short text."""
        padded = [f" {' '.join(words)} " for words in (_tokenize(text), *self.wordings)]
        return [
            family
            for family, template in zip(self.families, padded[1:])
            if template in padded[0]
        ]

    def compare(self, paragraph: str, columns: np.ndarray) -> dict[str, float]:
        """Score a paragraph against each family's templates, given its n-gram indices ``columns``.

        A clause scores the fraction of its n-grams found in the paragraph. A license name scores 1
        unless it is part of a longer name, is negated, or is a commercial-use license followed by
        non-commercial wording.
        """
        similarities = dict.fromkeys(self.families.tolist(), 0.0)
        words, spans = _tokenize(paragraph), {}
        coverages = self.shares[columns].sum(0).astype(float).round(4)
        for family, template, coverage in zip(
            self.families.tolist(), self.wordings, coverages
        ):
            if (size := len(template)) >= _CLAUSE_WORDS:
                similarities[family] = max(similarities[family], coverage)
            elif coverage == 1:
                starts = (
                    i for i in range(len(words)) if words[i : i + size] == template
                )
                spans |= {(start, start + size): family for start in starts}
        max_stop = 0
        for start, stop in sorted(spans, key=lambda span: (span[0], -span[1])):
            family, preceding = spans[start, stop], reversed(
                words[max(start - 9, 0) : start]
            )
            prev_word = next(
                (word for word in preceding if word not in _LINKING_WORDS), ""
            )
            following = (
                words[stop : stop + 4] if family in COMMERCIAL_CC_FAMILIES else ()
            )
            if (
                stop > max_stop
                and prev_word not in NEGATIONS
                and not NON_COMMERCIAL_WORDS & {*following}
            ):
                similarities[family] = 1.0
            max_stop = max(max_stop, stop)
        return similarities


@dataclass(frozen=True)
class LicenseModel:
    """License classifier with one ``weights`` column and one ``bias`` per class except unknown."""

    templates: TemplateIndex
    classes: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: SparseBinaryMatrix) -> np.ndarray:
        """Return the calibrated probability of each class for each paragraph."""
        family_probs = sigmoid(features.times(self.weights) + self.bias)
        return np.column_stack([(1 - family_probs).prod(axis=1), family_probs])

    @classmethod
    def train(
        cls, notices: Sequence[tuple[str, str]], background: Sequence[str], seed: int
    ) -> LicenseModel:
        """Train on ``notices`` and ``background`` paragraphs, calibrating on a holdout set.

        Background paragraphs that resemble a notice are excluded; the rest are labelled unknown.
        """
        templates = TemplateIndex.of(notices)
        max_coverage = templates.features_of(background).times(templates.shares).max(1)
        negatives = [
            text
            for text, coverage in zip(background, max_coverage)
            if coverage < _CANDIDATE_MIN_SHARE
        ]
        classes = [UNKNOWN, *sorted({family for family, _ in notices})]
        # Hold out only variants, since the model cannot recognize a name it has never seen.
        variants = [
            (family, text)
            for family, text in notices
            if any(
                other_family == family and name != text and name in text
                for other_family, name in notices
            )
        ]
        rng = random.Random(seed)
        holdout_notices = rng.sample(variants, int(_HOLDOUT_FRACTION * len(variants)))
        train_notices = [notice for notice in notices if notice not in holdout_notices]
        split_idx = int(_HOLDOUT_FRACTION * len(negatives))
        num_features = len(templates.ngrams)

        def build_dataset(
            positives: Sequence[tuple[str, str]], negative_texts: list[str]
        ) -> tuple:
            family_lists, paragraphs = zip(
                *_build_training_examples(
                    positives, negative_texts or [""], templates, rng
                )
            )
            labels = np.array(
                [
                    [family in families for family in classes[1:]]
                    for families in family_lists
                ]
            )
            return templates.features_of(paragraphs), labels

        weights, bias = _fit_classifier(
            *build_dataset(train_notices, negatives[split_idx:]), num_features
        )
        features, labels = build_dataset(holdout_notices, negatives[:split_idx])
        scale, shift = _calibrate(features.times(weights) + bias, labels)
        weights, bias = _fit_classifier(
            *build_dataset(notices, negatives), num_features
        )
        return cls(
            templates, classes, np.float32(scale * weights), scale * bias + shift
        )


def _tokenize_batch(texts: Sequence[str]) -> Words:
    return Words(pa.array(texts, pa.string()), lower=True, alphabet=ALPHANUMERIC)


def _tokenize(text: str) -> tuple[str, ...]:
    return tuple(map(str.lower, re.findall("[A-Za-z0-9]+", text)))


def _build_training_examples(
    notices: Sequence[tuple[str, str]],
    negatives: Sequence[str],
    templates: TemplateIndex,
    rng: random.Random,
) -> list[tuple[list[str], str]]:
    """Generate ``(families, paragraph)`` examples; background text and partial names get no family.

    ``CC BY-NC`` contains ``CC BY``, so it gets both labels. A linear model cannot suppress the
    nested name and still detect both when they appear together, so template matching resolves this.
    """
    families_by_text = {text: templates.families_within(text) for _, text in notices}

    def add_context(text: str) -> str:
        before, after = (
            rng.choice(negatives) if rng.random() < 0.3 else "" for _ in range(2)
        )
        lead_in = f"{rng.choice(LEAD_IN_PHRASES)} the" if rng.random() < 0.5 else ""
        return f"{before} {lead_in} {text} {after} "

    # Include short negatives so that the absence of common words is not learned as a license signal.
    fragments = [" ".join(text.split()[: rng.randrange(12)]) for text in negatives]
    examples = [([], text) for text in [*negatives, *fragments]]
    for family in dict(notices):
        family_texts = [text for name, text in notices if name == family]
        for i in range(max(_EXAMPLES_PER_FAMILY, len(family_texts))):
            text, (_, other_text) = family_texts[i % len(family_texts)], rng.choice(
                notices
            )
            if rng.random() < 0.5:
                examples.append(
                    (
                        families_by_text[text] + families_by_text[other_text],
                        add_context(text) + add_context(other_text),
                    )
                )
            else:
                examples.append((families_by_text[text], add_context(text)))
            word = rng.choice(_tokenize(text))
            if i % 3 == 0 and (word,) not in templates.wordings:
                examples.append(([], add_context(word)))
    return examples


def _cross_entropy(
    logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray | float = 1.0
) -> tuple[float, np.ndarray]:
    losses = np.logaddexp(0, np.where(labels, -logits, logits))
    return (sample_weights * losses).sum(), sample_weights * (sigmoid(logits) - labels)


def _fit_classifier(
    features: SparseBinaryMatrix, labels: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    features_t = features.transposed(num_features)
    shape = (num_features + 1, labels.shape[1])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = np.split(params.reshape(shape), [num_features])
        loss, errors = _cross_entropy(features.times(weights) + bias, labels)
        gradient = np.append(
            features_t.times(errors) + _REGULARIZATION * weights, errors.sum(0)
        )
        return loss + _REGULARIZATION * np.square(weights).sum() / 2, gradient

    fitted = minimize(objective, np.zeros(shape).reshape(-1), tolerance=1e-4).reshape(
        shape
    )
    return fitted[:num_features], fitted[num_features]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling on holdout data and return the scale and shift to apply to all logits."""
    identity_params = np.array([1.0, 0.0])
    is_notice = labels.any(axis=1, keepdims=True)
    sample_weights = np.where(
        is_notice, 1, _NEGATIVES_PER_NOTICE * is_notice.sum() / (~is_notice).sum()
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _cross_entropy(
            params[0] * logits + params[1], labels, sample_weights
        )
        delta = params - identity_params
        return loss + delta @ delta / 2, delta + [(errors * logits).sum(), errors.sum()]

    return minimize(objective, identity_params)
