"""A linear-chain conditional random field with two labels: boilerplate (0) and content (1)."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from clickvalue.llm.optimize import minimize

_TRAINING_CHAIN_LENGTH = 16


@dataclass(frozen=True)
class LineCrf:
    """CRF parameters: emission ``weights`` for content lines and ``transitions[from, to]`` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on each sequence and return a boolean mask of content lines."""
        scores = (features @ self.weights).tolist()
        (stay_boilerplate, to_content), (to_boilerplate, stay_content) = (
            self.transitions.tolist()
        )
        labels = [False] * len(scores)
        for start, stop in itertools.pairwise(bounds.tolist()):
            if start == stop:
                continue
            # With two labels, only the score margin between the best path ending in content and
            # the best path ending in boilerplate is needed.
            margins = [scores[start]]
            for score in scores[start + 1 : stop]:
                margin = margins[-1]
                margins.append(
                    score
                    + max(to_content, margin + stay_content)
                    - max(stay_boilerplate, margin + to_boilerplate)
                )
            min_margin = 0.0
            for line in range(stop - 1, start - 1, -1):
                labels[line] = margins[line - start] >= min_margin
                min_margin = (
                    to_content - stay_content
                    if labels[line]
                    else stay_boilerplate - to_boilerplate
                )
        return np.array(labels, bool)

    def refit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        pages: Sequence[np.ndarray],
        penalty: float,
    ) -> LineCrf:
        """Return the MAP estimate for ``pages``, using this model as the prior mean.

        Each page is an array of line indices. ``penalty`` is the precision of the Gaussian prior.
        If there are no pages, the model is returned unchanged.
        """
        # Split pages into short chains and batch them by length so the loss can be vectorised.
        chains = [
            chain
            for page in pages
            for chain in itertools.batched(page, _TRAINING_CHAIN_LENGTH)
        ]
        if not chains:
            return self
        by_length = itertools.groupby(sorted(chains, key=len), len)
        batch_indices = [np.array(list(group)) for _, group in by_length]
        batches = [
            (features[indices], labels[indices].astype(int))
            for indices in batch_indices
        ]
        prior = np.append(self.weights, self.transitions)

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            losses, gradients = zip(
                *itertools.starmap(_from_vector(parameters).loss, batches)
            )
            offset = parameters - prior
            return (
                sum(losses) + penalty * (offset @ offset) / 2,
                sum(gradients) + penalty * offset,
            )

        return _from_vector(minimize(objective, prior))

    def loss(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient for a batch of equal-length chains."""
        emissions = (features @ self.weights)[..., None] * [0, 1]
        edge_scores = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for line in range(edge_scores.shape[1]):
            path_scores = forward[:, line, :, None] + edge_scores[:, line]
            forward[:, line + 1] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for line in reversed(range(edge_scores.shape[1])):
            path_scores = edge_scores[:, line] + backward[:, line + 1, None, :]
            backward[:, line] = np.logaddexp(path_scores[..., 0], path_scores[..., 1])
        log_z = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])

        content_probs = np.exp(forward[..., 1] + backward[..., 1] - log_z[:, None])
        pairwise_scores = (
            forward[:, :-1, :, None] + edge_scores + backward[:, 1:, None, :]
        )
        expected_counts = (
            np.exp(pairwise_scores - log_z[:, None, None, None]).sum((0, 1)).reshape(-1)
        )
        observed_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).reshape(-1), minlength=4
        )
        gold_score = (
            emissions[..., 1] * labels
        ).sum() + observed_counts @ self.transitions.reshape(-1)
        gradient = np.append(
            np.tensordot(content_probs - labels, features, 2),
            expected_counts - observed_counts,
        )
        return log_z.sum() - gold_score, gradient


def _from_vector(parameters: np.ndarray) -> LineCrf:
    return LineCrf(parameters[:-4], parameters[-4:].reshape(2, 2))
