"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablewright.llm.fitting import minimise, sigmoid
from tablewright.llm.ragged import counts_to_offsets, concat_ranges


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission scores ``features @ weights`` for label 1 and transition scores ``transitions[a, b]``.

    ``features`` has one row per item, with sequences concatenated, and ``lengths`` gives the length of each sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole sequence."""
        emissions, forward, backward = self._messages(features, lengths)
        return sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient (weights first, then transitions)."""
        emissions, forward, backward = self._messages(features, lengths)
        offsets = counts_to_offsets(lengths[lengths > 0])
        positions = concat_ranges(offsets[:-1], np.diff(offsets) - 1)
        # The forward log odds omit the score of ending in label 0, which grows by this amount at each transition.
        log_normalisers = np.logaddexp(
            self.transitions[0, 0], forward[positions] + self.transitions[1, 0]
        )
        log_partition = (
            log_normalisers.sum() + np.logaddexp(0, forward[offsets[1:] - 1]).sum()
        )

        alpha = forward[positions]
        beta = backward[positions + 1]
        pair_scores = np.stack(
            [np.zeros(len(positions)), beta, alpha, alpha + beta]
        ) + self.transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
        observed_counts = np.bincount(
            2 * labels[positions] + labels[positions + 1], minlength=4
        )

        nll = (
            log_partition
            - emissions @ labels
            - self.transitions.ravel() @ observed_counts
        )
        residuals = sigmoid(forward + backward - emissions) - labels
        return float(nll), np.concatenate(
            [residuals @ features, expected_counts - observed_counts]
        )

    @classmethod
    def fit(
        cls, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, l2: float
    ) -> ChainCrf:
        """Fit a CRF to ``labels`` by maximum likelihood with L2 regularisation."""

        def build_model(params: np.ndarray) -> ChainCrf:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            nll, gradient = build_model(params).loss(features, lengths, labels)
            return nll + l2 * (params @ params), gradient + 2 * l2 * params

        return build_model(minimise(objective, features.shape[1] + 4, tolerance=1e-6))

    def _messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each item's emission, forward and backward log odds. Both messages include the item's emission."""
        emissions = features @ self.weights
        backward = _forward(emissions[::-1], lengths[::-1], self.transitions.T)[::-1]
        return emissions, _forward(emissions, lengths, self.transitions), backward


def _forward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run the forward recursion in log odds, advancing all unfinished sequences by one item per step."""
    order = np.argsort(-lengths)
    starts = counts_to_offsets(lengths)[order]
    log_odds = emissions.copy()
    steps = np.arange(1, lengths.max(initial=0))
    for step, n_active in zip(steps, np.searchsorted(-lengths[order], -steps)):
        positions = starts[:n_active] + step
        incoming = np.logaddexp(
            transitions[0], log_odds[positions - 1, None] + transitions[1]
        )
        log_odds[positions] += incoming[:, 1] - incoming[:, 0]
    return log_odds
