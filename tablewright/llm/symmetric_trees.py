"""Gradient-boosted symmetric trees for a small labelled sample, cheap enough to apply inside a text scan.

All nodes on a level of a symmetric (oblivious) tree share one split, so the split results are the leaf index's bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tablewright.llm.fitting import sigmoid

MAX_CUTS = 31


class _Tree(NamedTuple):
    columns: list[int]
    cuts: list[float]
    leaves: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that predicts the log odds of label 1."""

    trees: list[_Tree]

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        total = np.zeros(len(features))
        for columns, cuts, leaves in self.trees:
            total += leaves[
                (features[:, columns] > cuts) @ (1 << np.arange(len(columns)))
            ]
        return total

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        rounds: int,
        depth: int,
        learning_rate: float = 0.3,
        l2: float = 1.0,
    ) -> BoostedTrees:
        """Fit ``rounds`` trees by Newton boosting on the logistic loss, using feature quantiles as candidate splits."""
        n_samples, n_features = features.shape
        cuts = np.array([_cut_points(column) for column in features.T])
        bins = (features[:, :, None] > cuts).sum(axis=2) + (MAX_CUTS + 1) * np.arange(
            n_features
        )
        trees, logits = [], np.zeros(n_samples)
        for _ in range(rounds):
            probabilities = sigmoid(logits)
            derivatives = labels - probabilities, probabilities * (1 - probabilities)
            hist_weights = [np.repeat(values, n_features) for values in derivatives]
            leaf_ids, columns, thresholds = np.zeros(n_samples, np.intp), [], []
            for level in range(depth):
                shape = 2**level, n_features, MAX_CUTS + 1
                hist_indices = (
                    bins + (leaf_ids * shape[1] * shape[2])[:, None]
                ).ravel()
                neg_grad, hess = (
                    np.bincount(hist_indices, weights, np.prod(shape))
                    .reshape(shape)
                    .cumsum(2)
                    for weights in hist_weights
                )
                gains = neg_grad**2 / (hess + l2) + (
                    neg_grad[..., -1:] - neg_grad
                ) ** 2 / (hess[..., -1:] - hess + l2)
                column, cut = divmod(int(gains.sum(axis=0)[:, :-1].argmax()), MAX_CUTS)
                columns.append(column)
                thresholds.append(cuts[column, cut])
                leaf_ids += (features[:, column] > thresholds[-1]) << level
            neg_grad, hess = (
                np.bincount(leaf_ids, values, 2**depth) for values in derivatives
            )
            trees.append(
                _Tree(columns, thresholds, learning_rate * neg_grad / (hess + l2))
            )
            logits += trees[-1].leaves[leaf_ids]
        return cls(trees)


def _cut_points(values: np.ndarray) -> np.ndarray:
    return np.quantile(
        np.unique(values), np.arange(MAX_CUTS) / MAX_CUTS, method="lower"
    )
