"""Shared classifier training utilities: bounded sampling of labelled texts and an L-BFGS optimiser for small models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.runtime import materialize_with_size

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 12
_SUFFICIENT_DECREASE = 1e-4


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    key: str,
    text: str,
) -> DataFrame:
    """Return ``(id, text, label)`` for at most ``max_examples`` documents, sampled by a hash of their id.

    Rows with a null id or a label other than 0 or 1 are dropped. An id with both labels gets 1, an id with
    several texts uses the smallest, and null texts become empty strings. Only the sampled texts are shuffled.
    """
    valid_labels = labels.select(
        col(key).alias("id"), col(label).cast("int").alias("label")
    ).where("label in (0, 1)")
    texts = documents.select(
        col(key).alias("id"), F.coalesce(col(text), F.lit("")).alias("text")
    )
    matched_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = materialize_with_size(
        matched_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    ).rows
    sample = materialize_with_size(
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    return sample.rows


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def logistic_loss(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray | float = 1
) -> tuple[float, np.ndarray]:
    """Return the weighted sum of binary cross-entropies and its gradient with respect to the logits."""
    return float(
        np.sum(weights * (np.logaddexp(0, logits) - targets * logits))
    ), weights * (sigmoid(logits) - targets)


def minimise(
    objective: Objective, n_params: int, max_steps: int = 300, tolerance: float = 1e-8
) -> np.ndarray:
    """Minimise a smooth convex ``objective``, which returns its value and gradient, with L-BFGS starting from zero."""
    params = np.zeros(n_params)
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > value + _SUFFICIENT_DECREASE * (
            gradient @ step
        ):
            step /= 2
        improvement = value - trial[0]
        gradient_delta = trial[1] - gradient
        params, (value, gradient) = params + step, trial
        if improvement <= tolerance * max(abs(value), 1):
            break
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        result += (
            alphas.pop() - gradient_delta @ result / (step @ gradient_delta)
        ) * step
    return result
