"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse feature matrix of bounded size.

``P(level > k) = sigmoid(x . weights - thresholds[k])``: all levels share the weights, and differ only in their
ordered thresholds. With two levels this is logistic regression.
"""

from typing import NamedTuple

import numpy as np

_MOMENTUM, _MEMORY = 0.9, 0.99


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


class OrdinalModel(NamedTuple):
    """Feature weights and increasing thresholds between adjacent levels."""

    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, features: SparseRows, n_rows: int) -> np.ndarray:
        """Return the latent score of each row."""
        return np.bincount(
            features.row, features.value * self.weights[features.column], n_rows
        )

    def exceedance(self, features: SparseRows, n_rows: int) -> np.ndarray:
        """Return ``P(level > k)`` for each row and threshold ``k``."""
        return _sigmoid(self.scores(features, n_rows)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseRows,
    levels: np.ndarray,
    sample_weight: np.ndarray,
    n_features: int,
    l1: float,
    l2: float,
    steps: int = 300,
    step_size: float = 0.3,
) -> OrdinalModel:
    """Minimise the negative log-likelihood, weighted by ``sample_weight``, plus an elastic-net penalty.

    Every level from 0 to the maximum must be present. Uses full-batch proximal Adam. Thresholds are parameterised
    as the first threshold and the logarithms of the gaps, which keeps them ordered.
    """
    cumulative_probs = np.cumsum(np.bincount(levels, sample_weight))[:-1] / (
        sample_weight.sum() or 1
    )
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    parameters = np.concatenate(
        [
            np.zeros(n_features),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    is_weight = np.arange(len(parameters)) < n_features
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1 if len(initial_thresholds) else 1):
        grad = (
            gradient(parameters, features, levels, sample_weight, n_features)
            + l2 * parameters * is_weight
        )
        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _MEMORY) * (grad**2 - second_moment)
        lr = (
            step_size
            * min(1, 2 * (1 - (step - 1) / steps))
            / (np.sqrt(second_moment / (1 - _MEMORY**step)) + 1e-6)
        )
        parameters -= lr * first_moment / (1 - _MOMENTUM**step)
        parameters -= np.clip(parameters, -lr * l1, lr * l1) * is_weight
    return as_model(parameters, n_features)


def as_model(parameters: np.ndarray, n_features: int) -> OrdinalModel:
    """Build a model from a flat vector of weights, the first threshold and the log gaps between thresholds."""
    weights, first_threshold, log_gaps = np.split(
        parameters, [n_features, n_features + 1]
    )
    return OrdinalModel(
        weights, np.cumsum(np.append(first_threshold, np.exp(log_gaps)))
    )


def gradient(
    parameters: np.ndarray,
    features: SparseRows,
    levels: np.ndarray,
    sample_weight: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Compute the gradient of the weighted negative log-likelihood."""
    model = as_model(parameters, n_features)
    scores = model.scores(features, len(levels))
    edges = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    upper_tail = sample_weight * _sigmoid(scores - edges[levels + 1])
    lower_tail = sample_weight * _sigmoid(edges[levels] - scores)
    weight_grad = np.bincount(
        features.column,
        features.value * (upper_tail - lower_tail)[features.row],
        n_features,
    )

    gap_term = sample_weight / np.expm1(np.diff(edges))[levels]
    edge_grad = np.bincount(levels, lower_tail + gap_term, len(edges)) - np.bincount(
        levels + 1, upper_tail + gap_term, len(edges)
    )
    threshold_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(
        1, np.diff(model.thresholds)
    )
    return np.append(weight_grad, threshold_grad)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
