"""Cumulative-link ordinal regression with a logit link (McCullagh, 1980).

All grades share one linear score ``s = x . w`` and are separated by increasing thresholds:

    P(grade > k) = sigmoid(s - thresholds[k])
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 300
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-8


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in COO format, with ``values[i]`` at ``(rows[i], columns[i])``. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the product ``X @ weights``, given one weight per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the product ``X.T @ weights``, given one weight per row."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal regression model. ``thresholds[k]`` separates ``grades[k]`` from ``grades[k + 1]``."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Predict the probability of each grade for each row."""
        return -np.diff(
            _sigmoid(
                features.times(self.weights)[:, None] - _pad_thresholds(self.thresholds)
            ),
            axis=1,
        )


def fit(features: SparseRows, grades: np.ndarray, penalty: float) -> OrdinalModel:
    """Fit a model to ``grades`` by maximum likelihood, with L2 regularization ``penalty / 2 * ||weights||^2``."""
    classes, class_indices = np.unique(grades, return_inverse=True)
    n_features = features.shape[1]
    if len(classes) < 2:
        return OrdinalModel(
            classes if len(classes) else np.zeros(1, int),
            np.zeros(n_features),
            np.zeros(0),
        )

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and thresholds. Gaps are fitted in log space to keep the thresholds ordered."""
        return params[:n_features], np.cumsum(
            [params[n_features], *np.exp(params[n_features + 1 :])]
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        scores = features.times(weights)
        cutpoints = _pad_thresholds(thresholds)
        lower = cutpoints[class_indices] - scores
        upper = cutpoints[class_indices + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into a product for numerical stability in the tails.
        gap = -np.expm1(lower - upper)
        losses = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap)
        grad_lower = _sigmoid(lower) + (1 - gap) / gap
        grad_upper = -_sigmoid(-upper) - (1 - gap) / gap
        grad_cutpoints = np.bincount(
            class_indices, grad_lower, len(cutpoints)
        ) + np.bincount(class_indices + 1, grad_upper, len(cutpoints))
        grad_gaps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * [1, *np.diff(thresholds)]
        grad_weights = penalty * weights - features.transposed_times(
            grad_lower + grad_upper
        )
        return losses.sum() + penalty * (weights @ weights) / 2, np.concatenate(
            [grad_weights, grad_gaps]
        )

    return OrdinalModel(
        classes,
        *unpack(_minimize(loss_and_gradient, np.zeros(n_features + len(classes) - 1))),
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while not new_loss <= loss + 1e-4 * (gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(params + step)
        if loss - new_loss <= TOLERANCE * max(loss, 1):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    last_step, last_grad_delta = history[-1]
    result *= (last_step @ last_grad_delta) / (last_grad_delta @ last_grad_delta)
    for step, grad_delta in history:
        result += (alphas.pop() - grad_delta @ result / (step @ grad_delta)) * step
    return result


def _pad_thresholds(thresholds: np.ndarray) -> np.ndarray:
    return np.array([-np.inf, *thresholds, np.inf])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
