"""Logistic regression on a bounded training sample with sparse and dense features."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200
_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


class Design(NamedTuple):
    """Design matrix of sparse binary features (as COO indices) followed by dense features."""

    rows: np.ndarray
    columns: np.ndarray
    n_sparse: int
    dense: np.ndarray

    def with_column(self, values: np.ndarray) -> "Design":
        return self._replace(dense=np.column_stack([self.dense, values]))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        sparse_margins = np.bincount(self.rows, weights[self.columns], len(self.dense))
        return sparse_margins + self.dense @ weights[self.n_sparse :]

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margins(weights))


def fit_logistic(
    design: Design, labels: np.ndarray, allowed: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights, ignoring rows with a NaN label.

    Sparse features not listed in ``allowed`` get a weight of zero.
    """
    is_labeled = ~np.isnan(labels)
    entry_mask = is_labeled[design.rows] & np.isin(design.columns, allowed)
    row_index = np.cumsum(is_labeled) - 1
    design = design._replace(
        rows=row_index[design.rows[entry_mask]],
        columns=design.columns[entry_mask],
        dense=design.dense[is_labeled],
    )
    labels = labels[is_labeled]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = design.margins(weights)
        errors = _sigmoid(margins) - labels
        loss = (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + penalty / 2 * weights @ weights
        )
        sparse_gradient = np.bincount(
            design.columns, errors[design.rows], design.n_sparse
        )
        return (
            loss,
            np.concatenate([sparse_gradient, errors @ design.dense])
            + penalty * weights,
        )

    return _minimize(objective, np.zeros(design.n_sparse + design.dense.shape[1]))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _minimize(objective: Callable, x: np.ndarray) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(x)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(x + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= _TOLERANCE * max(loss, 1):
            break
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
