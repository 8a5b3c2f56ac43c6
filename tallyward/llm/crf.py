"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

A label sequence's score is the weighted feature sum of its positive items, plus the last weight for each adjacent pair
with equal labels. Each forward-backward message is a single log-odds value, vectorised over all sequences in a batch.
"""

from collections.abc import Callable

import numpy as np


def compute_marginals(
    weights: np.ndarray, features: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of the positive label for each item in the sequences."""
    emissions = features @ weights[:-1]
    forward, backward = _forward_backward_messages(emissions, weights[-1], bounds)
    return _sigmoid(forward + emissions + backward)


def fit(
    features: np.ndarray, labels: np.ndarray, bounds: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Fit the weights by maximum likelihood, with L2 regularisation of strength ``penalty``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(weights, features, labels, bounds)
        return loss + penalty * weights @ weights / 2, gradient + penalty * weights

    hessian = np.diag(
        np.append(np.full(features.shape[1], penalty), penalty + len(labels) / 4)
    )
    hessian[:-1, :-1] += features.T @ features / 4
    return _minimize_bfgs(objective, np.linalg.inv(hessian))


def negative_log_likelihood(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of the labels and its gradient."""
    emissions = features @ weights[:-1]
    transition = weights[-1]
    forward, backward = _forward_backward_messages(emissions, transition, bounds)
    is_last = np.zeros(len(labels), bool)
    is_last[bounds[bounds > 0] - 1] = True
    pairs = np.flatnonzero(~is_last)
    forward_scores = forward + emissions
    left = forward_scores[pairs]
    right = (emissions + backward)[pairs + 1]

    log_partition = (
        np.logaddexp(left, transition).sum()
        + np.logaddexp(forward_scores[is_last], 0).sum()
    )
    agreements = np.count_nonzero(labels[pairs] == labels[pairs + 1])
    expected_agreements = _sigmoid(
        transition + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    ).sum()
    gradient = np.append(
        (_sigmoid(forward_scores + backward) - labels) @ features,
        expected_agreements - agreements,
    )
    return log_partition - emissions @ labels - transition * agreements, gradient


def _forward_backward_messages(
    emissions: np.ndarray, transition: float, bounds: np.ndarray
) -> np.ndarray:
    """Return each item's incoming forward and backward messages as log-odds."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths)
    endpoints = np.stack([bounds[:-1][order], bounds[1:][order] - 1])
    direction = np.array([[0], [1]])
    stride = np.array([[1], [-1]])
    messages = np.zeros((2, len(emissions)))
    for step, n_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0)))
    ):
        indices = endpoints[:, :n_active] + step * stride
        belief = messages[direction, indices] + emissions[indices]
        messages[direction, indices + stride] = np.logaddexp(
            belief + transition, 0
        ) - np.logaddexp(belief, transition)
    return messages


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    inv_hessian: np.ndarray,
    max_iterations: int = 80,
) -> np.ndarray:
    """Minimise a strictly convex objective using BFGS with a backtracking line search, starting from zero.

    ``inv_hessian`` is the initial estimate of the inverse Hessian.
    """
    point = np.zeros(len(inv_hessian))
    value, gradient = objective(point)
    for _ in range(max_iterations):
        step = -inv_hessian @ gradient
        if -gradient @ step < 1e-6 * (1 + value):
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        grad_delta = trial[1] - gradient
        # Rescale because the objective flattens as the classes separate, faster than standard updates can adapt.
        inv_hessian = inv_hessian * max(
            1, (step @ grad_delta) / (grad_delta @ inv_hessian @ grad_delta)
        )
        projection = np.eye(len(point)) - np.outer(step, grad_delta) / (
            step @ grad_delta
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        point, (value, gradient) = point + step, trial
    return point
