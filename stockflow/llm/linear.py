"""Linear classifiers fitted with Newton's method on size-limited training samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# A loss function returns its value and its first and second derivatives at each signed margin.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_NEWTON_STEPS = 40
_MAX_CG_STEPS = 50
_BIAS_PENALTY = 0.01


def sigmoid(values):
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives. Margins are log odds."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def _newton_step(
    design_matrix: np.ndarray,
    curvature: np.ndarray,
    penalty: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, without forming the Hessian."""
    step = np.zeros_like(gradient)
    residual = -gradient
    direction, error = residual, residual @ residual
    for _ in range(_MAX_CG_STEPS):
        weighted = (
            curvature * (design_matrix @ direction.astype(design_matrix.dtype))
        ).astype(design_matrix.dtype)
        hessian_product = penalty * direction + weighted @ design_matrix
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_error, error = error, residual @ residual
        if error < 1e-3 * (gradient @ gradient):
            break
        direction = residual + error / previous_error * direction
    return step


def fit_linear(
    features: np.ndarray, is_positive: np.ndarray, loss: Loss, cost: float
) -> tuple[np.ndarray, float]:
    """Minimise `0.5 * ||weights||^2 + cost * sum(loss)` and return the weights and bias."""
    design_matrix = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    signs = np.where(is_positive, 1.0, -1.0)
    penalty = np.append(np.ones(features.shape[1]), _BIAS_PENALTY)

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        value, slope, curvature = loss(
            signs * (design_matrix @ weights.astype(design_matrix.dtype))
        )
        gradient = (
            penalty * weights
            + (cost * signs * slope).astype(design_matrix.dtype) @ design_matrix
        )
        return penalty @ weights**2 / 2 + cost * value.sum(), gradient, cost * curvature

    weights = np.zeros(design_matrix.shape[1])
    objective, gradient, curvature = evaluate(weights)
    tolerance = 1e-5 * np.linalg.norm(gradient)
    for _ in range(_MAX_NEWTON_STEPS):
        if np.linalg.norm(gradient) <= tolerance:
            break
        active = slice(None) if curvature.all() else curvature > 0
        step = _newton_step(design_matrix[active], curvature[active], penalty, gradient)
        for step_size in 0.5 ** np.arange(20):
            if (trial := evaluate(weights + step_size * step))[0] < objective:
                break
        else:
            break
        weights, (objective, gradient, curvature) = weights + step_size * step, trial
    return weights[:-1], float(weights[-1])
