"""Regression with autocorrelated errors for a batch of monthly count series.

Follows the pre-adjustment step of official seasonal adjustment (Findley et al., "New Capabilities
and Methods of the X-12-ARIMA Seasonal-Adjustment Program", 1998), with candidate models small
enough for two or three years of data. All series cover the same months and their calendars differ
only in working days, so each step is vectorized as a matrix product over the whole batch.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np

EFFECTS = ("seasonal", "working_days", "outlier", "irregular", "level_shift")
CRITICAL_T = 4.0
_NO_BREAK = -1


class ModelSpec(NamedTuple):
    """Specification of a candidate model."""

    in_logs: bool
    persistence: float
    harmonics: int
    working_days: bool

    def __str__(self) -> str:
        scale = "log" if self.in_logs else "level"
        suffix = " working-days" if self.working_days else ""
        return f"{scale} ar={self.persistence} harmonics={self.harmonics}{suffix}"

    def regressors(self, n_months: int) -> dict[str, np.ndarray]:
        """Return the design matrix columns shared by all series, keyed by component."""
        time = np.arange(n_months)[:, None]
        angles = 2 * np.pi * time * np.arange(1, self.harmonics + 1) / 12
        return {
            "trend": np.hstack([np.ones_like(time), time / 12]),
            "seasonal": np.hstack([np.cos(angles), np.sin(angles)[:, :5]]),
        }

    def freedom(self, n_months: int) -> int:
        """Return the residual degrees of freedom before any breaks are fitted."""
        n_shared = sum(block.shape[1] for block in self.regressors(n_months).values())
        return n_months - n_shared - self.working_days - bool(self.persistence)

    def whitening(self, n_months: int) -> np.ndarray:
        """Return the whitening matrix that decorrelates the model's AR(1) errors."""
        matrix = np.eye(n_months) - self.persistence * np.eye(n_months, k=-1)
        matrix[0, 0] = np.sqrt(1 - self.persistence**2)
        return matrix


CANDIDATE_MODELS = [
    ModelSpec(*params)
    for params in product((False, True), (0.0, 0.6), (0, 1, 2, 6), (False, True))
]


def _build_break_regressors(n_months: int) -> np.ndarray:
    """Build an outlier dummy per month, a level shift per interior month and a final zero column."""
    return np.hstack(
        [np.eye(n_months), np.tri(n_months)[:, 2:-1], np.zeros((n_months, 1))]
    )


def _find_breaks(
    residuals: np.ndarray,
    covariate: np.ndarray,
    candidates: np.ndarray,
    dof: int,
    min_variance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Regress out each series' `covariate` and detect its breaks by forward selection.

    Returns the selected break indices and the residual sum of squares.

    Multiple breaks inflate the variance and mask each other. The search therefore continues while
    any candidate is significant against `min_variance`, and keeps the selections up to the last
    one that is significant against the residual variance (Rosner, 1983). Breaks may use at most
    half the degrees of freedom, since beyond that they would no longer be anomalies.
    """
    covariate = covariate / np.maximum(
        np.linalg.norm(covariate, axis=1, keepdims=True), 1e-4
    )
    residuals = residuals - covariate * (residuals * covariate).sum(
        axis=1, keepdims=True
    )
    gram, dots, rss = (
        candidates.T @ candidates,
        residuals @ candidates,
        (residuals**2).sum(axis=1),
    )
    active, projections, current_rss = (
        np.arange(len(residuals)),
        [covariate @ candidates],
        rss.copy(),
    )
    sq_norms = np.diag(gram) - projections[0] ** 2
    tentative, selected = np.full(
        (2, len(residuals), residuals.shape[1] // 2), _NO_BREAK, np.int16
    )
    for step in range(dof // 2):
        gains = np.where(sq_norms > 1e-8, dots**2 / np.maximum(sq_norms, 1e-8), 0.0)
        has_candidate = gains.max(axis=1) > CRITICAL_T**2 * min_variance[active]
        active, gains, dots, sq_norms = (
            arr[has_candidate] for arr in (active, gains, dots, sq_norms)
        )
        best = gains.argmax(axis=1)
        gain = gains.max(axis=1)
        tentative[active, step] = best
        current_rss[active] -= gain
        significant = active[
            gain > CRITICAL_T**2 * current_rss[active] / (dof - step - 1)
        ]
        selected[significant], rss[significant] = (
            tentative[significant],
            current_rss[significant],
        )
        # Orthogonalize the remaining candidates against the selected one (Gram-Schmidt).
        best_idx = (np.arange(len(best)), best, None)
        projections = [proj[has_candidate] for proj in projections]
        new_proj = gram[best] - sum(proj[best_idx] * proj for proj in projections)
        new_proj /= np.sqrt(sq_norms[best_idx])
        dots, sq_norms = (
            dots - new_proj * dots[best_idx] / np.sqrt(sq_norms[best_idx]),
            sq_norms - new_proj**2,
        )
        projections.append(new_proj)
    return selected, rss


def _score(
    model: ModelSpec, counts: np.ndarray, extra_days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' Schwarz criterion (BIC) and detected breaks under the given model."""
    n_months = counts.shape[1]
    dof = model.freedom(counts.shape[1])
    values = np.log(counts) if model.in_logs else counts
    whitening = model.whitening(n_months)
    design = whitening @ np.hstack(list(model.regressors(n_months).values()))
    residual_maker = (np.eye(n_months) - design @ np.linalg.pinv(design)) @ whitening
    # Floor the variance at the Poisson level; otherwise every isolated hire is flagged as a break.
    mean = np.maximum(np.abs(counts).mean(axis=1), 1.0)
    min_variance = 1 / mean if model.in_logs else mean
    days = model.working_days * extra_days @ residual_maker.T
    candidates = residual_maker @ _build_break_regressors(n_months)
    break_indices, rss = _find_breaks(
        values @ residual_maker.T, days, candidates, dof, min_variance
    )
    variance = np.maximum(rss / n_months, min_variance)
    n_breaks = (break_indices != _NO_BREAK).sum(axis=1)
    # Each break adds two parameters (date and size). Small-sample penalty from McQuarrie (1999).
    penalty = (
        (n_months - dof + 2 * n_breaks) * np.log(n_months) * n_months / (dof - n_breaks)
    )
    criterion = n_months * np.log(variance) + rss / variance + penalty
    jacobian_term = 2 * values.sum(axis=1) if model.in_logs else 0.0
    return criterion + jacobian_term - np.log(1 - model.persistence**2), break_indices


def _estimate_components(
    model: ModelSpec,
    counts: np.ndarray,
    extra_days: np.ndarray,
    break_indices: np.ndarray,
) -> dict[str, np.ndarray]:
    """Fit a model with its breaks and convert the effects to counts by removing them in order."""
    n_months = counts.shape[1]
    break_indices = break_indices[:, (break_indices != _NO_BREAK).any(axis=0)]
    values = np.log(counts) if model.in_logs else counts
    blocks = {
        name: np.broadcast_to(block, (len(counts), *block.shape))
        for name, block in model.regressors(n_months).items()
    }
    blocks["working_days"] = extra_days[..., None][..., : int(model.working_days)]
    breaks = _build_break_regressors(n_months).T[break_indices].swapaxes(1, 2)
    is_outlier = (break_indices < n_months)[:, None]
    blocks |= {"outlier": breaks * is_outlier, "level_shift": breaks * ~is_outlier}
    whitening = model.whitening(n_months)
    design = whitening @ np.concatenate(list(blocks.values()), axis=2)
    gram = design.swapaxes(1, 2) @ design + 1e-10 * np.eye(design.shape[2])
    coefs = np.linalg.solve(
        gram, design.swapaxes(1, 2) @ (values @ whitening.T)[..., None]
    )
    block_ends = np.cumsum([block.shape[2] for block in blocks.values()])
    effects = {
        name: (block @ block_coefs)[..., 0]
        for (name, block), block_coefs in zip(
            blocks.items(), np.split(coefs, block_ends, axis=1)
        )
    }
    effects["irregular"] = values - sum(effects.values())
    components, remainder = {}, counts
    for name in EFFECTS:
        components[name] = (
            -remainder * np.expm1(-effects[name]) if model.in_logs else effects[name]
        )
        remainder = remainder - components[name]
    return components | {"trend": remainder}


def decompose(
    counts: np.ndarray, extra_days: np.ndarray
) -> tuple[list[str], dict[str, np.ndarray]]:
    """Select a model for each row of `counts` and return the model names and additive components.

    `extra_days` has either one shared row or one row per series. Only models with positive residual
    degrees of freedom are considered; a series too short for any is assigned entirely to the trend.
    """
    n_months = counts.shape[1]
    extra_days = np.broadcast_to(extra_days, counts.shape)
    criteria = np.full((len(CANDIDATE_MODELS), len(counts)), np.inf)
    break_indices = np.full((*criteria.shape, n_months // 2), _NO_BREAK, np.int16)
    for model_idx, model in enumerate(CANDIDATE_MODELS):
        if model.freedom(n_months) > 0:
            mask = (counts > 0).all(axis=1) | (not model.in_logs)
            scored = _score(model, counts[mask], extra_days[mask])
            criteria[model_idx, mask], break_indices[model_idx, mask] = scored
    best_models = criteria.argmin(axis=0)
    components = {name: np.zeros(counts.shape) for name in ("trend", *EFFECTS)}
    for model_idx in np.unique(best_models):
        mask = best_models == model_idx
        fitted = _estimate_components(
            CANDIDATE_MODELS[model_idx],
            counts[mask],
            extra_days[mask],
            break_indices[model_idx, mask],
        )
        for name, component in fitted.items():
            components[name][mask] = component
    return [str(CANDIDATE_MODELS[model_idx]) for model_idx in best_models], components
