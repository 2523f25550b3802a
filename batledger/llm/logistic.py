"""Regularized logistic regression for small datasets with binary features."""

import numpy as np

_MAX_NEWTON_STEPS = 30
_MAX_SWEEPS = 20
_TOLERANCE = 1e-3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray | None = None,
    lasso: float = 0.0,
    ridge: float | np.ndarray = 0.0,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize total log-loss plus L1 and L2 penalties.

    `features` is a boolean matrix, `labels` are in [0, 1], and `sample_weights` gives the number of
    examples per row. Each Newton step is solved by coordinate descent with soft thresholding
    (Friedman, Hastie and Tibshirani, 2010), so uninformative features get a weight of exactly 0. A
    small L2 penalty keeps the intercept finite when all labels are equal, and 0 for empty input.
    """
    design, totals, positives = _aggregate_duplicate_rows(
        features, labels, sample_weights
    )
    l1_penalties = np.r_[0.0, np.full(features.shape[1], lasso)]
    l2_penalties = np.r_[0.01, np.full(features.shape[1], ridge + 1e-9)]

    def objective(weights: np.ndarray) -> float:
        logits = design @ weights
        loss = totals @ np.logaddexp(0, logits) - positives @ logits
        return loss + l1_penalties @ np.abs(weights) + l2_penalties @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (totals * probs - positives) + l2_penalties * weights
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) > l1_penalties))
        weighted_design = (
            design[:, active] * np.sqrt(totals * probs * (1 - probs))[:, None]
        )
        hessian = weighted_design.T @ weighted_design + np.diag(l2_penalties[active])
        step = np.zeros_like(weights)
        step[active] = (
            _descend(weights[active], gradient[active], hessian, l1_penalties[active])
            - weights[active]
        )
        prev_objective = objective(weights)
        while (
            objective(weights + step) > prev_objective
            and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
        weights += step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return float(weights[0]), weights[1:]


def _aggregate_duplicate_rows(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct rows with a leading intercept column, plus their total and positive counts."""
    sample_weights = np.ones(len(labels)) if sample_weights is None else sample_weights
    design = np.column_stack([np.ones(len(labels), bool), features])
    _, unique_idx, inverse = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    return (
        design[unique_idx].astype(float),
        np.bincount(inverse, sample_weights),
        np.bincount(inverse, sample_weights * labels),
    )


def _descend(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Run coordinate descent on the L1-penalized quadratic approximation at `initial_weights`."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for j, row in enumerate(hessian):
            rho = row[j] * weights[j] - gradient[j]
            new_weight = (
                max(rho - l1_penalties[j], 0) + min(rho + l1_penalties[j], 0)
            ) / row[j]
            if new_weight != weights[j]:
                gradient += row * (new_weight - weights[j])
                weights[j] = new_weight
        if np.allclose(weights, prev_weights, rtol=0, atol=_TOLERANCE):
            break
    return weights
