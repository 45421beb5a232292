"""Logistic regression with a lasso penalty, fit by coordinate descent (Friedman et al., 2010)."""

import numpy as np

_MAX_NEWTON_STEPS = 40
_MAX_COORDINATE_SWEEPS = 30
_TOLERANCE = 1e-9


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept followed by one weight per column of the boolean matrix ``features``.

    Minimises the mean log loss plus ``penalty`` times the L1 norm of the weights. Each Newton step
    is solved by coordinate descent, which sets the weights of uninformative features to exactly 0.
    """
    packed = np.packbits(features, axis=1)
    _, unique_indices, inverse = np.unique(
        packed, axis=0, return_index=True, return_inverse=True
    )
    design = np.c_[np.ones(len(unique_indices)), features[unique_indices]]
    row_share = np.bincount(inverse) / len(labels)
    positive_share = np.bincount(inverse, labels) / len(labels)
    penalties = np.r_[0, np.full(features.shape[1], penalty)]

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            row_share @ np.logaddexp(0, log_odds)
            - positive_share @ log_odds
            + penalties @ abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -(design @ weights)))
        hessian = (
            design.T * (row_share * np.maximum(probs * (1 - probs), 1e-6)) @ design
        )
        neg_gradient = design.T @ (positive_share - row_share * probs)
        step = _descend(weights, neg_gradient, hessian, penalties) - weights
        prev_loss = loss(weights)
        while loss(weights + step) > prev_loss:
            step /= 2
        weights = weights + step
        if prev_loss - loss(weights) < _TOLERANCE:
            break
    return weights


def _descend(
    initial_weights: np.ndarray,
    neg_gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the penalised quadratic approximation around ``initial_weights``."""
    weights = initial_weights.copy()
    for _ in range(_MAX_COORDINATE_SWEEPS):
        for j in np.flatnonzero((weights != 0) | (abs(neg_gradient) > penalties)):
            rho = neg_gradient[j] + hessian[j, j] * weights[j]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
            neg_gradient = neg_gradient - hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
    return weights
