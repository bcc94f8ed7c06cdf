"""Sparse logistic regression with a penalty on pairwise logit differences, fitted by coordinate descent.

The penalty is counterfactual logit pairing (Garg et al., "Counterfactual fairness in text classification through
robustness", 2019). The model is linear, so a pair is represented by the difference of its two feature vectors.
"""

import logging
from collections.abc import Sequence

import numpy as np

# The row indices and values of one feature's nonzero entries.
SparseColumn = tuple[np.ndarray, np.ndarray]

_L2_PENALTY = 1e-4
_LOGIT_TOLERANCE = 0.01

log = logging.getLogger(__name__)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_paired_logistic(
    feature_columns: Sequence[SparseColumn],
    labels: np.ndarray,
    pair_columns: Sequence[SparseColumn],
    pairing_penalty: float,
    l1_penalty: float,
    max_iter: int,
    warm_start: tuple[np.ndarray, float],
) -> tuple[np.ndarray, float, float]:
    """Fit a logistic regression with non-negative weights.

    Minimises ``log_loss + pairing_penalty * sum(logit_diffs**2) / 2 + l1_penalty * sum(weights)``.
    Returns the weights, the intercept, and the relative reduction in that objective compared with ``warm_start``.
    One pseudo-example with no features and a label of 0.25 keeps the intercept finite for any labels.
    """
    labels = np.append(labels, 0.25)
    weights, intercept, logits = (
        warm_start[0].copy(),
        warm_start[1],
        np.full(len(labels), warm_start[1]),
    )
    logit_diffs = np.zeros(
        max((rows.max(initial=0) for rows, _ in pair_columns), default=0) + 1
    )
    for feature in np.flatnonzero(weights):
        logits[feature_columns[feature][0]] += (
            weights[feature] * feature_columns[feature][1]
        )
        logit_diffs[pair_columns[feature][0]] += (
            weights[feature] * pair_columns[feature][1]
        )

    def compute_objective() -> float:
        return (
            (np.logaddexp(0, logits) - labels * logits).sum()
            + pairing_penalty * logit_diffs @ logit_diffs / 2
            + l1_penalty * weights.sum()
        )

    def update_weight(feature: int) -> float:
        """Take one Newton step, clipped so that no logit changes by more than 1, and return the largest change."""
        (rows, values), (pair_rows, differences) = (
            feature_columns[feature],
            pair_columns[feature],
        )
        probs = sigmoid(logits[rows])
        gradient = (
            values @ (probs - labels[rows])
            + pairing_penalty * differences @ logit_diffs[pair_rows]
        )
        hessian = (
            values**2 @ (probs * (1 - probs))
            + pairing_penalty * differences @ differences
            + _L2_PENALTY
        )
        target = max(
            weights[feature]
            - (gradient + _L2_PENALTY * weights[feature] + l1_penalty) / hessian,
            0,
        )
        max_value = values.max(initial=_L2_PENALTY)
        logit_step = np.clip((target - weights[feature]) * max_value, -1, 1)
        step = logit_step / max_value
        weights[feature] += step
        logits[rows] += step * values
        logit_diffs[pair_rows] += step * differences
        return abs(logit_step)

    # Most weights stay 0, so sweep over all features only once the active set has converged.
    converged = True
    initial_objective = compute_objective()
    for _ in range(max_iter):
        probs = sigmoid(logits)
        intercept_step = np.clip(
            (labels - probs).sum() / (probs @ (1 - probs) + _L2_PENALTY), -1, 1
        )
        intercept += intercept_step
        logits += intercept_step
        is_full_sweep = converged
        features = range(len(weights)) if is_full_sweep else np.flatnonzero(weights)
        converged = (
            max([abs(intercept_step), *map(update_weight, features)]) < _LOGIT_TOLERANCE
        )
        if converged and is_full_sweep:
            break
    else:
        log.warning("the classifier has not converged after %d sweeps", max_iter)
    return weights, float(intercept), 1 - compute_objective() / initial_objective
