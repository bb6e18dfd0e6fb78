"""Tweedie regression with a log link, fitted by iteratively reweighted least squares (IRLS).

Initialisation, L2 penalty and convergence criterion match MLlib's ``GeneralizedLinearRegression``.
MLlib builds a vector per row on every iteration, whereas this implementation aggregates each
iteration's moments from columnar batches.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame

from tillbook.models.factorization import compute_gram_matrix
from tillbook.session import register_module_by_value

register_module_by_value(__name__)

_L2_PENALTY = 1e-6
# The fit has converged once every weight changes by less than this in an iteration.
_TOLERANCE = 1e-3
_MAX_STEPS = 25
# The initial fit uses log labels, so zero labels are replaced with this value.
_ZERO_LABEL_INITIAL_MEAN = 0.1
# Clipping to these bounds prevents division by a zero mean and overflow in its products.
_EXPONENT_BOUNDS = (np.log(1e-16), 300.0)


def fit_tweedie_regression(
    rows: DataFrame, inputs: Sequence[Column], label: Column, power: float
) -> list[float]:
    """Return the intercept and ``inputs`` weights that minimise Tweedie deviance for ``power``.

    ``rows`` must be non-empty and all labels must be non-negative.
    """
    columns = [*inputs, label]
    weights = _solve_ridge(
        compute_gram_matrix(rows, columns, _initial_terms), standardised=True
    )
    for _ in range(_MAX_STEPS):
        moments = compute_gram_matrix(
            rows, columns, partial(_reweighted_terms, weights, power)
        )
        previous_weights = weights
        weights = _solve_ridge(moments, standardised=False)
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights.tolist()


def _initial_terms(rows: np.ndarray) -> np.ndarray:
    inputs, labels = rows[:, :-1], rows[:, -1]
    target = np.log(np.where(labels == 0, _ZERO_LABEL_INITIAL_MEAN, labels))
    return np.vstack([np.ones(len(rows)), inputs.T, target]).T


def _reweighted_terms(
    weights: np.ndarray, power: float, rows: np.ndarray
) -> np.ndarray:
    inputs, labels = rows[:, :-1], rows[:, -1]
    linear_predictor = inputs @ weights[1:] + weights[0]
    means = np.exp(linear_predictor.clip(*_EXPONENT_BOUNDS))
    target = linear_predictor + (labels - means) / means
    return (
        np.vstack([np.ones(len(rows)), inputs.T, target]) * means ** (1 - power / 2)
    ).T


def _solve_ridge(moments: np.ndarray, standardised: bool) -> np.ndarray:
    """Solve for the intercept and weights from the second moments of ``[1, inputs, target]``."""
    means = moments[0, 1:] / moments[0, 0]
    covariances = moments[1:, 1:] / moments[0, 0] - np.outer(means, means)
    variances = covariances.diagonal()
    weights = np.zeros(len(means) - 1)
    if variances[-1] > 0:
        scales = (
            variances[:-1] / np.sqrt(variances[-1])
            if standardised
            else np.ones(len(weights))
        )
        gram = covariances[:-1, :-1] + _L2_PENALTY * np.diag(scales)
        weights, *_ = np.linalg.lstsq(gram, covariances[:-1, -1])
    return np.append(means[-1] - means[:-1] @ weights, weights)
