"""A logistic factorization machine over sparse rows (Rendle, 2010)."""

import math
from typing import NamedTuple

import numpy as np

_BATCH_SIZE = 64
_MIN_STEPS = 600
_EPOCHS = 5
_LEARNING_RATE = 0.1
_FACTOR_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-4
_FACTOR_DECAY = 1e-3
_INIT_STDDEV = 0.02
# Initial AdaGrad sum of squared gradients. Keeps updates small for words seen only once or twice.
_INITIAL_ACCUMULATOR = 1e-3


class SparseRows(NamedTuple):
    """A CSR matrix with at least one entry per row.

    Row ``n`` is the slice ``bounds[n]:bounds[n + 1]`` of ``columns`` and ``values``.
    """

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_idx: np.ndarray) -> "SparseRows":
        lengths = self.bounds[row_idx + 1] - self.bounds[row_idx]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        entry_idx = np.arange(bounds[-1]) + np.repeat(
            self.bounds[row_idx] - bounds[:-1], lengths
        )
        return SparseRows(bounds, self.columns[entry_idx], self.values[entry_idx])

    def sum(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entry_values, self.bounds[:-1])


class FactorizationMachine:
    """Model log-odds as ``bias + sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j] for i < j)``."""

    def __init__(self, columns: int, rank: int, seed: int):
        self._seed = seed
        self.bias = 0.0
        self.weights = np.zeros(columns, np.float32)
        factors = np.random.default_rng(seed).normal(0, _INIT_STDDEV, (columns, rank))
        self.factors = factors.astype(np.float32)

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def fit(self, rows: SparseRows, labels: np.ndarray) -> None:
        """Minimise log loss with AdaGrad. Deterministic for the same rows in the same order."""
        rng = np.random.default_rng(self._seed)
        self.bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        weight_accum = np.full_like(self.weights, _INITIAL_ACCUMULATOR)
        factor_accum = np.full_like(self.factors, _INITIAL_ACCUMULATOR)
        num_batches = math.ceil(len(labels) / _BATCH_SIZE)
        for _ in range(max(_EPOCHS, _MIN_STEPS // num_batches)):
            for batch in np.array_split(rng.permutation(len(labels)), num_batches):
                active_cols, weight_grad, factor_grad = self._gradients(
                    rows.take(batch), labels[batch]
                )
                weight_accum[active_cols] += weight_grad**2
                factor_accum[active_cols] += factor_grad**2
                self.weights[active_cols] -= (
                    _LEARNING_RATE * weight_grad / np.sqrt(weight_accum[active_cols])
                )
                step = (
                    _FACTOR_LEARNING_RATE
                    * factor_grad
                    / np.sqrt(factor_accum[active_cols])
                )
                self.factors[active_cols] -= step

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return probabilities, per-entry factor terms and their per-row sums.

        Pairwise interactions are computed in linear time as ``(sum^2 - sum of squares) / 2``.
        """
        values = rows.values.astype(np.float64)
        terms = self.factors[rows.columns] * values[:, None]
        sums = rows.sum(terms)
        entry_scores = (
            self.weights[rows.columns] * values
            - np.einsum("ij,ij->i", terms, terms) / 2
        )
        log_odds = (
            self.bias + rows.sum(entry_scores) + np.einsum("ij,ij->i", sums, sums) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, terms, sums

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the active columns and the loss gradients for their weights and factors."""
        probabilities, terms, sums = self._forward(rows)
        row_idx = np.repeat(np.arange(len(labels)), np.diff(rows.bounds))
        entry_grad = ((probabilities - labels) / len(labels))[row_idx] * rows.values
        active_cols, inverse = np.unique(rows.columns, return_inverse=True)
        weight_grad = (
            np.bincount(inverse, entry_grad) + _WEIGHT_DECAY * self.weights[active_cols]
        )
        factor_grad = [
            np.bincount(inverse, entry_grad * other_terms)
            for other_terms in (sums[row_idx] - terms).T
        ]
        return (
            active_cols,
            weight_grad,
            np.column_stack(factor_grad) + _FACTOR_DECAY * self.factors[active_cols],
        )
