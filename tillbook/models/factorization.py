"""Factorization machines (Rendle, 2010), trained in a single pass over the data.

The model is linear in the features and their pairwise products. Its squared loss therefore
depends on the data only through the second moments of those terms, a matrix whose size is fixed by
the number of features. Spark aggregates that matrix once, and models of any rank are solved from
it, whereas gradient descent in MLlib's ``FMRegressor`` would scan the data on every iteration.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillbook.session import register_module_by_value

register_module_by_value(__name__)

_L2_PENALTY = 1e-3
_ALS_ITERATIONS = 30
# Terms are computed in chunks of rows small enough to fit in the CPU cache.
_CACHED_VALUES = 1 << 16


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. A feature pair's weight is the dot product of their rows in ``factors``."""

    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def slopes(self, rows: np.ndarray) -> np.ndarray:
        """Return the gradient of the prediction for each row of a rows-by-features matrix."""
        pair_weights = self.factors @ self.factors.T
        np.fill_diagonal(pair_weights, 0.0)
        return rows @ pair_weights + self.weights

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return predictions for a rows-by-features matrix."""
        # Each pair appears in the gradients of both features, so double the linear part and halve.
        return (
            self.intercept
            + np.einsum("ij,ij->i", rows, self.slopes(rows) + self.weights) / 2
        )

    def changes(self, rows: np.ndarray, deltas: np.ndarray) -> np.ndarray:
        """Return the change in prediction when each value alone is perturbed by its delta."""
        return self.slopes(rows) * deltas


def build_pairwise_terms(rows: np.ndarray) -> np.ndarray:
    """Expand a rows-by-features matrix into intercept, linear and pairwise interaction terms."""
    first, second = np.triu_indices(rows.shape[1], k=1)
    return np.vstack([np.ones(len(rows)), rows.T, rows.T[first] * rows.T[second]]).T


def compute_second_moments(
    rows: DataFrame,
    inputs: Sequence[Column],
    target: Column,
    build_terms: Callable[[np.ndarray], np.ndarray] = build_pairwise_terms,
) -> np.ndarray:
    """Compute the Gram matrix of the expanded inputs, with the target appended as the last term."""

    def build_terms_with_target(values: np.ndarray) -> np.ndarray:
        return np.vstack([build_terms(values[:, :-1]).T, values[:, -1]]).T

    return compute_gram_matrix(rows, [*inputs, target], build_terms_with_target)


def compute_gram_matrix(
    rows: DataFrame,
    columns: Sequence[Column],
    build_terms: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute ``X.T @ X`` over all rows, where ``X`` is ``build_terms`` applied to ``columns``."""
    num_terms = build_terms(np.zeros((1, len(columns)))).size
    chunk_size = max(_CACHED_VALUES // num_terms, 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_terms, num_terms))
        for batch in batches:
            matrix = np.array([column.to_numpy() for column in batch.columns]).T
            for start in range(0, len(matrix), chunk_size):
                values = build_terms(matrix[start : start + chunk_size])
                sums += values.T @ values
        yield pa.record_batch({"term": np.arange(num_terms), "sums": list(sums)})

    totals = (
        rows.select(*(column.alias(f"x{i}") for i, column in enumerate(columns)))
        .mapInArrow(aggregate_partition, "term bigint, sums array<double>")
        .groupBy("term")
        .agg(Summarizer.sum(array_to_vector(col("sums"))))
    )
    gram = np.zeros((num_terms, num_terms))
    for term, sums in totals.collect():
        gram[term] = sums.toArray()
    return gram


def solve_als(
    moments: np.ndarray, features: int, rank: int, seed: int
) -> FactorizationMachine:
    """Fit a model to the output of :func:`compute_second_moments` by alternating least squares.

    Uses L2 (ridge) regularization and a seeded random initialization.
    """
    means = moments / max(moments[0, 0], 1.0)
    linear = slice(0, features + 1)
    rest = slice(features + 1, None)
    # The linear part has a closed-form solution for any pair weights, so eliminate it up front.
    linear_coefs = np.linalg.solve(
        means[linear, linear] + _L2_PENALTY * np.eye(features + 1), means[linear, rest]
    )
    schur_complement = means[rest, rest] - means[rest, linear] @ linear_coefs
    gram = schur_complement[:-1, :-1]
    target = schur_complement[:-1, -1]

    first, second = np.triu_indices(features, k=1)
    factors = np.random.default_rng(seed).normal(scale=0.03, size=(features, rank))
    pair_weights = (factors[first] * factors[second]).sum(axis=1)
    for feature in list(range(features)) * _ALS_ITERATIONS:
        pairs = np.flatnonzero((first == feature) | (second == feature))
        other_factors = factors[first[pairs] + second[pairs] - feature]
        pair_weights[pairs] = 0.0
        # Very large labels inflate the factors until the L2 penalty is lost to rounding, so this
        # system can be singular.
        factors[feature], *_ = np.linalg.lstsq(
            other_factors.T @ gram[np.ix_(pairs, pairs)] @ other_factors
            + _L2_PENALTY * np.eye(rank),
            other_factors.T @ (target[pairs] - gram[pairs] @ pair_weights),
        )
        pair_weights[pairs] = other_factors @ factors[feature]

    intercept, *weights = linear_coefs[:, -1] - linear_coefs[:, :-1] @ pair_weights
    return FactorizationMachine(float(intercept), np.array(weights), factors)
