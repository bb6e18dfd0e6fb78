"""A random vector functional-link (RVFL) network (Pao et al., 1994).

The network has one random hidden layer and direct input-to-output links. Each hidden unit applies a
ReLU to a random projection of all features, so the layer can model interactions of any order,
whereas a factorization machine is limited to pairs. Only the output weights are learned, which
takes a single pass over the data.
"""

from dataclasses import dataclass, replace

import numpy as np

from tillbook.session import register_module_by_value

register_module_by_value(__name__)

_L2_PENALTY = 1e-3
# Rows per chunk, small enough for the hidden activations to fit in the CPU cache.
_CACHED_ROWS = 128


@dataclass(frozen=True)
class RandomNetwork:
    """An RVFL network with ``weights`` ordered as intercept, inputs, then hidden units."""

    directions: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, feature_count: int, units: int, seed: int) -> "RandomNetwork":
        rng = np.random.default_rng(seed)
        directions = rng.normal(scale=feature_count**-0.5, size=(feature_count, units))
        return cls(
            directions, rng.normal(size=units), np.zeros(1 + feature_count + units)
        )

    def terms(self, features: np.ndarray) -> np.ndarray:
        """Build the output layer's design matrix from an array of shape (rows, features)."""
        terms = np.empty((len(self.weights), len(features)))
        constant, direct, hidden = np.split(terms, [1, 1 + features.shape[1]])
        constant[:], direct[:] = 1, features.T
        np.matmul(self.directions.T, direct, out=hidden)
        hidden += self.offsets[:, None]
        np.maximum(hidden, 0, out=hidden)
        return terms.T

    def fitted(self, moments: np.ndarray) -> "RandomNetwork":
        """Return a copy fitted by ridge regression on second moments of the terms and target."""
        means = moments / max(moments[0, 0], 1.0)
        gram = means[:-1, :-1] + _L2_PENALTY * np.eye(len(self.weights))
        return replace(self, weights=np.linalg.solve(gram, means[:-1, -1]))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return predictions for an array of shape (rows, features)."""
        chunks = np.split(features, range(_CACHED_ROWS, len(features), _CACHED_ROWS))
        return np.concatenate([self.terms(chunk) @ self.weights for chunk in chunks])

    def changes(self, features: np.ndarray, deltas: np.ndarray) -> np.ndarray:
        """Return the change in output from perturbing each feature by its delta, one at a time."""
        bounds = range(_CACHED_ROWS, len(features), _CACHED_ROWS)
        return np.vstack(
            list(
                map(self._changes, np.split(features, bounds), np.split(deltas, bounds))
            )
        )

    def _changes(self, features: np.ndarray, deltas: np.ndarray) -> np.ndarray:
        direct_weights, hidden_weights = np.split(self.weights[1:], [features.shape[1]])
        preactivations = features @ self.directions + self.offsets
        changes = (
            deltas * direct_weights
            - (np.maximum(preactivations, 0) @ hidden_weights)[:, None]
        )
        perturbed = np.empty_like(preactivations)
        for feature, direction in enumerate(self.directions):
            np.multiply.outer(deltas[:, feature], direction, out=perturbed)
            perturbed += preactivations
            changes[:, feature] += (
                np.maximum(perturbed, 0, out=perturbed) @ hidden_weights
            )
        return np.where(deltas == 0, 0.0, changes)
