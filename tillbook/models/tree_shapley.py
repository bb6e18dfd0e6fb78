"""Exact Shapley values for tree models, computed on Arrow batches.

This follows path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018): when a feature is unknown, the
tree averages both branches, weighted by training row count. Each leaf contributes its value times
one factor per feature on its path. For an unknown feature, the factor is the fraction of training
rows that satisfy its condition; for a known feature, it is 1 if the row satisfies the condition and
0 otherwise. The Shapley values of this product are simple integrals (Owen, 1972) that depend only
on which conditions hold, so they are precomputed in lookup tables. Adjacent leaves share most of
their splits and can share a table, so only a few lookups are needed per row and tree.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillbook.session import register_module_by_value

register_module_by_value(__name__)

# A path condition on one feature: (exclusive lower, inclusive upper, fraction of training rows).
Test = tuple[float, float, float]
_UNBOUNDED_CONDITION: Test = (-np.inf, np.inf, 1.0)
# A feature index and its threshold.
Split = tuple[int, float]
# Splits and one row of contributions per outcome bitmask. Bit ``s`` is set if above split ``s``.
Lookup = tuple[list[Split], np.ndarray]
_SPLITS_PER_LOOKUP = 9
# Per-task size limit for tables cached across batches. Tables that do not fit are recomputed.
_KEPT_BYTES = 64 << 20


@dataclass(frozen=True)
class Tree:
    """A tree stored as leaf paths of shape (leaves, steps), padded with always-true conditions."""

    values: np.ndarray
    features: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: Mapping[int, Any], weight: float) -> "Tree":
        """Build a tree from ``BoostedTrees.nodes`` rows keyed by node id, with the root at 0."""
        leaves = list(_iter_leaf_paths(nodes, nodes[0], {}))
        steps = max(1, *(len(conditions) for _, conditions in leaves))
        features = np.zeros((len(leaves), steps), dtype=np.intp)
        bounds = np.tile(_UNBOUNDED_CONDITION, (len(leaves), steps, 1))
        for leaf, (_, conditions) in enumerate(leaves):
            for step, (feature, condition) in enumerate(conditions.items()):
                features[leaf, step], bounds[leaf, step] = feature, condition
        values = weight * np.array([value for value, _ in leaves])
        return cls(values, features, *bounds.transpose(2, 0, 1))

    @property
    def expected_value(self) -> float:
        """The tree's mean output over its training rows."""
        return float(self.values @ self.shares.prod(axis=1))

    def lookups(self, feature_count: int) -> Iterator[Lookup]:
        """Yield lookup tables whose matching entries sum to a row's feature contributions."""
        leaf_tables = self._tables(feature_count)
        for leaves, splits in self._neighbours():
            outcomes = np.arange(1 << len(splits))
            is_above = {
                split: (outcomes >> bit) & 1 for bit, split in enumerate(splits)
            }
            table = np.zeros((len(outcomes), feature_count))
            for leaf in leaves:
                masks = (
                    is_above.get(lower, 1) & (1 - is_above.get(upper, 0))
                    for lower, upper in self._bounds(leaf)
                )
                table += leaf_tables[leaf][
                    sum(mask << step for step, mask in enumerate(masks))
                ]
            yield splits, table

    def _bounds(self, leaf: int) -> list[tuple[Split, Split]]:
        steps = zip(
            *(array[leaf].tolist() for array in (self.features, self.above, self.up_to))
        )
        return [((feature, lower), (feature, upper)) for feature, lower, upper in steps]

    def _neighbours(self) -> Iterator[tuple[list[int], list[Split]]]:
        """Yield groups of adjacent leaves that fit in one lookup table, with their splits."""
        leaves, splits = [], set()
        for leaf in range(len(self.values)):
            leaf_splits = {
                split
                for step in self._bounds(leaf)
                for split in step
                if abs(split[1]) < np.inf
            }
            if leaves and len(splits | leaf_splits) > _SPLITS_PER_LOOKUP:
                yield leaves, sorted(splits)
                leaves, splits = [], set()
            leaves.append(leaf)
            splits |= leaf_splits
        yield leaves, sorted(splits)

    def _tables(self, feature_count: int) -> np.ndarray:
        """Return contributions of shape (leaves, outcomes, features).

        Bit ``s`` of an outcome is set if the condition at step ``s`` is satisfied.
        """
        steps = self.features.shape[1]
        satisfied = (np.arange(1 << steps)[:, None] >> np.arange(steps)) & 1
        fractions = self.shares[:, None, :]
        deltas = satisfied - fractions
        # The integrand is a polynomial of degree below ``steps``, so this quadrature is exact.
        points, weights = np.polynomial.legendre.leggauss((steps + 1) // 2)
        integral = np.zeros_like(deltas)
        for point, weight in zip((points + 1) / 2, weights / 2):
            factors = fractions + point * deltas
            integral += weight * factors.prod(axis=2, keepdims=True) / factors
        step_contributions = self.values[:, None, None] * deltas * integral
        return step_contributions @ np.eye(feature_count)[self.features]


def make_shapley_udf(trees: Sequence[Tree]) -> Callable[..., Column]:
    """Create a UDF that maps all feature columns to their Shapley values, summed over ``trees``."""
    cache: list[list[Lookup]] = []

    def iter_lookups(feature_count: int) -> Iterator[Lookup]:
        total_bytes = 0
        for index, tree in enumerate(trees):
            tree_lookups = (
                cache[index]
                if index < len(cache)
                else list(tree.lookups(feature_count))
            )
            total_bytes += sum(table.nbytes for _, table in tree_lookups)
            if index == len(cache) and total_bytes <= _KEPT_BYTES:
                cache.append(tree_lookups)
            yield from tree_lookups

    @arrow_udf("array<double>")
    def tree_shapley(*features: pa.Array) -> pa.Array:
        columns = np.array([feature.to_numpy() for feature in features])
        values = _lookup_contributions(iter_lookups(len(columns)), columns).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(columns)), values
        )

    return tree_shapley


def _lookup_contributions(lookups: Iterator[Lookup], columns: np.ndarray) -> np.ndarray:
    """Return contributions of shape (rows, features) for ``columns`` of shape (features, rows)."""
    contributions = np.zeros(columns.T.shape)
    buffer = np.empty(columns.T.shape)
    for splits, table in lookups:
        outcomes = np.zeros(len(buffer), np.min_scalar_type(len(table) - 1))
        for feature, threshold in reversed(splits):
            outcomes += outcomes
            outcomes += columns[feature] > threshold
        # Outcomes are always in range. "clip" avoids the extra copy that ``take`` makes by default.
        contributions += table.take(outcomes, axis=0, out=buffer, mode="clip")
    return contributions


def _iter_leaf_paths(
    nodes: Mapping[int, Any], node: Any, conditions: dict[int, Test]
) -> Iterator[tuple[float, dict[int, Test]]]:
    """Yield each leaf value under ``node`` with its path merged into one condition per feature."""
    if node.left < 0:
        yield node.value, conditions
        return
    lower, upper, fraction = conditions.get(node.feature, _UNBOUNDED_CONDITION)
    branches = (
        (nodes[node.left], lower, min(upper, node.threshold)),
        (nodes[node.right], max(lower, node.threshold), upper),
    )
    for child, *bounds in branches:
        child_condition = (*bounds, fraction * child.rows / node.rows)
        yield from _iter_leaf_paths(
            nodes, child, conditions | {node.feature: child_condition}
        )
