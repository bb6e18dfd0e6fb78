"""Test the lookup tables used to compute Shapley values for trees."""

from types import SimpleNamespace

import numpy as np
import pytest

from tests.test_members import brute_force_shapley_values
from tillbook.models import tree_shapley
from tillbook.models.tree_shapley import Tree, make_shapley_udf


def build_full_tree(depth, seed):
    rng = np.random.default_rng(seed)
    num_splits = 2**depth - 1
    nodes = {}
    for index in reversed(range(2 * num_splits + 1)):
        left, right = (2 * index + 1, 2 * index + 2) if index < num_splits else (-1, -1)
        row_count = (
            nodes[left].rows + nodes[right].rows
            if index < num_splits
            else rng.integers(1, 9)
        )
        split = {"feature": int(rng.integers(4)), "threshold": rng.normal()}
        nodes[index] = SimpleNamespace(
            left=left, right=right, rows=row_count, value=index % 7, **split
        )
    return nodes


def test_32_leaf_tree_needs_at_most_four_lookup_tables():
    lookups = list(Tree.from_nodes(build_full_tree(5, 0), 1.0).lookups(4))
    assert len(lookups) <= 4 and all(len(table) <= 512 for _, table in lookups)


@pytest.mark.parametrize("kept_bytes", [0, 100_000])
def test_shapley_values_are_exact_regardless_of_cache_size(
    spark, monkeypatch, settings, kept_bytes
):
    monkeypatch.setattr(tree_shapley, "_KEPT_BYTES", kept_bytes)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    forest = [build_full_tree(depth, depth) for depth in (0, 5, 7, 1)]
    features = np.random.default_rng(0).normal(size=(20, 4))
    features[0] = forest[1][0].threshold
    shapley_col = make_shapley_udf([Tree.from_nodes(nodes, 0.5) for nodes in forest])(
        *"abcd"
    )
    actual_df = (
        spark.createDataFrame(features.tolist(), list("abcd"))
        .coalesce(1)
        .select(shapley_col)
    )
    expected = [
        sum(brute_force_shapley_values(nodes, row) for nodes in forest) / 2
        for row in features
    ]
    np.testing.assert_allclose(
        [row[0] for row in actual_df.collect()], expected, atol=1e-12
    )
