"""Test the accuracy and memory use of network predictions and per-feature perturbations."""

import tracemalloc
from dataclasses import replace

import numpy as np

from tillbook.models.network import RandomNetwork


def test_perturbation_effects_are_exact_with_bounded_memory():
    rng = np.random.default_rng(0)
    network = replace(
        RandomNetwork.untrained(3, 256, seed=0), weights=rng.normal(size=260)
    )
    x, deltas = rng.normal(size=(2, 5000, 3))
    tracemalloc.start()
    effects = network.changes(x, deltas)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * 256 * len(x) / 2
    expected = [
        network.predict(x + deltas * mask) - network.predict(x) for mask in np.eye(3)
    ]
    np.testing.assert_allclose(effects.T, expected, atol=1e-9)


def test_predictions_are_exact_with_bounded_memory():
    rng = np.random.default_rng(0)
    network = replace(
        RandomNetwork.untrained(3, 256, seed=0), weights=rng.normal(size=260)
    )
    x = rng.normal(size=(5000, 3))
    tracemalloc.start()
    predictions = network.predict(x)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * 256 * len(x) / 2
    activations = np.maximum(x @ network.directions + network.offsets, 0)
    expected = np.column_stack([np.ones(len(x)), x, activations]) @ network.weights
    np.testing.assert_allclose(predictions, expected, atol=1e-9)
