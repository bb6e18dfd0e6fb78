"""Tests for fitting a factorization machine from a rank-deficient moment matrix."""

import numpy as np

from tillbook.models.factorization import build_pairwise_terms, solve_als


def test_predictions_are_finite_with_few_samples_and_extreme_labels():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        samples = rng.normal(size=(15, 18))
        labels = rng.normal(size=15)
        labels[:2] = 2e9, -2e9
        augmented_matrix = np.column_stack([build_pairwise_terms(samples), labels])
        model = solve_als(
            augmented_matrix.T @ augmented_matrix, features=18, rank=8, seed=42
        )
        assert np.isfinite(model.predict(samples)).all()
