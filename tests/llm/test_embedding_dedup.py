"""Tests for near-duplicate embedding search, checked against brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.llm.corpora import reference_connected_components, create_corpus_df
from tests.support import collect_sorted_rows
from tillbook.llm.embedding_dedup import (
    GraphSearchConfig,
    _fit_clusters_and_overlap,
    find_near_duplicates,
)
from tillbook.llm.vector_graph import build_graph, range_search, robust_prune

# With min_together=0, only the recall audit can widen this search.
NARROW_SEARCH_CONFIG = GraphSearchConfig(
    shard_nodes=60, overlap=1, min_together=0, beam=4
)


def normalize_vectors(vectors):
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def perturb_vectors(rng, vectors, noise):
    return normalize_vectors(
        vectors + noise * normalize_vectors(rng.normal(size=vectors.shape))
    )


def create_embeddings_df(spark, rows):
    return create_corpus_df(spark, "embeddings", "vec_id embedding", rows)


def find_duplicates_brute_force(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return adjacency.sum(axis=1) - 1, np.array(list(roots.values()))


def assert_close_to_brute_force(spark, vectors, config):
    result = find_near_duplicates(
        create_embeddings_df(spark, enumerate(vectors.tolist())), config
    )
    ids, degrees, components, is_kept = np.array(collect_sorted_rows(result.vectors)).T
    true_degrees, true_components = find_duplicates_brute_force(vectors)
    assert (degrees <= true_degrees).all() and (
        true_components[components] == true_components
    ).all()
    assert (is_kept == (ids == components)).all()
    assert (components == true_components).mean() >= 0.95
    # The recall audit queries each distinct vector once and excludes its exact duplicates.
    _, query_indices, copy_counts = np.unique(
        vectors, axis=0, return_index=True, return_counts=True
    )
    actual_counts, expected_counts = degrees[query_indices] - (
        copy_counts - 1
    ), true_degrees[query_indices] - (copy_counts - 1)
    actual_counts, expected_counts = (
        actual_counts[expected_counts > 0],
        expected_counts[expected_counts > 0],
    )
    buckets = np.log10(expected_counts).astype(int)
    groups = [
        (actual_counts[buckets == bucket], expected_counts[buckets == bucket])
        for bucket in set(buckets)
    ]
    recalls = [
        min((actual / expected).mean(), actual.sum() / expected.sum())
        for actual, expected in groups
    ]
    assert result.recall == pytest.approx(min(recalls))
    assert result.recall >= 0.95


def test_finds_pairs_exact_duplicates_and_loose_and_dense_clusters(shuffling_spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(500, 32)))
    groups = [
        (base_vectors[:150], 0.4),
        (base_vectors[[200] * 500], 0.1),
        (base_vectors[[201] * 250], 0.33),
    ]
    vectors = np.vstack(
        [
            base_vectors,
            base_vectors[[3] * 20],
            2 * base_vectors[:9],
            *(perturb_vectors(rng, *g) for g in groups),
        ]
    )
    small_shard_config = GraphSearchConfig(shard_nodes=200)
    assert_close_to_brute_force(
        shuffling_spark, rng.permutation(vectors), small_shard_config
    )


def test_audit_widens_search_when_recall_is_low(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(400, 32)))
    assert_close_to_brute_force(
        spark,
        np.vstack([base_vectors, perturb_vectors(rng, base_vectors, 0.42)]),
        NARROW_SEARCH_CONFIG,
    )


def test_audit_detects_missed_pairs_despite_dense_cluster(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_vectors(rng.normal(size=(500, 32)))
    vectors = np.vstack(
        [
            perturb_vectors(rng, base_vectors[:50], 0.42),
            base_vectors,
            perturb_vectors(rng, base_vectors[[99] * 1400], 0.1),
        ]
    )
    result = find_near_duplicates(
        create_embeddings_df(spark, enumerate(vectors.tolist())), NARROW_SEARCH_CONFIG
    )
    degrees = [
        n_links
        for _, n_links in collect_sorted_rows(result.vectors, "vec_id", "n_links")
    ]
    assert sum(degrees[:50]) >= 0.95 * 50


def test_overlap_scales_with_cluster_count_independently_of_audit(spark):
    rng = np.random.default_rng(4)
    base_vectors = normalize_vectors(rng.normal(size=(1000, 32)))
    vectors = np.vstack([perturb_vectors(rng, base_vectors[:200], 0.4), base_vectors])
    no_min_recall_config = GraphSearchConfig(shard_nodes=100, overlap=1, min_recall=0)
    result = find_near_duplicates(
        create_embeddings_df(spark, enumerate(vectors.tolist())), no_min_recall_config
    )
    total_degree = sum(
        n_links for (n_links,) in collect_sorted_rows(result.vectors, "n_links")
    )
    assert total_degree >= 0.9 * find_duplicates_brute_force(vectors)[0].sum() > 300


def test_fitted_overlap_generalizes_to_held_out_vectors():
    sample, held_out = np.split(
        normalize_vectors(np.random.default_rng(5).normal(size=(4000, 32))), 2
    )
    small_sample_config = GraphSearchConfig(fit_sample=1000, audit_sample=1000)
    clusters, fitted_config = _fit_clusters_and_overlap(
        sample, 5_000_000, small_sample_config
    )
    assert (
        clusters.share_together(
            held_out, fitted_config.min_cosine, fitted_config.overlap
        )
        >= 0.88
    )


def test_invalid_vectors_have_no_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
        (21, [0.0, 1.0]),
    ]
    rows += [(31, [1e-30, 0.0]), (30, [3e38, 1e38]), (30, [3e38, 1e38])]
    singletons = [(n, 0, n, True) for n in (*range(12), 20, 21)]
    duplicates = [(30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)]
    actual = collect_sorted_rows(
        find_near_duplicates(create_embeddings_df(spark, rows)).vectors
    )
    assert actual == [*singletons, *duplicates, (None, 0, None, True)]


def test_empty_input_returns_no_rows(spark):
    result = find_near_duplicates(create_embeddings_df(spark, []))
    assert result.vectors.isEmpty() and result.recall == 1


def test_robust_prune_drops_neighbour_reachable_via_closer_one():
    angles = np.radians([0, 10, 20, -30])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        vectors, np.array([0]), np.array([[3, 2, 1, 1, 0]]), degree=3
    )
    assert neighbours.tolist() == [[1, 3, 0]]


def test_range_search_from_medoid_finds_neighbours_of_unindexed_queries():
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.normal(size=(1500, 16)))
    neighbours = range_search(
        vectors,
        build_graph(vectors, 16, 16),
        perturb_vectors(rng, vectors, 0.3),
        0.9,
        16,
    )
    assert np.mean([n in nodes for n, nodes in enumerate(neighbours)]) > 0.95
