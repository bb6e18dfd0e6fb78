"""Overlapping clusters of unit vectors, fitted on a sample."""

import math
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 12
_SAMPLES_PER_CENTROID = 4
_BATCH_SIZE = 512


@dataclass(frozen=True)
class Clusters:
    """A residual quantizer: each cluster centroid is a ``coarse`` centroid plus a ``fine`` one.

    This represents millions of clusters with only thousands of vectors. ``crowds`` holds the
    centroids of dense groups that would cause shard skew. By the triangle inequality, all vectors
    within half the threshold angle of such a centroid are near-duplicates of each other.
    """

    coarse: np.ndarray
    fine: np.ndarray
    crowds: np.ndarray
    crowd_cosine: float

    def __len__(self) -> int:
        return len(self.coarse) * len(self.fine)

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of each vector's ``k`` nearest clusters, in ascending id order."""
        return np.vstack(
            [self._nearest(batch, k) for batch in _split_into_batches(vectors)]
        )

    def crowd_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's dense group, or -1 if it has none."""
        in_group = vectors @ self.crowds.T >= self.crowd_cosine
        return np.column_stack([~in_group.any(axis=1), in_group]).argmax(axis=1) - 1

    def share_together(self, vectors: np.ndarray, cosine: float, k: int) -> float:
        """Estimate recall: how often a vector shares a cluster with a random one at ``cosine``."""
        orthogonal = np.random.default_rng(0).normal(size=vectors.shape)
        orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
        )
        neighbours = cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
        clusters = self.nearest(vectors, k)
        neighbour_clusters = self.nearest(neighbours, k)
        return float(
            (clusters[:, :, None] == neighbour_clusters[:, None, :])
            .any(axis=(1, 2))
            .mean()
        )

    def _nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        coarse_ids = np.argsort(_squared_distances(vectors, self.coarse), axis=1)[:, :k]
        distances = _squared_distances(
            vectors[:, None] - self.coarse[coarse_ids], self.fine
        )
        count = min(k, distances[0].size)
        top_k = np.argpartition(distances.reshape(len(vectors), -1), count - 1, axis=1)[
            :, :count
        ]
        coarse_ranks, fine_ids = np.divmod(top_k, len(self.fine))
        return np.sort(
            np.take_along_axis(coarse_ids, coarse_ranks, axis=1) * len(self.fine)
            + fine_ids,
            axis=1,
        )


def fit_clusters(
    sample: np.ndarray, num_clusters: int, dense_fraction: float, min_cosine: float
) -> Clusters:
    """Fit about ``num_clusters`` clusters and find dense groups of near-duplicates.

    A group is dense if it contains at least ``dense_fraction`` of the sample. Clusters are fitted
    on one representative per near-duplicate group. Otherwise a large group would attract many
    centroids and be split across their clusters.
    """
    leaders = np.concatenate(
        [
            (b @ sample.T >= min_cosine).argmax(axis=1)
            for b in _split_into_batches(sample)
        ]
    )
    unique_leaders, group_sizes = np.unique(leaders, return_counts=True)
    dense_leaders = unique_leaders[group_sizes >= max(dense_fraction * len(sample), 2)]
    dense_centroids = np.array(
        [sample[leaders == leader].mean(axis=0) for leader in dense_leaders]
    )
    dense_centroids = dense_centroids.reshape(-1, sample.shape[1])
    dense_centroids /= np.linalg.norm(dense_centroids, axis=1, keepdims=True)

    points = sample[unique_leaders]
    max_centroids = max(len(unique_leaders) // _SAMPLES_PER_CENTROID, 1)
    coarse, labels = _k_means(
        points, min(math.ceil(math.sqrt(num_clusters)), max_centroids)
    )
    fine, _ = _k_means(
        points - coarse[labels],
        min(math.ceil(num_clusters / len(coarse)), max_centroids),
    )
    return Clusters(
        coarse, fine, dense_centroids, math.sqrt((1 + min_cosine) / 2) + 1e-12
    )


def _k_means(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    centroids = points[np.random.default_rng(k).choice(len(points), k, replace=False)]
    for _ in range(_ITERATIONS):
        nearest = [
            _squared_distances(batch, centroids).argmin(axis=1)
            for batch in _split_into_batches(points)
        ]
        labels = np.concatenate(nearest)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        sizes = np.bincount(labels, minlength=k)[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids, labels


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=-1, keepdims=True) + (centroids**2).sum(axis=1)
    return squared_norms - 2 * points @ centroids.T


def _split_into_batches(vectors: np.ndarray) -> list[np.ndarray]:
    return [vectors[i : i + _BATCH_SIZE] for i in range(0, len(vectors), _BATCH_SIZE)]
