"""K-means clustering of item vectors, with score estimates for adaptive probing.

Each task clusters its items into the *cells* of an inverted file (IVF) index (Sivic and Zisserman,
2003). A cell's centroid and spread give an estimate of how many of its items outscore a query's current
matches. The query probes the best cells until few matches are expected in the remaining ones.
"""

from __future__ import annotations

from math import ceil, pi, sqrt

import numpy as np

KMEANS_ITERATIONS = 4
MAX_AFFINITIES_IN_MEMORY = 2_000_000

# Queries per batch when estimating match counts, which allocates many temporary arrays.
ESTIMATE_BATCH_SIZE = 128


class KMeansCells:
    """K-means clustering of all input vectors. ``of_item`` holds each vector's zero-based cell index."""

    def __init__(self, vectors: np.ndarray):
        self.means = np.random.default_rng(0).permutation(vectors)[
            : ceil(2 * sqrt(len(vectors)))
        ]
        for _ in range(KMEANS_ITERATIONS):
            assignments = _nearest_centroids(vectors, self.means)
            _, self.of_item, self.sizes = np.unique(
                assignments, return_inverse=True, return_counts=True
            )
            self.means = np.stack(
                [
                    np.bincount(self.of_item, factor) / self.sizes
                    for factor in vectors.T
                ],
                1,
            )
        residuals = vectors - self.means[self.of_item]
        squared_distances = np.square(residuals).sum(axis=1)
        self._scatters = np.sqrt(
            np.bincount(self.of_item, squared_distances) / self.sizes
        )
        self._shape = residuals.T @ residuals / (squared_distances.sum() or 1)

    def forecast(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the mean and standard deviation of each query's scores in each cell."""
        projected_stds = np.sqrt(
            np.abs(((queries @ self._shape) * queries).sum(axis=1))
        )
        return queries @ self.means.T, np.maximum(
            np.outer(projected_stds, self._scatters), 1e-100
        )

    def expected_above(
        self, thresholds: np.ndarray, means: np.ndarray, stds: np.ndarray
    ) -> np.ndarray:
        """Estimate how many items in each cell score above each query's threshold."""
        expected_counts = np.empty_like(means)
        for start in range(0, len(thresholds), ESTIMATE_BATCH_SIZE):
            batch = slice(start, start + ESTIMATE_BATCH_SIZE)
            expected_counts[batch] = self.sizes * _normal_cdf(
                (means[batch] - thresholds[batch, None]) / stds[batch]
            )
        return expected_counts


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF using the formula of Page (1977)."""
    z = z.clip(-9, 9)
    return (1 + np.tanh(sqrt(2 / pi) * z * (1 + 0.044715 * z * z))) / 2


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        vectors, ceil(len(vectors) * len(centroids) / MAX_AFFINITIES_IN_MEMORY)
    )
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )
