"""Task-local K-means computations on a block of sparse vectors."""

import numpy as np

# Squared distances up to this threshold are floating-point error and are treated as zero.
DISTANCE_TOLERANCE = 1e-12


class VectorBlock:
    """A few thousand sparse vectors, given as flattened entries and per-vector ``lengths``.

    ``counts`` is the number of documents each vector represents, one by default.
    """

    def __init__(self, lengths, positions, weights, dimensions: int, counts=1.0):
        self.size = len(lengths)
        self._dimensions = dimensions
        self._owner = np.repeat(np.arange(self.size), lengths)
        self._positions = positions.astype(np.intp)
        self._weights = weights
        self._counts = np.ones(self.size) * counts
        self._norms = self._per_vector(weights * weights)
        self._counted_weights = weights * self._counts[self._owner]
        self._last_gaps: dict[bytes, np.ndarray] = {}

    @classmethod
    def of_dense(cls, vectors: np.ndarray, counts: np.ndarray) -> "VectorBlock":
        lengths = np.count_nonzero(vectors, axis=1)
        positions = vectors.nonzero()[1]
        return cls(lengths, positions, vectors[vectors != 0], vectors.shape[1], counts)

    def point(self, index: int) -> np.ndarray:
        """Return the vector at ``index`` as a dense array."""
        dense = np.zeros(self._dimensions)
        mask = self._owner == index
        dense[self._positions[mask]] = self._weights[mask]
        return dense

    def nearest(self, centroids) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest centroid and the squared distance to it.

        Cached distances are reused for centroids that are unchanged since the previous call.
        """
        cache, self._last_gaps = self._last_gaps, {}
        labels = np.zeros(self.size, np.intp)
        min_sq_dists = np.full(self.size, np.inf)
        for label, centroid in enumerate(centroids):
            key = centroid.tobytes()
            sq_dists = cache[key] if key in cache else self._squared_distances(centroid)
            self._last_gaps[key] = sq_dists
            labels = np.where(sq_dists < min_sq_dists, label, labels)
            min_sq_dists = np.minimum(sq_dists, min_sq_dists)
        return labels, min_sq_dists

    def totals(self, labels: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the document count and vector sum for each of the ``k`` clusters."""
        flat_indices = (labels * self._dimensions)[self._owner] + self._positions
        sums = np.bincount(
            flat_indices, self._counted_weights, k * self._dimensions
        ).astype(float)
        return np.bincount(labels, self._counts, k), sums.reshape(k, -1)

    def condense(
        self, k: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Cluster the block locally with k-means++ and return the cluster sizes and centroids.

        Returns fewer than ``k`` clusters if there are too few distinct vectors.
        """
        centroids, sampling_weights = [], self._counts
        while len(centroids) < k and sampling_weights.any():
            centroids.append(
                self.point(
                    rng.choice(self.size, p=sampling_weights / sampling_weights.sum())
                )
            )
            labels, sq_dists = self.nearest(centroids)
            sampling_weights = sq_dists * self._counts
        inertia = sampling_weights.sum()
        previous_inertia = np.inf
        while inertia < previous_inertia:
            sizes, sums = self.totals(labels, len(centroids))
            sizes, centroids = (
                sizes[sizes > 0],
                sums[sizes > 0] / sizes[sizes > 0, None],
            )
            labels, sq_dists = self.nearest(centroids)
            inertia, previous_inertia = (sq_dists * self._counts).sum(), inertia
        return sizes, centroids

    def _squared_distances(self, centroid: np.ndarray) -> np.ndarray:
        products = centroid.take(self._positions)
        products *= self._weights
        sq_dists = (
            self._norms - 2 * self._per_vector(products) + np.square(centroid).sum()
        )
        return np.where(sq_dists > DISTANCE_TOLERANCE, sq_dists, 0.0)

    def _per_vector(self, entries: np.ndarray) -> np.ndarray:
        return np.bincount(self._owner, entries, self.size)
