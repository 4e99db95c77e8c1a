"""Task-local codebooks for an inverted multi-index (Babenko and Lempitsky 2012)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 12
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class Codebooks:
    """Two equal-sized codebooks, one per vector half. A cell pairs one centroid from each."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, num_centroids: int) -> "Codebooks":
        """Run k-means on each half of the vectors, which must already be in random order."""
        return cls(
            *(
                _k_means(half, num_centroids)
                for half in np.array_split(vectors, 2, axis=1)
            )
        )

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id, determined by the nearest centroid to each half."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cell ids by increasing total centroid distance (negative inner product) to a query.

        Both codebooks are sorted by distance and a heap tracks the frontier of centroid pairs, so
        cells are evaluated lazily as they are consumed.
        """
        first, second = np.array_split(query, 2)
        distances = -(self.first @ first), -(self.second @ second)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_dists, column_dists = (np.sort(half).tolist() for half in distances)
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0)
                )


def top_k_by_inner_product(
    query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and scores of the top ``k`` inner products, breaking ties by lowest id.

    Every row uses the same summation order, so identical vectors tie exactly regardless of position.
    """
    scores = np.einsum("ij,j->i", vectors, query)
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    indices = indices[np.lexsort([ids[indices], -scores[indices]])[:k]]
    return indices, scores[indices]


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    # Initialize from distinct points so that a frequent point does not seed multiple centroids.
    _, unique_indices = np.unique(points, axis=0, return_index=True)
    centroids = points[np.resize(np.sort(unique_indices), num_centroids)]
    for _ in range(_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=num_centroids)[:, None]
        np.add.at(sums, labels, points)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )
