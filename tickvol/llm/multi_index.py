"""Product quantiser for an inverted multi-index (Babenko and Lempitsky, 2012)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 15


@dataclass(frozen=True, eq=False)
class Quantiser:
    """Codebooks for the ``front`` and ``back`` vector halves. Each centroid pair defines a cell."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int) -> Quantiser:
        """Fit k-means on each half, initialised from the first rows of a pre-shuffled sample."""
        return cls(*(_k_means(half, centroids) for half in _split_halves(sample)))

    @property
    def n_cells(self) -> int:
        return len(self.front) * len(self.back)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest cell for each vector."""
        front_codes, back_codes = (
            distances.argmin(axis=1) for distances in self._distances(vectors)
        )
        return front_codes * len(self.back) + back_codes

    def traverse(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cell ids by ascending distance, using the multi-sequence algorithm.

        A cell's distance is the sum of its two centroid distances. The sorted front and back
        centroids form a grid, and the heap holds the next cell of each row reached so far.
        """
        front_dists, back_dists = (
            distances[0] for distances in self._distances(vector[None])
        )
        row_offsets = (front_dists.argsort(kind="stable") * len(self.back)).tolist()
        column_offsets = back_dists.argsort(kind="stable").tolist()
        front_sorted = np.sort(front_dists).tolist()
        back_sorted = np.sort(back_dists).tolist()
        heap = [(front_sorted[0] + back_sorted[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield row_offsets[row] + column_offsets[column]
            if column + 1 < len(back_sorted):
                heapq.heappush(
                    heap, (front_sorted[row] + back_sorted[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(front_sorted):
                heapq.heappush(
                    heap, (front_sorted[row + 1] + back_sorted[0], row + 1, 0)
                )

    def _distances(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        return map(_shifted_distances, _split_halves(vectors), (self.front, self.back))


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _shifted_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    unique_indices = np.unique(points, axis=0, return_index=True)[1]
    centroids = points[np.sort(unique_indices)[:n_clusters]]
    for _ in range(_LLOYD_STEPS):
        labels = _shifted_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
