"""Codebooks for an inverted multi-index: each half of a vector has its own centroids, and a cell is a centroid pair."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 10
_DISTANCE_BATCH_SIZE = 2**20


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect the ranking of centroids."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, len(points) * len(centroids) // _DISTANCE_BATCH_SIZE + 1
    )
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_centroids(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run a few k-means iterations from the first distinct points. Centroid quality affects speed, not correctness."""
    centroids = np.array(
        list({point.tobytes(): point for point in points}.values())[:num_centroids]
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids = sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
    return centroids


@dataclass(frozen=True)
class Codebooks:
    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        return cls(
            *(
                _fit_centroids(subvectors, num_centroids)
                for subvectors in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.front) * len(self.back)

    def _distances(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        return map(
            _squared_distances,
            np.array_split(vectors, 2, axis=-1),
            (self.front, self.back),
        )

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        front_codes, back_codes = map(
            _assign_nearest_centroids,
            np.array_split(vectors, 2, axis=1),
            (self.front, self.back),
        )
        return front_codes * len(self.back) + back_codes

    def nearest_cells(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells by ascending total distance (multi-sequence algorithm, Babenko and Lempitsky, 2012)."""
        front, back = (
            sorted(zip(dists.tolist(), range(len(dists)), strict=True))
            for dists in self._distances(query)
        )
        frontier = [(front[0][0] + back[0][0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield front[row][1] * len(back) + back[column][1]
            if column + 1 < len(back):
                heapq.heappush(
                    frontier, (front[row][0] + back[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(front):
                heapq.heappush(frontier, (front[row + 1][0] + back[0][0], row + 1, 0))
