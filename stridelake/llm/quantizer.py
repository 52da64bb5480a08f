"""Product quantization with one codebook per vector half; each centroid pair defines a cell."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_LLOYD_STEPS = 12


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.square(vectors).sum(axis=1)[:, None] + np.square(centroids).sum(
        axis=1
    )
    return squared_norms - 2 * vectors @ centroids.T


def _halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _k_means(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = vectors[
        np.random.default_rng(0).permutation(len(vectors))[:num_clusters]
    ]
    for _ in range(_LLOYD_STEPS):
        assignments = _squared_distances(vectors, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, vectors)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


@dataclass(frozen=True)
class Quantizer:
    """Product quantizer over two subspaces.

    Cell ``i * side + j`` contains the vectors whose halves are nearest to centroids i and j.
    """

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, side: int) -> "Quantizer":
        return cls(tuple(_k_means(subvectors, side) for subvectors in _halves(sample)))

    @property
    def side(self) -> int:
        return len(self.codebooks[0])

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        row_codes, col_codes = (
            distances.argmin(axis=1) for distances in self._to_centroids(vectors)
        )
        return row_codes * self.side + col_codes

    def cell_distances(self, vector: np.ndarray) -> np.ndarray:
        """Return the squared distance to each cell's centroids, summed over both subvectors."""
        return np.add.outer(*self._to_centroids(vector[None])).ravel()

    def nearest_cells(self, vector: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells by ascending ``cell_distances`` (the multi-sequence algorithm).

        With each codebook sorted by distance, a centroid pair is never closer than its predecessor
        in the grid, so the heap only needs to hold the frontier.
        """
        row_dists, col_dists = (
            distances[0] for distances in self._to_centroids(vector[None])
        )
        rows = np.argsort(row_dists)
        columns = np.argsort(col_dists)
        row_dists = row_dists[rows].tolist()
        col_dists = col_dists[columns].tolist()
        side = self.side
        rows = (rows * side).tolist()
        columns = columns.tolist()
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] + columns[j]
            if j + 1 < side:
                heapq.heappush(frontier, (row_dists[i] + col_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < side:
                heapq.heappush(frontier, (row_dists[i + 1] + col_dists[0], i + 1, 0))

    def _to_centroids(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _squared_distances(*pair) for pair in zip(_halves(vectors), self.codebooks)
        ]
