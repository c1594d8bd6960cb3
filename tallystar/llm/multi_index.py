"""An inverted multi-index over unit vectors (Babenko and Lempitsky, CVPR 2012).

Vectors are split into two halves, each with its own codebook, and a pair of centroids defines a
cell. Two codebooks of K centroids give K * K cells with only 2 * K distance computations per vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

_KMEANS_ITERATIONS = 12
_ROWS_PER_CHUNK = 1024
_CALIBRATION_PAIRS = 4000


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _split_into_chunks(
    rows: np.ndarray, size: int = _ROWS_PER_CHUNK
) -> list[np.ndarray]:
    return np.split(rows, range(size, len(rows), size))


def _train_codebook(
    points: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.permutation(points)[:size]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.hstack(
            [
                _relative_squared_distances(chunk, centroids).argmin(1)
                for chunk in _split_into_chunks(points)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        np.divide(sums, counts[:, None], out=centroids, where=counts[:, None] > 0)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """The codebooks for the first and second halves of the vector dimensions."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, centroids: int, rng: np.random.Generator
    ) -> MultiIndex:
        return cls(
            *(
                _train_codebook(half, centroids, rng)
                for half in np.array_split(sample, 2, 1)
            )
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one cell per vector at each step, covering all cells from nearest to farthest.

        This is the multi-sequence algorithm, vectorized over all inputs. With both codebooks sorted
        by distance, the frontier holds the nearest unvisited cell in each row of the grid.
        """
        half_dists = map(
            _relative_squared_distances,
            np.array_split(vectors, 2, 1),
            (self.first, self.second),
        )
        (rows, row_dists), (columns, column_dists) = (
            (np.argsort(dists, 1), np.sort(dists, 1)) for dists in half_dists
        )
        column_dists = np.pad(column_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        vector_ids = np.arange(len(vectors))
        visited = np.zeros(row_dists.shape, int)
        frontier = row_dists + column_dists[:, :1]
        for step in range(len(self.first) * len(self.second)):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = visited[vector_ids, row]
            yield rows[vector_ids, row] * len(self.second) + columns[vector_ids, column]
            visited[vector_ids, row] += 1
            frontier[vector_ids, row] = (
                row_dists[vector_ids, row] + column_dists[vector_ids, column + 1]
            )

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells. The first is the one it is indexed in."""
        chunk_cells = [
            list(islice(self.traverse(chunk), n_probes))
            for chunk in _split_into_chunks(vectors)
        ]
        return np.concatenate(chunk_cells, axis=1).T

    def cells_to_reach(
        self, vectors: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> int:
        """Return the number of cells to probe to reach ``recall`` on the vector-neighbour pairs."""
        neighbour_cells = self.nearest_cells(neighbours, 1)[:, 0]
        hits = 0
        for n_probes, cells in enumerate(self.traverse(vectors), 1):
            hits += (cells == neighbour_cells).sum()
            if hits >= recall * len(vectors):
                break
        return n_probes

    def calibrate(
        self,
        sample: np.ndarray,
        min_cosine: float,
        recall: float,
        rng: np.random.Generator,
    ) -> int:
        """Return the number of cells to probe to reach ``recall`` on two kinds of hard positives.

        Sampled vectors are paired with a copy randomly rotated to a similarity of exactly
        ``min_cosine``, and with their least similar true neighbour, found by brute force in the sample.
        """
        vectors = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
        orthogonal = rng.normal(size=vectors.shape)
        orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        rotated = min_cosine * vectors + np.sqrt(1 - min_cosine**2) * orthogonal

        similarities = (chunk @ sample.T for chunk in _split_into_chunks(vectors, 128))
        farthest = [
            np.where(scores >= min_cosine, scores, np.inf).argmin(1)
            for scores in similarities
        ]
        neighbours = sample[np.concatenate(farthest)]
        has_neighbour = (neighbours != vectors).any(axis=1) & (
            (neighbours * vectors).sum(1) >= min_cosine
        )
        return max(
            self.cells_to_reach(vectors, rotated, recall),
            self.cells_to_reach(
                vectors[has_neighbour], neighbours[has_neighbour], recall
            ),
        )
