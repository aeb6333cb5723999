"""An inverted multi-index: a grid with a cell for each pair of codewords, one per vector half.

See Babenko and Lempitsky, "The inverted multi-index", CVPR 2012.
"""

from dataclasses import dataclass

import numpy as np

LLOYD_ITERATIONS = 10
DISTANCE_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the two vector halves. Codewords i, j map to cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, codewords: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Train a separate k-means codebook for each half of the sample vectors."""
        return cls(
            *[
                _k_means(half, codewords, rng)
                for half in np.array_split(sample, 2, axis=1)
            ]
        )

    def traverse(
        self, vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each vector, find the cells whose squared distance is within ``margin`` of the best.

        Returns the concatenated cell ids, nearest first for each vector, and the cell count per
        vector. This is the multi-sequence algorithm, vectorized: with both codebooks sorted by
        distance, the next cell is the nearest of the first unvisited cells in each row.
        """
        distances = self._distances(vectors)
        rows, columns = (np.argsort(half, axis=1, kind="stable") for half in distances)
        row_dists, col_dists = (np.sort(half, axis=1) for half in distances)
        col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = np.zeros(row_dists.shape, np.int64)
        active = np.arange(len(vectors))
        query_ids, cells = [], []
        while len(active):
            depth = len(cells) + 1
            dists = (
                row_dists[active, :depth]
                + col_dists[active[:, None], frontier[active, :depth]]
            )
            within_margin = dists.min(axis=1) <= margin
            active = active[within_margin]
            row = dists.argmin(axis=1)[within_margin]
            column = columns[active, frontier[active, row]]
            query_ids.append(active)
            cells.append(rows[active, row] * len(self.second) + column)
            frontier[active, row] += 1
        query_ids = np.concatenate(query_ids)
        return np.concatenate(cells)[np.argsort(query_ids, kind="stable")], np.bincount(
            query_ids
        )

    def margins(
        self, a: np.ndarray, b: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]
    ):
        """Return, per row pair of ``a`` and ``b``, the minimum margin to probe the other's cell.

        A probe in either direction is sufficient.
        """

        def get_margin(
            query_dists: list,
            other_dists: list,
            rows: np.ndarray,
            other_rows: np.ndarray,
        ):
            halves = zip(query_dists, other_dists)
            return sum(
                half[rows, other.argmin(axis=1)[other_rows]] for half, other in halves
            )

        dists_a = self._distances(a)
        dists_b = self._distances(b)
        return np.minimum(
            get_margin(dists_a, dists_b, *pairs),
            get_margin(dists_b, dists_a, *pairs[::-1]),
        )

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, return the squared distance to each codeword minus that to the nearest."""
        halves = zip(np.array_split(vectors, 2, axis=1), (self.first, self.second))
        distances = [_relative_distances(half, codebook) for half, codebook in halves]
        return [half - half.min(axis=1, keepdims=True) for half in distances]


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit up to ``k`` centroids. k-means++ seeding wastes few of them on near-duplicate points."""
    centroids, min_sq_dists = [points[0]], np.full(len(points), np.inf)
    while len(centroids) < k:
        min_sq_dists = np.minimum(
            min_sq_dists, ((points - centroids[-1]) ** 2).sum(axis=1)
        )
        if not min_sq_dists.any():
            break
        centroids.append(
            points[rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())]
        )
    centroids = np.array(centroids)
    batches = np.array_split(
        points, len(points) * len(centroids) // DISTANCE_BATCH_SIZE + 1
    )
    for _ in range(LLOYD_ITERATIONS):
        labels = np.concatenate(
            [_relative_distances(x, centroids).argmin(axis=1) for x in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(sums, labels, points)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids
