"""Scan vectors one block of dimensions at a time, pruning candidates early.

After a random rotation, the fraction of a squared distance contained in the first d of D coordinates
follows a Beta(d/2, (D-d)/2) distribution. A partial distance therefore gives a hypothesis test of
whether a candidate is still close enough to enter the results (Gao and Long, "ADSampling", SIGMOD
2023). Coordinates are stored in column blocks, so later blocks are only read for candidates that have
not been pruned (Kuffo, Krippner and Boncz, "PDX", SIGMOD 2025).

An inner product is at least t if and only if the squared distance is at most |q|^2 + |x|^2 - 2t, so
each pair has its own pruning radius.
"""

from collections.abc import Callable

import numpy as np

_MIN_BLOCK_WIDTH = 8
_MAX_BLOCKS = 16
# While more than this fraction of pairs remains, a dense matrix product is faster than gathering them.
_DENSE_FRACTION = 0.08
_VALUES_PER_BATCH = 2**19


class DimensionScan:
    """A random rotation of ``dimensions`` coordinates, with pruning tests at level ``significance``."""

    def __init__(
        self, dimensions: int, significance: float, rng: np.random.Generator
    ) -> None:
        self.dimensions = dimensions
        self._width = max(_MIN_BLOCK_WIDTH, -(-dimensions // _MAX_BLOCKS))
        self._blocks = -(-dimensions // self._width)
        padded_dims = self._blocks * self._width
        self._rotation = np.linalg.qr(rng.standard_normal((padded_dims, dimensions)))[
            0
        ].T
        prefix_dims = range(self._width, padded_dims, self._width)
        self._shares = [
            *(
                _beta_quantile(d / 2, (padded_dims - d) / 2, 1 - significance)
                for d in prefix_dims
            ),
            1.0,
        ]

    def column_blocks(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate ``vectors`` and return an array of shape (blocks, vectors, block width)."""
        rotated = (vectors @ self._rotation).reshape(
            len(vectors), self._blocks, self._width
        )
        return np.ascontiguousarray(rotated.swapaxes(0, 1))

    def to_bytes(self, vectors: np.ndarray) -> bytes:
        """Serialize the ``column_blocks`` as float32, which is precise enough for candidate selection."""
        return self.column_blocks(vectors).astype(np.float32).tobytes()

    def from_bytes(self, data: bytes) -> np.ndarray:
        return (
            np.frombuffer(data, np.float32)
            .astype(np.float64)
            .reshape(self._blocks, -1, self._width)
        )

    def survivors(
        self, queries: np.ndarray, vectors: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, vector) index pairs whose inner product may reach the query's minimum score.

        Both ``queries`` and ``vectors`` must be in ``column_blocks`` layout.
        """
        query_norms, vector_norms = (
            np.einsum("bnw,bnw->bn", side, side) for side in (queries, vectors)
        )
        # Add a margin so that rounding cannot prune a candidate that ties with the minimum score.
        norm_sums = (query_norms.sum(axis=0)[:, None] + vector_norms.sum(axis=0)) * (
            1 + 1e-6
        )
        radii = norm_sums - 2 * min_scores[:, None]
        distances = np.zeros(radii.shape)
        active = np.ones(radii.shape, bool)
        block_thresholds = enumerate(self._shares)
        for block, threshold in block_thresholds:
            distances -= 2 * queries[block] @ vectors[block].T
            distances += query_norms[block, :, None]
            distances += vector_norms[block]
            active &= ~(distances > threshold * radii)
            if np.count_nonzero(active) <= _DENSE_FRACTION * active.size:
                break
        rows, columns = np.nonzero(active)
        distances = distances[rows, columns]
        radii = radii[rows, columns]
        for block, threshold in block_thresholds:
            distances += pairwise_sums(
                lambda a, b: (a - b) ** 2, queries[block], rows, vectors[block], columns
            )
            active = ~(distances > threshold * radii)
            rows = rows[active]
            columns = columns[active]
            distances = distances[active]
            radii = radii[active]
        return rows, columns


def pairwise_sums(
    elementwise_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    left: np.ndarray,
    rows: np.ndarray,
    right: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Return the sum of ``elementwise_fn(left[i], right[j])`` for each pair in ``zip(rows, columns)``."""
    sums = np.empty(len(rows))
    batch_size = max(1, _VALUES_PER_BATCH // left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        sums[batch] = elementwise_fn(left[rows[batch]], right[columns[batch]]).sum(
            axis=1
        )
    return sums


def _beta_quantile(a: float, b: float, probability: float) -> float:
    grid = np.linspace(0, 1, 2**14)[1:-1]
    log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
    cumulative = np.cumsum(np.exp(log_density - log_density.max()))
    return (
        float(grid[np.searchsorted(cumulative, probability * cumulative[-1])])
        if probability < 1
        else 1.0
    )
