"""Random projections of unit vectors: hyperplane LSH buckets and sorted projection windows."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_MAX_CELL_BITS = 62
_ANGLE_BINS = 720


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Return float64 rows, scaled by powers of two to avoid overflow or underflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def unit_vectors_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalized vectors."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        matrix = as_matrix(vectors.take(rows))
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def project_on_principal_axis(vectors: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Project unit ``vectors`` onto the first principal component of ``sample``."""
    return (
        vectors @ np.linalg.svd(sample - sample.mean(axis=0), full_matrices=False).Vh[0]
    )


@lru_cache(maxsize=256)
def _random_directions(seed: tuple[int, ...], size: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((size, count))


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH with ``count`` independent hash tables, each using ``bits`` random hyperplanes."""

    bits: int
    count: int
    seed: tuple[int, ...]

    @classmethod
    def cheapest(
        cls,
        cosines: np.ndarray,
        load: float,
        threshold: float,
        fnr: float,
        seed: tuple[int, ...],
    ) -> HyperplaneLSH:
        """Choose the cheapest parameters with a false negative rate <= ``fnr`` at ``threshold``.

        A vector costs one unit per table, plus ``load`` units if all others share its bucket.
        ``cosines`` holds the similarities of sampled pairs, so vectors skewed in one direction get
        more hyperplanes and an inseparable cluster gets none. The bound holds for any sample.
        """
        angles = np.arccos(np.clip(cosines, -1, 1)) / math.pi
        pair_counts, bin_edges = np.histogram(angles, _ANGLE_BINS, (0, 1))

        def get_table_count(bits: int) -> int:
            collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
            return math.ceil(math.log(fnr) / math.log1p(-collision_prob)) if bits else 1

        def estimate_cost(bits: int) -> float:
            collision_rate = (
                pair_counts @ (1 - bin_edges[:-1]) ** bits / max(len(cosines), 1)
            )
            return get_table_count(bits) * (1 + load * collision_rate)

        bits = min(range(_MAX_CELL_BITS + 1), key=estimate_cost)
        return cls(bits, get_table_count(bits), seed)

    def cells(self, vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return each vector's bucket id in each of ``tables``, with one row per table."""
        buckets = np.empty(
            (len(tables), len(vectors)), np.min_scalar_type((1 << self.bits) - 1)
        )
        for row, table in enumerate(tables):
            bits = (
                vectors
                @ _random_directions((*self.seed, table), vectors.shape[1], self.bits)
                > 0
            )
            buckets[row] = bits @ (1 << np.arange(self.bits))
        return buckets


class ProjectionWindows:
    """Sorted random projections that store each vector's search window as a range of ranks."""

    def __init__(
        self, vectors: np.ndarray, count: int, radius: float, seed: tuple[int, ...]
    ):
        projected = (vectors @ _random_directions(seed, vectors.shape[1], count)).T
        windows = np.empty((3, *projected.shape), np.min_scalar_type(len(vectors)))
        for projection, (values, order) in enumerate(
            zip(projected, np.argsort(projected))
        ):
            sorted_values = values[order]
            starts = np.searchsorted(sorted_values, sorted_values - radius)
            ends = np.searchsorted(sorted_values, sorted_values + radius, side="right")
            windows[:, projection, order] = (
                np.arange(len(vectors)),
                starts,
                ends - starts,
            )
        self._rank, self._first, self._width = windows

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """For each query and candidate, count the query's windows that contain the candidate."""
        ranks = self._rank.take(candidates, axis=1)
        starts = self._first.take(queries, axis=1)
        # Unsigned subtraction wraps around, so ranks before the window also fail the comparison.
        hits = (
            ranks[:, None] - starts[:, :, None]
            < self._width.take(queries, axis=1)[:, :, None]
        )
        return hits.view(np.uint8).sum(axis=0, dtype=np.min_scalar_type(len(ranks)))
