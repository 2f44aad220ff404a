"""K-means clustering of embeddings in exact integers, with ns-bounds (Newling and Fleuret, 2016).

Each vector stores the distance to its assigned centroid and a lower bound for each group of other
centroids, along with the iteration in which each was computed. By the triangle inequality, a
distance changes by at most its centroid's displacement. Keeping the full centroid history lets us
use the net displacement, which never exceeds the sum of the per-iteration shifts. Only groups whose
adjusted bound check fails are rescanned, so the result is identical to Lloyd's algorithm.

Each iteration is one pass over the vectors, without shuffling them. The driver holds only centroids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sha2,
    transform,
)

from starsift.llm.tasks import Batches, map_batches
from starsift.sources.scratch import ScratchTable

# Centroids are broadcast to every task, so their total number of components is capped.
MAX_CENTROID_COMPONENTS = 1 << 24

_MAX_DISTANCE = np.iinfo(np.int64).max
# Squared norm limits that keep squared distances exact in int64 and float64, respectively.
_MAX_SQUARE = 2.0**60
_MAX_SQUARE_IN_DOUBLES = 2.0**50
# Bounds are widened by this relative margin, which exceeds any rounding error in them.
_MARGIN = 1e-6
_STATE_SCHEMA = (
    "vec_id bigint, vector array<int>, cluster int, distance bigint, distance_round int, "
    "lower array<float>, lower_round array<int>, evaluations bigint"
)


class ClusteringResult(NamedTuple):
    """The cluster assignments, final centroids and per-cluster inertia.

    Each row of ``members`` has a ``vec_id``, its ``cluster``, the squared ``distance`` to the
    centroid, and the number of distance ``evaluations`` across all iterations.
    """

    members: DataFrame
    centroids: list[list[int]]
    inertias: list[int]


@dataclass(frozen=True)
class BoundedKMeans:
    """K-means with ``clusters`` centroids, run for ``rounds`` iterations plus a final assignment.

    Each component ``x`` is quantised to ``floor(scale * x)``, and each centroid is the floor of its
    cluster's mean, so results do not depend on summation order. The initial centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. ``bound_groups`` caps the lower bounds
    stored per vector, trading space for distance evaluations without affecting the result.
    """

    dimensions: int
    clusters: int = 16
    rounds: int = 3
    scale: float = 64.0
    seed: int = 1
    bound_groups: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.clusters * self.dimensions <= MAX_CENTROID_COMPONENTS:
            raise ValueError(
                f"Centroids must have 1 to {MAX_CENTROID_COMPONENTS:,} parts in all"
            )

    def fit(self, embeddings: DataFrame) -> ClusteringResult:
        """Cluster all vectors that have ``dimensions`` components, none null or non-finite.

        Only ``vec_id`` and ``embedding`` are read, and invalid vectors are dropped. Duplicate rows
        each count, and rows with a null id are picked last as initial centroids. Ties go to the
        lowest centroid index, and an empty cluster keeps its centroid. With fewer vectors than
        ``clusters``, there is one centroid per vector, so an empty table gives none. Raises an
        error if vector norms are so large that distances or the inertia would overflow a bigint.
        """
        vectors = self._quantised(embeddings)
        history = [self._first_centroids(vectors)]
        state = ScratchTable(self._assigned(vectors, history))
        for _ in range(self.rounds if len(history[0]) else 0):
            with state as assignments:
                history.append(_update_centroids(assignments, history[-1]))
                state = ScratchTable(self._assigned(assignments, history))

        inertia = F.sum(col("distance").cast("decimal(28,0)"))
        inertia_by_cluster = dict(state.rows.groupBy("cluster").agg(inertia).collect())
        inertias = [
            int(inertia_by_cluster.get(cluster, 0))
            for cluster in range(len(history[-1]))
        ]
        if sum(inertias) > _MAX_DISTANCE:
            raise ValueError("The inertia overflows a bigint; lower the scale")
        assignments = state.rows.select("vec_id", "cluster", "distance", "evaluations")
        return ClusteringResult(assignments, history[-1].tolist(), inertias)

    def _quantised(self, embeddings: DataFrame) -> DataFrame:
        vector = col("embedding").cast("array<double>")
        is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
        return embeddings.filter(
            (F.size(vector) == self.dimensions) & is_finite
        ).select(
            col("vec_id").cast("bigint"),
            transform(vector, lambda x: floor(x * self.scale)).alias("vector"),
        )

    def _first_centroids(self, vectors: DataFrame) -> np.ndarray:
        id_hash = sha2(concat(lit(f"{self.seed}:"), col("vec_id").cast("string")), 256)
        sample = (
            vectors.orderBy(id_hash.asc_nulls_last(), "vector")
            .limit(self.clusters)
            .toArrow()
        )
        return _lists_to_matrix(
            sample["vector"].combine_chunks(), self.dimensions, np.int64
        )

    def _assigned(self, df: DataFrame, history: list[np.ndarray]) -> DataFrame:
        sc = df.sparkSession.sparkContext
        is_last = len(history) > self.rounds
        broadcast_step = sc.broadcast(
            _AssignmentStep(history, self.bound_groups, is_last)
        )

        def assign(batches: Batches) -> Batches:
            return map(broadcast_step.value.assign, batches)

        state_df = map_batches(df, assign, _STATE_SCHEMA)
        return state_df.drop("vector", "lower", "lower_round") if is_last else state_df


def _update_centroids(assignments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    components = assignments.select(
        "cluster", posexplode("vector").alias("axis", "part")
    )
    total, size = F.sum("part"), count("*")
    floored_mean = call_function("div", total - pmod(total, size), size)
    cluster, axis, mean = (
        components.groupBy("cluster", "axis").agg(floored_mean).toArrow().columns
    )
    updated_centroids = centroids.copy()
    updated_centroids[cluster.to_numpy(), axis.to_numpy()] = mean.to_numpy()
    return updated_centroids


def displacements(history: list[np.ndarray]) -> np.ndarray:
    """Return the distance from each centroid's position in each iteration to its latest position."""
    return np.array(
        [np.linalg.norm(history[-1] - centroids, axis=1) for centroids in history]
    )


class _AssignmentStep:
    """One assignment step, holding the latest centroids and their displacement since each iteration."""

    def __init__(self, history: list[np.ndarray], bound_groups: int, is_last: bool):
        self._number = len(history) - 1
        self._centroids = history[-1]
        self._is_last = is_last
        self._group_size = max(math.ceil(len(self._centroids) / bound_groups), 1)
        self._firsts = np.arange(0, len(self._centroids), self._group_size)
        self._moved = displacements(history) * (1 + _MARGIN)
        self._group_moved = np.maximum.reduceat(self._moved, self._firsts, axis=1)

    def assign(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _lists_to_matrix(batch["vector"], self._centroids.shape[1], np.int64)
        dtype = _select_exact_dtype(vectors, self._centroids)
        points = vectors.astype(dtype)
        centroids = self._centroids.astype(dtype)
        if self._number:
            state = _BatchState.of(batch, len(self._firsts))
            rescan_mask = self._test_bounds(state, points, centroids)
        else:
            state = _BatchState.blank(len(batch), len(self._firsts))
            rescan_mask = np.ones(state.lower.shape, bool)
        self._rescan(state, rescan_mask, points, centroids)
        columns = {"vector": vectors.astype(np.int32), **state._asdict()}
        return pa.record_batch(
            {"vec_id": batch["vec_id"]}
            | {
                name: _matrix_to_lists(values) if values.ndim > 1 else values
                for name, values in columns.items()
            }
        )

    def _test_bounds(
        self, state: _BatchState, points: np.ndarray, centroids: np.ndarray
    ) -> np.ndarray:
        """Refresh stale distances as needed and flag groups that may hold a closer or tied centroid."""
        groups = np.arange(len(self._firsts))
        lower = state.lower - self._group_moved[state.lower_round, groups]

        def find_failed_bounds() -> np.ndarray:
            upper = (
                np.sqrt(state.distance)
                + self._moved[state.distance_round, state.cluster]
            )
            return lower <= upper[:, None]

        is_stale = self._moved[state.distance_round, state.cluster] > 0
        rows = np.flatnonzero(
            is_stale & (find_failed_bounds().any(axis=1) | self._is_last)
        )
        state.distance[rows] = np.square(
            points[rows] - centroids[state.cluster[rows]]
        ).sum(axis=1)
        state.distance_round[rows] = self._number
        state.evaluations[rows] += 1

        # A group's bound excludes the assigned centroid, so it is invalid if the assignment may change.
        rescan_mask = find_failed_bounds()
        rescan_mask[
            np.arange(len(rescan_mask)), state.cluster // self._group_size
        ] |= rescan_mask.any(axis=1)
        return rescan_mask

    def _rescan(
        self,
        state: _BatchState,
        rescan_mask: np.ndarray,
        points: np.ndarray,
        centroids: np.ndarray,
    ) -> None:
        nearest = np.zeros(rescan_mask.shape, np.int32)
        min_dist, second_min_dist = np.full((2, *rescan_mask.shape), _MAX_DISTANCE)
        sq_norms = np.square(points).sum(axis=1, keepdims=True)
        for group, start in enumerate(self._firsts):
            rows = np.flatnonzero(rescan_mask[:, group])
            candidates = centroids[start:][: self._group_size]
            sq_dists = (
                sq_norms[rows]
                - 2 * points[rows] @ candidates.T
                + np.square(candidates).sum(axis=1)
            )
            distances = np.pad(
                sq_dists.astype(np.int64),
                [(0, 0), (0, 1)],
                constant_values=_MAX_DISTANCE,
            )
            nearest[rows, group] = start + distances.argmin(axis=1)
            min_dist[rows, group], second_min_dist[rows, group] = np.partition(
                distances, 1
            )[:, :2].T
            state.evaluations[rows] += len(candidates)

        rows = np.flatnonzero(rescan_mask.any(axis=1))
        best_idx = rows, min_dist[rows].argmin(axis=1)
        state.cluster[rows], state.distance[rows] = (
            nearest[best_idx],
            min_dist[best_idx],
        )
        state.distance_round[rows] = self._number
        min_dist[best_idx] = second_min_dist[best_idx]
        state.lower[rescan_mask] = np.sqrt(min_dist[rescan_mask]) * (1 - _MARGIN)
        state.lower_round[rescan_mask] = self._number


class _BatchState(NamedTuple):
    """State carried between iterations for a batch of vectors. ``lower`` has one column per group."""

    cluster: np.ndarray
    distance: np.ndarray
    distance_round: np.ndarray
    lower: np.ndarray
    lower_round: np.ndarray
    evaluations: np.ndarray

    @classmethod
    def blank(cls, size: int, groups: int) -> _BatchState:
        return cls(
            np.zeros(size, np.int32),
            np.zeros(size, np.int64),
            np.zeros(size, np.int32),
            np.zeros((size, groups), np.float32),
            np.zeros((size, groups), np.int32),
            np.zeros(size, np.int64),
        )

    @classmethod
    def of(cls, batch: pa.RecordBatch, groups: int) -> _BatchState:
        state = cls.blank(len(batch), groups)
        for name, values in state._asdict().items():
            values[:] = (
                _lists_to_matrix(batch[name], groups, values.dtype)
                if values.ndim > 1
                else batch[name]
            )
        return state


def _select_exact_dtype(*matrices: np.ndarray) -> type:
    """Return float64, which multiplies much faster, if it is exact for these vectors, else int64."""
    max_sq_norm = max(
        np.square(matrix, dtype=float).sum(axis=1).max(initial=0) for matrix in matrices
    )
    if max_sq_norm > _MAX_SQUARE:
        raise ValueError(
            "A vector is so long that its distances overflow; lower the scale"
        )
    return np.float64 if max_sq_norm <= _MAX_SQUARE_IN_DOUBLES else np.int64


def _lists_to_matrix(lists: pa.Array, width: int, kind: type) -> np.ndarray:
    return lists.flatten().to_numpy().astype(kind).reshape(-1, width)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
