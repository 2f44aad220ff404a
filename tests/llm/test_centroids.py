from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest
from pyspark.errors import PythonException

from starsift.llm import centroids, queries
from starsift.llm.centroids import BoundedKMeans
from tests.llm.corpus import with_clashing_columns
from tests.tables import make_df, table_rows, collect_tuples


def make_embeddings(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def reference_kmeans(
    rows, n_clusters: int, n_iterations: int
) -> tuple[list[tuple], list[list[int]]]:
    """Run k-means without distance pruning, using arbitrary-precision integers."""
    vectors = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows
    ]
    hash_ordered = sorted(
        vectors, key=lambda row: sha256(f"1:{row[0]}".encode()).hexdigest()
    )
    centres = [vector for _, vector in hash_ordered[:n_clusters]]

    def find_nearest_centre(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centre)) for centre in centres
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(n_iterations):
        labels = [find_nearest_centre(vector)[0] for _, vector in vectors]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(vectors, labels)
                if label == cluster
            ]
            centres[cluster] = [sum(coords) // len(members) for coords in zip(*members)]
    return (
        sorted((vec_id, *find_nearest_centre(vector)) for vec_id, vector in vectors),
        centres,
    )


def collect_clustering(result) -> tuple[list[tuple], list[list[int]]]:
    return (
        collect_tuples(result.members, "vec_id", "cluster", "distance"),
        result.centroids,
    )


@pytest.mark.parametrize(
    ("spread", "bound_groups"), [(0.03, 11), (0.05, 1), (1, 4), (1e5, 3)]
)
def test_pruning_preserves_results_including_ties(spark, spread, bound_groups):
    rows = list(
        enumerate(np.random.default_rng(bound_groups).normal(0, spread, (700, 3)))
    )
    result = BoundedKMeans(3, 11, rounds=5, bound_groups=bound_groups).fit(
        make_embeddings(spark, rows)
    )
    assert collect_clustering(result) == reference_kmeans(rows, 11, 5)


def test_net_displacement_prunes_more_than_cumulative_drift(spark, monkeypatch):
    def compute_cumulative_drift(history: list[np.ndarray]) -> np.ndarray:
        drifts = np.linalg.norm(np.diff([*history, history[-1]], axis=0), axis=2)
        return np.cumsum(drifts[::-1], axis=0)[::-1]

    def count_evaluations() -> int:
        members_df = BoundedKMeans(6, 12, rounds=8).fit(df).members
        return members_df.groupBy().sum("evaluations").first()[0]

    df = make_embeddings(
        spark, enumerate(np.random.default_rng(0).standard_normal((2000, 6)))
    )
    baseline_evaluations = count_evaluations()
    monkeypatch.setattr(centroids, "displacements", compute_cumulative_drift)
    assert baseline_evaluations < count_evaluations() < 2000 * 12 * 9 / 3


def test_handles_invalid_vectors_duplicates_and_fewer_vectors_than_clusters(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *enumerate(invalid),
        (8, [0.0, -0.001]),
        (8, [0.0, -0.001]),
        (None, [1.0, 0.5]),
    ]
    result = BoundedKMeans(2).fit(make_embeddings(spark, rows))
    assert collect_clustering(result) == (
        [(None, 2, 0), (8, 0, 0), (8, 0, 0)],
        [[0, -1], [0, -1], [64, 32]],
    )
    assert collect_clustering(BoundedKMeans(2).fit(make_embeddings(spark, []))) == (
        [],
        [],
    )


def test_large_magnitudes_are_exact_and_overflow_raises(spark):
    rows = [(n, [1e7 + n / 7, 3.0 * n]) for n in range(30)]
    assert collect_clustering(
        BoundedKMeans(2, 3, rounds=1).fit(make_embeddings(spark, rows))
    ) == reference_kmeans(rows, 3, 1)
    with pytest.raises(PythonException, match="lower the scale"):
        BoundedKMeans(2).fit(make_embeddings(spark, [(1, [1e300, 0.0])]))


def test_query_matches_brute_force(spark, sample_folder):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in table_rows(sample_folder, "embeddings")
    ]
    members, centres = reference_kmeans(rows, 16, 3)
    inertias = [
        sum(dist for _, label, dist in members if label == cluster)
        for cluster in range(16)
    ]
    digests = [
        sha256(str(centre)[1:-1].replace(" ", "").encode()).hexdigest()
        for centre in centres
    ]
    assert collect_tuples(queries.embedding_clusters(spark, sample_folder)) == [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]


def test_query_returns_no_rows_without_valid_vectors(spark, tmp_path):
    make_embeddings(spark, [(1, None), (2, [1.0])]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert collect_tuples(queries.embedding_clusters(spark, str(tmp_path))) == []
