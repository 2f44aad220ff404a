from __future__ import annotations

import math

import numpy as np
import pytest

from starsift.llm import queries
from starsift.llm.embedding_dedup import LSHDeduplicator
from tests.llm.brute_force import connected_components
from tests.llm.corpus import with_clashing_columns
from tests.tables import make_df, table_rows, collect_tuples


def make_embeddings(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force(vectors: np.ndarray) -> list[tuple]:
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    ids = range(len(vectors))
    components = connected_components(ids, np.argwhere(is_similar))
    return [
        (i, is_similar[i].sum() - 1, components[i], components[i] == i) for i in ids
    ]


@pytest.mark.parametrize("tile_rows", [300, 10_000])
def test_high_recall_and_no_false_positives_near_threshold(spark, tile_rows):
    rng = np.random.default_rng(0)
    above, below = l2_normalize(
        rng.standard_normal((2, 600, 64)).reshape(-1, 64)
    ).reshape(2, 600, 64)
    neighbours = make_vectors_at_cosine(above, 0.9001, rng) * 7, make_vectors_at_cosine(
        below, 0.8999, rng
    )
    vectors = np.vstack([above, neighbours[0], below, neighbours[1]])
    assert [row[1] for row in brute_force(vectors)] == [1] * 1200 + [0] * 1200

    lsh = LSHDeduplicator(cell_rows=20, tile_rows=tile_rows, cuttings_at_once=8)
    link_counts = [
        row[1]
        for row in collect_tuples(
            lsh.deduplicate(make_embeddings(spark, enumerate(vectors)))
        )
    ]
    assert set(link_counts[:1200]) <= {0, 1} and np.mean(link_counts[:1200]) >= 0.98
    assert not any(link_counts[1200:])


@pytest.mark.parametrize(("cell_rows", "tile_rows"), [(200, 120), (1, 2000)])
def test_splits_dense_clusters_without_double_counting_links(
    spark, cell_rows, tile_rows
):
    rng = np.random.default_rng(1)
    background = l2_normalize(rng.standard_normal((400, 32)))
    dense_cluster = make_vectors_at_cosine(
        np.repeat(background[:1], 200, axis=0), 0.99, rng
    )
    border_points = make_vectors_at_cosine(
        np.repeat(background[:1], 150, axis=0), 0.95, rng
    )
    second_cluster = make_vectors_at_cosine(
        np.repeat(background[1:2], 90, axis=0), 0.995, rng
    )
    angles = np.arange(12)[:, None] * 0.3
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    groups = [
        background,
        dense_cluster,
        border_points,
        second_cluster,
        chain,
        *[dense_cluster[:2]] * 40,
    ]
    vectors = rng.permutation(np.vstack(groups))

    lsh = LSHDeduplicator(
        cell_rows=cell_rows, tile_rows=tile_rows, recall=0.999999, cuttings_at_once=16
    )
    assert collect_tuples(
        lsh.deduplicate(make_embeddings(spark, enumerate(vectors)))
    ) == brute_force(vectors)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]]
    rows = [
        *enumerate(invalid * 2),
        (20, [3.0, 1.0, 0.0]),
        (21, [3.0, 0.0, 1.0]),
        (22, [3.0, 1.0, 0.0, 0.0]),
        (30, [1e300, 1e300]),
        (31, [1e-300, 1e-300]),
        (32, [-1.0, -1.0]),
        (40, [5.0]),
        (40, [5.0]),
        (None, [2.0]),
    ]
    assert collect_tuples(
        LSHDeduplicator(recall=0.9999).deduplicate(make_embeddings(spark, rows))
    ) == [
        (None, 2, 40, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(12)],
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
        (32, 0, 32, True),
        (40, 2, 40, True),
        (40, 2, 40, True),
    ]


def test_handles_empty_input(spark):
    assert (
        collect_tuples(LSHDeduplicator().deduplicate(make_embeddings(spark, []))) == []
    )


def make_correlated_vectors(
    count: int, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate vectors around a common direction with pairwise similarity of about ``cosine``."""
    return make_vectors_at_cosine(
        np.tile(np.eye(64)[0], (count, 1)), math.sqrt(cosine), rng
    )


@pytest.mark.parametrize("cosine", [0, 0.7])
@pytest.mark.parametrize("n_vectors", [10, 10**5, 10**10])
def test_calibration_meets_cost_and_recall_bounds(n_vectors, cosine):
    lsh = LSHDeduplicator()
    rng = np.random.default_rng(0)
    sample = make_correlated_vectors(300, cosine, rng)
    cosines = (sample @ sample.T)[np.triu_indices(300, 1)]
    hash_tables = lsh.cuttings(cosines, n_vectors / lsh.cell_rows, level=1)
    bucket_size = n_vectors * np.mean(
        (1 - np.arccos(cosines) / math.pi) ** hash_tables.bits
    )
    cost = hash_tables.count * (1 + bucket_size / lsh.cell_rows)
    assert cost <= 12 * (1 + n_vectors / lsh.cell_rows) ** (0.6 if cosine else 0.3)
    bucket_recall = (
        1
        - (1 - (1 - math.acos(0.9) / math.pi) ** hash_tables.bits) ** hash_tables.count
    )
    offsets = rng.standard_normal((50_000, lsh.projections))
    collision_recall = np.mean(
        (abs(offsets) <= lsh.window).sum(axis=1) >= lsh.min_collisions()
    )
    assert bucket_recall**2 * collision_recall >= lsh.recall


def test_inseparable_cluster_uses_single_hash_table(spark):
    lsh = LSHDeduplicator(recall=0.999999)
    vectors = make_correlated_vectors(1500, 0.92, np.random.default_rng(2))
    assert lsh.cuttings(vectors[:100] @ vectors[100], load=100, level=1).count == 1
    assert collect_tuples(
        lsh.deduplicate(make_embeddings(spark, enumerate(vectors)))
    ) == brute_force(vectors)


def test_query_matches_brute_force(spark, sample_folder, tmp_path):
    rows = sorted(
        table_rows(sample_folder, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert collect_tuples(
        queries.embedding_duplicates(spark, sample_folder)
    ) == brute_force(vectors)

    near_duplicates = make_vectors_at_cosine(
        l2_normalize(vectors[:100]), 0.95, np.random.default_rng(3)
    )
    with_duplicates = np.vstack([vectors, near_duplicates, vectors[:10]])
    make_embeddings(spark, enumerate(with_duplicates)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = collect_tuples(queries.embedding_duplicates(spark, str(tmp_path)))
    assert (
        actual == brute_force(with_duplicates)
        and sum(not is_kept for *_, is_kept in actual) == 110
    )
