from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit, when

from starsift.llm import queries
from starsift.llm.arrays.hamming import generate_candidate_pairs
from starsift.llm.grouping import with_tiles
from starsift.llm.simhash import SimHash, _Ring
from tests.llm.brute_force import (
    find_near_duplicate_pairs,
    simhash,
    connected_components,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    edge_case_texts,
    generate_prose,
    with_clashing_columns,
)
from tests.tables import make_df, collect_tuples


def brute_force(texts: dict[int, str | None], shingle_size: int = 3) -> list[tuple]:
    fingerprints = [simhash(text, shingle_size) for text in texts.values()]
    components = connected_components(
        list(texts), find_near_duplicate_pairs(fingerprints, 3)
    )
    return sorted(zip(texts, fingerprints, components))


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_ring_matches_exactly_the_pairs_within_hamming_distance(distance):
    ring = _Ring(distance)
    for n_bits in range(1, distance + 2):
        differences = np.array(
            [*map(sum, combinations([1 << n for n in range(64)], n_bits))], "u8"
        )
        is_match = np.zeros(len(differences), bool)
        for start, mask in ring.key_masks():
            candidates = np.flatnonzero(differences & np.uint64(mask) == 0)
            is_match[
                candidates[
                    ring.close_pairs(
                        differences[candidates], np.full(len(candidates), start)
                    )
                ]
            ] = True
        assert is_match.all() if n_bits <= distance else not is_match.any()


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_skewed_buckets_preserve_connected_components(spark, settings, distance):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(63)
    bit_flips = [rng.sample(range(63), rng.randint(1, 9)) for _ in range(600)]
    fingerprints = sorted(
        {base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )

    deduplicator = SimHash(max_distance=distance, tile_rows=40)
    edges = collect_tuples(
        deduplicator.links(make_df(spark, "fingerprint bigint", zip(fingerprints)))
    )
    actual = connected_components(
        fingerprints, [(fingerprints.index(a), fingerprints.index(b)) for a, b in edges]
    )
    assert actual == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def templated_fingerprints(count: int) -> np.ndarray:
    """Simulate distinct fingerprints of texts with 200 shared shingles and 20 unique ones each."""
    rng = np.random.default_rng(0)
    bit_counts = rng.binomial(200, 0.5, 64) + rng.binomial(20, 0.5, (count, 64))
    return np.unique(np.packbits(bit_counts > 110, axis=1).view(np.uint64))


def test_candidate_pairs_grow_roughly_linearly_for_templated_texts():
    def count_candidate_pairs(fingerprints: np.ndarray) -> int:
        total = 0
        for _, mask in _Ring(3).key_masks():
            order = np.argsort(fingerprints & np.uint64(mask))
            batches = generate_candidate_pairs(
                fingerprints, order, fingerprints[order] & np.uint64(mask), 3
            )
            total += sum(len(pairs.left) for pairs in batches)
        return total

    n_pairs_small, n_pairs_large = (
        count_candidate_pairs(templated_fingerprints(count))
        for count in (20_000, 80_000)
    )
    assert n_pairs_large < 5 * n_pairs_small and n_pairs_large < 200 * 80_000


@pytest.mark.parametrize("tile_rows", [150, 10_000])
def test_templated_text_components_match_brute_force_across_tile_sizes(
    spark, tile_rows
):
    fingerprints = templated_fingerprints(3000)
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    edges_df = SimHash(tile_rows=tile_rows).links(
        make_df(spark, "fingerprint bigint", zip(signed_fingerprints))
    )
    index_pairs = np.searchsorted(
        fingerprints, np.array(collect_tuples(edges_df.distinct())).view(np.uint64)
    )
    expected = connected_components(
        signed_fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert (
        connected_components(signed_fingerprints, index_pairs) == expected
        and 100 < len(set(expected)) < 2900
    )


@pytest.mark.parametrize(("crowded", "crowds"), [(0, 1), (200, 1), (300, 1), (240, 2)])
def test_tiles_are_bounded_and_pair_rows_once_unless_in_same_hot_group(
    spark, crowded, crowds
):
    df = spark.range(330).withColumn("bucket", greatest(col("id") - 299, lit(0)))
    tiled_df = with_tiles(df, "id", 60, when(df.id < crowded, df.id % crowds))
    tiles = {}
    for bucket, tile, side, row_id in collect_tuples(
        tiled_df, "bucket", "tile", "side", "id"
    ):
        tiles.setdefault((bucket, tile), []).append((row_id, side))
    compared_pairs = [
        (a, b)
        for members in tiles.values()
        for (a, side_a), (b, side_b) in combinations(sorted(members), 2)
        if side_a * side_b <= 0
    ]
    all_pairs = combinations(range(300), 2)
    assert sorted(compared_pairs) == [
        (a, b) for a, b in all_pairs if b >= crowded or (b - a) % crowds
    ]
    assert max(map(len, tiles.values())) < 90


@pytest.mark.parametrize("size", [3, 5])
def test_edge_case_texts_match_brute_force(spark, size):
    texts = edge_case_texts()
    actual = collect_tuples(
        SimHash(shingle_words=size).components(documents(spark, texts))
    )
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ]
    assert actual_unsigned == brute_force(dict(enumerate(texts)), size)


def test_deduplicate_keeps_one_full_row_per_component(spark):
    rng = random.Random(4)
    long_text = generate_prose(rng, 4000)
    short_text = generate_prose(rng, 50)
    null_id_text = generate_prose(rng, 50)
    expected = [
        (None, null_id_text),
        (2, long_text + "edited"),
        (5, short_text),
        (8, None),
    ]
    duplicates = [
        (None, null_id_text),
        (None, long_text),
        (3, long_text),
        (4, long_text.upper()),
        (5, short_text),
        (9, " "),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, duplicates + expected)
    )

    result_df = SimHash().deduplicate(docs_df)
    assert (
        result_df.columns == docs_df.columns
        and collect_tuples(result_df, "doc_id", "text") == expected
    )
    assert collect_tuples(SimHash().deduplicate(docs_df.limit(0))) == []
    assert collect_tuples(SimHash().components(docs_df), "doc_id", "component_id") == [
        (None, None),
        (None, None),
        (None, 2),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 5),
        (5, 5),
        (8, 8),
        (9, 8),
    ]


def test_query_matches_brute_force(spark, sample_folder, sample_texts):
    assert collect_tuples(queries.simhash_components(spark, sample_folder)) == [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in brute_force(sample_texts)
    ]
