from __future__ import annotations

import math
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter
from itertools import accumulate, groupby

import pytest

from starsift.llm import packing, queries
from starsift.llm.packing import Pattern, plan_sequences
from starsift.llm.queries import BYTE_TOKENIZER
from tests.llm.brute_force import id_bytes
from tests.llm.corpus import documents, edge_case_texts
from tests.tables import collect_dicts, make_df, collect_tuples

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def expected_pieces(
    token_ids_by_doc: dict[int, list[int]], capacity: int
) -> list[tuple]:
    pieces = []
    for doc_id, token_ids in sorted(token_ids_by_doc.items()):
        ends = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    id_bytes(token_ids[start:end]),
                )
            )
    return pieces


def collect_sequences(packed_rows: list[dict], capacity: int) -> list[list[dict]]:
    """Group pieces by sequence, asserting consecutive IDs and contiguous offsets within capacity."""
    sorted_rows = sorted(
        packed_rows, key=lambda row: (row["sequence_id"], row["offset"])
    )
    sequences = [
        list(rows) for _, rows in groupby(sorted_rows, lambda row: row["sequence_id"])
    ]
    for sequence_id, rows in enumerate(sequences):
        *offsets, end = accumulate((row["length"] for row in rows), initial=0)
        assert [row["offset"] for row in rows] == offsets and end <= capacity
        assert rows[0]["sequence_id"] == sequence_id
    return sequences


def test_exact_fit_patterns_outperform_best_fit():
    histogram = {40: 10**9, 30: 2 * 10**9}
    assert plan_sequences(histogram, 100) == [Pattern((40, 30, 30), 10**9)]
    assert plan_sequences({34: 6, 22: 18}, 100) == [Pattern((34, 22, 22, 22), 6)]
    assert best_fit_decreasing([34] * 6 + [22] * 18, 100) == 7


@pytest.mark.parametrize(
    ("low", "high"), [(1, 256), (1, 3), (5, 40), (50, 130), (100, 200)]
)
@pytest.mark.parametrize("count", [1, 30, 3000])
def test_plan_uses_each_piece_once_and_is_within_tolerance_of_best_fit(
    low, high, count
):
    rng = random.Random(count)
    lengths = [rng.randint(low, high) for _ in range(count)]
    plan = plan_sequences(Counter(lengths), 256)
    assert sorted(
        n for pattern_lengths, repeats in plan for n in pattern_lengths * repeats
    ) == sorted(lengths)
    assert all(
        sum(pattern_lengths) <= 256 and repeats > 0 for pattern_lengths, repeats in plan
    )
    max_sequences = math.ceil(1.01 * best_fit_decreasing(lengths, 256))
    assert sum(repeats for _, repeats in plan) <= max_sequences


def test_chunk_pack_and_assemble_are_lossless_for_edge_case_texts(spark, byte_ids):
    texts = edge_case_texts()
    packed_df = packing.pack(
        packing.chunk_documents(documents(spark, texts), BYTE_TOKENIZER, 2, 16), 16
    )
    token_ids_by_doc = {
        doc_id: [*byte_ids(text), 2] for doc_id, text in enumerate(texts)
    }
    assert collect_tuples(packed_df.drop("sequence_id", "offset")) == expected_pieces(
        token_ids_by_doc, 16
    )
    assert collect_tuples(
        packing.assemble_sequences(packed_df), "sequence_id", "ids", "doc_ids"
    ) == [
        (
            sequence_id,
            b"".join(row["ids"] for row in rows),
            [row["doc_id"] for row in rows],
        )
        for sequence_id, rows in enumerate(
            collect_sequences(collect_dicts(packed_df), 16)
        )
    ]


def test_duplicate_and_null_id_rows_get_distinct_positions(spark):
    rows = [(None, 0, 3, "old", "x")] * 300 + [(1, 0, 7, "old", "x")] * 300
    packed_rows = collect_dicts(
        packing.pack(
            make_df(spark, f"{PIECES_SCHEMA}, offset string, row string", rows), 10
        )
    )
    assert len(packed_rows) == 600 and len(collect_sequences(packed_rows, 10)) == 300
    assert {row["row"] for row in packed_rows} == {"x"}


def test_pack_accepts_empty_table_and_rejects_invalid_lengths(spark):
    pieces_df = packing.chunk_documents(documents(spark, []), BYTE_TOKENIZER, 2, 16)
    assert collect_tuples(packing.pack(pieces_df, 16)) == []
    with pytest.raises(ValueError, match="3 pieces have no length"):
        packing.pack(
            make_df(
                spark, PIECES_SCHEMA, [(1, 0, None), (2, 0, 0), (3, 0, 17), (4, 0, 16)]
            ),
            16,
        )


def test_query_matches_reference_tokenizer_and_packs_efficiently(
    spark, sample_folder, sample_texts, byte_ids
):
    packed_df = queries.packed_pieces(spark, sample_folder)
    expected = expected_pieces(
        {i: [*byte_ids(text), 2] for i, text in sample_texts.items()}, 1024
    )
    assert collect_tuples(packed_df.drop("sequence_id", "offset")) == [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    ]
    lengths = [piece[3] for piece in expected]
    assert len(
        collect_sequences(collect_dicts(packed_df), 1024)
    ) <= 1.005 * best_fit_decreasing(lengths, 1024)
