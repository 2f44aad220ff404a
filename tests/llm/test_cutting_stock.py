from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.arrays import column_generation
from starsift.llm.arrays.column_generation import (
    solve_pricing_problem,
    plan_patterns,
    solve_relaxation,
)
from starsift.llm.cutting_stock import CuttingStockPacker
from starsift.llm.word_bpe import word_encoder
from tests.llm.brute_force import id_bytes
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    edge_case_texts,
    tokenizer_file,
)
from tests.tables import collect_dicts, make_df


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(spark):
    return word_encoder(queries.WORD_TOKENIZER)


def generate_small_problems():
    rng = np.random.default_rng(0)
    for _ in range(60):
        yield np.sort(rng.choice(np.arange(2, 19), 4, replace=False)), rng.integers(
            1, 5, 4
        )


def all_patterns(lengths, demand, capacity: int) -> list[tuple[int, ...]]:
    return [
        p
        for p in product(*[range(n + 1) for n in demand])
        if 0 < lengths @ p <= capacity
    ]


def get_sequence_lengths(pieces: list[dict], capacity: int) -> list[int]:
    """Return token counts per sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def joined(pieces: list[dict]) -> dict[int, bytes]:
    ids_by_doc = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert 4 * piece["start"] == len(ids_by_doc[piece["doc_id"]])
        assert 4 * piece["length"] == len(piece["ids"])
        ids_by_doc[piece["doc_id"]] += piece["ids"]
    assert all(
        4 * piece["doc_tokens"] == len(ids_by_doc[piece["doc_id"]]) for piece in pieces
    )
    return ids_by_doc


def test_pricing_returns_feasible_patterns_including_the_optimum():
    rng = np.random.default_rng(1)
    for lengths, demand in generate_small_problems():
        prices = rng.random(4) * [1, 1, 1, -1]
        feasible = all_patterns(lengths, demand, 30)
        patterns, best_value = solve_pricing_problem(lengths, prices, demand, 30)
        actual = [tuple(np.bincount(pattern, minlength=4)) for pattern in patterns]
        assert set(actual) <= set(feasible)
        assert [best_value, prices @ actual[-1]] == pytest.approx(
            [max(feasible @ prices)] * 2
        )


def test_small_plans_meet_demand_within_one_sequence_of_the_optimum():
    for lengths, demand in generate_small_problems():

        @cache
        def min_sequences(remaining: tuple[int, ...], lengths=lengths) -> int:
            options = (
                tuple(np.subtract(remaining, p))
                for p in all_patterns(lengths, remaining, 30)
            )
            return 1 + min(map(min_sequences, options), default=-1)

        histogram = dict(zip(lengths.tolist(), demand.tolist()))
        plan, optimum = plan_patterns(histogram, 30), min_sequences(tuple(demand))
        assert Counter(n for pattern in plan.elements() for n in pattern) == histogram
        assert max(map(sum, plan)) <= 30
        assert solve_relaxation(lengths, demand, 30).lower_bound <= optimum + 1e-9
        assert plan.total() <= optimum + 1


def test_column_generation_improves_on_first_fit_decreasing(monkeypatch):
    # Worst case for first-fit decreasing (Johnson, 1973): 11 sequences where the optimum is 9.
    histogram = {510: 6 * 10**9, 270: 6 * 10**9, 260: 6 * 10**9, 230: 12 * 10**9}
    optimal_plan = {(510, 260, 230): 6 * 10**9, (270, 270, 230, 230): 3 * 10**9}
    assert plan_patterns(histogram, 1000) == optimal_plan
    monkeypatch.setattr(column_generation, "CLOSE_ENOUGH", math.inf)
    assert plan_patterns(histogram, 1000).total() == 11 * 10**9


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_edge_case_texts_round_trip(spark, encode, word_ids, end_id):
    texts = edge_case_texts()
    pieces = collect_dicts(
        CuttingStockPacker(64, end_id).pack(documents(spark, texts), encode)
    )
    assert joined(pieces) == {
        n: id_bytes([*word_ids(t), end_id]) for n, t in enumerate(texts)
    }
    sequence_lengths = get_sequence_lengths(pieces, 64)
    assert len(sequence_lengths) <= 1.001 * sum(sequence_lengths) / 64 + 1


@pytest.mark.parametrize(
    ("max_padding", "n_sequences", "n_pieces"), [(1, 90, 90), (0, 54, 126)]
)
def test_splits_documents_to_limit_padding(
    spark, encode, word_ids, max_padding, n_sequences, n_pieces
):
    texts = [f"{n % 10} " * 29 + "a b " * 15 for n in range(90)]
    pieces = collect_dicts(
        CuttingStockPacker(100, 1, max_padding).pack(documents(spark, texts), encode)
    )
    assert joined(pieces) == {
        n: id_bytes([*word_ids(t), 1]) for n, t in enumerate(texts)
    }
    assert (len(get_sequence_lengths(pieces, 100)), len(pieces)) == (
        n_sequences,
        n_pieces,
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, encode):
    df = make_df(spark, DOCUMENTS_SCHEMA, [(None, "a"), (7, "a"), (7, None)] * 40)
    packer = CuttingStockPacker(8, 1)
    pieces = collect_dicts(packer.pack(df, encode))
    assert len(pieces) == 120 and get_sequence_lengths(pieces, 8) == [8] * 25
    assert collect_dicts(packer.pack(df.limit(0), encode)) == []


def test_query_packs_each_token_once_with_low_padding(
    spark, sample_folder, sample_texts, word_ids
):
    pieces = collect_dicts(queries.pattern_packed_pieces(spark, sample_folder))
    ids_by_doc = {doc_id: [*word_ids(text), 1] for doc_id, text in sample_texts.items()}
    for piece in pieces:
        piece["ids"] = id_bytes(
            ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
        assert piece["ids_crc32"] == zlib.crc32(piece["ids"])
    assert joined(pieces) == {
        doc_id: id_bytes(ids) for doc_id, ids in ids_by_doc.items()
    }
    sequence_lengths = get_sequence_lengths(pieces, 2048)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1
    assert (
        len(pieces)
        <= sum(math.ceil(len(ids) / 2048) for ids in ids_by_doc.values()) + 3
    )
