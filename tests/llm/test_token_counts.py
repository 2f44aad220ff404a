from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from starsift.llm import queries
from starsift.llm.queries import PIECE_MODEL
from starsift.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_fuzz_texts,
    edge_case_texts,
    tokenizer_file,
)
from tests.tables import make_df, collect_tuples


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


def expected_rows(library, texts: dict[int, str | None]) -> list[tuple]:
    counts = {
        doc_id: len(library.encode(text or ""))
        for doc_id, text in sorted(texts.items())
    }
    return [
        (i, len((texts[i] or "").encode()), count, count > 4096)
        for i, count in counts.items()
    ]


def test_counts_match_sentencepiece_on_fuzz_texts_repeats_and_vocabulary(library):
    counter = TokenCounter(Path(tokenizer_file(PIECE_MODEL)).read_bytes())
    repeats = [
        unit * length + "x"
        for unit in (" ", "=", "ab", "\n ")
        for length in range(0, 300, 7)
    ]
    for texts in (
        [],
        [""],
        generate_fuzz_texts(10_000),
        repeats,
        library.id_to_piece([*range(len(library))]),
    ):
        expected = [len(ids) for ids in library.encode(texts)]
        assert counter.count(pa.array(texts, pa.string())).tolist() == expected


def test_count_tokens_handles_edge_cases_and_limit_boundary(spark, library):
    texts = [*edge_case_texts(), " ".join("a" * 4096), " ".join("a" * 4097)]
    actual = collect_tuples(count_tokens(documents(spark, texts), PIECE_MODEL, 4096))
    assert actual == expected_rows(library, dict(enumerate(texts)))
    assert [row[2:] for row in actual[-2:]] == [(4096, False), (4097, True)]


@pytest.mark.parametrize("ids", [[], [None, 1, 1]])
def test_count_tokens_returns_one_row_per_input_row(spark, ids):
    df = make_df(spark, DOCUMENTS_SCHEMA, [(doc_id, "é") for doc_id in ids])
    assert collect_tuples(count_tokens(df, PIECE_MODEL, 0)) == [
        (doc_id, 2, 1, True) for doc_id in ids
    ]


def test_token_counts_query_matches_sentencepiece(
    spark, sample_folder, sample_texts, library
):
    actual_df = queries.document_token_counts(spark, sample_folder)
    assert collect_tuples(actual_df) == expected_rows(library, sample_texts)
