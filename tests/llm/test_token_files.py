from __future__ import annotations

import random
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.byte_bpe import TokenIdEncoder
from starsift.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from starsift.llm.token_files import TokenCorpus, write_tokens
from tests.llm.brute_force import id_bytes
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_fuzz_texts,
    edge_case_texts,
    tokenizer_file,
)
from tests.tables import make_df, collect_tuples


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_fragment_encoding_matches_full_text_encoding(name):
    reference = Tokenizer.from_file(tokenizer_file(name))
    encoder = TokenIdEncoder(Path(tokenizer_file(name)).read_bytes())
    for texts in [], [""], generate_fuzz_texts(5000), generate_fuzz_texts(5000, seed=1):
        expected = [
            row.ids for row in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            row.tolist() for row in encoder.encode(pa.array(texts, pa.string()))
        ] == expected


def test_edge_case_texts_round_trip_and_support_random_access(
    spark, tmp_path, settings, byte_ids
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = edge_case_texts()
    write_tokens(
        documents(spark, texts).repartition(3), tmp_path, BYTE_TOKENIZER, 0, 50
    )
    # Simulate an orphaned partial file left by a failed task.
    (tmp_path / "tokens-000000-000000000000-lost.dac").write_bytes(b"half")

    corpus = TokenCorpus(spark, tmp_path)
    ids_by_doc = [[*byte_ids(text), 0] for text in texts]
    offsets = accumulate(map(len, ids_by_doc), initial=0)
    assert corpus.index.count() > 8
    assert collect_tuples(corpus.documents()) == [
        (doc_id, offset, len(token_ids), id_bytes(token_ids))
        for doc_id, (token_ids, offset) in enumerate(zip(ids_by_doc, offsets))
    ]

    token_by_pos = dict(
        enumerate(token for token_ids in ids_by_doc for token in token_ids)
    )
    boundaries = [-1, 0, 0, len(token_by_pos) - 1, len(token_by_pos)]
    positions = sorted(boundaries + random.Random(0).sample([*token_by_pos], 500))
    positions_df = make_df(spark, "position bigint", zip([None, *positions]))
    assert collect_tuples(corpus.tokens_at(positions_df)) == [
        (pos, token_by_pos.get(pos)) for pos in [None, *positions]
    ]


def test_write_tokens_keeps_null_and_duplicate_doc_ids(spark, tmp_path):
    df = make_df(
        spark, DOCUMENTS_SCHEMA, [(5, "a"), (None, "a b"), (5, "a"), (-(2**63), None)]
    )
    stored_df = write_tokens(df, tmp_path, BYTE_TOKENIZER, 0).documents()
    assert collect_tuples(stored_df, "start", "doc_id") == [
        (0, None),
        (3, -(2**63)),
        (4, 5),
        (6, 5),
    ]
    with pytest.raises(FileExistsError):
        write_tokens(df, tmp_path, BYTE_TOKENIZER, 0)


def test_write_tokens_handles_empty_input(spark, tmp_path):
    assert (
        collect_tuples(
            write_tokens(documents(spark, []), tmp_path, BYTE_TOKENIZER, 0).documents()
        )
        == []
    )


def test_token_file_digests_match_reference_tokenizer(
    spark, sample_folder, sample_texts, byte_ids
):
    ids_by_doc = {
        doc_id: [*byte_ids(text), 0] for doc_id, text in sorted(sample_texts.items())
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert collect_tuples(queries.token_file_digests(spark, sample_folder)) == [
        (doc_id, offset, len(token_ids), zlib.crc32(id_bytes(token_ids)))
        for (doc_id, token_ids), offset in zip(ids_by_doc.items(), offsets)
    ]
