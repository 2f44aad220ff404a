from __future__ import annotations

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.arrays.files import map_arrays
from starsift.llm.arrays.ragged import Ragged
from starsift.llm.arrays.transducer import Transducer
from starsift.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from starsift.llm.word_bpe import WordCodec, WordTokenizer, compile_lexicon
from tests.llm.brute_force import id_bytes
from tests.llm.corpus import (
    documents,
    generate_fuzz_texts,
    edge_case_texts,
    tokenizer_file,
)
from tests.tables import evaluate, collect_tuples


@pytest.fixture(scope="module")
def round_trip():
    reference = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))

    def encode_and_decode(text: str | None) -> tuple[bytes, str]:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        return id_bytes(ids), reference.decode(ids, skip_special_tokens=False)

    return encode_and_decode


def test_tokenizer_matches_reference_on_fuzz_and_unicode_texts(round_trip):
    tokenizer = WordTokenizer(Path(tokenizer_file(WORD_TOKENIZER)).read_bytes())
    texts = [
        *generate_fuzz_texts(8000),
        *[f"a{chr(code) * 2}! {chr(code)}'S" for code in range(0x3100)],
    ]
    words, word_indices = tokenizer.words(pa.array(texts))
    ids = tokenizer.merge(words).take(word_indices.values).joined(word_indices.offsets)
    actual = zip(ids.to_binary().to_pylist(), tokenizer.decode(ids).to_pylist())
    assert list(actual) == [round_trip(text) for text in texts]


@pytest.mark.parametrize("lexicon_texts", [[], edge_case_texts()], ids=["empty", "odd"])
def test_token_ids_are_independent_of_lexicon(
    spark, tmp_path, round_trip, lexicon_texts
):
    compiled = compile_lexicon(
        documents(spark, lexicon_texts), WORD_TOKENIZER, tmp_path, size=300
    )
    codec = WordCodec.open(WORD_TOKENIZER, compiled.lexicon_path)
    texts = edge_case_texts()
    encoded_df = documents(spark, texts).withColumn("ids", codec.encode("text"))
    actual_df = encoded_df.select("doc_id", "ids", codec.decode("ids"))
    assert collect_tuples(actual_df) == [
        (doc_id, *round_trip(text)) for doc_id, text in enumerate(texts)
    ]
    round_trip_df = encoded_df.select("doc_id", codec.round_trip("text").alias("both"))
    assert collect_tuples(round_trip_df, "doc_id", "both.*") == collect_tuples(
        actual_df
    )
    assert (
        collect_tuples(documents(spark, []).select(codec.decode(codec.encode("text"))))
        == []
    )


def test_lexicon_contains_most_frequent_words(spark, tmp_path):
    texts = ["Often often, OFTEN twice", "twice once", None]
    codec = compile_lexicon(documents(spark, texts), WORD_TOKENIZER, tmp_path, size=3)
    words = Ragged.of_bytes(pa.array(["often", "twice", "once", ","]))
    accepted, _ = map_arrays(Transducer, codec.lexicon_path).transduce(words)
    assert accepted.tolist() == [True, True, False, False]

    ids = [None, b"", id_bytes([320, 2**32 - 1, 49407])]
    assert evaluate(spark, codec.decode("x"), ids, "binary") == [
        "",
        "",
        "a</w> <|endoftext|>",
    ]


def test_rejects_incompatible_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer(Path(tokenizer_file(BYTE_TOKENIZER)).read_bytes())


def test_word_bpe_digests_match_reference_tokenizer(
    spark, sample_folder, sample_texts, round_trip
):
    expected = [
        (doc_id, *round_trip(text)) for doc_id, text in sorted(sample_texts.items())
    ]
    assert collect_tuples(queries.word_bpe_digests(spark, sample_folder)) == [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in expected
    ]
