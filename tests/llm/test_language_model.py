from __future__ import annotations

import random
import zlib

import pytest

from starsift.llm import language_model, queries
from starsift.llm.arrays.files import map_arrays
from starsift.llm.arrays.ngram_trie import NGramTrie
from starsift.llm.language_model import LanguageModel, train_model
from tests.llm.brute_force import START, NGramModel
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    edge_case_texts,
    generate_prose,
)
from tests.tables import collect_dicts, make_df, collect_tuples

# Half the quantisation step used to store log probabilities.
QUANTISATION_ERROR = 1 / 256


def assert_scores_close(actual: dict, expected: dict) -> None:
    assert (actual["n_tokens"], actual["n_known"]) == (
        expected["n_tokens"],
        expected["n_known"],
    )
    assert actual["base_score"] == pytest.approx(expected["base_score"], rel=1e-10)
    assert (
        abs(actual["score"] - expected["score"])
        <= QUANTISATION_ERROR * actual["n_tokens"]
    )


def test_smoothed_probabilities_sum_to_one_for_each_context():
    model = NGramModel(["a b a b c", "b c", "", "a"])
    for history in [
        (START, START),
        (START, "a"),
        ("a", "b"),
        ("c", "b"),
        ("new", "unseen"),
    ]:
        total = sum(
            model.probability(history, token)
            for token in [*model.vocabulary, "unknown"]
        )
        assert total == pytest.approx(1)


def test_query_matches_brute_force_and_beats_baseline_on_held_out_texts(
    spark, sample_folder, sample_texts
):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    model = NGramModel(
        text for doc_id, text in sample_texts.items() if doc_id not in held_out_ids
    )
    scores_df = queries.language_model_scores(spark, sample_folder)
    actual = {row["doc_id"]: row for row in collect_dicts(scores_df)}

    assert actual.keys() == sample_texts.keys()
    assert {doc_id for doc_id, row in actual.items() if row["held_out"]} == held_out_ids
    assert {row["train_tokens"] for row in actual.values()} == {model.contexts[()]}
    for doc_id, text in sample_texts.items():
        assert_scores_close(actual[doc_id], model.figures(text))
    assert sum(
        actual[i]["score"] > actual[i]["base_score"] for i in held_out_ids
    ) > 0.9 * len(held_out_ids)


@pytest.mark.parametrize(("order", "short_codes"), [(2, 0), (4, 50)])
def test_scores_edge_case_texts_with_many_shards_and_few_short_codes(
    spark, tmp_path, order, short_codes
):
    texts = edge_case_texts()
    train_texts = texts[::2] + ["ab ab ab"]
    train_model(
        documents(spark, train_texts),
        tmp_path,
        order,
        tokens_per_shard=400,
        short_codes=short_codes,
    )
    actual = collect_dicts(
        LanguageModel(spark, tmp_path).score(documents(spark, texts)).orderBy("doc_id")
    )
    reference_model = NGramModel(train_texts, order)
    for row, text in zip(actual, texts, strict=True):
        assert_scores_close(row, reference_model.figures(text))


def test_hot_bigram_is_balanced_across_shards_and_counted_exactly(spark, tmp_path):
    rng = random.Random(2)
    texts = [" of the ".join(generate_prose(rng, 60).split()) for _ in range(100)]
    model = train_model(documents(spark, texts), tmp_path, tokens_per_shard=2000)
    shard_sizes = [file.stat().st_size for file in tmp_path.glob("*/*.trie")]
    assert len(shard_sizes) >= 8 and max(shard_sizes) < 1.5 * min(shard_sizes)
    actual = collect_dicts(model.score(documents(spark, texts[:1])))
    assert_scores_close(actual[0], NGramModel(texts).figures(texts[0]))


@pytest.mark.parametrize("most_hot", [0, 2])
def test_trie_size_is_bounded_when_hot_suffixes_exceed_limit(
    spark, tmp_path, monkeypatch, most_hot
):
    monkeypatch.setattr(language_model, "MAX_HOT_SUFFIXES", most_hot)
    texts = [
        " ".join(f"w{100 * row + n} of the" for n in range(100)) for row in range(40)
    ]
    model = train_model(documents(spark, texts), tmp_path, tokens_per_shard=500)
    tries = [map_arrays(NGramTrie, str(file)) for file in tmp_path.glob("*/*.trie")]
    # 4,000 distinct trigrams end in "of the".
    assert max(trie.levels[-1].labels.length for trie in tries) < 800

    query_texts = [texts[0], "unseen of the", "the of w7 the of unseen the"]
    actual = collect_dicts(model.score(documents(spark, query_texts)))
    reference_model = NGramModel(texts)
    for row in actual:
        assert_scores_close(row, reference_model.figures(query_texts[row["doc_id"]]))


def test_score_aggregates_rows_with_duplicate_or_null_ids(spark, tmp_path):
    ids = [None, None, 7, 7, -3, 2**63 - 1]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [(doc_id, "a b") for doc_id in ids])
    model = train_model(docs_df, tmp_path)
    assert collect_tuples(model.score(docs_df), "doc_id", "n_tokens", "n_known") == [
        (None, 6, 6),
        (-3, 3, 3),
        (7, 6, 6),
        (2**63 - 1, 3, 3),
    ]
    with pytest.raises(FileExistsError):
        train_model(docs_df, tmp_path)


def test_empty_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LanguageModel(spark, tmp_path)
    model = train_model(documents(spark, []), tmp_path)
    assert collect_tuples(model.score(documents(spark, ["any text"]))) == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert collect_tuples(model.score(documents(spark, []))) == []
