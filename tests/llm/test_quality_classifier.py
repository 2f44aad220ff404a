from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starsift.llm import queries
from starsift.llm.quality_classifier import QualityModel, train_classifier
from starsift.llm.text_features import N_STATISTICS, extract_features
from tests.llm.brute_force import quality_features
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    edge_case_texts,
    generate_prose,
)
from tests.tables import collect_dicts, make_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def scores(model: QualityModel, docs_df) -> list[float]:
    return [
        score
        for _, score in collect_tuples(docs_df.select("doc_id", model.score(docs_df)))
    ]


def test_sum_of_squares_formula_matches_explicit_pairwise_interactions():
    parameters = np.random.default_rng(0).normal(0, 0.2, 5 * (N_STATISTICS + 32 + 1))
    model = QualityModel(32, [], parameters.astype(np.float32))
    feature_rows = extract_features(
        pa.array(["One two two!\n3", ""]), pa.array(["tag", ""]), 32
    )
    weights = model.matrix[0]
    factors = model.matrix[1:].T
    for features, actual in zip(feature_rows, model.predict(feature_rows)[0]):
        interactions = sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(features, 2)
        )
        log_odds = weights[-1] + sum(weights[i] * x for i, x in features) + interactions
        assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-5)


def test_scores_match_python_reference_end_to_end(spark):
    parameters = np.random.default_rng(1).normal(0, 0.15, 4 * (N_STATISTICS + 64 + 1))
    model = QualityModel(64, [], parameters.astype(np.float32))
    texts = [*edge_case_texts(), "a\nb\na"]
    weights = model.matrix[0]
    factors = model.matrix[1:].T
    for text, actual in zip(texts, scores(model, documents(spark, texts)), strict=True):
        features = quality_features(text or "", 64)
        interactions = sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(features, 2)
        )
        log_odds = weights[-1] + sum(weights[i] * x for i, x in features) + interactions
        assert actual == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-5)


def test_features_are_independent_of_batching():
    texts = [text or "" for text in edge_case_texts()]
    batched = extract_features(pa.array(texts), pa.array([""] * len(texts)), 1024)
    unbatched = [
        extract_features(pa.array([text]), pa.array([""]), 1024).values
        for text in texts
    ]
    assert [row.tolist() for row in batched] == [row.tolist() for row in unbatched]


def test_word_metadata_interaction_is_learned_and_preserved_on_reload(spark, tmp_path):
    rng = random.Random(0)
    word_source_pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(600)]
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (
                doc_id,
                f"{('left', 'right')[word]} {generate_prose(rng, 2)}",
                None,
                ("web", None)[source],
            )
            for doc_id, (word, source) in enumerate(word_source_pairs)
        ],
    )
    labels = [word ^ source for word, source in word_source_pairs]
    model = train_classifier(
        docs_df, make_df(spark, LABELS_SCHEMA, enumerate(labels[:400])), ["source"]
    )
    actual = np.array(scores(QualityModel.load(model.save(str(tmp_path))), docs_df))
    assert np.mean((actual >= 0.5)[400:] == labels[400:]) >= 0.95


def test_handles_edge_case_texts_and_labels(spark):
    texts = edge_case_texts()
    docs_df = documents(spark, texts)
    labels = [(n, n % 2) for n in range(40)] + [
        (None, 1),
        (41, None),
        (42, 5),
        (1, 0),
        (999, 1),
    ]
    duplicated_df = docs_df.union(docs_df).union(
        docs_df.withColumn("doc_id", lit(None))
    )
    model = train_classifier(
        duplicated_df,
        make_df(spark, LABELS_SCHEMA, labels),
        ["n_chars"],
        max_examples=30,
    )
    actual = scores(model, docs_df)
    assert len(actual) == len(texts) and all(0 <= score <= 1 for score in actual)
    assert actual[texts.index(None)] == actual[texts.index("")]
    assert collect_tuples(model.keep(docs_df), "doc_id") == [
        (n,) for n, s in enumerate(actual) if s >= 0.5
    ]


def test_keeps_all_documents_without_training_examples(spark):
    model = train_classifier(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [(1, 1)])
    )
    docs_df = documents(spark, [None, "text"])
    assert scores(model, docs_df) == [0.5, 0.5] and collect_tuples(
        model.keep(docs_df)
    ) == collect_tuples(docs_df)
    assert scores(model, documents(spark, [])) == []


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_folder, sample_labels, tmp_path
):
    actual = collect_dicts(
        queries.quality_scores(spark, sample_folder).orderBy("doc_id")
    )
    for row in actual:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert row["predicted"] == (row["score"] >= 0.5)
    held_out_rows = [
        row for row in actual if row["held_out"] and row["doc_id"] in sample_labels
    ]
    assert (
        np.mean(
            [row["predicted"] == sample_labels[row["doc_id"]] for row in held_out_rows]
        )
        >= 0.97
    )

    flipped_labels = sample_labels | {
        row["doc_id"]: 1 - sample_labels[row["doc_id"]] for row in held_out_rows
    }
    make_df(spark, LABELS_SCHEMA, flipped_labels.items()).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = queries.read_corpus_table(spark, sample_folder, "documents")
    masked_df = docs_df.withColumns({"lang": lit("x"), "source": lit("y")})
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_dicts(queries.quality_scores(spark, str(tmp_path)).orderBy("doc_id"))
        == actual
    )
