from __future__ import annotations

import math
import random

import numpy as np
import onnxruntime
import pytest
from tokenizers import Tokenizer

from starsift import schemas
from starsift.operators.classifiers import (
    PythonModel,
    WordWeights,
    onnx_model,
    onnx_model_from_table,
)
from starsift.operators.lexicon import Lexicon
from starsift.operators.sentiment import with_lexicon_sentiment, with_model_sentiment
from starsift.operators.word_pieces import id_encoder
from starsift.plans.sql import render_sql
from starsift.plans.tagging import analyze_reviews_transformer
from tests.compare import run_sql
from tests.tables import (
    LEXICON,
    MODIFIERS,
    WEIGHTS,
    collect_dicts,
    make_df,
    table_rows,
    collect_tuples,
)
from tests.tiny_network import write_network


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon(
        make_df(spark, schemas.LEXICON.schema, LEXICON),
        make_df(spark, schemas.MODIFIERS.schema, MODIFIERS),
    )


def reviews(spark, *rows):
    numbered_rows = [
        (n, *(row if isinstance(row, tuple) else [row])) for n, row in enumerate(rows)
    ]
    return make_df(spark, "n int, review string, rating string", numbered_rows)


def collect_sentiments(labelled_df) -> list[tuple]:
    rows = collect_tuples(labelled_df, "n", "sentiment_label", "sentiment_score")
    return [(label, round(score, 4)) for _, label, score in rows]


def normalize_score(raw_score: float) -> float:
    return round(raw_score / math.sqrt(raw_score * raw_score + 15), 4)


def test_lexicon_scoring_rules(spark, lexicon):
    raw_scores = {
        "good": 1.9,
        "(Good), :)": 1.9 + 2.0,
        "GOOD": 1.9,
        "GOOD app": 1.9 + 0.733,
        "very bad": -2.5 - 0.293,
        "so very barely good": 1.9 - 0.293 + 0.293 * 0.95 + 0.293 * 0.9,
        "amazing good": 2.8 + 1.9,
        "not not that good": 1.9 * -0.74,
        "not at all that good": 1.9,
        "no good": -1.2 + 1.9 * -0.74,
        "good BUT, bad but ok": 1.9 * 0.5 - 2.5 * 1.5 + 1.2 * 1.5,
        "good button bad": 1.9 - 2.5,
        "bad!!!!!!": -2.5 - 4 * 0.292,
        "good?": 1.9,
        "good???": 1.9 + 3 * 0.18,
        "good????": 1.9 + 0.96,
        "good slow!": 0,
        "very average!": 0,
        None: 0,
    }
    scores = dict(
        collect_tuples(lexicon.score(reviews(spark, *raw_scores)), "review", "compound")
    )
    assert scores == {
        text: normalize_score(raw_score) for text, raw_score in raw_scores.items()
    }


def test_default_modifiers_are_english(spark):
    lexicon = Lexicon(make_df(spark, schemas.LEXICON.schema, LEXICON))
    token_scores = collect_tuples(
        lexicon.explain(reviews(spark, "never really good")), "position", "worth"
    )
    assert token_scores == [(3, pytest.approx((1.9 + 0.293) * -0.74))]


def test_falls_back_to_rating_only_for_blank_text(spark, lexicon):
    reviews_df = reviews(
        spark, ("bad", "5"), ("plain", "5"), (" ", "5"), (None, "1.5"), ("", "9")
    )
    assert collect_sentiments(with_lexicon_sentiment(reviews_df, lexicon)) == [
        ("negative", normalize_score(2.5)),
        ("neutral", 1),
        ("positive", 0),
        ("negative", 0),
        ("neutral", 0),
    ]
    assert collect_sentiments(
        with_lexicon_sentiment(reviews_df.drop("rating"), lexicon)
    )[2] == ("neutral", 0)


def test_word_model_scores_text_truncated_to_window(spark):
    model = WordWeights(make_df(spark, schemas.WEIGHTS.schema, WEIGHTS))
    reviews_df = reviews(
        spark, "Good, GOOD", "ok", "Café", "." * 512 + "bad", (None, "4")
    )
    assert collect_sentiments(with_model_sentiment(reviews_df, model)) == [
        ("positive", 0.9002),
        ("neutral", 0.5498),
        ("positive", 0.5523),
        ("neutral", 0.5),
        ("positive", 0.5),
    ]
    assert collect_sentiments(with_model_sentiment(reviews_df, model, window=None))[
        3
    ] == ("negative", 0.8022)


@pytest.mark.parametrize("batch_size", [1, 3])
def test_python_model_is_called_in_batches(spark, batch_size):
    def load_model():
        def predict(texts):
            assert 0 < len(texts) <= batch_size
            return [
                ("pos" if "+" in text else "other", len(text) / 10) for text in texts
            ]

        return predict

    reviews_df = reviews(spark, "+" * 9, "-" * 8, "+" * 5, (None, "5")).coalesce(1)
    assert collect_sentiments(
        with_model_sentiment(reviews_df, PythonModel(load_model, batch_size))
    ) == [
        ("positive", 0.9),
        ("negative", 0.8),
        ("neutral", 0.5),
        ("positive", 0),
    ]


def test_onnx_model_runs_on_executors(spark, tmp_path):
    model = onnx_model(spark, write_network(tmp_path, dict(WEIGHTS)), batch_size=2)
    reference_model = WordWeights(make_df(spark, schemas.WEIGHTS.schema, WEIGHTS))
    reviews_df = reviews(
        spark, "good app, good", "bad", ("", "1"), None, "ok", "ሰላም"
    ).coalesce(1)
    expected = collect_sentiments(with_model_sentiment(reviews_df, reference_model))
    assert collect_sentiments(with_model_sentiment(reviews_df, model)) == expected


def test_onnx_inputs_are_deduplicated_and_unpadded(spark, tmp_path, monkeypatch):
    input_shapes = []
    original_run = onnxruntime.InferenceSession.run

    def spy_run(session, outputs, inputs):
        input_shapes.append(inputs["input_ids"].shape)
        return original_run(session, outputs, inputs)

    monkeypatch.setattr(onnxruntime.InferenceSession, "run", spy_run)
    predict = onnx_model(
        spark, write_network(tmp_path, dict(WEIGHTS)), batch_size=2
    ).load()
    texts = ["good", "bad " * 100, "bad", "good", "ok", "good " * 600]
    predictions = predict(texts)
    assert sorted(input_shapes) == [(1, 1), (1, 100), (1, 512), (2, 1)]
    assert predictions == [predict([text])[0] for text in texts]


@pytest.mark.parametrize("added", [[], ["good app"]])
def test_per_word_encoding_matches_full_text_tokenization(sample_folder, added):
    files = {
        row["file_name"]: row["content"]
        for row in table_rows(sample_folder, "model_files")
    }
    tokenizer = Tokenizer.from_buffer(files["tokenizer.json"])
    tokenizer.add_tokens(added)
    encode = id_encoder(tokenizer, 16)
    rng = random.Random(0)
    # Fuzz the encoder with synthetic texts built from these fragments.
    fragments = [
        "good",
        " app",
        "NOT",
        "[SEP]",
        "a" * 40,
        *"   \t\n\x00\x1c\xa0\u0301.!éİΣ好ሰ😀",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randrange(40)))
        assert encode(text) == tokenizer.encode(text).ids


def test_transformer_job_matches_unbatched_inference(spark, sample_folder):
    files = {
        row["file_name"]: row["content"]
        for row in table_rows(sample_folder, "model_files")
    }
    tokenizer = Tokenizer.from_buffer(files["tokenizer.json"])
    session = onnxruntime.InferenceSession(files["model.onnx"])

    baseline_table = run_sql(
        render_sql("analyze_reviews_lexicon"), sample_folder
    ).sort_by("review_id")
    actual_rows = collect_dicts(
        analyze_reviews_transformer(spark, sample_folder).orderBy("review_id")
    )
    for row, baseline_row in zip(actual_rows, baseline_table.to_pylist(), strict=True):
        input_ids = np.array([tokenizer.encode(baseline_row["review_text"][:512]).ids])
        inputs = {"input_ids": input_ids, "attention_mask": np.ones_like(input_ids)}
        neg_logit, pos_logit = session.run(None, inputs)[0][0]
        score = 1 / (1 + np.exp(-abs(pos_logit - neg_logit)))
        label = (
            "neutral"
            if score <= 0.55
            else "positive" if pos_logit > neg_logit else "negative"
        )
        expected_sentiment = {"sentiment_label": label, "sentiment_score": score}
        assert row == pytest.approx(baseline_row | expected_sentiment, abs=1e-5)


def test_rejects_model_with_missing_files(spark):
    with pytest.raises(FileNotFoundError, match="model.onnx"):
        onnx_model_from_table(
            make_df(spark, schemas.MODEL_FILES, [("config.json", b"{}")])
        )
