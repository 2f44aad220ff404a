from __future__ import annotations

import math
from collections import Counter

import pytest

from starsift.operators.dictionaries import stop_word_list
from starsift.operators.keywords import TfIdf
from starsift.operators.themes import ThemeRules
from tests.tables import evaluate, make_df, collect_tuples


def make_corpus(spark, texts):
    return make_df(spark, "review_text string", [(text,) for text in texts])


def test_default_rules_assign_best_matching_theme(spark):
    expected = {
        "Cannot login, OTP not received": ("Account Access Issues", 2),
        "Transfer is very slow and app keeps loading": ("Transaction Performance", 3),
        "Please add fingerprint login and budgeting tools": ("Feature Requests", 3),
        "shopping": ("Account Access Issues", 1),
        "fingerprint": ("Account Access Issues", 1),
        "SLOW slow slow, call support": ("Customer Support", 2),
        "ok": ("General Feedback", 0),
        None: ("General Feedback", 0),
    }
    best_matches = evaluate(spark, ThemeRules().best("x"), expected)
    assert [tuple(match.values()) for match in best_matches] == list(expected.values())


def test_empty_rules_fall_back_to_general_feedback(spark):
    assert evaluate(spark, ThemeRules({}).best("x")["theme"], ["slow"]) == [
        "General Feedback"
    ]


def test_keyword_audit_reports_substring_false_positives(spark):
    rules = ThemeRules({"Access": ["pin", "otp"], "Speed": ["slow", "spinner"]})
    corpus_df = make_corpus(spark, ["my pin", "slow spinner", "shopping"])
    assert collect_tuples(rules.audit(corpus_df, "review_text")) == [
        ("Access", "otp", 0, 0, 0),
        ("Access", "pin", 3, 1, 2),
        ("Speed", "slow", 1, 1, 1),
        ("Speed", "spinner", 1, 1, 1),
    ]


def test_ungrouped_top_terms_break_ties_alphabetically(spark):
    corpus_df = make_corpus(spark, ["slow transfer"] * 5 + ["fast and easy ui"] * 5)
    top_terms = collect_tuples(
        TfIdf(stop_word_list()).top_terms(corpus_df, groups=[], k=5),
        "rank",
        "term",
        "score",
    )
    assert [term for _, term, _ in top_terms] == [
        "slow",
        "slow transfer",
        "transfer",
        "easy",
        "easy ui",
    ]
    assert top_terms[0][2] == pytest.approx(5 / math.sqrt(3))


@pytest.mark.parametrize(
    "texts", [[], ["slow app"] * 2, ["slow app"] * 9, ["aa", "bb", None, "👍"]]
)
def test_empty_vocabulary_yields_no_keywords(spark, texts):
    assert TfIdf().top_terms(make_corpus(spark, texts), groups=[]).isEmpty()


def test_tfidf_with_custom_parameters_matches_formula(spark):
    texts = ["aa aa bb", "aa cc", "bb cc cc dd", "dd", "aa ee", "x"]
    documents = [Counter(text.split()) for text in texts]
    idf = {
        term: math.log(7 / (1 + sum(term in document for document in documents))) + 1
        for term in ("aa", "cc", "bb")
    }
    expected = Counter()
    for document in documents:
        weights = {term: document[term] * idf[term] for term in idf if term in document}
        expected.update(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    tfidf = TfIdf(ngram_range=(1, 1), min_docs=1, max_share=1.0, max_terms=3)
    scores = collect_tuples(
        tfidf.top_terms(make_corpus(spark, texts), groups=[]), "term", "score"
    )
    assert dict(scores) == pytest.approx(expected)
