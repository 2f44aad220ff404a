from __future__ import annotations

import random
import string
from collections import Counter
from datetime import date
from itertools import islice, product

import numpy as np
import pytest
import regex
from pyspark.sql.functions import lit

from starsift import schemas
from starsift.jobs import train
from starsift.learning import clusters, topics, valences
from starsift.learning.naive_bayes import NaiveBayes
from starsift.operators.sentiment import with_model_sentiment
from starsift.plans import models
from starsift.plans.inputs import Inputs
from starsift.plans.sql import render_sql
from tests.compare import run_sql
from tests.tables import (
    collect_dicts,
    make_df,
    table_rows,
    collect_tuples,
    write_tables,
)

TEST_START_DATE = date(2025, 7, 1)
EARLY = "2025-06-30T23:00:00"
LATE = "2025-06-30T23:00:00-02:00"


@pytest.fixture(scope="module")
def data(spark, sample_folder):
    return Inputs(spark, sample_folder)


def make_scored_reviews(spark, rows):
    """Build a scored reviews DataFrame from (text, rating, date) tuples."""
    return make_df(
        spark,
        schemas.ANALYSIS.schema,
        [
            {
                "review_id": n,
                "review_text": text,
                "rating": rating,
                "date_text": date_text,
            }
            for n, (text, rating, date_text) in enumerate(rows)
        ],
    )


def get_holdout_ids(folder: str, condition: str) -> list[int]:
    return run_sql(
        f"""
        SELECT DISTINCT review_id FROM scored_reviews
        WHERE {condition} AND NOT ({render_sql("is_blank", "review_text")})
            AND ({render_sql("utc_day", "date_text")}) >= DATE '{TEST_START_DATE}'
        ORDER BY review_id
    """,
        folder,
    )[0].to_pylist()


def test_sentiment_model_meets_holdout_auc_and_works_as_backend(spark, data, tmp_path):
    job = train.run_sentiment_training(
        data["scored_reviews"], tmp_path, TEST_START_DATE
    )
    ids, true_labels, p_positive, predicted_labels = map(
        np.array, zip(*collect_tuples(job.rows))
    )
    assert list(ids) == get_holdout_ids(data.folder, "rating IN (1, 2, 4, 5)")
    assert (
        predicted_labels
        == np.select(
            [p_positive > 0.55, p_positive < 0.45], ["positive", "negative"], "neutral"
        )
    ).all()

    auc = (
        np.sign(
            p_positive[true_labels == "positive", None]
            - p_positive[true_labels == "negative"]
        ).mean()
        + 1
    ) / 2
    assert auc >= 0.85
    assert job.reports["quality"].first().auc == pytest.approx(auc, abs=0.002)

    reviews_df = make_df(
        spark, "review string", [("excellent, I love it",), ("terrible, it failed",)]
    )
    labelled_df = with_model_sentiment(reviews_df, NaiveBayes(spark, tmp_path))
    assert [row[1] for row in collect_tuples(labelled_df)] == ["positive", "negative"]


def test_theme_model_predicts_holdout_labels(data, tmp_path):
    themes = data.themes().themes
    job = train.run_theme_training(
        data["scored_reviews"], themes, tmp_path, TEST_START_DATE
    )
    ids, actual, predicted = map(np.array, zip(*collect_tuples(job.rows)))
    known_theme_filter = "identified_theme IN (SELECT theme FROM theme_rules UNION SELECT 'General Feedback')"
    assert list(ids) == get_holdout_ids(data.folder, known_theme_filter)

    is_correct = actual == predicted
    assert is_correct.mean() >= 0.8
    metrics_by_label = {
        label: metrics for label, *metrics in collect_tuples(job.reports["quality"])
    }
    assert metrics_by_label[None] == pytest.approx(
        [len(ids), is_correct.mean(), is_correct.mean()]
    )
    predicted_mask = predicted == themes[0]
    actual_mask = actual == themes[0]
    expected = [
        actual_mask.sum(),
        is_correct[predicted_mask].mean(),
        is_correct[actual_mask].mean(),
    ]
    assert metrics_by_label[themes[0]] == pytest.approx(expected)


def test_holdout_ratings_do_not_leak_into_predictions(spark, tmp_path):
    train_rows = [
        ("fine", 5, EARLY),
        ("fine 👍", 4, EARLY),
        ("poor", 1, EARLY),
        ("poor", 2, EARLY),
    ]
    holdout_rows = [
        ("fine", 1, LATE),
        ("FINE", 5, LATE),
        ("new", 5, LATE),
        ("new", 5, LATE),
    ]
    job = train.run_sentiment_training(
        make_scored_reviews(spark, train_rows + holdout_rows), tmp_path, TEST_START_DATE
    )
    # With a three-word vocabulary, the smoothed likelihoods of "fine" are 3/6 and 1/5.
    assert [row[2] for row in collect_tuples(job.rows)] == pytest.approx(
        [5 / 7, 5 / 7, 0.5, 0.5]
    )


@pytest.mark.parametrize(
    ("earlier", "expected"), [([], 0.5), ([("poor", 1, EARLY)], 0.0)]
)
def test_training_handles_empty_or_single_class_data(
    spark, tmp_path, earlier, expected
):
    reviews_df = make_scored_reviews(spark, [*earlier, ("fine", 5, LATE)])
    job = train.run_sentiment_training(reviews_df, tmp_path, TEST_START_DATE)
    assert job.rows.first().p_positive == expected
    tagged_df = reviews_df.withColumn("identified_theme", lit("Speed"))
    prediction = train.run_theme_training(
        tagged_df, ["Speed"], tmp_path, TEST_START_DATE
    ).rows.first()
    assert prediction.predicted_theme == ("Speed" if earlier else "General Feedback")


def build_incidence_matrix(
    documents: list[set[str]], vocabulary: list[str]
) -> np.ndarray:
    return np.array(
        [[word in document for word in vocabulary] for document in documents], float
    )


def test_complaint_clusters_are_compact_and_converged(data, tmp_path):
    documents = {
        row["doc"]: set(row["words"])
        for row in run_sql(
            f"""
        WITH low AS (
            SELECT DISTINCT review_id AS doc, 0 AS grp, review_text AS text
            FROM scored_reviews WHERE rating <= 2
        )
        SELECT doc, list(term) AS words FROM ({render_sql("term_occurrences", "low")})
        WHERE NOT contains(term, ' ') GROUP BY doc ORDER BY doc
    """,
            data.folder,
        ).to_pylist()
    }
    doc_freq = Counter(word for words in documents.values() for word in words)
    vocabulary = sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[:500]
    documents = {
        doc: words for doc, words in documents.items() if words & set(vocabulary)
    }

    job = train.run_clustering(data["scored_reviews"], data.stop_words(), tmp_path)
    ids, labels = map(np.array, zip(*collect_tuples(job.rows)))
    assert list(ids) == list(documents) and set(labels) == set(range(1, 9))
    assert dict(collect_tuples(job.reports["clusters"], "cluster", "size")) == Counter(
        labels
    )

    points = build_incidence_matrix(list(documents.values()), vocabulary)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centroids = [
        points[labels == cluster_id].mean(axis=0) for cluster_id in range(1, 9)
    ]
    distances = np.array(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_distances = distances[labels - 1, np.arange(len(points))]
    assert (assigned_distances <= distances.min(axis=0) + 1e-12).mean() >= 0.98
    assert (
        assigned_distances.sum() <= 0.94 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [0, 1, 3, 8])
def test_up_to_k_distinct_complaints_get_separate_clusters(spark, kinds):
    rows = [(f"broken w{i}", 1, None) for i in range(kinds)]
    rows += [("", 1, None), ("xx", 3, None)]
    rows += rows[:1] * 500
    assignments = collect_dicts(
        clusters.cluster_complaints(make_scored_reviews(spark, rows), stop_words=[])
    )
    assert len({row["cluster"] for row in assignments}) == kinds
    assert len({(row["cluster"], *row["words"]) for row in assignments}) == kinds


def test_clustering_reports_non_convergence_at_max_iterations(data):
    clustered_df = clusters.cluster_complaints(
        data["scored_reviews"], [], k=3, max_iterations=1
    )
    assert collect_tuples(clustered_df.select("settled").distinct()) == [(False,)]


@pytest.fixture
def correlated_folder(tmp_path):
    """Write synthetic reviews using 2,000 words in correlated pairs, above the solver's block size."""
    rng = random.Random(0)
    stems = map("".join, islice(product(string.ascii_lowercase, repeat=3), 1000))
    valence_by_stem = {stem: rng.gauss(0, 0.5) for stem in stems}
    rows = []
    for review_id in range(5000):
        sampled_stems = rng.sample(list(valence_by_stem), 5)
        text = " ".join(
            stem + suffix
            for stem in sampled_stems
            for suffix in "xy"
            if rng.random() < 0.9
        )
        rating = min(max(round(3 + sum(map(valence_by_stem.get, sampled_stems))), 1), 5)
        rows.append({"review_id": review_id, "review_text": text, "rating": rating})
    return write_tables(tmp_path, {"scored_reviews": rows})


@pytest.mark.parametrize(
    "folder", ["sample_folder", "awkward_folder", "correlated_folder"]
)
def test_solver_minimizes_ridge_loss(spark, request, folder):
    folder = request.getfixturevalue(folder)
    reviews = {
        row["review_id"]: row
        for row in table_rows(folder, "scored_reviews")
        if row["review_text"] is not None and row["rating"] in range(1, 6)
    }.values()
    documents = [
        set(regex.findall(r"\p{L}+", row["review_text"].lower())) for row in reviews
    ]
    doc_freq = Counter(word for words in documents for word in words)
    lexicon = {row["token"] for row in table_rows(folder, "lexicon_words")}

    valence_rows = collect_tuples(models.learn_word_valences(spark, folder))
    assert [row[:3] for row in valence_rows] == sorted(
        (word, count, word in lexicon)
        for word, count in doc_freq.items()
        if count >= 10
    )

    x = build_incidence_matrix(documents, [row[0] for row in valence_rows])
    y = np.array([row["rating"] for row in reviews], float)
    y -= y.mean()

    def ridge_loss(weights):
        return ((y - x @ weights) ** 2).sum() + 10 * (weights**2).sum()

    optimal_weights = np.linalg.solve(x.T @ x + 10 * np.eye(len(valence_rows)), x.T @ y)
    assert ridge_loss(np.array([row[3] for row in valence_rows])) <= 1.001 * ridge_loss(
        optimal_weights
    )


def test_solver_iterations_do_not_shuffle_reviews(
    spark, correlated_folder, monkeypatch
):
    plans = []
    original_scratch_table = valences.ScratchTable

    def spy_scratch_table(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_scratch_table(df)

    monkeypatch.setattr(valences, "ScratchTable", spy_scratch_table)
    broadcast_result = dict(
        collect_tuples(
            models.learn_word_valences(spark, correlated_folder), "word", "valence"
        )
    )
    assert len(plans) > 1 and not any(
        "hashpartitioning(example" in plan for plan in plans
    )

    monkeypatch.setattr(valences, "MAX_BROADCAST_WORDS", len(broadcast_result) - 1)
    shuffle_result = dict(
        collect_tuples(
            models.learn_word_valences(spark, correlated_folder), "word", "valence"
        )
    )
    assert "hashpartitioning(example" in plans[-1] and shuffle_result == pytest.approx(
        broadcast_result, abs=1e-9
    )


@pytest.mark.parametrize(
    ("count", "expected"),
    [
        (0, []),
        (9, []),
        (10, [("same", 10, False, 0.0)]),
    ],
)
def test_valences_with_too_few_reviews_or_constant_ratings(spark, count, expected):
    reviews_df = make_scored_reviews(spark, [("Same", 4, None)] * count)
    lexicon_df = make_df(spark, "token string", [])
    assert collect_tuples(valences.learn_valences(reviews_df, lexicon_df)) == expected


def test_topics_align_with_labelled_themes(spark, data):
    topic_rows = collect_dicts(models.discover_topics(spark, data.folder))
    theme_by_review = dict(
        collect_tuples(data["scored_reviews"], "review_id", "identified_theme")
    )
    assert sorted(row["review_id"] for row in topic_rows) == sorted(theme_by_review)

    assigned_rows = [row for row in topic_rows if row["topic"]]
    assert all(sum(row["topic_mix"]) == pytest.approx(1) for row in assigned_rows)
    assert all(len(row["topic_terms"]) == 10 for row in assigned_rows)

    rule_themes = set(data.themes().themes)
    pair_counts = Counter(
        (row["topic"], theme_by_review[row["review_id"]]) for row in assigned_rows
    )
    topic_matches = sum(
        max(pair_counts[topic, theme] for theme in rule_themes)
        for topic in range(1, 11)
    )
    baseline_matches = max(
        sum(pair_counts[topic, theme] for topic in range(1, 11))
        for theme in rule_themes
    )
    assert topic_matches >= 1.5 * baseline_matches


def test_recovers_multilingual_topics_with_rare_words(spark, tmp_path):
    # Synthetic vocabularies for three topics.
    vocabularies = [
        [f"{stem}{n}" for n in range(10)] for stem in ("fee", "сбой", "ሰላም")
    ]
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(vocabularies[n % 3], k=8)) + f" once{n}"
        for n in range(3000)
    ]
    reviews_df = make_scored_reviews(
        spark, [(text, 3, None) for text in [*texts, "once1", "好"]]
    )
    job = train.run_topic_discovery(reviews_df, [], tmp_path, k=3)

    assert (
        not job.notes
        and topics.discover_topics(reviews_df, [], 3, passes=2).moved > 0.002
    )
    topic_report = collect_dicts(job.reports["topics"])
    assert sorted(sorted(row["topic_terms"]) for row in topic_report) == vocabularies
    assert sum(row["share"] for row in topic_report) == pytest.approx(1)
    review_terms = [
        sorted(terms)
        for _, terms in collect_tuples(job.rows, "review_id", "topic_terms")
    ]
    assert (
        review_terms[:-1] == [*vocabularies * 1000, vocabularies[1]]
        and review_terms[-1]
    )


@pytest.mark.parametrize("texts", [[], ["?!", "the", None]])
def test_reviews_without_words_have_no_topic(spark, texts):
    result = topics.discover_topics(
        make_scored_reviews(spark, [(t, 5, None) for t in texts]), ["the"], passes=2
    )
    assert collect_tuples(result.mixes) == [
        (review_id, None, None) for review_id in range(len(texts))
    ]
    assert collect_tuples(result.topics) == []
