"""Model training jobs. Classifiers use a time-based train/test split."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from starsift.defaults import GENERAL_THEME
from starsift.functions.dates import utc_day
from starsift.functions.labels import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    prediction_to_label,
    rating_to_label,
)
from starsift.functions.text import is_blank
from starsift.jobs.results import JobResult, write_reports
from starsift.learning.clusters import cluster_complaints, describe_clusters
from starsift.learning.evaluation import compute_label_metrics, compute_binary_metrics
from starsift.learning.naive_bayes import NaiveBayes
from starsift.learning.topics import CONVERGENCE_TOLERANCE, discover_topics
from starsift.operators.scaling import lookup_join, spread
from starsift.sources.datasets import write_dataset
from starsift.sources.scratch import stage


def _split(
    labelled: DataFrame, label_col: str, test_from: date
) -> tuple[DataFrame, DataFrame]:
    """Split distinct, dated, non-blank reviews into train (before ``test_from``) and test sets."""
    is_test = col("is_later")
    reviews = stage(
        labelled.filter(~is_blank("review_text"))
        .select(
            "review_id",
            "review_text",
            label_col,
            (utc_day("date_text") >= test_from).alias("is_later"),
        )
        .distinct()
    )
    return spread(reviews.filter(~is_test)), spread(reviews.filter(is_test))


def run_sentiment_training(
    scored: DataFrame, model_folder: str, test_from: date
) -> JobResult:
    """Train a text classifier for 4-5 versus 1-2 star reviews and return its test predictions."""
    rated = scored.filter(col("rating").between(1, 5))
    rated = rated.withColumn("star_label", rating_to_label(col("rating")))
    train_df, test_df = _split(
        rated.filter(col("star_label") != NEUTRAL), "star_label", test_from
    )
    model = NaiveBayes.train(
        train_df, "review_text", "star_label", [NEGATIVE, POSITIVE], model_folder
    )

    probs = col("chances")
    p_positive = col("p_positive")
    predictions = (
        model.probabilities(test_df, "review_text", "chances")
        .withColumn(
            "p_positive", coalesce(probs[POSITIVE], 1 - probs[NEGATIVE], lit(0.5))
        )
        .select("review_id", "star_label", "p_positive")
    )
    polarity = when(p_positive > 0.5, POSITIVE).otherwise(NEGATIVE)
    predictions = predictions.withColumn(
        "sentiment_label", prediction_to_label(polarity, p_positive)
    )
    test_predictions = write_dataset(
        predictions, f"{model_folder}/test_predictions.parquet"
    )
    metrics = compute_binary_metrics(
        test_predictions, "p_positive", col("star_label") == POSITIVE
    )
    reports = write_reports(scored.sparkSession, model_folder, quality=lambda: metrics)
    return JobResult(test_predictions, reports)


def run_theme_training(
    scored: DataFrame, themes: Sequence[str], model_folder: str, test_from: date
) -> JobResult:
    """Train a classifier for ``themes`` and the general theme, and return its test predictions."""
    labels = list(dict.fromkeys([*themes, GENERAL_THEME]))
    tagged = scored.filter(col("identified_theme").isin(labels))
    train_df, test_df = _split(tagged, "identified_theme", test_from)
    model = NaiveBayes.train(
        train_df, "review_text", "identified_theme", labels, model_folder
    )

    predictions = model.classify(test_df, "review_text", "verdict").select(
        "review_id",
        "identified_theme",
        coalesce("verdict.label", lit(GENERAL_THEME)).alias("predicted_theme"),
    )
    test_predictions = write_dataset(
        predictions, f"{model_folder}/test_predictions.parquet"
    )
    metrics = compute_label_metrics(
        test_predictions, "identified_theme", "predicted_theme"
    )
    reports = write_reports(scored.sparkSession, model_folder, quality=lambda: metrics)
    return JobResult(test_predictions, reports)


def run_clustering(
    scored: DataFrame, stop_words: Collection[str], output_folder: str, k: int = 8
) -> JobResult:
    """Group low-rated reviews into ``k`` clusters and report each cluster's size and top words."""
    clustered = cluster_complaints(scored, stop_words, k)
    assignments = write_dataset(clustered, f"{output_folder}/members.parquet")
    reports = write_reports(
        scored.sparkSession,
        output_folder,
        clusters=lambda: describe_clusters(assignments),
    )
    not_converged = not assignments.filter(~col("settled")).isEmpty()
    notes = (
        ["The clusters had not settled when the iterations ran out"]
        if not_converged
        else []
    )
    return JobResult(assignments.select("review_id", "cluster"), reports, notes)


def run_topic_discovery(
    scored: DataFrame, stop_words: Collection[str], output_folder: str, k: int = 10
) -> JobResult:
    """Write each review's distribution over ``k`` topics, and report topic shares and top terms."""
    result = discover_topics(scored, stop_words, k)
    reports = write_reports(
        scored.sparkSession, output_folder, topics=lambda: result.topics
    )
    distributions = write_dataset(result.mixes, f"{output_folder}/mixes.parquet")
    with_terms = lookup_join(distributions, reports["topics"], ["topic"], "left")
    note = f"The topics had not settled: the last pass still moved {result.moved:.1%} of the words"
    notes = [note] if result.moved >= CONVERGENCE_TOLERANCE else []
    return JobResult(
        with_terms.select("review_id", "topic", "topic_terms", "topic_mix"),
        reports,
        notes,
    )
