"""Queries that extract keywords, phrases and term statistics from reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import cleaning, complaints, keywords, summaries, trends
from starsift.operators.scaling import spread
from starsift.plans.inputs import Inputs
from starsift.sources.scratch import stage


def term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bank's unigrams and bigrams, with their frequencies and vocabulary rank."""
    data = Inputs(spark, folder)
    return data.tfidf().term_stats(data["scored_reviews"])


def review_term_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sparse TF-IDF document-term matrix of the reviews, fitted per bank."""
    data = Inputs(spark, folder)
    weights_df = data.tfidf().weights(data["scored_reviews"])
    return weights_df.select("review_id", "term", "bank", "occurrences", "weight")


def top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bank's top 20 TF-IDF keywords."""
    data = Inputs(spark, folder)
    return data.tfidf().top_terms(data["scored_reviews"]).drop("doc_freq")


def segment_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten keywords per bank and sentiment segment (positive or negative)."""
    data = Inputs(spark, folder)
    return keywords.segment_keywords(data["scored_reviews"], data.tfidf())


def themes_per_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize cleaned reviews as one record per bank: review count, top keywords and themes."""
    data = Inputs(spark, folder)
    clean_df = stage(cleaning.clean(data["raw_reviews"]).select("bank", "review"))
    themed_df = data.themes().assign(spread(clean_df))
    return summaries.themes_per_bank(
        themed_df, data.tfidf().top_terms(clean_df, text="review")
    )


def feature_request_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bank's feature request keywords and the number of banks that share each one."""
    data = Inputs(spark, folder)
    return keywords.requested_features(data["scored_reviews"], data.tfidf())


def unthemed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent phrases in low-rated reviews that match no theme rule."""
    data = Inputs(spark, folder)
    scored_df = data.texts("scored_reviews")
    return complaints.unthemed_phrases(scored_df, data.themes(), data.stop_words())


def rising_complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's fastest-rising terms in negative reviews across all banks."""
    data = Inputs(spark, folder)
    return trends.rising_terms(data.texts("scored_reviews"), data.tfidf())
