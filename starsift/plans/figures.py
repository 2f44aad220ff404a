"""Queries for exact and approximate review metrics, per bank and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import agreement, complaints, estimates, summaries, trends
from starsift.plans.inputs import Inputs


def sentiment_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean confidence, net sentiment and positive and negative percentages per bank."""
    inputs = Inputs(spark, folder)
    return summaries.sentiment_by_bank(inputs["scored_reviews"])


def sentiment_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean confidence and the percentage labelled positive per bank and rating."""
    inputs = Inputs(spark, folder)
    return summaries.sentiment_by_rating(inputs["scored_reviews"])


def sentiment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute review counts and percentages per bank and sentiment label."""
    inputs = Inputs(spark, folder)
    return summaries.sentiment_mix(inputs["scored_reviews"])


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bank's box-plot statistics and star counts."""
    inputs = Inputs(spark, folder)
    return summaries.rating_distribution(inputs["scored_reviews"])


def theme_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bank's eight most frequent themes."""
    inputs = Inputs(spark, folder)
    return summaries.theme_frequency(inputs["scored_reviews"])


def negative_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bank's monthly share of negative reviews."""
    inputs = Inputs(spark, folder)
    return trends.negative_share_by_month(inputs["scored_reviews"])


def cross_bank_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compare banks by review count, mean rating, sentiment shares and top theme."""
    inputs = Inputs(spark, folder)
    return summaries.headline_metrics(inputs["scored_reviews"])


def bank_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute review count, mean rating, label counts and segment sizes for every bank."""
    inputs = Inputs(spark, folder)
    return summaries.bank_profile(inputs["scored_reviews"], inputs["bank_apps"])


def slow_transfer_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Count each bank's reviews that mention slowness, loading or transfers."""
    inputs = Inputs(spark, folder)
    return summaries.mention_rate(inputs["scored_reviews"])


def recurring_access_complaints(spark: SparkSession, folder: str) -> DataFrame:
    """Count login complaints and the months in which they occur."""
    inputs = Inputs(spark, folder)
    return complaints.find_recurring_complaints(inputs["scored_reviews"])


def pain_themes_vs_market(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each theme's share of a bank's complaints with its share at all other banks."""
    inputs = Inputs(spark, folder)
    return complaints.compare_themes_to_market(inputs["scored_reviews"])


def backend_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between model and lexicon labels per bank."""
    inputs = Inputs(spark, folder)
    return agreement.lexicon_agreement(inputs["scored_reviews"])


def star_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure disagreement between text sentiment and star ratings per bank."""
    inputs = Inputs(spark, folder)
    return agreement.rating_agreement(inputs["scored_reviews"])


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bank's monthly headline metrics."""
    inputs = Inputs(spark, folder)
    return trends.monthly_kpis(inputs["scored_reviews"])


def complaint_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily complaints per bank and flag spikes against the trailing four-week mean."""
    inputs = Inputs(spark, folder)
    return trends.complaint_spikes(inputs["scored_reviews"])


def approx_distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct ids and texts per bank to predict row counts after deduplication."""
    inputs = Inputs(spark, folder)
    return estimates.distinct_ids_and_texts(inputs["raw_reviews"])


def approx_confidence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of model confidence per bank and label."""
    inputs = Inputs(spark, folder)
    return estimates.confidence_quantiles(inputs["scored_reviews"])


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each bank's most frequent terms without counting its whole vocabulary."""
    inputs = Inputs(spark, folder)
    return estimates.frequent_terms(inputs.texts("raw_reviews"), inputs.tfidf())


def rating_plot_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw an unbiased, deterministic sample of 200 reviews per bank for the rating chart."""
    inputs = Inputs(spark, folder)
    return estimates.sample_per_bank(inputs["scored_reviews"])
