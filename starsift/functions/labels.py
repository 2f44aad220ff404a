"""Sentiment labels from ratings, lexicon scores and predictions, plus review segment filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, lower, upper, when

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"
LABELS = (POSITIVE, NEUTRAL, NEGATIVE)

# Inclusive thresholds: the positive and negative rating bounds, the minimum absolute lexicon
# score for a non-neutral label, and the model confidence range treated as neutral.
MIN_POSITIVE_RATING = 4
MAX_NEGATIVE_RATING = 2
COMPOUND_THRESHOLD = 0.05
NEUTRAL_SCORE_RANGE = (0.45, 0.55)


def rating_to_label(rating: Column) -> Column:
    """Map a star rating to a sentiment label. Three-star and null ratings are neutral."""
    return (
        when(rating >= MIN_POSITIVE_RATING, POSITIVE)
        .when(rating <= MAX_NEGATIVE_RATING, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def compound_to_label(compound: Column) -> Column:
    """Map a compound lexicon score in [-1, 1] to a sentiment label."""
    return (
        when(compound >= COMPOUND_THRESHOLD, POSITIVE)
        .when(compound <= -COMPOUND_THRESHOLD, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def compound_confidence(compound: Column) -> Column:
    """Return the ``compound_to_label`` confidence: score magnitude, or 1 - magnitude if neutral."""
    magnitude = least(F.abs(compound), lit(1.0))
    return when(magnitude >= COMPOUND_THRESHOLD, magnitude).otherwise(1 - magnitude)


def prediction_to_label(label: Column, score: Column) -> Column:
    """Map a binary classifier's predicted label and probability to a three-class sentiment."""
    return (
        when(score.between(*NEUTRAL_SCORE_RANGE), NEUTRAL)
        .when(upper(label).contains("POS"), POSITIVE)
        .otherwise(NEGATIVE)
    )


def label_to_polarity(label: Column) -> Column:
    """Map positive, neutral and negative (exact match) to 1, 0 and -1; anything else to null."""
    return (
        when(label == POSITIVE, 1).when(label == NEUTRAL, 0).when(label == NEGATIVE, -1)
    )


def has_sentiment(sentiment: str) -> Column:
    """Check whether a scored review's lowercased label equals ``sentiment``. Never returns null."""
    return lower("sentiment_label").eqNullSafe(sentiment)


def is_low_rated() -> Column:
    return col("rating") <= MAX_NEGATIVE_RATING


def is_praise() -> Column:
    """Check whether a review is positive or highly rated; null if unrated and not positive."""
    return has_sentiment(POSITIVE) | (col("rating") >= MIN_POSITIVE_RATING)


def is_complaint() -> Column:
    """Check whether a review is negative or low-rated. Can overlap with ``is_praise``."""
    return has_sentiment(NEGATIVE) | is_low_rated()
