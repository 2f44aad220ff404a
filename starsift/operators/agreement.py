"""Agreement metrics comparing sentiment labels with lexicon scores and star ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, try_divide, when

from starsift.functions.labels import (
    LABELS,
    compound_to_label,
    label_to_polarity,
    rating_to_label,
)
from starsift.functions.numbers import nan_to_null
from starsift.operators.scopes import filter_with_bank


def _filter_labelled(scored: DataFrame) -> DataFrame:
    reviews = filter_with_bank(scored).withColumn(
        "text_label", lower("sentiment_label")
    )
    return reviews.filter(col("text_label").isin(*LABELS))


def lexicon_agreement(scored: DataFrame) -> DataFrame:
    """Compute the label agreement rate, opposite-polarity count and Cohen's kappa per bank."""
    model = col("text_label")
    lexicon = col("lexicon_label")
    pairs = _filter_labelled(scored).filter(nan_to_null("compound").isNotNull())
    pairs = pairs.withColumn("lexicon_label", compound_to_label(col("compound")))

    n = count("*")
    agreement = count_if(model == lexicon) / n
    expected_agreement = sum(
        (count_if(model == label) / n) * (count_if(lexicon == label) / n)
        for label in LABELS
    )
    metrics = pairs.groupBy("bank").agg(
        n.alias("compared"),
        agreement.alias("agreement"),
        count_if(label_to_polarity(model) * label_to_polarity(lexicon) < 0).alias(
            "opposite"
        ),
        try_divide(agreement - expected_agreement, 1 - expected_agreement).alias(
            "kappa"
        ),
    )
    # Floating-point error can leave kappa slightly nonzero for exactly chance-level agreement.
    kappa = col("kappa")
    return metrics.withColumn(
        "kappa", when(F.abs(kappa) <= 1e-12, 0.0).otherwise(kappa)
    )


def rating_agreement(scored: DataFrame) -> DataFrame:
    """Compute the distribution of text labels for each bank and rating-derived label."""
    rated = _filter_labelled(scored).filter(col("rating").between(1, 5))
    counts = rated.groupBy(
        "bank", rating_to_label(col("rating")).alias("star_label"), "text_label"
    ).agg(count("*").alias("review_count"))
    total = F.sum("review_count").over(Window.partitionBy("bank", "star_label"))
    return counts.withColumn("share", col("review_count") / total)
