"""Aspect-based sentiment analysis: one sentiment for each theme in a review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from starsift.functions.labels import compound_to_label
from starsift.functions.text import clauses
from starsift.operators.keyword_index import ThemeMatcher
from starsift.operators.lexicon import Lexicon

# Lexicon scores have four decimal places, so scaling them to integers makes their sums exact.
_SCORE_UNITS = 10_000


def aspect_sentiment(
    reviews: DataFrame, lexicon: Lexicon, matcher: ThemeMatcher
) -> DataFrame:
    """Compute the clause count, mean score and sentiment label per ``row_no`` and ``theme``.

    Each clause is assigned a theme and a lexicon score independently, so the positive and negative
    clauses in "easy to use but transfers fail" do not cancel out.
    """
    exploded = reviews.select("row_no", explode(clauses("review")).alias("clause"))
    scored = matcher.assign(lexicon.score(exploded, "clause"), "clause")
    scaled_sum = F.sum(F.round(col("compound") * _SCORE_UNITS).cast("bigint"))
    aspects = scored.groupBy("row_no", col("identified_theme").alias("theme")).agg(
        count("*").cast("int").alias("clauses"),
        (scaled_sum / (count("*") * _SCORE_UNITS)).alias("compound"),
    )
    return aspects.withColumn("sentiment_label", compound_to_label(col("compound")))
