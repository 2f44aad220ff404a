"""Data for the five standard charts, each with ``bank``, ``item`` and ``value`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.operators import summaries, trends
from starsift.operators.keywords import TfIdf

KEYWORDS_PER_CHART = 12
NO_KEYWORDS = "Insufficient corpus for TF-IDF"
_BOX = ["whisker_low", "q1", "median", "q3", "whisker_high"]


def _to_chart_points(df: DataFrame, item_col: str, value_col: str) -> DataFrame:
    return df.select(
        "bank", df[item_col].alias("item"), df[value_col].cast("double").alias("value")
    )


def sentiment_chart(scored: DataFrame) -> DataFrame:
    """Return each label's percentage of a bank's reviews, for a stacked bar chart."""
    return _to_chart_points(summaries.sentiment_mix(scored), "sentiment_label", "pct")


def rating_chart(scored: DataFrame) -> DataFrame:
    """Return the whiskers and quartiles of each bank's ratings, for a box plot."""
    return summaries.rating_distribution(scored).unpivot("bank", _BOX, "item", "value")


def theme_chart(scored: DataFrame) -> DataFrame:
    """Return the review counts of each bank's most frequent themes, for a bar chart."""
    return _to_chart_points(summaries.theme_frequency(scored), "theme", "review_count")


def keyword_chart(scored: DataFrame, tfidf: TfIdf) -> DataFrame:
    """Return each bank's top keywords for a bar chart, or a placeholder if reviews are too few."""
    banks = summaries.filter_with_bank(scored).select("bank").distinct()
    keywords = banks.join(tfidf.top_terms(scored, k=KEYWORDS_PER_CHART), "bank", "left")
    return _to_chart_points(keywords.fillna({"term": NO_KEYWORDS}), "term", "score")


def trend_chart(scored: DataFrame) -> DataFrame:
    """Return each bank's monthly share of negative reviews, for a line chart."""
    return _to_chart_points(
        trends.negative_share_by_month(scored), "month", "negative_share"
    )
