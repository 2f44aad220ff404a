"""Complaint analysis: market comparison, recurring complaints and phrases that match no theme."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from starsift.defaults import ACCESS_THEME
from starsift.functions.dates import utc_day
from starsift.functions.labels import (
    NEGATIVE,
    is_complaint,
    has_sentiment,
    is_low_rated,
)
from starsift.functions.numbers import nan_to_null
from starsift.functions.text import is_blank, find_keywords, ngrams, words
from starsift.operators.keyword_index import ThemeMatcher
from starsift.operators.ranking import first_per_key, top_k
from starsift.operators.scopes import filter_with_theme, filter_with_bank

ACCESS_KEYWORDS = ("login", "otp", "password")


def compare_themes_to_market(scored: DataFrame) -> DataFrame:
    """Return each theme's complaint share per bank, its share at all other banks, and the lift."""
    complaints = filter_with_theme(scored).filter(is_complaint())
    counts = complaints.groupBy("bank", "theme").agg(count("*").alias("complaints"))
    complaint_count = col("complaints")
    totals = counts.withColumns(
        {
            "of_bank": F.sum(complaint_count).over(Window.partitionBy("bank")),
            "of_theme": F.sum(complaint_count).over(Window.partitionBy("theme")),
        }
    ).withColumn("of_market", counts.agg(F.sum(complaint_count)).scalar())

    share = complaint_count / col("of_bank")
    others_share = try_divide(
        col("of_theme") - complaint_count, col("of_market") - col("of_bank")
    )
    return totals.select(
        *counts.columns,
        share.alias("share"),
        others_share.alias("others_share"),
        try_divide(share, others_share).alias("lift"),
    )


def rating_impact(scored: DataFrame) -> DataFrame:
    """Compute how much each bank's mean rating would rise without each theme's complaints.

    The resulting ``stars_lost`` reflects both the frequency and the severity of the complaints.
    """
    rated = filter_with_bank(scored).filter(col("rating").between(1, 5))
    theme = when(
        is_complaint() & ~is_blank("identified_theme"), col("identified_theme")
    )
    theme_totals = rated.groupBy("bank", theme.alias("theme")).agg(
        count("*").alias("complaints"), F.sum("rating").alias("stars")
    )
    bank_window = Window.partitionBy("bank")
    review_count = F.sum("complaints").over(bank_window)
    rating_sum = F.sum("stars").over(bank_window)
    avg_without_theme = try_divide(
        rating_sum - col("stars"), review_count - col("complaints")
    )
    return theme_totals.select(
        "bank",
        "theme",
        "complaints",
        (rating_sum / review_count).alias("avg_rating"),
        (avg_without_theme - rating_sum / review_count).alias("stars_lost"),
    ).filter(isnotnull("theme"))


def top_complaint_examples(scored: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` distinct negative texts per bank and theme by model confidence."""
    negative = filter_with_theme(scored).filter(
        has_sentiment(NEGATIVE) & ~is_blank("review_text")
    )
    negative = negative.withColumn("sentiment_score", nan_to_null("sentiment_score"))
    order_by = [desc("sentiment_score"), "review_id"]
    deduplicated = first_per_key(negative, ["bank", "theme", "review_text"], order_by)
    return top_k(deduplicated, ["bank", "theme"], order_by, k).select(
        "bank", "theme", "rank", "review_id", "review_text", "sentiment_score"
    )


def find_recurring_complaints(
    scored: DataFrame,
    theme: str = ACCESS_THEME,
    keywords: Sequence[str] = ACCESS_KEYWORDS,
) -> DataFrame:
    """Return the count and date range of ``theme`` complaints per bank and mentioned keyword."""
    complaints = filter_with_bank(scored).filter(
        (col("identified_theme") == theme) & is_complaint()
    )
    mentions = complaints.select(
        "bank",
        utc_day("date_text").alias("day"),
        explode(find_keywords("review_text", keywords)).alias("keyword"),
    )
    return mentions.groupBy("bank", "keyword").agg(
        count("*").alias("complaints"),
        count_distinct(trunc("day", "month")).alias("months"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def unthemed_phrases(
    scored: DataFrame, matcher: ThemeMatcher, stop_words: Collection[str], k: int = 100
) -> DataFrame:
    """Return the ``k`` bigrams found in the most low-rated reviews that match no theme keyword."""
    low_rated = matcher.assign(
        scored.filter(is_low_rated()), "review_text", score="_score"
    )
    is_unmatched = col("_score") == 0
    phrases = when(
        is_unmatched, array_distinct(ngrams(words("review_text", stop_words), 2, 2))
    )
    occurrences = low_rated.select("bank", explode(phrases).alias("phrase"))
    counts = occurrences.groupBy("phrase").agg(
        count("*").alias("review_count"), count_distinct("bank").alias("bank_count")
    )
    top_phrases = counts.orderBy(desc("review_count"), "phrase").limit(k)
    sorted_phrases = sort_array(
        collect_list(struct(-col("review_count"), *counts.columns))
    )
    return top_phrases.select(posexplode(sorted_phrases)).select(
        "col.phrase",
        (col("pos") + 1).alias("rank"),
        "col.review_count",
        "col.bank_count",
    )
