"""Time-series metrics over scored reviews. Reviews without a valid date are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    unix_date,
    when,
    zeroifnull,
)

from starsift.functions.dates import format_month, utc_day, parse_utc_month
from starsift.functions.labels import NEGATIVE, is_complaint, has_sentiment
from starsift.operators.keywords import TfIdf, aggregate_by_term
from starsift.operators.ranking import top_k
from starsift.operators.scaling import lookup_join
from starsift.operators.scopes import filter_with_period, filter_with_bank
from starsift.operators.summaries import headline_metrics
from starsift.sources.scratch import stage


def negative_share_aggregates() -> list[Column]:
    """Return aggregate expressions for the review count and the negative share of all reviews."""
    negative_share = count_if(has_sentiment(NEGATIVE)) / count("*")
    return [count("*").alias("review_count"), negative_share.alias("negative_share")]


def negative_share_by_month(scored: DataFrame) -> DataFrame:
    """Compute each bank's monthly negative share. Empty unless the data spans two or more months."""
    reviews = filter_with_period(scored, parse_utc_month("date_text"), "month")
    monthly = stage(reviews.groupBy("bank", "month").agg(*negative_share_aggregates()))
    has_multiple_months = monthly.agg(F.min("month") < F.max("month")).scalar()
    return (
        filter_with_bank(monthly)
        .filter(has_multiple_months)
        .withColumn("month", format_month("month"))
    )


def monthly_kpis(scored: DataFrame) -> DataFrame:
    """Compute each bank's monthly headline metrics and month-over-month rating change."""
    monthly = headline_metrics(
        filter_with_period(scored, parse_utc_month("date_text"), "month"),
        ["bank", "month"],
    )
    window = Window.partitionBy("bank").orderBy("month")
    is_consecutive = lag("month").over(window) == add_months("month", -1)
    rating_change = when(
        is_consecutive, col("avg_rating") - lag("avg_rating").over(window)
    )
    return monthly.select(
        "bank",
        format_month("month").alias("month"),
        "n",
        "avg_rating",
        "pct_positive",
        "pct_negative",
        "top_theme",
        rating_change.alias("rating_change"),
    )


def complaint_spikes(
    scored: DataFrame,
    *,
    baseline_days: int = 28,
    factor: int = 3,
    min_complaints: int = 5,
) -> DataFrame:
    """Count daily complaints per bank and flag days that reach ``factor`` times the trailing mean."""
    complaints = filter_with_period(
        filter_with_bank(scored).filter(is_complaint()), utc_day("date_text"), "day"
    )
    daily = complaints.groupBy("bank", "day").agg(count("*").alias("complaints"))
    trailing_window = (
        Window.partitionBy("bank")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_count = col("complaints")
    trailing_sum = col("recent")
    is_spike = (daily_count >= min_complaints) & (
        daily_count * baseline_days >= factor * trailing_sum
    )
    return daily.withColumn(
        "recent", zeroifnull(F.sum(daily_count).over(trailing_window))
    ).select(
        "bank",
        "day",
        daily_count,
        (trailing_sum / baseline_days).alias("baseline"),
        is_spike.alias("spike"),
    )


def rising_terms(
    scored: DataFrame, tfidf: TfIdf, k: int = 10, min_reviews: int = 2
) -> DataFrame:
    """Return the ``k`` terms per month whose share of all banks' negative reviews grew most."""
    negative = filter_with_period(
        scored.filter(has_sentiment(NEGATIVE)), parse_utc_month("date_text"), "month"
    )
    # Append an empty sentinel term to every review; its count is the month's review total.
    terms = array_append(array_distinct(tfidf.terms("review_text")), "")
    exploded = negative.select("month", explode(terms).alias("term"))
    counts = stage(aggregate_by_term(exploded, ["month"], count("*").alias("now")))

    previous_counts = counts.select(
        add_months("month", 1).alias("month"), "term", col("now").alias("before")
    )
    changes = counts.join(previous_counts, ["month", "term"], "left")
    monthly_totals = changes.filter((col("term") == "") & isnotnull("before")).select(
        "month", col("now").alias("size"), col("before").alias("size_before")
    )
    candidates = changes.filter(
        (col("term") != "") & (col("now") >= min_reviews)
    ).fillna(0)

    # Cross-multiply the two shares instead of dividing, so that ties are exact.
    current, previous = (col(name).cast("decimal(19,0)") for name in ("now", "before"))
    growth = current * col("size_before") - previous * col("size")
    rising = lookup_join(candidates, stage(monthly_totals), ["month"]).filter(
        growth > 0
    )
    return top_k(rising, ["month"], [growth.desc(), "term"], k).select(
        format_month("month").alias("month"),
        "term",
        "rank",
        (col("now") / col("size")).alias("share"),
        (col("before") / col("size_before")).alias("previous_share"),
    )
