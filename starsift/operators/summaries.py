"""Per-bank metrics over scored reviews.

Reviews without a bank are excluded. Shares, ranks and quantiles are always computed from
aggregated counts, so no window partition holds a bank's individual reviews.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    percentile,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from starsift.functions import labels
from starsift.functions.labels import LABELS, NEGATIVE, POSITIVE
from starsift.functions.numbers import nan_to_null, ratio_or_zero
from starsift.functions.text import find_keywords
from starsift.operators.keywords import term_lists
from starsift.operators.ranking import top_k
from starsift.operators.scaling import shuffle_partitions
from starsift.operators.scopes import filter_with_theme, filter_with_bank

SLOWNESS_KEYWORDS = ("slow", "loading", "transfer")
KEYWORDS_PER_BANK = 15


def _sentiment_totals(
    scored: DataFrame, group_cols: Sequence[str], tallied: bool = False
) -> DataFrame:
    """Aggregate the counts and sums needed for each group's sentiment metrics."""
    label = col("sentiment_label")
    score = nan_to_null("sentiment_score")
    aggregates = {
        "n": F.count("*"),
        "with_score": F.count(score),
        "score_sum": F.sum(score),
        "with_value": F.count(labels.label_to_polarity(label)),
        POSITIVE: count_if(label == POSITIVE),
        NEGATIVE: count_if(label == NEGATIVE),
    }
    if tallied:
        aggregates = {name: F.sum(name) for name in aggregates}
    return scored.groupBy(*group_cols).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def preaggregate_reviews(scored: DataFrame) -> DataFrame:
    """Pre-aggregate reviews by bank, rating and theme so that several summaries share one scan.

    Pass the result to a summary with ``tallied=True`` to get the same metrics as from the reviews.
    """
    return _sentiment_totals(
        filter_with_bank(scored), ["bank", "rating", "identified_theme"]
    )


def _label_percent(label: str) -> Column:
    """Return the percentage of rows with ``label``. The denominator includes unlabelled reviews."""
    return 100.0 * col(label) / col("n")


def _confidence_columns() -> list[Column]:
    return [
        col("with_score").alias("review_count"),
        try_divide("score_sum", "with_score").alias("mean_confidence"),
    ]


def sentiment_by_bank(scored: DataFrame, *, tallied: bool = False) -> DataFrame:
    """Compute mean confidence, net sentiment and positive and negative percentages per bank."""
    net_positive = col(POSITIVE) - col(NEGATIVE)
    return _sentiment_totals(filter_with_bank(scored), ["bank"], tallied).select(
        "bank",
        *_confidence_columns(),
        try_divide(net_positive, "with_value").alias("mean_sentiment_numeric"),
        _label_percent(POSITIVE).alias("pct_positive"),
        _label_percent(NEGATIVE).alias("pct_negative"),
    )


def sentiment_by_rating(scored: DataFrame, *, tallied: bool = False) -> DataFrame:
    """Compute mean confidence and the percentage labelled positive per bank and star rating."""
    rated = filter_with_bank(scored).filter(isnotnull("rating"))
    return _sentiment_totals(rated, ["bank", "rating"], tallied).select(
        "bank",
        "rating",
        *_confidence_columns(),
        _label_percent(POSITIVE).alias("pct_positive_label"),
    )


def sentiment_mix(scored: DataFrame) -> DataFrame:
    """Compute counts and percentages for every bank and observed label, zero-filling missing pairs.

    Labels are dirty data with unbounded cardinality. They are hashed into buckets and each bank is
    replicated to every bucket, so the cross join runs in parallel without broadcasting either side.
    """
    labelled = filter_with_bank(scored).filter(isnotnull("sentiment_label"))
    counts = labelled.groupBy("bank", "sentiment_label").count()
    num_buckets = shuffle_partitions(scored)
    bank_totals = counts.groupBy("bank").agg(F.sum("count").alias("total"))
    # Using the counts here too lets all three branches share one scan and one shuffle.
    observed_labels = (
        counts.groupBy("sentiment_label")
        .agg(F.max("count").alias("most"))
        .filter("most > 0")
    )
    pairs = bank_totals.withColumn(
        "block", explode(sequence(lit(0), lit(num_buckets - 1)))
    ).join(
        observed_labels.withColumn(
            "block", pmod(F.hash("sentiment_label"), lit(num_buckets))
        ),
        "block",
    )
    joined = pairs.join(counts, ["bank", "sentiment_label"], "left")
    count = zeroifnull("count")
    return joined.select(
        "bank",
        "sentiment_label",
        count.alias("review_count"),
        (100.0 * count / col("total")).alias("pct"),
    )


def rating_distribution(scored: DataFrame) -> DataFrame:
    """Compute exact box-plot statistics (1.5 * IQR whiskers) and 1-5 star counts per bank."""
    rating, count = col("rating"), col("count")
    histogram = (
        filter_with_bank(scored)
        .filter(rating.isNotNull())
        .groupBy("bank", "rating")
        .count()
    )
    quartiles = percentile(rating, [0.25, 0.5, 0.75], count).over(
        Window.partitionBy("bank")
    )
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    is_inlier = rating.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))

    def count_reviews(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return (
        histogram.withColumn("quartiles", quartiles)
        .groupBy("bank", "quartiles")
        .agg(
            F.sum(count).alias("n"),
            least(F.min(when(is_inlier, rating)), q1).alias("whisker_low"),
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            greatest(F.max(when(is_inlier, rating)), q3).alias("whisker_high"),
            count_reviews(~is_inlier).alias("outliers"),
            array(*[count_reviews(rating == star) for star in range(1, 6)]).alias(
                "star_counts"
            ),
        )
        .drop("quartiles")
    )


def top_themes(reviews: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """Return each group's ``k`` most frequent themes, and its ``total`` count over all themes.

    Ties are broken by each theme's lowest ``review_id``.
    """
    counts = reviews.groupBy(*group_cols, "theme").agg(
        F.count("*").alias("review_count"), F.min("review_id").alias("first_id")
    )
    counts = counts.withColumn(
        "total", F.sum("review_count").over(Window.partitionBy(*group_cols))
    )
    ranked = top_k(counts, group_cols, [desc("review_count"), "first_id"], k)
    return ranked.select(*group_cols, "theme", "rank", "review_count", "total")


def theme_frequency(scored: DataFrame, k: int = 8) -> DataFrame:
    """Return each bank's ``k`` most frequent themes."""
    return top_themes(filter_with_theme(scored), ["bank"], k).drop("total")


def headline_counts(
    scored: DataFrame, group_cols: Sequence[str] = ("bank",)
) -> DataFrame:
    """Aggregate the counts for each group's headline metrics, and find its most frequent theme.

    ``n`` counts all rows, ``rated`` and ``labelled`` count non-null ratings and labels, and
    ``stars`` sums the ratings. ``positive``, ``neutral`` and ``negative`` count exact label matches.
    """
    label = col("sentiment_label")
    aggregates = {
        "n": F.count("*"),
        "rated": F.count("rating"),
        "stars": F.sum("rating"),
        "labelled": F.count(label),
        **{name: count_if(label == name) for name in LABELS},
    }
    per_theme = (
        filter_with_bank(scored)
        .groupBy(*group_cols, "identified_theme")
        .agg(
            *[expr.alias(name) for name, expr in aggregates.items()],
            F.min("review_id").alias("first_id"),
        )
    )
    sort_key = when(isnotnull("identified_theme"), struct(-col("n"), "first_id"))
    return per_theme.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in aggregates],
        min_by("identified_theme", sort_key).alias("top_theme"),
    )


def headline_metrics(
    scored: DataFrame, group_cols: Sequence[str] = ("bank",)
) -> DataFrame:
    """Compute review count, mean rating, top theme and each label's fraction of labelled reviews."""
    return headline_counts(scored, group_cols).select(
        *group_cols,
        "n",
        try_divide("stars", "rated").alias("avg_rating"),
        *[ratio_or_zero(name, "labelled").alias(f"pct_{name}") for name in LABELS],
        "top_theme",
    )


def bank_profile(scored: DataFrame, apps: DataFrame | None = None) -> DataFrame:
    """Compute review count, mean rating, label counts and segment sizes per bank.

    Banks in ``apps`` are included even if they have no reviews.
    """
    per_label = (
        filter_with_bank(scored)
        .groupBy("bank", col("sentiment_label").alias("label"))
        .agg(
            F.count("*").alias("n"),
            F.min("review_id").alias("first_id"),
            F.count("rating").alias("rated"),
            F.sum("rating").alias("stars"),
            count_if(labels.is_praise()).alias("praise"),
            count_if(labels.is_complaint()).alias("complaints"),
        )
    )
    if apps is not None:
        per_label = per_label.unionByName(
            apps.select("bank"), allowMissingColumns=True
        ).fillna(0)

    n = col("n")
    label_entry = when(
        n > 0, struct(-n, "first_id", struct("label", "n").alias("count"))
    )
    return per_label.groupBy("bank").agg(
        F.sum(n).alias("n"),
        try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        sort_array(collect_list(label_entry))["count"].alias("sentiment_counts"),
        F.sum("praise").alias("driver_count"),
        F.sum("complaints").alias("pain_count"),
    )


def mention_rate(
    scored: DataFrame, keywords: Sequence[str] = SLOWNESS_KEYWORDS
) -> DataFrame:
    """Compute the count and percentage of reviews per bank with any of the lower-case ``keywords``."""
    mentions = F.count(when(size(find_keywords("review_text", keywords)) > 0, 1))
    return (
        filter_with_bank(scored)
        .groupBy("bank")
        .agg(
            F.count("*").alias("review_count"),
            mentions.alias("mentions"),
            (100.0 * mentions / F.count("*")).alias("pct_mentions"),
        )
    )


def themes_per_bank(
    tagged: DataFrame, top_terms: DataFrame, *, tallied: bool = False
) -> DataFrame:
    """Return one row per bank with its review count, top keywords and theme distribution."""
    counts = (
        filter_with_bank(tagged)
        .groupBy("bank", col("identified_theme").alias("theme"))
        .agg((F.sum("n") if tallied else F.count("*")).alias("n"))
    )
    per_bank = counts.groupBy("bank").agg(
        F.sum("n").alias("review_count"),
        sort_array(collect_list(struct("theme", "n"))).alias("theme_distribution"),
    )
    top_ranked = top_terms.filter(col("rank") <= KEYWORDS_PER_BANK)
    keywords = term_lists(top_ranked, ["bank"], "top_keywords")
    return per_bank.join(keywords, "bank", "left").select(
        "bank",
        "review_count",
        coalesce("top_keywords", array()).alias("top_keywords"),
        "theme_distribution",
    )
