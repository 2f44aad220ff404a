"""The title, methodology, quantified limitations and closing sections of the insights report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    zeroifnull,
)

from starsift.defaults import MIN_REVIEWS_PER_BANK
from starsift.functions.dates import utc_day
from starsift.functions.text import is_mostly_non_latin
from starsift.operators.scopes import filter_with_bank

_TITLE = "What users say about their banking apps"
_METHOD = (
    "This report rests on %s reviews of %s banks. Each review has a sentiment, which a text model "
    "or word lexicon gave it, and the business theme whose keywords it matches best. Satisfaction "
    "drivers are the leading themes of positive or highly rated reviews, and pain points those of "
    "negative or low-rated ones. The keywords quoted as evidence are the words and word pairs with "
    "the most TF-IDF weight in a bank's positive or negative reviews."
)
_LIMITATIONS = (
    "Reviews skew to the extremes, because delighted and angry users write most: %s of these give "
    "one or five stars. They cover limited dates (%s), so later releases may behave differently. "
    "They are read by English-centred models, although %s are mostly in another script. For %s of "
    f"the banks there are fewer than {MIN_REVIEWS_PER_BANK} reviews, too few to compare. Banks "
    "also have different customers, so comparisons between them are not causal."
)
_CLOSING = (
    "Next, check each bank's leading pain point against its own error logs and support tickets, "
    "fix the one that touches most users, and run this report again after the release to see "
    "whether its share has fallen."
)


def build_report_frame(scored: DataFrame) -> DataFrame:
    """Return one row of summary statistics and report text for the reviews that have a bank."""
    reviews = filter_with_bank(scored).withColumn("day", utc_day("date_text"))
    per_bank = reviews.groupBy("bank").agg(
        count("*").alias("reviews"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
        count_if(col("rating").isin(1, 5)).alias("extreme"),
        count_if(is_mostly_non_latin("review_text")).alias("foreign"),
    )
    summary = per_bank.agg(
        zeroifnull(F.sum("reviews")).alias("review_count"),
        count("*").alias("bank_count"),
        count_if(col("reviews") < MIN_REVIEWS_PER_BANK).alias("small_banks"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        zeroifnull(F.sum("extreme")).alias("extreme_ratings"),
        zeroifnull(F.sum("foreign")).alias("other_script"),
    )
    date_range = expr(
        "coalesce(concat(first_date, ' to ', last_date), 'none has a valid date')"
    )
    return summary.withColumns(
        {
            "title": lit(_TITLE),
            "method": format_string(_METHOD, "review_count", "bank_count"),
            "limitations": format_string(
                _LIMITATIONS,
                "extreme_ratings",
                date_range,
                "other_script",
                "small_banks",
            ),
            "closing": lit(_CLOSING),
        }
    )
