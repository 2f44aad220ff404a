"""Convert analysed reviews to the store's schema and merge them with the stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    format_string,
    isnull,
    lit,
    raise_error,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from starsift.defaults import DEFAULT_SOURCE
from starsift.functions.arrays import first_matching_case
from starsift.functions.dates import utc_day
from starsift.functions.numbers import nan_to_null
from starsift.functions.text import is_blank
from starsift.operators.integrity import length_rules
from starsift.operators.scaling import lookup_join, prefilter_by_keys
from starsift.operators.sentiment import Tagger
from starsift.schemas import QUARANTINED_REVIEWS, STORED_REVIEWS
from starsift.sources.scratch import stage

REVIEW_COLUMNS = STORED_REVIEWS.names
_TAGS = ("sentiment_label", "sentiment_score", "identified_theme")


def validate_reviews(analysis: DataFrame, apps: DataFrame) -> DataFrame:
    """Cast reviews to the store's schema, with their bank label and any quarantine ``reason``.

    Reviews without a rating from 1 to 5 are dropped. Invalid dates and missing tags become null.
    """
    missing = {
        name: lit(None) for name in (*_TAGS, "source") if name not in analysis.columns
    }
    rated = analysis.withColumns(missing).filter(col("rating").between(1, 5))
    reviews = lookup_join(
        rated, apps.select("bank", "bank_id"), ["bank"], "left"
    ).withColumns(
        {
            "review_date": utc_day("date_text"),
            "sentiment_score": nan_to_null("sentiment_score"),
            "source": coalesce("source", lit(DEFAULT_SOURCE)),
        }
    )
    reason = first_matching_case(
        [
            ("null_id", isnull("review_id")),
            ("null_bank", isnull("bank")),
            ("unknown_bank", isnull("bank_id")),
            ("null_text", isnull("review_text")),
            *length_rules(),
        ]
    )
    return reviews.withColumn("reason", reason).select(
        [col(field.name).cast(field.dataType) for field in QUARANTINED_REVIEWS]
    )


def accepted_reviews(validated: DataFrame) -> DataFrame:
    """Return the valid rows from ``validate_reviews``, one per id.

    Identical rows are deduplicated. Conflicting rows violate the primary key and fail the job.
    """
    row = struct(*REVIEW_COLUMNS)
    checksum = xxhash64(row, *map(isnull, _TAGS))
    per_id = (
        validated.filter(isnull("reason"))
        .groupBy("review_id")
        .agg(
            first(row).alias("row"), (F.min(checksum) == F.max(checksum)).alias("alike")
        )
    )
    conflict = raise_error(
        format_string("Different reviews share the id %s", "review_id")
    )
    deduplicated = per_id.filter(when(col("alike"), True).otherwise(conflict))
    return deduplicated.select(
        "review_id", *[f"row.{name}" for name in REVIEW_COLUMNS[1:]]
    )


def exclude_rows(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``df`` against ``excluded`` on row digests, which keeps the lookup table small."""
    digest = unhex(sha2(to_json(struct(*df.columns)), 256)).alias("_digest")
    digests = stage(excluded.select(digest).distinct())
    return lookup_join(df.select("*", digest), digests, ["_digest"], "anti").drop(
        "_digest"
    )


def configured_banks(apps: DataFrame) -> DataFrame:
    """Convert apps to rows of the banks table; a missing name falls back to the short label."""
    return apps.select(
        "bank_id", coalesce("bank_name", "bank").alias("bank_name"), "app_name"
    )


def classify_upserts(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Add an ``outcome`` to each ``incoming`` row: ``inserted``, ``updated`` or ``unchanged``.

    ``incoming`` has one row per key and is read twice, so it should be a table scan. Rows are
    compared by checksum to avoid shuffling the stored texts.
    """
    values = [col(field.name).cast(field.dataType) for field in stored.schema]
    checksum = xxhash64(*values, *map(isnull, values))
    existing = (
        prefilter_by_keys(stored, incoming.select(key))
        .groupBy(key)
        .agg(count("*").alias("_copies"), F.min(checksum).alias("_old"))
    )
    outcome = (
        when(isnull("_copies"), "inserted")
        .when((col("_copies") == 1) & (col("_old") == checksum), "unchanged")
        .otherwise("updated")
    )
    return incoming.join(existing, key, "left").select(
        *stored.columns, outcome.alias("outcome")
    )


def upsert(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, replacing all rows with a matching key.

    The added ``outcome`` comes from ``classify_upserts``, or is ``kept`` for keys not in ``incoming``.
    """
    retained = lookup_join(stored, incoming.select(key), [key], "anti").withColumn(
        "outcome", lit("kept")
    )
    return classify_upserts(stored, incoming, key).unionByName(retained)


def with_outcomes(
    stored: DataFrame, outcomes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each row's ``outcome`` from the staged table ``outcomes``, defaulting to ``kept``."""
    joined = lookup_join(stored, outcomes.select(*keys, "outcome"), keys, "left")
    return joined.select(
        *stored.columns, coalesce("outcome", lit("kept")).alias("outcome")
    )


def lacks_tags() -> Column:
    return isnull("sentiment_label") | is_blank("identified_theme")


def backfill_tags(reviews: DataFrame, tagger: Tagger) -> DataFrame:
    """Backfill missing sentiments and themes in stored reviews, leaving other values unchanged."""
    needs_sentiment = isnull("old.sentiment_label")
    needs_theme = is_blank("old.identified_theme")
    # Pass null text for fully tagged reviews, which makes tagging them nearly free.
    tagger_input = reviews.withColumn("old", struct(*_TAGS)).withColumn(
        "text", when(needs_sentiment | needs_theme, col("review_text"))
    )
    backfill_conditions = dict(
        zip(_TAGS, (needs_sentiment, needs_sentiment, needs_theme))
    )
    return (
        tagger.tag(tagger_input, "text")
        .withColumns(
            {
                name: when(condition, col(name)).otherwise(col(f"old.{name}"))
                for name, condition in backfill_conditions.items()
            }
        )
        .select(reviews.columns)
    )
