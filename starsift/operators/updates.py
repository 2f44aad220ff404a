"""Change detection for upserting a collection run's reviews into the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from starsift.functions.arrays import first_matching_case
from starsift.functions.dates import utc_day
from starsift.operators.collection import first_app_per_package, with_review_fields
from starsift.operators.ranking import number_rows
from starsift.operators.scaling import lookup_join, prefilter_by_keys

FEED_KEY = ("bank_id", "feed_id")


def validate_items(feed: DataFrame, apps: DataFrame) -> DataFrame:
    """Map the feed to the store schema, with the raw ``item`` and any rejection ``reason``."""
    items = with_review_fields(feed.withColumn("item", struct(*feed.columns)))
    banks = apps.groupBy("bank").agg(F.min("bank_id").alias("bank_id"))
    items = lookup_join(items, first_app_per_package(apps), ["package_id"], "left")
    rejection_reason = first_matching_case(
        [
            ("unknown_app", isnull("bank_id")),
            ("missing_id", isnull("review_id")),
            ("empty_review", col("review") == ""),
            ("invalid_rating", ~coalesce("rating", lit(0)).between(1, 5)),
        ]
    )
    return lookup_join(items, banks, ["bank"], "left").select(
        "item",
        "bank_id",
        col("review_id").alias("feed_id"),
        col("review").alias("review_text"),
        col("rating").try_cast("smallint"),
        utc_day("date").alias("review_date"),
        "source",
        rejection_reason.alias("reason"),
    )


def latest_versions(validated: DataFrame) -> DataFrame:
    """Deduplicate to the latest valid version of each review, and record when it was ``first_seen``."""
    arrival_order = struct("item.run_id", "item.fetched_at", "item.item_no")
    version = struct("review_text", "rating", "review_date", "source")
    reviews = (
        validated.filter(isnull("reason"))
        .groupBy(*FEED_KEY)
        .agg(
            max_by(version, arrival_order).alias("last"),
            F.min(arrival_order).alias("first_seen"),
        )
    )
    return reviews.select(*FEED_KEY, "last.*", "first_seen")


def compare_with_store(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the upsert ``outcome`` and any existing ``review_id`` to the staged ``incoming`` reviews.

    Texts are compared by hash, so the stored text is never shuffled.
    """
    candidates = prefilter_by_keys(
        stored.dropna(subset="feed_id"), incoming.select(*FEED_KEY)
    )
    existing = candidates.select(
        *FEED_KEY, "review_id", _content_fingerprint().alias("_before")
    )
    outcome = (
        when(isnull("review_id"), "inserted")
        .when(col("_before") == _content_fingerprint(), "unchanged")
        .otherwise("updated")
    )
    joined = incoming.join(existing, list(FEED_KEY), "left")
    return joined.withColumn("outcome", outcome).drop("_before")


def assign_review_ids(changes: DataFrame, max_id: int) -> DataFrame:
    """Return updates and inserts, assigning the inserts ids after ``max_id`` in arrival order."""
    inserts = number_rows(
        changes.filter("outcome = 'inserted'"), ["first_seen", *FEED_KEY], "review_id"
    )
    numbered = inserts.withColumn("review_id", col("review_id") + max_id)
    return (
        changes.filter("outcome = 'updated'")
        .unionByName(numbered)
        .drop("first_seen", "outcome")
    )


def _content_fingerprint() -> Column:
    return struct(
        unhex(sha2("review_text", 256)).alias("text"), "rating", "review_date"
    )
