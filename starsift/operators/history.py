"""Review version history (SCD Type 2), built from repeated collection runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    try_subtract,
    zeroifnull,
)

from starsift.operators.collection import with_review_fields
from starsift.operators.sequences import Sequencer, apply_to_ordered_groups


def review_versions(feed: DataFrame) -> DataFrame:
    """Return one row per review and run of consecutive observations with the same text and rating.

    A version is valid from its first observation until the next version starts; reverting to an
    earlier text creates a new version. Items without an id are ignored. A hot key from a faulty
    feed is split across tasks, even if all its items share a timestamp and each is a new version.
    """
    sightings = (
        with_review_fields(feed)
        .filter(isnotnull("review_id"))
        .select(
            struct("package_id", "review_id").alias("key"),
            "review",
            "rating",
            "item_no",
            col("fetched_at").alias("valid_from"),
        )
    )
    return apply_to_ordered_groups(
        sightings, "key", ["valid_from", "item_no"], _build_versions
    )


def _build_versions(sightings: DataFrame, in_sequence: Sequencer) -> DataFrame:
    content = struct("review", "rating")
    version_starts = (
        in_sequence(sightings, content)
        .filter(~content.eqNullSafe(col("before")))
        .select(
            *sightings.columns, (col("size") - col("place") + 1).alias("seen_since")
        )
    )
    return in_sequence(
        version_starts, struct("rating", "valid_from", "seen_since")
    ).select(
        "key.*",
        col("place").cast("int").alias("version_no"),
        "review",
        "rating",
        "valid_from",
        col("after.valid_from").alias("valid_to"),
        (col("seen_since") - zeroifnull("after.seen_since")).alias("times_seen"),
        try_subtract("rating", "before.rating").alias("rating_change"),
    )


def as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each review's version at the UTC ``timestamp``, omitting reviews not yet observed."""
    as_of_ts = lit(timestamp.isoformat()).cast("timestamp_ntz")
    still_valid = isnull("valid_to") | (col("valid_to") > as_of_ts)
    return versions.filter((col("valid_from") <= as_of_ts) & still_valid)
