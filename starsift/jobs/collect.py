"""Jobs that build the raw dataset and the review version history from landed feed pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from starsift import schemas
from starsift.defaults import QUOTA_PER_APP
from starsift.jobs.results import JobResult, quarantine_malformed, write_reports
from starsift.operators.cleaning import counts_by_bank
from starsift.operators.collection import RAW_COLUMNS, collect_quota, collected_counts
from starsift.operators.history import review_versions
from starsift.operators.ranking import with_offsets
from starsift.operators.scaling import lookup_join
from starsift.sources.datasets import check_no_path_overlap, open_dataset, write_dataset
from starsift.sources.scratch import stage


class NothingCollectedError(ValueError):
    """Raised when the feed contains no reviews for any configured app."""


def raw_reviews(
    feed: DataFrame, apps: DataFrame, quota: int = QUOTA_PER_APP
) -> DataFrame:
    """Return the collected reviews with a ``row_no`` ordered by run, app and collection order.

    ``row_no`` is the position within a (run, app) group plus the row count of all earlier groups.
    The offsets come from a small table of counts, which avoids sorting or copying review text.
    """
    group_cols = ["run_id", "bank_id"]
    counts = stage(collected_counts(feed, apps, quota).filter("collected > 0"))
    if counts.isEmpty():
        raise NothingCollectedError(
            "No reviews were collected; check the feed and the app list"
        )
    offsets = with_offsets(counts, group_cols, "collected", "earlier")

    # A struct key makes the join null-safe, so null run IDs match each other.
    join_key = struct(*group_cols).alias("group")
    collected = collect_quota(feed, apps, quota).select("*", join_key)
    joined = lookup_join(collected, offsets.select(join_key, "earlier"), ["group"])
    row_no = (col("earlier") + col("collect_no")).alias("row_no")
    return joined.select(row_no, *RAW_COLUMNS, "run_id", "collect_no", "item_no")


def run_collection(
    spark: SparkSession,
    feed_paths: str | Sequence[str],
    output_path: str,
    apps: DataFrame,
    quota: int = QUOTA_PER_APP,
) -> JobResult:
    """Collect all apps' reviews into one raw dataset. An empty result never overwrites it."""
    check_no_path_overlap(spark, feed_paths, output_path)
    feed = open_dataset(spark, feed_paths, schemas.FEED)
    raw = write_dataset(raw_reviews(feed.rows, apps, quota), output_path)
    reports = write_reports(
        spark, output_path, rows_per_bank=lambda: counts_by_bank(raw)
    )
    return quarantine_malformed(JobResult(raw, reports), feed, output_path)


def run_history(
    spark: SparkSession, feed_paths: str | Sequence[str], output_path: str
) -> JobResult:
    """Rebuild the review version history table from all feed runs."""
    check_no_path_overlap(spark, feed_paths, output_path)
    feed = open_dataset(spark, feed_paths, schemas.FEED_WITH_TIMESTAMPS)
    versions = write_dataset(review_versions(feed.rows), output_path)
    return quarantine_malformed(JobResult(versions), feed, output_path)
