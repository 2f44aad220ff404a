"""Queries that replay a table through a streaming job and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.inputs import Inputs
from starsift.streaming.feed import FeedIngest, LatestReviews, QuotaTracker
from starsift.streaming.landing import replay
from starsift.streaming.monitors import ComplaintMonitor, NegativeShareMonitor
from starsift.streaming.reviews import ReviewCleaner, ReviewTagger


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed into the raw schema, deduplicating redelivered reviews."""
    data = Inputs(spark, folder)
    job = FeedIngest(spark, data.output("stream"), data["bank_apps"])
    replay(data["feed_items"], "item_no", job.writers)
    return job.raw.read().drop("package_id")


def stream_collect_quota(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted, duplicate and over-quota feed items per run and app."""
    data = Inputs(spark, folder)
    job = QuotaTracker(spark, data.output("stream"))
    replay(data["feed_items"], "item_no", job.writers)
    return job.tally.read()


def stream_latest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each review, with its first rating and fetch count."""
    data = Inputs(spark, folder)
    job = LatestReviews(spark, data.output("stream"))
    replay(data["feed_items"], "item_no", job.writers)
    return job.current.read()


def stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned reviews, deduplicated against all earlier records in the stream."""
    data = Inputs(spark, folder)
    job = ReviewCleaner(spark, data.output("stream"))
    replay(data["raw_reviews"], "row_no", job.writers)
    return job.clean.read()


def stream_analyze(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each raw review with a sentiment and theme as it arrives."""
    data = Inputs(spark, folder)
    job = ReviewTagger(spark, data.output("stream"), data.tagger())
    replay(data["raw_reviews"], "row_no", job.writers)
    return job.tagged.read().drop("review")


def stream_negative_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bank's monthly share of negative reviews, deduplicating redeliveries."""
    data = Inputs(spark, folder)
    job = NegativeShareMonitor(spark, data.output("stream"))
    replay(data["scored_reviews"], "review_id", job.writers)
    return job.monthly.read()


def stream_pain_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count complaints per bank and theme in seven-day windows with a one-day slide."""
    data = Inputs(spark, folder)
    job = ComplaintMonitor(spark, data.output("stream"))
    replay(data["scored_reviews"], "review_id", job.writers)
    return job.windows.read()
