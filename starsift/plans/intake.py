"""Queries that ingest reviews from the feed and from delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.collect import run_collection, run_history
from starsift.jobs.exchange import run_export, run_import, run_raw_import
from starsift.operators import collection, deliveries
from starsift.plans.inputs import Inputs


def collect_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Run the collection job on each app's feed, deduplicating by id, up to a per-run quota."""
    data = Inputs(spark, folder)
    result = run_collection(
        spark, data.path("feed_items"), data.output("raw"), data["bank_apps"]
    )
    return result.rows.select(
        "run_id",
        "bank",
        "collect_no",
        "item_no",
        "review",
        "rating",
        "date",
        "app_name",
        "source",
        "review_id",
    )


def normalize_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every feed item to the raw schema, without a quota or deduplication."""
    data = Inputs(spark, folder)
    return collection.normalize_feed(data["feed_items"], data["bank_apps"]).drop(
        "package_id"
    )


def collection_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report feed duplicates and the quota shortfall per run and app."""
    data = Inputs(spark, folder)
    return collection.audit_collection(data["feed_items"], data["bank_apps"])


def review_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run the history job and return every review version in the feed with its validity period."""
    data = Inputs(spark, folder)
    return run_history(
        spark, data.path("feed_items"), data.output("history.parquet")
    ).rows


def check_file_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the required columns missing from each delivered CSV file."""
    data = Inputs(spark, folder)
    return deliveries.check_columns(data["review_files"])


def read_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the import job to combine the records of all valid delivered files into one table."""
    data = Inputs(spark, folder)
    return run_import(data["review_files"], data.output("records.parquet")).rows


def import_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the raw import job and return each record's outcome, with cleaned values if retained."""
    data = Inputs(spark, folder)
    return run_raw_import(spark, data.path("review_files"), data.output("clean")).rows


def raw_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Run the export job to write raw reviews as CSV for other tools, then read them back."""
    data = Inputs(spark, folder)
    return run_export(data.texts("raw_reviews"), data.output("raw")).rows
