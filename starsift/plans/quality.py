"""Queries that clean raw reviews and report on the rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.dates import format_month, utc_day
from starsift.functions.labels import rating_to_label
from starsift.functions.numbers import parse_rating
from starsift.jobs.clean import run_cleaning
from starsift.operators import cleaning, duplicates
from starsift.plans.inputs import Inputs
from starsift.sources.datasets import write_dataset


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job and return valid reviews with UTC dates, deduplicated by id and text."""
    data = Inputs(spark, folder)
    return run_cleaning(spark, data.path("raw_reviews"), data.output("clean")).rows


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the input rows, the rows removed by each cleaning rule and the remaining rows."""
    data = Inputs(spark, folder)
    return cleaning.build_cleaning_report(data["raw_reviews"])


def rejected_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quarantined row with its rejection reason and any row retained in its place."""
    data = Inputs(spark, folder)
    rejected_df = write_dataset(
        cleaning.get_rejected_rows(data["raw_reviews"]), data.output("dropped.parquet")
    )
    return rejected_df.select("row_no", "bank", "reason", "kept_row_no")


def volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report raw and clean counts against the required minimum, per configured bank and overall."""
    data = Inputs(spark, folder)
    raw_df = data["raw_reviews"]
    return cleaning.check_volume(raw_df, cleaning.clean(raw_df), data["bank_apps"])


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw review's UTC date and month, or nulls if its date is invalid."""
    data = Inputs(spark, folder)
    dates_df = data["raw_reviews"].select(
        "row_no", utc_day("date_text").cast("string").alias("date")
    )
    return dates_df.withColumn("month", format_month("date"))


def star_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw review's rating as whole stars and map it to a sentiment label."""
    data = Inputs(spark, folder)
    ratings_df = data["raw_reviews"].select(
        "row_no", parse_rating("rating").alias("stars")
    )
    return ratings_df.withColumn("star_label", rating_to_label(col("stars")))


def dedup_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first raw row per review id, with counts of its copies and text versions."""
    data = Inputs(spark, folder)
    return duplicates.deduplicate_by_id(data["raw_reviews"])


def dedup_by_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first raw row per bank and text, with counts of its copies and their ids."""
    data = Inputs(spark, folder)
    return duplicates.deduplicate_by_text(data["raw_reviews"])


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group raw rows into connected components, linked by shared ids or texts."""
    data = Inputs(spark, folder)
    return duplicates.find_duplicate_groups(data["raw_reviews"])
