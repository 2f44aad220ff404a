"""Publish dashboard data: reviews partitioned by bank and month, and precomputed aggregates."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    last_day,
    lit,
)

from starsift import schemas
from starsift.functions.dates import format_month
from starsift.jobs.results import JobResult
from starsift.operators.cube import review_cube
from starsift.operators.scaling import cluster_by, compact_partitions
from starsift.sources.datasets import write_dataset
from starsift.sources.filesystem import recover_interrupted_replace, replacing

PARTITION_COLUMNS = ("bank_id", "month")
UNKNOWN_MONTH = "unknown"


def _with_partition_columns(reviews: DataFrame) -> DataFrame:
    month = coalesce(format_month("review_date"), lit(UNKNOWN_MONTH))
    return reviews.filter(isnotnull("bank_id")).withColumn("month", month)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published reviews. Filters on ``bank_id`` or ``month`` use partition pruning."""
    for depth in 0, len(PARTITION_COLUMNS):
        recover_interrupted_replace(spark, f"{folder}/reviews", depth=depth)
    schema = schemas.schema(schemas.STORED_REVIEWS, month=schemas.TEXT)
    return spark.read.schema(schema).parquet(f"{folder}/reviews")


def summarize_partitions(published: DataFrame) -> DataFrame:
    """Return the row count, distinct review count and date range of each partition."""
    return published.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("review_count"),
        count_distinct("review_id").alias("distinct_reviews"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )


def run_publication(reviews: DataFrame, folder: str) -> JobResult:
    """Replace all slices. Reviews without a bank go to ``quarantine.parquet`` instead."""
    write_dataset(
        compact_partitions(reviews.filter(isnull("bank_id"))),
        f"{folder}/quarantine.parquet",
    )
    with replacing(reviews.sparkSession, f"{folder}/reviews") as staging_path:
        cluster_by(
            _with_partition_columns(reviews), PARTITION_COLUMNS
        ).write.partitionBy(*PARTITION_COLUMNS).parquet(staging_path)
    return JobResult(read_published(reviews.sparkSession, folder))


def get_partition_reviews(reviews: DataFrame, bank_id: int, month: str) -> DataFrame:
    """Return one partition's reviews, filtering on stored columns to allow predicate pushdown."""
    review_date = col("review_date")
    if month == UNKNOWN_MONTH:
        in_month = review_date.isNull()
    elif re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        first_day = lit(f"{month}-01").cast("date")
        in_month = review_date.between(first_day, last_day(first_day))
    else:
        raise ValueError(f"A month is YYYY-MM or {UNKNOWN_MONTH!r}, not {month!r}")
    return reviews.filter((col("bank_id") == bank_id) & in_month)


def refresh_partition(
    reviews: DataFrame, folder: str, bank_id: int, month: str
) -> JobResult:
    """Overwrite only the given partition with its current reviews, even if there are none.

    The old partition is kept outside the published directory so dashboards cannot double-count it.
    """
    spark = reviews.sparkSession
    partition_reviews = get_partition_reviews(reviews, bank_id, month)
    recover_interrupted_replace(spark, f"{folder}/reviews")
    with replacing(
        spark, f"{folder}/reviews/bank_id={bank_id:d}/month={month}", folder
    ) as staging_path:
        compact_partitions(partition_reviews.drop("bank_id")).write.parquet(
            staging_path
        )
    return JobResult(read_published(spark, folder))


def run_dashboard(reviews: DataFrame, output_path: str) -> JobResult:
    """Overwrite the cube of metrics by bank, month, theme and sentiment, with all subtotals."""
    cube = review_cube(reviews).sortWithinPartitions("grouped_by", "bank_id")
    return JobResult(write_dataset(cube, output_path))
