"""Streaming metrics over scored reviews that may be late, duplicated or out of order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from starsift.functions.dates import format_month, utc_day, parse_utc_month
from starsift.functions.labels import is_complaint
from starsift.operators.scopes import (
    filter_with_period,
    filter_with_theme,
    filter_with_bank,
)
from starsift.operators.trends import negative_share_aggregates
from starsift.schemas import DATE, DOUBLE, LONG, TEXT, schema
from starsift.streaming.tables import UpsertTable, batch_writer


def _deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Drop duplicate reviews, keeping every ``review_id`` in the state store.

    Streaming deduplication has no map-side combine, so a heavily duplicated review would send all
    its copies to one task. Each Arrow batch is deduplicated before the shuffle to avoid this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["review_id"].to_numpy(zero_copy_only=False)
            yield batch.take(np.unique(ids, return_index=True)[1])

    return reviews.mapInArrow(deduplicate_batches, reviews.schema).dropDuplicates(
        ["review_id"]
    )


class NegativeShareMonitor:
    """Maintains each bank's monthly review count and share of negative reviews in ``monthly``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.monthly = UpsertTable(
            spark,
            f"{folder}/monthly",
            schema(bank=TEXT, month=TEXT, review_count=LONG, negative_share=DOUBLE),
            ["bank", "month"],
        )

    def writers(self, scored: DataFrame) -> list[DataStreamWriter]:
        reviews = filter_with_period(
            filter_with_bank(scored), parse_utc_month("date_text"), "month"
        )
        deduped = _deduplicate_reviews(
            reviews.select("review_id", "bank", "month", "sentiment_label")
        )
        metrics = deduped.groupBy("bank", "month").agg(*negative_share_aggregates())
        updates = metrics.withColumn("month", format_month("month"))
        return [
            batch_writer(updates, self._folder, self.monthly.write).outputMode("update")
        ]


class ComplaintMonitor:
    """Counts complaints per bank and theme in ``windows`` of ``days`` days, sliding by one day."""

    def __init__(self, spark: SparkSession, folder: str, days: int = 7):
        self._folder = folder
        self._days = days
        self.windows = UpsertTable(
            spark,
            f"{folder}/windows",
            schema(bank=TEXT, theme=TEXT, window_start=DATE, complaints=LONG),
            ["bank", "theme", "window_start"],
        )

    def writers(self, scored: DataFrame) -> list[DataStreamWriter]:
        complaints = filter_with_period(
            filter_with_theme(scored).filter(is_complaint()),
            utc_day("date_text"),
            "day",
        )
        deduped = _deduplicate_reviews(
            complaints.select("review_id", "bank", "theme", "day")
        )
        window = F.window(
            col("day").cast("timestamp_ntz"), f"{self._days} days", "1 day"
        )
        counts = deduped.groupBy("bank", "theme", window).agg(
            count("*").alias("complaints")
        )
        updates = counts.withColumn("window_start", col("window.start").cast("date"))
        return [
            batch_writer(updates, self._folder, self.windows.write).outputMode("update")
        ]
