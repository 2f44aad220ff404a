"""Streaming jobs over the app store's feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, max_by, min_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from starsift.defaults import QUOTA_PER_APP
from starsift.operators.collection import item_id, normalize_feed, with_review_fields
from starsift.operators.scaling import lookup_join
from starsift.schemas import FEED, INT, LONG, TEXT, schema
from starsift.session import run_in_parallel
from starsift.sources.scratch import ScratchTable
from starsift.streaming.quota import RUN_KEY, track_quota_counts
from starsift.streaming.repeats import duplicate_flagging_writer
from starsift.streaming.tables import AppendTable, UpsertTable, batch_writer

_REVIEW_KEY = ["package_id", "review_id"]


class FeedIngest:
    """Stores the first occurrence of each review in ``raw``. Items must arrive in ``item_no`` order.

    Items without an id are not deduplicated, and items from unknown apps go to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str, apps: DataFrame):
        self._folder = folder
        self._apps = apps
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", FEED.schema)
        self.raw = AppendTable(
            spark,
            f"{folder}/raw",
            schema(
                item_no=LONG,
                review=TEXT,
                rating=INT,
                date=TEXT,
                bank=TEXT,
                app_name=TEXT,
                source=TEXT,
                review_id=TEXT,
                package_id=TEXT,
            ),
        )

    def writers(self, feed: DataFrame) -> list[DataStreamWriter]:
        dedup_key = when(
            item_id().isNotNull(), struct("package_id", item_id().alias("id"))
        )
        return [
            duplicate_flagging_writer(
                feed, dedup_key, "item_no", self._folder, self._apply
            )
        ]

    def _apply(self, items: DataFrame, batch_id: int) -> None:
        unmatched = lookup_join(
            items, self._apps.select("package_id"), ["package_id"], "anti"
        )
        reviews = normalize_feed(items.filter(~col("is_repeat")), self._apps).dropna(
            subset="bank"
        )
        run_in_parallel(
            items.sparkSession,
            lambda: self.raw.write(reviews, batch_id),
            lambda: self.quarantine.write(unmatched, batch_id),
        )


class QuotaTracker:
    """Accepts up to ``quota`` distinct items per run and app; input must be in ``item_no`` order.

    ``accepted`` holds those items. ``tally`` counts them, the duplicates seen before the quota was
    reached, and the surplus items seen afterwards. The job never reads either table back: each
    run's progress is tracked in Spark's state store.
    """

    def __init__(self, spark: SparkSession, folder: str, quota: int = QUOTA_PER_APP):
        self._folder = folder
        self._quota = quota
        self.accepted = AppendTable(
            spark, f"{folder}/accepted", schema(FEED.schema, place=LONG)
        )
        self.tally = UpsertTable(
            spark,
            f"{folder}/tally",
            schema(
                run_id=LONG,
                package_id=TEXT,
                accepted=LONG,
                repeats=LONG,
                surplus=LONG,
                filled_at=LONG,
            ),
            RUN_KEY,
        )

    def writers(self, feed: DataFrame) -> list[DataStreamWriter]:
        items = feed.withColumn("review_id", item_id())
        combined = items.unionByName(
            track_quota_counts(items, self._quota), allowMissingColumns=True
        )
        return [batch_writer(combined, self._folder, self._apply).outputMode("update")]

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with ScratchTable(batch) as staged:
            ranks = staged.select(col("taken").alias("item_no"), "place").dropna()
            self.accepted.write(staged.drop("place").join(ranks, "item_no"), batch_id)
            self.tally.write(staged.dropna(subset="accepted"), batch_id)


class LatestReviews:
    """Keeps each review's most recently fetched version in ``current``, in any arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.current = UpsertTable(
            spark,
            f"{folder}/current",
            schema(
                package_id=TEXT,
                review_id=TEXT,
                item_no=LONG,
                review=TEXT,
                rating=INT,
                first_rating=INT,
                times_seen=LONG,
            ),
            _REVIEW_KEY,
        )

    def writers(self, feed: DataFrame) -> list[DataStreamWriter]:
        fetch_order = struct("fetched_at", "item_no")
        latest = (
            with_review_fields(feed)
            .filter(isnotnull("review_id"))
            .groupBy(*_REVIEW_KEY)
            .agg(
                max_by(struct("item_no", "review", "rating"), fetch_order).alias(
                    "last"
                ),
                min_by("rating", fetch_order).alias("first_rating"),
                count("*").alias("times_seen"),
            )
        )
        updates = latest.select("*", "last.*")
        return [
            batch_writer(updates, self._folder, self.current.write).outputMode("update")
        ]
