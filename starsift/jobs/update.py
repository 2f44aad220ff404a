"""The incremental update job: upsert one collection run directly into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from starsift import schemas
from starsift.jobs.load import upsert_banks
from starsift.jobs.results import JobResult, write_reports
from starsift.operators import loading, updates
from starsift.operators.scaling import compact_partitions, spread
from starsift.operators.sentiment import Tagger
from starsift.session import run_in_parallel
from starsift.sources.scratch import ScratchTable, stage
from starsift.sources.store import ReviewStore


def run_update(
    store: ReviewStore, feed: DataFrame, apps: DataFrame, tagger: Tagger
) -> JobResult:
    """Upsert each review's latest version in ``feed``; return all stored reviews with ``outcome``.

    Reviews are keyed by bank and ``feed_id``, and their ``review_id`` never changes. Only new and
    edited reviews are tagged, and only their partitions are rewritten. The store is created if
    absent. Runs must be applied in order; reapplying a run is idempotent, even after an
    interruption. The reports count the outcomes and quarantine rejected items.
    """
    store.reviews.create_if_absent()
    items = updates.validate_items(feed, apps)
    latest, max_review_id, _ = run_in_parallel(
        store.spark,
        lambda: ScratchTable(updates.latest_versions(items)),
        lambda: store.reviews.read().agg(F.max("review_id")).first()[0] or 0,
        lambda: upsert_banks(store, apps),
    )
    with latest as versions:
        stored = store.reviews.slices_holding(versions.select(*updates.FEED_KEY))
        classified = stage(updates.compare_with_store(versions, stored))

    changes = updates.assign_review_ids(classified, max_review_id)
    with ScratchTable(tagger.tag(spread(changes), "review_text")) as tagged:
        store.reviews.upsert(tagged)

    reviews = loading.with_outcomes(
        store.reviews.read(schemas.STORED_REVIEWS_WITH_FEED_ID),
        classified,
        updates.FEED_KEY,
    )
    rejected = items.filter(isnotnull("reason")).select("item.*", "reason")
    return JobResult(
        reviews,
        write_reports(
            store.spark,
            store.path,
            outcomes=lambda: _count_outcomes(classified, store.reviews.read()),
            quarantined_items=lambda: compact_partitions(rejected),
        ),
    )


def _count_outcomes(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """Count reviews by outcome, deriving ``kept`` by subtraction to avoid reading store columns."""
    kept_count = stored.agg(lit("kept"), count("*") - classified.count())
    counts = (
        classified.groupBy("outcome").agg(count("*").alias("reviews")).union(kept_count)
    )
    return counts.filter("reviews > 0")
