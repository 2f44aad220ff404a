"""Queries that load, maintain, publish and validate the review store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.jobs import load, publish, scripts
from starsift.jobs.load_database import run_database_load
from starsift.jobs.update import run_update
from starsift.operators import integrity
from starsift.plans.inputs import Inputs
from starsift.sources.database import Database, embedded_database


def load_scored_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load job to overwrite the stored reviews from an analysis file, and return them."""
    data = Inputs(spark, folder)
    return load.run_load(
        data.store(), data.path("scored_reviews"), data["bank_apps"]
    ).rows


def load_clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load job on reviews that were cleaned but not analysed, leaving their tags null."""
    data = Inputs(spark, folder)
    return load.run_load(
        data.store(), data.clean_path(), data["bank_apps"], from_clean=True
    ).rows


def load_external_database(spark: SparkSession, folder: str) -> DataFrame:
    """Load reviews into a relational database and return the per-bank totals queried from it.

    The JDBC URL comes from the session setting ``spark.starsift.jdbcUrl``; existing reviews in that
    database are overwritten. If the URL is unset, a local session loads a new embedded database.
    """
    data = Inputs(spark, folder)
    url = spark.conf.get("spark.starsift.jdbcUrl", None)
    return run_database_load(
        Database(spark, url) if url else embedded_database(spark),
        data.path("scored_reviews"),
        data["bank_apps"],
        quarantine_path=data.output("quarantine.parquet"),
    ).rows


def merge_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Run the merge job on an analysis file and return the stored reviews with their outcomes."""
    data = Inputs(spark, folder)
    store = data.store(banks=False)
    return load.run_merge(store, data.path("scored_reviews"), data["bank_apps"]).rows


def update_store_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest feed run to a store of earlier runs and return its reviews with outcomes."""
    data = Inputs(spark, folder)
    store = data.store(banks=False, reviews=False)
    tagger = data.tagger()
    feed = data["feed_items"]
    is_latest_run = col("run_id") == feed.agg(F.max("run_id")).first()[0]
    run_update(store, feed.filter(~is_latest_run), data["bank_apps"], tagger)
    updated_df = run_update(
        store, feed.filter(is_latest_run), data["bank_apps"], tagger
    ).rows
    id_columns = "review_id", "bank_id", "feed_id"
    return updated_df.select(*id_columns, *updated_df.drop(*id_columns).columns)


def backfill_stored_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Run the backfill job to tag untagged reviews and return all stored reviews."""
    data = Inputs(spark, folder)
    return load.run_backfill(data.store(banks=False), data.tagger()).rows


def delete_banks_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Run the retirement job to delete unconfigured banks and return the remaining reviews."""
    data = Inputs(spark, folder)
    return load.run_retirement(data.store(), data["bank_apps"]).rows


def upsert_banks(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the configured banks and return the stored banks with their outcomes."""
    data = Inputs(spark, folder)
    return load.upsert_banks(data.store(reviews=False), data["bank_apps"])


def verify_store(spark: SparkSession, folder: str) -> DataFrame:
    """Run the verification job and return review counts and mean ratings per bank and overall."""
    data = Inputs(spark, folder)
    return load.run_verification(data.store(), data["bank_apps"]).rows


def query_store_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Run the SQL verification script on the banks and reviews tables and return its metrics."""
    data = Inputs(spark, folder)
    store = data.store()
    load.upsert_banks(store, data["bank_apps"])
    return scripts.as_measures(scripts.run_script(store).reports.values())


def repair_store_by_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Run the SQL repair script to delete or fix invalid reviews and return the stored reviews."""
    data = Inputs(spark, folder)
    store = data.store()
    load.upsert_banks(store, data["bank_apps"])
    scripts.run_script(store, scripts.REPAIR_SCRIPT)
    return store.reviews.read()


def publish_by_bank_month(spark: SparkSession, folder: str) -> DataFrame:
    """Run the publication job and summarize each bank/month partition."""
    data = Inputs(spark, folder)
    result = publish.run_publication(data["stored_reviews"], data.output("published"))
    return publish.summarize_partitions(result.rows)


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Run the dashboard job to aggregate by bank, month, theme and label, with all subtotals."""
    data = Inputs(spark, folder)
    return publish.run_dashboard(
        data["stored_reviews"], data.output("cube.parquet")
    ).rows


def unknown_banks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unknown bank labels in the analysis file that would fail a strict load."""
    data = Inputs(spark, folder)
    return integrity.unknown_banks(data["scored_reviews"], data["bank_apps"])


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored reviews and the missing values in each key column."""
    data = Inputs(spark, folder)
    return integrity.null_audit(data["stored_reviews"])


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored reviews that violate a key, not-null, range or length constraint."""
    data = Inputs(spark, folder)
    return integrity.constraint_violations(data["stored_reviews"], data["stored_banks"])
