"""The resumable end-to-end pipeline, from the feed to the cross-bank summary."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starsift import schemas
from starsift.defaults import QUOTA_PER_APP
from starsift.functions.arrays import nested_literal
from starsift.jobs.analyze import analysed_reviews
from starsift.jobs.collect import raw_reviews
from starsift.jobs.load import run_load
from starsift.jobs.results import JobResult, quarantine_malformed
from starsift.operators import cleaning
from starsift.operators.scaling import lookup_join
from starsift.operators.sentiment import Tagger
from starsift.operators.summaries import headline_metrics
from starsift.sources.datasets import (
    check_no_path_overlap,
    open_dataset,
    read_dataset,
    write_dataset,
)
from starsift.sources.filesystem import Location
from starsift.sources.store import ReviewStore


def run_all(
    spark: SparkSession,
    feed_paths: str | Sequence[str],
    work_folder: str,
    apps: DataFrame,
    tagger: Tagger,
    quota: int = QUOTA_PER_APP,
) -> JobResult:
    """Collect, clean, analyse, load and summarise; report input and output row counts per stage.

    Each stage writes a checkpoint file to ``work_folder`` once its output is complete, before the
    next stage reads that output. Rerunning with the same folder skips checkpointed stages and
    resumes from the first incomplete one. A new run needs a new folder.
    """
    raw_path, clean_path, analysis_path, summary_path = (
        f"{work_folder}/{name}"
        for name in ("raw", "clean", "analysis", "summary.parquet")
    )
    store = ReviewStore(spark, f"{work_folder}/store")

    def write_and_count(df: DataFrame, path: str) -> dict:
        check_no_path_overlap(spark, feed_paths, path)
        observation = Observation()
        write_dataset(df.observe(observation, count("*").alias("rows_out")), path)
        return observation.get

    def run_collect_stage() -> dict:
        feed = open_dataset(spark, feed_paths, schemas.FEED)
        metrics = write_and_count(raw_reviews(feed.rows, apps, quota), raw_path)
        notes = quarantine_malformed(JobResult(feed.rows), feed, raw_path).notes
        return {**metrics, "rows_in": feed.rows.count(), "notes": notes}

    def read_loaded_reviews() -> DataFrame:
        return lookup_join(
            store.reviews.read(), apps.select("bank_id", "bank"), ["bank_id"]
        )

    stages: dict[str, Callable[[], dict]] = {
        "collect": run_collect_stage,
        "clean": lambda: write_and_count(
            cleaning.clean(read_dataset(spark, raw_path, schemas.RAW)), clean_path
        ),
        "analyze": lambda: write_and_count(
            analysed_reviews(read_dataset(spark, clean_path, schemas.CLEAN), tagger),
            analysis_path,
        ),
        "load": lambda: {"rows_out": run_load(store, analysis_path, apps).rows.count()},
        "report": lambda: write_and_count(
            headline_metrics(read_loaded_reviews()), summary_path
        ),
    }

    checkpoints = []
    for name, run_stage in stages.items():
        checkpoint_file = Location(spark, f"{work_folder}/receipts/{name}.json")
        if not checkpoint_file.exists():
            input_metrics = (
                {"rows_in": checkpoints[-1]["rows_out"]} if checkpoints else {}
            )
            checkpoint_file.write_text(
                json.dumps({"stage": name, **input_metrics, **run_stage()})
            )
        checkpoints.append(json.loads(checkpoint_file.read_text()))

    stage_counts = nested_literal(
        checkpoints, "array<struct<stage:string,rows_in:bigint,rows_out:bigint>>"
    )
    notes = [note for checkpoint in checkpoints for note in checkpoint.get("notes", ())]
    return JobResult(
        spark.read.parquet(summary_path),
        {"stages": spark.tvf.inline(stage_counts)},
        notes,
    )
