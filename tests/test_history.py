"""Tests for review history when the feed is skewed toward a few review IDs."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql.functions import col, count_if, expr, lit, spark_partition_id

from starsift.operators import sequences
from starsift.plans.intake import review_history
from starsift.plans.sql import render_sql
from tests.compare import assert_matches_sql
from tests.tables import write_tables


def test_versions_for_skewed_ids_match_single_window_result(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sequences, "MAX_WINDOW_ROWS", 7)
    rng = random.Random(1)
    items = [
        dict(
            item_no=item_no,
            package_id=rng.choice(["one", "two", None]),
            store_id=(
                review_id := rng.choice(
                    ["steady", "restless", f"rare {rng.randrange(30)}"]
                )
            ),
            fetched_at=datetime(2025, 3, 9, 2, rng.randrange(2)),
            content=(
                "same" if review_id == "steady" else rng.choice(["a", "a ", "b", None])
            ),
            score=rng.choices([5, 2, None], [18, 1, 1])[0],
        )
        for item_no in rng.sample(range(900), 900)
    ]
    folder = write_tables(tmp_path, {"feed_items": items})
    assert_matches_sql(
        review_history(spark, folder), render_sql("review_history"), folder
    )


def test_skewed_group_is_split_across_partitions(spark, monkeypatch, settings):
    monkeypatch.setattr(sequences, "MAX_WINDOW_ROWS", 100)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(20_000).withColumn("key", lit("hot"))
    numbered_df = sequences.apply_to_ordered_groups(
        skewed_df, "key", ["id"], lambda df, add_columns: add_columns(df, col("id"))
    )
    partition_counts = (
        numbered_df.groupBy(spark_partition_id())
        .agg(
            count_if(expr("place = id + 1 AND size = 20000")).alias("placed"),
            count_if(expr("before = id - 1 AND after = id + 1")).alias("linked"),
        )
        .toPandas()
    )
    assert (partition_counts.placed.sum(), partition_counts.linked.sum()) == (
        20_000,
        19_998,
    )
    assert partition_counts.placed.max() < 20_000 / 4
