"""Scalability tests for physical plans and the fallback paths used above size thresholds."""

from __future__ import annotations

import random
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, spark_partition_id

from starsift.jobs.collect import raw_reviews
from starsift.operators import (
    cleaning,
    dictionaries,
    duplicates,
    loading,
    ranking,
    scaling,
)
from starsift.operators.summaries import sentiment_mix
from starsift.operators.themes import ThemeRules
from starsift.plans.catalog import named_queries
from starsift.plans.inputs import Inputs
from starsift.plans.sql import render_sql
from starsift.sources import scratch
from tests.compare import assert_matches_sql
from tests.tables import make_df, collect_tuples


@pytest.fixture(scope="module")
def data(spark, awkward_folder):
    return Inputs(spark, awkward_folder)


@pytest.fixture
def nothing_is_small(monkeypatch, settings):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(scaling, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(dictionaries, "MAX_INLINE_WORDS", 2)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tagging_plan_has_no_shuffle_join_or_python_udf(data):
    plan = get_physical_plan(data.tagger(data.word_model()).tag(data["raw_reviews"]))
    assert not re.search("Exchange|Join|Python", plan)
    assert plan.count("regexp_extract_all") == 3


def test_cleaning_deduplicates_map_side_before_both_shuffles(data):
    plan_nodes = re.findall(
        "Exchange|1, Partial", get_physical_plan(cleaning.clean(data["raw_reviews"]))
    )
    assert plan_nodes == ["Exchange", "1, Partial"] * 2


def count_shuffles_with_column(df, column: str) -> int:
    """Count the Exchange nodes that shuffle ``column``, either top-level or nested in a struct."""

    def count_exchanges(node) -> int:
        children = [node.children().apply(n) for n in range(node.children().size())]
        shuffles_column = node.nodeName() == "Exchange" and re.search(
            rf"\b{column}:", node.schemaString()
        )
        return bool(shuffles_column) + sum(map(count_exchanges, children))

    return count_exchanges(df._jdf.queryExecution().executedPlan().executedPlan())


def test_deduplication_and_upsert_minimize_text_shuffles(data, nothing_is_small):
    assert (
        count_shuffles_with_column(
            duplicates.deduplicate_by_id(data["raw_reviews"]), "review"
        )
        == 1
    )
    assert (
        count_shuffles_with_column(
            duplicates.deduplicate_by_text(data["raw_reviews"]), "review"
        )
        == 1
    )
    # The stored and incoming rows are each shuffled once.
    merged_df = loading.upsert(
        data["stored_reviews"], data["stored_reviews"], "review_id"
    )
    assert count_shuffles_with_column(merged_df, "review_text") == 2


def test_collection_numbers_rows_without_global_sort_or_staging(data):
    reviews_df = raw_reviews(data["feed_items"], data["bank_apps"])
    assert count_shuffles_with_column(reviews_df, "review") == 2
    assert "rangepartitioning" not in get_physical_plan(
        reviews_df
    ) and "content" in get_physical_plan(reviews_df)


def test_sentiment_mix_handles_high_cardinality_labels(spark):
    scored_df = spark.range(120_000).selectExpr(
        "string(id % 2) bank", "string(id) sentiment_label"
    )
    totals_df = sentiment_mix(scored_df).agg(F.count("*"), F.sum("review_count"))
    assert collect_tuples(totals_df) == [(240_000, 120_000)]


def test_scratch_table_deletes_files_on_exit(spark):
    with scratch.ScratchTable(spark.range(3)) as df:
        files = [Path(file.removeprefix("file:")) for file in df.inputFiles()]
        assert df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_top_terms_shuffles_partial_sums_instead_of_text(data):
    plan = get_physical_plan(data.tfidf().top_terms(data["scored_reviews"]))
    downstream_plan, upstream_plan = plan.split("partial_sum(weight")
    assert (
        "review_text" not in downstream_plan
        and "Exchange hashpartitioning" not in upstream_plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "sentiment_mix",
        "rating_distribution",
        "theme_frequency",
        "monthly_kpis",
        "complaint_spikes",
        "pain_themes_vs_market",
        "segment_theme_shares",
        "bank_profile",
        "star_label_agreement",
    ],
)
def test_summaries_prune_text_and_aggregate_before_shuffle(spark, awkward_folder, name):
    plan = get_physical_plan(named_queries()[name](spark, awkward_folder))
    assert not re.search("review_text|CartesianProduct|NestedLoop", plan)
    scan_stage = plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert "Aggregate" in scan_stage


@pytest.mark.parametrize(
    "name",
    [
        "lexicon_sentiment",
        "language_coverage",
        "model_sentiment",
        "top_keywords",
        "rejected_reviews",
        "merge_reviews",
        "stream_ingest",
    ],
)
def test_queries_match_sql_with_broadcast_disabled(spark, data, nothing_is_small, name):
    assert_matches_sql(
        named_queries()[name](spark, data.folder), render_sql(name), data.folder
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_and_avoids_skew(
    spark, nothing_is_small, settings, how
):
    settings({"spark.sql.adaptive.enabled": "false"})
    key_expr = "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN NULL ELSE id END"
    skewed_df = spark.range(6000).selectExpr("id", f"{key_expr} AS key")
    lookup_df = spark.range(0, 6000, 2).selectExpr("int(id) AS key", "-id AS value")

    joined_df = scaling.lookup_join(skewed_df, lookup_df, ["key"], how)
    assert collect_tuples(joined_df) == collect_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_salted_join_balances_duplicate_rows_across_partitions(
    spark, nothing_is_small, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(0, 6400, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 4, id) AS key"
    )
    joined_df = scaling.lookup_join(skewed_df, spark.range(6400).toDF("key"), ["key"])
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 0.3 * 6400


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_below_and_above_builtin_limit(spark, k):
    df = spark.range(6000).withColumn("group", nullif(col("id") % 2, lit(0)))
    assert collect_tuples(
        ranking.top_k(df, ["group"], [desc("id")], k), "id", "rank"
    ) == [(row_id, (5999 - row_id) // 2 + 1) for row_id in range(6000 - 2 * k, 6000)]


@pytest.mark.parametrize("count", [0, 3, 2000])
def test_row_numbers_are_consecutive_across_partitions(spark, settings, count):
    settings({"spark.sql.adaptive.enabled": "false"})
    keys = random.Random(6).sample(range(-(2**61), 2**61), count)
    numbered_df = ranking.number_rows(
        make_df(spark, "key bigint", zip(keys)), ["key"], "n"
    )
    assert collect_tuples(numbered_df, "n", "key") == list(
        enumerate(sorted(keys), start=1)
    )


def test_number_rows_triggers_no_jobs_after_staging(spark, monkeypatch):
    sc = spark.sparkContext

    def stage_and_set_job_group(df):
        staged_df = scratch.stage(df)
        sc.setLocalProperty("spark.jobGroup.id", "after staging")
        return staged_df

    monkeypatch.setattr(ranking, "stage", stage_and_set_job_group)
    try:
        numbered_df = ranking.number_rows(spark.range(100), ["id"], "n")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_tuples(numbered_df) == [(key, key + 1) for key in range(100)]
    assert not sc.statusTracker().getJobIdsForGroup("after staging")


@pytest.mark.parametrize(
    "keys", [[], [None], [None, None, "", *"aaab" * 9, *map(str, range(200))]]
)
def test_number_rows_handles_edge_case_keys_with_more_ranges_than_shuffle_partitions(
    spark, settings, keys
):
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        }
    )
    numbered_df = ranking.number_rows(
        make_df(spark, "key string", zip(keys)), ["key"], "n"
    )
    sorted_keys = sorted(keys, key=lambda key: (key is not None, key))
    assert collect_tuples(numbered_df, "n", "key") == list(
        enumerate(sorted_keys, start=1)
    )


@pytest.mark.parametrize(
    "name", ["cleaning_report", "load_clean_reviews", "stream_collect_quota"]
)
def test_queries_recover_from_lost_shuffle_output(spark, sample_folder, name):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    output_tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    first_shuffle_id = spark._jsc.sc().newShuffleId()
    lost_shuffle_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: assert_matches_sql(
                named_queries()[name](spark, sample_folder),
                render_sql(name),
                sample_folder,
            )
        )
        while not future.done():
            for shuffle_id in (
                set(range(first_shuffle_id, first_shuffle_id + 60)) - lost_shuffle_ids
            ):
                if output_tracker.getNumAvailableOutputs(shuffle_id):
                    output_tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
                    lost_shuffle_ids.add(shuffle_id)
    future.result()
    assert lost_shuffle_ids


def test_spread_repartitions_only_small_scans(spark, sample_folder, monkeypatch):
    scan_df = Inputs(spark, sample_folder)["raw_reviews"]
    monkeypatch.setattr(scaling, "size_in_bytes", lambda df: 100 << 40)
    assert scaling.spread(scan_df) is scan_df
    assert "REBALANCE" in get_physical_plan(scaling.cluster_by(scan_df, ["bank"]))
    monkeypatch.setattr(scaling, "size_in_bytes", lambda df: 4 << 20)
    assert (
        scaling.spread(scan_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_rejects_oversized_config_table(data, monkeypatch):
    monkeypatch.setattr(scaling, "MAX_SETTINGS_ROWS", 3)
    with pytest.raises(ValueError, match="At most 3 theme keywords"):
        ThemeRules.from_table(data["theme_rules"])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_scratch_folder(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=stub_context), "stage"
        )
