"""Approximate aggregates from fixed-size mergeable sketches, and a stratified sample for plots."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from starsift.functions.numbers import nan_to_null
from starsift.functions.text import is_blank, strip
from starsift.operators.keywords import TfIdf
from starsift.operators.ranking import top_k
from starsift.operators.scaling import lookup_join
from starsift.operators.scopes import filter_with_bank, with_total_level
from starsift.sources.scratch import stage

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500
_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    """Return the bucket that a map task's sketch is assigned to in a two-stage merge.

    Every map task produces a sketch per bank. At scale, that is too many for one task per bank.
    """
    return (spark_partition_id() % _MERGE_BUCKETS).alias("merger")


def distinct_ids_and_texts(raw: DataFrame) -> DataFrame:
    """Estimate distinct review ids and texts per bank, and overall by merging the sketches."""

    def build_sketch(is_present: Column, value: Column) -> Column:
        return hll_sketch_agg(when(is_present, xxhash64(value)), _HLL_PRECISION)

    partial_sketches = (
        filter_with_bank(raw)
        .select("*", _merge_bucket())
        .groupBy("bank", "merger")
        .agg(
            count("*").alias("rows"),
            build_sketch(isnotnull("review_id"), col("review_id")).alias("ids"),
            build_sketch(~is_blank("review"), lower(strip("review"))).alias("texts"),
        )
    )
    return (
        with_total_level(partial_sketches)
        .groupBy("level", "bank")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("distinct_ids"),
            hll_sketch_estimate(hll_union_agg("texts")).alias("distinct_texts"),
        )
    )


def confidence_quantiles(scored: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of model confidence per bank and label."""
    scores = scored.select(
        "bank",
        lower("sentiment_label").alias("sentiment_label"),
        nan_to_null("sentiment_score").alias("score"),
    ).dropna()
    quantiles = percentile_approx("score", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return scores.groupBy("bank", "sentiment_label").agg(
        count("*").alias("n"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(["p10", "p50", "p90"])
        ],
    )


def frequent_terms(
    raw: DataFrame, tfidf: TfIdf, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return the terms that make up at least ``min_share`` of each bank's term occurrences.

    There are no false negatives. Counts are off by at most ``tolerance`` times the total, and terms
    that fall short of ``min_share`` by less than ``tolerance`` may also be included.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("tolerance must lie between 0 and min_share")
    # The sketch only overcounts, by at most 2.625 / max_tracked of the total.
    max_terms = math.ceil(1 / (min_share - tolerance))
    max_tracked = math.ceil(3 / tolerance)
    terms = filter_with_bank(raw).select(
        "bank", _merge_bucket(), explode(tfidf.terms("review")).alias("term")
    )
    partial_sketches = terms.groupBy("bank", "merger").agg(
        expr(f"approx_top_k_accumulate(term, {max_tracked}) AS sketch"),
        count("*").alias("terms"),
    )
    estimates = partial_sketches.groupBy("bank").agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_terms}) AS top"
        ),
        F.sum("terms").alias("total_terms"),
    )
    candidates = estimates.select(
        "bank", inline("top").alias("term", "occurrences"), "total_terms"
    )
    return candidates.filter(col("occurrences") / col("total_terms") >= min_share)


def sample_per_bank(scored: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Return a deterministic, uniform sample of ``size`` rated reviews per bank.

    Sampling runs on the ids alone, so only the sampled reviews' texts are shuffled.
    """
    rated = filter_with_bank(scored).filter(col("rating").between(1, 5))
    hash_order = [xxhash64(lit(seed), "review_id"), "review_id"]
    sampled_ids = top_k(
        rated.select("bank", "review_id").distinct(), ["bank"], hash_order, size
    )
    reviews = rated.select("review_id", "bank", "rating", "review_text")
    return lookup_join(
        reviews, stage(sampled_ids.select("review_id")), ["review_id"], "semi"
    ).distinct()
