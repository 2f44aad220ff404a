"""Topic discovery with latent Dirichlet allocation (LDA), to help refine the curated themes.

Training uses batch variational Bayes (Blei, Ng and Jordan, 2003): each pass reads every review.
MLlib's variational optimizer is not used because it always samples. Words in any script are hashed
into buckets, which fixes the model size without dropping any words.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    transform,
    when,
)

from starsift.functions.text import tokenize_unicode
from starsift.operators.keywords import term_lists
from starsift.operators.ranking import top_k
from starsift.operators.scaling import spread
from starsift.sources.scratch import stage
from starsift.sources.workers import ship_library

HASH_BUCKETS = 1 << 17

# Training has converged once a pass reassigns less than this fraction of all words to other topics.
CONVERGENCE_TOLERANCE = 0.002

# Number of updates to each review's topic distribution per pass.
_INFERENCE_ITERATIONS = 12
# Dirichlet prior: the pseudocount for each bucket in each topic.
_WORD_PRIOR = 0.01


@dataclass(frozen=True)
class TopicModelResult:
    """The fitted topics and per-review topic distributions.

    ``topics`` has each 1-based ``topic``, its ``share`` of all words and its ``topic_terms``.
    ``mixes`` has each ``review_id`` with its dominant ``topic`` and ``topic_mix``; both are null
    for a review without words. ``moved`` is the fraction of words reassigned in the last pass.
    """

    topics: DataFrame
    mixes: DataFrame
    moved: float


def discover_topics(
    scored: DataFrame,
    stop_words: Collection[str],
    k: int = 10,
    terms_per_topic: int = 10,
    passes: int = 20,
    n_buckets: int = HASH_BUCKETS,
) -> TopicModelResult:
    """Fit ``k`` topics to all words of the deduplicated reviews, in at most ``passes`` passes."""

    def hash_to_bucket(word: Column) -> Column:
        return pmod(F.hash(word), lit(n_buckets))

    spark = scored.sparkSession
    ship_library(spark)
    tokens = tokenize_unicode("review_text", stop_words).alias("words")
    reviews = spread(scored).select("review_id", tokens).distinct()
    reviews = stage(reviews.withColumn("buckets", transform("words", hash_to_bucket)))

    counts = np.random.default_rng(0).gamma(100, 0.01, (n_buckets, k))
    reassigned_fraction = 1.0
    for _ in range(passes):
        prev_counts = counts
        counts = _compute_expected_counts(reviews.select("buckets"), counts)
        reassigned_fraction = float(
            np.maximum(counts - prev_counts, 0).sum() / max(counts.sum(), 1)
        )
        # Also compare totals: the first pass starts from random counts with a different total.
        if reassigned_fraction < CONVERGENCE_TOLERANCE and np.isclose(
            counts.sum(), prev_counts.sum()
        ):
            break
    weights_bc = spark.sparkContext.broadcast(_compute_word_weights(counts))

    def infer_topic_mix(bucket_lists: pa.Array) -> pa.Array:
        topic_mix, _ = _infer_topic_distributions(bucket_lists, weights_bc.value)
        return pa.ListArray.from_arrays(
            k * np.arange(len(topic_mix) + 1), topic_mix.ravel()
        )

    topic_mix = when(
        size("buckets") > 0, arrow_udf(infer_topic_mix, "array<double>")("buckets")
    )
    dominant_topic = array_position("topic_mix", array_max("topic_mix")).cast("int")
    review_topics = reviews.select(
        "review_id", topic_mix.alias("topic_mix")
    ).withColumn("topic", dominant_topic)

    # Each word inherits the topic proportions of its hash bucket.
    used_buckets = np.flatnonzero(counts.any(axis=1))
    proportions = counts[used_buckets] / counts[used_buckets].sum(axis=1, keepdims=True)
    proportion_lists = pa.ListArray.from_arrays(
        k * np.arange(len(used_buckets) + 1), proportions.ravel()
    )
    model = spark.createDataFrame(
        pa.table({"bucket": used_buckets, "shares": proportion_lists})
    )
    term_weights = stage(
        reviews.select(explode("words").alias("term"))
        .groupBy("term")
        .count()
        .join(broadcast(model), hash_to_bucket(col("term")) == model.bucket)
        .select("term", "count", posexplode("shares").alias("place", "share"))
        .selectExpr("place + 1 AS topic", "term", "count * share AS weight")
    )
    top_terms = top_k(
        term_weights, ["topic"], [desc("weight"), "term"], terms_per_topic
    )
    topic_shares = term_weights.groupBy("topic").agg(
        (F.sum("weight") / float(counts.sum())).alias("share")
    )
    return TopicModelResult(
        topic_shares.join(term_lists(top_terms, ["topic"], "topic_terms"), "topic"),
        review_topics,
        reassigned_fraction,
    )


def _compute_expected_counts(reviews: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Run one E-step: compute expected word counts per bucket and topic from the previous ones."""
    weights_bc = reviews.sparkSession.sparkContext.broadcast(
        _compute_word_weights(counts)
    )
    topic_cols = [f"topic_{index}" for index in range(counts.shape[1])]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(weights_bc.value.shape)
        for batch in batches:
            _, responsibilities = _infer_topic_distributions(
                batch["buckets"], weights_bc.value
            )
            for total, resp in zip(totals, responsibilities):
                total += np.bincount(batch["buckets"].flatten(), resp, len(total))
        used_buckets = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [used_buckets, *totals.take(used_buckets, axis=1)],
            names=["bucket", *topic_cols],
        )

    schema = ", ".join(["bucket bigint", *[f"{name} double" for name in topic_cols]])
    used_buckets, *sums = (
        reviews.mapInArrow(count_partition, schema)
        .groupBy("bucket")
        .sum(*topic_cols)
        .toArrow()
        .columns
    )
    weights_bc.destroy()
    counts = np.zeros_like(counts)
    counts[used_buckets.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    return counts


def _compute_word_weights(counts: np.ndarray) -> np.ndarray:
    """Compute ``exp(E[log p])`` for each topic and bucket under the Dirichlet posterior."""
    posterior = counts.T + _WORD_PRIOR
    weights = _exp_digamma(posterior) / _exp_digamma(
        posterior.sum(axis=1, keepdims=True)
    )
    return np.ascontiguousarray(np.maximum(weights, 1e-30), np.float32)


def _infer_topic_distributions(
    bucket_lists: pa.Array, word_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each review's topic distribution and each topic's responsibility for every token."""
    k = len(word_weights)
    review_idx = pc.list_parent_indices(bucket_lists).to_numpy()
    weights = word_weights.take(bucket_lists.flatten().to_numpy(), axis=1)
    gamma = np.ones((k, len(bucket_lists)))
    for _ in range(_INFERENCE_ITERATIONS):
        responsibilities = weights * _exp_digamma(gamma).astype(np.float32).take(
            review_idx, axis=1
        )
        responsibilities /= responsibilities.sum(axis=0)
        # Use a small document-topic prior, since a short review usually covers a single topic.
        gamma = (
            np.array(
                [
                    np.bincount(review_idx, resp, len(bucket_lists))
                    for resp in responsibilities
                ]
            )
            + 1 / k
        )
    return (gamma / gamma.sum(axis=0)).T, responsibilities


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to four digits using two recurrence steps and a series."""
    return (x + 1.5 + 1 / (24 * (x + 1.5))) * np.exp(-1 / x - 1 / (x + 1))
