"""Cluster complaints by running k-means on the words of low-rated reviews."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    lit,
    sort_array,
)

from starsift.functions.labels import is_low_rated
from starsift.learning.features import (
    build_vocabulary,
    tokenize_reviews,
    with_word_counts,
)
from starsift.operators.keywords import term_lists
from starsift.operators.ranking import top_k
from starsift.session import run_in_parallel
from starsift.sources.scratch import stage

# K-means only finds a local optimum, so run this many initializations and keep the best result.
NUM_INITIALIZATIONS = 3
# A run has converged once no centroid (a vector with L2 norm at most 1) moves farther than this.
_TOLERANCE = 0.002


def cluster_complaints(
    scored: DataFrame,
    stop_words: Collection[str],
    k: int = 8,
    vocabulary_size: int = 500,
    max_iterations: int = 200,
) -> DataFrame:
    """Return each low-rated review's in-vocabulary ``words`` and its ``cluster``, from 1 to ``k``.

    Reviews are encoded as L2-normalized binary bag-of-words vectors; those with no vocabulary words
    are dropped. Identical vectors are deduplicated for fitting and weighted by their count.
    ``settled`` is false if the model did not converge within ``max_iterations``.
    """
    reviews = tokenize_reviews(scored.filter(is_low_rated()), stop_words)
    vocabulary = build_vocabulary(reviews, vocabulary_size)
    if not vocabulary:
        return reviews.withColumns({"cluster": lit(1), "settled": lit(True)}).limit(0)

    def vectorize(df: DataFrame) -> DataFrame:
        word_counts = with_word_counts(
            df.filter(F.size("words") > 0), vocabulary, "counts"
        )
        return (
            Normalizer(inputCol="counts", outputCol="features")
            .transform(word_counts)
            .drop("counts")
        )

    vocabulary_words = F.filter(
        array_distinct("words"), lambda word: word.isin(vocabulary)
    )
    reviews = reviews.withColumn("words", sort_array(vocabulary_words))
    points = stage(vectorize(reviews.groupBy("words").count()).drop("words"))
    point_count = points.count()
    if point_count > 1:
        model = _fit_best_model(points, min(k, point_count), max_iterations)
        clustered = model.transform(vectorize(reviews))
        converged = model.summary.numIter < max_iterations
    else:
        clustered = vectorize(reviews).withColumn("prediction", lit(0))
        converged = True
    cluster = (col("prediction") + 1).alias("cluster")
    return clustered.select(
        "review_id", "words", cluster, lit(converged).alias("settled")
    )


def _fit_best_model(points: DataFrame, k: int, max_iterations: int) -> KMeansModel:
    """Fit one model per seed and select by most non-empty clusters, then lowest training cost."""

    def fit(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        # MLlib fails if initialization samples fewer than k points, as it may with initSteps < k.
        model = KMeans(
            k=k,
            initSteps=k,
            seed=seed,
            weightCol="count",
            tol=_TOLERANCE,
            maxIter=max_iterations,
        ).fit(points)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return (-num_nonempty, model.summary.trainingCost), model

    candidates = run_in_parallel(
        points.sparkSession,
        *[partial(fit, seed) for seed in range(NUM_INITIALIZATIONS)],
    )
    return min(candidates, key=lambda result: result[0])[1]


def describe_clusters(clustered: DataFrame, k: int = 10) -> DataFrame:
    """Return each cluster's ``size`` and its top ``k`` words by document frequency."""
    terms = clustered.select("cluster", explode("words").alias("term"))
    counts = terms.groupBy("cluster", "term").count()
    top_terms = top_k(counts, ["cluster"], [desc("count"), "term"], k)
    sizes = clustered.groupBy("cluster").agg(count("*").alias("size"))
    return sizes.join(term_lists(top_terms, ["cluster"], "leading_words"), "cluster")
