"""A text classifier trained from token counts in a single pass over the reviews.

Uses multinomial naive Bayes over the distinct words of each review. The model is stored as a
table with one row per word, so the vocabulary needs neither a size limit nor feature hashing.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    col,
    count,
    count_if,
    explode,
    log,
    lower,
    map_entries,
    struct,
    transform,
    when,
    zeroifnull,
)

from starsift.functions import ColumnOrName
from starsift.functions.arrays import nested_literal, let
from starsift.functions.text import find_all, or_empty
from starsift.operators.dictionaries import WordTable
from starsift.sources.datasets import write_dataset
from starsift.sources.filesystem import Location
from starsift.sources.scratch import stage

_WORDS_SCHEMA = "token string, evidence array<double>"


def _extract_features(text_col: ColumnOrName) -> Column:
    """Extract distinct lowercase words in any script, and symbols such as emoji."""
    return array_distinct(find_all(lower(or_empty(text_col)), r"[\p{L}']+|\p{So}"))


class NaiveBayes:
    """A saved model, usable as a sentiment backend if its labels are "positive" and "negative"."""

    def __init__(self, spark: SparkSession, model_dir: str):
        words_path = f"{model_dir}/words.parquet"
        self._priors = json.loads(
            Location(spark, f"{words_path}/_priors.json").read_text()
        )
        self._words = WordTable(
            spark.read.schema(_WORDS_SCHEMA).parquet(words_path), "evidence"
        )

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        text_col: str,
        label_col: str,
        labels: Sequence[str],
        model_dir: str,
        min_reviews: int = 1,
    ) -> NaiveBayes:
        """Train a model to predict ``label_col`` from ``text_col`` and save it to ``model_dir``.

        ``labels`` lists the possible classes. All words are kept by default; raise ``min_reviews``
        for a smaller model.
        """
        # Append an empty sentinel token to every review. Its counts give the class sizes.
        features = array_append(_extract_features(text_col), "")
        tokens = examples.select(label_col, explode(features).alias("token"))
        count_cols = {label: f"n{index}" for index, label in enumerate(labels)}
        counts = stage(
            tokens.groupBy("token").agg(
                count("*").alias("reviews"),
                *[
                    count_if(col(label_col) == label).alias(column)
                    for label, column in count_cols.items()
                ],
            )
        )

        is_sentinel = col("token") == ""
        in_vocab = ~is_sentinel & (col("reviews") >= min_reviews)

        def sum_by_class(condition: Column) -> Column:
            return array(
                *[
                    zeroifnull(F.sum(when(condition, col(c))))
                    for c in count_cols.values()
                ]
            )

        vocab_size, class_sizes, token_totals = counts.agg(
            count_if(in_vocab), sum_by_class(is_sentinel), sum_by_class(in_vocab)
        ).first()
        class_stats = [
            (label, size, total)
            for label, size, total in zip(labels, class_sizes, token_totals)
            if size
        ]
        log_likelihoods = array(
            *[
                log((col(count_cols[label]) + 1) / (total + vocab_size))
                for label, _, total in class_stats
            ]
        ).cast("array<double>")

        words_path = f"{model_dir}/words.parquet"
        write_dataset(
            counts.filter(in_vocab).select("token", log_likelihoods.alias("evidence")),
            words_path,
        )
        log_priors = {
            label: math.log(size / sum(class_sizes)) for label, size, _ in class_stats
        }
        Location(examples.sparkSession, f"{words_path}/_priors.json").write_text(
            json.dumps(log_priors)
        )
        return cls(examples.sparkSession, model_dir)

    def probabilities(
        self, df: DataFrame, text_col: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add a map from each label seen in training to its probability for ``text_col``."""
        # Words in a review are far from independent. Dividing the summed log-likelihoods by the
        # square root of the word count prevents overconfident predictions on long reviews.
        return self._words.describe(
            df, _extract_features(text_col), output_col
        ).withColumn(
            output_col,
            let(
                words=array_compact(f"{output_col}.facts"),
                priors=nested_literal(self._priors, "map<string,double>"),
                scores="""transform(map_values($priors), (prior, i) -> prior
                + aggregate($words, 0D, (total, evidence) -> total + evidence[i])
                / sqrt(greatest(size($words), 1))
            )""",
                odds="transform($scores, score -> exp(score - array_max($scores)))",
                total="aggregate($odds, 0D, (total, part) -> total + part)",
                chances="map_from_arrays(map_keys($priors), transform($odds, part -> part / $total))",
            ),
        )

    def classify(
        self, df: DataFrame, text_col: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add a struct with the most probable ``label`` and its ``score``; null if untrained."""
        candidates = transform(
            map_entries(output_col),
            lambda entry: struct(
                entry["value"].alias("score"), entry["key"].alias("label")
            ),
        )
        return self.probabilities(df, text_col, output_col).withColumn(
            output_col, array_max(candidates)
        )
