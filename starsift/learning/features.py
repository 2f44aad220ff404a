"""Bag-of-words vectors over a fixed-size vocabulary, as required by MLlib algorithms."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, desc, explode

from starsift.functions.text import words
from starsift.operators.scaling import spread
from starsift.sources.scratch import stage


def tokenize_reviews(scored: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Tokenize reviews and return a staged, deduplicated table of ``review_id`` and ``words``."""
    tokens = words("review_text", stop_words).alias("words")
    return stage(spread(scored).select("review_id", tokens).distinct())


def build_vocabulary(reviews: DataFrame, size: int) -> list[str]:
    """Return the top ``size`` words by document frequency, breaking ties in code point order."""
    tokens = reviews.select(explode(array_distinct("words")).alias("word"))
    counts = tokens.groupBy("word").count()
    return [row.word for row in counts.orderBy(desc("count"), "word").take(size)]


def with_word_counts(
    reviews: DataFrame, vocabulary: list[str], output_col: str
) -> DataFrame:
    """Add a sparse vector that counts each vocabulary word in the ``words`` column."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="words", outputCol=output_col
    )
    return vectorizer.transform(reviews)
