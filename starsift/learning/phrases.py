"""Extend the theme dictionary with phrases mined from tagged reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, explode, length, max_by, split

from starsift.functions.text import ngrams, normalize
from starsift.operators.scaling import lookup_join

# Minimum length of a phrase (a bigram or trigram), so that it rarely matches inside other words.
MIN_CHARACTERS = 8
# Minimum support (distinct texts with the phrase) and confidence (percentage with its theme).
MIN_TEXTS = 3
MIN_PERCENT = 80


def learn_theme_phrases(tagged: DataFrame, rules: DataFrame) -> DataFrame:
    """Learn theme rules, one row per phrase, from ``review_text`` and ``identified_theme``.

    Phrases are returned only for themes in ``rules``, but reviews of any other theme still lower
    their confidence. Reviews without a theme are ignored, and texts are deduplicated per theme.
    """
    texts = tagged.select(normalize("review_text"), "identified_theme").toDF(
        "text", "theme"
    )
    phrases = explode(array_distinct(ngrams(split("text", " "), 2, 3))).alias("phrase")
    occurrences = texts.dropna(subset="theme").distinct().select("theme", phrases)
    per_theme = occurrences.filter(length("phrase") >= MIN_CHARACTERS).groupBy(
        "phrase", "theme"
    )
    totals = (
        per_theme.count()
        .groupBy("phrase")
        .agg(
            max_by("theme", "count").alias("theme"),
            F.max("count").alias("own"),
            F.sum("count").alias("all"),
        )
    )
    predictive_phrases = totals.filter(
        f"own >= {MIN_TEXTS} AND 100 * own >= {MIN_PERCENT} * all"
    )
    known_themes = rules.groupBy("theme").agg(F.min("theme_order").alias("theme_order"))
    return lookup_join(predictive_phrases, known_themes, ["theme"]).select(
        "theme", "theme_order", array("phrase").alias("keywords")
    )
