"""Queries that train models on the reviews."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import train
from starsift.learning import valences
from starsift.learning.phrases import learn_theme_phrases
from starsift.operators.keyword_index import KeywordIndex
from starsift.plans.inputs import Inputs

# Train/test split: models are trained on reviews before this date and tested on the rest.
TEST_FROM = date(2025, 7, 1)


def train_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a sentiment model on star ratings and return its predictions for the test set."""
    data = Inputs(spark, folder)
    scored_df = data["scored_reviews"]
    return train.run_sentiment_training(scored_df, data.output("model"), TEST_FROM).rows


def train_theme_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a theme model on existing tags and return its predictions for the test set."""
    data = Inputs(spark, folder)
    scored_df = data["scored_reviews"]
    themes = data.themes().themes
    return train.run_theme_training(
        scored_df, themes, data.output("model"), TEST_FROM
    ).rows


def complaint_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each low-rated review to one of eight complaint clusters."""
    data = Inputs(spark, folder)
    scored_df = data["scored_reviews"]
    return train.run_clustering(scored_df, data.stop_words(), data.output("kinds")).rows


def learn_word_valences(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each common word's effect on the rating and flag whether it is in the lexicon."""
    data = Inputs(spark, folder)
    return valences.learn_valences(data["scored_reviews"], data["lexicon_words"])


def discover_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ten topics and return each review's distribution, dominant topic and its terms."""
    data = Inputs(spark, folder)
    scored_df = data["scored_reviews"]
    return train.run_topic_discovery(
        scored_df, data.stop_words(), data.output("topics")
    ).rows


def themes_by_learned_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Assign raw reviews a theme by rule, with and without phrases learned from tagged reviews."""
    data = Inputs(spark, folder)
    rules = data["theme_rules"]
    index = KeywordIndex(
        rules.union(learn_theme_phrases(data.texts("scored_reviews"), rules))
    )
    baseline_df = data.themes().assign(
        data.texts("raw_reviews").select("row_no", "review")
    )
    return index.assign(
        baseline_df.withColumnRenamed("identified_theme", "rule_theme")
    ).drop("review")
