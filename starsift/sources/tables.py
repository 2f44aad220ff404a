"""A folder of Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas

TABLE_SCHEMAS = {
    "feed_items": schemas.FEED.schema,
    "raw_reviews": schemas.RAW.schema,
    "review_files": schemas.REVIEW_FILES,
    "scored_reviews": schemas.ANALYSIS.schema,
    "stored_reviews": schemas.STORED_REVIEWS,
    "stored_banks": schemas.STORED_BANKS,
    "bank_apps": schemas.APPS.schema,
    "theme_rules": schemas.THEME_RULES.schema,
    "lexicon_words": schemas.LEXICON.schema,
    "modifier_words": schemas.MODIFIERS.schema,
    "stop_words": schemas.STOP_WORDS.schema,
    "classifier_weights": schemas.WEIGHTS.schema,
    "glossary": schemas.GLOSSARY.schema,
    "model_files": schemas.MODEL_FILES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))
