"""Queries that tag reviews with a sentiment and a theme, and explain the scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.functions import text
from starsift.operators import aspects
from starsift.operators.classifiers import onnx_model_from_table
from starsift.operators.idioms import Idioms
from starsift.operators.keyword_index import KeywordIndex
from starsift.operators.lexicon import Lexicon
from starsift.operators.sentiment import with_lexicon_sentiment, with_model_sentiment
from starsift.operators.translation import Glossary
from starsift.plans.inputs import Inputs


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each raw review's text for theme and keyword matching."""
    data = Inputs(spark, folder)
    return data.texts("raw_reviews").select(
        "row_no", text.normalize("review").alias("normalized")
    )


def ascii_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each raw review to plain ASCII for ASCII-only exports."""
    data = Inputs(spark, folder)
    return data["raw_reviews"].select(
        "row_no", text.ascii_fold("review").alias("folded")
    )


def theme_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return every matching theme for each raw review, with its score and matched keywords."""
    data = Inputs(spark, folder)
    scores_df = data.themes().scores(data.texts("raw_reviews"))
    return scores_df.select("row_no", "theme", "score", "matched")


def indexed_theme_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``theme_scores`` using the keyword index, which scales to any dictionary size."""
    data = Inputs(spark, folder)
    scores_df = KeywordIndex(data["theme_rules"]).scores(data.texts("raw_reviews"))
    return scores_df.select("row_no", "theme", "score", "matched")


def assign_theme(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each raw review the theme whose keywords it matches best."""
    data = Inputs(spark, folder)
    themed_df = data.themes().assign(data.texts("raw_reviews"), score="score")
    return themed_df.select("row_no", "identified_theme", "score")


def theme_keyword_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each keyword's matches and whole-word matches, and how often its theme is assigned."""
    data = Inputs(spark, folder)
    return data.themes().audit(data.texts("raw_reviews"))


def lexicon_compound(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each raw review's compound lexicon score, from -1 to 1."""
    data = Inputs(spark, folder)
    return data.lexicon().score(data.texts("raw_reviews")).select("row_no", "compound")


def lexicon_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens contributing to each lexicon score, with their context-adjusted valence."""
    data = Inputs(spark, folder)
    tokens_df = data.lexicon().explain(data.texts("raw_reviews"))
    return tokens_df.select("row_no", "position", "token", "valence", "worth")


def lexicon_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw review's lexicon label and confidence, using the rating for blank text."""
    data = Inputs(spark, folder)
    labelled_df = with_lexicon_sentiment(data.texts("raw_reviews"), data.lexicon())
    return labelled_df.select(
        "row_no",
        "sentiment_label",
        "sentiment_score",
        text.is_blank("review").alias("from_stars"),
    )


def idiom_emoji_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score and label raw reviews with the lexicon plus idioms and emoji, listing those matched."""
    data = Inputs(spark, folder)
    lexicon = Lexicon(
        data["lexicon_words"], data["modifier_words"], Idioms.standard(spark)
    )
    labelled_df = with_lexicon_sentiment(
        data.texts("raw_reviews"), lexicon, matched="matched"
    )
    return labelled_df.select("row_no", "matched", "compound", "sentiment_label")


def model_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw review's label and confidence from the binary word-weight model."""
    data = Inputs(spark, folder)
    labelled_df = with_model_sentiment(data.texts("raw_reviews"), data.word_model())
    return labelled_df.select("row_no", "sentiment_label", "sentiment_score")


def language_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per bank, the reviews that English-only analysis does not cover."""
    data = Inputs(spark, folder)
    return Lexicon(data["lexicon_words"]).coverage(data.texts("raw_reviews"))


def analyze_reviews_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis job on the cleaned reviews using the lexicon."""
    data = Inputs(spark, folder)
    return data.analysis()


def analyze_reviews_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis job on the cleaned reviews using the word-weight model."""
    data = Inputs(spark, folder)
    return data.analysis(data.word_model())


def analyze_reviews_transformer(spark: SparkSession, folder: str) -> DataFrame:
    """Run the analysis job on the cleaned reviews using the folder's ONNX model."""
    data = Inputs(spark, folder)
    return data.analysis(onnx_model_from_table(data["model_files"]))


def aspect_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score sentiment for each theme in a raw review, using only the clauses about that theme."""
    data = Inputs(spark, folder)
    return aspects.aspect_sentiment(
        data.texts("raw_reviews"), data.lexicon(), data.themes()
    )


def translate_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Translate each raw review to English with the glossary, then tag its sentiment and theme."""
    data = Inputs(spark, folder)
    translated_df = Glossary(data["glossary"]).translate(data.texts("raw_reviews"))
    return (
        data.tagger()
        .tag(translated_df, "translated")
        .select(
            "row_no",
            "translated",
            "translated_words",
            "sentiment_label",
            "sentiment_score",
            "identified_theme",
            "compound",
        )
    )


def glossary_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return words in local-language reviews that the glossary lacks, as candidates to add."""
    data = Inputs(spark, folder)
    return Glossary(data["glossary"]).gaps(data.texts("raw_reviews"))
