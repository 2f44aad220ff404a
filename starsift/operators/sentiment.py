"""Lexicon- and model-based sentiment scoring, and combined sentiment and theme tagging."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring, when

from starsift.functions import ColumnOrName, labels
from starsift.functions.numbers import parse_rating
from starsift.functions.text import is_blank, or_empty
from starsift.operators.classifiers import Classifier
from starsift.operators.keyword_index import ThemeMatcher
from starsift.operators.lexicon import Lexicon

# Maximum model input length, in characters. The lexicon and the theme rules have no limit.
MODEL_WINDOW = 512


def _fall_back_to_rating(
    label: Column, df: DataFrame, text: ColumnOrName, rating_col: str
) -> Column:
    """Derive the label from the rating when the text is blank, if ``df`` has a rating column."""
    rating = parse_rating(rating_col) if rating_col in df.columns else lit(None)
    return when(is_blank(text), labels.rating_to_label(rating)).otherwise(label)


def with_lexicon_sentiment(
    df: DataFrame,
    lexicon: Lexicon,
    text: ColumnOrName = "review",
    rating_col: str = "rating",
    matched: str | None = None,
) -> DataFrame:
    """Add ``compound``, ``sentiment_label`` and ``sentiment_score`` (0 for blank text).

    See ``Lexicon.score`` for ``matched``.
    """
    compound = col("compound")
    confidence = when(is_blank(text), 0.0).otherwise(
        labels.compound_confidence(compound)
    )
    return lexicon.score(df, text, matched).withColumns(
        {
            "sentiment_label": _fall_back_to_rating(
                labels.compound_to_label(compound), df, text, rating_col
            ),
            "sentiment_score": confidence,
        }
    )


def with_model_sentiment(
    df: DataFrame,
    model: Classifier,
    text: ColumnOrName = "review",
    rating_col: str = "rating",
    window: int | None = MODEL_WINDOW,
) -> DataFrame:
    """Add ``sentiment_label`` and ``sentiment_score``; low-confidence predictions are neutral.

    Text is truncated to ``window`` characters. Pass ``window=None`` if the model has no limit.
    """
    model_input = (
        or_empty(text) if window is None else substring(or_empty(text), 1, window)
    )
    label = labels.prediction_to_label(col("_verdict.label"), col("_verdict.score"))
    return (
        model.classify(df, model_input, "_verdict")
        .withColumns(
            {
                "sentiment_label": _fall_back_to_rating(label, df, text, rating_col),
                "sentiment_score": col("_verdict.score"),
            }
        )
        .drop("_verdict")
    )


@dataclass(frozen=True)
class Tagger:
    """Tags reviews with a sentiment and a theme. Uses the lexicon if no ``model`` is given."""

    lexicon: Lexicon
    themes: ThemeMatcher
    model: Classifier | None = None

    def tag(self, df: DataFrame, text: ColumnOrName = "review") -> DataFrame:
        """Add the sentiment columns, ``identified_theme`` and the lexicon's ``compound``."""
        if self.model is None:
            labelled = with_lexicon_sentiment(df, self.lexicon, text)
        else:
            labelled = self.lexicon.score(
                with_model_sentiment(df, self.model, text), text
            )
        return self.themes.assign(labelled, text)
