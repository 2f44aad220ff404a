"""Rule-based sentiment scoring with a word lexicon.

The rules and their constants follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model
for Sentiment Analysis of Social Media Text" (ICWSM 2014). The words come from the caller's tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    octet_length,
    replace,
    rlike,
)

from starsift.defaults import MODIFIER_WORDS
from starsift.functions import ColumnOrName
from starsift.functions.arrays import nested_literal, let
from starsift.functions.text import (
    is_blank,
    is_mostly_non_latin,
    has_normalized_text,
    tokens,
)
from starsift.operators.dictionaries import WordTable
from starsift.operators.idioms import Idioms

# Valence adjustments for all-caps words, intensifiers (by distance), negation and "but".
CAPITALS_BOOST = 0.733
INTENSIFIER_BOOST = 0.293
INTENSIFIER_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
# Punctuation boosts added to a review's total, and the constant that normalises it to -1..1.
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST, MANY_QUESTIONS_BOOST = 0.18, 0.96
NORMALIZATION_ALPHA = 15

# Totals within this tolerance of zero come from valences that cancelled out, and count as neutral.
_NEUTRAL_TOLERANCE = 1e-9

_IDIOM_FACTS = "named_struct('valence', idiom.valence, 'boost', 0D, 'negates', false)"
_PRECEDING_WORDS = [f"get($words.facts, i - {distance})" for distance in (1, 2, 3)]
_INTENSIFIER_SQL = " + ".join(
    f"coalesce({word}.boost * {decay}D, 0D)"
    for word, decay in zip(_PRECEDING_WORDS, INTENSIFIER_DECAY)
)
_NEGATION_SQL = " OR ".join(f"{word}.negates" for word in _PRECEDING_WORDS)
_ALL_CAPS_SQL = (
    r"$has_lower_case AND $words.tokens[i] RLIKE r'\A\P{L}*+\p{Lu}[\p{Lu}\P{L}]*+\z'"
)
# Each token's context-adjusted score, or null. $but is the 1-based position of "but", 0 if absent.
_WORD_SCORES_SQL = f"""transform($words.facts, (word, i) -> CASE WHEN word.valence != 0 THEN
    (word.valence + signum(word.valence) * (if({_ALL_CAPS_SQL}, {CAPITALS_BOOST}D, 0D) + {_INTENSIFIER_SQL}))
    * if({_NEGATION_SQL}, {NEGATION_FACTOR}D, 1D)
    * CASE WHEN $but IN (0, i + 1) THEN 1D WHEN i < $but THEN {BEFORE_BUT}D ELSE {AFTER_BUT}D END
END)"""
_PUNCTUATION_BOOST_SQL = f"""least($exclamations, {MAX_EXCLAMATIONS}) * {EXCLAMATION_BOOST}D + CASE
    WHEN $questions > 3 THEN {MANY_QUESTIONS_BOOST}D
    WHEN $questions > 1 THEN $questions * {QUESTION_BOOST}D
    ELSE 0D
END"""


class Lexicon:
    """A sentiment lexicon of valences (``token``, ``valence``) and modifiers (``token``, ``kind``).

    A modifier's kind is ``boost``, ``dampen`` or ``negate``. A word with a valence of its own does
    not boost or dampen, but it can negate. Without ``modifiers``, a short English list is used.
    Each of the optional ``idioms`` is a single token with its own valence and is never a modifier.
    """

    def __init__(
        self,
        valences: DataFrame,
        modifiers: DataFrame | None = None,
        idioms: Idioms | None = None,
    ):
        self._idioms = idioms
        if modifiers is None:
            kinds = {
                word: kind
                for kind, entries in MODIFIER_WORDS.items()
                for word in entries
            }
            entries = valences.sparkSession.tvf.explode(
                nested_literal(kinds, "map<string,string>")
            )
            modifiers = entries.toDF("token", "kind")
        words = valences["token", "valence"].join(
            modifiers["token", "kind"], "token", "full"
        )
        direction = "CASE kind WHEN 'boost' THEN 1 WHEN 'dampen' THEN -1 END"
        self._words = WordTable(
            words,
            f"""named_struct(
            'valence', valence,
            'boost', if(valence IS NULL, {direction} * {INTENSIFIER_BOOST}D, NULL),
            'negates', kind = 'negate'
        )""",
        )

    def _described(self, df: DataFrame, text: ColumnOrName) -> DataFrame:
        if self._idioms is None:
            return self._words.describe(df, tokens(text), "_words", key="lower(token)")
        spaced_text = self._idioms.spaced(text)
        annotated = self._words.describe(
            df, tokens(spaced_text), "_words", key="lower(token)"
        )
        return self._idioms.merge(annotated, spaced_text, "_words", _IDIOM_FACTS)

    def score(
        self, df: DataFrame, text: ColumnOrName = "review", matched: str | None = None
    ) -> DataFrame:
        """Add a ``compound`` score from -1 (most negative) to 1, to four decimals; 0 without text.

        If given, ``matched`` names an extra output column listing the matched idioms in text order.
        """
        compound = let(
            exclamations=_count_punctuation(text, "!"),
            questions=_count_punctuation(text, "?"),
            **_scoring_context(text),
            total=f"aggregate({_WORD_SCORES_SQL}, 0D, (total, worth) -> total + coalesce(worth, 0D))",
            s=f"if(abs($total) < {_NEUTRAL_TOLERANCE}, 0D, $total + signum($total) * ({_PUNCTUATION_BOOST_SQL}))",
            compound=f"round($s / sqrt($s * $s + {NORMALIZATION_ALPHA}), 4)",
        )
        scored = self._described(df, text).withColumn("compound", compound)
        if matched:
            matches = (
                col("_words.matched") if self._idioms else array().cast("array<string>")
            )
            scored = scored.withColumn(matched, matches)
        return scored.drop("_words")

    def explain(self, df: DataFrame, text: ColumnOrName = "review") -> DataFrame:
        """Return one row per word that contributes to a review's score.

        ``position`` is the 1-based token position, ``valence`` is the lexicon's value and
        ``worth`` is the word's context-adjusted score.
        """
        contributions = let(
            **_scoring_context(text),
            found=f"""array_compact(transform({_WORD_SCORES_SQL}, (worth, i) -> if(
            worth IS NULL, NULL, named_struct(
                'position', i + 1, 'token', $words.tokens[i],
                'valence', $words.facts[i].valence, 'worth', worth
            )
        )))""",
        )
        return self._described(df, text).select(*df.columns, inline(contributions))

    def coverage(self, df: DataFrame, text: str = "review") -> DataFrame:
        """Count reviews per bank that are mostly non-Latin, lack usable text or lack sentiment words."""
        reviews = df.filter(isnotnull("bank") & ~is_blank(text)).select("bank", text)
        has_no_valence = expr(
            "exists(_words.facts, word -> word.valence != 0) IS NOT TRUE"
        )
        return (
            self._described(reviews, text)
            .groupBy("bank")
            .agg(
                count("*").alias("review_count"),
                count_if(is_mostly_non_latin(text)).alias("other_script"),
                count_if(~has_normalized_text(text)).alias("empty_normalized"),
                count_if(has_no_valence).alias("no_lexicon_word"),
            )
        )


def _scoring_context(text: ColumnOrName) -> dict[str, Column | str]:
    """Return the ``let`` bindings that ``_WORD_SCORES_SQL`` depends on."""
    return {
        "words": col("_words"),
        "has_lower_case": rlike(text, lit(r"\p{Ll}")),
        "may_turn": lower(text).contains("but"),
        "but": "if($may_turn, array_position(transform($words.tokens, t -> lower(t)), 'but'), 0)",
    }


def _count_punctuation(text: ColumnOrName, mark: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(mark)))
