"""Word-for-word translation into English, the only language the lexicon and theme rules support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode_outer, expr, lower

from starsift.functions import ColumnOrName
from starsift.functions.text import find_all
from starsift.operators.dictionaries import WordTable

# A word is a sequence of letters and combining marks, in any script.
WORD = r"[\p{L}\p{M}]+"
_WORD_SEPARATOR = r"[^\p{L}\p{M}]+"
_IS_NAME = r"""word IS NOT NULL AND _pieces.tokens[i] RLIKE r'\A\p{Lu}\p{Ll}'
    AND get(_pieces.tokens, i - 1) = ' '
    AND get(_pieces.facts, i - 2) IS NULL AND get(_pieces.tokens, i - 2) RLIKE r'\A\p{Ll}'"""


class Glossary:
    """A lookup table from lower-case local-language words (``token``) to ``english`` text.

    Translation is per word, so it needs no language detection and handles mixed-language reviews.
    """

    def __init__(self, entries: DataFrame):
        self._english = WordTable(entries, "english")

    def translate(self, df: DataFrame, text: ColumnOrName = "review") -> DataFrame:
        """Add the ``translated`` text and the number of ``translated_words`` in it.

        Unknown words, punctuation and whitespace are preserved. So is a capitalised word right
        after an unknown lower-case one, which is treated as a proper noun ("the branch in Bawili").
        """
        tokens = find_all(text, f"{WORD}|{_WORD_SEPARATOR}")
        annotated = self._english.describe(df, tokens, "_pieces", key="lower(token)")
        translations = expr(
            f"transform(_pieces.facts, (word, i) -> if({_IS_NAME}, NULL, word))"
        )
        return (
            annotated.withColumn("_english", translations)
            .withColumns(
                {
                    "translated": expr(
                        "array_join(zip_with(_english, _pieces.tokens, (new, old) -> nvl(new, old)), '')"
                    ),
                    "translated_words": expr(
                        "zeroifnull(array_size(array_compact(_english)))"
                    ),
                }
            )
            .drop("_pieces", "_english")
        )

    def gaps(self, df: DataFrame, text: ColumnOrName = "review") -> DataFrame:
        """Return out-of-vocabulary words found mostly in local-language reviews, with review counts.

        A review counts as local-language if the glossary contains more than half of its words.
        English words occur in such reviews too, but far more often in others.
        """
        annotated = self._english.describe(df, find_all(lower(text), WORD), "_words")
        unknown_words = annotated.selectExpr(
            "2 * size(array_compact(_words.facts)) > size(_words.facts) AS is_local",
            "array_distinct(filter(_words.tokens, (word, i) -> _words.facts[i] IS NULL)) AS words",
        ).select("is_local", explode_outer("words").alias("word"))
        counts = (
            unknown_words.dropna()
            .groupBy("word")
            .agg(
                count_if("is_local").alias("local_reviews"),
                count("*").alias("review_count"),
            )
        )
        return counts.filter(2 * col("local_reviews") > col("review_count"))
