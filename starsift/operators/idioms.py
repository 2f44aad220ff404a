"""Match idioms and emoji, which lexicon scoring treats as single tokens with their own valence."""

from __future__ import annotations

import re
from string import punctuation

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    btrim,
    col,
    collect_list,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
)

from starsift.defaults import IDIOM_VALENCES
from starsift.functions import ColumnOrName, as_column
from starsift.functions.arrays import nested_literal, let
from starsift.functions.text import find_all, or_empty
from starsift.operators.dictionaries import WordTable
from starsift.operators.scaling import collect_settings

_NON_SPACE = r"\P{IsWhite_Space}"
# Captures each whitespace-delimited token without surrounding ASCII punctuation; may be empty.
_TOKEN_CORE_PATTERN = rf"(?={_NON_SPACE})\p{{Punct}}*+((?:{_NON_SPACE}*[^\p{{IsWhite_Space}}\p{{Punct}}])?){_NON_SPACE}*+"
_EMOJI_PATTERN = r"\A[^\p{ASCII}\p{L}\p{N}]+\z"
# The emoji presentation selector and the five skin tones.
_EMOJI_MODIFIERS = r"[\x{FE0F}\x{1F3FB}-\x{1F3FF}]*+"


def _ngram_sql(tokens: str, size: str) -> str:
    """Return SQL for the n-gram of ``size`` tokens starting at index ``i``.

    Avoids ``slice``, which would copy the whole array for each n-gram.
    """
    return f"array_join(transform(sequence(i, i + {size} - 1), k -> get({tokens}, k)), ' ')"


class Idioms:
    """A lookup table of ``entry`` and ``valence``, where an entry is one or more words or an emoji.

    An n-gram matches an entry if they are equal ignoring case, whitespace type, and leading or
    trailing ASCII punctuation. Matching is leftmost-longest and non-overlapping. Emoji match in any
    skin tone and need no surrounding spaces. Duplicate entries get the mean of their valences.
    """

    def __init__(self, entries: DataFrame):
        words = array_join(find_all(lower("entry"), f"{_NON_SPACE}+"), " ")
        entry = btrim(
            regexp_replace(words, rf"{_EMOJI_MODIFIERS}\z", ""), lit(f" {punctuation}")
        )
        lexicon = (
            entries.dropna(subset="valence")
            .groupBy(entry.alias("entry"))
            .agg(avg("valence").alias("valence"))
            .filter(col("entry") != "")
        )

        # Index by first token, so n-grams are only checked where an entry could start.
        first_token = btrim(substring_index("entry", " ", 1), lit(punctuation)).alias(
            "token"
        )
        entry_struct = struct(
            F.size(split("entry", " ")).alias("size"), "entry", "valence"
        )
        longest_first = sort_array(collect_list(entry_struct), asc=False).alias(
            "entries"
        )
        self._by_opening = WordTable(
            lexicon.groupBy(first_token).agg(longest_first), "entries"
        )

        emoji = collect_settings(
            lexicon.filter(col("entry").rlike(_EMOJI_PATTERN)), "emoji"
        )
        self._emoji = sorted((row.entry for row in emoji), key=len, reverse=True)

    @classmethod
    def standard(cls, spark: SparkSession) -> Idioms:
        entries = spark.tvf.explode(
            nested_literal(IDIOM_VALENCES, "map<string,double>")
        )
        return cls(entries.toDF("entry", "valence"))

    def spaced(self, text: ColumnOrName) -> Column:
        """Pad each known emoji in ``text`` with spaces so that it becomes a separate token."""
        if not self._emoji:
            return as_column(text)
        emoji_pattern = "|".join(map(re.escape, self._emoji))
        return regexp_replace(
            text, rf"(?=\P{{ASCII}})({emoji_pattern}){_EMOJI_MODIFIERS}", " $1 "
        )

    def merge(
        self, df: DataFrame, spaced_text: Column, words_col: str, facts_sql: str
    ) -> DataFrame:
        """Merge each match into one token in ``words_col`` and add the list of ``matched`` entries.

        ``words_col`` is a struct of ``tokens`` and ``facts`` arrays, with one element per token of
        ``spaced_text``. ``facts_sql`` computes the ``facts`` of a match from its ``idiom.valence``.
        """
        lowered = lower(or_empty(spaced_text))
        with_candidates = self._by_opening.describe(
            df, find_all(lowered, _TOKEN_CORE_PATTERN, 1), "_openings"
        )
        merged = let(
            text=lowered,
            marks=lit(punctuation),
            openings=col("_openings.facts"),
            words=col(words_col),
            pieces=f"""if(
                exists($openings, entries -> entries IS NOT NULL),
                regexp_extract_all($text, r'{_NON_SPACE}+', 0), NULL
            )""",
            longest=f"""transform($openings, (entries, i) -> get(filter(
                entries, idiom -> idiom.entry = btrim({_ngram_sql("$pieces", "idiom.size")}, $marks)
            ), 0))""",
            places="transform($longest, (idiom, i) -> i)",
            swallowed="""aggregate(
                filter($places, i -> $longest[i].size > 1), array(-1), (gone, i) -> if(
                    i <= element_at(gone, -1), gone,
                    concat(gone, sequence(i + 1, i + $longest[i].size - 1))
                )
            )""",
            kept="if(size($swallowed) > 1, array_except($places, $swallowed), $places)",
            own=f"transform($longest, idiom -> if(idiom IS NULL, NULL, {facts_sql}))",
            merged=f"""named_struct(
                'tokens', transform($kept, i -> if(
                    $longest[i].size > 1, {_ngram_sql("$words.tokens", "$longest[i].size")},
                    $words.tokens[i]
                )),
                'facts', transform($kept, i -> coalesce($own[i], $words.facts[i])),
                'matched', array_compact(transform($kept, i -> $longest[i].entry))
            )""",
        )
        return with_candidates.withColumn(words_col, merged).drop("_openings")
