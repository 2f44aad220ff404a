"""Assign business themes to reviews using keyword rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    size,
    zeroifnull,
)

from starsift.defaults import GENERAL_THEME, THEME_KEYWORDS
from starsift.functions import ColumnOrName
from starsift.functions.arrays import nested_literal, let
from starsift.functions.text import normalize
from starsift.operators.scaling import collect_settings

_MATCHED_KEYWORDS_SQL = "filter(rule.keywords, keyword -> contains($text, keyword))"
_THEME_SCORES_SQL = f"transform($rules, rule -> size({_MATCHED_KEYWORDS_SQL}))"
_BEST_THEME_SQL = """if(
    array_max($scores) > 0, $rules[array_position($scores, array_max($scores)) - 1].theme, $general
)"""


def keyword_rows(rules: DataFrame) -> DataFrame:
    """Explode ``rules`` to one row per keyword. A theme with none gets a null ``keyword``."""
    return rules.select(
        "theme_order", "theme", explode_outer("keywords").alias("keyword")
    )


def with_best_theme(df: DataFrame, score: str | None) -> DataFrame:
    """Unpack the ``_best`` struct into ``identified_theme`` and an optional ``score`` column."""
    themed = df.withColumn(
        "identified_theme", coalesce("_best.theme", lit(GENERAL_THEME))
    )
    if score:
        themed = themed.withColumn(score, zeroifnull("_best.score"))
    return themed.drop("_best")


def count_keyword_hits(hits: DataFrame, all_keywords: DataFrame) -> DataFrame:
    """Count ``hits`` and their flags per theme and keyword, with zeros for unmatched keywords."""
    return (
        hits.unionByName(all_keywords, allowMissingColumns=True)
        .groupBy("theme", "keyword")
        .agg(
            count("won").alias("hits"),
            count_if("whole_word").alias("whole_word_hits"),
            count_if("won").alias("theme_wins"),
        )
    )


class ThemeRules:
    """Keyword rules for each theme, in order of precedence.

    Keywords match as substrings of the normalised review, including inside words. The rules
    are embedded in the query plan, so matching needs neither a join nor a shuffle.
    """

    def __init__(self, keywords: Mapping[str, Iterable[str | None]] = THEME_KEYWORDS):
        rules = [
            {"theme": theme, "keywords": sorted(set(filter(None, theme_keywords)))}
            for theme, theme_keywords in keywords.items()
        ]
        self.themes = list(keywords)
        self._rules = nested_literal(
            rules, "array<struct<theme:string,keywords:array<string>>>"
        )

    @classmethod
    def from_table(cls, rules: DataFrame) -> ThemeRules:
        """Build rules from a table of ``theme``, ``theme_order`` and ``keywords``."""
        return cls.from_rows(collect_settings(keyword_rows(rules), "theme keywords"))

    @classmethod
    def from_rows(cls, rows: Iterable[tuple]) -> ThemeRules:
        """Build rules from the collected output of ``keyword_rows``."""
        keywords = {}
        for _, theme, keyword in sorted(rows, key=lambda row: row[:2]):
            keywords.setdefault(theme, []).append(keyword)
        return cls(keywords)

    def _matching(self, text: ColumnOrName, **steps: str) -> Column:
        """Build a ``let`` expression with normalised ``$text``, ``$rules`` and ``$general`` bound."""
        # The text is read once per keyword, and a SQL binding is faster to read than a Column one.
        bindings = {
            "plain": normalize(text),
            "rules": self._rules,
            "general": lit(GENERAL_THEME),
        }
        return let(**bindings, text="$plain", **steps)

    def best(self, text: ColumnOrName) -> Column:
        """Return a struct of the ``theme`` with the most distinct keyword matches and its ``score``."""
        return self._matching(
            text,
            scores=_THEME_SCORES_SQL,
            best=f"""named_struct(
            'theme', {_BEST_THEME_SQL}, 'score', coalesce(array_max($scores), 0)
        )""",
        )

    def assign(
        self, df: DataFrame, text: ColumnOrName = "review", score: str | None = None
    ) -> DataFrame:
        """Add ``identified_theme``, defaulting to the general theme when no keyword matches.

        ``score`` names an optional output column for that theme's number of matching keywords.
        """
        return with_best_theme(df.withColumn("_best", self.best(text)), score)

    def scores(self, df: DataFrame, text: ColumnOrName = "review") -> DataFrame:
        """Return one row per review and matching theme, with ``score`` and ``matched`` keywords."""
        matched_themes = self._matching(
            text,
            touched=f"""filter(
            transform($rules, rule -> named_struct('theme', rule.theme, 'matched', {_MATCHED_KEYWORDS_SQL})),
            theme -> size(theme.matched) > 0
        )""",
        )
        return df.select("*", inline(matched_themes)).withColumn(
            "score", size("matched")
        )

    def audit(self, df: DataFrame, text: ColumnOrName = "review") -> DataFrame:
        """Count matching reviews, whole-word matches and theme assignments per theme and keyword."""
        hits = self._matching(
            text,
            scores=_THEME_SCORES_SQL,
            found=f"""flatten(transform(
            filter($rules, (rule, i) -> $scores[i] > 0),
            rule -> transform({_MATCHED_KEYWORDS_SQL}, keyword -> named_struct(
                'theme', rule.theme,
                'keyword', keyword,
                'whole_word', contains(concat(' ', $text, ' '), concat(' ', keyword, ' ')),
                'won', rule.theme = {_BEST_THEME_SQL}
            ))
        ))""",
        )
        all_keywords = df.sparkSession.tvf.inline(self._rules).select(
            "theme", explode("keywords").alias("keyword")
        )
        return count_keyword_hits(df.select(inline(hits)), all_keywords)
