"""Satisfaction drivers and pain points per bank, with supporting evidence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from starsift.functions.labels import NEGATIVE, POSITIVE, is_complaint, is_praise
from starsift.operators.keywords import TfIdf, segment_keywords
from starsift.operators.scopes import filter_with_theme
from starsift.operators.summaries import bank_profile, top_themes

DRIVER, PAIN = "driver", "pain"

FINDINGS_PER_KIND = 2
KEYWORDS_PER_FINDING = 6

# Appended to the theme name to form the label of a finding.
_LABEL_SUFFIXES = {
    DRIVER: " (visible in satisfied / high-rating segment)",
    PAIN: " (concentrated in negative / low-rating segment)",
}


def segment_themes(scored: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` themes of each bank's satisfied and dissatisfied reviews, with shares.

    A review is satisfied if it is positive or highly rated, and dissatisfied if it is negative or
    low-rated; it can be both. ``total`` counts the segment's themed reviews.
    """
    segments = array(when(is_praise(), DRIVER), when(is_complaint(), PAIN))
    segmented = filter_with_theme(scored).withColumn("segment", explode(segments))
    ranked_themes = top_themes(
        segmented.filter(isnotnull("segment")), ["bank", "segment"], k
    )
    return ranked_themes.withColumn("share", col("review_count") / col("total"))


def _ranked_list(segment: str, *fields: str) -> Column:
    """Collect a segment's rows into an array sorted by rank; callers pass only the top few rows."""
    return sort_array(
        collect_list(when(col("segment") == segment, struct("rank", *fields)))
    )


def _collect_evidence(scored: DataFrame, tfidf: TfIdf) -> DataFrame:
    """Return each bank's ``drivers``, ``pains``, and positive and negative keywords."""
    theme_cols = ("theme", "review_count", "total", "share")
    themes = (
        segment_themes(scored, FINDINGS_PER_KIND)
        .groupBy("bank")
        .agg(*[_ranked_list(kind, *theme_cols).alias(kind) for kind in (DRIVER, PAIN)])
    )
    keywords = (
        segment_keywords(scored, tfidf)
        .groupBy("bank")
        .agg(
            *[
                _ranked_list(label, "term")["term"].alias(label)
                for label in (POSITIVE, NEGATIVE)
            ]
        )
    )

    def array_or_empty(name: str) -> Column:
        return coalesce(name, array())

    def build_findings(kind: str, label: str) -> Column:
        return transform(
            array_or_empty(kind),
            lambda finding: (
                finding.withField(
                    "label", concat(finding["theme"], lit(_LABEL_SUFFIXES[kind]))
                ).withField(
                    "keywords", F.slice(array_or_empty(label), 1, KEYWORDS_PER_FINDING)
                )
            ),
        )

    return themes.join(keywords, "bank", "full").select(
        "bank",
        build_findings(DRIVER, POSITIVE).alias("drivers"),
        build_findings(PAIN, NEGATIVE).alias("pains"),
        array_or_empty(POSITIVE).alias("positive_keywords"),
        array_or_empty(NEGATIVE).alias("negative_keywords"),
    )


def drivers_and_pains(scored: DataFrame, tfidf: TfIdf) -> DataFrame:
    """Return one row for each of a bank's top two satisfaction drivers and top two pain points."""
    findings_by_kind = create_map(lit(DRIVER), "drivers", lit(PAIN), "pains")
    return (
        _collect_evidence(scored, tfidf)
        .select("bank", explode(findings_by_kind).alias("kind", "findings"))
        .select("bank", "kind", inline("findings"))
        .drop("total")
    )


def bank_insights(
    scored: DataFrame, tfidf: TfIdf, apps: DataFrame | None = None
) -> DataFrame:
    """Return one row per bank with its profile, satisfaction drivers, pain points and keywords.

    Banks in ``apps`` that have no reviews are included with zeros and empty arrays.
    """
    evidence = _collect_evidence(scored, tfidf)
    filled_arrays = {
        name: coalesce(name, array()) for name in evidence.drop("bank").columns
    }
    return (
        bank_profile(scored, apps)
        .join(evidence, "bank", "left")
        .withColumns(filled_arrays)
    )
