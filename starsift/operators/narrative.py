"""Text generation for the insights report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    format_string,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from starsift.functions.labels import LABELS, NEGATIVE, POSITIVE
from starsift.functions.numbers import format_mean, format_percent
from starsift.functions.text import ascii_fold
from starsift.operators.insights import DRIVER, PAIN, bank_insights
from starsift.operators.keywords import TfIdf
from starsift.operators.summaries import headline_counts

# Report text templates.
_SNAPSHOT = "%s: n=%s, mean rating=%s, positive=%s%%, neutral=%s%%, negative=%s%%, dominant theme=%s"
_SAMPLE = "Sample size: %s reviews. Average rating: %s."
_FINDING = (
    "- %s. Within the {label} / {stars}-rating slice, this theme represents about %s%% of labeled "
    "reviews (count=%s). Representative keywords in {label} text: %s."
)
_RECOMMENDATION = (
    "Address %s: it accounts for ~%s%% of low-rating / negative reviews for this bank (n=%s). "
    "Prioritize UX and telemetry around: %s."
)
_KEYWORDS_FALLBACK = "review language"
_GENERAL_RECOMMENDATION = (
    "Instrument key flows (login, transfer, OTP) with funnel analytics and staged rollouts so "
    "regressions are caught before they dominate store reviews."
)
_OPENING = "%s\n\n== Method ==\n%s\n\n== Limits of the data ==\n%s\n\n== Snapshot =="
_ENDING = "\n== Next steps ==\n%s"
_HEADINGS = {
    DRIVER: "Satisfaction drivers",
    PAIN: "Pain points",
    "recommendation": "Recommendations",
}

RECOMMENDATIONS_PER_BANK = 2
KEYWORDS_PER_RECOMMENDATION = 4
SECTIONS = ("snapshot", "sample", *_HEADINGS)


def _format_mean_rating() -> Column:
    return format_mean(col("stars"), col("rated"))


def _format_snapshot() -> Column:
    shares = [format_percent(col(label), col("labelled")) for label in LABELS]
    theme = coalesce("top_theme", lit("None"))
    return format_string(_SNAPSHOT, "bank", "n", _format_mean_rating(), *shares, theme)


def _format_share(finding: Column) -> Column:
    return format_percent(finding["review_count"], finding["total"])


def _format_findings(findings_col: str, label: str, rating_level: str) -> Column:
    return transform(
        findings_col,
        lambda finding: format_string(
            _FINDING.format(label=label, stars=rating_level),
            finding["label"],
            _format_share(finding),
            finding["review_count"],
            array_join(finding["keywords"], ", "),
        ),
    )


def _format_recommendations() -> Column:
    def format_recommendation(finding: Column) -> Column:
        keywords = F.slice(finding["keywords"], 1, KEYWORDS_PER_RECOMMENDATION)
        keyword_text = when(size(keywords) > 0, array_join(keywords, ", ")).otherwise(
            _KEYWORDS_FALLBACK
        )
        return format_string(
            _RECOMMENDATION,
            finding["theme"],
            _format_share(finding),
            finding["review_count"],
            keyword_text,
        )

    candidates = array_append(
        transform("pains", format_recommendation), _GENERAL_RECOMMENDATION
    )
    return F.slice(candidates, 1, RECOMMENDATIONS_PER_BANK)


def snapshot_lines(scored: DataFrame) -> DataFrame:
    """Format each bank's headline metrics as one human-readable ``line``."""
    return headline_counts(scored).select("bank", _format_snapshot().alias("line"))


def build_recommendations(insights: DataFrame) -> DataFrame:
    """Build recommendations for ``bank_insights`` pain points, adding a general one if under the limit."""
    exploded = insights.select(
        "bank", posexplode(_format_recommendations()).alias("place", "text")
    )
    return exploded.select("bank", (col("place") + 1).alias("rank"), "text")


def report_sections(scored: DataFrame, tfidf: TfIdf) -> DataFrame:
    """Return one row per bank, with an array of sentences for each of ``SECTIONS``."""
    banks = bank_insights(scored, tfidf).join(headline_counts(scored).drop("n"), "bank")
    bullets = transform(_format_recommendations(), lambda text: concat(lit("- "), text))
    return banks.select(
        "bank",
        "sentiment_counts",
        array(_format_snapshot()).alias("snapshot"),
        array(format_string(_SAMPLE, "n", _format_mean_rating())).alias("sample"),
        _format_findings("drivers", POSITIVE, "high").alias(DRIVER),
        _format_findings("pains", NEGATIVE, "low").alias(PAIN),
        bullets.alias("recommendation"),
    )


def report_lines(sections: DataFrame) -> DataFrame:
    """Flatten ``report_sections`` to one row per bank, section and sentence, folded to ASCII."""
    lines = sections.unpivot("bank", list(SECTIONS), "section", "lines").select(
        "bank", "section", posexplode("lines").alias("place", "line")
    )
    return lines.select(
        "bank",
        "section",
        (col("place") + 1).alias("line_no"),
        ascii_fold("line").alias("line"),
    )


def report_text(sections: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Return the report's paragraphs in order: opening, all snapshots, per-bank details, closing."""
    counts = transform(
        "sentiment_counts",
        lambda entry: format_string(
            "%s=%s", coalesce(entry["label"], lit("unlabeled")), entry["n"]
        ),
    )
    bank_details = [
        format_string("\n== %s ==", "bank"),
        format_string(
            "%s Sentiment counts: %s.", get("sample", 0), array_join(counts, ", ")
        ),
    ]
    for section, heading in _HEADINGS.items():
        bank_details += [lit(f"{heading}:"), col(section)]

    parts = array(get("snapshot", 0), concat_ws("\n", *bank_details))
    paragraphs = sections.select("bank", posexplode(parts).alias("part", "text"))
    opening = format_string(_OPENING, "title", "method", "limitations")
    text_by_part = create_map(
        lit(-1), opening, lit(2), format_string(_ENDING, "closing")
    )
    header_footer = boilerplate.select(
        lit("").alias("bank"), explode(text_by_part).alias("part", "text")
    )
    paragraphs = paragraphs.unionByName(header_footer)
    return paragraphs.orderBy("part", "bank").select(ascii_fold("text").alias("value"))
