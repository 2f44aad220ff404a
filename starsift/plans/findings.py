"""Queries that turn review metrics into insights, recommendations, charts and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.end_to_end import run_all
from starsift.jobs.reporting import run_charts, run_report
from starsift.operators import complaints, insights, narrative
from starsift.plans.inputs import Inputs


def segment_theme_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three themes of each bank's satisfied and dissatisfied segments."""
    data = Inputs(spark, folder)
    return insights.segment_themes(data["scored_reviews"]).drop("total")


def drivers_and_pains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bank's two satisfaction drivers and two pain points, with supporting keywords."""
    data = Inputs(spark, folder)
    return insights.drivers_and_pains(data["scored_reviews"], data.tfidf())


def bank_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Return all insights as one nested record per bank, ready for an application to serve."""
    data = Inputs(spark, folder)
    return insights.bank_insights(
        data["scored_reviews"], data.tfidf(), data["bank_apps"]
    )


def theme_rating_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much each theme's complaints lower each bank's mean star rating."""
    data = Inputs(spark, folder)
    return complaints.rating_impact(data["scored_reviews"])


def complaint_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return three review quotes per bank and theme to illustrate each pain point."""
    data = Inputs(spark, folder)
    return complaints.top_complaint_examples(data["scored_reviews"])


def recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bank's recommendations, ranked by priority."""
    data = Inputs(spark, folder)
    insights_df = insights.bank_insights(data["scored_reviews"], data.tfidf())
    return narrative.build_recommendations(insights_df)


def snapshot_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Format each bank's key metrics as a one-line summary."""
    data = Inputs(spark, folder)
    return narrative.snapshot_lines(data["scored_reviews"])


def chart_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chart job and return the sentiment, rating, theme, keyword and trend chart data."""
    data = Inputs(spark, folder)
    return run_charts(
        spark, data.path("scored_reviews"), data.output("charts"), data.tfidf()
    ).rows


def insights_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report job to write up each bank's snapshot, sample, findings and recommendations."""
    data = Inputs(spark, folder)
    return run_report(
        spark, data.path("scored_reviews"), data.output("report"), data.tfidf()
    ).rows


def report_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report's title, methodology, limitations and conclusion, with their metrics."""
    data = Inputs(spark, folder)
    result = run_report(
        spark, data.path("scored_reviews"), data.output("report"), data.tfidf()
    )
    return result.reports["frame"]


def feed_to_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end, from the feed to the cross-bank summary of loaded reviews."""
    data = Inputs(spark, folder)
    feed_path = data.path("feed_items")
    apps_df = data["bank_apps"]
    return run_all(spark, feed_path, data.output("work"), apps_df, data.tagger()).rows
