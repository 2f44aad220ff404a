"""Chart and report jobs that read the analysis dataset."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsift import schemas
from starsift.jobs.results import JobResult, quarantine_malformed, write_reports
from starsift.operators import charts, framing, narrative
from starsift.operators.keywords import TfIdf
from starsift.session import run_in_parallel
from starsift.sources.datasets import check_no_path_overlap, open_dataset, write_dataset
from starsift.sources.filesystem import Location, replacing
from starsift.sources.scratch import stage

NOTE_FILE = "_NOTE.txt"
_EMPTY_CHART_NOTES = {
    "themes": "No review has a theme, so there is no theme chart.",
    "trend": "The reviews span fewer than two months, so there is no trend chart.",
}


def run_charts(
    spark: SparkSession, input_path: str, output_folder: str, tfidf: TfIdf
) -> JobResult:
    """Write one CSV dataset per chart, with a note if the theme or trend chart is empty."""
    scored = open_dataset(spark, input_path, schemas.ANALYSIS)
    builders = {
        "sentiment": charts.sentiment_chart,
        "rating": charts.rating_chart,
        "themes": charts.theme_chart,
        "keywords": partial(charts.keyword_chart, tfidf=tfidf),
        "trend": charts.trend_chart,
    }
    notes = []

    def write_chart(name: str) -> DataFrame:
        path = f"{output_folder}/{name}"
        check_no_path_overlap(spark, input_path, path)
        points = write_dataset(builders[name](scored.rows), path)
        if name in _EMPTY_CHART_NOTES and points.isEmpty():
            notes.append(_EMPTY_CHART_NOTES[name])
            Location(spark, f"{path}/{NOTE_FILE}").write_text(_EMPTY_CHART_NOTES[name])
        return points.select(lit(name).alias("chart"), "*")

    chart_dfs = run_in_parallel(
        spark, *[partial(write_chart, name) for name in builders]
    )
    result = JobResult(reduce(DataFrame.union, chart_dfs), notes=sorted(notes))
    return quarantine_malformed(result, scored, output_folder)


def run_report(
    spark: SparkSession, input_path: str, output_path: str, tfidf: TfIdf
) -> JobResult:
    """Write the full insights report as text files, to be read in filename order."""
    check_no_path_overlap(spark, input_path, output_path)
    scored = open_dataset(spark, input_path, schemas.ANALYSIS)
    sections, report_frame = run_in_parallel(
        spark,
        lambda: stage(narrative.report_sections(scored.rows, tfidf)),
        lambda: stage(framing.build_report_frame(scored.rows)),
    )
    with replacing(spark, output_path) as staging_path:
        narrative.report_text(sections, report_frame).write.text(staging_path)
    reports = write_reports(spark, output_path, frame=lambda: report_frame)
    return quarantine_malformed(
        JobResult(narrative.report_lines(sections), reports), scored, output_path
    )
