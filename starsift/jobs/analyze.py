"""Analysis job: assign a sequence number, sentiment and theme to each clean review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.jobs.results import JobResult, quarantine_malformed, write_reports
from starsift.operators import summaries
from starsift.operators.cleaning import to_analysis_schema
from starsift.operators.keywords import TfIdf
from starsift.operators.scaling import spread
from starsift.operators.sentiment import Tagger
from starsift.session import run_in_parallel
from starsift.sources.datasets import check_no_path_overlap, open_dataset, write_dataset
from starsift.sources.scratch import ScratchTable

RATING_PREVIEW_ROWS = 15


def analysed_reviews(clean_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Tag clean reviews and select the columns of the analysis dataset."""
    tagged_df = tagger.tag(
        spread(to_analysis_schema(clean_df.drop("source"))), "review_text"
    )
    return tagged_df.select(schemas.ANALYSIS.schema.names).withColumnRenamed(
        "date_text", "date"
    )


def run_analysis(
    spark: SparkSession, input_path: str, output_path: str, tagger: Tagger, tfidf: TfIdf
) -> JobResult:
    """Write the analysis dataset. Reports share one scan of it, so no review is scored twice.

    The sentiment backend is the model of ``tagger`` if it has one, otherwise its lexicon.
    """
    check_no_path_overlap(spark, input_path, output_path)
    clean_dataset = open_dataset(spark, input_path, schemas.CLEAN)
    analysis_df, keywords_df = run_in_parallel(
        spark,
        lambda: write_dataset(
            analysed_reviews(clean_dataset.rows, tagger), output_path
        ),
        lambda: tfidf.top_terms(clean_dataset.rows, text="review"),
    )
    with ScratchTable(summaries.preaggregate_reviews(analysis_df)) as agg_df:
        by_rating_df = summaries.sentiment_by_rating(agg_df, tallied=True).orderBy(
            "bank", "rating"
        )
        reports = write_reports(
            spark,
            output_path,
            sentiment_by_bank=lambda: summaries.sentiment_by_bank(agg_df, tallied=True),
            sentiment_by_rating=lambda: by_rating_df.limit(RATING_PREVIEW_ROWS),
            themes_per_bank=lambda: summaries.themes_per_bank(
                agg_df, keywords_df, tallied=True
            ),
        )
    return quarantine_malformed(
        JobResult(analysis_df, reports), clean_dataset, output_path
    )
