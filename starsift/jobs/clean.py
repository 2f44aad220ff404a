"""The cleaning job: transform the raw dataset into the clean dataset."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import isnotnull, lit

from starsift import schemas
from starsift.jobs.results import JobResult, quarantine_malformed, write_reports
from starsift.operators import cleaning
from starsift.operators.date_forms import (
    YEAR_FIRST,
    ambiguity_notes,
    normalize_dates,
    infer_date_formats,
)
from starsift.sources.datasets import check_no_path_overlap, open_dataset, write_dataset
from starsift.sources.scratch import stage


def run_cleaning(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    quarantine_path: str | None = None,
    null_ids: cleaning.NullIds = "collapse",
    na_strings: Collection[str] = (),
    date_forms: Sequence[str] = (),
    infer_dates: bool = False,
) -> JobResult:
    """Write the clean dataset, and the rejected rows too if ``quarantine_path`` is given.

    With ``infer_dates``, day-first or month-first order is inferred per file from its dates, and
    an additional report records the evidence.
    """
    for path in filter(None, [output_path, quarantine_path]):
        check_no_path_overlap(spark, input_path, path)
    read_result = open_dataset(
        spark, input_path, schemas.RAW, na_strings=na_strings, with_file=infer_dates
    )
    raw, optional_reports, notes = read_result.rows, {}, []
    if infer_dates:
        formats = stage(infer_date_formats(raw, "file"))
        date_forms = [*date_forms, YEAR_FIRST]
        raw, notes = normalize_dates(raw, formats).drop("file"), ambiguity_notes(
            formats
        )
        optional_reports["date_forms"] = lambda: formats

    # Observe counts in the write stage to avoid a second deduplication for the report. They stay
    # exact under task retries, because a result stage reports each partition once.
    observation = Observation()
    deduped = cleaning.clean(
        raw, null_ids=null_ids, date_forms=date_forms, keep_undated=True
    )
    dated = deduped.observe(observation, *cleaning.retained_counts()).filter(
        isnotnull("date")
    )
    clean = write_dataset(dated, output_path)
    counts = {name: lit(count) for name, count in observation.get.items()}

    if quarantine_path:
        rejected = cleaning.get_rejected_rows(
            raw, null_ids=null_ids, date_forms=date_forms
        )
        write_dataset(rejected, quarantine_path)
    reports = write_reports(
        spark,
        output_path,
        cleaning=lambda: cleaning.build_report_from_counts(
            cleaning.input_counts(raw), **counts
        ),
        rows_per_bank=lambda: cleaning.counts_by_bank(clean),
        **optional_reports,
    )
    return quarantine_malformed(
        JobResult(clean, reports, notes), read_result, output_path
    )
