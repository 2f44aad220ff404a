"""The job result type and helpers for writing job reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.scaling import compact_partitions
from starsift.session import run_in_parallel
from starsift.sources.datasets import ReadResult, write_dataset

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output as read back from storage, its reports by name, and notes for the operator.

    ``in_order`` is true if the row order of the reports is significant.
    """

    rows: DataFrame
    reports: Mapping[str, DataFrame] = field(default_factory=dict)
    notes: Sequence[str] = ()
    in_order: bool = False


def report_path(output_path: str, name: str) -> str:
    return f"{output_path}/_reports/{name}.json"


def write_reports(
    spark: SparkSession, output_path: str, **builders: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Build reports in parallel and write each as JSON Lines to ``_reports/<name>.json``.

    Readers of ``output_path`` skip that folder because of its leading underscore.
    """

    def write_report(name: str) -> DataFrame:
        return write_dataset(builders[name](), report_path(output_path, name))

    return dict(
        zip(
            builders,
            run_in_parallel(spark, *[partial(write_report, name) for name in builders]),
        )
    )


def quarantine_malformed(
    result: JobResult, read_result: ReadResult, output_path: str
) -> JobResult:
    """Quarantine any malformed input records in an extra report and add a note with their count."""
    if not read_result.n_malformed:
        return result
    path = report_path(output_path, "malformed_records")
    quarantined = write_dataset(compact_partitions(read_result.malformed), path)
    note = (
        f"{read_result.n_malformed} malformed records were left out; they are in {path}"
    )
    logger.warning(note)
    reports = {**result.reports, "malformed_records": quarantined}
    return JobResult(result.rows, reports, [*result.notes, note])
