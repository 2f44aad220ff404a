"""CSV import and export jobs for exchanging reviews with other tools."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from starsift import schemas
from starsift.defaults import DATE_FORMATS, NULL_MARKERS
from starsift.jobs.results import JobResult, write_reports
from starsift.operators import cleaning, deliveries
from starsift.operators.date_forms import (
    ambiguity_notes,
    normalize_dates,
    infer_date_formats,
)
from starsift.operators.ranking import number_rows
from starsift.operators.scaling import compact_partitions, spread
from starsift.sources.datasets import (
    check_no_path_overlap,
    check_dataset_exists,
    read_dataset,
    read_raw_files,
    write_dataset,
)
from starsift.sources.formats import get_available_columns, infer_format
from starsift.sources.headers import read_headers
from starsift.sources.listing import list_files
from starsift.sources.scratch import ScratchTable, stage


def _get_rejected_files(files: DataFrame) -> DataFrame:
    return deliveries.check_columns(files).filter(~col("accepted"))


def run_file_check(
    spark: SparkSession, input_path: str, kind: str, output_path: str
) -> JobResult:
    """Validate CSV headers for ``kind`` and write ``accepted`` and ``missing`` for each ``file``.

    Only headers are read, so the cost scales with file count rather than file size. The report
    counts the files by their missing columns.
    """
    if kind not in deliveries.REQUIRED_HEADERS or infer_format(input_path) != "csv":
        raise ValueError(
            f"Give CSV files of one of the kinds {list(deliveries.REQUIRED_HEADERS)}"
        )
    check_dataset_exists(spark, input_path, kind)
    check_no_path_overlap(spark, input_path, output_path)
    files = read_headers(list_files(spark, input_path)).select(
        col("file").alias("file_id"),
        lit(kind).alias("file_kind"),
        get_available_columns(spark, input_path).alias("header"),
    )
    validated = deliveries.check_columns(files).select(
        col("file_id").alias("file"),
        array_join("missing", " ").alias("missing"),
        "accepted",
    )
    written = write_dataset(validated, output_path)
    summary = written.groupBy("accepted", "missing").agg(
        count("*").alias("files"), F.min("file").alias("first_file")
    )
    return JobResult(
        written, write_reports(spark, output_path, files_by_gap=lambda: summary)
    )


def run_import(files: DataFrame, output_path: str) -> JobResult:
    """Write the records of all accepted input files as one dataset.

    The reports list the rejected files and quarantine records that have too many fields.
    """
    records = deliveries.parse_records(spread(files))
    valid = records.filter(isnull("overlong")).drop("overlong", "has_ids")
    overlong = records.select("file_id", "record_no", "overlong").dropna()
    return JobResult(
        write_dataset(valid, output_path),
        write_reports(
            files.sparkSession,
            output_path,
            refused_files=lambda: compact_partitions(_get_rejected_files(files)),
            overlong_records=lambda: compact_partitions(overlong),
        ),
    )


def _read_raw_files_and_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Read a folder of CSV files of any size, or a Parquet table with one file per row."""
    check_dataset_exists(spark, path, "delivered")
    if infer_format(path) == "parquet":
        table = spark.read.schema(schemas.REVIEW_FILES).parquet(str(path))
        files = table.filter("file_kind = 'raw'")
        return files, deliveries.parse_records(spread(files))
    files, records = read_raw_files(spark, path)
    return files, deliveries.parse_records(files, records)


def run_raw_import(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    na_strings: Collection[str] = NULL_MARKERS,
    date_forms: Sequence[str] = DATE_FORMATS,
    infer_dates: bool = False,
) -> JobResult:
    """Clean multiple raw input files into one dataset and return the outcome of every record.

    All files are cleaned together, ordered by file and then by record. The reports list rejected
    files, quarantine overlong and dropped records, and count rows by outcome and by bank.

    With ``infer_dates``, day-first or month-first order is inferred per file from its dates.
    An additional report records the evidence, and a note flags files whose order is ambiguous.
    """
    check_no_path_overlap(spark, input_path, output_path)
    files, records = _read_raw_files_and_records(spark, input_path)
    records = records.withColumnRenamed("date", "date_text")

    def nullify_invalid(name: str) -> Column:
        is_valid = isnull("overlong") & ~col(name).isin("", *na_strings)
        return when(is_valid, col(name)).alias(name)

    key_cols = ["file_id", "record_no"]
    fields = schemas.RAW.schema.names[1:]
    with ScratchTable(
        records.select(*key_cols, *map(nullify_invalid, fields), "overlong", "has_ids")
    ) as raw:
        raw = number_rows(raw, key_cols, "row_no")
    optional_reports, notes = {}, []
    if "path" in files.columns:
        optional_reports["files"] = lambda: files.select("file_id", "path")
    if infer_dates:
        formats = stage(infer_date_formats(raw))
        raw = normalize_dates(raw, formats)
        notes = ambiguity_notes(formats)
        optional_reports["date_forms"] = lambda: formats

    classified = cleaning.judge(
        raw, date_forms=date_forms, skips_id_rule=~col("has_ids")
    )
    outcome = coalesce(when(isnotnull("overlong"), "overlong"), "reason", lit("kept"))
    classified = stage(
        classified.withColumn("outcome", outcome).drop("reason", "has_ids")
    )

    is_kept = col("outcome") == "kept"
    clean = write_dataset(
        cleaning.to_clean_schema(classified.filter(is_kept), date_forms), output_path
    )
    reports = write_reports(
        spark,
        output_path,
        refused_files=lambda: compact_partitions(_get_rejected_files(files)),
        quarantine=lambda: compact_partitions(classified.filter(~is_kept)),
        outcomes=lambda: classified.groupBy("outcome").agg(count("*").alias("records")),
        rows_per_bank=lambda: cleaning.counts_by_bank(clean),
        **optional_reports,
    )
    clean_exprs = cleaning.clean_values(date_forms)
    clean_cols = [when(is_kept, expr).alias(name) for name, expr in clean_exprs.items()]
    return JobResult(
        classified.select(*key_cols, "outcome", *clean_cols), reports, notes
    )


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw CSV file of any size with a 1-based ``record_no``. Empty strings become null."""
    return read_dataset(spark, path, schemas.RAW_RECORDS, na_strings=[""])


def run_export(raw: DataFrame, output_path: str) -> JobResult:
    """Write raw reviews as CSV and read them back as other tools would: empty strings are null."""
    write_dataset(raw, output_path)
    return JobResult(
        read_dataset(raw.sparkSession, output_path, schemas.RAW, na_strings=[""])
    )
