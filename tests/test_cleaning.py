from __future__ import annotations

import csv

import pytest
from pyspark.sql.functions import lit

from starsift.jobs.clean import run_cleaning
from starsift.operators import cleaning
from starsift.schemas import RAW
from starsift.sources.datasets import MissingColumnsError
from starsift.sources.tables import read_table, table_path
from tests.tables import collect_dicts, make_df, collect_tuples


def raw(spark, *rows: dict):
    defaults = {"rating": "5", "date_text": "2024-01-15", "bank": "Alder"}
    numbered_rows = [
        {"row_no": n, "review": f"text {n}", **defaults, **row}
        for n, row in enumerate(rows, start=1)
    ]
    return make_df(spark, RAW.schema, reversed(numbered_rows))


def get_clean_row_numbers(raw_df, **options) -> list[int]:
    return [
        row_no
        for (row_no,) in collect_tuples(cleaning.clean(raw_df, **options), "row_no")
    ]


def test_removes_blank_and_duplicate_reviews(spark):
    raw_df = raw(
        spark,
        *[{"review": text} for text in ["Fast app", "Fast app", "", "Slow", None]],
    )
    assert collect_tuples(cleaning.clean(raw_df)) == [
        (1, "Fast app", 5, "2024-01-15", "Alder", "Google Play"),
        (4, "Slow", 5, "2024-01-15", "Alder", "Google Play"),
    ]
    assert collect_tuples(cleaning.build_cleaning_report(raw_df)) == [
        (5, 2, 0, 0, 1, 0, 2, 60.0)
    ]


def test_counts_missing_and_invalid_ratings_separately(spark):
    raw_df = raw(
        spark, {"rating": "6"}, {"rating": None}, {"rating": None, "review": None}
    )
    assert get_clean_row_numbers(raw_df) == []
    assert collect_tuples(cleaning.build_cleaning_report(raw_df)) == [
        (3, 1, 2, 1, 0, 0, 0, 100.0)
    ]


def test_null_ids_option_controls_deduplication(spark):
    raw_df = raw(
        spark, *[{"review_id": key} for key in [None, "a", None, "a", "b", ""]]
    )
    assert get_clean_row_numbers(raw_df) == [1, 2, 5, 6]
    assert get_clean_row_numbers(raw_df, null_ids="keep") == [1, 2, 3, 5, 6]
    with pytest.raises(ValueError, match="null_ids"):
        get_clean_row_numbers(raw_df, null_ids="drop")


def test_skips_id_deduplication_when_no_valid_row_has_an_id(spark):
    raw_df = raw(spark, {}, {}, {"review_id": "a", "rating": "0"})
    assert get_clean_row_numbers(raw_df) == [1, 2]
    assert collect_tuples(cleaning.get_rejected_rows(raw_df), "row_no", "reason") == [
        (3, "invalid_rating")
    ]


def test_cleaning_rules_apply_in_order(spark):
    raw_df = raw(
        spark,
        {"review_id": "a", "review": "one", "date_text": "never"},
        {"review_id": "a", "review": "two"},
        {"review_id": "b", "review": "two"},
        {"review_id": "c", "review": " ONE"},
        {"review_id": "c", "review": "three"},
        {"review_id": "d", "review": "two", "bank": None},
    )
    assert get_clean_row_numbers(raw_df) == [3, 6]
    assert get_clean_row_numbers(raw_df, keep_undated=True) == [1, 3, 6]
    assert collect_tuples(
        cleaning.get_rejected_rows(raw_df), "row_no", "reason", "kept_row_no"
    ) == [
        (1, "invalid_date", None),
        (2, "duplicate_id", 1),
        (4, "duplicate_text", 1),
        (5, "duplicate_id", 4),
    ]


def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, awkward_folder):
    raw_df = read_table(spark, awkward_folder, "raw_reviews")
    clean_df = cleaning.clean(raw_df)
    rerun_input_df = clean_df.withColumnRenamed("date", "date_text").withColumn(
        "review_id", lit(None)
    )
    assert collect_tuples(cleaning.clean(rerun_input_df)) == collect_tuples(clean_df)
    assert collect_tuples(cleaning.clean(raw_df.repartition(7))) == collect_tuples(
        clean_df
    )


def test_job_writes_csv_quarantine_and_reports(spark, awkward_folder, tmp_path):
    raw_df = read_table(spark, awkward_folder, "raw_reviews")
    result = run_cleaning(
        spark,
        table_path(awkward_folder, "raw_reviews"),
        tmp_path / "clean",
        quarantine_path=tmp_path / "dropped.parquet",
    )
    assert collect_dicts(result.reports["cleaning"]) == collect_dicts(
        cleaning.build_cleaning_report(raw_df)
    )
    assert collect_tuples(result.reports["rows_per_bank"]) == collect_tuples(
        cleaning.counts_by_bank(result.rows)
    )

    quarantine_df = spark.read.parquet(str(tmp_path / "dropped.parquet"))
    assert quarantine_df.columns == [*raw_df.columns, "reason", "kept_row_no"]
    assert sorted(
        collect_tuples(quarantine_df, "row_no") + collect_tuples(result.rows, "row_no")
    ) == collect_tuples(raw_df, "row_no")


def test_job_reads_plain_csv_and_overwrites_output(spark, tmp_path):
    def run_job(*lines: str) -> list[list[str]]:
        (tmp_path / "raw.csv").write_text(
            "\n".join(["bank,review,rating,date", *lines])
        )
        run_cleaning(spark, tmp_path / "raw.csv", tmp_path / "clean")
        (part_file,) = (tmp_path / "clean").glob("*.csv")
        return list(csv.reader(part_file.open(newline="")))

    header = ["row_no", "review", "rating", "date", "bank", "source"]
    assert run_job(
        'A,"Good\nUI",5.0,2024-06-01T12:00:00Z', 'A,"good\nui",1,2024-06-02'
    ) == [
        header,
        ["1", "Good\nUI", "5", "2024-06-01", "A", "Google Play"],
    ]
    assert run_job() == [header]


def test_job_rejects_invalid_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw data set was not found"):
        run_cleaning(spark, tmp_path / "absent.csv", tmp_path / "clean")
    (tmp_path / "raw.csv").write_text("review,Rating\n")
    with pytest.raises(MissingColumnsError, match=r"\['bank', 'date', 'rating'\]"):
        run_cleaning(spark, tmp_path / "raw.csv", tmp_path / "clean")
    with pytest.raises(ValueError, match="would replace the input"):
        run_cleaning(spark, tmp_path / "raw.csv", tmp_path)
