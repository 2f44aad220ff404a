"""Tests for importing raw review files. The malformed records are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from starsift.cli import main
from starsift.defaults import NULL_MARKERS
from starsift.jobs.exchange import run_raw_import
from starsift.plans.intake import import_raw_files
from starsift.plans.sql import render_sql
from tests.compare import run_sql
from tests.tables import parse_csv, table_rows, collect_tuples, write_tables

FILES = {
    "1.csv": (
        "review,rating,date,bank,review_id\n"
        "one,5,01/15/2024,A,x\n"
        "N/A,5,2024-01-01,A,y\n"
        "long,5,2024-01-01,A,z,surplus\n"
        "two,4.5,2024/02/29,NULL,nan\n"
        "three,4,2024-01-01,A,\n"
    ),
    "2.csv": "bank,date,review\nA,2024-01-01,refused\n",
    "3.csv": (
        'source,bank,date,rating,review\r\nWeb,A,2024-01-01,1,"None\r\nat all"\r\n'
        ",A,2024-01-01,1, ONE\r\n,A,02/30/2024,1,four\r\n,A,1/5/2024,1,five\r\n,A,,NaN,six\r\n"
    ),
    "4.csv": "review_id,review,rating,date,bank\nz,long,2,2024-01-01,A\nx,edited,1,2024-01-01,A\n",
}


def test_import_reports_outcome_for_every_record(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, content in FILES.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    job = run_raw_import(spark, tmp_path / "in", tmp_path / "clean")

    expected_outcomes = [
        (1, 1, "kept"),
        (1, 2, "missing_review"),
        (1, 3, "overlong"),
        (1, 4, "kept"),
        (1, 5, "duplicate_id"),
        (3, 1, "kept"),
        (3, 2, "duplicate_text"),
        (3, 3, "invalid_date"),
        (3, 4, "invalid_date"),
        (3, 5, "missing_rating"),
        (4, 1, "kept"),
        (4, 2, "duplicate_id"),
    ]
    assert (
        collect_tuples(job.rows, "file_id", "record_no", "outcome") == expected_outcomes
    )
    assert [row[3:] for row in collect_tuples(job.rows) if any(row[3:])] == [
        ("one", 5, "2024-01-15", "A", "Google Play"),
        ("two", 4, "2024-02-29", None, "Google Play"),
        ("None\r\nat all", 1, "2024-01-01", "A", "Web"),
        ("long", 2, "2024-01-01", "A", "Google Play"),
    ]
    assert collect_tuples(job.reports["refused_files"], "file_id", "missing") == [
        (2, ["rating"])
    ]
    assert collect_tuples(job.reports["files"])[1][1].endswith("/in/2.csv")
    assert collect_tuples(
        job.reports["quarantine"], "file_id", "record_no", "outcome"
    ) == [row for row in expected_outcomes if row[2] != "kept"]
    assert dict(collect_tuples(job.reports["outcomes"])) == Counter(
        row[2] for row in expected_outcomes
    )
    assert collect_tuples(job.reports["rows_per_bank"]) == [("A", 3)]


@pytest.mark.parametrize("folder", ["sample_folder", "awkward_folder"])
def test_import_matches_csv_module_and_cleaning_sql(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    expected, raw_rows = [], []
    for file in table_rows(folder, "review_files"):
        header, *records = parse_csv(file["content"]) or [[]]
        if file["file_kind"] != "raw" or not {
            "review",
            "rating",
            "date",
            "bank",
        } <= set(header):
            continue
        for record_no, record in enumerate(records, start=1):
            if len(record) > len(header):
                expected.append((file["file_id"], record_no, "overlong", *[None] * 5))
                continue
            fields = dict(reversed(list(zip(header, record))))
            row = {name: v for name, v in fields.items() if v and v not in NULL_MARKERS}
            date_text = re.sub(
                r"^(\d\d)/(\d\d)/(\d{4})$", r"\3-\1-\2", row.get("date", "").strip()
            )
            row["date_text"] = re.sub(
                r"^(\d{4})/(\d\d)/(\d\d)$", r"\1-\2-\3", date_text
            )
            row["row_no"] = file["file_id"] * 10**6 + record_no
            if "review_id" not in header:
                row["review_id"] = f"only row {row['row_no']}"
            raw_rows.append(row)

    validation_results = run_sql(
        f"""
        WITH to_clean AS ({render_sql("with_id_groups", "raw_reviews")})
        SELECT row_no, reason, review, stars, day::VARCHAR, bank, coalesce(source, 'Google Play')
        FROM ({render_sql("judged_rows")})
    """,
        write_tables(tmp_path, {"raw_reviews": raw_rows}),
    )
    for row_no, reason, *values in (
        row.values() for row in validation_results.to_pylist()
    ):
        outcome = [reason, *[None] * 5] if reason else ["kept", *values]
        expected.append((*divmod(row_no, 10**6), *outcome))
    assert collect_tuples(import_raw_files(spark, folder)) == sorted(expected)


def test_import_without_files_returns_no_records(spark, tmp_path):
    assert collect_tuples(import_raw_files(spark, write_tables(tmp_path, {}))) == []


@pytest.mark.parametrize(
    ("command", "kept"),
    [
        ("clean", ["N/A"]),
        ("clean --na-strings N/A --date-forms D.M.YYYY", ["dotted"]),
        ("import-files", ["slashed"]),
    ],
)
def test_cli_applies_null_markers_and_date_formats(spark, tmp_path, command, kept):
    (tmp_path / "raw.csv").write_text(
        "review,rating,date,bank\nN/A,5,2024-01-15,A\n"
        "slashed,5,01/15/2024,A\ndotted,5,15.1.2024,A\n"
    )
    path_args = f"--input {tmp_path}/raw.csv --output {tmp_path}/out.parquet"
    assert main(f"{command} {path_args}".split()) == 0
    clean_df = spark.read.parquet(f"{tmp_path}/out.parquet")
    assert collect_tuples(clean_df, "review", "date") == [
        (review, "2024-01-15") for review in kept
    ]
