"""Tests for per-file date format inference. All files and edge-case dates are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date

import pytest

from starsift import schemas
from starsift.cli import main
from starsift.jobs.clean import run_cleaning
from starsift.jobs.exchange import run_raw_import
from starsift.operators.date_forms import parse_file_dates, infer_date_formats
from tests.tables import make_df, collect_tuples


def reference_infer_dates(
    texts: list[str | None],
) -> tuple[tuple, dict[str, str | None]]:
    """Return one file's date format, vote counts and ambiguity flag, and its parsed year-last dates."""

    def try_parse_date(year: str, month: str, day: str) -> str | None:
        try:
            return str(date(int(year), int(month), int(day)))
        except ValueError:
            return None

    pattern = re.compile(r"\s*([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4})\s*")
    matches = [match for text in texts if (match := pattern.fullmatch(text or ""))]
    candidates = [
        (try_parse_date(m[3], m[2], m[1]), try_parse_date(m[3], m[1], m[2]))
        for m in matches
    ]
    day_votes, month_votes = (
        sum(bool(pair[n]) > bool(pair[1 - n]) for pair in candidates) for n in (0, 1)
    )
    date_format = (
        ("day_first" if day_votes > month_votes else "month_first") if matches else None
    )
    dates = {
        match[0]: pair[day_votes <= month_votes]
        for match, pair in zip(matches, candidates)
    }
    return (
        date_format,
        day_votes,
        month_votes,
        bool(matches) and day_votes == month_votes,
    ), dates


def run_date_inference(spark, files: list[list[str | None]]) -> list[tuple]:
    rows = [
        (file_id, *row)
        for file_id, texts in enumerate(files)
        for row in enumerate(texts)
    ]
    df = make_df(
        spark, "file_id bigint, place int, date_text string", rows
    ).repartition(3)
    return collect_tuples(
        parse_file_dates(df, infer_date_formats(df)).drop(
            "file_id", "place", "date_text"
        )
    )


def test_infers_date_format_by_majority_vote(spark):
    assert run_date_inference(
        spark,
        [
            [
                "03/04/2021",
                "25.04.2021\xa0",
                "25.04.2021",
                "4-26-2021",
                "2021/05/06",
                "31/31/2021",
            ],
            ["3/4/2022", "2022-07-01T23:30:00-05:00"],
            ["13/01/2023", "01/13/2023"],
            ["2024-01-02", "1/2/24", None],
        ],
    ) == [
        (None, None, 0, 0, False),
        (None, None, 0, 0, False),
        (None, "day_first", 2, 1, False),
        (None, "day_first", 2, 1, False),
        (None, "month_first", 1, 1, True),
        *[
            (f"2021-{day}", "day_first", 2, 1, False)
            for day in "04-03 04-25 04-25 05-06".split()
        ],
        ("2022-03-04", "month_first", 0, 0, True),
        ("2022-07-02", "month_first", 0, 0, True),
        ("2023-01-13", "month_first", 1, 1, True),
        ("2024-01-02", None, 0, 0, False),
    ]


def test_inference_matches_reference_on_random_files(spark):
    choice = random.Random(0).choice
    numbers = "0 00 1 02 4 12 13 29 30 31 32 123".split()
    years = ["2023", "2024", "0000", "0999"]
    files = [
        [
            f"{choice(numbers)}{choice('/.-')}{choice(numbers)}/{choice(years)}"
            for _ in range(1 + n % 9)
        ]
        for n in range(200)
    ]
    expected = []
    for texts in files:
        format_info, dates = reference_infer_dates(texts)
        expected += [(dates.get(text), *format_info) for text in texts]
    assert sorted(run_date_inference(spark, files), key=repr) == sorted(
        expected, key=repr
    )


def test_import_job_infers_dates_only_when_enabled(spark, tmp_path, capsys):
    files = {
        "a": ["03/04/2025", "25/04/2025", "26/04/2025", "04/27/2025"],
        "b": ["03/04/2025"],
    }
    (tmp_path / "in").mkdir()
    for name, dates in files.items():
        lines = [f"{name}{i},5,{date_text},A\n" for i, date_text in enumerate(dates)]
        (tmp_path / "in" / f"{name}.csv").write_text(
            f"review,rating,date,bank\n{''.join(lines)}"
        )

    default_df = run_raw_import(
        spark, tmp_path / "in", tmp_path / "usual"
    ).rows.dropna()
    assert dict(collect_tuples(default_df, "review", "date")) == {
        "a0": "2025-03-04",
        "a3": "2025-04-27",
        "b0": "2025-03-04",
    }

    output = f"{tmp_path}/clean"
    assert not main(
        f"import-files --input {tmp_path}/in --output {output} --infer-dates".split()
    )
    assert dict(
        collect_tuples(spark.read.csv(output, header=True), "review", "date")
    ) == {
        "a0": "2025-04-03",
        "a1": "2025-04-25",
        "a2": "2025-04-26",
        "b0": "2025-03-04",
    }
    formats_df = spark.read.json(f"{output}/_reports/date_forms.json")
    assert collect_tuples(
        formats_df, "file_id", "form", "day_votes", "month_votes", "ambiguous"
    ) == [
        (1, "day_first", 2, 1, False),
        (2, "month_first", 0, 0, True),
    ]
    quarantine_df = spark.read.json(f"{output}/_reports/quarantine.json")
    assert collect_tuples(quarantine_df, "written_date", "outcome") == [
        ("04/27/2025", "invalid_date")
    ]
    assert "1 files have ambiguous dates" in capsys.readouterr().out


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_cleaning_job_infers_date_format_per_file(spark, tmp_path, suffix):
    path = f"{tmp_path}/raw.{suffix}"
    for start, dates in {
        0: ["1.2.2025", "13.2.2025"],
        2: ["1/2/2025", "2025/03/04"],
    }.items():
        rows = [
            (row_no, str(row_no), "5", date_text, "A")
            for row_no, date_text in enumerate(dates, start)
        ]
        raw_df = make_df(spark, schemas.RAW.schema, rows).coalesce(1)
        raw_df.write.save(path, suffix, mode="append", header=True)
    result = run_cleaning(spark, path, tmp_path / "clean", infer_dates=True)
    assert collect_tuples(result.rows, "row_no", "date") == [
        (0, "2025-02-01"),
        (1, "2025-02-13"),
        (2, "2025-01-02"),
        (3, "2025-03-04"),
    ]
    formats = collect_tuples(result.reports["date_forms"], "form", "ambiguous")
    assert (
        formats == [("day_first", False), ("month_first", True)]
        and len(result.notes) == 1
    )
