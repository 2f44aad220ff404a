"""Tests for reading a single CSV file in parallel splits. All malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql.functions import transform

from starsift import schemas
from starsift.functions.text import or_empty
from starsift.jobs.exchange import read_raw_records, run_raw_import
from starsift.operators.scaling import fits_broadcast
from starsift.sources import csv_splits, datasets
from starsift.sources.csv_splits import read_csv_files
from starsift.sources.datasets import MissingColumnsError, open_dataset
from tests.tables import parse_csv, collect_tuples

HEADER = "review,rating,date,bank"
CSV_FRAGMENTS = [
    '"',
    '"',
    ",",
    "\n",
    "\n",
    "\r",
    "\r\n",
    "\\",
    " ",
    "a",
    "é👍",
    "\0",
    "﻿",
]


@pytest.fixture
def file_of(tmp_path, settings):
    """Return a CSV file factory that also sets Spark's split size and a small Arrow batch size."""

    def write_csv(content: str, split_bytes: int = 1 << 20):
        settings(
            {
                "spark.sql.files.openCostInBytes": str(split_bytes),
                "spark.sql.files.minPartitionNum": str(len(content) // split_bytes + 1),
                "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
            }
        )
        (tmp_path / "raw.csv").write_bytes(content.encode())
        return tmp_path / "raw.csv"

    return write_csv


def well_formed(chance: random.Random) -> str:
    buffer = io.StringIO(newline="")
    for _ in range(600):
        size = chance.choice([0, 1, 3, 8] * 30 + [900])
        fields = [
            "".join(chance.choices(CSV_FRAGMENTS, k=size))
            for _ in range(chance.randint(1, 4))
        ]
        csv.writer(buffer, lineterminator=chance.choice(["\n", "\r\n"])).writerow(
            fields
        )
    return buffer.getvalue()


def stray_quotes(chance: random.Random) -> str:
    return "".join(chance.choices(CSV_FRAGMENTS, k=15_000)) + 'a"\n'


def texts_that_look_like_records(chance: random.Random) -> str:
    texts = ["a,1,d,b\n\n" * chance.randrange(400) for _ in range(9)]
    return "".join(f'"{text}",5\r\nplain,1\n' for text in texts)


@pytest.mark.parametrize(
    "records", [well_formed, stray_quotes, texts_that_look_like_records]
)
def test_parallel_read_matches_csv_module(spark, file_of, records):
    content = f"﻿\r\n{HEADER}\n{records(random.Random(0))}"
    headers_df, records_df = read_csv_files(spark, file_of(content, split_bytes=997))
    header, *expected = parse_csv(content)

    assert collect_tuples(headers_df, "header") == [(header,)]
    valid_df = records_df.filter("NOT is_broken").select(
        "record_no", transform("fields", or_empty)
    )
    assert collect_tuples(valid_df) == list(enumerate(expected, start=1))
    texts = [text for _, text in collect_tuples(records_df, "record_no", "text")]
    assert parse_csv("\n" + "\n".join(texts)) == expected and all(
        t in content for t in texts
    )
    assert records_df.select("split").distinct().count() >= 8


@pytest.mark.parametrize(
    ("header", "line_end"),
    [
        (f"{HEADER}\n", "\r\n"),
        (f"{HEADER}\r\n", "\n"),
        (f"{HEADER}\r", "\r"),
        (f'{HEADER},"' + "long\n" * 20_000 + '",source\n', "\n"),
    ],
    ids=["crlf_rows", "lf_rows", "cr", "long_header"],
)
def test_parsing_is_independent_of_header_length_and_line_ending(
    spark, file_of, header, line_end
):
    extra_fields, source = (",,Web", "Web") if "source" in header else ("", None)
    lines = [
        f"one,5,,A{extra_fields}",
        f'"two\r\nlines",4,,A{extra_fields}',
        f",,,{extra_fields}",
    ]
    path = file_of(header + line_end.join([*lines, ""]), split_bytes=20_000)
    assert collect_tuples(
        read_raw_records(spark, path), "record_no", "review", "bank", "source"
    ) == [
        (1, "one", "A", source),
        (2, "two\r\nlines", "A", source),
        (3, None, None, source),
    ]


def test_oversized_and_unterminated_records_are_quarantined_in_fragments(
    spark, file_of, monkeypatch
):
    monkeypatch.setattr(csv_splits, "MAX_RECORD_BYTES", 100)
    oversized = ['"opens,1,,A', *["lost,1,,A"] * 20, 'closes",1,,A']
    unterminated = ['"opens', "on,1"]
    lines = [HEADER, "first,5,,A", *oversized, "third,5,,A", *unterminated]
    dataset = open_dataset(
        spark, file_of("\n".join(lines), split_bytes=64), schemas.RAW
    )
    assert collect_tuples(dataset.rows, "row_no", "review") == [
        (1, "first"),
        (3, "third"),
    ]
    malformed_lines = [
        line
        for _, text in collect_tuples(dataset.malformed)
        for line in text.split("\n")
    ]
    assert sorted(malformed_lines) == sorted(oversized + unterminated)


def test_missing_file_or_column_raises(spark, file_of, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_raw_records(spark, tmp_path / "absent.csv")
    with pytest.raises(MissingColumnsError, match=r"\['bank', 'date'\] in .*raw.csv"):
        read_raw_records(spark, file_of("review,rating,Date\n"))
    with pytest.raises(MissingColumnsError, match="raw.csv"):
        read_raw_records(spark, file_of("\r\n\n"))


def test_small_file_can_be_broadcast(spark, file_of):
    assert fits_broadcast(
        open_dataset(spark, file_of("token\nthe\n"), schemas.STOP_WORDS).rows
    )


def test_large_file_read_avoids_shuffle_joins(spark, file_of, monkeypatch):
    monkeypatch.setattr(datasets, "BROADCAST_BYTES", 0)
    df = read_raw_records(
        spark, file_of(f"{HEADER}\n" + '"a\nb",5,,A\n' * 999, split_bytes=997)
    )
    assert sorted(row[:3] for row in df.collect()) == [
        (n, "a\nb", "5") for n in range(1, 1000)
    ]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_import_job_reads_large_file_in_splits(spark, file_of, tmp_path_factory):
    lines = [f'"review\n{record_no}",5,2024-01-01,A\r\n' for record_no in range(1, 301)]
    path = file_of(f"{HEADER}\n{''.join(lines)}", split_bytes=1999)
    result = run_raw_import(
        spark, path.parent, tmp_path_factory.mktemp("import") / "clean"
    )
    assert collect_tuples(result.rows, "record_no", "review") == [
        (n, f"review\n{n}") for n in range(1, 301)
    ]
