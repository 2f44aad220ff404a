"""Tests for header-only column validation. All malformed files are synthetic."""

from __future__ import annotations

import gzip
import random
import zlib

import pytest

from starsift import schemas
from starsift.cli import main
from starsift.sources import formats, headers
from starsift.sources.csv_splits import read_csv_files
from starsift.sources.datasets import MissingColumnsError, open_dataset
from starsift.sources.listing import list_files
from tests.tables import collect_tuples
from tests.test_csv_splits import CSV_FRAGMENTS


@pytest.fixture
def delivery(tmp_path):
    """Create two valid files (one in a bank partition) and one missing two required columns."""
    folder = tmp_path / "new files"
    (folder / "bank=Alder").mkdir(parents=True)
    (folder / "bank=Alder" / "a.csv").write_text(
        "review,rating,date\nfine,5,2025-01-01\n"
    )
    (folder / "b.csv.gz").write_bytes(gzip.compress(b'bank,"review",rating,date\r\n'))
    (folder / "c.csv").write_text("review,Rating,date\n")
    return folder


@pytest.fixture
def without_reading_records(monkeypatch):
    for module in headers, formats:
        monkeypatch.setattr(
            module, "read_csv_files", lambda *_: pytest.fail("Records were read")
        )


def test_read_headers_matches_full_read(spark, tmp_path):
    rng = random.Random(0)
    contents = {
        f"{n}.csv": "".join(rng.choices(CSV_FRAGMENTS, k=9)).encode()
        for n in range(200)
    } | {
        "marked [1] 100%.csv": b'\xef\xbb\xbf\r\n\n"a\r\nb",,c\r1,2',
        "blank.csv": b"\n\r\n",
        "latin.csv": b"caf\xe9,b\n",
        "wide.csv": b",".join([b"n" * 1000] * 1100) + b",last\n1\n",
        "packed.csv.deflate": zlib.compress(b"a,b\n1,2\n"),
        "stray {1}.csv": b'"a"b,c\n',
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    actual = collect_tuples(headers.read_headers(list_files(spark, tmp_path)))
    assert actual == collect_tuples(read_csv_files(spark, tmp_path).headers) and len(
        actual
    ) == len(contents)


def test_distributed_listing_matches_spark_file_discovery(spark, tmp_path):
    chars = [chr(code) for code in [*range(1, 0xA2), 0x2002, 0x2028, 0x3000, 0x1F600]]
    names = [f"odd {char}/a{char}41.csv" for char in chars if char not in "/:"] + [
        "top.csv",
        "a/b/c/deep.csv",
        "_bank=Alder/_x=1.csv",
        "_metadata_old/kept.csv",
        "_SUCCESS",
        ".hidden.csv",
        "_reports/skipped.csv",
        "a/.git/skipped.csv",
        "a/b.csv._COPYING_",
        "a/_metadata",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("review\n")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "vacant").mkdir()

    listing_df = list_files(spark, tmp_path)
    scan_df = spark.read.load(str(tmp_path), "binaryFile", recursiveFileLookup=True)
    assert collect_tuples(listing_df) == collect_tuples(
        scan_df.select("path", "_metadata.file_path")
    )
    assert not set(listing_df.inputFiles()) & set(scan_df.inputFiles())
    assert list_files(spark, tmp_path / "vacant").count() == 0
    assert [
        list_files(spark, tmp_path / name).count() for name in ("top.csv", "to*")
    ] == [1, 1]


def test_unicode_space_is_preserved_in_path_and_normalized_in_uri(spark, tmp_path):
    (tmp_path / "a\u2000.csv").write_text("review\n")
    expected = f"file:{tmp_path}/a\u2000.csv", f"file:{tmp_path}/a%E2%80%82.csv"
    assert collect_tuples(list_files(spark, tmp_path)) == [expected]


def test_check_files_reports_every_invalid_file(
    spark, delivery, tmp_path, without_reading_records
):
    output = f"{tmp_path}/checked.parquet"
    assert not main(
        ["check-files", "--input", str(delivery), "--kind", "raw", "--output", output]
    )
    results = [
        (file.rpartition("/")[2], *rest)
        for file, *rest in collect_tuples(spark.read.load(output))
    ]
    assert results == [
        ("b.csv.gz", "", True),
        ("a.csv", "", True),
        ("c.csv", "bank rating", False),
    ]


def test_large_invalid_input_is_rejected_before_reading_records(
    spark, delivery, monkeypatch, without_reading_records
):
    monkeypatch.setattr(formats, "EARLY_CHECK_BYTES", 0)
    with pytest.raises(
        MissingColumnsError, match=r"\['bank', 'rating'\] in .*new files/c.csv"
    ):
        open_dataset(spark, delivery, schemas.RAW)


def test_large_valid_input_passes_early_header_validation(spark, delivery, monkeypatch):
    monkeypatch.setattr(formats, "EARLY_CHECK_BYTES", 0)
    (delivery / "c.csv").write_text("\n")
    df = open_dataset(spark, delivery, schemas.RAW).all_rows()
    assert collect_tuples(df, "review", "bank") == [("fine", "Alder")]
