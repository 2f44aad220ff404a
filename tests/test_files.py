"""Tests for reading and writing files. All malformed text and records are synthetic."""

from __future__ import annotations

import gzip
import json
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starsift import schemas
from starsift.jobs.clean import run_cleaning
from starsift.jobs.collect import run_collection
from starsift.jobs.exchange import run_import
from starsift.operators.deliveries import RECORD_COLUMNS
from starsift.sources.datasets import (
    MalformedRecordsError,
    MissingColumnsError,
    read_dataset,
    read_lexicon,
    write_dataset,
)
from starsift.sources.filesystem import Location
from starsift.sources.footers import group_by_schema
from starsift.sources.tables import read_table
from tests.tables import (
    APPS,
    make_df,
    parse_csv,
    table_rows,
    collect_tuples,
    write_parquet,
)

REQUIRED_COLUMNS = {
    "raw": {"review", "rating", "date", "bank"},
    "clean": {"review", "rating", "date", "bank", "source"},
    "analysis": {"review_id", "review_text", "bank", "rating", "date"},
}


@pytest.mark.parametrize("folder", ["sample_folder", "awkward_folder"])
def test_import_matches_python_csv_module(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    valid, overlong, rejected = [], [], []
    for file in table_rows(folder, "review_files"):
        header, *records = parse_csv(file["content"]) or [[]]
        if not REQUIRED_COLUMNS.get(file["file_kind"], {None}) <= set(header):
            rejected.append((file["file_id"],))
            continue
        aliases = {"review": "review_text"} if file["file_kind"] == "analysis" else {}
        for record_no, record in enumerate(records, start=1):
            fields = dict(reversed(list(zip(header, record))))
            values = [
                fields.get(aliases.get(column, column)) or None
                for column in RECORD_COLUMNS
            ]
            if len(record) > len(header):
                overlong.append((file["file_id"], record_no))
            else:
                valid.append((file["file_id"], record_no, *values))

    job = run_import(
        read_table(spark, folder, "review_files"), tmp_path / "records.parquet"
    )
    assert collect_tuples(job.rows) == sorted(valid)
    assert (
        collect_tuples(job.reports["overlong_records"], "file_id", "record_no")
        == sorted(overlong)
        != []
    )
    assert (
        collect_tuples(job.reports["refused_files"], "file_id")
        == sorted(rejected)
        != []
    )


def test_csv_round_trips_arbitrary_text_in_spark_and_python(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "é👍",
        "null",
        "\0",
        "\x85",
    ]

    def generate_text() -> str | None:
        return rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(6)))])

    rows = [(generate_text(), i, generate_text()) for i in range(3000)]
    df = make_df(spark, "a string, n int, b string", rows)
    assert (
        sorted(
            collect_tuples(write_dataset(df, tmp_path / "out")), key=lambda row: row[1]
        )
        == rows
    )

    parsed_files = [
        parse_csv(part.read_bytes().decode())
        for part in (tmp_path / "out").glob("*.csv")
    ]
    assert sorted(
        record for _, *records in parsed_files for record in records
    ) == sorted([a or "", str(i), b or ""] for a, i, b in rows)


def test_overwrite_preserves_previous_dataset(spark, tmp_path):
    path = tmp_path / "out.parquet"
    write_dataset(spark.range(1), path)
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        write_dataset(
            spark.range(3).selectExpr("if(id < 2, id, raise_error('stopped'))"), path
        )
    assert collect_tuples(spark.read.parquet(str(path))) == [(0,)]

    assert collect_tuples(write_dataset(spark.range(5, 7), path)) == [(5,), (6,)]
    (backup_path,) = tmp_path.glob("_replaced/*/out.parquet")
    assert collect_tuples(spark.read.parquet(str(backup_path))) == [(0,)]


def test_row_numbers_follow_file_name_order(spark, tmp_path):
    for name, count in [("b", 300), ("a", 2), ("c", 40)]:
        lines = [f"{name}{i:03},5,,A" for i in range(count)]
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(["review,rating,date,bank", *lines])
        )
    rows = collect_tuples(
        read_dataset(spark, tmp_path, schemas.RAW), "row_no", "review"
    )
    assert [row_no for row_no, _ in rows] == list(range(1, 343))
    assert [review for _, review in rows] == sorted(review for _, review in rows)


def test_columns_are_resolved_by_name_and_cast_leniently(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "\N{BYTE ORDER MARK}rating,ex.tra,date,bank,review_text,review_id,vader_compound\n"
        "5.0,x,d,A,None,1,0.5\n"
        "4.5,x,d,N/A,fine,2,high\n"
    )
    df = read_dataset(spark, tmp_path / "in.csv", schemas.ANALYSIS, na_strings=["N/A"])
    assert df.schema == schemas.ANALYSIS.schema
    assert collect_tuples(df) == [
        (1, "None", None, None, None, "A", 5, "d", 0.5),
        (2, "fine", None, None, None, None, None, "d", None),
    ]


def test_json_reads_declared_columns_that_first_appear_late(spark, tmp_path):
    records = [{"review": "a", "rating": 5, "date": None, "bank": "A"}] * 1500 + [
        {"source": "Web"}
    ]
    (tmp_path / "raw.jsonl").write_text("\n".join(map(json.dumps, records)))
    df = read_dataset(spark, tmp_path / "raw.jsonl", schemas.RAW)
    assert collect_tuples(df, "row_no", "rating", "source")[-2:] == [
        (1500, "5", None),
        (1501, None, "Web"),
    ]

    (tmp_path / "rules.json").write_text(
        '{"theme": "Fees", "theme_order": 1, "keywords": ["fee"]}'
    )
    rules_df = read_dataset(spark, tmp_path / "rules.json", schemas.THEME_RULES)
    assert collect_tuples(rules_df) == [("Fees", 1, ["fee"])]


def test_embedded_line_endings_are_preserved(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'review,rating,date,bank\r\n"a\r\nb\nc",5,,A\r\nd,1,,B\r\n'
    )
    (tmp_path / "b.csv").write_bytes(b'review,rating,date,bank\n"e\r\nf",5,,"C"\n')
    df = read_dataset(spark, tmp_path, schemas.RAW)
    assert collect_tuples(df, "review", "bank") == [
        ("a\r\nb\nc", "A"),
        ("d", "B"),
        ("e\r\nf", "C"),
    ]


@pytest.mark.parametrize("names", ["ab", "ba"])
def test_reads_parquet_files_with_different_schemas(spark, tmp_path, names):
    (folder := tmp_path / "raw.parquet").mkdir()
    common_fields = {"date": "2024-01-01", "bank": "A"}
    minimal_rows = [{"review": "one", "rating": 5, **common_fields}]
    full_rows = [
        {
            "review": text,
            "rating": "4",
            "source": "App Store",
            "review_id": "x",
            **common_fields,
        }
        for text in ("two", "two, edited")
    ]
    for name, rows in zip(names, [minimal_rows, full_rows]):
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")
    clean_df = run_cleaning(spark, folder, tmp_path / "clean").rows
    assert collect_tuples(clean_df, "review", "rating", "source") == [
        ("one", 5, "Google Play"),
        ("two", 4, "App Store"),
    ]


def test_footers_are_read_on_executors_and_grouped_by_schema(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Location, "footer", lambda file: pytest.fail("read on the driver")
    )
    folder = tmp_path / "with space+%41.parquet"
    for i in range(60):
        write_parquet(folder / f"{i % 3}/{i:02}", schemas.STOP_WORDS.schema, [("a",)])
    assert group_by_schema(spark, str(folder)) == [(f"file:{folder}/0/00", None, False)]

    write_parquet(folder / "1/wider", schemas.LEXICON.schema, [("b", 1.0)])
    assert [len(group.paths) for group in group_by_schema(spark, str(folder))] == [
        60,
        1,
    ]
    assert collect_tuples(read_dataset(spark, folder, schemas.STOP_WORDS)) == [
        ("a",)
    ] * 60 + [("b",)]


@pytest.mark.parametrize("suffix", ["csv", "json", "parquet"])
def test_reads_partition_columns_on_hadoop_only_filesystem(spark, tmp_path, suffix):
    words = [("a/b c+%", 1.0), ("é=", 2.0), (None, 3.0)]
    make_df(spark, schemas.LEXICON.schema, words).write.save(
        f"{tmp_path}/words.{suffix}", suffix, partitionBy="token", header=True
    )
    mount_key = f"fs.viewfs.mounttable.{suffix}.link./data"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    actual_df = read_dataset(
        spark, f"viewfs://{suffix}/data/words.{suffix}", schemas.LEXICON
    )
    assert set(collect_tuples(actual_df)) == set(words)


def test_reads_mixed_schema_compressed_and_empty_csv_files(spark, tmp_path):
    (folder := tmp_path / "with space" / "bank=A").mkdir(parents=True)
    (folder / "a.csv").write_text("review,rating,date,row_no\none,5,d1,70\n")
    (folder / "b.csv.gz").write_bytes(
        gzip.compress(b"date,source,rating,review\nd2,Web,1,two\n")
    )
    (folder / "c.csv").touch()
    assert collect_tuples(read_dataset(spark, folder.parent, schemas.RAW)) == [
        (1, "one", "5", "d1", "A", None, None, None),
        (2, "two", "1", "d2", "A", None, "Web", None),
    ]


def test_files_in_subfolders_and_with_wildcards_in_their_names_are_read(
    spark, tmp_path
):
    (tmp_path / "late").mkdir()
    for name in "a.csv", "late/b[1].csv":
        (tmp_path / name).write_text(f"token\n{name}\n")
    actual_df = read_dataset(spark, tmp_path, schemas.STOP_WORDS)
    assert collect_tuples(actual_df) == [("a.csv",), ("late/b[1].csv",)]


@pytest.mark.parametrize("suffix", ["csv", "json", "parquet"])
def test_missing_required_column_error_includes_file_name(spark, tmp_path, suffix):
    valid_df = make_df(
        spark, "review string, rating string, date string, bank string", [("a", "5")]
    )
    (folder := tmp_path / f"raw.{suffix}").mkdir()
    for name, df in {
        "a": valid_df,
        "b": valid_df.drop("rating"),
        "c": valid_df,
    }.items():
        written_files = write_dataset(
            df.coalesce(1), tmp_path / f"{name}.{suffix}"
        ).inputFiles()
        shutil.copy(written_files[0].removeprefix("file:"), folder / f"{name}.{suffix}")
    with pytest.raises(MissingColumnsError, match=rf"\['rating'\] in .*/b\.{suffix}$"):
        read_dataset(spark, folder, schemas.RAW)


@pytest.mark.parametrize("step", [1, -1])
def test_json_column_detection_is_independent_of_record_order(spark, tmp_path, step):
    records = [{"review": "a", "rating": 5, "date": "d", "row_no": 9000}] * 1000 + [
        {"bank": "A"}
    ]
    (tmp_path / "raw.json").write_text("\n".join(map(json.dumps, records[::step])))
    rows = collect_tuples(
        read_dataset(spark, tmp_path / "raw.json", schemas.RAW), "row_no", "bank"
    )
    assert rows == list(enumerate(([None] * 1000 + ["A"])[::step], start=1))


def test_records_with_extra_fields_are_counted_and_quarantined(spark, tmp_path):
    malformed = [
        "fine,5,2024-01-01,Alder, Ltd,Web,",
        '"two\nlines",5,2024-01-01,Alder,Web,x,y,z',
    ]
    lines = [
        "review,rating,date,bank,source,unused",
        *malformed,
        '"a,b,c,d",4,2024-01-02,Alder',
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))

    job = run_cleaning(spark, tmp_path / "raw.csv", tmp_path / "clean")
    assert collect_tuples(job.rows) == [
        (3, "a,b,c,d", 4, "2024-01-02", "Alder", "Google Play")
    ]
    assert [
        record for _, record in collect_tuples(job.reports["malformed_records"])
    ] == sorted(malformed)
    assert job.notes[0].startswith("2 malformed records")
    with pytest.raises(
        MalformedRecordsError, match="2 malformed records, first in .*raw.csv"
    ):
        read_dataset(spark, tmp_path / "raw.csv", schemas.RAW)


def test_malformed_json_lines_are_counted_and_quarantined(spark, tmp_path):
    feed_position = {
        "item_no": 1,
        "run_id": 1,
        "sort_order": "NEWEST",
        "page_no": 1,
        "slot_no": 1,
    }
    valid_line = json.dumps(
        {**feed_position, "package_id": "example.alder", "content": "Fine"}
    )
    malformed = [valid_line[:-9], valid_line + valid_line, "[1]", "no json"]
    (tmp_path / "feed.json").write_text("\n".join([valid_line, "", *malformed]))

    apps_df = make_df(spark, schemas.APPS.schema, APPS)
    job = run_collection(spark, tmp_path / "feed.json", tmp_path / "raw", apps_df)
    assert collect_tuples(job.rows, "review") == [("Fine",)]
    assert [
        record for _, record in collect_tuples(job.reports["malformed_records"])
    ] == sorted(malformed)
    assert job.notes[0].startswith("4 malformed records")


@pytest.mark.parametrize("next_step", ["read", "write"])
def test_recovers_from_interrupted_directory_swap(
    spark, tmp_path, stopping_mid_swap, next_step
):
    path = tmp_path / "words.parquet"
    write_dataset(make_df(spark, "token string", [("old",)]), path)
    with stopping_mid_swap():
        write_dataset(make_df(spark, "token string", [("new",)]), path)
    assert not path.exists()

    if next_step == "write":
        with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
            write_dataset(
                spark.range(1).selectExpr("string(raise_error('stopped'))"), path
            )
        assert path.exists()
    assert collect_tuples(read_dataset(spark, path, schemas.STOP_WORDS)) == [("new",)]


def test_reads_lexicon_in_published_format(spark, tmp_path):
    lines = ["good\t1.5\t0.9\t[1, 2]", '":(\t-2\t0\t[]', "good\t2.5\t0\t[]"]
    (tmp_path / "words.txt").write_text("\n".join(lines))
    assert collect_tuples(read_lexicon(spark, tmp_path / "words.txt")) == [
        ('":(', -2.0),
        ("good", 2.0),
    ]
