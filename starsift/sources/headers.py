"""Read the headers of many CSV files on the executors, without scanning their records."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf

from starsift.sources.csv_splits import read_csv_files
from starsift.sources.filesystem import without_wildcards
from starsift.sources.listing import resolve_file_system, map_files
from starsift.sources.scratch import stage
from starsift.sources.workers import ship_library

# Extensions for which PyArrow and Spark infer the same compression codec, if any.
_SUPPORTED_EXTENSIONS = ("", ".csv", ".txt", ".gz", ".bz2")
_MAX_HEADER_CHARS = 1 << 20


def read_headers(listing: DataFrame) -> DataFrame:
    """Return each listed ``file`` with its ``header``, matching the output of ``read_csv_files``.

    A task reads each file up to the end of its header. If that fails, e.g. on a stray quote, an
    oversized header or storage that PyArrow cannot access, the file gets a full distributed read.
    """
    ship_library(listing.sparkSession)
    header = arrow_udf(_peek_headers, "array<string>")("path").alias("header")
    peeked = stage(listing.select("*", header))
    has_failed = array_size("header").eqNullSafe(0)
    headers = peeked.filter(~has_failed).select("file", "header")
    if failed_paths := [
        without_wildcards(row.path) for row in peeked.filter(has_failed).collect()
    ]:
        return headers.union(read_csv_files(listing.sparkSession, failed_paths).headers)
    return headers


def _peek_headers(paths: pa.Array) -> pa.Array:
    return map_files(_peek_header, paths, pa.list_(pa.string()))


def _peek_header(path: str) -> list[str] | None:
    """Return the column names, None if the file has no records, or an empty list on failure."""
    if PurePosixPath(path).suffix not in _SUPPORTED_EXTENSIONS:
        return []
    try:
        fs, fs_path = resolve_file_system(path)
        with io.TextIOWrapper(
            fs.open_input_stream(fs_path), "utf-8-sig", "replace", ""
        ) as text:
            return next(
                filter(None, csv.reader(_read_header_lines(text), strict=True)), None
            )
    except (OSError, csv.Error, pa.ArrowException):
        return []


def _read_header_lines(text: io.TextIOWrapper) -> Iterator[str]:
    remaining_chars = _MAX_HEADER_CHARS
    while line := text.readline(remaining_chars):
        if not (remaining_chars := remaining_chars - len(line)):
            raise csv.Error("The header is too long to be peeked at")
        yield line
