"""Parallel reader for CSV files of any size, including files with multiline fields.

Spark's text source divides a file into line-aligned splits, but a task cannot know whether its
first line starts inside a quoted field. Each task therefore tracks both initial quote states. It
emits a fragment wherever a record ends in either state, and counts the records for each state.

A prefix scan over a file's splits then resolves the actual initial state of each split. In
well-formed CSV this is the parity of the preceding quotes. Nearly all fragments are complete
records and need no shuffle; only records that span fragments are shuffled and merged.

The dialect is RFC 4180, parsed as leniently as Python's ``csv`` module does: each record may end in
LF, CRLF or CR, and a quote opens a field only at the field's start. Files are split on line feeds
only, and not at all if their compression codec is not splittable.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    last,
    lit,
    max_by,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from starsift.functions import csv_text
from starsift.functions.text import or_empty
from starsift.operators.scaling import lookup_join
from starsift.sources.scratch import stage
from starsift.sources.workers import ship_library

# Longer records are assumed to result from a stray quote and are not reassembled.
MAX_RECORD_BYTES = 64 << 20

_QUOTE_STATES = ("outside", "inside")
_PARSE_STATE_TYPE = (
    "struct<record:bigint,opens:boolean,closes:boolean,is_blank:boolean>"
)
_FRAGMENT_SCHEMA = f"""
    file string, split bigint, place bigint, size bigint, line_end string,
    fields array<string>, quoting binary, irregular string, outside {_PARSE_STATE_TYPE}, inside {_PARSE_STATE_TYPE}
"""

_QUOTED_TEXT = '(?:[^"]|"")*'
_UNQUOTED_TEXT = '(?:[^",][^,]*)?'
_OPENING_QUOTE_PREFIX = f'(?:(?:"{_QUOTED_TEXT}")?{_UNQUOTED_TEXT},)*"'
# Match lines that end inside a quoted field, when starting outside and inside one respectively.
_UNCLOSED_QUOTE_PATTERNS = (
    rf"\A{_OPENING_QUOTE_PREFIX}{_QUOTED_TEXT}\z",
    rf'\A(?:{_QUOTED_TEXT}"{_UNQUOTED_TEXT},{_OPENING_QUOTE_PREFIX})?{_QUOTED_TEXT}\z',
)
# Match text where quote parity distinguishes delimiters from commas inside fields.
_WELL_FORMED_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",]*)'
_WELL_FORMED_RECORD = rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*\z"


class CsvFiles(NamedTuple):
    """The ``header`` of each ``file``, and the data ``records`` of all files.

    Each record has its ``file``, ``split``, 1-based ``record_no``, raw ``text``, unquoted
    ``fields`` and field count (``width``). Unquoted empty fields are null. Empty lines are skipped,
    and a file with only empty lines has a null header. Unterminated or oversized records are
    returned as fragments, each flagged ``is_broken``.
    """

    headers: DataFrame
    records: DataFrame


def read_csv_files(spark: SparkSession, path: str | list[str]) -> CsvFiles:
    """Read all files at or under ``path`` in one pass. Split boundaries do not affect parsing."""
    fragments = stage(
        _fragments(spark, path if isinstance(path, list) else [str(path)])
    )
    splits = stage(_resolve_split_states(fragments))

    def resolve_fragments(df: DataFrame) -> DataFrame:
        state = when(col("starts_inside"), col("inside")).otherwise(col("outside"))
        resolved = lookup_join(df, splits, ["file", "split"]).withColumn("case", state)
        numbered = resolved.withColumn("record_no", col("earlier") + col("case.record"))
        return numbered.filter(~col("case.is_blank")).withColumn(
            "text", _reconstruct_raw_text()
        )

    # Filter on stored columns first, so predicate pushdown skips Parquet pages without candidates.
    may_need_merge = [
        _is_partial(state) | (col(f"{state}.record") == 0) for state in _QUOTE_STATES
    ]
    needs_merge = _is_partial("case") | (col("record_no") == 0)
    to_merge = resolve_fragments(
        fragments.filter(may_need_merge[0] | may_need_merge[1])
    ).filter(needs_merge)
    merged = stage(_merge_fragments(to_merge))

    names = when(~col("is_broken"), transform("fields", or_empty))
    headers = merged.filter("record_no = 0 AND opens").select(
        "file", coalesce(names, array()).alias("header")
    )
    complete = (
        resolve_fragments(fragments)
        .filter(~needs_merge)
        .withColumn("is_broken", lit(False))
    )
    columns = "file", "split", "record_no", "text", "fields", "width", "is_broken"
    return CsvFiles(
        stage(splits.filter("is_first").select("file").join(headers, "file", "left")),
        complete.select(*columns).union(
            merged.filter("record_no > 0").select(*columns)
        ),
    )


def _is_partial(state: str) -> Column:
    return ~col(f"{state}.opens") | ~col(f"{state}.closes")


def _parse_fields(text: Column) -> Column:
    return transform(
        csv_text.split_fields(text),
        lambda field: when(field != "", csv_text.unquoted(field)),
    )


def _reconstruct_raw_text() -> Column:
    """Return a fragment's raw text, which is staged only if its fields cannot reproduce it."""

    def format_field(field: Column, index: Column) -> Column:
        is_quoted = substring("quoting", index + 1, 1) == lit(b"\1")
        return when(is_quoted, csv_text.quote_field(field)).otherwise(or_empty(field))

    return coalesce("irregular", array_join(transform("fields", format_field), ","))


def _fragments(spark: SparkSession, paths: list[str]) -> DataFrame:
    ship_library(spark)
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        concat(col("value").cast("binary"), lit(b"\n")).alias("line"),
    )
    fields = coalesce(_parse_fields(col("irregular")), "fields")
    parsed = lines.mapInArrow(_read_split_fragments, _FRAGMENT_SCHEMA).withColumn(
        "fields", fields
    )
    return parsed.withColumn("width", size("fields"))


def _resolve_split_states(fragments: DataFrame) -> DataFrame:
    """Compute each split's quote state (``starts_inside``) and record offset (``earlier``)."""
    splits = fragments.groupBy("file", "split").agg(
        *[
            struct(
                (~max_by(f"{state}.closes", "place")).cast("int").alias("ends_inside"),
                count_if(col(f"{state}.closes") & ~col(f"{state}.is_blank")).alias(
                    "records"
                ),
            ).alias(state)
            for state in _QUOTE_STATES
        ]
    )

    # A split either preserves its initial quote state, flips it, or resets it to a fixed value.
    preceding = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    if_outside, if_inside = (col(f"{state}.ends_inside") for state in _QUOTE_STATES)
    with_flips = splits.withColumn(
        "flips", count_if(if_outside > if_inside).over(preceding)
    )
    reset_state = when(if_outside == if_inside, if_outside - col("flips"))
    parity = zeroifnull(last(reset_state, ignorenulls=True).over(preceding)) + col(
        "flips"
    )
    resolved_state = when(col("starts_inside"), col("inside")).otherwise(col("outside"))
    return with_flips.withColumn("starts_inside", parity % 2 == 1).select(
        "file",
        "split",
        "starts_inside",
        zeroifnull(F.sum(resolved_state.records).over(preceding)).alias("earlier"),
        (count("*").over(preceding) == 0).alias("is_first"),
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    record_key = ["file", "record_no"]
    position = struct("split", "place")
    is_broken = ~bool_or("case.closes") | (F.sum("size") > MAX_RECORD_BYTES)
    totals = fragments.groupBy(record_key).agg(
        is_broken.alias("is_broken"), F.min("split").alias("first")
    )

    text = concat("text", "line_end")
    fragment_key = when(col("is_broken"), position)
    grouped = (
        fragments.join(totals, record_key)
        .groupBy(*record_key, "is_broken", fragment_key)
        .agg(
            sort_array(collect_list(struct(position, text.alias("text")))).alias(
                "parts"
            ),
            F.min("first").alias("split"),
            bool_or("case.opens").alias("opens"),
        )
    )
    merged_text = regexp_replace(array_join("parts.text", ""), r"(?:\r\n?|\n)\z", "")
    records = grouped.select(
        *record_key, "split", "opens", "is_broken", merged_text.alias("text")
    )
    parsed = records.withColumn("fields", _parse_fields(col("text")))
    return parsed.withColumn("width", size("fields"))


def _read_split_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse lines into fragments, relying on a task reading one split at a time, in line order."""

    def slice_by_split() -> Iterator[pa.RecordBatch]:
        for lines in filter(len, batches):
            changes = [
                pc.not_equal(lines[key][1:], lines[key][:-1])
                for key in ("file", "split")
            ]
            starts = np.flatnonzero(pc.or_(*changes)) + 1
            yield from (
                lines[start:end] for start, end in pairwise([0, *starts, len(lines)])
            )

    for _, split_batches in groupby(
        slice_by_split(), lambda lines: (lines["file"][0], lines["split"][0])
    ):
        yield from map(_SplitReader().cut, split_batches)


class _SplitReader:
    """Stateful parser for one split. State arrays have one row per initial quote state."""

    def __init__(self) -> None:
        self._is_inside = np.array([[False], [True]])
        self._records = np.zeros((2, 1), np.int64)
        self._fragments = 0

    def cut(self, lines: pa.RecordBatch) -> pa.RecordBatch:
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(lines)], lines["line"]), b""
        )
        data = np.frombuffer(joined[0].as_buffer(), np.uint8)
        ends = np.flatnonzero((data == ord("\n")) | (data == ord("\r"))) + 1
        ends = ends[
            (data[ends - 1] == ord("\n")) | (data.take(ends, mode="clip") != ord("\n"))
        ]
        is_inside = self._states_after(_split_at_offsets(data, ends))

        is_boundary = np.append(~is_inside[:, :-1].all(axis=0), True)
        ends, closes = ends[is_boundary], ~is_inside[:, is_boundary]
        opens = np.hstack([~self._is_inside, closes[:, :-1]])
        text_ends = (
            ends - 1 - ((data[ends - 1] == ord("\n")) & (data[ends - 2] == ord("\r")))
        )
        is_blank = opens & (text_ends == np.append(0, ends[:-1]))
        counts = np.cumsum(np.hstack([self._records, closes & ~is_blank]), axis=1)

        parts = _split_at_offsets(data, np.c_[text_ends, ends].ravel())
        columns = {
            name: pa.repeat(lines[name][0], len(ends)) for name in ("file", "split")
        } | {
            "place": self._fragments + np.arange(len(ends)),
            "size": np.diff(ends, prepend=0),
            "line_end": _as_strings(parts[1::2]),
            **_parse_well_formed_fields(data, text_ends, ends),
            "irregular": _keep_malformed_texts(parts[::2]),
        }
        for state, *values in zip(
            _QUOTE_STATES, counts[:, :-1], opens, closes, is_blank
        ):
            names = "record", "opens", "closes", "is_blank"
            columns[state] = pa.StructArray.from_arrays(
                list(map(pa.array, values)), names
            )
        self._is_inside, self._records = is_inside[:, -1:], counts[:, -1:]
        self._fragments += len(ends)
        return pa.record_batch(columns)

    def _states_after(self, lines: pa.Array) -> np.ndarray:
        """Flag lines that end inside a quoted field, using the same prefix scan as for splits."""
        quoted_indices = np.flatnonzero(pc.match_substring(lines, '"'))
        if_outside, if_inside = end_states = np.repeat(
            [[False], [True]], len(lines), axis=1
        )
        for end_state, pattern in zip(end_states, _UNCLOSED_QUOTE_PATTERNS):
            end_state[quoted_indices] = pc.match_substring_regex(
                lines.take(quoted_indices), pattern
            )
        parity = np.logical_xor.accumulate(if_outside & ~if_inside)
        last_reset = np.maximum.accumulate(
            np.where(if_outside == if_inside, np.arange(len(lines)), -1)
        )
        return (
            np.where(
                last_reset >= 0, (if_outside ^ parity)[last_reset], self._is_inside
            )
            ^ parity
        )


def _parse_well_formed_fields(
    data: np.ndarray, text_ends: np.ndarray, ends: np.ndarray
) -> dict:
    """Parse each well-formed fragment into ``fields``, with one ``quoting`` flag byte per field."""
    quotes, commas = (np.flatnonzero(data == ord(char)) for char in '",')
    starts = np.append(0, ends[:-1])
    fragment_indices = np.searchsorted(ends, commas, side="right")
    is_delimiter = (
        np.searchsorted(quotes, commas)
        - np.searchsorted(quotes, starts)[fragment_indices]
    ) % 2 == 0
    field_starts = np.sort(np.append(starts, commas[is_delimiter] + 1))
    field_ends = np.sort(np.append(text_ends, commas[is_delimiter]))

    is_quoted = (data[field_starts] == ord('"')) & (field_ends - field_starts > 1)
    segments = _split_at_offsets(
        data, np.c_[field_starts + is_quoted, field_ends - is_quoted].ravel()
    )
    unquoted = segments.take(
        pa.array(np.arange(1, len(segments), 2), mask=field_starts == field_ends)
    )
    values = _as_strings(pc.replace_substring(unquoted, '""', '"'))
    offsets = np.searchsorted(field_starts, np.append(0, ends))
    return {
        "fields": pa.ListArray.from_arrays(offsets, values),
        "quoting": _split_at_offsets(is_quoted.view(np.uint8), offsets[1:]).cast(
            pa.binary()
        ),
    }


def _keep_malformed_texts(texts: pa.Array) -> pa.Array:
    """Keep texts with a stray quote or a field cut by a fragment boundary; null out the rest."""
    return _as_strings(
        pc.if_else(pc.match_substring_regex(texts, _WELL_FORMED_RECORD), None, texts)
    )


def _as_strings(values: pa.Array) -> pa.Array:
    """Reinterpret bytes as strings, passing invalid UTF-8 through as Spark's text source does."""
    return values.cast(pa.binary()).view(pa.string())


def _split_at_offsets(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)
