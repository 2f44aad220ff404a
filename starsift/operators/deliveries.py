"""Validate and parse delivered CSV files.

Each file is a row with its ``file_id`` and ``file_kind``, plus either its full ``content`` or, if
its records are in a separate table, just the column names in its ``header``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
    when,
)

from starsift import schemas
from starsift.functions import csv_text
from starsift.functions.arrays import nested_literal
from starsift.operators.scaling import lookup_join

REQUIRED_HEADERS = {
    layout.name: layout.missing_from([])
    for layout in (schemas.RAW, schemas.CLEAN, schemas.ANALYSIS)
}
RECORD_COLUMNS = (
    "review_id",
    "review",
    "rating",
    "date",
    "bank",
    "app_name",
    "source",
    "sentiment_label",
    "sentiment_score",
    "identified_theme",
    "compound",
)


def _missing_columns(header: Column) -> Column:
    """Return the sorted required columns not in ``header``, or null for an unknown file kind."""
    required = nested_literal(REQUIRED_HEADERS, "map<string,array<string>>")
    return array_except(try_element_at(required, col("file_kind")), header)


def _header(files: DataFrame) -> Column:
    if "content" in files.columns:
        return csv_text.header("content")
    return coalesce("header", array())


def check_columns(files: DataFrame) -> DataFrame:
    """Return each file's ``missing`` required columns and whether it is ``accepted``."""
    return files.withColumn("missing", _missing_columns(_header(files))).select(
        "file_id",
        "file_kind",
        coalesce("missing", array()).alias("missing"),
        array_size("missing").eqNullSafe(0).alias("accepted"),
    )


def parse_records(files: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Parse the data records of all accepted files into one schema, numbered within each file.

    A record with more fields than its header is malformed; ``overlong`` then holds its raw text,
    and is null otherwise. ``has_ids`` indicates whether the file has a ``review_id`` column.
    Files without content require ``records``, as produced by ``sources.csv_splits``.
    """
    text_column = when(col("file_kind") == "analysis", "review_text").otherwise(
        "review"
    )
    source_names = [
        text_column if name == "review" else lit(name) for name in RECORD_COLUMNS
    ]
    is_accepted = array_size(_missing_columns(col("header"))) == 0
    # Each header is resolved to field positions once per file, not once per record.
    with_headers = files.withColumn("header", _header(files)).withColumns(
        {
            "header_width": size("header"),
            "has_ids": array_contains(array_compact("header"), "review_id"),
            "places": array(*[array_position("header", name) for name in source_names]),
        }
    )
    metadata_cols = ["file_id", "header_width", "has_ids", "places"]
    if records is None:
        contents = with_headers.select(
            *metadata_cols, when(is_accepted, col("content")).alias("content")
        )
        raw_records = posexplode(csv_text.records("content")).alias("record_no", "text")
        parsed = (
            contents.select(*metadata_cols, raw_records)
            .filter(col("record_no") > 0)
            .withColumns(
                {
                    "fields": transform(
                        csv_text.split_fields("text"), csv_text.unquoted
                    ),
                    "is_broken": lit(False),
                }
            )
        )
    else:
        parsed = lookup_join(
            records, with_headers.filter(is_accepted).select(metadata_cols), ["file_id"]
        )
    is_malformed = col("is_broken") | (size("fields") > col("header_width"))
    return parsed.select(
        "file_id",
        col("record_no").cast("bigint"),
        *[
            expr(f"nullif(get(fields, int(places[{index}]) - 1), '')").alias(name)
            for index, name in enumerate(RECORD_COLUMNS)
        ],
        when(is_malformed, col("text")).alias("overlong"),
        "has_ids",
    )
