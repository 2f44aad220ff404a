"""Infer from each file's dates whether its format is day-first or month-first.

``03/04/2025`` is valid in both formats, but ``25/04/2025`` in only one. The format is chosen by
majority vote over a file's unambiguous dates, so it does not depend on record order or other files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, regexp_replace, when

from starsift.functions import ColumnOrName, as_column
from starsift.functions.dates import parse_date
from starsift.functions.text import full_match_pattern
from starsift.operators.scaling import lookup_join

DAY_FIRST = "day_first"
MONTH_FIRST = "month_first"
# This format is unambiguous and needs no inference.
YEAR_FIRST = "YYYY/MM/DD"

_YEAR_LAST_PATTERN = full_match_pattern(r"(\d\d?)[/.-](\d\d?)[/.-](\d{4})")
_ISO_REPLACEMENTS = {DAY_FIRST: "$3-$2-$1", MONTH_FIRST: "$3-$1-$2"}


def is_year_last(text: ColumnOrName) -> Column:
    """Check if ``text`` is two 1-2 digit numbers and a year, separated by ``/``, ``.`` or ``-``."""
    return as_column(text).rlike(_YEAR_LAST_PATTERN)


def _parse_date(text: ColumnOrName, fmt: str) -> Column:
    iso = regexp_replace(text, _YEAR_LAST_PATTERN, _ISO_REPLACEMENTS[fmt])
    return when(is_year_last(text) & ~iso.startswith("0000"), iso.try_cast("date"))


def infer_date_formats(
    df: DataFrame, file_col: str = "file_id", date_col: str = "date_text"
) -> DataFrame:
    """Return each file's ``form``, ``day_votes``, ``month_votes`` and ``ambiguous`` flag.

    A date counts as a vote for a format if it is valid only in that format; duplicates count too.
    Ties are ambiguous and default to month-first. ``form`` is null for files with no year-last date.
    """
    valid_day_first, valid_month_first = (
        _parse_date(date_col, fmt).isNotNull() for fmt in (DAY_FIRST, MONTH_FIRST)
    )
    votes = df.groupBy(file_col).agg(
        (count_if(is_year_last(date_col)) > 0).alias("is_open"),
        count_if(valid_day_first & ~valid_month_first).alias("day_votes"),
        count_if(valid_month_first & ~valid_day_first).alias("month_votes"),
    )
    vote_margin = col("day_votes") - col("month_votes")
    has_year_last = col("is_open")
    return votes.select(
        file_col,
        when(vote_margin > 0, DAY_FIRST).when(has_year_last, MONTH_FIRST).alias("form"),
        "day_votes",
        "month_votes",
        (has_year_last & (vote_margin == 0)).alias("ambiguous"),
    )


def parse_file_dates(
    df: DataFrame, formats: DataFrame, date_col: str = "date_text"
) -> DataFrame:
    """Add each row's ``date`` as ``YYYY-MM-DD``, along with its file's columns from ``formats``.

    ``formats`` is the staged output of ``infer_date_formats``. A year-last date is parsed only with
    its file's format, even if it is valid only in the other one. ISO dates, timestamps and
    ``YYYY/MM/DD`` need no inferred format. Anything else becomes null.
    """
    file_col, *format_cols = formats.columns
    year_last_date = coalesce(
        *[
            when(col("form") == fmt, _parse_date(date_col, fmt))
            for fmt in _ISO_REPLACEMENTS
        ]
    )
    date = (
        coalesce(year_last_date, parse_date(date_col, [YEAR_FIRST]))
        .cast("string")
        .alias("date")
    )
    return lookup_join(df, formats, [file_col], "left").select(
        *df.columns, date, *format_cols
    )


def normalize_dates(raw: DataFrame, formats: DataFrame) -> DataFrame:
    """Convert year-last dates to ISO or null, using the staged output of ``infer_date_formats``.

    This stops downstream rules from parsing them with another format. ``written_date`` keeps the
    original value.
    """
    normalized_date = when(is_year_last("date_text"), col("date")).otherwise(
        col("date_text")
    )
    parsed = parse_file_dates(raw, formats).withColumn("written_date", col("date_text"))
    return parsed.withColumn("date_text", normalized_date).select(
        *raw.columns, "written_date"
    )


def ambiguity_notes(formats: DataFrame) -> list[str]:
    file_count = formats.filter("ambiguous").count()
    return (
        [f"{file_count} files have ambiguous dates, which were read month first"]
        if file_count
        else []
    )
