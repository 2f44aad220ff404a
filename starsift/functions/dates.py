"""Parse review dates into UTC dates and months, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    substring_index,
    trunc,
    when,
)

from starsift.functions import ColumnOrName, as_column
from starsift.functions.text import full_match_pattern

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
# Group 1 is the local date and optional time (second precision); group 2 is the UTC offset.
_TIMESTAMP_PATTERN = full_match_pattern(
    rf"({_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d)?)(?:(?<=:\d\d)(?:\.\d+)?(?:Z|([+-]{_HOUR_MINUTE_PATTERN}))?)?"
)
# Regex for each date format token.
_FORMAT_TOKEN_PATTERNS = {
    "YYYY": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "DD": r"\d\d",
    "M": r"\d\d?",
    "D": r"\d\d?",
}


def utc_day(text: ColumnOrName) -> Column:
    """Parse an ISO date or timestamp into a UTC date, returning null for any other input.

    Timestamps without an offset are treated as UTC. The format is validated first because Spark's
    cast also accepts ``2024`` or ``2024-1-5 soon``. Plain dates, the common case, take a fast path.
    """
    text = as_column(text)

    def extract_group(group: int, data_type: str) -> Column:
        matched = regexp_extract(text, _TIMESTAMP_PATTERN, group)
        return when(matched != "", matched.try_cast(data_type))

    local_ts = extract_group(1, "timestamp_ntz")
    utc_ts = coalesce(local_ts - extract_group(2, "interval hour to minute"), local_ts)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date")).otherwise(
        utc_ts.cast("date")
    )


def parse_date_with_format(text: ColumnOrName, date_format: str) -> Column:
    """Parse a date in a format such as ``MM/DD/YYYY`` or ``D.M.YYYY``; return null if invalid."""
    parts = re.split(f"({'|'.join(_FORMAT_TOKEN_PATTERNS)})", date_format)
    units = [token[0] for token in parts[1::2]]
    if sorted(units) != ["D", "M", "Y"]:
        raise ValueError(
            f"A date form needs YYYY, MM or M, and DD or D once each, not {date_format!r}"
        )
    pattern = full_match_pattern(
        "".join(
            (
                f"({_FORMAT_TOKEN_PATTERNS[part]})"
                if part in _FORMAT_TOKEN_PATTERNS
                else re.escape(part)
            )
            for part in parts
        )
    )
    iso = regexp_replace(
        text, pattern, "-".join(f"${units.index(unit) + 1}" for unit in "YMD")
    )
    return when(rlike(text, lit(pattern)), iso.try_cast("date"))


def parse_date(text: ColumnOrName, formats: Iterable[str] = ()) -> Column:
    """Parse a date with ``utc_day``, falling back to each of ``formats`` in order."""
    return coalesce(
        utc_day(text), *[parse_date_with_format(text, fmt) for fmt in formats]
    )


def parse_utc_month(text: ColumnOrName) -> Column:
    """Truncate an ISO date or timestamp to the start of its UTC month; return null if invalid."""
    return trunc(utc_day(text), "month")


def format_month(date_col: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring_index(as_column(date_col).cast("string"), "-", 2)
