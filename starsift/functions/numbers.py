"""Lenient parsing of ratings and exact rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    lit,
    nanvl,
    regexp_extract,
    try_divide,
    when,
)

from starsift.functions import ColumnOrName, as_column
from starsift.functions.text import full_match_pattern

_DECIMAL_PATTERN = full_match_pattern(
    r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)"
)
# Captures the first significant digit (1-5), rejecting a 5 followed by any non-zero digit.
_INTEGER_PART_PATTERN = r"\A\+?[0.]*+([1-4]|5(?![0.]*+\d))"


def parse_rating(rating: ColumnOrName) -> Column:
    """Parse a free-form decimal rating in [1, 5] and truncate it to an int; null if invalid.

    The format is validated first because Spark's cast also accepts ``4f`` or ``0x1p2``. Single
    digits, the common case, take a fast path. The double cast only checks the order of magnitude,
    since it would round ``4.99999999999999999`` up; the integer part is read from the string.
    """
    text = as_column(rating).cast("string")
    number = regexp_extract(text, _DECIMAL_PATTERN, 1)
    integer_part = regexp_extract(number, _INTEGER_PART_PATTERN, 1).try_cast("int")
    parsed = when(
        (number != "") & number.try_cast("double").between(1, 5), integer_part
    )
    return when(text.isin(*"12345"), text.try_cast("int")).otherwise(parsed)


def nan_to_null(value: ColumnOrName) -> Column:
    return nanvl(value, lit(None).cast("double"))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, returning a decimal with scale 19, or null on division by zero.

    Decimals preserve exact ties for rounding, whereas a double stores 2.675 as slightly less.
    """
    return try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def format_percent(count: Column, total: Column) -> Column:
    """Format a ratio as an integer percentage with half-even rounding, e.g. 1/8 gives ``12``."""
    return coalesce(bround(exact_ratio(count * 100, total), 0).cast("string"), lit("0"))


def format_mean(total: Column, count: Column) -> Column:
    """Format a mean of integers to two decimals (half-even rounding), or ``nan`` if undefined."""
    return coalesce(bround(exact_ratio(total, count), 2).cast("string"), lit("nan"))
