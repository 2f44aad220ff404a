"""Column expressions for parsing CSV documents stored in a string column.

``from_csv`` parses a single record with a fixed schema, but each input file has many records
and its own header. All quantifiers are possessive, so the patterns cannot overflow the stack
on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    replace,
    split,
    substr,
    transform,
    when,
)

from starsift.functions import ColumnOrName, as_column
from starsift.functions.text import find_all

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
# The byte order mark and empty lines are consumed outside the record's capture group.
_RECORD_PATTERN = (
    rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)


def records(content: ColumnOrName) -> Column:
    """Split a CSV document into raw non-empty records, including the header."""
    return find_all(content, _RECORD_PATTERN, group=1)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into raw fields, preserving quotes."""
    record = as_column(record)
    quote_aware_split = find_all(
        concat(lit(","), record), f",((?:{_QUOTED_PATTERN})?+[^,]*+)", group=1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field. Any text after the closing quote is preserved as is."""
    inner = regexp_extract(field, r'\A"((?:[^"]++|"")*+)', 1)
    suffix = substr(field, length(inner) + 3)
    value = concat(replace(inner, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), value).otherwise(field)


def quote_field(value: Column) -> Column:
    return concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))


def field_value(field: Column) -> Column:
    """Return the unquoted value, or null if the field is empty (quoted or not)."""
    return when(~field.isin("", '""'), unquoted(field))


def header(content: ColumnOrName) -> Column:
    """Return the column names from the first non-empty record."""
    return transform(
        split_fields(regexp_extract(content, _RECORD_PATTERN, 1)), field_value
    )
