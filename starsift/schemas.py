"""Explicit schemas for every table and dataset, so that readers need no schema inference."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
DATE = DateType()
UTC_TIME = TimestampNTZType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from ``base``, with ``columns`` adding fields or overriding their types."""
    dtypes = {column.name: column.dataType for column in base or ()} | columns
    return StructType([StructField(name, dtype) for name, dtype in dtypes.items()])


@dataclass(frozen=True)
class DatasetSpec:
    """The schema and column requirements that a job expects of a dataset.

    ``required`` columns must be present; the others are read as null when missing. ``aliases``
    maps a column to its alternative source names, with the usual file header first.
    ``position`` names the row-ordering column; it is derived from the files when missing.
    """

    name: str
    schema: StructType
    required: tuple[str, ...]
    aliases: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    position: str | None = None

    def names_for(self, column: str) -> list[str]:
        """Return all accepted names for ``column``, including its aliases."""
        return list(dict.fromkeys([column, *self.aliases.get(column, ())]))

    def header_name(self, column: str) -> str:
        """Return the usual file header name for ``column``."""
        return self.aliases.get(column, (column,))[0]

    def missing_from(self, header: Iterable[str]) -> list[str]:
        """Return the sorted header names of the required columns missing from ``header``."""
        missing = [
            name
            for name in self.required
            if set(header).isdisjoint(self.names_for(name))
        ]
        return sorted(map(self.header_name, missing))


FEED = DatasetSpec(
    "feed",
    schema(
        item_no=LONG,
        run_id=LONG,
        package_id=TEXT,
        sort_order=TEXT,
        page_no=INT,
        slot_no=INT,
        fetched_at=UTC_TIME,
        store_id=TEXT,
        review_id=TEXT,
        content=TEXT,
        score=INT,
        posted_at=UTC_TIME,
        posted_text=TEXT,
    ),
    required=("item_no", "run_id", "package_id", "sort_order", "page_no", "slot_no"),
    aliases={"store_id": ("reviewId",), "posted_text": ("at",)},
)
FEED_WITH_TIMESTAMPS = replace(FEED, required=("item_no", "package_id", "fetched_at"))

RAW = DatasetSpec(
    "raw",
    schema(
        row_no=LONG,
        review=TEXT,
        rating=TEXT,
        date_text=TEXT,
        bank=TEXT,
        app_name=TEXT,
        source=TEXT,
        review_id=TEXT,
    ),
    required=("review", "rating", "date_text", "bank"),
    aliases={"date_text": ("date",)},
    position="row_no",
)
# Raw rows with their source file's column names, numbered by position in the file.
RAW_RECORDS = DatasetSpec(
    "raw",
    schema(
        record_no=LONG,
        review=TEXT,
        rating=TEXT,
        date=TEXT,
        bank=TEXT,
        app_name=TEXT,
        source=TEXT,
        review_id=TEXT,
    ),
    required=("review", "rating", "date", "bank"),
    position="record_no",
)

CLEAN = DatasetSpec(
    "clean",
    schema(row_no=LONG, review=TEXT, rating=INT, date=TEXT, bank=TEXT, source=TEXT),
    required=("review", "rating", "date", "bank", "source"),
    position="row_no",
)

ANALYSIS = DatasetSpec(
    "analysis",
    schema(
        review_id=LONG,
        review_text=TEXT,
        sentiment_label=TEXT,
        sentiment_score=DOUBLE,
        identified_theme=TEXT,
        bank=TEXT,
        rating=INT,
        date_text=TEXT,
        compound=DOUBLE,
    ),
    required=("review_id", "review_text", "bank", "rating", "date_text"),
    aliases={"date_text": ("date",), "compound": ("compound", "vader_compound")},
)

# The load job also accepts a source column and fractional ratings in an analysis file.
ANALYSIS_TO_LOAD = replace(
    ANALYSIS, schema=schema(ANALYSIS.schema, rating=DOUBLE, source=TEXT)
)

APPS = DatasetSpec(
    "apps",
    schema(bank_id=LONG, bank=TEXT, package_id=TEXT, app_name=TEXT, bank_name=TEXT),
    required=("bank_id", "bank", "package_id", "app_name"),
)

THEME_RULES = DatasetSpec(
    "theme rules",
    schema(theme=TEXT, theme_order=INT, keywords=ArrayType(TEXT)),
    required=("theme", "theme_order", "keywords"),
)
LEXICON = DatasetSpec(
    "lexicon", schema(token=TEXT, valence=DOUBLE), required=("token", "valence")
)
IDIOMS = DatasetSpec(
    "idioms", schema(entry=TEXT, valence=DOUBLE), required=("entry", "valence")
)
MODIFIERS = DatasetSpec(
    "modifiers", schema(token=TEXT, kind=TEXT), required=("token", "kind")
)
STOP_WORDS = DatasetSpec("stop words", schema(token=TEXT), required=("token",))
WEIGHTS = DatasetSpec(
    "word weights", schema(token=TEXT, weight=DOUBLE), required=("token", "weight")
)
GLOSSARY = DatasetSpec(
    "glossary", schema(token=TEXT, english=TEXT), required=("token", "english")
)

MODEL_FILES = schema(file_name=TEXT, content=BinaryType())
REVIEW_FILES = schema(file_id=LONG, file_kind=TEXT, content=TEXT)

STORED_BANKS = schema(bank_id=LONG, bank_name=TEXT, app_name=TEXT)
# Maximum length of a stored bank or app name, in characters.
MAX_NAME_LENGTH = 255
STORED_REVIEWS = schema(
    review_id=LONG,
    bank_id=LONG,
    review_text=TEXT,
    rating=ShortType(),
    review_date=DATE,
    sentiment_label=TEXT,
    sentiment_score=DOUBLE,
    identified_theme=TEXT,
    source=TEXT,
)
# Reviews that the update job ingests from the feed also keep their app store id.
STORED_REVIEWS_WITH_FEED_ID = schema(STORED_REVIEWS, feed_id=TEXT)
QUARANTINED_REVIEWS = schema(STORED_REVIEWS, bank=TEXT, reason=TEXT)

# The store's length constraints: (rule name, column, maximum length in characters).
LENGTH_LIMITS = (
    ("long_label", "sentiment_label", 20),
    ("long_theme", "identified_theme", 128),
    ("long_source", "source", 64),
)
