"""Validation and deduplication of raw reviews, with rejected rows and data quality counts.

Rules are applied in this order. Deduplication keeps the row with the smallest ``row_no``:

1. Require a non-blank review and a non-null rating.
2. Require a numeric rating from 1 to 5, and truncate it to an integer.
3. Deduplicate by ``review_id``.
4. Deduplicate by bank and text, ignoring case and leading or trailing whitespace.
5. Require an ISO date or timestamp, or one of the additional ``date_forms`` such as
   ``MM/DD/YYYY``, and convert it to a UTC date.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starsift.defaults import DEFAULT_SOURCE, MIN_REVIEWS_PER_BANK
from starsift.functions.arrays import first_matching_case
from starsift.functions.dates import parse_date
from starsift.functions.numbers import exact_ratio, parse_rating
from starsift.functions.text import fingerprint, is_blank
from starsift.operators.ranking import first_per_key, number_rows, with_first_occurrence
from starsift.operators.scopes import filter_with_bank, with_total_level
from starsift.sources.scratch import stage

# How rule 3 handles null ids: "collapse" treats those rows as duplicates of each other,
# unless every id is null; "keep" passes them all through to rule 4.
NullIds = Literal["collapse", "keep"]


def is_usable() -> Column:
    """Return whether a raw row passes rules 1 and 2."""
    return ~is_blank("review") & parse_rating("rating").isNotNull()


def id_key(null_ids: NullIds = "collapse") -> Column:
    """Return the non-null key used to deduplicate by id (rule 3)."""
    if null_ids not in ("collapse", "keep"):
        raise ValueError(f"null_ids must be 'collapse' or 'keep', not {null_ids!r}")
    fallback_key = col("row_no").cast("string") if null_ids == "keep" else lit("")
    return coalesce(concat("review_id", lit("#")), fallback_key)


def text_key() -> Column:
    """Return the key used to deduplicate by bank and text (rule 4)."""
    return fingerprint("bank", "review")


def rejection_reason(
    is_duplicate_id: Column, is_duplicate_text: Column, date_forms: Sequence[str] = ()
) -> Column:
    """Return the first rule a raw row fails, or null, given the results of rules 3 and 4."""
    return first_matching_case(
        [
            ("missing_review", is_blank("review")),
            ("missing_rating", isnull("rating")),
            ("invalid_rating", parse_rating("rating").isNull()),
            ("duplicate_id", is_duplicate_id),
            ("duplicate_text", is_duplicate_text),
            ("invalid_date", parse_date("date_text", date_forms).isNull()),
        ]
    )


def clean_values(date_forms: Sequence[str] = ()) -> dict[str, Column]:
    """Return expressions that map raw columns to the clean schema, excluding ``row_no``."""
    return {
        "review": col("review"),
        "rating": parse_rating("rating"),
        "date": parse_date("date_text", date_forms).cast("string"),
        "bank": col("bank"),
        "source": coalesce("source", lit(DEFAULT_SOURCE)),
    }


def to_clean_schema(raw: DataFrame, date_forms: Sequence[str] = ()) -> DataFrame:
    """Convert raw rows to the clean schema."""
    columns = clean_values(date_forms)
    return raw.withColumns(columns).select("row_no", *columns)


def to_analysis_schema(cleaned: DataFrame) -> DataFrame:
    """Convert clean reviews to the analysis schema, assigning ids 1 to n in ``row_no`` order."""
    numbered = number_rows(cleaned, ["row_no"], "review_id")
    return numbered.withColumnsRenamed({"review": "review_text", "date": "date_text"})


def _has_ids(df: DataFrame) -> bool:
    """Return whether any ``review_id`` is non-null, stopping the scan at the first match."""
    return not df.filter(isnotnull("review_id")).isEmpty()


def clean(
    raw: DataFrame,
    *,
    null_ids: NullIds = "collapse",
    date_forms: Sequence[str] = (),
    keep_undated: bool = False,
) -> DataFrame:
    """Return rows that pass all rules. ``keep_undated`` keeps rule 5 failures with a null date."""
    df = raw.filter(is_usable())
    review_key = id_key(null_ids)
    if _has_ids(df):
        df = first_per_key(df, [review_key], ["row_no"])
    df = to_clean_schema(first_per_key(df, [text_key()], ["row_no"]), date_forms)
    return df if keep_undated else df.filter(isnotnull("date"))


def judge(
    raw: DataFrame,
    *,
    null_ids: NullIds = "collapse",
    date_forms: Sequence[str] = (),
    skips_id_rule: Column | None = None,
) -> DataFrame:
    """Annotate each raw row with the ``reason`` that ``clean`` rejects it, or null if retained.

    For duplicates, ``kept_row_no`` is the row retained by the same rule, even if a later rule drops
    it. Duplicates are detected on keys alone, so text is shuffled at most once. Rule 3 is skipped
    where ``skips_id_rule`` is true, for example for rows from a file without ids.
    """
    valid = raw.filter(is_usable())
    review_key = id_key(null_ids if _has_ids(valid) else "keep")
    if skips_id_rule is not None:
        review_key = when(~skips_id_rule, review_key)
    keys = stage(
        valid.select("row_no", review_key.alias("id"), text_key().alias("text"))
    )

    row_no = col("row_no")
    is_dup_id = col("id_first") < row_no
    is_dup_text = col("text_first") < row_no
    keys = with_first_occurrence(keys, "id", "id_first").select(
        "row_no", "id_first", when(is_dup_id, None).otherwise(col("text")).alias("text")
    )
    duplicates = (
        with_first_occurrence(keys, "text", "text_first")
        .filter(is_dup_id | is_dup_text)
        .drop("text")
    )

    return raw.join(stage(duplicates), "row_no", "left").select(
        *raw.columns,
        rejection_reason(is_dup_id, is_dup_text, date_forms).alias("reason"),
        when(is_dup_id, col("id_first"))
        .otherwise(col("text_first"))
        .alias("kept_row_no"),
    )


def get_rejected_rows(
    raw: DataFrame, *, null_ids: NullIds = "collapse", date_forms: Sequence[str] = ()
) -> DataFrame:
    """Return the rows from ``judge`` that have a rejection reason."""
    return judge(raw, null_ids=null_ids, date_forms=date_forms).filter(
        isnotnull("reason")
    )


def input_counts(raw: DataFrame) -> DataFrame:
    """Return one row of counts for rules 1 and 2. Missing review and rating counts may overlap."""
    missing_review = is_blank("review")
    missing_rating = isnull("rating")
    return raw.agg(
        count("*").alias("initial_count"),
        count_if(missing_review).alias("dropped_missing_review"),
        count_if(missing_rating).alias("dropped_missing_rating"),
        count_if(~missing_review & ~missing_rating).alias("complete"),
        count_if(is_usable()).alias("usable"),
    )


def retained_counts() -> list[Column]:
    """Return counts after rules 4 and 5, as aggregates over ``clean(raw, keep_undated=True)``."""
    return [count("*").alias("unique"), count("date").alias("final")]


def build_report_from_counts(
    counts: DataFrame, n_unique: Column, n_final: Column
) -> DataFrame:
    """Build the cleaning report from ``input_counts`` and the two ``retained_counts``."""
    n_initial = col("initial_count")
    n_valid = col("usable")
    dropped_pct = bround(exact_ratio((n_initial - n_final) * 100, n_initial), 2).cast(
        "double"
    )
    return counts.select(
        "initial_count",
        "dropped_missing_review",
        "dropped_missing_rating",
        (col("complete") - n_valid).alias("dropped_invalid_rating"),
        (n_valid - n_unique).alias("duplicates_removed"),
        (n_unique - n_final).cast("bigint").alias("dropped_invalid_date"),
        n_final.cast("bigint").alias("final_count"),
        coalesce(dropped_pct, lit(0.0)).alias("missing_pct"),
    )


def build_cleaning_report(
    raw: DataFrame, *, null_ids: NullIds = "collapse"
) -> DataFrame:
    """Build a single-row report of the input count, rows dropped per rule and final count."""
    deduplicated = clean(raw, null_ids=null_ids, keep_undated=True)
    retained = deduplicated.agg(struct(*retained_counts())).scalar()
    counts = input_counts(raw).withColumn("left", retained)
    return build_report_from_counts(counts, col("left.unique"), col("left.final"))


def counts_by_bank(df: DataFrame) -> DataFrame:
    """Count rows per bank."""
    return filter_with_bank(df).groupBy("bank").agg(count("*").alias("review_count"))


def check_volume(
    raw: DataFrame,
    cleaned: DataFrame,
    apps: DataFrame,
    min_reviews: int = MIN_REVIEWS_PER_BANK,
) -> DataFrame:
    """Count raw and clean rows per configured bank and in total, and check ``min_reviews``."""
    per_bank = (
        apps.select("bank")
        .join(counts_by_bank(raw).toDF("bank", "raw_count"), "bank", "left")
        .join(counts_by_bank(cleaned).toDF("bank", "clean_count"), "bank", "left")
        .fillna(0)
    )
    return (
        with_total_level(per_bank)
        .groupBy("level", "bank")
        .agg(
            F.sum("raw_count").alias("raw_count"),
            F.sum("clean_count").alias("clean_count"),
            (F.sum("clean_count") >= min_reviews * count("*")).alias("meets_minimum"),
        )
    )
