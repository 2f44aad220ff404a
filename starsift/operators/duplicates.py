"""Detect duplicate raw reviews by id, by text, or transitively through both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, lit, sha2, unhex, when

from starsift.functions.text import is_blank
from starsift.operators.cleaning import NullIds, id_key, text_key
from starsift.operators.components import connected_components, relabel
from starsift.operators.ranking import first_per_key, find_duplicate_keys
from starsift.operators.scaling import lookup_join
from starsift.session import run_in_parallel
from starsift.sources.scratch import stage


def _first_with_counts(
    df: DataFrame,
    key: Column,
    output_cols: list[str],
    variant_col: str,
    count_alias: str,
) -> DataFrame:
    """Return each key's first row, its number of ``copies`` and its distinct ``variant_col`` count.

    Variants are counted by hash, and only for duplicate keys. The full rows are shuffled once,
    after map-side reduction.
    """
    keyed = df.withColumn("_key", key)
    per_variant = keyed.groupBy(
        "_key", unhex(sha2(variant_col, 256)).alias("variant")
    ).count()
    duplicate_counts = (
        per_variant.groupBy("_key")
        .agg(F.sum("count").alias("copies"), count("variant").alias("variants"))
        .filter("copies > 1")
    )
    return (
        first_per_key(keyed, ["_key"], ["row_no"])
        .join(duplicate_counts, "_key", "left")
        .select(
            *output_cols,
            coalesce("copies", lit(1)).alias("copies"),
            coalesce("variants", isnotnull(variant_col).cast("bigint")).alias(
                count_alias
            ),
        )
    )


def deduplicate_by_id(raw: DataFrame, *, null_ids: NullIds = "keep") -> DataFrame:
    """Return the first raw row per ``review_id``, with counts of its copies and text versions."""
    output_cols = ["row_no", "review_id", "review", "bank"]
    return _first_with_counts(
        raw, id_key(null_ids), output_cols, "review", "text_versions"
    )


def deduplicate_by_text(raw: DataFrame) -> DataFrame:
    """Return the first raw row per bank and text, with counts of its copies and distinct ids."""
    with_text = raw.filter(~is_blank("review"))
    output_cols = ["row_no", "review", "bank"]
    return _first_with_counts(
        with_text, text_key(), output_cols, "review_id", "distinct_ids"
    )


def find_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Group rows linked by a shared id or text, labelling each with its group's first row and size.

    Rows are never compared pairwise. Duplicates of an id or text are represented by their first
    row, and a row duplicated on both keys forms one edge between two representatives. The graph is
    therefore far smaller than the table, regardless of the number of duplicates.
    """
    keys = stage(
        raw.select(
            "row_no", "review_id", when(~is_blank("review"), text_key()).alias("text")
        )
    )
    duplicate_ids, duplicate_texts = run_in_parallel(
        raw.sparkSession,
        lambda: find_duplicate_keys(keys, "review_id", first="a").drop("size"),
        lambda: find_duplicate_keys(keys, "text", first="b").drop("size"),
    )
    representatives = lookup_join(
        lookup_join(keys, duplicate_ids, ["review_id"], "left"),
        duplicate_texts,
        ["text"],
        "left",
    )
    representatives = stage(representatives.select("row_no", "a", "b"))

    components = connected_components(representatives.select("a", "b").dropna())
    members = representatives.select(
        "row_no", coalesce("a", "b", "row_no").alias("group")
    )
    members = relabel(members, "group", components)
    groups = find_duplicate_keys(members, "group", first="first")
    return lookup_join(members, groups, ["group"], "left").select(
        "row_no",
        coalesce("first", "row_no").alias("group_row_no"),
        coalesce("size", lit(1)).alias("group_size"),
    )
