"""Aggregation scopes: filter reviews by bank, theme or period, and add an all-banks total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, isnotnull, lit, struct

from starsift.functions.text import is_blank


def filter_with_bank(reviews: DataFrame) -> DataFrame:
    return reviews.filter(isnotnull("bank"))


def filter_with_theme(scored: DataFrame) -> DataFrame:
    """Keep reviews with a bank and a theme, renaming ``identified_theme`` to ``theme``."""
    return (
        filter_with_bank(scored)
        .filter(~is_blank("identified_theme"))
        .withColumnRenamed("identified_theme", "theme")
    )


def filter_with_period(
    reviews: DataFrame, period: Column, output_col: str
) -> DataFrame:
    """Add ``period`` as ``output_col`` and drop the reviews for which it is null.

    A plain filter would be pushed below the projection and parse every date a second time.
    """
    return reviews.withColumn(output_col, explode(array(period))).filter(
        isnotnull(output_col)
    )


def with_total_level(per_bank: DataFrame) -> DataFrame:
    """Emit each row at both ``level`` "bank" and "total", for a subsequent rollup aggregation."""
    levels = array(
        struct(lit("bank").alias("level"), "bank"),
        struct(lit("total").alias("level"), lit("ALL").alias("bank")),
    )
    return per_bank.select(inline(levels), *per_bank.drop("bank").columns)
