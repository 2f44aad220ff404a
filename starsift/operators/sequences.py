"""Skew-tolerant row numbers and lag/lead values within ordered groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    row_number,
)

from starsift.operators.ranking import number_rows
from starsift.operators.scaling import lookup_join
from starsift.sources.scratch import stage

# Maximum rows per window partition, excluding overlap. Larger groups are split into blocks this size.
MAX_WINDOW_ROWS = 100_000

Sequencer = Callable[[DataFrame, Column], DataFrame]


def apply_to_ordered_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    work: Callable[[DataFrame, Sequencer], DataFrame],
) -> DataFrame:
    """Apply ``work`` to complete groups of ``df``. The grouping ``key`` must not be null.

    ``work`` receives the groups and a ``Sequencer``, which takes any subset of their rows and a
    value column. It adds ``place`` (1-based row number by ``order_by``), ``size`` (group size),
    and ``before`` and ``after`` (lag and lead of the value). Regular groups are shuffled once
    however often the sequencer is called; hot keys are split across tasks.
    """

    def sequence_in_windows(groups: DataFrame, value: Column) -> DataFrame:
        window = Window.partitionBy(key).orderBy(*order_by)
        return groups.withColumns(
            {
                "place": row_number().over(window).cast("bigint"),
                "size": count("*").over(Window.partitionBy(key)),
                "before": lag(value).over(window),
                "after": lead(value).over(window),
            }
        )

    def sequence_in_blocks(groups: DataFrame, value: Column) -> DataFrame:
        return _with_neighbours(_with_positions(groups, key, order_by), key, value)

    hot_keys = stage(
        df.groupBy(key).count().filter(col("count") > MAX_WINDOW_ROWS).select(key)
    )
    if hot_keys.isEmpty():
        return work(df, sequence_in_windows)
    regular_result = work(lookup_join(df, hot_keys, [key], "anti"), sequence_in_windows)
    return regular_result.unionByName(
        work(lookup_join(df, hot_keys, [key], "semi"), sequence_in_blocks)
    )


def _with_positions(groups: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    numbered = number_rows(groups, [key, *order_by], "place")
    group_stats = numbered.groupBy(key).agg(
        F.min("place").alias("_first"), count("*").alias("size")
    )
    joined = lookup_join(numbered, stage(group_stats), [key])
    return joined.withColumn("place", col("place") - col("_first") + 1).drop("_first")


def _with_neighbours(numbered: DataFrame, key: str, value: Column) -> DataFrame:
    """Add lag and lead values, temporarily replicating boundary rows into the adjacent block."""
    block_ids = [
        expr(f"(place + {offset}) div {MAX_WINDOW_ROWS}") for offset in (0, -1, 1)
    ]
    window = Window.partitionBy(key, "_block").orderBy("place")
    replicated = numbered.withColumn(
        "_block", explode(array_distinct(array(*block_ids)))
    )
    neighbours = {"before": lag(value).over(window), "after": lead(value).over(window)}
    return (
        replicated.withColumns(neighbours)
        .filter(col("_block") == block_ids[0])
        .drop("_block")
    )
