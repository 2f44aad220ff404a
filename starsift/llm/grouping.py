"""Spark helpers for counting and bucketing data with skewed keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.operators.scaling import lookup_join
from starsift.sources.scratch import stage


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``. Ties are kept or dropped together.

    The cutoff comes from a histogram of the counts, which avoids a large sort. Counts that sum
    to n have fewer than ``sqrt(2n)`` distinct values, which bounds what the driver collects.
    """
    histogram = counts.groupBy("count").agg(count("*").alias("rows")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["rows"].to_numpy()) > limit
    ]
    return counts.filter(col("count") > int(excluded_counts.max(initial=0)))


def filter_by_keys(
    df: DataFrame, join_key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Return rows whose ``join_key`` is (``semi``) or is not (``anti``) in the staged ``keys_df``.

    This lets callers compute filters on narrow tables, without column name collisions with ``df``.
    """
    wrapped = df.select(struct("*").alias("row"), join_key.alias("identity"))
    return lookup_join(wrapped, keys_df.select("identity"), ["identity"], how).select(
        "row.*"
    )


def with_tiles(
    df: DataFrame, id_col: str, tile_rows: int, dense_group: Column | None = None
) -> DataFrame:
    """Split each ``bucket`` into tiles of up to about ``tile_rows`` rows, preserving all pairs.

    A small bucket is one ``tile``. A large one is hashed into shards, with a tile per shard and per
    pair of shards, so any two of its rows are compared exactly once. ``side`` is 0 if a tile's rows
    should be compared with each other, and -1 or 1 if they should be compared with the other side.

    Rows with the same non-null ``dense_group`` are already linked and need no comparison. A group
    that fills a shard gets dedicated shards with no tiles among them, so its cost is linear in size.
    """
    keyed = df.withColumn("_crowd", coalesce(lit(dense_group).cast("int"), lit(-1)))
    size = col("count")
    bucket_window = Window.partitionBy("bucket")
    is_large_group = (col("_crowd") >= 0) & (2 * size >= tile_rows)
    n_dedicated = when(is_large_group, ceil(2 * size / tile_rows)).otherwise(0)
    n_shared = ceil(
        2
        * F.sum(when(is_large_group, 0).otherwise(size)).over(bucket_window)
        / tile_rows
    )
    shard_offset = (
        n_shared
        + F.sum(n_dedicated).over(bucket_window.orderBy("_crowd"))
        - n_dedicated
    )
    large_buckets = (
        keyed.groupBy("bucket", "_crowd")
        .count()
        .select(
            "bucket",
            "_crowd",
            when(is_large_group, shard_offset).alias("_first"),
            when(is_large_group, n_dedicated).otherwise(n_shared).alias("_parts"),
            (n_shared + F.sum(n_dedicated).over(bucket_window)).alias("_all"),
            F.sum(size).over(bucket_window).alias("_size"),
        )
        .filter(col("_size") > tile_rows)
    )

    first_shard = col("_first")
    other_shard = col("_other")
    n_group_shards, n_shards = (coalesce(name, lit(1)) for name in ("_parts", "_all"))
    shard = zeroifnull(first_shard) + pmod(xxhash64(id_col), n_group_shards)
    return (
        lookup_join(keyed, stage(large_buckets), ["bucket", "_crowd"], "left")
        .withColumn("_other", explode(sequence(lit(0), n_shards - 1)))
        .filter(
            first_shard.isNull()
            | (other_shard < first_shard)
            | (other_shard >= first_shard + n_group_shards)
        )
        .select(
            *df.columns,
            (least(shard, other_shard) * n_shards + greatest(shard, other_shard)).alias(
                "tile"
            ),
            signum(shard - other_shard).cast("byte").alias("side"),
        )
    )


class UnionFind:
    """Union-find over the rows of a tile. It keeps a task's output linear in its input."""

    def __init__(self, size: int):
        self._root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self._root[left] != self._root[right]).any():
            left = self._root[left[is_disjoint]]
            right = self._root[right[is_disjoint]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents

    def roots(self) -> np.ndarray:
        """Return the smallest row index in each row's connected component, which may be its own."""
        return self._root
