"""Size-aware helpers for collecting, broadcasting, salting and repartitioning."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

MEGABYTE = 1 << 20

# A table is broadcast only if its files are no larger than this.
BROADCAST_BYTES = 16 * MEGABYTE
# Row limit for configuration tables (apps, theme rules, stop words).
MAX_SETTINGS_ROWS = 100_000

# Skew detection: the fraction of rows to sample, and the minimum sample count for a hot key.
PROBE_FRACTION = 0.001
MIN_PROBE_HITS = 20
# Several salt buckets can hash to the same partition, so each must be a small fraction of one.
_SALTS_PER_PARTITION = 8

# Input size range, per core, in which repartitioning across all cores is worth the shuffle.
_SPREAD_BYTES_PER_CORE = (8 << 10, 8 * MEGABYTE)


def size_in_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate. For a scan, this is file size scaled to the columns read."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(df: DataFrame) -> int:
    """Sum the sizes of the plan's leaf nodes. Catalyst's own join estimate multiplies them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(table: DataFrame) -> bool:
    return size_in_bytes(table) <= BROADCAST_BYTES


def collect_up_to(table: DataFrame, limit: int) -> list[Row] | None:
    """Collect ``table``, or return None if it has more than ``limit`` rows."""
    rows = table.take(limit + 1)
    return rows if len(rows) <= limit else None


def collect_settings(table: DataFrame, description: str) -> list[Row]:
    """Collect a configuration table, which must be small enough to embed in a query plan."""
    rows = collect_up_to(table, MAX_SETTINGS_ROWS)
    if rows is None:
        raise ValueError(
            f"At most {MAX_SETTINGS_ROWS:,} {description} can be configured"
        )
    return rows


def spread(df: DataFrame) -> DataFrame:
    """Repartition a mid-sized scan of few files across all cores before expensive text processing.

    A Parquet row group or a CSV file is read by one task. Large inputs already have enough
    parallelism and are returned unchanged, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_bytes, max_bytes = _SPREAD_BYTES_PER_CORE
    if (
        min_bytes * cores <= size_in_bytes(df) <= max_bytes * cores
        and len(df.inputFiles()) < cores
    ):
        return df.repartition(cores)
    return df


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance after a selective filter to avoid writing one small file per task."""
    return df.hint("rebalance")


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` with few rows per join key.

    ``table`` is broadcast if its size allows, so it should be a scan or a staged result. If it is
    larger, the rows of hot keys are salted and only those keys' lookup rows are replicated.
    ``how`` is one of ``inner``, ``left``, ``semi`` and ``anti``.
    """
    if fits_broadcast(table):
        return df.join(broadcast(table), list(keys), how)

    num_buckets = _salt_buckets_per_key(df, keys)
    salted = df.withColumn("_salt", salt(df, num_buckets))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` if they can be broadcast; otherwise return it unchanged.

    This avoids shuffling all of a large table before joining it to a small batch.
    """
    if fits_broadcast(keys):
        return df.join(broadcast(keys.distinct()), keys.columns, "semi")
    return df


def cluster_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by ``keys`` so that a partitioned write produces few files per directory.

    Hot keys are salted, and Spark's rebalancing splits any partition that is still too large.
    Rebalancing would coalesce a small input into one task that writes every file, so small
    inputs are repartitioned across all cores instead.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    salted = df.withColumn("_salt", salt(df, _salt_buckets_per_key(df, keys)))
    if size_in_bytes(df) <= MEGABYTE * cores:
        return salted.repartition(cores, *keys, "_salt").drop("_salt")
    return salted.hint("rebalance", *keys, "_salt").drop("_salt")


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Hash a row's values and input partition id into a salt that is stable across task retries.

    Hashing only the values would put all duplicates of a row in the same bucket.
    """
    return pmod(xxhash64(spark_partition_id(), *df.columns), num_buckets).cast("int")


def _salt_buckets_per_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return each key's salt bucket count: one by default, scaled by frequency for hot keys.

    Frequencies are estimated from a sample. They affect only the partitioning, never the result.
    """
    key_hash = xxhash64(*[col(key).cast(df.schema[key].dataType) for key in keys])
    sampled_keys = df.select(key_hash.alias("key")).sample(PROBE_FRACTION, seed=0)
    frequent_keys = (
        sampled_keys.rollup("key").count().filter(col("count") >= MIN_PROBE_HITS)
    )
    target_buckets = _SALTS_PER_PARTITION * shuffle_partitions(df)
    key_counts = dict(frequent_keys.orderBy(desc("count")).take(target_buckets + 1))
    samples_per_bucket = key_counts.pop(None, 0) / target_buckets

    # Powers of two keep the expression to a few set lookups, however many keys are hot.
    hot_keys = defaultdict(list)
    for key, count in key_counts.items():
        if count > samples_per_bucket:
            hot_keys[2 ** math.ceil(math.log2(count / samples_per_bucket))].append(key)
    return coalesce(*[when(key_hash.isin(hot_keys[n]), n) for n in hot_keys], lit(1))
