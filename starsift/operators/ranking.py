"""Top-k, deduplication and row numbering without moving a whole group or table into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    histogram_numeric,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from starsift.functions import ColumnOrName
from starsift.functions.arrays import nested_literal
from starsift.operators.scaling import (
    fits_broadcast,
    lookup_join,
    salt,
    shuffle_partitions,
)
from starsift.sources.scratch import ScratchTable, stage

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33
# A histogram with room for every partition id never merges two bins, so its counts are exact.
_MAX_PARTITIONS = 2**31 - 1


def top_k(
    df: DataFrame,
    groups: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order_by``, numbered from 1 in column ``rank``.

    Spark limits each group to ``k`` rows in every map task before the shuffle (a partial
    ``WindowGroupLimit``), which mitigates skew from hot groups. It does so only up to a configured
    ``k``; above that threshold, each group is salted and the limit is first applied per salt.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_by: ColumnOrName
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank, row_number).filter(col(rank) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *groups, salt(df, shuffle_partitions(df))).drop(rank)
    return limit_per_group(df, *groups)


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``; null is a regular key value."""
    return top_k(df, keys, order_by, 1, rank="_place").drop("_place")


def find_duplicate_keys(
    df: DataFrame, key: str, first: str, size: str = "size"
) -> DataFrame:
    """Stage the duplicate keys with their smallest row_no (``first``) and row count (``size``)."""
    grouped = df.filter(isnotnull(key)).groupBy(key)
    key_stats = grouped.agg(F.min("row_no").alias(first), count("*").alias(size))
    return stage(key_stats.filter(col(size) > 1))


def with_first_occurrence(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add the smallest row_no among the rows that share ``key``, or null if the key is unique."""
    return lookup_join(
        df, find_duplicate_keys(df, key, name).select(key, name), [key], "left"
    )


def number_rows(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Assign consecutive row numbers from 1, sorted by ``order_by``, whose values must be unique.

    The rows are range-partitioned, sorted and staged with their index in the partition. A row's
    number is that index plus the sizes of all earlier ranges, with one range per shuffle partition.
    Partition sizes are observed during the write.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    observation = Observation()
    bins = histogram_numeric(partition_id, lit(_MAX_PARTITIONS)).alias("bins")
    staged = stage(
        sorted_df.withColumn(name, monotonically_increasing_id()).observe(
            observation, bins
        )
    )
    sizes = {partition: int(size) for partition, size in observation.get["bins"] or []}
    offset = _partition_offset(sizes, partition_id)
    return staged.withColumn(name, offset + col(name) % (1 << _ROW_BITS) + 1)


def with_offsets(
    groups: DataFrame, order_by: Sequence[str], size: str, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size``, sorted by ``order_by``, to the staged ``groups``.

    A table small enough to broadcast is summed in one task; a larger one is range-partitioned.
    """
    if fits_broadcast(groups):
        running_sum = F.sum(size).over(
            Window.partitionBy(spark_partition_id()).orderBy(*order_by)
        )
        return groups.coalesce(1).withColumn(name, running_sum - col(size))
    partitioned = groups.repartitionByRange(*order_by).withColumn(
        "_part", spark_partition_id()
    )
    with ScratchTable(partitioned) as staged:
        running_sum = F.sum(size).over(Window.partitionBy("_part").orderBy(*order_by))
        sizes = dict(staged.groupBy("_part").agg(F.sum(size)).collect())
        offset = _partition_offset(sizes, col("_part"))
        return stage(
            staged.withColumn(name, offset + running_sum - col(size)).drop("_part")
        )


def _partition_offset(sizes: Mapping[int, int], part: Column) -> Column:
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
    )
    return get(nested_literal(list(offsets), "array<bigint>"), part)
