"""Flag duplicate keys in a stream, at a cost that depends only on the micro-batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators.scaling import BROADCAST_BYTES, lookup_join
from starsift.sources.scratch import ScratchTable
from starsift.streaming.tables import batch_writer

# Size limit, in bits per row, for a bitmap that covers a batch's whole range of values.
_MAX_BITS_PER_ROW = 8
# The largest bitmap that can be broadcast: each 64-bit block takes 16 bytes including its index.
_BROADCAST_BITS = BROADCAST_BYTES // 16 * 64


def duplicate_flagging_writer(
    stream: DataFrame,
    key: Column,
    order_col: str,
    folder: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Return a ``batch_writer`` that sets ``is_repeat`` on rows whose ``key`` was seen before.

    Rows must arrive ordered by the unique column ``order_col``; null keys are never duplicates.
    Spark's state store keeps only the minimum ``order_col`` per key, and emits it for the keys in
    each batch. ``dropDuplicates`` would keep an arbitrary row of a batch rather than the first.

    Only numbers are shuffled to find duplicates, and rows are flagged through a bitmap. If a
    batch's ``order_col`` values are dense, they index the bitmap; otherwise a join finds the index.
    """
    keyed = stream.withColumn("_key", key)
    first_seen = (
        keyed.filter(isnotnull("_key"))
        .groupBy("_key")
        .agg(F.min(order_col).alias("_first"))
    )
    rows = keyed.withColumn("is_repeat", isnotnull("_key")).drop("_key")

    def flag_duplicates(batch: DataFrame, batch_id: int) -> None:
        stats = Observation()
        indexed = batch.withColumn("_place", monotonically_increasing_id()).observe(
            stats,
            F.min(order_col).alias("low"),
            F.max(order_col).alias("high"),
            count(order_col).alias("n"),
        )
        with ScratchTable(indexed) as staged:
            first_rows = staged.select(col("_first").alias(order_col)).dropna()
            input_rows = staged.filter(isnull("_first"))
            if _is_dense_range(**stats.get):
                index_col = order_col
                flagged = first_rows.filter(col(order_col) >= stats.get["low"])
                is_repeat = col("is_repeat").eqNullSafe(True) & ~col("_flag")
            else:
                index_col = "_place"
                flagged = input_rows.filter("is_repeat").join(
                    first_rows, order_col, "anti"
                )
                is_repeat = col("_flag")
            with _with_flag(input_rows, flagged, index_col) as df:
                process_batch(
                    df.withColumn("is_repeat", is_repeat).select(rows.columns), batch_id
                )

    combined = rows.unionByName(first_seen.drop("_key"), allowMissingColumns=True)
    return batch_writer(combined, folder, flag_duplicates).outputMode("update")


def _is_dense_range(low: object, high: object, n: int) -> bool:
    """Return whether ``n`` rows are dense enough for a bitmap of integers ``low`` to ``high``."""
    if not isinstance(low, int):
        return False
    span = high - low + 1
    gaps_prevent_broadcast = n <= _BROADCAST_BITS < span
    return span <= _MAX_BITS_PER_ROW * n and not gaps_prevent_broadcast


@contextmanager
def _with_flag(rows: DataFrame, flagged: DataFrame, place: str) -> Iterator[DataFrame]:
    """Yield ``rows`` with ``_flag`` set where their integer ``place`` value is in ``flagged``."""
    block = shiftright(place, 6)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(place, 64).cast("int")
    )
    bitmap = flagged.groupBy(block.alias("_block")).agg(bit_or(mask).alias("_bits"))
    with ScratchTable(bitmap) as staged_bitmap:
        joined = lookup_join(
            rows.withColumn("_block", block), staged_bitmap, ["_block"], "left"
        )
        yield joined.withColumn("_flag", zeroifnull(mask.bitwiseAND(col("_bits"))) != 0)
