"""Helpers for running this package's Python code in Spark tasks on bounded-size batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from starsift.functions import ColumnOrName, as_column
from starsift.llm.arrays.ragged import lengths_to_offsets, run_starts
from starsift.sources.workers import ship_library

# Approximate amount of text a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 4 << 20
# Far above the size of any real tokenizer file. Larger files are not broadcast to the executors.
MAX_TOKENIZER_BYTES = 128 << 20
# Without this, Spark keeps a finished shuffle's files until its next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Batches = Iterator[pa.RecordBatch]


def broadcast_tokenizer(path: str) -> Broadcast[bytes]:
    """Broadcast a tokenizer file, resolving relative paths against ``TOKENIZER_DIR``."""
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is too large to be a tokenizer")
    return SparkSession.active().sparkContext.broadcast(file.read_bytes())


def sanitize_text(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def slice_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Split items into contiguous slices that exceed ``budget`` by less than their last item."""
    starts = np.flatnonzero(
        run_starts(lengths_to_offsets(sizes)[:-1] // budget)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Batches:
    """Split batches to limit the ``text`` column to roughly ``budget`` bytes per batch."""
    for batch in batches:
        for chunk in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), budget):
            yield batch[chunk]


def batched_arrow_column(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    budget: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF in chunks of about ``budget`` bytes of the first column."""
    ship_library(SparkSession.active())

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = slice_by_size(
            pc.binary_length(arrays[0]).fill_null(0).to_numpy(), budget
        )
        results = [
            func(*[array[chunk] for array in arrays]) for chunk in chunks or [slice(0)]
        ]
        # Python workers outlive tasks, and NumPy cannot reuse memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    apply.__name__ = func.__name__
    return arrow_udf(apply, return_type)(*columns)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship the library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)
