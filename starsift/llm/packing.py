"""Bin-pack documents into fixed-capacity training sequences with little unused space.

Chunks of equal length are interchangeable, so the plan is built from the length histogram, whose
size depends on the capacity rather than the corpus. It lists length patterns and their repeat
counts. Spark then numbers the chunks of each length and maps each row number to a slot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from starsift.functions.arrays import nested_literal
from starsift.llm.byte_bpe import ENCODING_BATCH_BYTES, ID_TYPE, encode_documents
from starsift.operators.scaling import shuffle_partitions
from starsift.sources.scratch import stage

# Maximum number of chunks combined to fill a gap exactly.
_LARGEST_COMPLEMENT = 3
# Approximate number of row-numbering buckets per shuffle partition, across all lengths.
_PARTS_PER_PARTITION = 8

_SLOT_COLUMNS = [
    "length",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "base",
]


class Pattern(NamedTuple):
    """A packing pattern: ``repeats`` sequences, each holding chunks of the given ``lengths``."""

    lengths: tuple[int, ...]
    repeats: int


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    batch_bytes: int = ENCODING_BATCH_BYTES,
) -> DataFrame:
    """Tokenise documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only ``doc_id`` and ``text`` are read, and each row is a separate document regardless of its id.
    Every document ends with ``end_id``, the only token for a null or empty text. Documents longer
    than ``capacity`` are split into full chunks, except for the first, which holds the remainder.
    Tasks encode ``batch_bytes`` of text at a time, which trades memory for speed without affecting
    the result.
    """
    n_tokens = shiftright(octet_length("ids").cast("bigint"), 2)
    last_chunk = floor((n_tokens - 1) / capacity).cast("int")
    end = n_tokens - (last_chunk - col("piece")).cast("bigint") * capacity
    start = greatest(end - capacity, lit(0))
    first_byte = start * ID_TYPE.itemsize + 1
    n_bytes = (end - start) * ID_TYPE.itemsize
    return (
        encode_documents(documents, tokenizer_path, end_id, batch_bytes)
        .withColumn("piece", explode(sequence(lit(0), last_chunk)))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            substring("ids", first_byte.cast("int"), n_bytes.cast("int")).alias("ids"),
        )
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own
    slot, including duplicates and rows with a null id. Empty input produces empty output. Other
    columns are preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    spark = chunks.sparkSession
    staged = stage(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            "doc_id",
            "piece",
            col("length").cast("bigint"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    slot_rows = np.array(list(_slots(plan_sequences(histogram, capacity))), np.int64)
    columns = slot_rows.reshape(-1, len(_SLOT_COLUMNS)).T
    slots = spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))

    row_number = col("number")
    per_sequence = col("per_sequence")
    slot_index = row_number - col("first_number")
    sequence_id = col("first_sequence") + call_function("div", slot_index, per_sequence)
    return (
        _number_rows_by_length(staged, histogram, capacity)
        .join(broadcast(slots), "length")
        .filter((slot_index >= 0) & (row_number < col("end_number")))
        .select(
            "row.*",
            sequence_id.alias("sequence_id"),
            (col("base") + slot_index % per_sequence * col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: binary ``ids`` and the chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _number_rows_by_length(
    df: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Assign a zero-based row ``number`` within each length, using salting to avoid skew.

    Each length is split into salt buckets in proportion to its frequency. The bucket offset table
    has at most ``capacity`` rows plus a few per shuffle partition, so it can be broadcast.
    """
    bucket_size = (
        sum(histogram.values()) // (_PARTS_PER_PARTITION * shuffle_partitions(df)) + 1
    )
    buckets_per_length = [
        histogram.get(length, 0) // bucket_size + 1 for length in range(capacity + 1)
    ]
    n_buckets = get(
        nested_literal(buckets_per_length, "array<bigint>"), col("length").cast("int")
    )
    row_hash = xxhash64("doc_id", "piece", when(isnull("doc_id"), col("serial")))
    df = df.withColumn("part", pmod(row_hash, n_buckets))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    bucket_counts = df.groupBy("length", "part").count()
    offsets = bucket_counts.select(
        "length", "part", (running_total - col("count")).alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "part").orderBy(
        "doc_id", "piece", "serial"
    )
    return (
        df.withColumn("number", F.row_number().over(bucket_window))
        .join(broadcast(offsets), ["length", "part"])
        .withColumn("number", col("earlier") + col("number") - 1)
    )


def _slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk numbers assigned to each length in each pattern."""
    assigned: Counter[int] = Counter()
    first_sequence = 0
    for lengths, repeats in patterns:
        base_offset = 0
        for length, per_sequence in Counter(lengths).items():
            first_number = assigned[length]
            assigned[length] += per_sequence * repeats
            yield length, first_number, assigned[
                length
            ], per_sequence, first_sequence, base_offset
            base_offset += per_sequence * length
        first_sequence += repeats


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that cover ``histogram``, the chunk count for each length.

    Sequences start with the longest remaining chunks. Their gaps are filled smallest first, using
    exact complements where available and best fit otherwise.

    Filling a long chunk's gap with several short ones can leave medium chunks without complements.
    Planning is cheap, so each limit on that number is tried and the plan with the fewest sequences
    is returned.
    """
    plans = [
        _build_packing_plan(histogram, capacity, limit)
        for limit in range(_LARGEST_COMPLEMENT, 0, -1)
    ]
    return min(plans, key=lambda patterns: sum(pattern.repeats for pattern in patterns))


def _build_packing_plan(
    histogram: Mapping[int, int], capacity: int, max_long_complement: int
) -> list[Pattern]:
    inventory = _ChunkInventory(histogram, capacity)
    patterns = []
    while inventory.counts.any():
        longest = inventory.longest_within(capacity)
        n_available = int(inventory.counts[longest])
        max_per_sequence = capacity // longest
        # Group short chunks at the start so the gap is no larger than a complement can fill.
        prefix = (longest,) * min(
            max(max_per_sequence - _LARGEST_COMPLEMENT + 1, 1), n_available
        )
        max_complement = (
            max_long_complement if max_per_sequence == 1 else _LARGEST_COMPLEMENT
        )
        if lengths := inventory.complete(prefix, max_complement):
            patterns.append(Pattern(lengths, inventory.consume(lengths, n_available)))
        else:
            repeats = inventory.consume(prefix, max(n_available // max_per_sequence, 1))
            patterns += _pack_best_fit(inventory, Pattern(prefix, repeats))
    return patterns


class _ChunkInventory:
    """Unassigned chunks, indexed by the sums reachable with one, two or three lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        # Direct-address table: _sums[k, s] counts the combinations of k lengths that sum to s.
        self._sums = np.zeros((_LARGEST_COMPLEMENT + 1, capacity + 1), np.int64)
        self._sums[0, 0] = 1
        for length, count in histogram.items():
            self.counts[length] = count
            for k in range(_LARGEST_COMPLEMENT):
                self._sums[k + 1, length:] += self._sums[k, :-length]

    def longest_within(self, gap: int) -> int:
        """Return the longest available length that fits in ``gap``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: gap + 1]).max(initial=0))

    def complete(
        self, prefix: tuple[int, ...], max_complement: int
    ) -> tuple[int, ...] | None:
        """Fill ``prefix`` exactly to capacity with the fewest chunks, up to ``max_complement``."""
        gap = self.capacity - sum(prefix)
        return next(
            filter(
                None, (self._search(gap, k, prefix) for k in range(max_complement + 1))
            ),
            None,
        )

    def _search(
        self, gap: int, k: int, prefix: tuple[int, ...]
    ) -> tuple[int, ...] | None:
        """Fill ``gap`` with ``k`` chunks, longest first since those are hardest to place later."""
        if not self._sums[k, gap]:
            return None
        if k == 0:
            return prefix
        candidates = np.arange(-(-gap // k), min([gap, *prefix]) + 1)
        has_complement = (self.counts[candidates] > 0) & (
            self._sums[k - 1, gap - candidates] > 0
        )
        results = (
            self._search(gap - length, k - 1, (*prefix, length))
            for length in candidates[has_complement][::-1].tolist()
            if self.counts[length] > prefix.count(length)
        )
        return next(filter(None, results), None)

    def consume(self, lengths: tuple[int, ...], max_repeats: int) -> int:
        """Remove up to ``max_repeats`` full sets of ``lengths`` and return the number removed."""
        required = Counter(lengths)
        repeats = int(
            min(
                max_repeats,
                *[self.counts[n] // copies for n, copies in required.items()],
            )
        )
        for length, copies in required.items():
            self.counts[length] -= copies * repeats
            if not self.counts[length]:
                for k in reversed(range(_LARGEST_COMPLEMENT)):
                    self._sums[k + 1, length:] -= self._sums[k, :-length]
        return repeats


def _pack_best_fit(
    inventory: _ChunkInventory, partial_pattern: Pattern
) -> Iterator[Pattern]:
    """Greedily add the longest chunk that fits, processing identical sequences in bulk."""
    pending = [partial_pattern]
    while pending:
        lengths, repeats = pending.pop()
        gap = inventory.capacity - sum(lengths)
        if repeats and (length := inventory.longest_within(gap)):
            added_lengths = (length,) * min(gap // length, inventory.counts[length])
            n_extended = inventory.consume(added_lengths, repeats)
            pending += [
                Pattern(lengths, repeats - n_extended),
                Pattern(lengths + added_lengths, n_extended),
            ]
        elif repeats:
            yield Pattern(lengths, repeats)
