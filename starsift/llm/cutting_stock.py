"""Pack documents into training sequences using the patterns of a cutting-stock plan.

The plan is built from the histogram of chunk lengths, whose size depends on the capacity and not
on the corpus. Sequences occupy consecutive ranges of global token positions. Spark ranks the chunks
by length and each pattern is assigned a range of ranks, so a chunk's rank determines its position.

Some length distributions cannot be packed tightly, such as chunks that are all just over half the
capacity. The least full patterns are then concatenated without padding, and any chunk that crosses
a sequence boundary is split there. Each such split saves one sequence's padding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    substring,
)

from starsift.llm.arrays.column_generation import plan_patterns
from starsift.llm.arrays.ragged import (
    Ragged,
    interleave,
    lengths_to_offsets,
    concat_ranges,
)
from starsift.llm.byte_bpe import ID_TYPE
from starsift.llm.tasks import (
    Batches,
    batched_arrow_column,
    map_batches,
    split_text_batches,
    sanitize_text,
)
from starsift.operators.ranking import number_rows
from starsift.sources.scratch import stage

# Token ids that fit in 16 bits are downcast to halve their staging and shuffle size.
_SHORT_ID_TYPE = np.dtype("<u2")
_RANKING_COLUMNS = ("length", "doc_id", "start", "serial")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_position",
    "stride",
)


@dataclass(frozen=True)
class CuttingStockPacker:
    """Packs documents, each terminated by ``end_id``, into sequences of ``capacity`` tokens.

    Longer documents are split into full sequences and a remainder. Other splits are made only to
    keep padding within a ``max_padding`` fraction of all tokens, plus one sequence. Planning needs
    up to about ``20 * capacity ** 2`` bytes of driver memory.
    """

    capacity: int
    end_id: int
    max_padding: float = 0.001

    def pack(
        self, documents: DataFrame, encode: Callable[[pa.Array], Ragged]
    ) -> DataFrame:
        """Return one row per chunk, with its ``ids`` as little-endian unsigned 32-bit integers.

        ``start`` and ``length`` locate the chunk among its document's ``doc_tokens`` tokens, and
        ``sequence_id`` and ``offset`` locate it in the output. Sequences are numbered from 0 and
        filled without gaps. ``encode`` converts a batch of texts to token ids.

        Reads only ``doc_id`` and ``text``. Every row is a document, including duplicates and rows
        with a null id, and empty input gives empty output. Null or empty text yields only ``end_id``,
        and long text is never truncated. Chunks of equal length are placed in ``doc_id`` order.
        """
        chunks = stage(self._cut(documents, encode))
        histogram = dict(chunks.groupBy("length").count().collect())
        slots = documents.sparkSession.createDataFrame(self._slots(histogram))

        rank_in_slot = col("rank") - col("first_rank")
        copies = col("copies")
        offset = _div(rank_in_slot, copies) * col(
            "stride"
        ) + rank_in_slot % copies * col("length")
        # Safe to broadcast: with about one pattern per length, the capacity bounds the slot count.
        positions = (
            number_rows(chunks.select(*_RANKING_COLUMNS), _RANKING_COLUMNS, "rank")
            .join(broadcast(slots), "length")
            .filter((rank_in_slot >= 0) & (col("rank") < col("end_rank")))
            .select("serial", (col("first_position") + offset).alias("position"))
        )
        # Build the hash table on the narrow positions, so ids are shuffled once and never sorted.
        return self._within_sequences(
            chunks.join(positions.hint("shuffle_hash"), "serial")
        )

    def _cut(
        self, documents: DataFrame, encode: Callable[[pa.Array], Ragged]
    ) -> DataFrame:
        def encode_and_chunk(batches: Batches) -> Batches:
            for batch in split_text_batches(batches):
                ids = encode(batch["text"]).appended(self.end_id)
                n_chunks = -(-ids.lengths // self.capacity)
                row = np.repeat(np.arange(len(ids)), n_chunks)
                start = concat_ranges(0, n_chunks) * self.capacity
                doc_tokens = ids.lengths[row]
                length = np.minimum(doc_tokens - start, self.capacity)
                dtype = (
                    _SHORT_ID_TYPE
                    if ids.values.max() <= np.iinfo(_SHORT_ID_TYPE).max
                    else ID_TYPE
                )
                chunk_bytes = Ragged(
                    ids.values.astype(dtype), lengths_to_offsets(length)
                ).to_binary()
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_tokens,
                        "ids": chunk_bytes.cast(pa.binary()),
                    }
                )

        texts = documents.select(
            col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
        )
        schema = (
            "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
        )
        return map_batches(texts, encode_and_chunk, schema).withColumn(
            "serial", monotonically_increasing_id()
        )

    def _slots(self, histogram: Mapping[int, int]) -> pa.Table:
        """Return the rank range and output positions for each chunk length in each pattern."""
        plan = plan_patterns(histogram, self.capacity)
        lengths = sorted(histogram)
        next_rank = dict(
            zip(lengths, accumulate(map(histogram.get, lengths), initial=1))
        )
        padding_budget = self.max_padding * sum(
            length * histogram[length] for length in lengths
        )

        # Place the fullest patterns first, and pad them until the padding budget runs out.
        slots, position = [], 0
        for pattern, repeats in sorted(plan.items(), key=lambda item: -sum(item[0])):
            padding_budget -= (self.capacity - sum(pattern)) * repeats
            stride = self.capacity if padding_budget >= 0 else sum(pattern)
            slot_start = position
            for length, copies in Counter(pattern).items():
                first_rank = next_rank[length]
                next_rank[length] += copies * repeats
                slots.append(
                    (length, first_rank, next_rank[length], copies, slot_start, stride)
                )
                slot_start += copies * length
            position += stride * repeats
        columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
        return pa.table(list(columns), names=_SLOT_COLUMNS)

    def _within_sequences(self, chunks: DataFrame) -> DataFrame:
        """Map positions to sequence ids and offsets, splitting chunks at sequence boundaries."""
        position = col("position")
        capacity = lit(self.capacity)
        end = position + col("length")
        sequence_start = col("sequence_id") * capacity
        sequence_ids = sequence(_div(position, capacity), _div(end - 1, capacity))
        n_skipped = greatest(sequence_start - position, lit(0))
        length = least(end, sequence_start + capacity) - position - n_skipped
        width = _div(octet_length("ids"), col("length"))
        ids = substring(
            "ids", (n_skipped * width + 1).cast("int"), (length * width).cast("int")
        )
        return chunks.withColumn("sequence_id", explode(sequence_ids)).select(
            "doc_id",
            (col("start") + n_skipped).alias("start"),
            length.alias("length"),
            batched_arrow_column(_full_size_ids, "binary", ids, width).alias("ids"),
            "doc_tokens",
            "sequence_id",
            (position + n_skipped - sequence_start).alias("offset"),
        )


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _full_size_ids(ids: pa.Array, widths: pa.Array) -> pa.Array:
    is_short = widths.to_numpy() == _SHORT_ID_TYPE.itemsize
    short_ids = Ragged.of_bytes(ids.filter(is_short), _SHORT_ID_TYPE)
    full_width_ids = Ragged.of_bytes(ids.filter(~is_short), ID_TYPE)
    widened_ids = Ragged(short_ids.values.astype(ID_TYPE), short_ids.offsets)
    return (
        interleave(is_short, widened_ids, full_width_ids).to_binary().cast(pa.binary())
    )
