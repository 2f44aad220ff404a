"""On-disk storage for a tokenised corpus, with random access to individual tokens.

The corpus is a single sequence of token ids, sorted by ascending ``doc_id`` and split at document
boundaries into ``.dac`` files. Each stores a ``TokenFile`` in the ``arrays.files`` format. The
Parquet table ``index`` in the same folder lists the files and their global offsets. It is written
last, so a missing index indicates an incomplete write. Files not listed in it are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from starsift.functions.arrays import nested_literal
from starsift.llm.arrays.files import map_arrays, write_arrays
from starsift.llm.arrays.ragged import Ragged
from starsift.llm.arrays.succinct import DirectCodes
from starsift.llm.byte_bpe import ENCODING_BATCH_BYTES, load_encoder
from starsift.llm.tasks import (
    Batches,
    map_batches,
    broadcast_tokenizer,
    slice_by_size,
    split_text_batches,
    sanitize_text,
)
from starsift.operators.scaling import lookup_join, shuffle_partitions
from starsift.sources.filesystem import Location
from starsift.sources.scratch import ScratchTable, stage

# Roll over to a new file after this many tokens to bound task memory.
TOKENS_PER_FILE = 8_000_000

INDEX_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"

_TOKENS_PER_READ = 1 << 20


@dataclass(frozen=True)
class TokenFile:
    """A corpus shard in which document ``i`` spans tokens ``offsets[i]:offsets[i + 1]``."""

    doc_ids: np.ndarray
    lacks_id: np.ndarray
    offsets: np.ndarray
    tokens: DirectCodes

    @classmethod
    def of(cls, doc_ids: pa.Array, token_ids: Ragged) -> TokenFile:
        null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
        tokens = DirectCodes.of(token_ids.values)
        return cls(
            doc_ids.fill_null(0).to_numpy(), null_mask, token_ids.offsets, tokens
        )


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> TokenCorpus:
    """Tokenise ``documents`` into a new ``folder``, appending ``eos_id`` to each document.

    Only ``doc_id`` and ``text`` are read. Null or empty text produces only ``eos_id``, and long
    text is not truncated. Every row is a document: null ids sort first, and duplicate ids are
    ordered by text hash. Empty input produces a corpus with no token files.
    """
    spark = documents.sparkSession
    target = Location(spark, folder)
    if target.has_data():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    folder, definition = target.qualified(), broadcast_tokenizer(tokenizer_path)

    def write_partition(batches: Batches) -> Batches:
        part = TaskContext.get().partitionId()
        attempt = TaskContext.get().taskAttemptId()
        start = 0
        for token_file in _build_token_files(
            batches, definition.value, eos_id, tokens_per_file
        ):
            file_name = f"tokens-{part:06d}-{start:012d}-attempt-{attempt}.dac"
            write_arrays(token_file, f"{folder}/{file_name}")
            n_tokens = int(token_file.offsets[-1])
            entry = {"file": file_name, "start": start, "n_tokens": n_tokens}
            yield pa.RecordBatch.from_pylist(
                [{**entry, "n_documents": len(token_file.doc_ids), "part": part}]
            )
            start += n_tokens

    # Sort before tokenising, since range partitioning reads its input twice to sample boundaries.
    # The last key reduces skew from identical rows, whose relative order does not matter.
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    tiebreakers = {"content": xxhash64("text"), "origin": spark_partition_id()}
    partitioned = texts.withColumns(tiebreakers).repartitionByRange(
        "doc_id", *tiebreakers
    )
    ordered = partitioned.sortWithinPartitions("doc_id", "content").select(
        "doc_id", "text"
    )

    with ScratchTable(
        map_batches(ordered, write_partition, f"{INDEX_SCHEMA}, part bigint")
    ) as files:
        sizes = dict(files.groupBy("part").sum("n_tokens").collect())
        starts = accumulate(
            (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
        )
        part_start = get(
            nested_literal(list(starts), "array<bigint>"), col("part").cast("int")
        )
        index = files.withColumn("start", part_start + col("start")).drop("part")
        index.write.parquet(f"{folder}/index")
    return TokenCorpus(spark, folder)


def _build_token_files(
    batches: Batches, definition: bytes, eos_id: int, tokens_per_file: int
) -> Iterator[TokenFile]:
    doc_ids, token_ids = [], []
    for batch in split_text_batches(
        batches, min(ENCODING_BATCH_BYTES, tokens_per_file)
    ):
        doc_ids.append(batch["doc_id"])
        token_ids.append(
            load_encoder(definition).encode(batch["text"]).appended(eos_id)
        )
        if sum(len(chunk.values) for chunk in token_ids) >= tokens_per_file:
            yield TokenFile.of(pa.concat_arrays(doc_ids), Ragged.stack(token_ids))
            doc_ids, token_ids = [], []
    if token_ids:
        yield TokenFile.of(pa.concat_arrays(doc_ids), Ragged.stack(token_ids))


class TokenCorpus:
    """Reader for a corpus written by ``write_tokens``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Location(spark, folder).qualified()
        self.index = spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, global ``start``, ``n_tokens`` and binary ``ids`` per document."""
        folder = self.folder

        def read_files(batches: Batches) -> Batches:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                file = map_arrays(TokenFile, f"{folder}/{entry['file']}")
                for doc_slice in slice_by_size(np.diff(file.offsets), _TOKENS_PER_READ):
                    offsets = file.offsets[doc_slice.start : doc_slice.stop + 1]
                    tokens = file.tokens.between(int(offsets[0]), int(offsets[-1]))
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(
                                file.doc_ids[doc_slice], mask=file.lacks_id[doc_slice]
                            ),
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": Ragged(tokens, offsets - offsets[0])
                            .to_binary()
                            .cast(pa.binary()),
                        }
                    )

        files = self.index.repartitionByRange(shuffle_partitions(self.index), "start")
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(files, read_files, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each row's ``position``, or null if it is out of range."""
        folder = self.folder

        def read_tokens(batches: Batches) -> Batches:
            for batch in batches:
                runs = pc.run_end_encode(batch["file"])
                ends = runs.run_ends.to_pylist()
                for file_name, start, end in zip(
                    runs.values.to_pylist(), [0, *ends], ends
                ):
                    rows = batch[start:end]
                    if file_name is None:
                        token_ids = pa.nulls(len(rows), pa.int64())
                    else:
                        file = map_arrays(TokenFile, f"{folder}/{file_name}")
                        token_ids = file.tokens[rows["place"].to_numpy()]
                    yield pa.record_batch(
                        {"position": rows["position"], "token_id": token_ids}
                    )

        # Range-join positions to files, using bins of 2**20 tokens as the join key.
        position = col("position")
        end = col("start") + col("n_tokens")
        bin_ids = sequence(shiftright("start", 20), shiftright(end - 1, 20))
        files_by_bin = (
            self.index.withColumn("stretch", explode(bin_ids))
            .groupBy("stretch")
            .agg(collect_list(struct("file", "start", end.alias("end"))).alias("files"))
        )
        requested = positions.select(position.cast("bigint"))
        requested = requested.withColumn("stretch", shiftright(position, 20))
        entry = get(
            F.filter("files", lambda f: position.between(f.start, f.end - 1)), 0
        )
        joined = lookup_join(
            requested, stage(files_by_bin), ["stretch"], "left"
        ).select(
            position,
            entry["file"].alias("file"),
            (position - entry["start"]).alias("place"),
        )
        by_file = joined.hint("rebalance", "file").sortWithinPartitions("file")
        return map_batches(by_file, read_tokens, "position bigint, token_id bigint")
