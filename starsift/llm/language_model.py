"""A smoothed n-gram language model over a full corpus, stored as sharded Elias-Fano tries.

The model is unpruned, so it grows with the corpus and is never loaded onto a single machine.
N-grams are shuffled to their shard in packed blocks: with counts for training, and again for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, when

from starsift.llm import ngram_shards
from starsift.llm.arrays.files import make_folder, map_arrays, write_arrays
from starsift.llm.arrays.ngram_trie import NGramTrie
from starsift.llm.arrays.ragged import Ragged, distinct, lengths_to_offsets, run_starts
from starsift.llm.grouping import most_frequent
from starsift.llm.ngram_shards import SCORE_STATS_DTYPE, ModelHeader, Smoothing
from starsift.llm.ngrams import (
    END,
    FIRST_WORD_CODE,
    HOT_TRIE,
    NO_WORD,
    ShardRouting,
    build_ngrams,
    pad_suffixes,
    tokenize_texts,
)
from starsift.llm.tasks import (
    SHUFFLE_CLEANUP_CONF,
    SLICE_BYTES,
    Batches,
    map_batches,
    split_text_batches,
    sanitize_text,
)
from starsift.operators.scaling import shuffle_partitions
from starsift.session import defaulting_to
from starsift.sources.filesystem import Location
from starsift.sources.scratch import ScratchTable

# Approximate number of training tokens a task builds into one trie.
TOKENS_PER_SHARD = 800_000
# Maximum number of words given short codes, and of hot suffixes spread across shards.
SHORT_CODES = 1 << 19
MAX_HOT_SUFFIXES = 1 << 18

# A suffix is hot if it would fill more than this fraction of a shard.
_HOT_SUFFIX_FRACTION = 1 / 16
# Minimum count within a batch for a multi-word suffix to be a hot suffix candidate.
_RECURRENCE_THRESHOLD = 16
# Approximate number of tokens sampled per shard to estimate its size.
_SAMPLE_TOKENS = 10_000
_TRIES_PER_FOLDER = 4096
_HEADER_FILE = "model.header"
_QUERY_BATCH_BYTES = 3 << 20
_NO_ID = -(1 << 63)


def train_model(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    tokens_per_shard: int = TOKENS_PER_SHARD,
    short_codes: int = SHORT_CODES,
) -> LanguageModel:
    """Count every n-gram in the corpus and write the model to a new ``folder``.

    Reads only ``text`` and does not deduplicate rows. Null or empty text yields only the end token.
    A model trained on an empty corpus assigns probability 1 to every text. ``tokens_per_shard`` and
    ``short_codes`` control the file layout and do not affect scores.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    spark = documents.sparkSession
    target = Location(documents.sparkSession, folder)
    if target.has_data():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    folder = target.qualified()
    texts_df = documents.select(sanitize_text("text").alias("text"))

    with defaulting_to(spark, SHUFFLE_CLEANUP_CONF):
        with ScratchTable(_count_suffixes(texts_df, order)) as suffix_counts_df:
            header = _plan_model(
                suffix_counts_df, order, smoothing, tokens_per_shard, short_codes
            )
        header = _split_skewed_shards(texts_df, header, tokens_per_shard)
        _write_tries(texts_df, header, folder)
    write_arrays(header, f"{folder}/{_HEADER_FILE}")
    return LanguageModel(spark, folder)


def _count_suffixes(texts_df: DataFrame, order: int) -> DataFrame:
    """Return exact word counts and lower-bound counts for frequent multi-word suffixes.

    Words are stored as hashes, with the last word in ``word_0``. The lower bounds are only used to
    detect hot suffixes.
    """
    word_cols = [f"word_{offset}" for offset in range(order - 1)]

    def count_batch_suffixes(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, 3 * SLICE_BYTES):
            codes, tokens = tokenize_texts(batch["text"])
            ngrams = build_ngrams(tokens, len(codes) - 1, len(word_cols))
            suffix_ids = tokens.values
            for length in range(1, order):
                if length > 1:
                    _, suffix_ids = distinct(
                        suffix_ids.astype(np.int64) * len(codes) + ngrams[:, length - 1]
                    )
                counts = np.bincount(suffix_ids)
                row_by_suffix = np.empty(len(counts), np.int32)
                row_by_suffix[suffix_ids] = np.arange(len(suffix_ids))
                selected_ids = np.flatnonzero(
                    counts >= (_RECURRENCE_THRESHOLD if length > 1 else 1)
                )
                suffixes = pad_suffixes(
                    codes[ngrams[row_by_suffix[selected_ids], :length]], len(word_cols)
                )
                yield pa.record_batch(
                    [*suffixes.T, counts[selected_ids]], names=[*word_cols, "count"]
                )

    schema = ", ".join(f"{name} bigint" for name in [*word_cols, "count"])
    totals_df = (
        map_batches(texts_df, count_batch_suffixes, schema)
        .groupBy(*word_cols)
        .agg(F.sum("count").alias("count"))
    )
    return totals_df.withColumn(
        "length", sum((col(name) != NO_WORD).cast("int") for name in word_cols)
    )


def _plan_model(
    suffix_counts_df: DataFrame,
    order: int,
    smoothing: Smoothing,
    tokens_per_shard: int,
    short_codes: int,
) -> ModelHeader:
    """Choose the shard count, assign short codes to frequent words and identify hot suffixes."""
    count_col = col("count")
    is_end = col("word_0") == END
    vocabulary_df = suffix_counts_df.filter("length = 1").select("word_0", "count")
    totals_df = vocabulary_df.agg(
        count("*"), F.sum(count_col), F.sum(when(is_end, count_col))
    )
    n_distinct, n_tokens, n_texts = totals_df.fillna(0).first()
    # Use one shard per core even for a small corpus, provided each shard has enough tokens.
    n_cores = suffix_counts_df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        n_tokens // tokens_per_shard + 1,
        min(n_cores, 16 * n_tokens // tokens_per_shard),
    )

    frequent_words = (
        most_frequent(vocabulary_df.filter(~is_end), short_codes)
        .toArrow()
        .sort_by("word_0")
    )
    counts = frequent_words["count"].to_numpy()
    frequency_order = np.argsort(-counts, kind="stable")
    sentinel = np.iinfo(np.int64).max
    routing = ShardRouting(
        first_trie=np.arange(n_shards + 1),
        frequent_hashes=np.append(frequent_words["word_0"].to_numpy(), sentinel),
        frequent_codes=np.append(
            FIRST_WORD_CODE + np.argsort(frequency_order), sentinel
        ),
        count_of_code=np.append([0, n_texts, n_texts], counts[frequency_order]),
        hot=[],
    )

    hot_candidates_df = suffix_counts_df.filter(
        count_col > _HOT_SUFFIX_FRACTION * n_tokens / n_shards
    )
    hot_suffixes = most_frequent(hot_candidates_df, MAX_HOT_SUFFIXES).toArrow()
    hashes = np.column_stack(
        [column.to_numpy() for column in hot_suffixes.columns[: order - 1]]
    )
    hashes_by_length = [
        hashes[hot_suffixes["length"].to_numpy() == n, :n].ravel()
        for n in range(1, order)
    ]
    routing = replace(
        routing, hot=[routing.codes_for(suffixes) for suffixes in hashes_by_length]
    )
    return ModelHeader(order, smoothing, n_tokens, n_distinct, routing)


def _count_ngram_blocks(
    texts_df: DataFrame, header: Broadcast[ModelHeader]
) -> DataFrame:
    def count_ngrams(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            yield ngram_shards.build_count_blocks(batch["text"], header.value)

    return map_batches(
        texts_df, count_ngrams, "trie int, n_grams bigint, grams binary, counts binary"
    )


def _split_skewed_shards(
    texts_df: DataFrame, header: ModelHeader, tokens_per_shard: int
) -> ModelHeader:
    """Allocate extra tries to shards skewed by suffixes that are not marked as hot.

    Sampling only affects the file layout, not the scores.
    """
    sample_fraction = min(_SAMPLE_TOKENS / tokens_per_shard, 1.0)
    broadcast_header = texts_df.sparkSession.sparkContext.broadcast(header)
    required_tries = (
        F.round(F.sum("n_grams") / sample_fraction / tokens_per_shard)
        .cast("bigint")
        .alias("tries")
    )
    sizes_df = (
        _count_ngram_blocks(texts_df.sample(sample_fraction, seed=0), broadcast_header)
        .groupBy("trie")
        .agg(required_tries)
    )
    skewed_shards, trie_counts = sizes_df.filter("tries > 1").toArrow().columns
    n_tries = np.ones(header.routing.n_shards, np.int64)
    n_tries[skewed_shards.to_numpy()] = trie_counts.to_numpy()
    return replace(
        header, routing=replace(header.routing, first_trie=lengths_to_offsets(n_tries))
    )


def _write_tries(texts_df: DataFrame, header: ModelHeader, folder: str) -> None:
    spark = texts_df.sparkSession
    broadcast_header = spark.sparkContext.broadcast(header)

    def compute_partial_counts(blocks: pa.Table) -> pa.Table:
        keys, counts = ngram_shards.get_partial_counts(blocks, broadcast_header.value)
        trie_ids = pa.repeat(blocks["trie"][0], len(keys))
        return pa.table({"trie": trie_ids, "key": keys, "count": counts})

    def write_trie(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        path = _trie_path(folder, blocks["trie"][0].as_py())
        make_folder(path.rpartition("/")[0])
        write_arrays(
            ngram_shards.build_trie(blocks, totals, broadcast_header.value), path
        )
        return blocks.select(["trie"])[:1]

    # Add an empty block per trie so that tries with no n-grams still get a file.
    trie_ids_df = spark.range(HOT_TRIE, int(header.routing.first_trie[-1]))
    blocks_df = _count_ngram_blocks(texts_df, broadcast_header).union(
        trie_ids_df.selectExpr("int(id)", "0L", "X''", "X''")
    )
    # Both consumers of blocks_df reuse the same shuffle. A key has one row per trie containing it.
    partial_counts_df = blocks_df.groupBy("trie").applyInArrow(
        compute_partial_counts, "trie int, key bigint, count bigint"
    )
    totals_df = partial_counts_df.withColumn(
        "count", F.sum("count").over(Window.partitionBy("key"))
    )
    cogrouped = blocks_df.groupBy("trie").cogroup(
        totals_df.filter("count > 1").groupBy("trie")
    )
    cogrouped.applyInArrow(write_trie, "trie int").write.format("noop").mode(
        "append"
    ).save()


def _trie_path(folder: str, trie: int) -> str:
    if trie == HOT_TRIE:
        return f"{folder}/hot.trie"
    return f"{folder}/{trie // _TRIES_PER_FOLDER:05d}/{trie:09d}.trie"


class LanguageModel:
    """Scores texts with the model that ``train_model`` wrote to ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder).qualified()
        self.header = map_arrays(ModelHeader, f"{self._folder}/{_HEADER_FILE}")

    def score(self, documents: DataFrame) -> DataFrame:
        """Return token counts (``n_tokens``, ``n_known``) and log10 probabilities per ``doc_id``.

        ``score`` is the log10 probability of the text under the full model, and ``base_score`` uses
        only the unigram distribution. Reads only ``doc_id`` and ``text``. Null or empty text yields
        only the end token. Rows with the same id, including a null id, are summed as one document.
        Empty input yields empty output.
        """
        folder = self._folder
        n_partitions = shuffle_partitions(documents)

        def build_queries(batches: Batches) -> Batches:
            header = map_arrays(ModelHeader, f"{folder}/{_HEADER_FILE}")
            return (
                ngram_shards.build_query_blocks(batch, header)
                for batch in split_text_batches(batches)
            )

        def score_queries(batches: Batches) -> Batches:
            header = map_arrays(ModelHeader, f"{folder}/{_HEADER_FILE}")
            hot_trie = map_arrays(NGramTrie, _trie_path(folder, HOT_TRIE))

            def load_tries(shard: int) -> list[NGramTrie]:
                trie_ids = header.routing.tries_of(shard)
                return [
                    *(
                        map_arrays(NGramTrie, _trie_path(folder, trie_id))
                        for trie_id in trie_ids
                    ),
                    hot_trie,
                ]

            partial_stats = (
                ngram_shards.score_query_blocks(blocks, load_tries(shard), header)
                for shard, blocks in _group_by_shard(batches)
            )
            return (
                ngram_shards.build_stats_blocks(stats, n_partitions)
                for stats in ngram_shards.aggregate_score_stats(partial_stats)
            )

        def aggregate_stats(batches: Batches) -> Batches:
            partial_stats = (
                Ragged.of_bytes(batch["figures"], SCORE_STATS_DTYPE).values
                for batch in batches
            )
            for stats in ngram_shards.aggregate_score_stats(partial_stats):
                yield pa.record_batch(
                    {name: stats[name] for name in SCORE_STATS_DTYPE.names}
                )

        doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NO_ID))
        texts_df = documents.select(
            doc_id.alias("doc_id"), sanitize_text("text").alias("text")
        )
        queries_df = map_batches(
            texts_df, build_queries, "shard int, grams binary, doc_ids binary"
        )
        # Multiple tasks can memory-map the same shard, so Spark can safely split skewed partitions.
        rebalanced_df = queries_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard"
        )
        # A document gets partial scores from nearly every shard, so shuffle these as blocks too.
        stats_blocks_df = map_batches(
            rebalanced_df, score_queries, "group int, figures binary"
        )
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
        partial_stats_df = map_batches(
            stats_blocks_df.repartitionById(n_partitions, col("group")),
            aggregate_stats,
            schema,
        )
        totals_df = (
            partial_stats_df.groupBy("doc_id")
            .sum(*partial_stats_df.columns[1:])
            .toDF(*partial_stats_df.columns)
        )
        return totals_df.withColumn("doc_id", nullif("doc_id", lit(_NO_ID)))


def _group_by_shard(batches: Batches) -> Iterator[tuple[int, pa.Table]]:
    """Regroup blocks into single-shard tables of bounded size. Input must be sorted by shard."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = Ragged.of_bytes(batch["grams"]).offsets[:-1] // (
                _QUERY_BATCH_BYTES // 8
            )
            starts = np.flatnonzero(
                run_starts(batch["shard"].to_numpy()) | run_starts(chunk_ids)
            )
            yield from (
                batch[start:end]
                for start, end in zip(starts, [*starts[1:], len(batch)])
            )

    for shard, chunks in groupby(
        split_batches(), lambda chunk: chunk["shard"][0].as_py()
    ):
        buffer = []
        for chunk in chunks:
            buffer.append(chunk)
            if sum(blocks["grams"].nbytes for blocks in buffer) >= _QUERY_BATCH_BYTES:
                yield shard, pa.Table.from_batches(buffer)
                buffer = []
        if buffer:
            yield shard, pa.Table.from_batches(buffer)
