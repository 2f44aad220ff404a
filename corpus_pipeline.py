"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory.
The three filter stages preserve all input columns and return empty output for empty input. Null
and empty texts are dropped in stage 1 and duplicate rows in stage 3. Long texts are not truncated,
and null ids get no special handling. Documents exactly at a cutoff or threshold are kept,
deduplication keeps the smallest id, and packing breaks ties between equal-length chunks by id
hash. See each operator's docstring for how it handles these edge cases when used standalone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.llm import packing, queries
from starsift.llm.quality_rules import QualityRules
from starsift.llm.simhash import SimHash
from starsift.operators.scaling import spread
from starsift.sources.scratch import ScratchTable

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Use smaller tokenizer batches than usual, since writing all token ids is heavy on executor memory.
_ENCODING_BATCH_BYTES = 3 << 20


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents and those outside the certified per-language cutoffs."""
    return QualityRules().keep(
        spread(docs), queries.read_corpus_table(spark, sf_dir, "labels")
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as more likely low quality than high quality.

    The model is trained on the unfiltered table because the rules remove most negative examples.
    """
    return queries.quality_model(spark, sf_dir).keep(spread(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return SimHash(shingle_words=3, max_distance=3).deduplicate(spread(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and training sequence position."""
    chunks_df = queries.checksummed_pieces(spread(docs), _ENCODING_BATCH_BYTES)
    packed_df = packing.pack(chunks_df, queries.SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous_table = None
    for _, apply_stage in STAGES:
        stage_table = ScratchTable(apply_stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.release()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
