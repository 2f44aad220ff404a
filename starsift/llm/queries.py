"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). Tokenizer files are loaded
from the directory given by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    shiftright,
)

from starsift.functions.arrays import nested_literal
from starsift.llm import packing
from starsift.llm.byte_bpe import ENCODING_BATCH_BYTES
from starsift.llm.centroids import BoundedKMeans
from starsift.llm.cutting_stock import CuttingStockPacker
from starsift.llm.embedding_dedup import LSHDeduplicator
from starsift.llm.html_extraction import TagRatios
from starsift.llm.language_model import train_model
from starsift.llm.quality_classifier import QualityModel, train_classifier
from starsift.llm.quality_rules import QualityRules
from starsift.llm.simhash import SimHash
from starsift.llm.spelling import SpellingVariants
from starsift.llm.token_counts import count_tokens
from starsift.llm.token_files import write_tokens
from starsift.llm.word_bpe import compile_lexicon, word_encoder
from starsift.operators.scaling import spread
from starsift.sources.scratch import create_scratch_folder
from starsift.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

CONTEXT_LIMIT = 4096
SEQUENCE_TOKENS = 1024
FILE_END_ID = 0
SEQUENCE_END_ID = 2
LONG_SEQUENCE_TOKENS = 2048
LONG_SEQUENCE_END_ID = 1


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_corpus_table(spark, folder, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by CRC32 so other tools can reproduce it. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 90% of the corpus."""
    documents = _read_documents(spark, folder)
    is_held_out = _in_fold(0, 10)
    model = train_model(
        documents.filter(~is_held_out), create_scratch_folder(spark, "language-model")
    )
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.header.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        (col("score") / col("n_tokens")).alias("score_per_token"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors connected by cosine similarity >= 0.9 and pick one to keep per group."""
    return LSHDeduplicator(threshold=0.9).deduplicate(
        read_corpus_table(spark, folder, "embeddings")
    )


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and return each document's position and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    documents = read_corpus_table(spark, folder, "documents")
    stored = write_tokens(
        documents, output_dir, BYTE_TOKENIZER, FILE_END_ID
    ).documents()
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context limit."""
    return count_tokens(_read_documents(spark, folder), PIECE_MODEL, CONTEXT_LIMIT)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it passes its language's thresholds."""
    labels = read_corpus_table(spark, folder, "labels")
    return QualityRules().judge(_read_documents(spark, folder), labels)


def checksummed_pieces(
    documents: DataFrame, batch_bytes: int = ENCODING_BATCH_BYTES
) -> DataFrame:
    """Chunk documents to fit training sequences, with token ids and a checksum per chunk."""
    chunks = packing.chunk_documents(
        documents, BYTE_TOKENIZER, SEQUENCE_END_ID, SEQUENCE_TOKENS, batch_bytes
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing.pack(
        checksummed_pieces(_read_documents(spark, folder)).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components = SimHash().components(_read_documents(spark, folder))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on two thirds of the labels."""
    labels = read_corpus_table(spark, folder, "labels").filter(~_in_fold(1, 3))
    return train_classifier(
        read_corpus_table(spark, folder, "documents"), labels, ["n_chars"]
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, and flag held-out documents."""
    documents = _read_documents(spark, folder)
    score = quality_model(spark, folder).score(documents)
    scored = documents.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return TagRatios().extract_pages(spread(read_corpus_table(spark, folder, "pages")))


def word_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    documents = _read_documents(spark, folder)
    codec = compile_lexicon(
        documents, WORD_TOKENIZER, create_scratch_folder(spark, "lexicon")
    )
    return documents.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        shiftright(octet_length("coded.ids").cast("bigint"), 2).alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each recurring word to a more common spelling one edit away and to that chain's root."""
    variants = SpellingVariants()
    return variants.group(variants.occurrences(_read_documents(spark, folder)))


def pattern_packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in long sequences packed by cutting-stock patterns."""
    packer = CuttingStockPacker(LONG_SEQUENCE_TOKENS, LONG_SEQUENCE_END_ID)
    chunks = packer.pack(_read_documents(spark, folder), word_encoder(WORD_TOKENIZER))
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vector to one of 16 clusters, and include inertia and a centroid digest."""
    result = BoundedKMeans(dimensions=64).fit(
        read_corpus_table(spark, folder, "embeddings")
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in result.centroids
    ]
    return result.members.select(
        "vec_id",
        "cluster",
        "distance",
        get(nested_literal(result.inertias, "array<bigint>"), "cluster").alias(
            "cluster_inertia"
        ),
        lit(sum(result.inertias)).cast("bigint").alias("inertia"),
        get(nested_literal(digests, "array<string>"), "cluster").alias(
            "centroid_sha256"
        ),
    )
