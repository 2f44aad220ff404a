"""Estimate each word's effect on a review's star rating with ridge regression."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
)

from starsift.functions.arrays import nested_literal
from starsift.functions.text import extract_alpha_tokens
from starsift.operators.dictionaries import WordTable
from starsift.operators.ranking import number_rows
from starsift.operators.scaling import BROADCAST_BYTES, lookup_join, spread
from starsift.session import run_in_parallel
from starsift.sources.scratch import ScratchTable, stage

# The solver stops once the loss is guaranteed to be within this fraction of its minimum.
LOSS_TOLERANCE = 0.001
# Number of most frequent words that the preconditioner solves jointly. This affects how many
# iterations are needed, but not the accuracy of the result.
PRECONDITIONER_BLOCK_SIZE = 1_500
# Up to this vocabulary size, each iteration broadcasts a double per word. Above it, a join is used.
MAX_BROADCAST_WORDS = BROADCAST_BYTES // 8


def learn_valences(
    scored: DataFrame,
    lexicon_words: DataFrame,
    min_reviews: int = 10,
    penalty: float = 10.0,
) -> DataFrame:
    """Estimate the ``valence``, in stars, of each word found in at least ``min_reviews`` reviews.

    A review's rating is modelled as the global mean plus the valences of its distinct words, in any
    script. The fit minimises the squared error plus ``penalty`` times the sum of squared valences.
    This L2 penalty keeps rare words from absorbing the effect of co-occurring words.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive")
    rated = scored.filter(isnotnull("review_text") & col("rating").between(1, 5))
    word_set = sort_array(array_distinct(extract_alpha_tokens("review_text")))
    # A single string is much smaller to shuffle than an array of short strings.
    packed = array_join(word_set, " ")
    unpacked = array_remove(split("words", " "), "")
    reviews = (
        spread(rated).select("review_id", "rating", packed.alias("words")).distinct()
    )
    # Aggregate reviews with the same words into one example: their mean rating, weighted by count.
    examples = stage(
        reviews.groupBy("words")
        .agg(count("*").alias("weight"), F.sum("rating").alias("stars"))
        .withColumns({"words": unpacked, "example": monotonically_increasing_id()})
    )
    mean_rating = examples.agg(F.sum("stars") / F.sum("weight")).first()[0]
    examples = examples.withColumn(
        "label", col("stars") / col("weight") - mean_rating
    ).drop("stars")

    counts = (
        examples.withColumn("word", explode("words"))
        .groupBy("word")
        .agg(
            F.sum("weight").alias("review_count"),
            expr("sum(weight * label)").alias("residual"),
        )
    )
    vocabulary = number_rows(
        counts.filter(col("review_count") >= min_reviews), ["word"], "number"
    )
    lexicon_flags = lexicon_words.select(
        col("token").alias("word"), lit(True).alias("known")
    )
    return lookup_join(
        _solve_conjugate_gradient(examples, vocabulary, penalty),
        lexicon_flags,
        ["word"],
        "left",
    ).select("word", "review_count", isnotnull("known").alias("in_lexicon"), "valence")


def _solve_conjugate_gradient(
    examples: DataFrame, vocabulary: DataFrame, penalty: float
) -> DataFrame:
    """Run preconditioned conjugate gradient, storing each vector as a column of the word table.

    Frequent words often co-occur, which makes the problem ill-conditioned. The preconditioner
    therefore solves a block of them exactly, and uses diagonal scaling for the rarer words.
    """
    top_words = vocabulary.orderBy(desc("review_count"), "word").limit(
        PRECONDITIONER_BLOCK_SIZE
    )
    block_words = nested_literal(
        [row.word for row in top_words.collect()], "array<string>"
    )
    slots = examples.sparkSession.tvf.posexplode(block_words).toDF("slot", "word")
    matvec, block_inverse, (loss,) = run_in_parallel(
        examples.sparkSession,
        lambda: _make_matvec(examples, vocabulary),
        lambda: _invert_normal_block(examples, slots, penalty),
        lambda: examples.agg(_sum_or_zero(col("weight") * col("label") ** 2)).first(),
    )

    residual = col("residual")
    direction = col("direction")
    # In standard notation, z is the preconditioned residual and rho is dot(residual, z).
    diagonal_z = when(isnull("slot"), residual / (col("review_count") + penalty))
    block_entries = collect_list(when(isnotnull("slot"), struct("slot", residual)))
    state = vocabulary.join(broadcast(slots), "word", "left")
    state = state.withColumns({"valence": lit(0.0), "direction": lit(0.0)})
    prev_rho, prev_table = 1.0, None
    while True:
        block_residuals, rho, residual_sq_norm = state.agg(
            sort_array(block_entries)["residual"],
            _sum_or_zero(residual * diagonal_z),
            _sum_or_zero(residual**2),
        ).first()
        # By strong convexity, the loss exceeds its minimum by at most residual_sq_norm / penalty.
        if residual_sq_norm / penalty <= LOSS_TOLERANCE * (
            loss - residual_sq_norm / penalty
        ):
            return state

        block_z = block_inverse @ block_residuals
        rho += float(block_z @ block_residuals)
        z = coalesce(
            diagonal_z, get(nested_literal(block_z.tolist(), "array<double>"), "slot")
        )
        with_direction = state.withColumn("direction", z + rho / prev_rho * direction)
        table = ScratchTable(matvec(with_direction))
        if prev_table:
            prev_table.release()

        hessian_product = col("pull") + penalty * direction
        step_size = (
            rho / table.rows.agg(_sum_or_zero(direction * hessian_product)).first()[0]
        )
        state = table.rows.withColumns(
            {
                "valence": col("valence") + step_size * direction,
                "residual": residual - step_size * hessian_product,
            }
        ).drop("pull")
        loss = loss - step_size * rho
        prev_rho = rho
        prev_table = table


def _make_matvec(
    examples: DataFrame, vocabulary: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds ``pull = X.T @ W @ X @ direction`` to the word table.

    ``X`` is the binary example-by-word matrix and ``W`` is the diagonal matrix of example
    weights.
    """
    if vocabulary.count() > MAX_BROADCAST_WORDS:
        return partial(_matvec_by_join, examples)
    vocabulary_bc = examples.sparkSession.sparkContext.broadcast(
        _collect_ordered_column(vocabulary, "word")
    )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices = pc.index_in(batch["words"].values, vocabulary_bc.value)
            index_lists = pa.ListArray.from_arrays(batch["words"].offsets, word_indices)
            yield pa.record_batch({"weight": batch["weight"], "places": index_lists})

    encoded = examples["weight", "words"].mapInArrow(
        encode_words, "weight bigint, places array<int>"
    )
    encoded_in_vocab = encoded.withColumn("places", array_compact("places"))
    return partial(_matvec_by_broadcast, stage(encoded_in_vocab))


def _matvec_by_broadcast(examples: DataFrame, words: DataFrame) -> DataFrame:
    """Compute the product without shuffling examples; each task emits one partial sum per word."""
    directions_bc = words.sparkSession.sparkContext.broadcast(
        _collect_ordered_column(words, "direction").to_numpy()
    )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        directions = directions_bc.value
        totals = np.zeros(len(directions_bc.value))
        for batch in batches:
            word_indices = batch["places"].flatten().to_numpy()
            row_indices = pc.list_parent_indices(batch["places"]).to_numpy()
            weights = batch["weight"].to_numpy()
            row_products = weights * np.bincount(
                row_indices, directions[word_indices], len(batch)
            )
            totals += np.bincount(word_indices, row_products[row_indices], len(totals))
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"number": nonzero_indices + 1, "pull": totals[nonzero_indices]}
        )

    partial_sums = examples.mapInArrow(multiply_partition, "number bigint, pull double")
    product = partial_sums.groupBy("number").agg(F.sum("pull").alias("pull"))
    return words.join(product, "number", "left").withColumn("pull", zeroifnull("pull"))


def _matvec_by_join(examples: DataFrame, words: DataFrame) -> DataFrame:
    occurrences = examples.select("example", "weight", explode("words").alias("word"))
    row_products = lookup_join(occurrences, words.select("word", "direction"), ["word"])
    row_products = row_products.groupBy("example").agg(
        expr("sum(weight * direction)").alias("shift")
    )
    contributions = examples.join(row_products, "example").select(
        explode("words").alias("word"), "shift"
    )
    return words.join(
        contributions.groupBy("word").agg(F.sum("shift").alias("pull")), "word"
    )


def _collect_ordered_column(words: DataFrame, column: str) -> pa.Array:
    return (
        words.select("number", column)
        .toArrow()
        .sort_by("number")[column]
        .combine_chunks()
    )


def _sum_or_zero(term: Column) -> Column:
    return zeroifnull(F.sum(term))


def _invert_normal_block(
    examples: DataFrame, slots: DataFrame, penalty: float
) -> np.ndarray:
    """Invert the block of the normal-equations matrix for the words that have a ``slot``."""
    slot_lookup = WordTable(slots.withColumnRenamed("word", "token"), "slot")
    annotated = slot_lookup.describe(spread(examples), col("words"), "found")
    example_slots = annotated.select(
        "weight", sort_array(array_compact("found.facts")).alias("slots")
    )
    cooccurrences = (
        example_slots.select("*", posexplode_outer("slots").alias("place", "row"))
        .select(
            "weight",
            "row",
            explode(F.slice("slots", 1, col("place") + 1)).alias("column"),
        )
        .groupBy("row", "column")
        .sum("weight")
    )
    rows, columns, weights = (
        column.to_numpy() for column in cooccurrences.toArrow().columns
    )
    matrix = penalty * np.eye(rows.max(initial=-1) + 1)
    matrix[rows, columns] += weights
    matrix[columns, rows] = matrix[rows, columns]
    return np.linalg.inv(matrix)
