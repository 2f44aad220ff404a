"""Spelling variant detection by neighbourhood generation over a reduced alphabet (Boytsov, 2011).

A word has about ``2 * length * alphabet_size`` neighbours at edit distance 1, so letters are first
hashed to a few symbols. Words one edit apart reduce to strings at most one edit apart, and a
reduced word's full neighbourhood is small enough to generate. The neighbourhood is joined to the
reduced vocabulary, and the candidate pairs are verified against their original spellings.

Reduced words are keyed by a polynomial hash from which each neighbour's hash is derived in constant
time, so the cost per letter does not grow with word length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    bit_or,
    char_length,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    left,
    levenshtein,
    lit,
    log2,
    lower,
    octet_length,
    overlay,
    pmod,
    right,
    sequence,
    shiftright,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.functions.text import find_all
from starsift.llm.arrays.ragged import Ragged, lengths_to_offsets, concat_ranges
from starsift.llm.arrays.words import mix64
from starsift.llm.tasks import (
    Batches,
    batched_arrow_column,
    map_batches,
    slice_by_size,
    sanitize_text,
)
from starsift.operators.scaling import BROADCAST_BYTES, lookup_join
from starsift.sources.scratch import ScratchTable, stage

_HASH_BASE = 0xD1342543DE82EF95
_LETTERS_PER_BATCH = 1 << 16
_SHORT_WORD_BYTES = 64
# The six key bits at each of these offsets select one bit to set in the key's Bloom filter cell.
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)
_KEYS_PER_CELL = 3


@dataclass(frozen=True)
class SpellingVariants:
    """Groups the words of a corpus under their more common spellings.

    Words are ASCII-lowercased runs of ``letters`` (a regex character class) with at least
    ``min_length`` code points and ``min_count`` occurrences. Two words are neighbours if they
    differ by exactly one inserted, deleted or substituted code point.

    ``symbols`` is the size of the reduced alphabet. A reduced word shared by more than ``crowd``
    words is a hot key and is split to avoid comparing all pairs. Neither setting affects the result.
    """

    letters: str = r"A-Za-zÀ-ÿ"
    min_length: int = 5
    min_count: int = 3
    dominance: float = 2
    symbols: int = 8
    crowd: int = 64

    def __post_init__(self) -> None:
        if self.dominance <= 1 or self.min_length < 1 or not 0 < self.symbols < 256:
            raise ValueError(
                "Give a dominance above 1, a positive length and 1 to 255 symbols"
            )

    def occurrences(self, documents: DataFrame) -> DataFrame:
        """Return a ``doc_id`` and ``word`` row for every run of at least ``min_length`` letters.

        Only ``doc_id`` and ``text`` are read, and texts are scanned in full. A null or empty text
        has no words, and duplicate rows are counted separately.
        """
        matches = find_all(
            sanitize_text("text"), f"[{self.letters}]{{{self.min_length},}}"
        )
        lowercased = translate("word", ascii_uppercase, ascii_lowercase)
        is_ascii = char_length("word") == octet_length("word")
        return documents.select("doc_id", explode(matches).alias("word")).withColumn(
            "word", when(is_ascii, lower("word")).otherwise(lowercased)
        )

    def group(self, occurrences: DataFrame) -> DataFrame:
        """Return ``form``, ``root``, count ``n``, ``n_near`` and ``form_n`` per distinct ``word``.

        ``form`` is the word's most frequent neighbour (ties broken by code-point order) if it occurs
        at least ``dominance`` times as often, and null otherwise. ``root`` is the end of the chain
        of forms. Only ``word`` is read, null words are ignored, and empty input gives empty output.
        """
        eligible = occurrences.filter(char_length("word") >= self.min_length)
        counts = eligible.groupBy("word").agg(count("*").alias("n"))
        words = counts.filter(col("n") >= self.min_count).withColumn(
            "coded", self._reduced()
        )

        with ScratchTable(words.select("word", "n", "coded.*")) as vocabulary:
            top_neighbour = F.min(
                struct((-col("other_n")).alias("rank"), "other", "other_n")
            )
            neighbour_stats = (
                self._near_pairs(vocabulary)
                .groupBy("word")
                .agg(count("*").alias("n_near"), top_neighbour.alias("rival"))
            )
            form = when(col("rival.other_n") >= self.dominance * col("n"), col("rival"))
            with_forms = stage(
                vocabulary.join(neighbour_stats, "word", "left").select(
                    "word",
                    form["other"].alias("form"),
                    "n",
                    zeroifnull("n_near").alias("n_near"),
                    form["other_n"].alias("form_n"),
                )
            )
        root = coalesce("root", "word").alias("root")
        with_roots = with_forms.join(_resolve_roots(with_forms), "word", "left")
        return with_roots.select("word", "form", root, "n", "n_near", "form_n")

    def _reduced(self) -> Column:
        """Return a struct of the word's ``reduced`` spelling (1-based symbols) and hash ``key``."""

        def reduce_words(words: pa.Array) -> pa.Array:
            text = Ragged.of_bytes(words).values.tobytes().decode()
            symbols = np.frombuffer(text.encode("utf-32-le"), "<u4") % self.symbols + 1
            reduced = Ragged(
                symbols.astype(np.uint8), lengths_to_offsets(pc.utf8_length(words))
            )
            columns = reduced.to_binary().cast(pa.binary()), pa.array(
                Neighbourhoods(reduced).keys
            )
            return pa.StructArray.from_arrays(columns, ["reduced", "key"])

        return batched_arrow_column(
            reduce_words, "struct<reduced:binary,key:bigint>", col("word")
        )

    def _reduced_neighbours(self, vocabulary: DataFrame) -> DataFrame:
        """Pair each reduced word (``source``) with its own ``key`` and those of its neighbours.

        Almost no neighbours are real words, so a bounded-size Bloom filter prunes them before the
        shuffle.
        """
        bloom_filter = vocabulary.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(vocabulary)
        )

        def generate_neighbours(batches: Batches) -> Batches:
            for batch in batches:
                for chunk in slice_by_size(
                    Ragged.of_bytes(batch["reduced"]).lengths, _LETTERS_PER_BATCH
                ):
                    neighbourhoods = Neighbourhoods(
                        Ragged.of_bytes(batch["reduced"][chunk])
                    )
                    source = batch["source"][chunk].to_numpy()[neighbourhoods.rows]
                    matches = []
                    for keys in neighbourhoods.edited_keys(self.symbols):
                        is_hit = _might_contain(bloom_filter.value, keys)
                        matches.append(
                            pa.table({"source": source[is_hit], "key": keys[is_hit]})
                        )
                    pairs = pa.concat_tables(matches).group_by(
                        ["source", "key"], use_threads=False
                    )
                    yield from pairs.aggregate([]).to_batches()

        reduced = vocabulary.select(
            "reduced", xxhash64("reduced").alias("source")
        ).distinct()
        return map_batches(reduced, generate_neighbours, "source bigint, key bigint")

    def _near_pairs(self, vocabulary: DataFrame) -> DataFrame:
        """Pair each ``word`` with every ``other`` word one edit away and its count ``other_n``."""
        key_stats = vocabulary.groupBy("key").agg(
            (count("*") > self.crowd).alias("is_crowded")
        )
        hot_keys = stage(key_stats.filter("is_crowded"))

        def split_hot_keys(df: DataFrame, word: str) -> DataFrame:
            subkeys = when(col("is_crowded"), _deletion_hashes(col(word))).otherwise(
                lit([0])
            )
            return lookup_join(df, hot_keys, ["key"], "left").withColumn(
                "part", explode(subkeys)
            )

        other_words = vocabulary.select(
            xxhash64("reduced").alias("source"),
            col("word").alias("other"),
            col("n").alias("other_n"),
        )
        # The right side of both joins has few rows per key, so Spark can split any hot key.
        probe_side = other_words.join(
            self._reduced_neighbours(vocabulary).hint("merge"), "source"
        )
        build_side = split_hot_keys(vocabulary.select("word", "key"), "word").hint(
            "shuffle_hash"
        )
        candidates = split_hot_keys(probe_side, "other").join(
            build_side, ["key", "part"]
        )
        return candidates.filter(_within_one_edit(col("word"), col("other")))[
            "word", "other", "other_n"
        ]


class Neighbourhoods:
    """Computes hash ``keys`` for a batch of reduced words and for all strings one edit away."""

    def __init__(self, reduced: Ragged):
        # Padding with 0 leaves the hash unchanged and adds an edit position after the last letter.
        padded = reduced.appended(0)
        powers = np.cumprod(
            np.full(padded.lengths.max(initial=0), _HASH_BASE, np.uint64)
        )
        self.rows = padded.row_of_values()
        self._powers = powers[concat_ranges(0, padded.lengths)]
        self._own = padded.values * self._powers
        prefix_sums = np.cumsum(self._own) - self._own
        self._before = prefix_sums - prefix_sums[padded.offsets[:-1]][self.rows]
        word_hashes = self._before[padded.offsets[1:] - 1]
        self._after = word_hashes[self.rows] - self._before - self._own
        self.keys = mix64(word_hashes).view(np.int64)

    def edited_keys(self, symbols: int) -> Iterator[np.ndarray]:
        """Yield the keys for each edit at every position; ``rows`` maps positions to words."""
        deletion_hashes = self._before + self._after * np.uint64(
            pow(_HASH_BASE, -1, 1 << 64)
        )
        yield mix64(deletion_hashes).view(np.int64)
        insertion_partial = self._before + (self._own + self._after) * np.uint64(
            _HASH_BASE
        )
        for partial_hash in self._before + self._after, insertion_partial:
            for symbol in range(1, symbols + 1):
                yield mix64(partial_hash + symbol * self._powers).view(np.int64)


def _within_one_edit(word: Column, other: Column) -> Column:
    """Check whether two words are exactly one edit apart.

    Levenshtein distance takes quadratic time, so matching halves of long words are trimmed first.
    """

    def trim_common_half(pair: Column, _: Column) -> Column:
        half = shiftright(array_min(transform(pair, char_length)), 1)
        suffixes = transform(pair, lambda x: substr(x, half + 1))
        prefixes = transform(pair, lambda x: left(x, char_length(x) - half))
        same_prefix = pair[0].startswith(left(pair[1], half))
        return when(same_prefix, suffixes).when(
            pair[0].endswith(right(pair[1], half)), prefixes
        )

    def edit_distance(pair: Column) -> Column:
        return levenshtein(pair[0], pair[1], 1)

    trim_steps = sequence(lit(0), log2(octet_length(word)).cast("int"))
    long_word_distance = aggregate(
        trim_steps, array(word, other), trim_common_half, edit_distance
    )
    is_short = octet_length(word) <= _SHORT_WORD_BYTES
    return (
        when(is_short, levenshtein(word, other, 1)).otherwise(long_word_distance) == 1
    )


def _deletion_hashes(word: Column) -> Column:
    """Hash a word and its single-letter deletions. Words one edit apart share exactly one hash."""
    positions = sequence(lit(1), char_length(word) + 1)
    return array_distinct(
        transform(positions, lambda pos: xxhash64(overlay(word, lit(""), pos, 1)))
    )


def _build_bloom_filter(vocabulary: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the vocabulary keys as an array of 64-bit cells.

    Exceeding its capacity only lets more false positives reach the join.
    """
    cells = np.zeros(
        min(vocabulary.count() // _KEYS_PER_CELL + 1, BROADCAST_BYTES // 8), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in _BLOOM_FILTER_SHIFTS
    )
    cell_masks = vocabulary.groupBy(pmod("key", lit(len(cells)))).agg(
        bit_or(expr(mask_sql))
    )
    indices, masks = (column.to_numpy() for column in cell_masks.toArrow().columns)
    cells[indices] = masks
    return cells


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    masks = reduce(
        np.bitwise_or, (1 << (keys >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS)
    )
    return bloom_filter[keys % len(bloom_filter)] & masks == masks


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form.

    Uses pointer jumping, so each iteration doubles the number of links followed.
    """
    links = words.select(
        "word", col("form").alias("root"), lit(True).alias("moved")
    ).dropna()
    table = ScratchTable(links)
    while not table.rows.filter("moved").isEmpty():
        with table as links:
            joined = lookup_join(
                links, links["word", "root"].toDF("root", "next"), ["root"], "left"
            )
            table = ScratchTable(
                joined.select(
                    "word",
                    coalesce("next", "root").alias("root"),
                    isnotnull("next").alias("moved"),
                )
            )
    return table.rows.drop("moved")
