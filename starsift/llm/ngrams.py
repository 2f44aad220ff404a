"""Encode texts as n-grams and route each n-gram to a model shard.

Texts are split on ASCII whitespace, lower-cased (A-Z only) and terminated with an end token. Each
word is identified by a 62-bit hash. Frequent words also get short codes, purely to save space.

An n-gram and all its suffixes are sharded by the last word. If a hot suffix would skew a shard, the
preceding word is added to the shard key, and the suffix is also stored in a small trie shared by
all tasks. A shard that is still too large is split into several tries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays.ngram_trie import FIRST_HASHED_CODE
from starsift.llm.arrays.ragged import Ragged, to_varints
from starsift.llm.arrays.words import hash_words, mix64

# Reserved codes for suffix padding and the start-of-text and end-of-text tokens.
NO_WORD, START, END = 0, 1, 2
FIRST_WORD_CODE = 3
# Id of the hot-suffix trie.
HOT_TRIE = -1


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, Ragged]:
    """Return the batch vocabulary (word hashes, then END and START) and each text's indices."""
    hashes = hash_words(pc.ascii_lower(texts))
    words = pa.array(hashes.values).dictionary_encode()
    hashed_codes = (words.dictionary.to_numpy() >> 2).view(np.int64) | FIRST_HASHED_CODE
    token_indices = Ragged(words.indices.to_numpy(), hashes.offsets)
    return np.append(hashed_codes, [END, START]), token_indices.appended(
        len(hashed_codes)
    )


def build_ngrams(tokens: Ragged, start_token: int, order: int) -> np.ndarray:
    """Return one row per token: the token, then its predecessors, padded with ``start_token``."""
    grams = np.empty((len(tokens.values), order), np.int32)
    grams[:, 0] = tokens.values
    for lag in range(1, order):
        grams[1:, lag] = grams[:-1, lag - 1]
        grams[tokens.offsets[:-1], lag] = start_token
    return grams


def pad_suffixes(suffixes: np.ndarray, length: int) -> np.ndarray:
    return np.pad(
        suffixes, [(0, 0), (0, length - suffixes.shape[1])], constant_values=NO_WORD
    )


def extend_path(path: np.ndarray | int, mixed_code: np.ndarray) -> np.ndarray:
    """Extend the suffix hash ``path`` with the bit-mixed code of one more word."""
    return (
        np.multiply(path, np.uint64(0x9E3779B97F4A7C15), dtype=np.uint64) + mixed_code
    )


def hash_suffixes(suffixes: np.ndarray) -> pa.Array:
    """Hash each row of word codes."""
    return pa.array(
        reduce(extend_path, (mix64(column.copy()) for column in suffixes.T), 0)
    )


@dataclass(frozen=True)
class ShardRouting:
    """Corpus routing metadata shared by all tasks. ``hot[k]`` holds suffixes of ``k + 1`` codes.

    Shard ``s`` owns the tries from ``first_trie[s]`` to ``first_trie[s + 1]`` (exclusive).
    """

    first_trie: np.ndarray
    frequent_hashes: np.ndarray
    frequent_codes: np.ndarray
    count_of_code: np.ndarray
    hot: list[np.ndarray]

    @property
    def n_shards(self) -> int:
        return len(self.first_trie) - 1

    def tries_of(self, shard: int) -> range:
        return range(*self.first_trie[shard : shard + 2])

    def is_whole_shard(self, trie: int) -> bool:
        shard = np.searchsorted(self.first_trie, trie, side="right") - 1
        return trie != HOT_TRIE and len(self.tries_of(shard)) == 1

    def hot_suffixes(self) -> list[np.ndarray]:
        """Return one matrix per suffix length, with a row of codes for each hot suffix."""
        return [
            codes.reshape(-1, length) for length, codes in enumerate(self.hot, start=1)
        ]

    def codes_for(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each word's short code, falling back to its hashed code."""
        # The table ends with a sentinel above all other hashes, so every index is in bounds.
        sort_order = np.argsort(hashes)
        indices = np.empty_like(sort_order)
        indices[sort_order] = np.searchsorted(self.frequent_hashes, hashes[sort_order])
        return np.where(
            self.frequent_hashes[indices] == hashes,
            self.frequent_codes[indices],
            hashes,
        )

    def code_grams(self, texts: pa.Array, order: int) -> EncodedNGrams:
        hashes, tokens = tokenize_texts(texts)
        grams = build_ngrams(tokens, len(hashes) - 1, order)
        return EncodedNGrams(self.codes_for(hashes), grams, tokens.lengths)

    def shards(self, encoded: EncodedNGrams) -> np.ndarray:
        """Assign each n-gram to a shard by hashing its shortest suffix that is not hot."""
        mixed_codes = mix64(encoded.codes)
        suffix_hashes = mixed_codes[encoded.grams[:, 0]]
        hot_rows = np.arange(len(encoded.grams))
        for length, suffixes in enumerate(self.hot_suffixes(), start=1):
            is_hot = pc.is_in(
                pa.array(suffix_hashes[hot_rows]), hash_suffixes(suffixes)
            )
            hot_rows = hot_rows.compress(is_hot.to_numpy(zero_copy_only=False))
            preceding_codes = mixed_codes[encoded.grams[hot_rows, length]]
            suffix_hashes[hot_rows] = extend_path(
                suffix_hashes[hot_rows], preceding_codes
            )
        return ((suffix_hashes >> 32) * self.n_shards >> 32).view(np.int64)


@dataclass(frozen=True)
class EncodedNGrams:
    """Dictionary-encoded n-grams for a batch of texts, stored as rows of indices into ``codes``."""

    codes: np.ndarray
    grams: np.ndarray
    tokens_per_text: np.ndarray

    def spelled(self, rows: np.ndarray) -> Ragged:
        """Serialise the codes of each selected n-gram as one row of varints."""
        varints = to_varints(self.codes).take(self.grams.take(rows, axis=0).ravel())
        return Ragged(varints.values, varints.offsets[:: self.grams.shape[1]])
