"""An n-gram trie whose levels are Elias-Fano sequences (Pibiri and Venturini, 2017).

Each n-gram is a row of word codes in reverse order (last word first). A path from the root visits
increasingly long suffixes, so a single traversal finds the longest matching suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starsift.llm.arrays.ragged import distinct, lengths_to_offsets, run_starts
from starsift.llm.arrays.succinct import EliasFano, PackedInts

# Codes at or above this value are hashes; lower codes are small integers.
FIRST_HASHED_CODE = 1 << 62

# Log10 probabilities are quantized to 12 bits over a fixed range of -24 to 8, with a maximum error
# of 0.004. Fitting the range to each trie would make scores depend on how a model is sharded.
_VALUE_BITS = 12
_LOWEST_VALUE = -24
_STEPS_PER_UNIT = 128


class Nodes(NamedTuple):
    """The nodes of one trie level, sorted by parent and word."""

    parents: np.ndarray
    words: np.ndarray
    node_of_row: np.ndarray


def dictionary_encode_words(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct codes and the n-grams encoded as indices into them."""
    hashed_positions = np.flatnonzero(ngrams >= FIRST_HASHED_CODE)
    hashed_codes, hashed_ids = np.unique(
        ngrams.take(hashed_positions), return_inverse=True
    )
    short_codes = ngrams.flatten()
    short_codes[hashed_positions] = 0
    present = np.zeros(short_codes.max(initial=0) + 1, bool)
    present[short_codes] = True
    word_ids = (np.cumsum(present, dtype=np.int32) - 1).take(short_codes)
    word_ids[hashed_positions] = hashed_ids + np.count_nonzero(present)
    return np.concatenate([np.flatnonzero(present), hashed_codes]), word_ids.reshape(
        ngrams.shape
    )


def build_trie_nodes(word_ids: np.ndarray) -> Iterator[Nodes]:
    """Yield trie nodes level by level, with one node per distinct row prefix of ``word_ids``."""
    bits = int(word_ids.max(initial=0)).bit_length()
    row_to_node = np.zeros(len(word_ids), np.int64)
    for column in word_ids.T:
        keys, row_to_node = distinct((row_to_node << bits) | column)
        yield Nodes(keys >> bits, keys & ((1 << bits) - 1), row_to_node)


@dataclass(frozen=True)
class Level:
    """A compressed trie level. The children of ``p`` are nodes ``[pointers[p], pointers[p + 1])``.

    Each child's word is stored relative to the last label before its parent's range, so the labels
    of a level form a single increasing sequence. That sequence has an extra leading zero.
    """

    pointers: EliasFano
    labels: EliasFano
    values: PackedInts

    @classmethod
    def of(cls, nodes: Nodes, log_probabilities: np.ndarray) -> Level:
        is_first_child = run_starts(nodes.parents)
        deltas = np.where(
            is_first_child, nodes.words + 1, np.diff(nodes.words, prepend=0)
        )
        quantized = np.rint((log_probabilities - _LOWEST_VALUE) * _STEPS_PER_UNIT)
        return cls(
            EliasFano.of(lengths_to_offsets(np.bincount(nodes.parents, minlength=1))),
            EliasFano.of(lengths_to_offsets(deltas)),
            PackedInts.of(
                quantized.clip(0, (1 << _VALUE_BITS) - 1).astype(np.int64), _VALUE_BITS
            ),
        )

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Find the child node for each (parent, word) pair by successor search, or -1 if absent."""
        is_new_parent = run_starts(parents)
        context = np.cumsum(is_new_parent) - 1
        first, last = self.pointers.with_next(parents[is_new_parent])
        indices, is_match = self.labels.successor(
            self.labels[first][context] + word_ids + 1
        )
        return np.where(is_match & (indices <= last[context]), indices - 1, -1)

    def log_probabilities(self, nodes: np.ndarray) -> np.ndarray:
        return self.values[nodes] / _STEPS_PER_UNIT + _LOWEST_VALUE


@dataclass(frozen=True)
class NGramTrie:
    """A compressed n-gram trie. Word ids index the short codes followed by the hashed codes."""

    short_codes: EliasFano
    hashed_codes: EliasFano
    counts_before: EliasFano
    levels: list[Level]

    @classmethod
    def of(
        cls, codes: np.ndarray, counts: np.ndarray, levels: list[Level]
    ) -> NGramTrie:
        """Build a trie. ``counts`` holds the count of each first-level (unigram) node."""
        short, hashed = np.split(codes, [np.searchsorted(codes, FIRST_HASHED_CODE)])
        sequences = short, hashed - FIRST_HASHED_CODE, lengths_to_offsets(counts)
        return cls(*map(EliasFano.of, sequences), levels)

    def look_up(
        self, ngrams: np.ndarray, oov_log_prob: float
    ) -> tuple[np.ndarray, ...]:
        """Return each n-gram's last-word count and its longest match's log probability and length.

        Shared suffixes are searched only once. Out-of-vocabulary words get ``oov_log_prob``.
        """
        codes, query_ids = dictionary_encode_words(ngrams)
        query_to_trie_id = self._words_for(codes)
        nodes = np.zeros(1, np.int64)
        log_probs = np.full(1, oov_log_prob)
        counts = None
        lengths = np.zeros(1, np.int16)
        for level, query in zip(self.levels, build_trie_nodes(query_ids)):
            parents = nodes[query.parents]
            log_probs = log_probs[query.parents]
            word_ids = query_to_trie_id[query.words]
            candidates = np.flatnonzero((parents >= 0) & (word_ids >= 0))
            nodes = np.full(len(parents), -1)
            nodes[candidates] = level.children(
                parents[candidates], word_ids[candidates]
            )
            hits = np.flatnonzero(nodes >= 0)
            lengths = lengths[query.parents] + (nodes >= 0)
            log_probs[hits] = level.log_probabilities(nodes[hits])
            if counts is None:
                counts = np.zeros(len(nodes), np.int64)
                exclusive_sums, inclusive_sums = self.counts_before.with_next(
                    nodes[hits]
                )
                counts[hits] = inclusive_sums - exclusive_sums
                counts = counts[query.node_of_row]
        return counts, log_probs[query.node_of_row], lengths[query.node_of_row]

    def _words_for(self, codes: np.ndarray) -> np.ndarray:
        short, hashed = np.split(codes, [np.searchsorted(codes, FIRST_HASHED_CODE)])
        short_ids, short_found = self.short_codes.successor(short)
        hashed_ids, hashed_found = self.hashed_codes.successor(
            hashed - FIRST_HASHED_CODE
        )
        word_ids = np.append(short_ids, hashed_ids + self.short_codes.length)
        return np.where(np.append(short_found, hashed_found), word_ids, -1)
