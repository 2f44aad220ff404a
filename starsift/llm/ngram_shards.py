"""Task-level smoothing and n-gram scoring for a single language model shard.

Smoothing adds the weighted counts of each context to an additively smoothed unigram distribution::

    P(w | h) = (P(w) + sum of weight(g) * count(g w)) / (1 + sum of weight(g) * count(g))

where ``g`` ranges over the suffixes of ``h``. This is a hierarchy of Dirichlet priors (MacKay and
Peto, 1995) whose strengths grow with the frequency of a context's words, as the number of its
continuations does. The denominator is the back-off weight of ``h``. It is folded into the value of
the n-gram that ends with ``h`` (Heafield, Koehn and Lavie, 2012), which preserves the probability
of every text and allows a token to be scored with a single traversal in a single shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays.ngram_trie import (
    FIRST_HASHED_CODE,
    Level,
    NGramTrie,
    dictionary_encode_words,
    build_trie_nodes,
)
from starsift.llm.arrays.ragged import (
    Ragged,
    from_varints,
    run_starts,
    sort_with_order,
    to_varints,
)
from starsift.llm.arrays.words import mix64
from starsift.llm.ngrams import (
    END,
    HOT_TRIE,
    START,
    ShardRouting,
    extend_path,
    pad_suffixes,
    hash_suffixes,
)
from starsift.llm.tasks import slice_by_size

# Additive smoothing count for each word and for the shared out-of-vocabulary token.
PSEUDO_COUNT = 0.1

# Partial scoring statistics for a document.
SCORE_STATS_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("n_tokens", "<i8"),
        ("n_known", "<i8"),
        ("base_score", "<f8"),
        ("score", "<f8"),
    ]
)

_DECODING_BATCH_BYTES = 256 << 10
_MAX_BUFFERED_STATS = 1 << 19


@dataclass(frozen=True)
class Smoothing:
    """A context whose rarest word occurs ``c`` times has a prior of ``strength * c ** growth``."""

    strength: float = 4.0
    growth: float = 0.8


class _Context(NamedTuple):
    """Vectorised context state: minimum word count, weight, and scale for longer contexts."""

    rarest: np.ndarray | float = math.inf
    weight: np.ndarray | float = 0.0
    scale: np.ndarray | float = 1.0

    def extended(self, word_count: np.ndarray | int, smoothing: Smoothing) -> _Context:
        min_count = np.minimum(self.rarest, np.maximum(word_count, 1))
        weight = self.scale / (smoothing.strength * min_count**smoothing.growth)
        return _Context(min_count, weight, self.scale + weight * min_count)

    def at(self, indices: np.ndarray) -> _Context:
        return _Context(
            *[values[indices] if np.ndim(values) else values for values in self]
        )


@dataclass(frozen=True)
class ModelHeader:
    """Model metadata memory-mapped by all tasks; bounded in size apart from one value per shard."""

    order: int
    smoothing: Smoothing
    n_tokens: int
    n_distinct_tokens: int
    routing: ShardRouting

    def word_probability(self, count: np.ndarray | int) -> np.ndarray | float:
        total = self.n_tokens + PSEUDO_COUNT * (self.n_distinct_tokens + 1)
        return (count + PSEUDO_COUNT) / total


def _block_bounds(shards: np.ndarray) -> np.ndarray:
    """Return each shard's start offset in sorted ``shards``, followed by the final end offset."""
    return np.append(np.flatnonzero(run_starts(shards)), len(shards))


def _pack_blocks(rows: Ragged, bounds: np.ndarray) -> pa.Array:
    return rows.joined(bounds).to_binary().cast(pa.binary())


def build_count_blocks(texts: pa.Array, header: ModelHeader) -> pa.RecordBatch:
    """Return one row per trie with the batch's distinct n-grams and their counts."""
    routing = header.routing
    encoded = routing.code_grams(texts, header.order)
    mixed_codes, gram_hashes = mix64(encoded.codes), 0
    for column in encoded.grams.T:
        gram_hashes = extend_path(gram_hashes, mixed_codes[column])
    tries = shards = routing.shards(encoded)
    if routing.first_trie[-1] > routing.n_shards:
        first_trie = routing.first_trie[shards]
        end_trie = routing.first_trie[shards + 1]
        tries = first_trie + (gram_hashes >> 1).view(np.int64) % (end_trie - first_trie)
    # Sorting by a hash prefix may leave a few duplicates non-adjacent; the trie sums their counts.
    keys, sort_order = sort_with_order(
        (tries << 20) | (gram_hashes >> 44).view(np.int64)
    )
    starts = np.flatnonzero(run_starts(gram_hashes[sort_order]))
    rows = sort_order[starts]
    tries = keys[starts] >> 20
    counts = np.diff(starts, append=len(sort_order))

    bounds = _block_bounds(tries)
    return pa.record_batch(
        {
            "trie": tries[bounds[:-1]].astype(np.int32),
            "n_grams": np.diff(bounds),
            "grams": _pack_blocks(encoded.spelled(rows), bounds),
            "counts": _pack_blocks(to_varints(counts), bounds),
        }
    )


def _decode_blocks(blocks: pa.ChunkedArray) -> Ragged:
    """Decode varint blocks in small batches, as peak memory is several times the output size."""
    combined = blocks.combine_chunks()
    slices = slice_by_size(Ragged.of_bytes(combined).lengths, _DECODING_BATCH_BYTES)
    return Ragged.stack(
        [from_varints(Ragged.of_bytes(combined[batch])) for batch in slices]
    )


def _decode_ngram_counts(
    blocks: pa.Table, header: ModelHeader
) -> tuple[np.ndarray, np.ndarray]:
    """Return a trie's n-grams and local counts, which are all zero for the hot-suffix trie."""
    if blocks["trie"][0].as_py() == HOT_TRIE:
        hot_grams = np.vstack(
            [pad_suffixes(rows, header.order) for rows in header.routing.hot_suffixes()]
        )
        return hot_grams, np.zeros(len(hot_grams), np.int64)
    grams = _decode_blocks(blocks["grams"]).values.reshape(-1, header.order)
    return grams, _decode_blocks(blocks["counts"]).values


def _suffix_keys(suffixes: np.ndarray) -> np.ndarray:
    """Hash suffixes to negative keys so that they cannot collide with word codes."""
    return ~(hash_suffixes(suffixes).to_numpy() >> 1).view(np.int64)


def get_partial_counts(
    blocks: pa.Table, header: ModelHeader
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and local counts, including zeros, that need aggregating across tries.

    These cover the trie's rare words and hot suffixes, or all its suffixes if its shard is split.
    """
    grams, counts = _decode_ngram_counts(blocks, header)
    hashed_indices = np.flatnonzero(grams >= FIRST_HASHED_CODE)
    rows, lags = np.divmod(hashed_indices, header.order)
    keys = [grams.take(hashed_indices)]
    local_counts = [counts[rows] * (lags == 0)]
    for hot_suffixes in header.routing.hot_suffixes()[1:]:
        suffix_keys = _suffix_keys(grams[:, : hot_suffixes.shape[1]])
        shared_rows = slice(None)
        if header.routing.is_whole_shard(blocks["trie"][0].as_py()):
            shared_rows = np.flatnonzero(
                pc.is_in(suffix_keys, pa.array(_suffix_keys(hot_suffixes)))
            )
        keys.append(suffix_keys[shared_rows])
        local_counts.append(counts[shared_rows])
    distinct_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct_keys, np.bincount(inverse, np.concatenate(local_counts)).astype(
        np.int64
    )


def build_trie(
    blocks: pa.Table, global_counts: pa.Table, header: ModelHeader
) -> NGramTrie:
    """Build a smoothed n-gram trie from count blocks.

    ``global_counts`` holds the corpus-wide counts above 1 for the keys from ``get_partial_counts``.
    """
    order = header.order
    smoothing = header.smoothing
    routing = header.routing
    grams, local_counts = _decode_ngram_counts(blocks, header)
    codes, words = dictionary_encode_words(grams)

    keys = global_counts["key"].to_numpy()
    totals = global_counts["count"].to_numpy()
    word_count = np.ones(len(codes), np.int64)
    word_count[codes < FIRST_HASHED_CODE] = routing.count_of_code[
        codes[codes < FIRST_HASHED_CODE]
    ]
    word_count[np.searchsorted(codes, keys[keys > 0])] = totals[keys > 0]

    # The context after an end token is the start of the next text.
    start_context = _Context()
    for _ in range(1, order):
        start_context = start_context.extended(routing.count_of_code[START], smoothing)

    levels = []
    history = _Context()
    next_context = _Context()
    for depth, nodes in enumerate(build_trie_nodes(words)):
        if depth == 0:
            count = unigram_counts = word_count[nodes.words]
            mass = header.word_probability(count)
            ends_text = codes[nodes.words] == END
            back_off = np.where(ends_text, start_context.scale, 1.0)
        else:
            count = np.maximum(np.bincount(nodes.node_of_row, local_counts), 1)
            if depth < order - 1:
                key_indices = pc.index_in(
                    _suffix_keys(grams[:, : depth + 1]), pa.array(keys[keys < 0])
                )
                shared_nodes = nodes.node_of_row[np.flatnonzero(key_indices.is_valid())]
                count[shared_nodes] = totals[keys < 0][
                    key_indices.drop_null().to_numpy()
                ]
            history = history.at(nodes.parents).extended(
                word_count[nodes.words], smoothing
            )
            mass = mass[nodes.parents] + history.weight * count
            back_off = back_off[nodes.parents]
            ends_text = ends_text[nodes.parents]
        if depth < order - 1:
            next_context = next_context.at(nodes.parents).extended(
                word_count[nodes.words], smoothing
            )
            back_off += np.where(ends_text, 0, next_context.weight * count)
        levels.append(Level.of(nodes, np.log10(mass / back_off)))
    return NGramTrie.of(codes, unigram_counts, levels)


def build_query_blocks(batch: pa.RecordBatch, header: ModelHeader) -> pa.RecordBatch:
    """Return one row per shard with the n-grams to look up and their document ids."""
    encoded = header.routing.code_grams(batch["text"], header.order)
    shards, rows = sort_with_order(header.routing.shards(encoded))
    bounds = _block_bounds(shards)
    # XOR delta-encode the document ids within each block.
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), encoded.tokens_per_text)[rows]
    deltas = doc_ids ^ np.roll(doc_ids, 1)
    deltas[bounds[:-1]] = doc_ids[bounds[:-1]]
    return pa.record_batch(
        {
            "shard": shards[bounds[:-1]].astype(np.int32),
            "grams": _pack_blocks(encoded.spelled(rows), bounds),
            "doc_ids": _pack_blocks(to_varints(deltas), bounds),
        }
    )


def score_query_blocks(
    blocks: pa.Table, tries: Iterable[NGramTrie], header: ModelHeader
) -> np.ndarray:
    """Score one shard's n-grams and return partial document stats as ``SCORE_STATS_DTYPE``."""
    deltas = _decode_blocks(blocks["doc_ids"])
    doc_ids = np.bitwise_xor.accumulate(deltas.values)
    doc_ids ^= np.repeat(np.append(0, doc_ids)[deltas.offsets[:-1]], deltas.lengths)
    grams = _decode_blocks(blocks["grams"]).values.reshape(-1, header.order)
    counts, scores = _find_longest_matches(
        grams, tries, unknown=math.log10(header.word_probability(0))
    )

    starts = np.flatnonzero(run_starts(doc_ids))
    stats = np.empty(len(starts), SCORE_STATS_DTYPE)
    stats["doc_id"] = doc_ids[starts]
    stats["n_tokens"] = np.diff(starts, append=len(doc_ids))
    stats["n_known"] = np.add.reduceat(counts > 0, starts, dtype=np.int64)
    stats["base_score"] = np.add.reduceat(
        np.log10(header.word_probability(counts)), starts
    )
    stats["score"] = np.add.reduceat(scores, starts)
    return stats


def _find_longest_matches(
    grams: np.ndarray, tries: Iterable[NGramTrie], unknown: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find each n-gram's longest match, skipping the remaining tries once it is fully matched."""
    first_trie, *other_tries = tries
    counts, scores, lengths = best_matches = first_trie.look_up(grams, unknown)
    for trie in other_tries:
        rows = np.flatnonzero(lengths < grams.shape[1])
        matches = trie.look_up(grams[rows], unknown)
        is_longer = matches[-1] > lengths[rows]
        for best, candidate in zip(best_matches, matches):
            best[rows[is_longer]] = candidate[is_longer]
    return counts, scores


def aggregate_score_stats(partial_stats: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Sum score stats by document, flushing whenever the buffer fills to bound task memory."""
    buffer, n_buffered = [], 0
    for stats in partial_stats:
        buffer.append(stats)
        n_buffered += len(stats)
        if n_buffered >= _MAX_BUFFERED_STATS:
            yield _sum_by_document(np.concatenate(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _sum_by_document(np.concatenate(buffer))


def _sum_by_document(stats: np.ndarray) -> np.ndarray:
    encoded_ids = pa.array(stats["doc_id"]).dictionary_encode()
    totals = np.empty(len(encoded_ids.dictionary), SCORE_STATS_DTYPE)
    totals["doc_id"] = encoded_ids.dictionary
    for name in SCORE_STATS_DTYPE.names[1:]:
        totals[name] = np.bincount(encoded_ids.indices, stats[name])
    return totals


def build_stats_blocks(stats: np.ndarray, n_groups: int) -> pa.RecordBatch:
    """Hash-partition score stats by document id and pack them into one row per ``group``."""
    groups, rows = sort_with_order(
        (mix64(stats["doc_id"].copy()) % n_groups).view(np.int64)
    )
    bounds = _block_bounds(groups)
    blocks = Ragged(stats[rows], bounds).to_binary().cast(pa.binary())
    return pa.record_batch(
        {"group": groups[bounds[:-1]].astype(np.int32), "figures": blocks}
    )
