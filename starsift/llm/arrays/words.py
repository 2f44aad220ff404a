"""Vectorized whitespace tokenization and word hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

# Hash words in batches small enough for the working arrays to fit in the CPU cache.
_WORD_BATCH_SIZE = 1 << 14


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and return their non-empty strings with each list's start offset."""
    strings = Ragged.of_bytes(lists.flatten())
    empty_indices = np.flatnonzero(strings.lengths == 0)
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    non_empty = Ragged(
        strings.values, np.delete(strings.offsets, empty_indices)
    ).to_binary()
    return non_empty.view(pa.large_string()), offsets - np.searchsorted(
        empty_indices, offsets
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words with each text's start offset."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def index_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the batch's vocabulary and each text encoded as indices into it."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each string, vectorized over eight-byte chunks."""
    data = Ragged.of_bytes(strings)
    return _hash_spans(data.values, data.offsets[:-1], data.offsets[1:])


def hash_words(texts: pa.Array) -> Ragged:
    """Hash each text's words as ``hash_strings`` would, without materializing the words."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data = Ragged.of_bytes(pc.binary_join_element_wise(empty, texts, empty, space))
    # Unsigned subtraction wraps around, so bytes below tab compare greater than carriage return.
    in_word = (data.values != ord(" ")) & (
        data.values - ord("\t") > ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(run_starts(in_word))[1:]
    hashes = _hash_spans(data.values, boundaries[::2], boundaries[1::2])
    return Ragged(hashes, np.searchsorted(boundaries, data.offsets) // 2)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    aligned = np.concatenate([data, np.zeros(16 - len(data) % 8, np.uint8)]).view("<u8")
    hashes = np.empty(len(starts), np.uint64)
    first_chunk_idx = np.zeros(1, np.int64)
    for batch_start in range(0, len(starts), _WORD_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
        start = starts[batch].copy()
        length = ends[batch] - starts[batch]
        hash_sums = _hash_chunks(aligned, start, length, first_chunk_idx)
        long_spans = np.flatnonzero(length > 8)
        n_extra_chunks = (length[long_spans] - 1) >> 3
        span = np.repeat(long_spans, n_extra_chunks)
        chunk_idx = concat_ranges(1, n_extra_chunks)
        np.add.at(
            hash_sums, span, _hash_chunks(aligned, start[span], length[span], chunk_idx)
        )
        hashes[batch] = mix64(hash_sums + length.view(np.uint64))
    return hashes


def _hash_chunks(
    aligned: np.ndarray, start: np.ndarray, length: np.ndarray, chunk_idx: np.ndarray
) -> np.ndarray:
    """Hash each span's eight-byte chunk at ``chunk_idx``, which may straddle two aligned words."""
    word_idx = (start >> 3) + chunk_idx
    shift = ((start & 7) << 3).view(np.uint64)
    chunks = (aligned.take(word_idx) >> shift) | (
        aligned[1:].take(word_idx) << (64 - shift)
    )
    chunks <<= (np.maximum(8 * (chunk_idx + 1) - length, 0) << 3).view(np.uint64)
    return mix64(chunks ^ mix64(chunk_idx))
