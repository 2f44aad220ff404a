"""Sparse feature extraction for document batches: hashed words, text statistics and metadata."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays.ragged import Ragged, lengths_to_offsets, run_starts
from starsift.llm.arrays.words import hash_strings, index_words, flatten_non_empty

FEATURE = np.dtype([("index", "<i4"), ("value", "<f4")])
# Statistics occupy the first feature indices, followed by the hashed features.
N_STATISTICS = 12

# Scale up the few dense statistics so they are learned as fast as the many word features.
_STATISTIC_SCALE = 3.0
_METADATA_VALUE = 0.5
_SENTENCE_MARKS = b".,;:"
_BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_MARKS,
    b"!?",
    string.punctuation.encode().translate(None, _SENTENCE_MARKS + b"!?"),
]


def extract_features(texts: pa.Array, metadata: pa.Array, hash_buckets: int) -> Ragged:
    """Return one ``FEATURE`` row per text. ``metadata`` holds each text's space-separated tags."""
    words, tokens = index_words(pc.ascii_lower(texts))
    n_words = np.maximum(tokens.lengths, 1)
    buckets, counts = _value_counts(
        Ragged(_buckets(words, hash_buckets)[tokens.values], tokens.offsets)
    )
    # Square roots of relative term frequencies give every text's word features the same L2 norm.
    word_values = np.sqrt(counts / np.repeat(n_words, buckets.lengths))

    repeats_previous_word = ~run_starts(tokens.values) & ~run_starts(
        tokens.row_of_values()
    )
    lines, line_offsets = flatten_non_empty(pc.split_pattern(texts, "\n"))
    distinct_lines, _ = _value_counts(
        Ragged(lines.dictionary_encode().indices.to_numpy(), line_offsets)
    )
    n_lines = np.diff(line_offsets)
    text_bytes = Ragged.of_bytes(texts)
    ratios = [
        *[
            count / np.maximum(text_bytes.lengths, 1)
            for count in _count_byte_classes(text_bytes)
        ],
        Ragged(repeats_previous_word, tokens.offsets).sums() / n_words,
        Ragged(word_values**4, buckets.offsets).sums(np.float64),
        (n_lines - distinct_lines.lengths) / np.maximum(n_lines, 1),
    ]
    length_stats = [
        tokens.lengths,
        text_bytes.lengths / n_words,
        n_words / np.maximum(n_lines, 1),
    ]
    statistics = _STATISTIC_SCALE * np.column_stack(
        [*np.sqrt(ratios), 1 - buckets.lengths / n_words, *np.log1p(length_stats) / 10]
    )

    tags, tag_ids = index_words(metadata)
    tag_buckets = Ragged(_buckets(tags, hash_buckets)[tag_ids.values], tag_ids.offsets)
    statistic_indices = Ragged(
        np.tile(np.arange(N_STATISTICS), len(texts)),
        N_STATISTICS * np.arange(len(texts) + 1),
    )
    groups = [
        _with_values(statistic_indices, statistics.ravel()),
        _with_values(buckets, word_values),
        _with_values(tag_buckets, _METADATA_VALUE),
    ]
    document_order = (
        np.arange(len(groups) * len(texts)).reshape(len(groups), -1).T.ravel()
    )
    return (
        Ragged.stack(groups)
        .take(document_order)
        .joined(len(groups) * np.arange(len(texts) + 1))
    )


def _buckets(strings: pa.Array, hash_buckets: int) -> np.ndarray:
    return N_STATISTICS + (hash_strings(strings) % hash_buckets).view(np.int64)


def _value_counts(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct 32-bit values in each row and their counts."""
    keys = np.sort((rows.row_of_values() << 32) | rows.values)
    starts = np.flatnonzero(run_starts(keys))
    offsets = lengths_to_offsets(np.bincount(keys[starts] >> 32, minlength=len(rows)))
    return Ragged(keys[starts] & 0xFFFFFFFF, offsets), np.diff(starts, append=len(keys))


def _count_byte_classes(texts: Ragged) -> list[np.ndarray]:
    data, counts = texts.values.tobytes(), []
    for byte_class in _BYTE_CLASSES:
        mask = np.frombuffer(
            data.translate(bytes(byte in byte_class for byte in range(256))), bool
        )
        counts.append(np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets)))
    return counts


def _with_values(indices: Ragged, values: np.ndarray | float) -> Ragged:
    features = np.empty(len(indices.values), FEATURE)
    features["index"], features["value"] = indices.values, values
    return Ragged(features, indices.offsets)
