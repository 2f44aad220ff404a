"""Brute-force reference implementations of the operators, for small inputs."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
from xxhash import xxh64_intdigest

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
START, END = object(), object()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words_of((text or "").translate(_LOWER))


def id_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def connected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum ID in each row's component, given ``edges`` between row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for row in components[b]:
                components[row] = components[a]
    return [min(ids[row] for row in component) for component in components]


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = lower_words(text)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_near_duplicate_pairs(
    fingerprints: Sequence[int], max_distance: int
) -> np.ndarray:
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)


def rule_counts(text: str | None) -> dict[str, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeat_indices = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_indices),
        "base_failed": len(words) < 20 or 100 * len(repeat_indices) > 30 * len(words),
    }


def word_hash(word: str) -> int:
    def splitmix64(value: int) -> int:
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
            value = (value ^ value >> shift) * factor % 2**64
        return value ^ value >> 31

    data = word.encode()
    chunks = [
        data[start : start + 8].rjust(8, b"\0") for start in range(0, len(data), 8)
    ]
    mixed = [
        splitmix64(int.from_bytes(c, "little") ^ splitmix64(i))
        for i, c in enumerate(chunks)
    ]
    return splitmix64(sum(mixed) + len(data))


def quality_features(text: str, n_buckets: int) -> list[tuple[int, float]]:
    """Return (index, value) pairs for 12 text statistics followed by hashed word features."""
    words = lower_words(text)
    data = text.encode()
    lines = list(filter(None, text.split("\n")))
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    counts = Counter(12 + word_hash(word) % n_buckets for word in words)
    symbols = set(string.punctuation) - set(".,;:!?")
    char_classes = string.ascii_uppercase, string.digits, ".,;:", "!?", symbols
    ratios = [
        sum(map(text.count, chars)) / max(len(data), 1) for chars in char_classes
    ] + [
        sum(a == b for a, b in zip(words, words[1:])) / n_words,
        sum((count / n_words) ** 2 for count in counts.values()),
        (len(lines) - len(set(lines))) / n_lines,
    ]
    sizes = [
        math.log1p(size) / 10
        for size in (len(words), len(data) / n_words, n_words / n_lines)
    ]
    statistics = [*map(math.sqrt, ratios), 1 - len(counts) / n_words, *sizes]
    hashed_features = [
        (index, math.sqrt(count / n_words)) for index, count in counts.items()
    ]
    return [
        (index, 3 * value) for index, value in enumerate(statistics)
    ] + hashed_features


class NGramModel:
    """An n-gram model evaluated from raw counts, without precomputed weights or quantisation."""

    def __init__(self, texts: Iterable[str | None], order: int = 3):
        self.order = order
        self.counts = Counter()
        self.contexts = Counter()
        for history, token in (
            pair for text in texts for pair in self._positions(text)
        ):
            for start in range(order):
                self.counts[(*history[start:], token)] += 1
                self.contexts[history[start:]] += 1
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def _positions(self, text: str | None) -> list[tuple[tuple, object]]:
        tokens = [*[START] * (self.order - 1), *lower_words(text), END]
        return [
            (ngram[:-1], ngram[-1])
            for ngram in zip(*[tokens[i:] for i in range(self.order)])
        ]

    def base(self, token: object) -> float:
        return (self.counts[token,] + 0.1) / (
            self.contexts[()] + 0.1 * (len(self.vocabulary) + 1)
        )

    def probability(self, history: tuple, token: object) -> float:
        mass, total, scale = self.base(token), 1.0, 1.0
        for length in range(1, self.order):
            context = history[-length:]
            min_count = max(min(self.contexts[word,] for word in context), 1)
            weight = scale / (4 * min_count**0.8)
            mass += weight * self.counts[(*context, token)]
            total += weight * self.contexts[context]
            scale += weight * min_count
        return mass / total

    def figures(self, text: str | None) -> dict[str, float]:
        positions = self._positions(text)
        return {
            "n_tokens": len(positions),
            "n_known": sum(self.counts[token,] > 0 for _, token in positions),
            "base_score": sum(math.log10(self.base(token)) for _, token in positions),
            "score": sum(
                math.log10(self.probability(*position)) for position in positions
            ),
        }
