"""Encoding and decoding for BPE tokenizers with an end-of-word suffix, using a compiled lexicon.

Frequent corpus words are encoded once and compiled with their token ids into a minimal transducer
that each task memory-maps. Words missing from the lexicon fall back to BPE merging, so the lexicon
affects only encoding speed, never the resulting ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from starsift.functions import ColumnOrName, as_column
from starsift.llm.arrays.files import map_arrays, write_arrays
from starsift.llm.arrays.merging import MergeTable
from starsift.llm.arrays.ragged import Ragged, interleave, lengths_to_offsets
from starsift.llm.arrays.transducer import Transducer
from starsift.llm.arrays.words import index_words, split_words
from starsift.llm.byte_bpe import ID_TYPE
from starsift.llm.grouping import most_frequent
from starsift.llm.tasks import (
    SLICE_BYTES,
    Batches,
    batched_arrow_column,
    map_batches,
    broadcast_tokenizer,
    split_text_batches,
    sanitize_text,
)
from starsift.sources.filesystem import Location
from starsift.sources.scratch import ScratchTable

# Lexicon limits: number of words and bytes per word.
LEXICON_WORDS = 100_000
MAX_LEXICON_WORD_BYTES = 64

# Supported tokenizer configuration: these normalisers, this word pattern, and no decoder.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin and Cyrillic characters that are already in NFC and have a simple lowercase mapping. Arrow
# and the tokenizer handle these identically, regardless of their Unicode versions.
_NORMALISED_PATTERN = r"^[\x21-\x7e\xa1-\x{12f}\x{131}-\x{17f}\x{400}-\x{45f}]*$"


def _byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: printable bytes to themselves, the rest to U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    ]


class WordTokenizer:
    """Vectorised implementation of the pipeline described by a tokenizer definition."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if not (
            suffix
            and config["decoder"] is None
            and (config["normalizer"] or {}).get("normalizers") == _NORMALISERS
            and pre_tokenizers[0].get("pattern") == {"Regex": _WORD_PATTERN}
        ):
            raise ValueError("This is not a lower-case BPE tokenizer with word ends")

        # Use ``tokenizers`` to normalise and split the rare fragments the fast path cannot handle.
        fallback_config = {
            **config,
            "added_tokens": [],
            "pre_tokenizer": pre_tokenizers[0],
        }
        self._library = Tokenizer.from_str(
            json.dumps(
                {**fallback_config, "model": {**model, "vocab": {}, "merges": []}}
            )
        )
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._specials = pa.array(list(special_tokens), pa.large_string())
        self._special_ids = Ragged.of_lists(
            [[i] for i in special_tokens.values()], ID_TYPE
        )
        longest_first = sorted(map(re.escape, special_tokens), key=len, reverse=True)
        self._special_pattern = f"({'|'.join(longest_first) or ' '})"

        self._inner_byte = np.array(
            [vocabulary[char] for char in _byte_alphabet()], np.int32
        )
        self._last_byte = np.array(
            [vocabulary[char + suffix] for char in _byte_alphabet()]
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_rules = (
            (vocabulary[left], vocabulary[right], vocabulary[left + right], rank)
            for rank, (left, right) in enumerate(pairs)
        )
        id_to_token = {i: token for token, i in (vocabulary | special_tokens).items()}
        self._names = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )
        self._merges = MergeTable(merge_rules, len(self._names))

    def words(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the batch's distinct normalised words and each text as indices into them."""
        fragments, text_fragments = index_words(texts)
        fast_mask = pc.and_not(
            pc.match_substring_regex(fragments, _NORMALISED_PATTERN),
            pc.match_substring_regex(fragments, self._special_pattern),
        )
        fast_words, fast_offsets = _split_normalised(
            pc.utf8_lower(fragments.filter(fast_mask))
        )
        slow_splits = [
            self._split(f) for f in fragments.filter(pc.invert(fast_mask)).to_pylist()
        ]
        slow_words = pa.array(
            [word for words in slow_splits for word in words], pa.large_string()
        )

        encoded = pa.concat_arrays([fast_words, slow_words]).dictionary_encode()
        indices = encoded.indices.to_numpy()
        fragment_words = interleave(
            fast_mask.to_numpy(zero_copy_only=False),
            Ragged(indices[: len(fast_words)], fast_offsets),
            Ragged(
                indices[len(fast_words) :],
                lengths_to_offsets([len(s) for s in slow_splits]),
            ),
        )
        word_indices = fragment_words.take(text_fragments.values)
        return encoded.dictionary, word_indices.joined(text_fragments.offsets)

    def _split(self, fragment: str) -> list[str]:
        """Split into words, extracting special tokens as separate words before normalising."""
        words = []
        for i, part in enumerate(re.split(self._special_pattern, fragment)):
            if i % 2:
                words.append(part)
            else:
                normalised = self._library.normalizer.normalize_str(part)
                words += [
                    w
                    for w, _ in self._library.pre_tokenizer.pre_tokenize_str(normalised)
                ]
        return words

    def merge(self, words: pa.Array) -> Ragged:
        """Apply the BPE merges to each word's bytes and return its token ids."""
        special_indices = pc.index_in(words, self._specials)
        word_bytes = Ragged.of_bytes(words.filter(special_indices.is_null()))
        symbols = self._inner_byte[word_bytes.values]
        ends = word_bytes.offsets[1:] - 1
        symbols[ends] = self._last_byte[word_bytes.values[ends]]
        merged = self._merges.merge(Ragged(symbols, word_bytes.offsets))
        return interleave(
            special_indices.is_null().to_numpy(zero_copy_only=False),
            Ragged(merged.values.astype(ID_TYPE), merged.offsets),
            self._special_ids.take(special_indices.drop_null()),
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode ids to space-separated tokens, skipping unknown ids."""
        if ids.values.max(initial=0) >= len(self._names):
            ids = ids.keep(ids.values < len(self._names))
        tokens = pa.LargeListArray.from_arrays(
            ids.offsets, self._names.take(ids.values)
        )
        return pc.binary_join(tokens, " ")


def _split_normalised(fragments: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.replace_substring_regex(fragments, _WORD_PATTERN, r"\0 "))


@lru_cache(maxsize=1)
def _load_tokenizer(definition: bytes) -> WordTokenizer:
    return WordTokenizer(definition)


def word_encoder(tokenizer_path: str) -> Callable[[pa.Array], Ragged]:
    """Return an executor-side text encoder that needs no lexicon, and so no extra corpus scan."""
    definition = broadcast_tokenizer(tokenizer_path)

    def encode(texts: pa.Array) -> Ragged:
        tokenizer = _load_tokenizer(definition.value)
        words, word_indices = tokenizer.words(texts)
        return (
            tokenizer.merge(words)
            .take(word_indices.values)
            .joined(word_indices.offsets)
        )

    return encode


def compile_lexicon(
    documents: DataFrame, tokenizer_path: str, folder: str, size: int = LEXICON_WORDS
) -> WordCodec:
    """Compile the ``size`` most frequent words in ``documents`` into a lexicon in ``folder``.

    Only ``text`` is read. Null texts contribute no words; with no words, the lexicon is empty.
    """
    definition = broadcast_tokenizer(tokenizer_path)

    def count_words(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, 4 * SLICE_BYTES):
            words, word_indices = _load_tokenizer(definition.value).words(batch["text"])
            counts = np.bincount(word_indices.values, minlength=len(words))
            yield pa.record_batch({"word": words.cast(pa.string()), "count": counts})

    texts = documents.select(sanitize_text("text").alias("text"))
    counts = (
        map_batches(texts, count_words, "word string, count bigint")
        .filter(octet_length("word") <= MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    with ScratchTable(counts) as counts:
        top_words = most_frequent(counts, size).toArrow()["word"].combine_chunks()

    words = top_words.cast(pa.large_string())
    ids = (tuple(row.tolist()) for row in WordTokenizer(definition.value).merge(words))
    lexicon = Transducer.compile(
        dict(zip(words.cast(pa.large_binary()).to_pylist(), ids))
    )
    target = Location(documents.sparkSession, folder)
    target.make_folder()
    path = f"{target.qualified()}/lexicon-{uuid4().hex}.fst"
    write_arrays(lexicon, path)
    return WordCodec(definition, path)


@dataclass(frozen=True)
class WordCodec:
    """Column expressions for encoding and decoding that exactly match the ``tokenizers`` library.

    Each result depends only on its input value, not on row ids, duplicate rows or other columns.
    Empty input produces empty output.
    """

    definition: Broadcast[bytes]
    lexicon_path: str

    @classmethod
    def open(cls, tokenizer_path: str, lexicon_path: str) -> WordCodec:
        """Create a codec from a lexicon previously compiled for the same tokenizer."""
        return cls(broadcast_tokenizer(tokenizer_path), lexicon_path)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as little-endian uint32 token ids. Null text produces no ids."""

        def encode(texts: pa.Array) -> pa.Array:
            return self._ids_of(texts).to_binary().cast(pa.binary())

        return batched_arrow_column(encode, "binary", sanitize_text(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode binary ids, keeping special tokens. Null or empty input gives an empty string."""

        def decode(packed: pa.Array) -> pa.Array:
            return _load_tokenizer(self.definition.value).decode(
                Ragged.of_bytes(packed, ID_TYPE)
            )

        return batched_arrow_column(decode, "string", as_column(ids))

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` text, encoding only once."""

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = self._ids_of(texts)
            decoded = _load_tokenizer(self.definition.value).decode(ids)
            columns = ids.to_binary().cast(pa.binary()), decoded
            return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

        return batched_arrow_column(
            round_trip, "struct<ids:binary,decoded:string>", sanitize_text(text)
        )

    def _ids_of(self, texts: pa.Array) -> Ragged:
        tokenizer = _load_tokenizer(self.definition.value)
        words, word_indices = tokenizer.words(texts)
        lexicon = map_arrays(Transducer, self.lexicon_path)
        in_lexicon, lexicon_ids = lexicon.transduce(Ragged.of_bytes(words))
        ids = interleave(
            in_lexicon, lexicon_ids, tokenizer.merge(words.filter(~in_lexicon))
        )
        return ids.take(word_indices.values).joined(word_indices.offsets)
