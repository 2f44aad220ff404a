"""Byte-level BPE tokenization with the ``tokenizers`` library, caching ids per distinct word.

Token ids are serialized as one binary value per text, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from starsift.llm.arrays.ragged import Ragged, interleave
from starsift.llm.tasks import (
    Batches,
    map_batches,
    broadcast_tokenizer,
    split_text_batches,
    sanitize_text,
)

ID_TYPE = np.dtype("<u4")
# Texts are encoded in batches of this size, which use about 20x as much memory. Larger
# batches contain more repeated words, so they encode faster.
ENCODING_BATCH_BYTES = 8 << 20
_WORDS_PER_CALL = 128

# The character that represents a space in byte-level vocabularies.
_SPACE = "Ġ"
# A space followed by Latin letters, which the byte-level pre-tokenizer regex never splits.
_PLAIN_WORD_PATTERN = r"^ [A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Matches vocabulary tokens that span the end of a plain word and the next word's leading space.
_CROSS_WORD_PATTERN = re.compile(f"([A-Za-z]|[Ã-É].|^[^{_SPACE}]){_SPACE}")
# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"
_LETTER, _MARK, _SOLID = 1, 2, 4


class TokenIdEncoder:
    """Batch text encoder whose output matches ``tokenizers`` with ``add_special_tokens=False``.

    The byte-level regex never joins a word to the whitespace before its leading space, or
    letters to punctuation. Texts are split at these boundaries, and only uncached fragments are
    passed to the tokenizer. Other tokenizer types fall back to encoding whole texts. The cache
    of fragments and their token ids stops growing at ``memo_bytes``.
    """

    def __init__(self, definition: bytes, memo_bytes: int = 2 * ENCODING_BATCH_BYTES):
        self._memo_bytes = memo_bytes
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        vocabulary = self._tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[
            [i for token, i in vocabulary.items() if token.startswith(_SPACE)]
        ] = True

        config = json.loads(definition)
        self._can_cut = _is_plain_byte_level(config)
        added_lead_bytes = [
            token["content"].encode()[0] for token in config["added_tokens"]
        ]
        self._kinds = np.full(256, _SOLID, np.uint8)
        self._kinds[[*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]] = 0
        self._kinds[list(string.ascii_letters.encode())] |= _LETTER
        self._kinds[list(b",.")] |= _MARK

        self._memo_keys = pa.array([], pa.large_binary())
        self._memo_ids = Ragged.of_lists([], ID_TYPE)

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._can_cut:
            return _encode_with_tokenizer(self._tokenizer, texts)
        fragments, offsets = self._cut(Ragged.of_bytes(texts))
        n_cached = len(self._memo_keys)
        indexed = pa.concat_arrays([self._memo_keys, fragments]).dictionary_encode()
        ids = Ragged.stack(
            [self._memo_ids, self._encode_new(indexed.dictionary[n_cached:])]
        )
        if indexed.dictionary.nbytes + ids.values.nbytes <= self._memo_bytes:
            self._memo_keys, self._memo_ids = indexed.dictionary, ids
        return ids.take(indexed.indices[n_cached:]).joined(offsets)

    def _cut(self, texts: Ragged) -> tuple[pa.Array, np.ndarray]:
        """Split texts and return the fragments and the offset of each text's first fragment."""
        data = texts.values
        flags = np.frombuffer(data.tobytes().translate(self._kinds.tobytes()), np.uint8)
        next_is_regular = flags[1:] & _SOLID > 0
        # Do not look ahead past the end of a text: that byte belongs to the next text.
        inner_ends = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(data))]
        next_is_regular[inner_ends - 1] = False
        line_feed = (data[:-1] == ord("\n")) & next_is_regular

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = line_feed | (
            (flags[:-1] & _LETTER > 0) & (flags[1:] & _MARK > 0)
        )
        is_boundary[:-2] |= line_feed | ((data[:-1] == ord(" ")) & next_is_regular)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(data, boundaries).to_binary(), np.searchsorted(
            boundaries, texts.offsets
        )

    def _encode_new(self, fragments: pa.Array) -> Ragged:
        """Encode uncached fragments. Plain words are batched and skip the expensive regex."""
        is_plain = pc.match_substring_regex(
            fragments.view(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        words = Ragged.of_bytes(fragments.filter(is_plain))
        batch_offsets = np.append(np.arange(0, len(words), _WORDS_PER_CALL), len(words))
        ids = _encode_with_tokenizer(
            self._unsplit, words.joined(batch_offsets).to_binary()
        ).values
        word_ids = Ragged(
            ids, np.append(np.flatnonzero(self._opens_word[ids]), len(ids))
        )
        other_ids = _encode_with_tokenizer(
            self._tokenizer, fragments.filter(pc.invert(is_plain))
        )
        return interleave(is_plain.to_numpy(zero_copy_only=False), word_ids, other_ids)


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    strings = texts.cast(pa.large_string()).to_pylist()
    encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return Ragged.of_lists([encoding.ids for encoding in encodings], ID_TYPE)


def _is_plain_byte_level(config: dict) -> bool:
    """Return True if no token of this tokenizer can span a fragment boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, ["dropout", "ignore_merges", "end_of_word_suffix"]))
        and not model.get("continuing_subword_prefix")
        and not any(map(_CROSS_WORD_PATTERN.search, model["vocab"]))
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"^\w|[\s,.]", token["content"])
            for token in config["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def load_encoder(
    definition: bytes, slice_bytes: int = ENCODING_BATCH_BYTES
) -> TokenIdEncoder:
    """Return this worker's encoder, reusing its cache across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenIdEncoder(definition, memo_bytes=2 * slice_bytes)


def encode_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, slice_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, ending in ``end_id``."""
    definition = broadcast_tokenizer(tokenizer_path)

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_text_batches(batches, slice_bytes):
            encoder = load_encoder(definition.value, slice_bytes)
            ids = encoder.encode(batch["text"]).appended(end_id).to_binary()
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids.cast(pa.binary())}
            )

    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return map_batches(texts, encode_batches, "doc_id bigint, ids binary")
