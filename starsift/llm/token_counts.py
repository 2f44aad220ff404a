"""Exact token counts for a SentencePiece BPE model, using vectorised merges over whole batches."""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length
from sentencepiece import SentencePieceProcessor

from starsift.functions import ColumnOrName
from starsift.llm.arrays.merging import MergeTable
from starsift.llm.arrays.ragged import Ragged, lengths_to_offsets
from starsift.llm.tasks import batched_arrow_column, broadcast_tokenizer, sanitize_text

# SentencePiece's whitespace marker.
_SPACE = "▁"


class TokenCounter:
    """Computes token counts that match SentencePiece's ``encode``.

    SentencePiece itself is only used to normalise text and read the vocabulary.
    """

    def __init__(self, definition: bytes):
        self._model = model = SentencePieceProcessor(model_proto=definition)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        pieces = model.id_to_piece(normal_ids)
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError("Only models with byte fallback are supported")
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("Only models whose pieces stay within words are supported")

        # Symbols 0 to 3 represent characters of 1 to 4 UTF-8 bytes that appear in no piece.
        fallback_chars = sorted(set("".join(pieces)) - set(pieces))
        symbol_ids = {
            symbol: i for i, symbol in enumerate([*pieces, *fallback_chars], start=4)
        }
        fallback_sizes = [len(character.encode()) for character in fallback_chars]
        self._tokens_per_symbol = np.array(
            [1, 2, 3, 4, *[1] * len(pieces), *fallback_sizes], np.uint8
        )
        char_counts_by_size = np.diff([0, 0x80, 0x800, 0x10000, sys.maxunicode + 1])
        self._symbol_of = np.repeat(np.arange(4, dtype=np.int32), char_counts_by_size)
        for character in filter(lambda symbol: len(symbol) == 1, symbol_ids):
            self._symbol_of[ord(character)] = symbol_ids[character]

        # Two symbols merge if their concatenation is a piece. Higher-scoring pieces merge first.
        _, ranks = np.unique(
            np.negative(model.get_score(normal_ids)), return_inverse=True
        )
        merge_rules = (
            (
                symbol_ids[piece[:split]],
                symbol_ids[piece[split:]],
                symbol_ids[piece],
                rank,
            )
            for piece, rank in zip(pieces, ranks.tolist())
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        )
        self._merges = MergeTable(merge_rules, len(self._tokens_per_symbol))

    def count(self, texts: pa.Array) -> np.ndarray:
        words, offsets = self._pre_tokens(texts)
        encoded = words.to_binary().dictionary_encode()
        merged = self._merges.merge(Ragged.of_bytes(encoded.dictionary, np.int32))
        tokens_per_word = Ragged(
            self._tokens_per_symbol[merged.values], merged.offsets
        ).sums()
        return Ragged(tokens_per_word[encoded.indices.to_numpy()], offsets).sums()

    def _pre_tokens(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each word's symbols, including leading spaces, and each text's word offset."""
        normalised = [self._model.normalize(text) for text in texts.to_pylist()]
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), "<u4")
        is_space = code_points == ord(_SPACE)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(self._symbol_of[code_points], boundaries), np.searchsorted(
            boundaries, text_offsets
        )


@lru_cache(maxsize=1)
def _load_counter(definition: bytes) -> TokenCounter:
    return TokenCounter(definition)


def token_count(text: ColumnOrName, model_path: str) -> Column:
    """Count the tokens in the full text, excluding BOS and EOS tokens. Null text counts as 0."""
    model_broadcast = broadcast_tokenizer(model_path)

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_load_counter(model_broadcast.value).count(texts))

    return batched_arrow_column(count, "bigint", sanitize_text(text))


def count_tokens(documents: DataFrame, model_path: str, max_tokens: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` flag.

    Only ``doc_id`` and ``text`` are read. There is one output row per input row regardless of its
    id, so empty input gives empty output. Null text counts as empty, and long text is not truncated.
    """
    counts = documents.select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("bigint").alias("n_bytes"),
        token_count("text", model_path).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > max_tokens)
