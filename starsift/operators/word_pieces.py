"""Encode text as token ids for a neural model, caching per word where the result is identical."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, islice
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Per-worker cache limits: the number of words, and the maximum characters per word.
_WORD_CACHE_SIZE = 1 << 17
_MAX_CACHED_WORD_LENGTH = 32


def id_encoder(tokenizer: Tokenizer, max_tokens: int) -> Callable[[str], list[int]]:
    """Return a text-to-token-ids encoder that adds special tokens and truncates without padding."""
    tokenizer.enable_truncation(max_tokens)
    tokenizer.no_padding()
    probe = tokenizer.encode("a")
    if not (_is_bert_tokenizer(tokenizer) and probe.special_tokens_mask == [1, 0, 1]):
        return lambda text: tokenizer.encode(text).ids

    def encode_word(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    encode_word_cached, (cls_id, _, sep_id) = (
        lru_cache(_WORD_CACHE_SIZE)(encode_word),
        probe.ids,
    )

    def encode(text: str) -> list[int]:
        ids_per_word = (
            (
                encode_word_cached(word)
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else encode_word(word)
            )
            for word in text.split(" ")
        )
        return [
            cls_id,
            *islice(chain.from_iterable(ids_per_word), max_tokens - 2),
            sep_id,
        ]

    return encode


def _is_bert_tokenizer(tokenizer: Tokenizer) -> bool:
    """Check for a BERT-style tokenizer, which processes space-separated words independently."""
    config = json.loads(tokenizer.to_str())
    component_types = [
        (config[name] or {}).get("type")
        for name in ("normalizer", "pre_tokenizer", "model")
    ]
    has_simple_tokens = all(
        re.fullmatch("[!-~]+", token["content"]) for token in config["added_tokens"]
    )
    return has_simple_tokens and component_types == [
        "BertNormalizer",
        "BertPreTokenizer",
        "WordPiece",
    ]
