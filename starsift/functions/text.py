"""Trimming, normalization, tokenization and ASCII folding for review text."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    btrim,
    call_function,
    coalesce,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    rlike,
    sha2,
    split,
    unhex,
    when,
)
from pyspark.sql.types import StringType

from starsift.functions import ColumnOrName, as_column
from starsift.functions.arrays import nested_literal, let

# All characters with the Unicode White_Space property; Spark's trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"
_URL_PATTERN = rf"(?:http|www\.){_NON_WHITESPACE_PATTERN}+"
_ALLOWED_CHAR_PATTERN = "[a-z0-9']"
_WORD_PATTERN = "[a-z0-9]{2,}"
# Han characters and symbols such as emoji are single-character tokens; other scripts match as runs.
_UNICODE_WORD_PATTERN = r"[\p{IsHan}\p{So}]|[\p{L}\p{M}\p{N}&&\P{IsHan}]{2,}"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_CLAUSE_END_PATTERN = rf"\n|(?<=[.!?;])(?={_WHITESPACE_PATTERN})|(?<={_WHITESPACE_PATTERN})(?i:but)(?={_WHITESPACE_PATTERN})"

# A token's core is the token without leading and trailing ASCII punctuation.
_NON_PUNCTUATION_PATTERN = r"[^\p{IsWhite_Space}\p{Punct}]"
_TOKEN_CORE_PATTERN = (
    f"{_NON_PUNCTUATION_PATTERN}{_NON_WHITESPACE_PATTERN}+{_NON_PUNCTUATION_PATTERN}"
)
_TOKEN_PATTERN = rf"(?:\p{{Punct}}++(?={_TOKEN_CORE_PATTERN}))?+({_TOKEN_CORE_PATTERN}|{_NON_WHITESPACE_PATTERN}+){_NON_WHITESPACE_PATTERN}*+"


def or_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether ``text`` is null, empty or only Unicode whitespace. Never returns null."""
    return isnull(text) | ~rlike(text, lit(_NON_WHITESPACE_PATTERN))


def find_all(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return all regex matches in order."""
    return regexp_extract_all(text, lit(pattern), group)


def find_keywords(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return the lowercase ``keywords`` found in ``text`` by case-insensitive substring match."""
    return let(
        text=lower(or_empty(text)),
        keywords=nested_literal(list(keywords), "array<string>"),
        found="filter($keywords, keyword -> contains($text, keyword))",
    )


def full_match_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, allowing surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"


def fingerprint(bank: ColumnOrName, text: ColumnOrName) -> Column:
    """Build a SHA-256 deduplication key from the bank and the trimmed, lowercased review text.

    Grouping on it shuffles 32 bytes instead of a second copy of the text. The length prefix
    makes the bank/text boundary unambiguous and distinguishes a null bank from an empty one.
    """
    prefix = coalesce(length(bank), lit(-1)).cast("string")
    return unhex(sha2(concat_ws(":", prefix, bank, lower(strip(text))), 256))


def _lowercase_and_strip_urls(text: ColumnOrName) -> Column:
    # Few reviews contain a URL, and a substring check is much cheaper than the regex.
    return let(
        text=lower(or_empty(text)),
        unlinked=f"""if(
        contains($text, 'http') OR contains($text, 'www.'),
        regexp_replace($text, r'{_URL_PATTERN}', ''),
        $text
    )""",
    )


def normalize(text: ColumnOrName) -> Column:
    """Lowercase, strip URLs and join runs of ``[a-z0-9']`` with spaces. Never returns null."""
    return array_join(
        find_all(_lowercase_and_strip_urls(text), f"{_ALLOWED_CHAR_PATTERN}+"), " "
    )


def has_normalized_text(text: ColumnOrName) -> Column:
    """Check whether ``normalize(text)`` would be non-empty, without computing it."""
    return _lowercase_and_strip_urls(text).rlike(_ALLOWED_CHAR_PATTERN)


def words(text: ColumnOrName, stop_words: Collection[str] = ()) -> Column:
    """Extract normalized alphanumeric tokens of two or more characters, excluding stop words."""
    matches = find_all(_lowercase_and_strip_urls(text), _WORD_PATTERN)
    # Only stop words matching the word pattern can occur, and those need no SQL escaping.
    in_list = ", ".join(
        f"'{word}'" for word in sorted(stop_words) if re.fullmatch(_WORD_PATTERN, word)
    )
    if not in_list:
        return matches
    return call_function("filter", matches, expr(f"word -> word NOT IN ({in_list})"))


def tokenize_unicode(text: ColumnOrName, stop_words: Collection[str] = ()) -> Column:
    """Tokenize like ``words``, but support all scripts and treat emoji as separate tokens."""
    matches = find_all(_lowercase_and_strip_urls(text), _UNICODE_WORD_PATTERN)
    return (
        F.filter(matches, lambda word: ~word.isin(*stop_words))
        if stop_words
        else matches
    )


def clauses(text: ColumnOrName) -> Column:
    """Split text into non-blank clauses on newlines, sentence boundaries and the word "but"."""
    return F.filter(split(text, _CLAUSE_END_PATTERN), lambda clause: ~is_blank(clause))


def ngrams(tokens: ColumnOrName, min_n: int = 1, max_n: int = 2) -> Column:
    """Return all space-joined n-grams of ``min_n`` to ``max_n`` tokens."""

    def build_ngram_sql(n: int) -> str:
        prefix = "".join(f"$tokens[i + {offset}], ' ', " for offset in range(n - 1))
        sql = f"transform(slice($tokens, {n}, size($tokens)), (word, i) -> concat({prefix}word))"
        return sql if n > 1 else "$tokens"

    sizes = range(min_n, max_n + 1)
    return let(
        tokens=as_column(tokens),
        runs=f"concat({', '.join(map(build_ngram_sql, sizes))})",
    )


def extract_alpha_tokens(text: ColumnOrName) -> Column:
    """Extract lowercased alphabetic tokens in any script."""
    return find_all(lower(or_empty(text)), r"\p{L}+")


def tokens(text: ColumnOrName) -> Column:
    """Tokenize on whitespace, preserving case.

    Leading and trailing punctuation is stripped if more than two characters remain, which turns
    ``good!!`` into ``good`` and leaves emoticons such as ``:)`` intact.
    """
    return find_all(or_empty(text), _TOKEN_PATTERN, group=1)


def is_mostly_non_latin(text: ColumnOrName) -> Column:
    """Check whether more than half of the letters in ``text`` are outside A-Z and a-z."""

    def count_letters(pattern: str) -> Column:
        return length(array_join(find_all(text, pattern), ""))

    return ~_is_ascii(text) & (
        count_letters(r"\p{L}+") > 2 * count_letters("[A-Za-z]+")
    )


def _is_ascii(text: ColumnOrName) -> Column:
    return length(text) == octet_length(text)


def ascii_fold(text: ColumnOrName) -> Column:
    """Normalize to NFKD and drop non-ASCII characters, so that ``Café`` becomes ``Cafe``.

    Spark has no Unicode normalization, so this uses an Arrow UDF. Most values are already ASCII
    and are not sent to the Python worker.
    """

    @arrow_udf(StringType())
    def fold(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFKD"), r"[^\x00-\x7f]+", ""
        )

    return coalesce(fold(when(~_is_ascii(text), as_column(text))), text)
