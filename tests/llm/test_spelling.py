"""Tests for spelling variant grouping. All words and misspellings here are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from starsift.llm import queries, spelling
from starsift.llm.arrays.ragged import Ragged
from starsift.llm.spelling import Neighbourhoods, SpellingVariants
from tests.llm.brute_force import lower_words
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, edge_case_texts
from tests.tables import make_df, collect_tuples


def generate_single_edits(word, alphabet) -> set:
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    deletions = {head + tail[1:] for head, tail in splits}
    return deletions | {
        head + char + tail[skip:]
        for head, tail in splits
        for char in alphabet
        for skip in (0, 1)
    }


def brute_force(texts) -> list[tuple]:
    raw_counts = Counter(
        re.findall("[a-zÀ-ÿ]+", " ".join(w for t in texts for w in lower_words(t)))
    )
    counts = {word: n for word, n in raw_counts.items() if len(word) >= 5 and n >= 3}
    alphabet = set("".join(counts))
    neighbours = {
        word: counts.keys() & generate_single_edits(word, alphabet) - {word}
        for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word] or [word], key=lambda w: (-counts[w], w))
        for word in counts
    }
    corrections = {
        word: best
        for word, best in top_neighbour.items()
        if counts[best] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def group_variants(docs_df, **options) -> list[tuple]:
    variants = SpellingVariants(**options)
    return collect_tuples(variants.group(variants.occurrences(docs_df)))


def test_resolves_corrections_ties_and_chains(spark):
    counts = {
        "Colour": 48,
        "color": 24,
        "colo": 99,
        "dolor": 12,
        "dolar": 6,
        "molar": 3,
        "solar": 6,
        "Élan-vital": 3,
        "élans": 6,
        "Élans": 3,
        "colours": 2,
        "cloour": 3,
    }
    texts = [f"{word}, " * n for word, n in counts.items()]
    assert group_variants(documents(spark, texts)) == [
        ("cloour", None, "cloour", 3, 0, None),
        ("color", "colour", "colour", 24, 2, 48),
        ("colour", None, "colour", 48, 1, None),
        ("dolar", "dolor", "colour", 6, 3, 12),
        ("dolor", "color", "colour", 12, 2, 24),
        ("molar", "dolar", "colour", 3, 2, 6),
        ("solar", None, "solar", 6, 2, None),
        ("vital", None, "vital", 3, 0, None),
        ("Élans", "élans", "élans", 3, 1, 6),
        ("élans", None, "élans", 6, 1, None),
    ]


def test_edited_keys_match_full_edit_neighbourhood():
    def make_neighbourhoods(words) -> Neighbourhoods:
        return Neighbourhoods(Ragged.of_lists(list(words), np.uint8))

    words = [(1,), (2, 2, 2), (1, 3, 2, 3, 1, 1)]
    edited_keys = np.array(list(make_neighbourhoods(words).edited_keys(3)))
    for row, word in enumerate(words):
        expected = make_neighbourhoods(
            generate_single_edits(word, [(1,), (2,), (3,)])
        ).keys
        assert set(
            edited_keys[:, make_neighbourhoods(words).rows == row].ravel()
        ) == set(expected)


@pytest.mark.parametrize(("symbols", "crowd"), [(8, 64), (2, 3), (1, 1)])
def test_dense_vocabulary_matches_brute_force_across_alphabet_and_bucket_sizes(
    spark, symbols, crowd
):
    rng = random.Random(symbols)
    words = ["".join(rng.choices("aiqbé", k=rng.randint(4, 7))) for _ in range(3000)]
    texts = [f"{word} " * int(200 ** rng.random()) for word in words]
    assert group_variants(
        documents(spark, texts), symbols=symbols, crowd=crowd
    ) == brute_force(texts)


def test_avoids_pairwise_comparison_when_all_words_share_reduced_form(spark):
    # These letters hash to the same symbol, so 65,536 words would produce four billion pairs.
    words_df = make_df(
        spark, "word string", zip(map("".join, product("aiqy", repeat=8)))
    )
    result_df = SpellingVariants(min_count=1).group(words_df)
    assert collect_tuples(result_df.groupBy("n_near").count()) == [(24, 65_536)]


def test_saturated_bloom_filter_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BROADCAST_BYTES", 8)
    assert (
        group_variants(documents(spark, edge_case_texts() * 2))
        == brute_force(edge_case_texts() * 2)
        != []
    )


def test_verifies_edits_at_every_position_in_long_words(spark):
    word = "".join(random.Random(0).choices("ai", k=70))
    texts = [f"{variant} " * 3 for variant in generate_single_edits(word, "ai")] + [
        f"{word} " * 3
    ]
    assert group_variants(documents(spark, texts), crowd=1000) == brute_force(texts)


def test_handles_very_long_words_null_ids_and_empty_table(spark):
    long_word = "abc" * 20_000
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, long_word)] * 3 + [(1, f"{long_word}d")] * 6 + [(2, None)],
    )
    assert group_variants(docs_df) == [
        (long_word, f"{long_word}d", f"{long_word}d", 3, 1, 6),
        (f"{long_word}d", None, f"{long_word}d", 6, 1, None),
    ]
    assert group_variants(docs_df.limit(0)) == []


def test_query_matches_brute_force(spark, sample_folder, sample_texts):
    actual = collect_tuples(queries.spelling_variants(spark, sample_folder))
    assert actual == brute_force(sample_texts.values())
