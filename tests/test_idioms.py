"""Test lexicon scoring of idioms and emoji against hand-computed values for synthetic reviews."""

from __future__ import annotations

import math
import random

import pytest

from starsift import schemas
from starsift.cli import main
from starsift.operators import dictionaries
from starsift.operators.idioms import Idioms
from starsift.operators.lexicon import Lexicon
from tests.tables import (
    LEXICON,
    MODIFIERS,
    generate_edge_case_text,
    make_df,
    collect_tuples,
)

# Each case is (review text, matched entries, sum of token valences).
CASES = [
    ("I am (Fed\xa0\nup).", ["fed up"], -2.2),
    ("fed, up", [], 0),
    ("so FED UP now", ["fed up"], -2.2 - 0.293 - 0.733),
    ("not fed up", ["fed up"], -2.2 * -0.74),
    # Words in a matched idiom neither act as modifiers nor contribute their own valences.
    ("not working good", ["not working"], -2 + 1.9),
    ("still no good", ["still no"], -1 + 1.9),
    # The longest match takes precedence; if two matches overlap, the earlier one is used.
    ("still no option", ["still no option"], -1.5),
    ("expires at once at once", ["expires at once", "at once"], -1.5 + 1),
    # Each idiom counts as one token, so the last word is still within the negation window.
    ("not would like would like good", ["would like"] * 2, 1.9 * -0.74),
    ("good👍🏽👍but❤️!", ["👍", "👍", "❤"], (1.9 + 2 + 2) * 0.5 + 3 * 1.5 + 0.292),
    ("isn't 👎 🙂", ["👎"], -2 * -0.74),
    ("fed up 👍 " * 4000, ["fed up", "👍"] * 4000, -800),
    ("still", [], 0),
    (" ", [], 0),
    (None, [], 0),
]


def scores(spark, idioms: Idioms | None, texts) -> list[tuple]:
    words_df = make_df(spark, schemas.LEXICON.schema, [*LEXICON, ("like", 1.5)])
    lexicon = Lexicon(
        words_df, make_df(spark, schemas.MODIFIERS.schema, MODIFIERS), idioms
    )
    reviews_df = make_df(spark, "row_no int, review string", enumerate(texts))
    scored_df = lexicon.score(reviews_df, matched="found")
    return [row[1:] for row in collect_tuples(scored_df, "row_no", "found", "compound")]


def compound(valence_sum: float) -> float:
    return round(valence_sum / math.sqrt(valence_sum**2 + 15), 4)


@pytest.mark.parametrize("inline_words", [100, 0])
def test_overlaps_negation_capitals_and_emoji(spark, monkeypatch, inline_words):
    monkeypatch.setattr(dictionaries, "MAX_INLINE_WORDS", inline_words)
    actual = scores(spark, Idioms.standard(spark), [text for text, _, _ in CASES])
    assert actual == [
        (matched, compound(valence_sum)) for _, matched, valence_sum in CASES
    ]


def test_custom_idioms_are_normalized_and_matches_do_not_overlap(spark):
    entries = [
        ("Ha  HA!", 1.0),
        ("ha ha", 3.0),
        ("⭐️", 1.0),
        ("⭐⭐", 4.0),
        ("oh, no", -3.0),
    ]
    invalid_entries = [(None, 1.0), ("", 1.0), ("!", 1.0), ("good", None)]
    idioms = Idioms(make_df(spark, schemas.IDIOMS.schema, entries + invalid_entries))
    assert scores(spark, idioms, ["ha ha ha ha ha", "⭐⭐⭐", '"Oh, no" good 👍']) == [
        (["ha ha"] * 2, compound(4)),
        (["⭐⭐", "⭐"], compound(5)),
        (["oh, no"], compound(-1.1)),
    ]


def test_scores_are_unchanged_when_no_idioms_match(spark):
    texts = [generate_edge_case_text(random.Random(seed)) for seed in range(400)]
    for entries in [], [("good heavens", 1.0), ("🙂", 1.0)]:
        idioms = Idioms(make_df(spark, schemas.IDIOMS.schema, entries))
        assert scores(spark, idioms, texts) == scores(spark, None, texts)


@pytest.mark.parametrize(
    ("option", "label"),
    [
        ("", "positive"),
        ("--idioms", "negative"),
        ("--idioms {0}/idioms.json", "neutral"),
    ],
)
def test_analyze_command_supports_idioms_option(spark, tmp_path, option, label):
    df = make_df(
        spark, schemas.CLEAN.schema, [(1, "good grief 😡", 1, "2025-01-01", "A", "Web")]
    )
    df.write.parquet(f"{tmp_path}/clean.parquet")
    (tmp_path / "words.txt").write_text("good\t1.9\n")
    (tmp_path / "idioms.json").write_text('{"entry": "good grief", "valence": 0}')
    command = "analyze --input {0}/clean.parquet --output {0}/out.parquet --lexicon {0}/words.txt"
    assert not main(f"{command} {option}".format(tmp_path).split())
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/out.parquet"), "sentiment_label"
    ) == [(label,)]
