"""Tests for theme matching with large dictionaries. All keywords and reviews are synthetic."""

from __future__ import annotations

import random

import pytest

from starsift import schemas
from starsift.learning.phrases import learn_theme_phrases
from starsift.operators import keyword_index
from starsift.operators.keyword_index import KeywordIndex, theme_matcher
from starsift.operators.themes import ThemeRules
from starsift.plans.catalog import named_queries
from starsift.plans.sql import render_sql
from tests.compare import assert_matches_sql
from tests.tables import THEME_RULES, generate_edge_case_text, make_df, collect_tuples

REVIEWS_SCHEMA = "row_no bigint, review string"


@pytest.mark.parametrize("shard_bytes", [1 << 20, 5_000])
def test_index_matches_inline_rules(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(keyword_index, "BROADCAST_BYTES", shard_bytes)
    rng = random.Random(1)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("aab ", k=rng.randint(1, max_length)))

    random_rules = [
        (f"Theme {n % 4}", 20 - n, [random_text(12) for _ in range(40)])
        for n in range(6)
    ]
    rules_df = make_df(
        spark,
        schemas.THEME_RULES.schema,
        [*THEME_RULES, *random_rules, ("Odd", 0, ["é"])],
    )
    texts = [
        *[generate_edge_case_text(rng) for _ in range(300)],
        *[random_text(30) for _ in range(300)],
    ]
    reviews_df = make_df(
        spark, REVIEWS_SCHEMA, [*enumerate(texts), (None, "otp"), (None, "otp")]
    )

    index = KeywordIndex(rules_df)
    inline_rules = ThemeRules.from_table(rules_df)
    assert index.themes == inline_rules.themes
    for method, options in {
        "scores": {},
        "assign": {"score": "score"},
        "audit": {},
    }.items():
        actual_df, expected_df = (
            getattr(matcher, method)(reviews_df, **options)
            for matcher in (index, inline_rules)
        )
        assert actual_df.columns == expected_df.columns and collect_tuples(
            actual_df
        ) == collect_tuples(expected_df)


@pytest.mark.parametrize(
    "name", ["assign_theme", "aspect_sentiment", "unthemed_phrases"]
)
def test_queries_match_sql_above_inline_keyword_limit(
    spark, awkward_folder, monkeypatch, name
):
    monkeypatch.setattr(keyword_index, "MAX_INLINE_KEYWORDS", 3)
    assert_matches_sql(
        named_queries()[name](spark, awkward_folder), render_sql(name), awkward_folder
    )


def test_index_scales_to_200k_keywords(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(3, 8))) for _ in range(900)]
    theme_by_keyword = {}
    while len(theme_by_keyword) < 200_000:
        # All keywords share a prefix, so indexing on leading n-grams would require checking them all.
        theme_by_keyword[f"the bank {rng.choice(words)} {rng.choice(words)}"] = (
            rng.randrange(50)
        )
    rules = [
        (str(theme), theme, [keyword]) for keyword, theme in theme_by_keyword.items()
    ]
    texts = [
        " ".join(rng.choices([*words, *["the bank"] * 300], k=30)) for _ in range(500)
    ]

    index = theme_matcher(make_df(spark, schemas.THEME_RULES.schema, rules))
    assert index.entries.groupBy("gram").count().groupBy().max("count").first()[0] < 50

    expected = {}
    for row_no, text in enumerate(texts):
        substrings = {
            text[start:][:length]
            for start in range(len(text))
            for length in range(16, 27)
        }
        for keyword in sorted(substrings & theme_by_keyword.keys()):
            expected.setdefault((row_no, str(theme_by_keyword[keyword])), []).append(
                keyword
            )
    scores_df = index.scores(make_df(spark, REVIEWS_SCHEMA, enumerate(texts)))
    assert {
        row[:2]: row[2]
        for row in collect_tuples(scores_df, "row_no", "theme", "matched")
    } == expected
    assert len(expected) > 400


def test_rules_are_evaluated_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    rules_df = make_df(spark, schemas.THEME_RULES.schema, THEME_RULES)
    KeywordIndex(rules_df.mapInArrow(count_rows, rules_df.schema))
    assert row_counter.value == len(THEME_RULES)


@pytest.mark.parametrize(("batch_rows", "most_rows"), [(10_000, 1), (70, 6)])
def test_staged_matches_are_grouped_by_text(
    spark, monkeypatch, settings, batch_rows, most_rows
):
    keywords = [f"fault {n:03}" for n in range(200)]
    index = KeywordIndex(
        make_df(spark, schemas.THEME_RULES.schema, [("Faults", 1, keywords)])
    )
    staged_dfs = []
    original_stage = keyword_index.stage

    def spy_stage(df):
        staged_dfs.append(original_stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(keyword_index, "stage", spy_stage)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    themed_df = index.assign(
        make_df(spark, REVIEWS_SCHEMA, [(1, " ".join(keywords * 2))]), score="score"
    )
    assert collect_tuples(themed_df, "identified_theme", "score") == [("Faults", 200)]
    assert max(df.count() for df in staged_dfs) == most_rows


def test_small_dictionary_is_inlined_and_empty_index_matches_nothing(spark):
    rules_df = make_df(spark, schemas.THEME_RULES.schema, THEME_RULES)
    reviews = [(1, "slow")]
    assert isinstance(theme_matcher(rules_df), ThemeRules)
    themed_df = KeywordIndex(rules_df.limit(0)).assign(
        make_df(spark, REVIEWS_SCHEMA, reviews)
    )
    assert collect_tuples(themed_df) == [(1, "slow", "General Feedback")]


def test_learned_phrases_require_min_support_from_distinct_texts(spark):
    access_theme = "Account Access Issues"
    tagged_df = make_df(
        spark,
        "review_text string, identified_theme string",
        [
            *[(f"{n} Kicked out! {n} this app", access_theme) for n in range(3)],
            ("this app", "General Feedback"),
            ("kicked out", None),
            *[("same words", access_theme)] * 5,
            *[(f"{n} lovely people", "General Feedback") for n in range(3)],
        ],
    )
    rules_df = make_df(spark, schemas.THEME_RULES.schema, THEME_RULES)
    assert collect_tuples(learn_theme_phrases(tagged_df, rules_df)) == [
        (access_theme, 1, ["kicked out"])
    ]
