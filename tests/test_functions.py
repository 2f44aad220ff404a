from __future__ import annotations

import random
import string
import unicodedata
from collections import Counter
from datetime import date

import pytest
import regex
from pyspark.sql.functions import col

from starsift.functions import arrays, labels, numbers, text
from starsift.functions.dates import parse_date, format_month, utc_day
from tests.tables import generate_edge_case_text, evaluate

TEXTS = [generate_edge_case_text(random.Random(seed)) for seed in range(300)]


def assert_evaluates_to(spark, expression, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_whitespace_matches_unicode_property():
    bmp_chars = "".join(map(chr, range(0x10000)))
    assert list(text.WHITE_SPACE) == regex.findall(r"\p{White_Space}", bmp_chars)


def test_strip_and_is_blank_handle_whitespace_consistently(spark):
    assert_evaluates_to(
        spark,
        text.strip("x"),
        {f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}": "a b", None: None},
    )
    assert_evaluates_to(
        spark,
        text.is_blank("x"),
        {
            None: True,
            "": True,
            text.WHITE_SPACE: True,
            "\N{ZERO WIDTH SPACE}": False,
            " a": False,
        },
    )


def test_normalize(spark):
    assert_evaluates_to(
        spark,
        text.normalize("x"),
        {
            "Check https://example.com for help": "check for help",
            "  Don't  CRASH!\n": "don't crash",
            "seewww.x.example/a b": "see b",
            "http is fine, www. too": "http is fine www too",
            "Café": "caf",
            "ሰላም": "",
            None: "",
        },
    )


def test_has_normalized_text_is_consistent_with_normalize(spark):
    assert all(
        evaluate(
            spark, text.has_normalized_text("x") == (text.normalize("x") != ""), TEXTS
        )
    )


def test_stop_words_are_removed_before_building_ngrams(spark):
    words = text.words("x", ["is", "the", "it's"])
    assert_evaluates_to(
        spark,
        text.ngrams(words),
        {
            "The app is slow, I don't": ["app", "slow", "don", "app slow", "slow don"],
            "slow": ["slow"],
            None: [],
        },
    )
    assert_evaluates_to(
        spark,
        text.ngrams(words, 3, 3),
        {"aa bb cc dd": ["aa bb cc", "bb cc dd"], "aa bb": []},
    )


def test_tokens_match_python_reference(spark):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices("a👍!.' ", k=12)) for _ in range(500)]

    def tokenize_in_python(review):
        raw_tokens = regex.findall(r"\P{White_Space}+", review or "")
        return [
            stripped if len(stripped := token.strip(string.punctuation)) > 2 else token
            for token in raw_tokens
        ]

    assert evaluate(spark, text.tokens("x"), texts) == list(
        map(tokenize_in_python, texts)
    )


def test_ascii_fold_matches_nfkd_normalization(spark):
    texts = [*TEXTS, "Café ﬁ ½ ™\xa0Straße 𝐛old"]
    expected = [
        value and regex.sub(r"[^\x00-\x7f]", "", unicodedata.normalize("NFKD", value))
        for value in texts
    ]
    assert evaluate(spark, text.ascii_fold("x"), texts) == expected
    assert expected[-1] == "Cafe fi 12 TM Strae bold"


def test_fingerprint_avoids_collisions_across_bank_and_text(spark):
    pairs = [("a", "b:c"), ("a:b", "c"), (None, "x"), ("", "x"), ("A", "x")]
    pairs += [("a", "x"), ("a", " X")]
    keys = evaluate(
        spark, text.fingerprint("x.b", "x.t"), pairs, "struct<b:string,t:string>"
    )
    assert len(set(keys)) == 6 and keys[-1] == keys[-2]


def test_dates_are_parsed_to_utc(spark):
    assert_evaluates_to(
        spark,
        utc_day("x"),
        {
            "2023-12-25": date(2023, 12, 25),
            "2024-06-01T12:00:00Z": date(2024, 6, 1),
            "\xa02025-03-31T22:15:00-05:00 ": date(2025, 4, 1),
            "2025-01-01 00:29:59.999+00:30": date(2024, 12, 31),
            "2025-03-09 02:30:00": date(2025, 3, 9),
            **dict.fromkeys([None, "invalid", "2025-02-29", "2025"]),
            **dict.fromkeys(["2025-01-01T25:00:00", "2025-01-01Z"]),
        },
    )
    assert_evaluates_to(
        spark,
        format_month(utc_day("x")),
        {"2025-03-31T22:15:00-05:00": "2025-04", "": None},
    )


def test_ratings_are_parsed_to_integers(spark):
    assert_evaluates_to(
        spark,
        numbers.parse_rating("x"),
        {
            "1": 1,
            " 5 ": 5,
            "4.7": 4,
            "3e0": 3,
            "+2.": 2,
            **dict.fromkeys(
                [None, "", "6", "5.7", "0.9", "3,5", "NaN", "five", "4d", "1e999"]
            ),
        },
    )


def test_ratios_are_rounded_exactly(spark):
    numerator = col("x.part")
    denominator = col("x.whole")
    data_type = "struct<part:bigint,whole:bigint>"
    assert_evaluates_to(
        spark,
        numbers.format_percent(numerator, denominator),
        {
            (1, 8): "12",
            (3, 8): "38",
            (23, 40): "58",
            (0, 0): "0",
            (10**14 + 1, 8 * 10**14): "13",
        },
        data_type,
    )
    assert_evaluates_to(
        spark,
        numbers.format_mean(numerator, denominator),
        {
            (107, 40): "2.68",
            (25, 8): "3.12",
            (0, 3): "0.00",
            (None, 0): "nan",
        },
        data_type,
    )


def test_rating_to_label(spark):
    assert_evaluates_to(
        spark,
        labels.rating_to_label(col("x")),
        {
            5: "positive",
            4: "positive",
            3: "neutral",
            2: "negative",
            1: "negative",
            None: "neutral",
        },
        "int",
    )


def test_compound_labels_and_confidence(spark):
    assert_evaluates_to(
        spark,
        labels.compound_to_label(col("x")),
        {
            0.8: "positive",
            0.05: "positive",
            0.01: "neutral",
            -0.05: "negative",
            -0.6: "negative",
        },
        "double",
    )
    confidence = labels.compound_confidence(col("x"))
    assert_evaluates_to(spark, confidence, {0.8: 0.8, -0.6: 0.6, 0.01: 0.99}, "double")


def test_low_confidence_predictions_are_neutral(spark):
    assert_evaluates_to(
        spark,
        labels.prediction_to_label(col("x.label"), col("x.score")),
        {
            ("POSITIVE", 0.92): "positive",
            ("NEGATIVE", 0.88): "negative",
            ("pos", 0.55): "neutral",
            ("neg", 0.45): "neutral",
            ("is_Pos", 0.551): "positive",
            ("POSITIVE", 0.5): "neutral",
            ("LABEL_1", 0.9): "negative",
        },
        "struct<label:string,score:double>",
    )


def test_tally_matches_python_counter(spark):
    rng = random.Random(2)
    inputs = [rng.choices([None, 1, 2, 3], k=length) for length in range(12)]
    actual = evaluate(spark, arrays.tally("x"), inputs, "array<int>")
    for values, value_counts in zip(inputs, actual):
        expected = sorted(Counter(filter(None, values)).items())
        assert [tuple(entry.values()) for entry in value_counts] == expected


def test_let_evaluates_each_binding_once(spark):
    uuids = arrays.let(
        n=col("x"), draw="uuid()", all="transform(sequence(1, $n), i -> $draw)"
    )
    assert [len(set(row)) for row in evaluate(spark, uuids, [5, 5], "int")] == [1, 1]


def test_parse_rating_avoids_floating_point_rounding(spark):
    assert_evaluates_to(
        spark,
        numbers.parse_rating("x"),
        {
            "4.99999999999999999": 4,
            "0.99999999999999999": None,
            "5.00000000000000001": None,
            f"1.{'9' * 60}": 1,
            "500e-2": 5,
            "0.050E+2": 5,
            "+04.5": 4,
            "50": None,
            "-3": None,
        },
    )


def test_parse_date_with_custom_formats(spark):
    assert_evaluates_to(
        spark,
        parse_date("x", ["MM/DD/YYYY", "DD/MM/YYYY", "D.M.YYYY"]),
        {
            "2024-01-15": date(2024, 1, 15),
            " 01/02/2024\xa0": date(2024, 1, 2),
            "15/01/2024": date(2024, 1, 15),
            "5.1.2024": date(2024, 1, 5),
            "5x1x2024": None,
            "1/2/2024": None,
            "02/30/2024": None,
            "01/02/0000": None,
            "01/02/2024 x": None,
            None: None,
        },
    )
    with pytest.raises(ValueError, match="date form"):
        parse_date("x", ["MM/DD/YY"])
