from __future__ import annotations

from pyspark.sql.functions import avg, col, when

from starsift.functions.labels import rating_to_label
from starsift.functions.numbers import parse_rating
from starsift.functions.text import is_mostly_non_latin
from starsift.operators.translation import Glossary
from starsift.plans.inputs import Inputs
from starsift.plans.sql import render_sql
from starsift.plans.tagging import translate_and_score
from tests.compare import assert_same_rows, run_sql
from tests.tables import collect_dicts, make_df, collect_tuples


def test_glossary_translation_lets_english_rules_tag_mixed_language_reviews(
    spark, awkward_folder
):
    # The glossary and its languages are synthetic test data.
    entries = [("дозу", "not"), ("ሎሚኩ", "good"), ("zübé", "log in")]
    glossary = Glossary(make_df(spark, "token string, english string", entries))
    reviews_df = make_df(
        spark,
        "review string",
        [("Дозу ሎሚኩ,\n the ZÜBÉ!",), ("zübéx 5",), ("",), (None,)],
    )
    tagged_df = (
        Inputs(spark, awkward_folder)
        .tagger()
        .tag(glossary.translate(reviews_df), "translated")
    )
    columns = ["translated", "translated_words", "sentiment_label", "identified_theme"]
    assert collect_tuples(tagged_df, *columns) == [
        (None, 0, "neutral", "General Feedback"),
        ("", 0, "neutral", "General Feedback"),
        ("not good,\n the log in!", 3, "negative", "Account Access Issues"),
        ("zübéx 5", 0, "neutral", "General Feedback"),
    ]


def test_glossary_preserves_proper_nouns_and_reports_missing_terms(spark):
    # The glossary and its language are synthetic test data.
    entries = [("mabo", "bad"), ("ki", "app")]
    glossary = Glossary(make_df(spark, "token string, english string", entries))
    texts = [
        "Mabo ki",
        "good branch in Mabo",
        "ki Mabo zuzu",
        "ki in mabo",
        "zuzu. Mabo ki",
    ]
    reviews_df = make_df(spark, "review string", zip(texts))
    assert [
        text
        for _, text in collect_tuples(
            glossary.translate(reviews_df), "review", "translated"
        )
    ] == [
        "bad app",
        "good branch in Mabo",
        "app bad zuzu",
        "app in bad",
        "zuzu. bad app",
    ]
    assert collect_tuples(glossary.gaps(reviews_df)) == [("zuzu", 2, 2)]


def test_translated_review_tags_meet_coverage_and_accuracy_thresholds(
    spark, sample_folder
):
    non_latin_df = Inputs(spark, sample_folder)["raw_reviews"].filter(
        is_mostly_non_latin("review")
    )
    ratings_df = non_latin_df.select(
        "row_no", parse_rating("rating").alias("stars")
    ).filter("stars != 3")
    is_non_neutral = col("sentiment_label") != "neutral"
    matches_rating = col("sentiment_label") == rating_to_label(col("stars"))
    tagged_df = translate_and_score(spark, sample_folder).join(ratings_df, "row_no")
    sentiment_coverage, accuracy, theme_coverage = tagged_df.agg(
        avg(is_non_neutral.cast("int")),
        avg(when(is_non_neutral, matches_rating.cast("int"))),
        avg((col("identified_theme") != "General Feedback").cast("int")),
    ).first()
    assert sentiment_coverage >= 0.4 and accuracy >= 0.85 and theme_coverage >= 0.2


def test_untranslated_reviews_match_baseline_tags(spark, sample_folder):
    actual_rows = collect_dicts(translate_and_score(spark, sample_folder))
    baseline_rows = run_sql(
        f"""
        SELECT row_no, review AS translated, 0 AS translated_words, tags.* EXCLUDE (row_no, bank)
        FROM raw_reviews JOIN ({render_sql("stream_analyze")}) AS tags USING (row_no)
    """,
        sample_folder,
    ).to_pylist()
    translated_row_nos = {
        row["row_no"] for row in actual_rows if row["translated_words"]
    }
    assert len(actual_rows) == len(baseline_rows) and 0 < len(
        translated_row_nos
    ) < 0.1 * len(actual_rows)
    assert_same_rows(
        [row for row in actual_rows if row["row_no"] not in translated_row_nos],
        [row for row in baseline_rows if row["row_no"] not in translated_row_nos],
    )
