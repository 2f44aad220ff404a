from __future__ import annotations

import unicodedata

import pytest

from starsift import schemas
from starsift.jobs.reporting import NOTE_FILE, run_charts, run_report
from starsift.operators import insights, narrative, summaries
from starsift.operators.keywords import TfIdf
from starsift.plans.findings import insights_report, report_frame
from starsift.plans.sql import render_sql
from tests.compare import assert_matches_sql, run_sql
from tests.tables import (
    APPS,
    collect_dicts,
    make_df,
    collect_tuples,
    write_parquet,
    write_tables,
)

PROSE_COLUMNS = ("title", "method", "limitations", "closing")
OPINIONS = [
    (5, "positive", "Design", "nice look"),
    (5, "positive", "Design", "nice menu"),
    (4, "positive", "Speed", "fast"),
    (4, "neutral", "Wishes", "add loans"),
    (3, "neutral", "Wishes", "add cards"),
    (2, "negative", "Access", "no code"),
    (1, "negative", "Access", "locked out"),
    (1, "negative", "Speed", "slow"),
]
SCORED = [
    (8 * b + n, text, label, 0.9, theme, bank, rating, "2025-01-15")
    for b, bank in enumerate(["Bérgen", "Alder"])
    for n, (rating, label, theme, text) in enumerate(OPINIONS)
]


@pytest.fixture(scope="module")
def scored(spark):
    return make_df(spark, schemas.ANALYSIS.schema, SCORED)


def test_headline_metrics_per_bank(scored):
    assert collect_tuples(summaries.headline_metrics(scored)) == [
        (bank, 8, 3.125, 0.375, 0.25, 0.375, "Design") for bank in ("Alder", "Bérgen")
    ]


def test_unlabelled_reviews_count_in_percentages_but_not_in_fractions(spark):
    df = make_df(
        spark,
        schemas.ANALYSIS.schema,
        [
            {"review_id": n, "bank": "A", "sentiment_label": label}
            for n, label in enumerate(["positive", "Positive", None, None])
        ],
    )
    assert summaries.sentiment_by_bank(df).first().pct_positive == 25
    assert summaries.headline_metrics(df).first().pct_positive == 0.5


@pytest.mark.parametrize("tallied", [False, True])
def test_preaggregation_does_not_change_summaries(spark, tallied):
    schema = """bank string, rating int, identified_theme string, sentiment_label string,
        sentiment_score double"""
    reviews_df = make_df(
        spark,
        schema,
        [
            ("A", 5, "Speed", "positive", 1.0),
            ("A", 5, "Speed", "positive", 1.0),
            ("A", 5, "Access", "neutral", 0.25),
            ("A", 5, None, "Positive", float("nan")),
            ("A", None, "Speed", "negative", 0.25),
            ("", 1, None, None, None),
            (None, 1, "Speed", "negative", 1.0),
        ],
    )
    terms_df = make_df(spark, "bank string, term string, rank int", [("A", "fast", 1)])

    def collect_summaries(df):
        df = summaries.preaggregate_reviews(df) if tallied else df
        return [
            collect_tuples(summaries.sentiment_by_bank(df, tallied=tallied)),
            collect_tuples(summaries.sentiment_by_rating(df, tallied=tallied)),
            collect_tuples(summaries.themes_per_bank(df, terms_df, tallied=tallied)),
        ]

    assert collect_summaries(reviews_df) == [
        [("", 0, None, None, 0, 0), ("A", 4, 0.625, 0.25, 40, 20)],
        [("", 1, 0, None, 0), ("A", 5, 3, 0.75, 50)],
        [
            ("", 1, [], [(None, 1)]),
            ("A", 5, ["fast"], [(None, 1), ("Access", 1), ("Speed", 3)]),
        ],
    ]
    assert collect_summaries(make_df(spark, schema, [])) == [[], [], []]


def test_every_configured_bank_gets_insights_and_recommendations(spark, scored):
    insights_df = insights.bank_insights(
        scored, TfIdf(), make_df(spark, schemas.APPS.schema, APPS)
    )
    banks = {row["bank"]: row for row in collect_dicts(insights_df)}

    def get_theme_shares(findings):
        return [
            (finding["theme"], finding["share"], finding["keywords"])
            for finding in findings
        ]

    assert get_theme_shares(banks["Alder"]["drivers"]) == [
        ("Design", 0.5, ["nice"]),
        ("Speed", 0.25, ["nice"]),
    ]
    assert get_theme_shares(banks["Alder"]["pains"]) == [
        ("Access", 2 / 3, []),
        ("Speed", 1 / 3, []),
    ]
    assert [banks["Quiet"][column] for column in ("n", "drivers", "pains")] == [
        0,
        [],
        [],
    ]

    recommendations = collect_tuples(narrative.build_recommendations(insights_df))
    assert recommendations[0] == (
        "Alder",
        1,
        (
            "Address Access: it accounts for ~67% of low-rating / negative reviews for this bank "
            "(n=2). Prioritize UX and telemetry around: review language."
        ),
    )
    assert recommendations[-1][:2] == ("Quiet", 1) and recommendations[-1][
        2
    ].startswith("Instrument key flows")


def test_report_lines_are_written_in_order(spark, tmp_path):
    path = write_parquet(tmp_path / "analysis.parquet", schemas.ANALYSIS.schema, SCORED)
    run_report(spark, path, tmp_path / "report", TfIdf())
    text = "".join(
        part.read_text() for part in sorted((tmp_path / "report").glob("*.txt"))
    )

    bank_section = [
        "Sample size: 8 reviews. Average rating: 3.12. "
        "Sentiment counts: positive=3, negative=3, neutral=2.",
        "Satisfaction drivers:",
        "- Design (visible",
        "- Speed (visible",
        "Pain points:",
        "- Access (concentrated",
        "- Speed (concentrated",
        "Recommendations:",
        "- Address Access",
        "- Address Speed",
    ]
    prefixes = [
        "What users say",
        "",
        "== Method",
        "This report rests on 16 reviews of 2 banks.",
        "",
        "== Limits of the data",
        "Reviews skew",
        "",
        "== Snapshot",
        "Alder: n=8",
        "Bergen: n=8",
        "",
        "== Alder",
        *bank_section,
        "",
        "== Bergen",
        *bank_section,
        "",
        "== Next steps",
        "Next, check",
    ]
    assert [
        line[: len(prefix)]
        for line, prefix in zip(text.splitlines(), prefixes, strict=True)
    ] == prefixes


@pytest.mark.parametrize("is_empty", [False, True])
def test_report_frame_text_includes_computed_metrics(
    spark, awkward_folder, tmp_path, is_empty
):
    folder = write_tables(tmp_path, {}) if is_empty else awkward_folder
    actual_df = report_frame(spark, folder)
    assert_matches_sql(
        actual_df.drop(*PROSE_COLUMNS), render_sql("frame_figures"), folder
    )
    (row,) = collect_dicts(actual_df)
    assert all(row[name] and "null" not in row[name] for name in PROSE_COLUMNS)
    for name in actual_df.drop(*PROSE_COLUMNS).columns:
        section = "method" if name.endswith("_count") else "limitations"
        assert row[name] is None or str(row[name]) in row[section]


@pytest.mark.parametrize("folder", ["sample_folder", "awkward_folder"])
def test_report_renders_findings_as_text(spark, request, folder):
    folder = request.getfixturevalue(folder)

    def run_query(name):
        return run_sql(render_sql(name), folder).to_pylist()

    lines = [
        (row["bank"], "snapshot", 1, row["line"]) for row in run_query("snapshot_lines")
    ]
    for row in run_query("printed_figures"):
        line = f"Sample size: {row['n']} reviews. Average rating: {row['mean']}."
        lines.append((row["bank"], "sample", 1, line))
    for row in run_query("findings"):
        label, rating_level = (
            ("negative", "low") if row["kind"] == "pain" else ("positive", "high")
        )
        lines.append(
            (
                row["bank"],
                row["kind"],
                row["rank"],
                (
                    f"- {row['label']}. Within the {label} / {rating_level}-rating slice, this theme represents "
                    f"about {row['percent']}% of labeled reviews (count={row['review_count']}). "
                    f"Representative keywords in {label} text: {', '.join(row['keywords'])}."
                ),
            )
        )
    for row in run_query("recommendations"):
        lines.append((row["bank"], "recommendation", row["rank"], f"- {row['text']}"))

    assert collect_tuples(insights_report(spark, folder)) == sorted(
        (*key, "".join(filter(str.isascii, unicodedata.normalize("NFKD", line))))
        for *key, line in lines
    )


def test_empty_charts_get_placeholder_note_until_data_exists(spark, tmp_path):
    def run_job(rows):
        path = write_parquet(
            tmp_path / "analysis.parquet", schemas.ANALYSIS.schema, rows
        )
        job = run_charts(spark, path, tmp_path / "charts", TfIdf())
        return job, sorted(
            note.parent.name for note in tmp_path.glob(f"charts/*/{NOTE_FILE}")
        )

    job, charts_with_notes = run_job(
        [(1, "ok", "positive", 0.9, " ", "Alder", 5, "2025-01-15")]
    )
    assert charts_with_notes == ["themes", "trend"] and len(job.notes) == 2
    assert collect_tuples(job.rows)[0] == (
        "keywords",
        "Alder",
        "Insufficient corpus for TF-IDF",
        None,
    )

    job, charts_with_notes = run_job(
        [*SCORED, {"review_id": 99, "date_text": "2025-02-01"}]
    )
    assert charts_with_notes == []
    assert collect_tuples(job.rows)[-1] == ("trend", "Bérgen", "2025-01", 0.375)
