from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from starsift.cli import main
from starsift.jobs import end_to_end
from starsift.jobs.analyze import run_analysis
from starsift.plans.inputs import Inputs
from starsift.plans.sql import render_sql
from tests.compare import assert_matches_sql, run_sql
from tests.tables import collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def data(spark, awkward_folder):
    return Inputs(spark, awkward_folder)


def test_analysis_reports_match_written_output(spark, data, tmp_path):
    job = run_analysis(
        spark, data.clean_path(), tmp_path / "out", data.tagger(), data.tfidf()
    )
    assert_matches_sql(
        job.reports["themes_per_bank"], render_sql("themes_per_bank"), data.folder
    )
    assert collect_tuples(
        job.reports["sentiment_by_bank"], "bank", "review_count"
    ) == collect_tuples(job.reports["themes_per_bank"], "bank", "review_count")
    bank_ratings = sorted(
        set(collect_tuples(job.rows.dropna(subset="bank"), "bank", "rating"))
    )
    assert (
        collect_tuples(job.reports["sentiment_by_rating"], "bank", "rating")
        == bank_ratings[:15]
    )


def test_analysis_reports_scan_output_once(spark, data, tmp_path, monkeypatch):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    run_analysis(
        spark, data.clean_path(), tmp_path / "out", data.tagger(), data.tfidf()
    )
    assert "".join(plans).count("FileScan csv") == 1


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, data, tmp_path, monkeypatch
):
    apps_df, tagger = data["bank_apps"], data.tagger()

    def run_pipeline():
        return end_to_end.run_all(
            spark, data.path("feed_items"), tmp_path, apps_df, tagger
        )

    def interrupt_mid_write(*_):
        # Simulate the partial output left by a killed job.
        (tmp_path / "analysis").mkdir()
        (tmp_path / "analysis" / "part-0.csv").write_text(
            'review_id,review_text\n1,"cut of'
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "analysed_reviews", interrupt_mid_write)
        run_pipeline()
    completed_files = sorted(
        [*tmp_path.glob("raw/*.csv"), *tmp_path.glob("clean/*.csv")]
    )

    job = run_pipeline()
    assert completed_files and all(part.exists() for part in completed_files)
    assert_matches_sql(job.rows, render_sql("feed_to_insights"), data.folder)

    fetched = data["feed_items"].count()
    collected = run_sql(render_sql("collect_reviews"), data.folder).num_rows
    banks = collect_dicts(job.rows)
    loaded = sum(bank["n"] for bank in banks)
    assert [
        tuple(stage.values()) for stage in collect_dicts(job.reports["stages"])
    ] == [
        ("collect", fetched, collected),
        ("clean", collected, loaded),
        ("analyze", loaded, loaded),
        ("load", loaded, loaded),
        ("report", loaded, len(banks)),
    ]


def test_cli_commands_run_end_to_end(data, tmp_path, capsys):
    apps = f"--apps {data.path('bank_apps')}"
    lexicon = f"--lexicon {data.path('lexicon_words')}"
    model = f"--backend weights --model {data.path('classifier_weights')}"
    feed = f"--feed {data.path('feed_items')}"
    commands = {
        f"collect {feed} --output @/raw --quota 20 {apps}": "rows_per_bank",
        "clean --input @/raw --output @/clean --null-ids keep": "duplicates_removed",
        f"analyze --input @/clean --output @/analysis {lexicon} {model}": "theme_distribution",
        f"load --input @/clean --from-clean --strict --store @/store {apps}": "reviews were loaded",
        "train-sentiment --input @/analysis --output @/model --test-from 2025-07-01": "auc",
        "train-themes --input @/analysis --output @/themes --test-from 2025-07-01": "recall",
        f"backfill --store @/store {lexicon} --backend trained --model @/model": "",
        f"merge --input @/analysis --store @/store {apps}": "",
        f"retire --store @/store {apps}": "",
        f"verify --store @/store {apps}": "Alder Savings",
        "publish --store @/store --output @/published": "",
        "dashboard --store @/store --output @/cube": "",
        f"history {feed} --output @/history": "",
        "charts --input @/analysis --output @/charts": "",
        "report --input @/analysis --output @/report": "",
        f"query null_audit --tables {data.folder} --save @/audit": "total_reviews",
    }
    for command, expected in commands.items():
        assert main(command.replace("@", str(tmp_path)).split()) == 0
        assert expected in capsys.readouterr().out
    assert len(list(tmp_path.iterdir())) == 12


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("clean --input @/absent --output @/out", "raw data set was not found"),
        ("charts --input @/hollow --output @/out", "analysis data set was not found"),
        (
            "analyze --input @/in --output @/out --lexicon @/absent.txt",
            "lexicon data set",
        ),
        (
            "analyze --input @/in --output @/out --lexicon @/x --backend onnx",
            "--model goes with",
        ),
        ("publish --store @/mistyped --output @/out", "store has no table"),
        ("verify-database --url jdbc:unknown:x", "jdbc:unknown:x"),
    ],
)
def test_invalid_input_exits_with_error_and_no_output(
    spark, tmp_path, capsys, command, message
):
    (tmp_path / "hollow" / "_temporary").mkdir(parents=True)
    assert main(command.replace("@", str(tmp_path)).split()) == 1
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
