"""Tests for querying the store's tables by name through the Spark SQL catalog."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from starsift import schemas
from starsift.cli import main
from starsift.jobs.scripts import run_script
from starsift.sources.store import ReviewStore
from tests.tables import APPS, STORED_BANKS, make_df, collect_tuples


@pytest.fixture
def store(spark, tmp_path):
    reviews = [
        (1, 1, "a;b", 5),
        (2, 1, "b", 4),
        (3, 1, "c", 4),
        (4, 2, "d", 1),
        (5, None, "e", 2),
    ]
    return ReviewStore(
        spark,
        tmp_path / "the bank's store",
        banks=make_df(spark, schemas.STORED_BANKS, STORED_BANKS),
        reviews=make_df(spark, schemas.STORED_REVIEWS, reviews),
    )


def results(store: ReviewStore, script: str) -> list[list[tuple]]:
    return [collect_tuples(df) for df in run_script(store, script).reports.values()]


def test_script_runs_statements_in_order_and_preserves_current_database(spark, store):
    assert (
        results(
            store,
            """
        CREATE VIEW rated AS SELECT bank_name, rating FROM banks JOIN reviews USING (bank_id);
        SELECT bank_name, double(round(avg(rating)::numeric, 3)) FROM rated GROUP BY 1;
        SELECT review_id FROM reviews WHERE review_text = 'a;b' OR bank_id IS NULL
    """,
        )
        == [[], [("Alder Savings", 4.333), ("Old name", 1.0)], [(1,), (5,)]]
    )
    with pytest.raises(AnalysisException):
        run_script(store, "SELECT * FROM nowhere")
    assert spark.catalog.currentDatabase() == "default"


def test_reregistering_tables_does_not_copy_files_or_duplicate_rows(
    spark, store, tmp_path
):
    store.in_catalog("earlier")
    files = sorted(Path(store.path).rglob("*.parquet"))
    (tmp_path / "count.sql").write_text("SELECT count(*) FROM reviews")
    for name in "earlier", "later":
        options = f"--script {tmp_path}/count.sql --database {name} --results {tmp_path}/{name}"
        assert not main(["sql", "--store", store.path, *options.split()])
        assert collect_tuples(
            spark.read.parquet(f"{tmp_path}/{name}/statement_1.parquet")
        ) == [(5,)]
    assert sorted(Path(store.path).rglob("*.parquet")) == files

    with pytest.raises(ValueError, match="taken for other data"):
        ReviewStore(spark, tmp_path / "other").in_catalog("earlier")
    assert main(["sql", "--store", f"{tmp_path}/absent"]) == 1


def test_bank_filter_prunes_partitions_and_bucketing_avoids_shuffle(store):
    *_, filtered_df, counts_df = run_script(
        store,
        """
        CREATE TABLE by_id USING parquet CLUSTERED BY (review_id) INTO 4 BUCKETS AS TABLE reviews;
        SELECT rating FROM reviews WHERE bank_id = 2;
        SELECT review_id, count(*) FROM by_id GROUP BY review_id
    """,
    ).reports.values()
    assert len(filtered_df.collect()) == 1 and len(counts_df.collect()) == 5
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
