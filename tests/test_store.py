from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, expr, lit

from starsift import schemas
from starsift.jobs import publish
from starsift.sources.store import ReviewStore
from tests.tables import APPS, STORED_BANKS, make_df, collect_tuples

OLD_REVIEWS = [
    (1, 1, "old", 3, date(2025, 1, 5), None, None, None, "Web form"),
    (2, 9, "of a retired bank", 1, date(2025, 2, 5), None, None, None, "Web form"),
    (3, None, "of no bank", 1, None, None, None, None, "Web form"),
]


@pytest.fixture(scope="module")
def apps(spark):
    return make_df(spark, schemas.APPS.schema, APPS)


@pytest.fixture
def store(spark, tmp_path):
    return ReviewStore(
        spark,
        tmp_path / "store",
        banks=make_df(spark, schemas.STORED_BANKS, STORED_BANKS),
        reviews=make_df(spark, schemas.STORED_REVIEWS, OLD_REVIEWS),
    )


@pytest.fixture
def analysis_file(tmp_path):
    def write_csv(*lines: str, header="review_id,review_text,bank,rating,date"):
        (tmp_path / "analysis.csv").write_text("\n".join([header, *lines]))
        return tmp_path / "analysis.csv"

    return write_csv


def test_snapshot_is_visible_only_after_commit(store):
    previous_df = store.reviews.replace(store.reviews.read().filter("review_id < 3"))
    store.reviews.read().limit(1).write.parquet(f"{store.path}/reviews/v00000002")
    assert collect_tuples(store.reviews.read()) == OLD_REVIEWS[:2]

    store.reviews.replace(store.reviews.read().filter("review_id = 2"))
    assert collect_tuples(store.reviews.read()) == OLD_REVIEWS[1:2]
    assert collect_tuples(previous_df) == OLD_REVIEWS[:2]


def test_refresh_partition_leaves_other_partitions_unchanged(spark, store, tmp_path):
    reviews_df = store.reviews.read()
    output_dir = tmp_path / "published"
    publish.run_publication(reviews_df, output_dir)
    assert (
        collect_tuples(spark.read.parquet(f"{output_dir}/quarantine.parquet"))
        == OLD_REVIEWS[2:]
    )
    other_files = sorted(output_dir.glob("reviews/bank_id=9/month=2025-02/*.parquet"))

    updated_df = reviews_df.withColumn("review_text", lit("new"))
    refreshed_df = publish.refresh_partition(updated_df, output_dir, 1, "2025-01").rows
    assert collect_tuples(refreshed_df, "review_id", "review_text") == [
        (1, "new"),
        (2, "of a retired bank"),
    ]
    remaining_df = publish.refresh_partition(
        reviews_df.limit(0), output_dir, 1, "2025-01"
    ).rows
    assert collect_tuples(remaining_df, "review_id") == [(2,)]
    assert sorted(output_dir.glob("reviews/bank_id=9/*/*.parquet")) == other_files != []
    with pytest.raises(ValueError, match="YYYY-MM"):
        publish.refresh_partition(reviews_df, output_dir, 1, "x/../..")


def test_published_files_contain_each_review_once_after_interrupted_refresh(
    spark, store, tmp_path, stopping_mid_swap
):
    reviews_df = store.reviews.read()
    output_dir = tmp_path / "published"

    def read_ids_from_all_files() -> list[int]:
        files = map(pq.ParquetFile, (output_dir / "reviews").rglob("*.parquet"))
        return sorted(
            review_id
            for file in files
            for review_id in file.read()["review_id"].to_pylist()
        )

    publish.run_publication(reviews_df, output_dir)
    publish.refresh_partition(reviews_df, output_dir, 1, "2025-01")
    assert read_ids_from_all_files() == [1, 2]

    with stopping_mid_swap():
        publish.refresh_partition(reviews_df, output_dir, 1, "2025-01")
    assert collect_tuples(publish.read_published(spark, output_dir), "review_id") == [
        (1,),
        (2,),
    ]
    assert read_ids_from_all_files() == [1, 2]


def test_partition_read_uses_pruning_and_predicate_pushdown(spark, store):
    template_df = make_df(spark, schemas.STORED_REVIEWS, OLD_REVIEWS[:1])
    store.reviews.replace(
        template_df.withColumn("review_id", explode(expr("sequence(1, 90000)")))
        .withColumn("bank_id", expr("review_id % 3"))
        .withColumn("review_date", expr("DATE '2024-01-01' + review_id % 365"))
    )
    partition_df = publish.get_partition_reviews(store.reviews.read(), 1, "2024-02")
    assert {row.review_date for row in partition_df.collect()} == {
        date(2024, 2, n + 1) for n in range(29)
    }

    scan = partition_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1
    assert "LessThanOrEqual(review_date,2024-02-29)" in scan.metadata().apply(
        "PushedFilters"
    )
    assert scan.metrics().apply("numOutputRows").value() < 9000
