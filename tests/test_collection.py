from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import pytest

from starsift import schemas
from starsift.jobs.collect import NothingCollectedError, raw_reviews, run_collection
from starsift.operators import scaling
from starsift.operators.collection import audit_collection, collect_quota
from starsift.operators.history import as_of, review_versions
from starsift.sources.tables import read_table
from tests.tables import APPS, make_df, collect_tuples, write_parquet


@pytest.fixture(scope="module")
def apps(spark):
    return make_df(spark, schemas.APPS.schema, APPS)


def make_item(item_no: int, sort_order: str, slot_no: int, **fields) -> dict:
    defaults = {"run_id": 1, "package_id": "example.alder", "page_no": 1}
    return {
        "item_no": item_no,
        "sort_order": sort_order,
        "slot_no": slot_no,
        **defaults,
        **fields,
    }


def test_second_pass_only_fills_remaining_quota(spark, apps):
    feed_df = make_df(
        spark,
        schemas.FEED.schema,
        [
            make_item(1, "MOST_RELEVANT", 1, store_id="a"),
            make_item(2, "MOST_RELEVANT", 2, store_id="b"),
            make_item(3, "MOST_RELEVANT", 3, store_id="c"),
            make_item(4, "NEWEST", 3, store_id="", review_id="a"),
            make_item(5, "NEWEST", 2),
            make_item(6, "NEWEST", 1),
        ],
    )
    assert collect_tuples(
        collect_quota(feed_df, apps, quota=4), "collect_no", "item_no", "review_id"
    ) == [
        (1, 6, None),
        (2, 5, None),
        (3, 4, "a"),
        (4, 2, "b"),
    ]
    assert collect_tuples(audit_collection(feed_df, apps, quota=4))[:2] == [
        (1, "Alder", 6, 2, 1, 4, 1, 0),
        (1, "Bérgen", 0, 0, 0, 0, 0, 4),
    ]


@pytest.mark.parametrize("quota", [30, 5000])
def test_audit_counts_match_collected_rows(spark, awkward_folder, apps, quota):
    feed_df = read_table(spark, awkward_folder, "feed_items")
    audit_rows = collect_tuples(
        audit_collection(feed_df, apps, quota), "run_id", "bank", "collected"
    )
    collected_counts = Counter(
        collect_tuples(collect_quota(feed_df, apps, quota), "run_id", "bank")
    )
    assert {
        (run_id, bank): count for run_id, bank, count in audit_rows if count
    } == collected_counts


def test_job_unions_json_feeds_from_multiple_apps(spark, apps, tmp_path):
    pages = {
        tmp_path
        / "bergen.json": make_item(
            1, "NEWEST", 1, package_id="example.bergen", score=2
        ),
        tmp_path
        / "alder.json": make_item(
            2,
            "NEWEST",
            1,
            reviewId="r",
            content=" Fine\n",
            score=5,
            at="2024-03-01T23:00:00-05:00",
        ),
    }
    for path, page in pages.items():
        path.write_text(json.dumps(page))

    result = run_collection(spark, list(pages), tmp_path / "raw", apps)
    assert collect_tuples(
        result.rows, "row_no", "review", "rating", "date", "bank", "review_id"
    ) == [
        (1, "Fine", 5, "2024-03-01", "Alder", "r"),
        (2, "", 2, None, "Bérgen", None),
    ]
    assert collect_tuples(result.reports["rows_per_bank"]) == [
        ("Alder", 1),
        ("Bérgen", 1),
    ]


def test_empty_collection_raises_and_preserves_existing_output(spark, apps, tmp_path):
    feed_path = write_parquet(
        tmp_path / "feed.parquet",
        schemas.FEED.schema,
        [make_item(1, "NEWEST", 1, package_id="gone")],
    )
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "old.csv").touch()
    with pytest.raises(NothingCollectedError):
        run_collection(spark, feed_path, tmp_path / "raw", apps)
    assert (tmp_path / "raw" / "old.csv").exists()


@pytest.mark.parametrize("broadcast_bytes", [scaling.BROADCAST_BYTES, -1])
def test_row_numbers_follow_run_app_and_collection_order(
    spark, awkward_folder, apps, settings, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", broadcast_bytes)
    settings({"spark.sql.adaptive.enabled": "false"})
    feed_df = read_table(spark, awkward_folder, "feed_items").replace(
        -2, None, "run_id"
    )
    raw_df = raw_reviews(feed_df, apps, quota=70).join(
        apps.select("bank", "bank_id"), "bank"
    )
    row_numbers = [
        row[-1]
        for row in collect_tuples(raw_df, "run_id", "bank_id", "collect_no", "row_no")
    ]
    assert row_numbers == list(range(1, collect_quota(feed_df, apps, 70).count() + 1))


def test_as_of_returns_point_in_time_snapshot(spark, awkward_folder):
    feed_df = read_table(spark, awkward_folder, "feed_items")
    columns = ["package_id", "review_id", "review", "rating"]
    snapshot = collect_tuples(
        as_of(review_versions(feed_df), datetime(2025, 3, 9, 2, 30)), *columns
    )
    versions_at_cutoff_df = review_versions(
        feed_df.filter("fetched_at <= TIMESTAMP_NTZ '2025-03-09 02:30:00'")
    )
    assert (
        snapshot
        == collect_tuples(versions_at_cutoff_df.filter("valid_to IS NULL"), *columns)
        != []
    )
