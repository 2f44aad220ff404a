"""Check each named query that has a SQL equivalent against the result of that SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from starsift.plans.catalog import named_queries
from starsift.plans.sql import has_sql, render_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import generate_edge_case_tables, write_tables

QUERIES = {name: query for name, query in named_queries().items() if has_sql(name)}
# These queries reject an empty feed; see test_collection.
QUERIES_REQUIRING_FEED = {"collect_reviews", "feed_to_insights"}
CASES = [
    (name, dataset)
    for dataset in ("sample", "awkward", "empty")
    for name in QUERIES
    if not (dataset == "empty" and name in QUERIES_REQUIRING_FEED)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, awkward_folder, tmp_path_factory):
    """Run the selected cases concurrently, since each is too small to use all cores."""
    data_tables = (
        "feed_items",
        "raw_reviews",
        "review_files",
        "scored_reviews",
        "stored_reviews",
    )
    config_tables = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name not in data_tables
    }
    folders = {
        "sample": sample_folder,
        "awkward": awkward_folder,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), config_tables),
    }

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, folders[tables]), render_sql(name), folders[tables]
        )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        test.nodeid: pool.submit(compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other",
    [
        [],
        [{"a": 1, "b": [0.5]}] * 2,
        [{"a": 2, "b": [0.5]}],
        [{"a": 1, "b": [0.500001]}],
        [{"a": 1, "b": None}],
        [{"a": 1, "c": [0.5]}],
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1, "b": [0.5]}], other)
