"""Tests for SQL writes to the store's catalog tables, including partition-level rewrites."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
import pytest

from starsift import schemas
from starsift.cli import main
from starsift.jobs.edit import ConstraintError
from starsift.jobs.scripts import run_script
from starsift.sources.filesystem import Location
from starsift.sources.store import ReviewStore
from tests.tables import STORED_BANKS, make_df, collect_tuples

COLUMNS = "review_id", "bank_id", "review_text", "rating", "source", "feed_id"
# Review 4 is duplicated and has a null source; review 5 has a null bank_id.
REVIEWS = [
    (1, 1, "a, where b", 5, "web", "f1"),
    (2, 1, "slow", 2, "web", "f2"),
    (3, 2, "fine", 4, "web", "f3"),
    (4, 9, "old", 1, None, None),
    (4, 9, "older", 1, None, None),
    (5, None, "lost", 3, "web", None),
]
INSERT = "INSERT INTO reviews (review_id, bank_id, review_text, rating)"


def create_store(spark, store_dir: Path) -> ReviewStore:
    reviews_df = make_df(
        spark,
        schemas.STORED_REVIEWS_WITH_FEED_ID,
        [dict(zip(COLUMNS, row)) for row in REVIEWS],
    )
    banks_df = make_df(spark, schemas.STORED_BANKS, STORED_BANKS)
    ReviewStore(spark, store_dir, banks=banks_df, reviews=reviews_df).in_catalog()
    return ReviewStore(spark, store_dir)


@pytest.fixture
def store(spark, tmp_path):
    return create_store(spark, tmp_path / "store")


@pytest.fixture(scope="module")
def unchanging_store(spark, tmp_path_factory):
    return create_store(spark, tmp_path_factory.mktemp("unchanging"))


def list_store_files(store: ReviewStore, pattern: str = "**") -> list[Path]:
    return sorted(Path(store.path).glob(f"{pattern}/*.parquet"))


@pytest.mark.parametrize(
    ("statement", "fault"),
    [
        (f"{INSERT} VALUES (6, 1, 'sound', 3), (3, 1, 'taken id', 3)", "duplicate_key"),
        (f"{INSERT} VALUES (6, 7, NULL, 6)", "null_text.*rating_range.*unknown_bank"),
        (f"{INSERT} VALUES (NULL, 1, 'x', 3)", "null_id"),
        (
            "UPDATE reviews SET review_id = 4, source = repeat('x', 65) WHERE rating = 2",
            "dupl.*long",
        ),
        ("INSERT INTO banks VALUES (1, 'Twin', NULL)", "duplicate_key.*null_app_name"),
        ("UPDATE banks SET bank_id = 8 WHERE bank_id = 2", "Bank 2 still has reviews"),
        ("TRUNCATE TABLE banks", "Bank 1 still has reviews"),
    ],
)
def test_constraint_violation_leaves_store_unchanged(
    unchanging_store, statement, fault
):
    files_before = list_store_files(unchanging_store)
    with pytest.raises(ConstraintError, match=fault):
        run_script(unchanging_store, statement)
    assert list_store_files(unchanging_store) == files_before


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT OVERWRITE review_slices TABLE review_slices",
        "FROM banks INSERT INTO banks SELECT * INSERT INTO banks SELECT *",
        "MERGE INTO banks USING reviews ON true WHEN MATCHED THEN DELETE",
        "DROP TABLE IF EXISTS banks",
        "DELETE FROM reviews USING banks WHERE banks.bank_id = 9",
        "DELETE FROM reviews WHERE",
        "UPDATE reviews SET stars = 1",
        "UPDATE reviews SET rating = 1, RATING = 2",
    ],
)
def test_rejects_unsupported_or_invalid_writes(unchanging_store, statement):
    files_before = list_store_files(unchanging_store)
    with pytest.raises(ValueError):
        run_script(unchanging_store, statement)
    assert list_store_files(unchanging_store) == files_before


def test_bank_delete_cascades_to_reviews_without_rewriting_other_partitions(store):
    other_files = list_store_files(store, "reviews/*/id_block=0/bank_id=[!9]*")
    assert collect_tuples(
        run_script(store, "DELETE FROM banks WHERE bank_id > 2").rows
    ) == [(1,)]
    assert collect_tuples(store.reviews.read(), "review_id") == [(1,), (2,), (3,), (5,)]
    assert collect_tuples(store.banks.read()) == STORED_BANKS[:2]
    assert list_store_files(store, "reviews/*/id_block=0/*") == other_files != []


@pytest.mark.parametrize("is_saved", [False, True])
def test_sql_command_output_respects_order_by(
    unchanging_store, tmp_path, capsys, is_saved
):
    (tmp_path / "banks.sql").write_text(
        "SELECT bank_id FROM banks ORDER BY bank_id DESC"
    )
    options = (
        f"--script {tmp_path}/banks.sql" + f" --results {tmp_path}/results" * is_saved
    )
    assert not main(["sql", "--store", unchanging_store.path, *options.split()])
    assert re.findall(r"\|(\d)", capsys.readouterr().out) == ["9", "2", "1"]


def test_tables_support_self_overwrite_and_full_delete(store):
    *_, reviews_df, delete_count_df, remaining_df = run_script(
        store,
        """
        INSERT OVERWRITE named.banks SELECT bank_id, 'Renamed', app_name FROM banks;
        INSERT OVERWRITE TABLE `reviews` SELECT * FROM reviews WHERE rating > 3;
        SELECT review_id, bank_name FROM reviews JOIN banks USING (bank_id);
        DELETE FROM reviews;
        TABLE reviews
    """,
        database="named",
    ).reports.values()
    assert collect_tuples(reviews_df) == [(1, "Renamed"), (3, "Renamed")]
    assert (
        collect_tuples(delete_count_df),
        collect_tuples(remaining_df),
        store.banks.read().count(),
    ) == ([(2,)], [], 3)


def test_update_interrupted_between_partitions_is_fully_applied(store, monkeypatch):
    original_move = Location.move_to

    def move_first_bank_only(source: Location, target: Location) -> None:
        if source.qualified().endswith("new/id_block=0/bank_id=2"):
            raise InterruptedError
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_first_bank_only)
        run_script(store, "UPDATE reviews SET rating = rating - 1 WHERE bank_id < 3")
    ratings_df = run_script(
        store, "SELECT review_id, rating FROM reviews WHERE bank_id < 3"
    ).rows
    assert collect_tuples(ratings_df) == [(1, 4), (2, 1), (3, 3)]
