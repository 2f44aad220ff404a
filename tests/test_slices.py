"""Tests for merges and updates that rewrite only affected partitions. All reviews are synthetic."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import xxhash64

from starsift import schemas
from starsift.cli import main
from starsift.operators.sentiment import Tagger
from starsift.sources.filesystem import Location
from starsift.sources.store import ID_BLOCK_BITS, ReviewStore
from tests.tables import APPS, make_df, collect_tuples, write_parquet

ID_BLOCK_SIZE = 1 << ID_BLOCK_BITS
STORED = [
    (1, 1, "a"),
    (2, 2, "b"),
    (3, 3, "c"),
    (4, None, "d"),
    (ID_BLOCK_SIZE, 1, "e"),
    (-ID_BLOCK_SIZE, 1, "f"),
]
# One review is unchanged, one moves to another bank (emptying its old partition), and one is new.
BATCH = [(2, "b", "Bérgen"), (3, "moved", "Quiet"), (ID_BLOCK_SIZE + 1, "new", "Alder")]
MERGED = sorted(
    [*STORED[:2], (3, 5, "moved"), *STORED[3:], (ID_BLOCK_SIZE + 1, 1, "new")]
)


@pytest.fixture(scope="module")
def apps(spark):
    return make_df(spark, schemas.APPS.schema, APPS)


@pytest.fixture
def store(spark, tmp_path):
    store = ReviewStore(spark, tmp_path / "store")
    rows = [(*row, 5, None, None, None, None, "Google Play") for row in STORED]
    store.reviews.replace(make_df(spark, schemas.STORED_REVIEWS, rows))
    return store


@pytest.fixture
def batch(tmp_path):
    rows = [
        dict(review_id=n, review_text=text, bank=bank, rating=5)
        for n, text, bank in BATCH
    ]
    return write_parquet(tmp_path / "batch.parquet", schemas.ANALYSIS.schema, rows)


def get_partition_files(store: ReviewStore) -> dict[str, Path]:
    table_path = Path(store.reviews.current_path().removeprefix("file:"))
    return {
        str(file.parent.relative_to(table_path)): file
        for file in table_path.glob("*=*/*/*.parquet")
    }


def collect_stored_reviews(store: ReviewStore) -> list[tuple]:
    return collect_tuples(store.reviews.read(), "review_id", "bank_id", "review_text")


def test_sparse_ids_do_not_create_extra_partitions(store):
    replicated_df = (
        store.reviews.read().filter("bank_id = 2").crossJoin(store.spark.range(500))
    )
    store.reviews.replace(replicated_df.withColumn("review_id", xxhash64("id")))
    assert list(get_partition_files(store)) == ["id_block=-1/bank_id=2"]


@dataclass
class SpyTagger:
    tagger: Tagger
    seen: list[str] = field(default_factory=list)

    def tag(self, df, text):
        self.seen = [review_text for review_text, in collect_tuples(df, text)]
        return self.tagger.tag(df, text)


def make_feed(run_id: int, *items: tuple) -> list[dict]:
    return [
        dict(
            item_no=100 * run_id + index,
            run_id=run_id,
            package_id=f"example.{app}",
            fetched_at=datetime(2025, 1, run_id),
            store_id=feed_id,
            content=text,
            score=score,
            posted_text="2024-12-31",
        )
        for index, (app, feed_id, text, score) in enumerate(items)
    ]


FIRST_RUN = make_feed(
    1,
    ("bergen", "x", "ok", 3),
    ("alder", "x", "draft", 1),
    ("cedar", "y", "good", 5),
    ("alder", "x", " bad login ", 1),
)
SECOND_RUN = make_feed(
    2,
    ("alder", "z", "slow", 2),
    ("alder", "x", "good now", 4),
    ("cedar", "y", "good", 5),
    ("gone", "x", "lost", 1),
    ("alder", "", "no id", 1),
    ("bergen", "x", " ", 1),
    ("bergen", "x", "unrated", None),
)


def test_interrupted_update_can_be_retried_from_cli(
    spark, awkward_folder, tmp_path, monkeypatch
):
    def run_update(feed_items: list[dict]) -> int:
        feed_path = write_parquet(
            tmp_path / "feed.parquet", schemas.FEED.schema, feed_items
        )
        return main(f"""update --feed {feed_path} --store {tmp_path}/store
            --apps {awkward_folder}/bank_apps.parquet
            --lexicon {awkward_folder}/lexicon_words.parquet""".split())

    def fail_on_new_partition(
        source: Location, target: Location, original_move=Location.move_to
    ) -> None:
        if "/new/id_block=" in source.qualified():
            raise InterruptedError
        original_move(source, target)

    assert not run_update(FIRST_RUN)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_on_new_partition)
        run_update(SECOND_RUN)
    assert not run_update(SECOND_RUN)
    assert collect_stored_reviews(ReviewStore(spark, tmp_path / "store")) == [
        (1, 2, "ok"),
        (2, 1, "good now"),
        (3, 3, "good"),
        (4, 1, "slow"),
    ]
