"""Test that streaming output is unaffected by micro-batch boundaries and mid-batch crashes."""

from __future__ import annotations

import random
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starsift.plans.inputs import Inputs
from starsift.plans.sql import render_sql
from starsift.schemas import DOUBLE, INT, LONG, TEXT, schema
from starsift.sources.scratch import ScratchTable
from starsift.sources.tables import TABLE_SCHEMAS
from starsift.streaming import repeats, tables
from starsift.streaming.feed import FeedIngest, LatestReviews, QuotaTracker
from starsift.streaming.landing import run_available_now, read_landing
from starsift.streaming.monitors import ComplaintMonitor, NegativeShareMonitor
from starsift.streaming.repeats import duplicate_flagging_writer
from starsift.streaming.reviews import ReviewCleaner, ReviewTagger
from tests.compare import assert_matches_sql
from tests.tables import make_df, table_rows, collect_tuples, write_parquet


@pytest.fixture
def data(spark, awkward_folder, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    return Inputs(spark, awkward_folder)


@pytest.fixture
def stream(spark, data, tmp_path: Path):
    """Run a job on a table in four uneven batches, crashing after ``sink`` writes the second."""

    def run(job, sink, table: str, order_by: str | None = None) -> None:
        rows = table_rows(data.folder, table)
        random.Random(5).shuffle(rows)
        if order_by:
            rows.sort(key=lambda row: row[order_by])

        original_write, crash_batch_ids = sink.write, [1]

        def write_and_crash(batch_df, batch_id):
            result = original_write(batch_df, batch_id)
            if batch_id in crash_batch_ids:
                crash_batch_ids.clear()
                raise InterruptedError("crash")
            return result

        sink.write = write_and_crash
        landing_dir = tmp_path / "landing"
        input_schema = TABLE_SCHEMAS[table]
        boundaries = [0, 3, len(rows) // 2, len(rows) - 40, len(rows)]
        for batch_id, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            write_parquet(
                landing_dir / f"{batch_id}.parquet",
                input_schema,
                reversed(rows[start:end]),
            )
            writers = job.writers(read_landing(spark, landing_dir, input_schema))
            if batch_id in crash_batch_ids:
                with pytest.raises(StreamingQueryException, match="crash"):
                    run_available_now(spark, writers)
            run_available_now(spark, writers)

    return run


def test_ingest(spark, data, stream, tmp_path):
    job = FeedIngest(spark, tmp_path / "job", data["bank_apps"])
    stream(job, job.raw, "feed_items", "item_no")
    assert_matches_sql(
        job.raw.read().drop("package_id"), render_sql("stream_ingest"), data.folder
    )
    unmatched_df = data["feed_items"].filter("package_id = 'example.gone'")
    assert collect_tuples(job.quarantine.read()) == collect_tuples(unmatched_df)


def test_quota(spark, data, stream, tmp_path):
    job = QuotaTracker(spark, tmp_path / "job")
    stream(job, job.tally, "feed_items", "item_no")
    assert_matches_sql(
        job.tally.read(), render_sql("stream_collect_quota"), data.folder
    )
    assert job.tally.read().filter("surplus > 40").count() == 1
    assert collect_tuples(
        job.accepted.read().groupBy("run_id", "package_id").count()
    ) == collect_tuples(job.tally.read(), "run_id", "package_id", "accepted")


def test_quota_uses_bounded_state_without_rereading_output(
    spark, data, settings, tmp_path
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    job_dir = tmp_path / "job"
    landing_dir = tmp_path / "landing"
    input_schema = TABLE_SCHEMAS["feed_items"]
    job = QuotaTracker(spark, job_dir, quota=4)
    item_numbers = count(2**60)
    states = []
    for batch_id, store_ids in enumerate(
        [["a", "a", None], [*"abbaabaccdefghij"], [*"akk"]]
    ):
        items = [
            dict(item_no=next(item_numbers), run_id=1, package_id="p", store_id=i)
            for i in store_ids
        ]
        write_parquet(
            landing_dir / f"{batch_id}.parquet", input_schema, reversed(items)
        )
        run_available_now(
            spark, job.writers(read_landing(spark, landing_dir, input_schema))
        )
        (state,) = (
            spark.read.load(f"{job_dir}/checkpoint", "statestore")
            .select("value")
            .collect()
        )
        accepted_df = spark.read.parquet(f"{job_dir}/accepted/batch_id={batch_id}")
        states.append(
            (*state.value.groupState, collect_tuples(accepted_df, "place", "review_id"))
        )
        # Deliberately corrupt all output so far, so any attempt to reread it fails.
        for file in job_dir.rglob("*.parquet"):
            file.write_bytes(b"spoiled")
    assert states == [
        (2, 1, 0, None, ["a"], [(1, "a"), (2, None)]),
        (4, 7, 8, 2**60 + 10, [], [(3, "b"), (4, "c")]),
        (4, 7, 11, 2**60 + 10, [], []),
    ]


def test_latest_reviews_with_out_of_order_input(spark, data, stream, tmp_path):
    job = LatestReviews(spark, tmp_path / "job")
    stream(job, job.current, "feed_items")
    assert_matches_sql(
        job.current.read(), render_sql("stream_latest_reviews"), data.folder
    )


def test_cleaning(spark, data, stream, tmp_path):
    job = ReviewCleaner(spark, tmp_path / "job")
    stream(job, job.clean, "raw_reviews", "row_no")
    assert_matches_sql(job.clean.read(), render_sql("stream_clean"), data.folder)
    reasons_sql = f"SELECT row_no, reason FROM ({render_sql('rejected_reviews')})"
    assert_matches_sql(
        job.quarantine.read().select("row_no", "reason"), reasons_sql, data.folder
    )


def test_cleaning_recovers_from_crash_between_queries(spark, data, stream, tmp_path):
    job = ReviewCleaner(spark, tmp_path / "job")
    stream(job, job._checked, "raw_reviews", "row_no")
    assert_matches_sql(job.clean.read(), render_sql("stream_clean"), data.folder)


@pytest.mark.parametrize("table", ["feed_items", "raw_reviews"])
def test_rows_read_per_batch_do_not_grow_with_history(spark, data, tmp_path, table):
    is_feed = table == "feed_items"
    job_dir = tmp_path / "job"
    landing_dir = tmp_path / "landing"
    job = (
        FeedIngest(spark, job_dir, data["bank_apps"])
        if is_feed
        else ReviewCleaner(spark, job_dir)
    )
    common_fields = {
        "package_id": "example.alder",
        "rating": "5",
        "date_text": "2025-01-01",
    }
    input_row_counts = set()
    for batch_id in range(3):
        # Each batch duplicates 50 IDs from the previous batch.
        write_parquet(
            landing_dir / f"{batch_id}.parquet",
            TABLE_SCHEMAS[table],
            [
                dict(
                    common_fields,
                    item_no=n,
                    row_no=n,
                    review_id=str(n - 50 * batch_id),
                    review=str(n),
                )
                for n in range(200 * batch_id, 200 * batch_id + 200)
            ],
        )
        for writer in job.writers(
            read_landing(spark, landing_dir, TABLE_SCHEMAS[table])
        ):
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            input_row_counts.add(query.lastProgress.numInputRows)
        state_metrics = query.lastProgress.stateOperators[0]
        assert (
            state_metrics.numRowsUpdated <= 200
            and state_metrics.numRowsTotal == 200 + 150 * batch_id
        )
        # Deliberately corrupt all output so far, so any attempt to reread it fails.
        for file in job_dir.rglob("*.parquet"):
            file.write_bytes(b"spoiled")
    assert len(input_row_counts) == 1


def test_flags_duplicates_without_shuffling_rows(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = random.Random(0)
    input_schema = schema(row_no=LONG, text=TEXT)
    texts = [rng.choice([None, *map(str, range(150))]) for _ in range(400)]
    rows = [{"row_no": (n - 200) * 2**50, "text": text} for n, text in enumerate(texts)]
    for part in range(2):
        write_parquet(
            tmp_path / "landing" / f"{part}.parquet", input_schema, rows[part::2]
        )
    plans, actual_rows = [], []

    def capture_batch(batch_df, _):
        plans.append(batch_df._jdf.queryExecution().executedPlan().toString())
        actual_rows.extend(collect_tuples(batch_df))

    stream_df = read_landing(spark, tmp_path / "landing", input_schema)
    run_available_now(
        spark,
        [
            duplicate_flagging_writer(
                stream_df, stream_df.text, "row_no", tmp_path, capture_batch
            )
        ],
    )
    assert sorted(actual_rows) == [
        (row["row_no"], text, text is not None and text in texts[:n])
        for n, (row, text) in enumerate(zip(rows, texts))
    ]
    assert not any("Exchange hashpartitioning" in plan for plan in plans)


@pytest.fixture
def marked(spark, settings, tmp_path):
    """Stream batches of ``(row_no, text)`` rows and return them with a duplicate-text flag."""
    settings({"spark.sql.shuffle.partitions": "2"})

    def run(batches, row_no_type=LONG) -> list[list[tuple]]:
        landing_dir = tmp_path / "landing"
        input_schema = schema(row_no=row_no_type, text=TEXT)
        flagged_batches = []
        for batch_id, rows in enumerate(batches):
            write_parquet(landing_dir / f"{batch_id}.parquet", input_schema, rows)
            stream_df = read_landing(spark, landing_dir, input_schema)
            run_available_now(
                spark,
                [
                    duplicate_flagging_writer(
                        stream_df,
                        stream_df.text,
                        "row_no",
                        tmp_path,
                        lambda batch_df, _: flagged_batches.append(
                            collect_tuples(batch_df)
                        ),
                    )
                ],
            )
        return flagged_batches

    return run


@pytest.mark.parametrize(
    ("step", "broadcast_bits", "scans"),
    [
        (1, 10**6, 1),
        (3, 10**6, 1),
        (3, 100, 1),
        (3, 300, 2),
        (1000, 10**6, 2),
    ],
)
def test_dense_row_numbers_avoid_extra_scan_and_join(
    marked, monkeypatch, step, broadcast_bits, scans
):
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return ScratchTable(df)

    monkeypatch.setattr(repeats, "ScratchTable", capture_plan)
    monkeypatch.setattr(repeats, "_BROADCAST_BITS", broadcast_bits, raising=False)
    rows = [(n * step, str(n % 150)) for n in range(200)]
    assert marked([rows]) == [[(*row, n >= 150) for n, row in enumerate(rows)]]
    assert (plans[-1].count("FileScan"), plans[-1].count("Join")) == (scans, scans - 1)


@pytest.mark.parametrize(
    ("kind", "start", "step"),
    [
        (LONG, -4, 1),
        (LONG, -(2**63), 2),
        (LONG, 2**63 - 8, 1),
        (INT, 60, 1),
        (LONG, 0, 2**50),
        (DOUBLE, 0, 0.5),
    ],
)
def test_duplicate_flagging_edge_cases_across_row_number_types_and_ranges(
    marked, kind, start, step
):
    row_nos = [start + n * step for n in range(8)]
    batches = [
        [
            (row_nos[0], "a", False),
            (row_nos[0], "a", False),
            (row_nos[1], None, False),
            (row_nos[2], "", False),
            (row_nos[3], "a", True),
            (row_nos[4], "b", False),
        ],
        [],
        [
            (None, None, False),
            (None, "a", True),
            (row_nos[5], "b", True),
            (row_nos[6], "c", False),
        ],
        [(row_nos[7], "", True)],
    ]
    assert marked([[row[:2] for row in batch] for batch in batches], kind) == batches


def test_tagging_with_out_of_order_input(spark, data, stream, tmp_path):
    job = ReviewTagger(spark, tmp_path / "job", data.tagger())
    stream(job, job.tagged, "raw_reviews")
    assert_matches_sql(
        job.tagged.read().drop("review"), render_sql("stream_analyze"), data.folder
    )


def test_negative_share_with_out_of_order_redeliveries(spark, data, stream, tmp_path):
    job = NegativeShareMonitor(spark, tmp_path / "job")
    stream(job, job.monthly, "scored_reviews")
    assert_matches_sql(
        job.monthly.read(), render_sql("stream_negative_share"), data.folder
    )


def test_complaint_windows_with_out_of_order_redeliveries(
    spark, data, stream, tmp_path
):
    job = ComplaintMonitor(spark, tmp_path / "job")
    stream(job, job.windows, "scored_reviews")
    assert_matches_sql(
        job.windows.read(), render_sql("stream_pain_windows"), data.folder
    )


def test_upsert_table_returns_latest_values_across_full_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_FULL_COPY", 2)
    table_schema = schema(key=LONG, value=LONG)
    table = tables.UpsertTable(spark, str(tmp_path), table_schema, ["key"])
    expected = {}
    for batch_id, key in enumerate([1, 2, 3, 2, 4, 1]):
        table.write(make_df(spark, table_schema, [(key, batch_id)]), batch_id)
        expected[key] = batch_id
        assert collect_tuples(table.read()) == sorted(expected.items())
