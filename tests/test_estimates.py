"""Test that approximate results stay within their error bounds of the exact values."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from starsift.operators import estimates
from starsift.operators.keywords import TfIdf
from starsift.plans import figures
from starsift.plans.sql import render_sql
from starsift.sources.tables import read_table
from tests.compare import run_sql
from tests.tables import collect_tuples


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_exact_results(sql: str, folder: str) -> dict[tuple, tuple]:
    """Run a SQL query and return its rows keyed by their first two columns."""
    rows = [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]
    return {row[:2]: row[2:] for row in rows}


def test_distinct_counts(spark, folder):
    exact = get_exact_results(
        f"""
        SELECT if(grouping(bank) = 1, 'total', 'bank'), coalesce(bank, 'ALL'), count(*),
            count(DISTINCT review_id),
            count(DISTINCT nullif(lower({render_sql("trimmed", "review")}), ''))
        FROM raw_reviews WHERE bank IS NOT NULL GROUP BY ROLLUP (bank)
    """,
        folder,
    )
    actual = collect_tuples(figures.approx_distinct_texts(spark, folder))
    assert [row[:2] for row in actual] == sorted(exact)
    for level, bank, row_count, *distinct_counts in actual:
        assert row_count == exact[level, bank][0]
        assert distinct_counts == pytest.approx(exact[level, bank][1:], rel=0.05, abs=3)


def test_confidence_quantiles(spark, folder):
    exact = get_exact_results(
        """
        SELECT bank, lower(sentiment_label), list(sentiment_score) FROM scored_reviews
        WHERE bank IS NOT NULL AND sentiment_label IS NOT NULL AND NOT isnan(sentiment_score)
        GROUP BY ALL
    """,
        folder,
    )
    actual = collect_tuples(figures.approx_confidence_quantiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(exact)
    for bank, label, n, *quantiles in actual:
        (scores,) = exact[bank, label]
        assert n == len(scores)
        for p, value in zip([0.1, 0.5, 0.9], quantiles):
            assert value in scores
            assert sum(score < value for score in scores) <= (p + 0.01) * n + 1
            assert sum(score <= value for score in scores) >= (p - 0.01) * n - 1


def test_frequent_terms(spark, folder):
    exact = get_exact_results(
        f"""
        WITH corpus AS (SELECT row_no AS doc, bank AS grp, review AS text FROM raw_reviews)
        SELECT grp, term, count(*), (sum(count(*)) OVER (PARTITION BY grp))::BIGINT
        FROM ({render_sql("term_occurrences", "corpus")}) WHERE grp IS NOT NULL GROUP BY grp, term
    """,
        folder,
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(figures.approx_frequent_terms(spark, folder))
    }
    assert {
        key for key, (count, total) in exact.items() if 200 * count >= total
    } <= set(actual)
    for key, (estimate, total) in actual.items():
        assert total == exact[key][1]
        assert (
            exact[key][0] >= 0.004 * total
            and abs(estimate - exact[key][0]) <= 0.001 * total
        )


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    term_sql = "CASE WHEN id % 200 = 0 THEN 'edge' WHEN id % 260 = 1 THEN 'rare' ELSE 'w' || id END"
    df = spark.range(260_000).select(
        lit("A").alias("bank"), expr(term_sql).alias("review")
    )
    ((_, term, count, total),) = collect_tuples(estimates.frequent_terms(df, TfIdf()))
    assert (term, total) == ("edge", 260_000) and 1300 <= count <= 1300 + 260


def test_plot_sample_is_representative_and_deterministic(spark, folder):
    population = defaultdict(list)
    sample = defaultdict(list)
    for key, values in get_exact_results(
        """
        SELECT DISTINCT review_id, bank, rating, review_text FROM scored_reviews
        WHERE bank IS NOT NULL AND rating BETWEEN 1 AND 5
    """,
        folder,
    ).items():
        population[key[1]].append(key + values)
    sampled_rows = collect_tuples(figures.rating_plot_sample(spark, folder))
    for row in sampled_rows:
        sample[row[1]].append(row)

    def compute_shares(rows, median):
        rating_shares = [
            statistics.mean(row[2] == rating for row in rows) for rating in range(1, 6)
        ]
        return [*rating_shares, statistics.mean(row[0] <= median for row in rows)]

    assert max(map(len, population.values())) > 200
    for bank, rows in population.items():
        assert (
            len(sample[bank])
            == len(set(sample[bank]) & set(rows))
            == min(len(rows), 200)
        )
        median = statistics.median(row[0] for row in rows)
        assert compute_shares(sample[bank], median) == pytest.approx(
            compute_shares(rows, median), abs=0.18
        )

    repartitioned_df = read_table(spark, folder, "scored_reviews").repartition(5)
    assert collect_tuples(estimates.sample_per_bank(repartitioned_df)) == sampled_rows
