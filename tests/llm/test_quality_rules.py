from __future__ import annotations

import math
import random
import re
from fractions import Fraction
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col

from starsift.llm import queries
from starsift.llm.binomial import binomial_tail
from starsift.llm.quality_rules import STRICTNESS_LEVELS, QualityRules
from tests.llm.brute_force import rule_counts
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    edge_case_texts,
    generate_prose,
    with_clashing_columns,
)
from tests.tables import collect_dicts, make_df, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_text_with_symbols(rng: random.Random, symbol_ratio: float) -> str:
    """Generate a synthetic 200-word text with the given symbol-to-word ratio."""
    return "#" * round(200 * symbol_ratio) + generate_prose(rng, 200)


def assert_counts(actual: list[dict], texts: dict[int, str | None]) -> None:
    assert sorted(row["doc_id"] for row in actual) == sorted(texts)
    for row in actual:
        assert rule_counts(texts[row["doc_id"]]).items() <= row.items()


def test_rule_counts_for_unlabelled_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    repetitive = [
        "".join(rng.choice("ab") + rng.choice("  \n") for _ in range(rng.randrange(60)))
        for _ in range(200)
    ]
    # 18 of 60 words are repeated, which is the highest ratio allowed.
    borderline = " ".join(map(str, [*range(9), *range(100, 142), *range(9)]))
    texts = [
        *edge_case_texts(),
        *repetitive,
        borderline,
        borderline.replace("100 ", ""),
        "a\r\na\n \n ",
    ]
    actual = collect_dicts(
        QualityRules().judge(documents(spark, texts), make_df(spark, LABELS_SCHEMA, []))
    )
    assert_counts(actual, dict(enumerate(texts)))
    assert all(row["kept"] != row["base_failed"] for row in actual)


def exact_tail(k: int, n: int) -> float:
    return float(
        Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
    )


def evaluate_binomial_tails(spark, cases: list[tuple[int, int]]) -> list[float]:
    cases_df = make_df(spark, "k bigint, n bigint", cases)
    return (
        cases_df.select(binomial_tail(col("k"), col("n"), 0.05))
        .toArrow()[0]
        .to_pylist()
    )


def reference_cutoff(
    good_severities: list[float], bad_severities: list[float], n_strata: int
) -> float | None:
    """Return the upper median of the certified levels with the fewest misclassifications, if any."""
    errors = {}
    for level in sorted(STRICTNESS_LEVELS):
        false_rejections = sum(severity > level for severity in good_severities)
        if exact_tail(false_rejections, len(good_severities)) <= 0.05 / n_strata:
            errors[level] = false_rejections + sum(
                severity <= level for severity in bad_severities
            )
    best_levels = [level for level in errors if errors[level] == min(errors.values())]
    return best_levels[len(best_levels) // 2] if best_levels else None


def test_binomial_tail_matches_exact_values(spark):
    cases = [
        (0, 0),
        (0, 59),
        (1, 20),
        (3, 200),
        (10, 200),
        (16, 400),
        (900, 20_000),
        (11, 200),
    ]
    expected = [exact_tail(*case) for case in cases[:-1]]
    assert evaluate_binomial_tails(spark, cases) == pytest.approx(
        [*expected, 1.0], rel=1e-11
    )


def test_binomial_tail_matches_normal_approximation_for_large_n(spark):
    n = 10**10
    stddev = math.sqrt(n * 0.05 * 0.95)
    counts = [n // 20 - round(z * stddev) for z in (0, 1, 3)]
    expected = [NormalDist(n / 20, stddev).cdf(k + 0.5) for k in counts]
    assert evaluate_binomial_tails(spark, [(k, n) for k in counts]) == pytest.approx(
        expected, rel=1e-3
    )


def test_calibrates_cutoff_per_stratum(spark):
    rng = random.Random(1)
    # Stratum -> (text count, max symbol ratio of good texts). Good and bad ratios overlap.
    strata = {"prose": (1000, 0.1), None: (1000, 0.8), "thin": (60, 0.1)}
    rows, true_labels = [], []
    for lang, (count, max_good_ratio) in strata.items():
        for _ in range(count):
            true_labels.append(int(rng.random() < 0.6))
            symbol_ratio = max_good_ratio * (
                rng.random() if true_labels[-1] else rng.uniform(0.5, 2)
            )
            rows.append((len(rows), make_text_with_symbols(rng, symbol_ratio), lang))
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*enumerate(true_labels)][::2] + [(None, 1), (1, None), (3, 7)],
    )
    actual = collect_dicts(
        QualityRules().judge(make_df(spark, DOCUMENTS_SCHEMA, rows), labels_df)
    )

    def compute_rejection_rate(lang: str | None, quality: int) -> float:
        held_out_rows = [
            row
            for row in actual
            if row["doc_id"] % 2 and rows[row["doc_id"]][2] == lang
        ]
        is_rejected = [
            not row["kept"]
            for row in held_out_rows
            if true_labels[row["doc_id"]] == quality
        ]
        return sum(is_rejected) / len(is_rejected)

    for lang in "prose", None:
        assert (
            compute_rejection_rate(lang, quality=1) <= 0.05
            and compute_rejection_rate(lang, quality=0) > 0.5
        )
    assert compute_rejection_rate("thin", quality=0) == 0

    for lang in strata:
        stratum_rows = [row for row in actual if rows[row["doc_id"]][2] == lang]
        labelled_rows = [row for row in stratum_rows if row["doc_id"] % 2 == 0]
        good, bad = (
            [r["severity"] for r in labelled_rows if true_labels[r["doc_id"]] == q]
            for q in (1, 0)
        )
        cutoff = reference_cutoff(good, bad, len(strata))
        assert {(row["strictness"], row["certified"]) for row in stratum_rows} == {
            (cutoff, lang != "thin")
        }


def test_labels_do_not_leak_across_strata(spark):
    rng, rows, labels = random.Random(2), [], []
    for lang in "abc":
        for quality in [1] * 190 + [0] * 30:
            labels.append((len(rows), quality))
            rows.append(
                (len(rows), make_text_with_symbols(rng, 0.12 * (1 - quality)), lang)
            )
    # Two synthetic languages with long words: one with a few positive labels, one unlabelled.
    for lang, n_labels in ("few", 12), ("none", 0):
        labels += [(len(rows) + n, 1) for n in range(n_labels)]
        for _ in range(200):
            rows.append(
                (
                    len(rows),
                    generate_prose(rng, 60).replace(" ", "llisuudessakin "),
                    lang,
                )
            )
    result_df = QualityRules().judge(
        make_df(spark, DOCUMENTS_SCHEMA, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert [
        row[1:] for row in collect_tuples(result_df, "doc_id", "kept", "certified")
    ] == (
        [(bool(quality), True) for _, quality in labels[:660]] + [(True, False)] * 400
    )


@pytest.mark.parametrize(
    ("n_strata", "copies", "certified"),
    [
        (1, 1, [True]),
        (2, 3, [False, False]),
        (2, 1, [False, False]),
    ],
)
def test_calibration_applies_bonferroni_correction_and_ignores_duplicates(
    spark, n_strata, copies, certified
):
    # 0.95 ** 60 lies between 0.05 / 2 and 0.05.
    texts = [generate_prose(random.Random(n), 40) for n in range(60)] * copies
    rows = [(text, str(lang)) for lang in range(n_strata) for text in texts]
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    rules = QualityRules()
    cutoffs_df = rules.calibrate(
        rules.measure(docs_df), docs_df.selectExpr("doc_id", "1 AS quality")
    )
    assert [
        row["strictness"] is not None for row in collect_dicts(cutoffs_df)
    ] == certified


def test_keep_preserves_columns_duplicates_and_null_ids(spark):
    good_text = generate_prose(random.Random(0), 50)
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, good_text), (1, good_text), (1, good_text), (1, None)],
    )
    docs_df = with_clashing_columns(docs_df)
    rules = QualityRules()
    labels_df = make_df(spark, LABELS_SCHEMA, [(1, 1), (1, 1), (1, 0)])
    filtered_df = rules.keep(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns and collect_tuples(
        filtered_df
    ) == collect_tuples(docs_df.filter("text IS NOT NULL"))
    assert collect_tuples(rules.keep(docs_df.limit(0), labels_df)) == []


def test_measure_is_single_pass_without_python_udfs_or_shuffle(spark, sample_folder):
    metrics_df = QualityRules().measure(
        queries.read_corpus_table(spark, sample_folder, "documents")
    )
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("split(") == 1


def test_query_rejects_junk_and_keeps_good_documents(
    spark, sample_folder, sample_texts, sample_labels
):
    actual = collect_dicts(queries.quality_rule_verdicts(spark, sample_folder))
    assert_counts(actual, sample_texts)
    assert not any(row["kept"] for row in actual if row["base_failed"])
    base_passed_rows = [row for row in actual if not row["base_failed"]]
    assert all(row["kept"] for row in base_passed_rows if not row["certified"])
    certified_rows = [row for row in base_passed_rows if row["certified"]]
    outcomes = {
        (sample_labels.get(row["doc_id"]), row["kept"]) for row in certified_rows
    }
    assert outcomes == {(0, False), (1, True), (None, False), (None, True)}
