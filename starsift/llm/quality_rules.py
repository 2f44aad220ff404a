"""Pure Spark SQL quality rules with a statistically certified bound on the false rejection rate.

Each rule compares one text signal with a nominal limit. A document's ``severity`` is its largest
signal-to-limit ratio, so a single ``strictness`` scales all thresholds and their joint error rate
can be tested. Labelled documents serve as the holdout set for that test, following
"Learn then Test" (Angelopoulos et al., 2021): the limits are fixed in advance and never fitted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from starsift.functions import ColumnOrName, as_column
from starsift.functions.arrays import let
from starsift.llm.binomial import binomial_tail
from starsift.llm.grouping import filter_by_keys
from starsift.operators.scaling import lookup_join
from starsift.sources.scratch import stage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

NOMINAL_LIMITS = {
    "symbols_per_word": 0.1,
    "duplicate_line_share": 0.3,
    "stutter_share": 0.15,
    "capital_share": 0.15,
    "digit_share": 0.25,
    "mean_word_length": 10.0,
}
# Candidate multipliers for the nominal limits, from 16 down to 0.25.
STRICTNESS_LEVELS = [2 ** (step / 4) for step in range(16, -9, -1)]

_WORD = r"[^\x20\x09-\x0D]+"
_MAIN_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "certified",
)


def text_counts(text: ColumnOrName) -> Column:
    """Return a struct of the full-text counts used by the signals; all zero for null text."""
    text = coalesce(as_column(text).cast("string"), lit(""))

    def hash_pairs(hashes: str, offset: int) -> str:
        shifted = f"slice({hashes}, {offset + 1}, size({hashes}))"
        return f"zip_with({hashes}, {shifted}, (a, b) -> xxhash64(a, b))"

    # Window hashes, built by doubling from 1 to 8 words, cheaply rule out repeats in most texts.
    # Only when two hashes match are the windows themselves sorted, making duplicates adjacent.
    return let(
        text=text,
        words=f"regexp_extract_all($text, r'{_WORD}', 0)",
        lines=f"filter(split($text, '\\n'), line -> line RLIKE r'{_WORD}')",
        singles="transform($words, word -> xxhash64(word))",
        pairs=hash_pairs("$singles", 1),
        fours=hash_pairs("$pairs", 2),
        eights=f"slice({hash_pairs('$fours', 4)}, 1, greatest(size($words) - {REPEAT_WINDOW - 1}, 0))",
        windows=f"""if(size(array_distinct($eights)) = size($eights), array(), sort_array(transform(
            $eights,
            (h, i) -> struct(array_join(slice($words, i + 1, {REPEAT_WINDOW}), ' ') text, i place)
        )))""",
        repeats="""sort_array(filter(
            $windows, (w, k) -> w.text IN (get($windows, k - 1).text, get($windows, k + 1).text)
        ).place)""",
        counts=f"""named_struct(
            'n_words', bigint(size($words)),
            'word_chars', bigint(char_length(array_join($words, ''))),
            'n_symbols', bigint(regexp_count($text, '[#*$$%&|<>]')),
            'n_dup_lines', bigint(size($lines) - size(array_distinct($lines))),
            'n_repeat_words', aggregate(
                transform($repeats, (i, k) -> least(get($repeats, k + 1) - i, {REPEAT_WINDOW})),
                0L, (total, covered) -> total + covered
            ),
            'n_lines', size($lines),
            'n_stutters', size(filter($singles, (h, i) -> h = get($singles, i - 1))),
            'n_capitals', regexp_count($text, r'\\p{{Lu}}'),
            'n_digits', regexp_count($text, '[0-9]')
        )""",
    )


def _quality_signals() -> dict[str, Column]:
    def safe_divide(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    return {
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "duplicate_line_share": safe_divide("n_dup_lines", "n_lines"),
        "stutter_share": safe_divide("n_stutters", "n_words"),
        "capital_share": safe_divide("n_capitals", "word_chars"),
        "digit_share": safe_divide("n_digits", "word_chars"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
    }


@dataclass(frozen=True)
class QualityRules:
    """Rejects short or repetitive texts, then filters the rest with per-stratum thresholds.

    With probability ``confidence``, simultaneously across all ``strata``, the thresholds reject at
    most ``max_false_rejection`` of the good documents that pass the two base rules. Null is treated
    as an ordinary stratum. Each stratum is certified using only its own labels. If it has too few
    to establish the bound, only the base rules apply.
    """

    strata: Sequence[str] = ("lang",)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    limits: Mapping[str, float] = field(default_factory=NOMINAL_LIMITS.copy)

    def judge(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, text counts, ``kept`` flag and ``worst_rule``.

        ``certified`` indicates whether its stratum has a threshold, given by ``strictness``.

        ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad); other values are ignored.
        Only ``doc_id``, ``text`` and the strata columns are read from ``documents``. There is one
        output row per input row, so empty input produces empty output. Null or empty text fails the
        base rules, long text is not truncated, and a document exactly at the threshold is kept.
        """
        results = self._verdicts(documents, labels).drop("content", "stratum")
        return results.select(*_MAIN_COLUMNS, *results.drop(*_MAIN_COLUMNS).columns)

    def keep(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows that ``judge`` marks as ``kept``, preserving all columns."""
        rejected = self._verdicts(documents, labels).filter(~col("kept"))
        rejected_keys = rejected.select(
            struct("doc_id", "stratum", "content").alias("identity")
        )
        join_key = struct(*self._identity())
        return filter_by_keys(
            documents, join_key, stage(rejected_keys.distinct()), "anti"
        )

    def _identity(self) -> list[Column]:
        stratum = to_json(array(*[col(name).cast("string") for name in self.strata]))
        return [
            col("doc_id"),
            stratum.alias("stratum"),
            xxhash64("text").alias("content"),
        ]

    def _verdicts(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        metrics = stage(self.measure(documents))
        thresholds = stage(
            self.calibrate(metrics, labels).select("stratum", "strictness")
        )
        within_threshold = coalesce(col("severity") <= col("strictness"), lit(True))
        return lookup_join(metrics, thresholds, ["stratum"], "left").withColumns(
            {
                "kept": ~col("base_failed") & within_threshold,
                "certified": isnotnull("strictness"),
            }
        )

    def measure(self, documents: DataFrame) -> DataFrame:
        """Compute the per-document quality metrics that do not require labels."""
        # Use a generator so that Catalyst does not recompute the counts for each output column.
        counts = documents.select(
            *self._identity(), inline_outer(array(text_counts("text")))
        )
        signals = _quality_signals()
        worst = array_max(
            array(
                *[
                    struct(
                        (signals[rule] / limit).alias("severity"),
                        lit(rule).alias("rule"),
                    )
                    for rule, limit in self.limits.items()
                ]
            )
        )
        is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col(
            "n_words"
        )
        return counts.withColumns(
            {
                "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
                "worst_rule": worst.rule,
                "severity": worst.severity,
            }
        )

    def calibrate(self, metrics: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each stratum's ``strictness`` and test statistics; null if no level is certified.

        The significance level is split equally across strata (Bonferroni). Within a stratum the
        tests are nested and p-values only rise as thresholds tighten, so they form a fixed sequence
        that needs no further correction. Among the certified levels with the fewest misclassified
        documents, the median is selected to leave a margin on both sides.
        """
        is_good = col("quality") == 1
        is_rejected = col("severity") > col("strictness")
        level_stats = stage(
            self._holdout(metrics, labels)
            .withColumn("strictness", explode(lit(STRICTNESS_LEVELS)))
            .groupBy("stratum", "strictness")
            .agg(
                count_if(is_good).alias("good"),
                count_if(is_good & is_rejected).alias("good_rejected"),
                count_if(~is_good & ~is_rejected).alias("bad_kept"),
            )
        )
        p_value = binomial_tail(
            col("good_rejected"), col("good"), self.max_false_rejection
        )
        n_strata = max(level_stats.count() // len(STRICTNESS_LEVELS), 1)
        certified = level_stats.withColumn("p_value", p_value).filter(
            col("p_value") <= (1 - self.confidence) / n_strata
        )

        errors = col("good_rejected") + col("bad_kept")
        stratum_window = Window.partitionBy("stratum")
        best_levels = certified.withColumn(
            "best", errors == F.min(errors).over(stratum_window)
        ).filter("best")
        row_number = F.row_number().over(stratum_window.orderBy("strictness"))
        is_median = row_number == floor(count("*").over(stratum_window) / 2) + 1
        selected = best_levels.withColumn("best", is_median).filter("best").drop("best")
        return (
            level_stats.select("stratum").distinct().join(selected, "stratum", "left")
        )

    def _holdout(self, metrics: DataFrame, labels: DataFrame) -> DataFrame:
        """Build the holdout set, deduplicating texts because copies are not independent samples."""
        return (
            metrics.filter(~col("base_failed"))
            .join(
                labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)),
                "doc_id",
            )
            .select("stratum", "content", "severity", "quality")
            .distinct()
        )
