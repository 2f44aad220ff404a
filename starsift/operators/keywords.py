"""TF-IDF keyword extraction, fitted separately for each group of reviews in a single query plan.

The texts are scanned twice, once to count terms and once to weight them, and are never shuffled.
Only totals per group and term are shuffled, after map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    log,
    lower,
    row_number,
    sort_array,
    struct,
    when,
)

from starsift.defaults import REQUEST_THEME
from starsift.functions.arrays import bucket_lookup, let, tally
from starsift.functions.labels import NEGATIVE, POSITIVE
from starsift.functions.text import has_normalized_text, ngrams, words
from starsift.operators.ranking import top_k
from starsift.operators.scaling import (
    fits_broadcast,
    compact_partitions,
    lookup_join,
    spread,
)
from starsift.sources.scratch import stage

# Floating-point sums are order-dependent, so scores within this relative tolerance count as ties.
_TIE_TOLERANCE = 1e-9
_SORTED_TERMS_WITH_SENTINEL = (
    "if(size($terms) > 0, sort_array(array_append($terms, '')), NULL)"
)


@dataclass(frozen=True)
class TfIdf:
    """Per-group TF-IDF with configurable term extraction and vocabulary selection.

    A document is a review that is non-empty after normalisation. The vocabulary holds the
    ``max_terms`` most frequent terms that occur in at least ``min_docs`` documents and in at most
    ``max_share`` of them. Rows with a null in a grouping column are excluded.
    """

    stop_words: Collection[str] = ()
    ngram_range: tuple[int, int] = (1, 2)
    min_docs: int = 2
    max_share: float = 0.85
    max_terms: int = 500

    def terms(self, text: str) -> Column:
        """Return a text's terms, including duplicates. Stop words are removed before forming n-grams."""
        return ngrams(words(text, self.stop_words), *self.ngram_range)

    def term_stats(
        self,
        df: DataFrame,
        groups: Sequence[str] = ("bank",),
        text: str = "review_text",
    ) -> DataFrame:
        """Return the frequencies, ``idf`` and vocabulary membership of each term per group."""
        stats = self._counted(df, groups, text, min_docs=1)
        vocabulary = self._vocabulary(stats, groups).select(*groups, "term", "rank")
        return lookup_join(stats, stage(vocabulary), [*groups, "term"], "left").select(
            *stats.columns, isnotnull("rank").alias("in_vocabulary")
        )

    def weights(
        self,
        df: DataFrame,
        groups: Sequence[str] = ("bank",),
        text: str = "review_text",
        key: str = "review_id",
    ) -> DataFrame:
        """Return the sparse document-term matrix, with each review's vector L2-normalised.

        Duplicate rows for a ``key`` all count towards the fit, but appear once in the output.
        """
        model = self._fit(df, groups, text)
        reviews = spread(df.select(key, *groups, text).distinct())
        return self._weighed(reviews, model, groups, text).drop(text)

    def top_terms(
        self,
        df: DataFrame,
        groups: Sequence[str] = ("bank",),
        text: str = "review_text",
        k: int = 20,
    ) -> DataFrame:
        """Return each group's top ``k`` terms by total weight, breaking ties in code point order.

        Without ``groups``, all rows form one corpus. ``doc_freq`` counts the reviews with the term.
        """
        if not groups:
            corpus = df.withColumn("_corpus", lit(0))
            return self.top_terms(corpus, ["_corpus"], text, k).drop("_corpus")

        model = self._fit(df, groups, text)
        term_weights = self._weighed(
            spread(df.select(*groups, text)), model, groups, text
        )
        scores = aggregate_by_term(
            term_weights,
            groups,
            F.sum("weight").alias("score"),
            count("*").alias("doc_freq"),
        )

        # Each window partition holds one vocabulary, so it has at most max_terms rows.
        window = Window.partitionBy(*groups)
        score_window = window.orderBy(desc("score"), "term")
        is_lower_score = col("score") < lag("score").over(score_window) * (
            1 - _TIE_TOLERANCE
        )
        levels = scores.withColumn("drops", is_lower_score).withColumn(
            "level", count_if("drops").over(score_window)
        )
        ranked = levels.withColumn(
            "rank", row_number().over(window.orderBy("level", "term"))
        )
        return ranked.filter(col("rank") <= k).select(
            *groups, "term", "rank", "score", "doc_freq"
        )

    def _counted(
        self, df: DataFrame, groups: Sequence[str], text: str, min_docs: int
    ) -> DataFrame:
        """Compute per-group statistics for terms that occur in at least ``min_docs`` documents."""
        # Add an empty sentinel term to every document; its document frequency is the group's size.
        terms_with_sentinel = coalesce(
            let(terms=self.terms(text), marked=_SORTED_TERMS_WITH_SENTINEL),
            when(has_normalized_text(text), expr("array('')")),
        )
        documents = spread(df.select(*groups, text).dropna())
        occurrences = documents.select(
            *groups, terms_with_sentinel.alias("terms")
        ).selectExpr("*", "posexplode_outer(terms) AS (i, term)")
        counts = aggregate_by_term(
            occurrences,
            groups,
            expr("count_if(NOT term <=> get(terms, i - 1)) AS doc_freq"),
            expr("count(*) AS term_freq"),
        )
        counts = stage(counts.filter(col("doc_freq") >= min_docs))

        sizes = counts.filter(col("term") == "").select(
            *groups, col("doc_freq").alias("n_docs")
        )
        if not fits_broadcast(sizes):
            # This is a small subset of a large table; stage it to get an accurate size estimate.
            sizes = stage(compact_partitions(sizes))
        idf = log((1 + col("n_docs")) / (1 + col("doc_freq"))) + 1
        return lookup_join(counts.filter(col("term") != ""), sizes, groups).select(
            *groups, "term", "n_docs", "doc_freq", "term_freq", idf.alias("idf")
        )

    def _vocabulary(self, stats: DataFrame, groups: Sequence[str]) -> DataFrame:
        max_docs = col("n_docs") * lit(Decimal(str(self.max_share)))
        eligible = stats.filter(col("doc_freq").between(self.min_docs, max_docs))
        return top_k(eligible, groups, [desc("term_freq"), "term"], self.max_terms)

    @property
    def _buckets(self) -> int:
        return self.max_terms // 2 + 1

    def _fit(self, df: DataFrame, groups: Sequence[str], text: str) -> DataFrame:
        """Fit each group's vocabulary and stage it as a single row of bounded size.

        ``names`` and ``idf`` are arrays ordered by term index; ``numbers`` maps a term to its index.
        """
        vocabulary = self._vocabulary(
            self._counted(df, groups, text, self.min_docs), groups
        )
        bucket = expr(f"pmod(hash(term), {self._buckets}) AS bucket")
        # The rows are few but costly to aggregate; without a repartition, Spark would use one task.
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        per_bucket = (
            vocabulary.repartition(parallelism, *groups)
            .groupBy(*groups, bucket)
            .agg(expr("collect_list(struct(rank - 1 AS term_no, term, idf)) AS terms"))
        )
        per_group = per_bucket.groupBy(*groups).agg(
            expr("sort_array(flatten(collect_list(terms))) AS terms"),
            expr("""map_from_entries(
                collect_list(struct(bucket, map_from_arrays(terms.term, terms.term_no)))
            ) AS maps"""),
        )
        return stage(
            per_group.select(
                *groups,
                expr("terms.term AS names"),
                "terms.idf",
                expr(
                    f"transform(sequence(0, {self._buckets - 1}), i -> maps[i]) AS numbers"
                ),
            )
        )

    def _weighed(
        self, df: DataFrame, model: DataFrame, groups: Sequence[str], text: str
    ) -> DataFrame:
        """Explode each row by its vocabulary terms, adding ``term``, ``occurrences`` and ``weight``."""
        term_indices = let(
            terms=self.terms(text),
            numbers=col("numbers"),
            found=f"transform($terms, term -> {bucket_lookup('$numbers', self._buckets, 'term')})",
        )
        vector = let(
            terms=tally(term_indices),
            names=col("names"),
            idf=col("idf"),
            length="""sqrt(aggregate(
                $terms, 0D, (total, term) -> total + power(term.count * $idf[term.value], 2)
            ))""",
            vector="""transform($terms, term -> named_struct(
                'term', $names[term.value],
                'occurrences', bigint(term.count),
                'weight', term.count * $idf[term.value] / $length
            ))""",
        )
        return lookup_join(df, model, groups).select(*df.columns, inline(vector))


def aggregate_by_term(
    df: DataFrame, groups: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Compute ``aggregations`` per group and ``term``.

    Grouping on the term's bytes bypasses the small first-level hash table that Spark uses for
    string keys. With far more terms than it holds, that table only doubles the cost of grouping.
    """
    grouped = df.groupBy(*groups, expr("binary(term) AS term")).agg(*aggregations)
    return grouped.withColumn("term", expr("string(term)"))


def term_lists(ranked: DataFrame, groups: Sequence[str], output_col: str) -> DataFrame:
    """Collect the output of ``top_terms`` into one array of terms per group, ordered by rank."""
    sorted_terms = sort_array(collect_list(struct("rank", "term")))
    return ranked.groupBy(*groups).agg(sorted_terms["term"].alias(output_col))


def segment_keywords(scored: DataFrame, tfidf: TfIdf, k: int = 10) -> DataFrame:
    """Return each bank's top keywords, separately for positive and negative reviews."""
    labelled = scored.withColumn("segment", lower("sentiment_label"))
    non_neutral = labelled.filter(col("segment").isin(POSITIVE, NEGATIVE))
    return tfidf.top_terms(non_neutral, ["bank", "segment"], k=k).drop("doc_freq")


def requested_features(
    scored: DataFrame, tfidf: TfIdf, theme: str = REQUEST_THEME, k: int = 20
) -> DataFrame:
    """The top keywords of each bank's feature requests, and how many banks share each."""
    top_terms = tfidf.top_terms(scored.filter(col("identified_theme") == theme), k=k)
    n_banks = count("*").over(Window.partitionBy("term"))
    return top_terms.withColumnRenamed("doc_freq", "requests").withColumn(
        "banks_asking", n_banks
    )
