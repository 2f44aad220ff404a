"""Business theme matching for dictionaries too large to test every keyword against every review.

Each keyword is indexed by its rarest character n-gram, the one shared with the fewest other
keywords. A review's n-grams are joined to this inverted index, and a keyword is verified only where
its n-gram occurs. The cost per review scales with its length and barely depends on dictionary size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from starsift.functions import ColumnOrName, as_column
from starsift.functions.text import normalize, or_empty
from starsift.operators.scaling import (
    BROADCAST_BYTES,
    collect_settings,
    collect_up_to,
    lookup_join,
    spread,
)
from starsift.operators.themes import (
    ThemeRules,
    keyword_rows,
    count_keyword_hits,
    with_best_theme,
)
from starsift.sources.scratch import ScratchTable, stage

# Up to this many keywords, matching them all inline is cheaper than the index's shuffles.
MAX_INLINE_KEYWORDS = 1_000
# Each keyword uses the largest n-gram size that does not exceed its length in bytes.
GRAM_SIZES = (8, 4, 2, 1)
# Memory overhead of an index entry, excluding its keyword and theme.
_ENTRY_BYTES = 48


def theme_matcher(rules: DataFrame) -> ThemeMatcher:
    """Choose a matcher by the size of a table of ``theme``, ``theme_order`` and ``keywords``."""
    rows = collect_up_to(keyword_rows(rules), MAX_INLINE_KEYWORDS)
    return KeywordIndex(rules) if rows is None else ThemeRules.from_rows(rows)


class KeywordIndex:
    """Index-based equivalent of the DataFrame methods of ``ThemeRules``, for any dictionary size.

    A theme may span several rows, in which case its smallest ``theme_order`` sets its precedence.
    """

    def __init__(self, rules: DataFrame):
        # Materialise the rules, since they may come from an expensive job that must not run twice.
        with ScratchTable(keyword_rows(rules)) as rule_keywords:
            precedence = F.min("theme_order").alias("theme_order")
            self._themes = stage(rule_keywords.groupBy("theme").agg(precedence))
            non_empty = spread(rule_keywords.drop("theme_order")).filter(
                col("keyword") != ""
            )
            deduplicated = ScratchTable(non_empty.distinct())
        with deduplicated as keywords:
            indexed = keywords.join(
                _rarest_grams(keywords.select("keyword").distinct()), "keyword"
            )
            entries = lookup_join(indexed, self._themes, ["theme"])
            self.entries = stage(
                entries.withColumn("entry", monotonically_increasing_id())
            )

        n_bytes = F.sum(octet_length("keyword") + octet_length("theme") + _ENTRY_BYTES)
        self._bytes_by_size = sorted(
            self.entries.groupBy("size").agg(n_bytes).collect()
        )

    @property
    def themes(self) -> list[str]:
        sorted_themes = self._themes.orderBy("theme_order", "theme")
        return [row.theme for row in collect_settings(sorted_themes, "themes")]

    def assign(
        self, df: DataFrame, text: ColumnOrName = "review", score: str | None = None
    ) -> DataFrame:
        hits = self._hits(df, text, partial(_group_hits_locally, column="entry"))
        return with_best_theme(_join_matches(df, text, _best(hits), "left"), score)

    def scores(self, df: DataFrame, text: ColumnOrName = "review") -> DataFrame:
        hits = self._hits(df, text, partial(_group_hits_locally, column="keyword"))
        return _join_matches(df, text, _score_themes(hits).drop("theme_order"), "inner")

    def audit(self, df: DataFrame, text: ColumnOrName = "review") -> DataFrame:
        hits = self._hits(df, text, lambda x: x)
        matches = hits.groupBy("_digest", "theme", "keyword").agg(
            bool_or("whole_word").alias("whole_word")
        )
        is_best = col("theme") == col("_best.theme")
        best_themes = _best(_group_hits_locally(hits, "entry"))
        flagged = (
            matches.join(best_themes, "_digest")
            .withColumn("won", is_best)
            .drop("_best")
        )
        per_review = _join_matches(
            df.select(as_column(text).alias("text")), "text", flagged, "inner"
        )
        return count_keyword_hits(per_review, self.entries.select("theme", "keyword"))

    def _hits(
        self, df: DataFrame, text: ColumnOrName, kept: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Find keyword hits in each distinct text and apply the ``kept`` transform before staging.

        Each text is normalised and read once. The index is broadcast in size-bounded shards, one
        pass per shard, since shuffling the n-grams instead would shuffle every text many times.
        """
        raw_texts = df.select(or_empty(text).cast("binary").alias("text")).distinct()
        normalized = normalize(col("text").cast("string")).cast("binary").alias("text")
        hits = []
        with ScratchTable(
            raw_texts.select(normalized, _digest(col("text")).alias("_digest"))
        ) as texts:
            for sizes, in_shard in self._shards():
                size = explode(lit(sizes).cast("array<int>"))
                grams = _with_grams(spread(texts).withColumn("size", size))
                hits.append(
                    stage(
                        kept(
                            _verify_matches(
                                grams.filter(in_shard), self.entries.filter(in_shard)
                            )
                        )
                    )
                )
        return reduce(DataFrame.union, hits)

    def _shards(self) -> Iterator[tuple[list[int], Column]]:
        """Yield each shard's n-gram sizes and its membership predicate on ``gram`` and ``size``.

        Sizes map to consecutive ranges, each as wide as its entries' total bytes, and an n-gram is
        hashed into its size's range. It is thus looked up in one pass, and most passes have one size.
        """
        ranges, total, position = {}, 0, lit(0)
        for size, n_bytes in self._bytes_by_size:
            hashed_position = total + pmod("gram", lit(n_bytes))
            position = when(col("size") == size, hashed_position).otherwise(position)
            ranges[size], total = (total, total + n_bytes), total + n_bytes
        if total <= BROADCAST_BYTES:
            yield list(ranges), lit(True)
            return
        for start in range(0, total, BROADCAST_BYTES):
            end = start + BROADCAST_BYTES
            sizes = [
                size
                for size, (low, high) in ranges.items()
                if low < end and start < high
            ]
            yield sizes, position.between(start, end - 1)


ThemeMatcher = ThemeRules | KeywordIndex


def _group_hits_locally(hits: DataFrame, column: str) -> DataFrame:
    """Pre-aggregate ``column`` into ``matched`` lists per batch, text and theme, without a shuffle.

    The number of hits per text grows with the dictionary, and ``collect_set`` would sort them all.
    """
    keys = ["_digest", "theme", "theme_order"]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(keys, use_threads=False)
            lists = groups.aggregate([(column, "distinct")]).select(
                [*keys, f"{column}_distinct"]
            )
            yield from lists.rename_columns([*keys, "matched"]).to_batches()

    schema = hits.select(*keys, array(column).alias("matched")).schema.simpleString()
    return hits.select(*keys, column).mapInArrow(aggregate_batches, schema)


def _score_themes(hits: DataFrame) -> DataFrame:
    matched = sort_array(array_distinct(flatten(collect_list("matched")))).alias(
        "matched"
    )
    theme_matches = hits.groupBy("_digest", "theme", "theme_order").agg(matched)
    return theme_matches.withColumn("score", F.size("matched"))


def _best(hits: DataFrame) -> DataFrame:
    best = min_by(
        struct("theme", "score"), struct(-col("score"), "theme_order", "theme")
    )
    return _score_themes(hits).groupBy("_digest").agg(best.alias("_best"))


def _with_grams(df: DataFrame) -> DataFrame:
    """Explode ``text`` into hashed n-grams of ``size`` bytes, one per start position ``place``."""
    n_grams = octet_length("text") - col("size") + 1
    exploded = df.withColumn(
        "place", explode(when(n_grams > 0, sequence(lit(1), n_grams)))
    )
    return exploded.withColumn("gram", xxhash64(substring("text", "place", "size")))


def _rarest_grams(keywords: DataFrame) -> DataFrame:
    """Return each ``keyword`` with its rarest ``gram`` and that n-gram's ``size`` and ``offset``."""
    size = coalesce(*[when(octet_length("keyword") >= n, n) for n in GRAM_SIZES])
    sized = keywords.withColumns({"text": col("keyword").cast("binary"), "size": size})
    with ScratchTable(_with_grams(sized).drop("text")) as grams:
        shared_grams = stage(grams.groupBy("gram").count().filter("count > 1"))
        # Break ties by hash so that similar keywords do not all pick the same n-gram.
        sort_key = struct(coalesce("count", lit(1)), xxhash64("keyword", "place"))
        rarest = min_by(
            struct("gram", "size", (col("place") - 1).alias("offset")), sort_key
        )
        counts = lookup_join(grams, shared_grams, ["gram"], "left")
        return stage(
            counts.groupBy("keyword").agg(rarest.alias("by")).select("keyword", "by.*")
        )


def _verify_matches(grams: DataFrame, entries: DataFrame) -> DataFrame:
    start = col("place") - col("offset")
    length = octet_length("keyword")
    is_match = substring("text", start, length) == col("keyword").cast("binary")
    hits = grams.join(broadcast(entries.drop("size")), "gram").filter(
        (start > 0) & is_match
    )

    def is_boundary(position: Column) -> Column:
        return (position == 0) | substring("text", position, 1).isin(
            lit(b""), lit(b" ")
        )

    whole_word = (is_boundary(start - 1) & is_boundary(start + length)).alias(
        "whole_word"
    )
    return hits.select(
        "_digest", "theme", "theme_order", "keyword", "entry", whole_word
    )


def _digest(plain: Column) -> Column:
    return unhex(sha2(plain, 256))


def _join_matches(
    df: DataFrame, text: ColumnOrName, found: DataFrame, how: str
) -> DataFrame:
    keyed = df.withColumn("_digest", _digest(or_empty(text)))
    return lookup_join(keyed, stage(found), ["_digest"], how).drop("_digest")
