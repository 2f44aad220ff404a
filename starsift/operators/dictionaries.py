"""Word lists and lookup tables for review tokens."""

from __future__ import annotations

import json

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
)

from starsift.functions.arrays import bucket_lookup, nested_literal, let
from starsift.operators.scaling import collect_settings, collect_up_to, lookup_join
from starsift.sources.scratch import stage

# Tables with up to this many words are inlined in the query plan to avoid a shuffle.
MAX_INLINE_WORDS = 100_000


def stop_word_list(table: DataFrame | None = None) -> list[str]:
    """Return the sorted tokens of a stop-word table, defaulting to Spark's English list."""
    if table is None:
        return sorted(StopWordsRemover.loadDefaultStopWords("english"))
    return sorted(row.token for row in collect_settings(table.dropna(), "stop words"))


class WordTable:
    """A lookup table with one row per ``token``; ``value_sql`` selects the value, of any type."""

    def __init__(self, table: DataFrame, value_sql: str):
        self._table = table.selectExpr("token", f"{value_sql} AS facts").filter(
            "token IS NOT NULL"
        )
        self._maps = None

        entries = self._table.selectExpr("hash(token)", "to_json(map(token, facts))")
        rows = collect_up_to(entries, MAX_INLINE_WORDS)
        if rows is not None:
            self._buckets = 2 * len(rows) + 1
            maps = [{} for _ in range(self._buckets)]
            for token_hash, entry in rows:
                maps[token_hash % self._buckets].update(json.loads(entry))
            value_type = self._table.schema["facts"].dataType.simpleString()
            self._maps = nested_literal(
                [bucket or None for bucket in maps], f"array<map<string,{value_type}>>"
            )

    def describe(
        self, df: DataFrame, tokens: Column, name: str, key: str = "token"
    ) -> DataFrame:
        """Add a struct of two parallel arrays: the ``tokens`` and their ``facts``, null if unknown.

        ``key`` is a SQL expression for the lookup key of a ``token``, such as ``lower(token)``.
        """
        if self._maps is None:
            return self._describe_by_join(df.withColumn("_tokens", tokens), name, key)
        return df.withColumn(
            name,
            let(
                tokens=tokens,
                maps=self._maps,
                described=f"""named_struct(
                'tokens', $tokens,
                'facts', transform($tokens, token -> {bucket_lookup("$maps", self._buckets, key)})
            )""",
            ),
        )

    def _describe_by_join(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """Look up each distinct token sequence once, then join the results back to ``df``."""
        keyed = df.withColumn("_sequence", sha2(to_json("_tokens"), 256))
        exploded_tokens = (
            keyed.select("_sequence", "_tokens")
            .distinct()
            .select("_sequence", posexplode("_tokens").alias("place", "token"))
            .withColumn("token", expr(key))
        )
        ordered_values = sort_array(collect_list(struct("place", "facts")))["facts"]
        token_values = lookup_join(exploded_tokens, self._table, ["token"], "left")
        sequences = stage(
            token_values.groupBy("_sequence").agg(ordered_values.alias("_facts"))
        )
        joined = lookup_join(keyed, sequences, ["_sequence"], "left")
        lookup_result = expr(
            "named_struct('tokens', _tokens, 'facts', coalesce(_facts, array()))"
        )
        return joined.withColumn(name, lookup_result).drop(
            "_sequence", "_tokens", "_facts"
        )
