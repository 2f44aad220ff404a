"""Streaming jobs over raw reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType

from starsift.operators import cleaning
from starsift.operators.scaling import spread
from starsift.operators.sentiment import Tagger
from starsift.schemas import CLEAN, DOUBLE, LONG, RAW, TEXT, schema
from starsift.session import run_in_parallel
from starsift.streaming.repeats import duplicate_flagging_writer
from starsift.streaming.tables import AppendTable, StagingTable, batch_writer

_CHECKED_SCHEMA = schema(RAW.schema, repeats_id=BooleanType())
_REJECTED_SCHEMA = schema(RAW.schema, reason=TEXT)


class ReviewCleaner:
    """Applies the cleaning rules to rows that arrive in ``row_no`` order.

    Valid rows are appended to ``clean``, and rejected rows to ``quarantine`` with a reason.
    Keys are kept in Spark's state store, so duplicates are detected however far apart they arrive.
    A stream cannot infer that ids will always be null, so pass ``null_ids="keep"`` for a
    source without ids.
    """

    def __init__(
        self, spark: SparkSession, folder: str, null_ids: cleaning.NullIds = "collapse"
    ):
        self._folder = folder
        self._id_key = cleaning.id_key(null_ids)
        self.clean = AppendTable(spark, f"{folder}/clean", CLEAN.schema)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", _REJECTED_SCHEMA)
        self._checked = StagingTable(spark, f"{folder}/checked", _CHECKED_SCHEMA)

    def writers(self, raw: DataFrame) -> list[DataStreamWriter]:
        """Return two writers: one flags duplicate ids, the next duplicate texts among the rest."""
        id_key = when(cleaning.is_usable(), self._id_key)
        text_key = when(cleaning.is_usable() & ~col("repeats_id"), cleaning.text_key())
        checked = self._checked.stream()
        folder = self._folder
        return [
            duplicate_flagging_writer(
                raw, id_key, "row_no", f"{folder}/by_id", self._hand_over
            ),
            duplicate_flagging_writer(
                checked, text_key, "row_no", f"{folder}/by_text", self._apply
            ),
        ]

    def _hand_over(self, raw: DataFrame, batch_id: int) -> None:
        self._checked.write(raw.withColumnRenamed("is_repeat", "repeats_id"), batch_id)

    def _apply(self, raw: DataFrame, batch_id: int) -> None:
        reason = cleaning.rejection_reason(col("repeats_id"), col("is_repeat"))
        classified_df = raw.withColumn("reason", reason)
        rejected_df = classified_df.filter(isnotnull("reason"))
        valid_df = cleaning.to_clean_schema(classified_df.filter(isnull("reason")))
        run_in_parallel(
            raw.sparkSession,
            lambda: self.clean.write(valid_df, batch_id),
            lambda: self.quarantine.write(rejected_df, batch_id),
        )


class ReviewTagger:
    """Stateless job that appends each incoming review to ``tagged`` with sentiment and theme."""

    def __init__(self, spark: SparkSession, folder: str, tagger: Tagger):
        self._folder = folder
        self._tagger = tagger
        self.tagged = AppendTable(
            spark,
            f"{folder}/tagged",
            schema(
                row_no=LONG,
                bank=TEXT,
                review=TEXT,
                sentiment_label=TEXT,
                sentiment_score=DOUBLE,
                identified_theme=TEXT,
                compound=DOUBLE,
            ),
        )

    def writers(self, raw: DataFrame) -> list[DataStreamWriter]:
        reviews = raw.select("row_no", "bank", "review", "rating")
        return [batch_writer(reviews, self._folder, self._apply)]

    def _apply(self, reviews: DataFrame, batch_id: int) -> None:
        self.tagged.write(self._tagger.tag(spread(reviews)), batch_id)
