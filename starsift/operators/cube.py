"""A pre-aggregated cube of the review store, so dashboards do not have to scan the reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    grouping,
    lower,
    try_divide,
    when,
)

from starsift.functions.dates import format_month
from starsift.functions.labels import is_complaint
from starsift.functions.text import is_blank
from starsift.operators.scaling import lookup_join
from starsift.sources.scratch import stage

DIMENSIONS = ("bank_id", "month", "theme", "label")


def review_cube(reviews: DataFrame) -> DataFrame:
    """Compute counts and mean rating per grouping set of ``DIMENSIONS``, named in ``grouped_by``.

    Null is treated as a regular dimension value. Reviews are pre-aggregated at the finest grain
    before expansion into the sixteen grouping sets. An id that occurs once adds one to every
    distinct count, so only the few duplicate ids need to be tracked individually.
    """
    duplicate_counts = reviews.groupBy("review_id").count().filter("count > 1")
    duplicate_ids = stage(
        duplicate_counts.select("review_id", col("review_id").alias("repeated_id"))
    )
    base_cells = (
        lookup_join(reviews, duplicate_ids, ["review_id"], "left")
        .groupBy(
            "bank_id",
            format_month("review_date").alias("month"),
            when(~is_blank("identified_theme"), col("identified_theme")).alias("theme"),
            lower("sentiment_label").alias("label"),
            "repeated_id",
        )
        .agg(
            count("*").alias("rows"),
            (count("review_id") - count("repeated_id")).alias("single_ids"),
            count_if(is_complaint()).alias("complaints"),
            F.sum("rating").alias("stars"),
            count("rating").alias("rated"),
        )
    )
    grouped_dimensions = [when(grouping(name) == 0, name) for name in DIMENSIONS]
    metrics = base_cells.cube(*DIMENSIONS).agg(
        concat_ws(",", *grouped_dimensions).alias("subset"),
        F.sum("rows").alias("review_count"),
        (F.sum("single_ids") + count_distinct("repeated_id")).alias("distinct_reviews"),
        F.sum("complaints").alias("complaints"),
        try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
    )
    grouped_by = when(col("subset") == "", "total").otherwise(col("subset"))
    return metrics.select(
        grouped_by.alias("grouped_by"), *metrics.drop("subset").columns
    )
