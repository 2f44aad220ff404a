"""Evaluation metrics for classifiers, computed from their predictions on held-out reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

# Probabilities are rounded to this many decimal places before ranking.
_DECIMALS = 4


def compute_binary_metrics(
    predictions: DataFrame, probability_col: str, is_positive: Column
) -> DataFrame:
    """Return one row with the number of ``reviews``, ``accuracy`` at threshold 0.5 and ROC ``auc``.

    AUC is computed from a histogram of the probabilities, whose size does not grow with the data.
    """
    histogram = predictions.groupBy(
        F.round(probability_col, _DECIMALS).alias("level")
    ).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        count_if(is_positive == (col(probability_col) > 0.5)).alias("right"),
    )

    def accumulate_bin(acc: Column, bin_counts: Column) -> Column:
        """Add a bin's correctly ranked positive-negative pairs, counting ties as half."""
        concordant_pairs = bin_counts["positives"] * (
            acc["negatives"] + bin_counts["negatives"] / 2
        )
        return struct(
            (acc["negatives"] + bin_counts["negatives"]).alias("negatives"),
            (acc["wins"] + concordant_pairs).alias("wins"),
        )

    sorted_bins = sort_array(collect_list(struct("level", "positives", "negatives")))
    initial = struct(lit(0.0).alias("negatives"), lit(0.0).alias("wins"))
    positives = zeroifnull(F.sum("positives"))
    negatives = zeroifnull(F.sum("negatives"))
    n_pairs = positives.cast("double") * negatives
    return histogram.agg(
        (positives + negatives).alias("reviews"),
        try_divide(F.sum("right"), positives + negatives).alias("accuracy"),
        try_divide(
            aggregate(sorted_bins, initial, accumulate_bin)["wins"], n_pairs
        ).alias("auc"),
    )


def compute_label_metrics(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return the number of ``reviews``, ``precision`` and ``recall`` for each label.

    The row with a null label is the grand total, where both precision and recall equal accuracy.
    """
    confusion = predictions.groupBy(label_col, prediction_col).count()
    unpivoted = confusion.withColumn(
        "is_right", col(label_col) == col(prediction_col)
    ).unpivot(["count", "is_right"], [label_col, prediction_col], "role", "label")

    def count_reviews(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_actual = col("role") == label_col
    true_positives = count_reviews(is_actual & col("is_right"))
    return unpivoted.rollup("label").agg(
        count_reviews(is_actual).alias("reviews"),
        try_divide(true_positives, count_reviews(~is_actual)).alias("precision"),
        try_divide(true_positives, count_reviews(is_actual)).alias("recall"),
    )
