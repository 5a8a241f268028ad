"""Binary classification quality from (prediction, label) pairs.

All figures for all groups come from one grouped aggregate with conditional
counts, so a report over every model and split is a single pass with
map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.functions.numbers import f1_from_rates, ratio_or_null, ratio_or_zero

BY = ("model_id", "split")


def labelled_pairs(
    predictions: DataFrame, key: str = "exam_id", extra: Sequence[str] = ("probability",)
) -> DataFrame:
    """Labelled model outputs, one row per ``(model_id, key)``, as doubles.

    Rows repeated for a pair are identical, so a distinct over the projected
    columns leaves exactly one row per pair.
    """
    cols = ["model_id", key, "split", *extra]
    return (
        predictions.where(F.col("label").isNotNull())
        .select(
            *cols,
            F.col("prediction").cast("double").alias("prediction"),
            F.col("label").cast("double").alias("label"),
        )
        .distinct()
    )


def binary_counts(pairs: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``by, tp, fp, fn, correct, total`` per group with labelled pairs."""
    p, y = F.col("prediction"), F.col("label")
    return pairs.groupBy(*by).agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
        F.count_if(p == y).alias("correct"),
        F.count("*").alias("total"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1; each is 0 when its denominator is 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    out = counts.withColumn("precision", ratio_or_zero(tp, tp + fp)).withColumn(
        "recall", ratio_or_zero(tp, tp + fn)
    )
    return out.withColumn("f1", f1_from_rates(F.col("precision"), F.col("recall")))


def error_rate(
    pairs: DataFrame, by: Sequence[str] = BY, denominator: float | None = None
) -> DataFrame:
    """``by, error_rate``: wrong / evaluated rows of the group.

    ``denominator`` replaces the divisor (an old program divided test errors by
    the validation count). Null when the divisor is 0.
    """
    wrong = F.count_if(F.col("prediction") != F.col("label"))
    den = F.lit(denominator) if denominator is not None else F.count("*")
    return pairs.groupBy(*by).agg(ratio_or_null(wrong, den).alias("error_rate"))
