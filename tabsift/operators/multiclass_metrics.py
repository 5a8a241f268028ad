"""Multiclass quality over a fixed class list.

The class list comes from a label dictionary, so classes that never occur
still get rows (zero cells, zero support, precision 0). Pairs are counted
once per ``(group, label, prediction)`` cell; everything after that works on
at most ``groups x K x K`` rows. The class grid is made by exploding the
dictionary's code array (a scalar subquery), not by joining tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.numbers import f1_from_rates, ratio_or_null, ratio_or_zero

BY = ("model_id", "split")


def class_list(category_codes: DataFrame, dictionary_id: str = "conn-2026-05") -> DataFrame:
    """``code, class_name`` of the label entries of one dictionary."""
    return category_codes.where(
        (F.col("dictionary_id") == dictionary_id) & (F.col("col_name") == "label")
    ).select(F.col("code").cast("double").alias("code"), F.col("value").alias("class_name"))


def _codes_array(classes: DataFrame) -> Column:
    return classes.select(F.sort_array(F.collect_set("code"))).scalar()


def confusion_cells(pairs: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``by, label, prediction, n`` for every cell that has pairs."""
    return pairs.groupBy(*by, "label", "prediction").agg(F.count("*").alias("n"))


def confusion_matrix(pairs: DataFrame, classes: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """All K x K cells per group with labelled pairs; empty cells have n = 0."""
    codes = _codes_array(classes)
    grid = (
        pairs.select(*by)
        .distinct()
        .select(*by, F.explode(codes).alias("label"))
        .select(*by, "label", F.explode(codes).alias("prediction"))
    )
    cells = confusion_cells(pairs, by)
    return grid.join(cells, [*by, "label", "prediction"], "left").select(
        *by, "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def class_counts(pairs: DataFrame, classes: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One-vs-rest ``tp, fp, fn`` and ``support`` per group and class.

    Each cell adds its count to the row of its actual class (support, and tp
    on the diagonal) and to the row of its predicted class.
    """
    cells = confusion_cells(pairs, by)
    roles = cells.select(
        *by,
        F.explode(
            F.array(
                F.struct(
                    F.col("label").alias("k"),
                    F.col("n").alias("actual"),
                    F.lit(0).cast("bigint").alias("predicted"),
                    F.when(F.col("label") == F.col("prediction"), F.col("n"))
                    .otherwise(F.lit(0))
                    .cast("bigint")
                    .alias("hit"),
                ),
                F.struct(
                    F.col("prediction").alias("k"),
                    F.lit(0).cast("bigint").alias("actual"),
                    F.col("n").alias("predicted"),
                    F.lit(0).cast("bigint").alias("hit"),
                ),
            )
        ).alias("r"),
    ).select(*by, "r.*")
    per_class = roles.groupBy(*by, "k").agg(
        F.sum("actual").alias("support"), F.sum("predicted").alias("predicted"), F.sum("hit").alias("tp")
    )
    codes = _codes_array(classes)
    grid = pairs.select(*by).distinct().select(*by, F.explode(codes).alias("label"))
    j = grid.join(per_class.withColumnRenamed("k", "label"), [*by, "label"], "left")
    tp = F.coalesce(F.col("tp"), F.lit(0))
    sup = F.coalesce(F.col("support"), F.lit(0))
    pred = F.coalesce(F.col("predicted"), F.lit(0))
    return j.select(
        *by,
        "label",
        tp.cast("bigint").alias("tp"),
        (pred - tp).cast("bigint").alias("fp"),
        (sup - tp).cast("bigint").alias("fn"),
        sup.cast("bigint").alias("support"),
        pred.cast("bigint").alias("predicted"),
    )


def class_report(counts: DataFrame, classes: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per class ``precision, recall, f1`` (0 when undefined) with its name."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    rep = counts.select(
        *by,
        "label",
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
    ).withColumn("f1", f1_from_rates(F.col("precision"), F.col("recall")))
    names = classes.select(F.col("code").alias("label"), "class_name")
    return rep.join(names, "label", "left").select(
        *by, "label", "class_name", "precision", "recall", "f1"
    )


def class_weights(counts: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Each class's share of the actual labels of its group."""
    totals = counts.groupBy(*by).agg(F.sum("support").alias("_total"))
    return counts.join(totals, list(by)).select(
        *by, "label", "support", ratio_or_zero(F.col("support"), F.col("_total")).alias("weight")
    )


def weighted_f1(counts: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Sum over classes of one-vs-rest F1 times the class's share of labels."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    f1 = f1_from_rates(ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn))
    totals = counts.groupBy(*by).agg(F.sum("support").alias("_total"))
    j = counts.join(totals, list(by))
    weight = ratio_or_zero(F.col("support"), F.col("_total"))
    return j.groupBy(*by).agg(F.sum(f1 * weight).alias("weighted_f1"))


def overall_report(pairs: DataFrame, counts: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``n, error_rate, weighted_f1, n_missing_classes`` per group."""
    base = pairs.groupBy(*by).agg(
        F.count("*").alias("n"),
        ratio_or_null(F.count_if(F.col("prediction") != F.col("label")), F.count("*")).alias(
            "error_rate"
        ),
    )
    missing = counts.groupBy(*by).agg(F.count_if(F.col("predicted") == 0).alias("n_missing_classes"))
    return base.join(weighted_f1(counts, by), list(by)).join(missing, list(by)).select(
        *by, "n", "error_rate", "weighted_f1", "n_missing_classes"
    )
