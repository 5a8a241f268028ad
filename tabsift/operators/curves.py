"""Exact threshold curves (ROC, F1 by threshold) and the figures built on them.

A curve has one point per distinct score of a group. Counting at a cut
``score >= t`` needs running sums in descending score order, and a group may
hold as many distinct scores as rows, so a window over a whole group would
put it into one task. Instead:

1. scores are counted per ``(group, score)`` (ties collapse map-side);
2. the distinct scores are cut into score ranges at approximate quantiles
   of the whole table, the more ranges the more distinct scores there are;
3. per ``(group, range)`` totals are summed, and a window over those small
   range rows gives each range the counts of all higher ranges;
4. running sums inside each ``(group, range)`` plus that offset give exact
   cumulative counts.

No task ever holds more than about one range of distinct scores, and the
result is exact whatever the boundaries are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsift.functions.numbers import f1_from_counts, ratio_or_null

BY = ("model_id", "split")
# Distinct scores that one range holds, on average.
RANGE_SCORES = 50_000
# Ranges at least, so that small inputs are also shared between tasks.
MIN_RANGES = 16


def score_counts(
    pairs: DataFrame, score: str = "probability", label: str = "label", by: Sequence[str] = BY
) -> DataFrame:
    """``by, threshold, pos, neg``: positives and negatives at each distinct score."""
    y = F.col(label).cast("double")
    return (
        pairs.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*by, F.col(score).cast("double").alias("threshold"))
        .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    )


def _score_ranges(counts: DataFrame, n_ranges: int | None, boundary_scores: DataFrame | None) -> DataFrame:
    """Add ``_range``: an ascending range index of ``threshold``.

    Boundaries are approximate quantiles of ``boundary_scores.threshold``
    (by default the counted scores). Passing the raw score column of the
    source table makes this one map-side scan instead of a second
    evaluation of the counting plan. Without ``n_ranges`` their number follows
    from the number of distinct scores.
    """
    if n_ranges is None:
        scores = counts if boundary_scores is None else boundary_scores
        distinct = scores.agg(F.approx_count_distinct("threshold")).first()[0]
        n_ranges = max(MIN_RANGES, -(-distinct // RANGE_SCORES))
    probs = [i / n_ranges for i in range(1, n_ranges)]
    src = counts if boundary_scores is None else boundary_scores
    cuts = src.approxQuantile("threshold", probs, 1.0 / (4 * n_ranges)) if n_ranges > 1 else []
    splits = [float("-inf")] + sorted(set(c for c in cuts if c == c)) + [float("inf")]
    if len(splits) < 3:
        return counts.withColumn("_range", F.lit(0.0))
    bucketizer = Bucketizer(
        splits=splits, inputCol="threshold", outputCol="_range", handleInvalid="keep"
    )
    return bucketizer.transform(counts)


def cumulative_counts(
    counts: DataFrame,
    by: Sequence[str] = BY,
    n_ranges: int | None = None,
    boundary_scores: DataFrame | None = None,
) -> DataFrame:
    """Add ``tp, fp`` (positives and negatives at score >= threshold) and the
    group totals ``P, N`` to each ``(group, threshold)`` row."""
    ranged = _score_ranges(counts, n_ranges, boundary_scores)
    totals = ranged.groupBy(*by, "_range").agg(
        F.sum("pos").alias("_rpos"), F.sum("neg").alias("_rneg")
    )
    higher = Window.partitionBy(*by).orderBy(F.desc("_range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        "_range",
        F.coalesce(F.sum("_rpos").over(higher), F.lit(0)).alias("_opos"),
        F.coalesce(F.sum("_rneg").over(higher), F.lit(0)).alias("_oneg"),
        F.sum("_rpos").over(whole).alias("P"),
        F.sum("_rneg").over(whole).alias("N"),
    )
    inside = Window.partitionBy(*by, "_range").orderBy(F.desc("threshold")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = ranged.join(offsets, [*by, "_range"], "inner")
    return joined.select(
        *by,
        "threshold",
        "pos",
        "neg",
        (F.sum("pos").over(inside) + F.col("_opos")).alias("tp"),
        (F.sum("neg").over(inside) + F.col("_oneg")).alias("fp"),
        F.col("P").cast("bigint").alias("P"),
        F.col("N").cast("bigint").alias("N"),
    )


def f1_curve(cumulative: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``by, threshold, f1`` with F1 of predicting 1 at score >= threshold."""
    fn = F.col("P") - F.col("tp")
    return cumulative.select(
        *by, "threshold", f1_from_counts(F.col("tp"), F.col("fp"), fn).alias("f1")
    )


def max_f1(curve: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return curve.groupBy(*by).agg(F.max("f1").alias("max_f1"))


def exact_f1(tp: F.Column, fp: F.Column, positives: F.Column) -> F.Column:
    """F1 as a decimal with 23 places, to compare thresholds by.

    Different fractions of up to 10^11 rows stay different, and equal ones equal.
    """
    whole = "decimal(13,0)"
    scaled = (tp * 2).cast(whole) * F.lit(10**12).cast(whole)
    return F.coalesce(F.try_divide(scaled, (tp + fp + positives).cast(whole)), F.lit(0).cast("decimal(38,11)"))


def best_threshold(cumulative: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The threshold with the highest F1 per group; the highest threshold wins ties."""
    tp, fp = F.col("tp"), F.col("fp")
    rated = F.struct(
        exact_f1(tp, fp, F.col("P")).alias("rate"), "threshold",
        f1_from_counts(tp, fp, F.col("P") - tp).alias("f1"),
    )
    best = cumulative.groupBy(*by).agg(F.max(rated).alias("_b"))
    return best.select(*by, F.col("_b.threshold").alias("threshold"), F.col("_b.f1").alias("f1"))


def roc_points(cumulative: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``by, threshold, fpr, tpr`` for groups with both labels."""
    return cumulative.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        *by,
        "threshold",
        (F.col("fp") / F.col("N")).alias("fpr"),
        (F.col("tp") / F.col("P")).alias("tpr"),
    )


def auc_from_points(
    points: DataFrame, by: Sequence[str] = BY, pos: str = "pos", neg: str = "neg", tp: str = "tp"
) -> DataFrame:
    """Trapezoid ROC area over curve points ``(pos, neg, tp)``.

    Each point adds ``neg * (2 * tp - pos)``: its negatives rank below all
    higher positives and tie with its own. Summed exactly in decimal and
    divided once by ``2PN``; null when a label is missing.
    """
    term = F.col(neg).cast("decimal(20,0)") * (F.col(tp) * 2 - F.col(pos)).cast("decimal(20,0)")
    agg = points.groupBy(*by).agg(
        F.sum(term).alias("_area"), F.sum(pos).alias("_P"), F.sum(neg).alias("_N")
    )
    den = F.col("_P").cast("double") * F.col("_N").cast("double") * 2
    return agg.select(
        *by, F.when(den > 0, ratio_or_null(F.col("_area").cast("double"), den)).alias("auc")
    )


def roc_auc(cumulative: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Exact ROC area: the share of (positive, negative) pairs ranked right, ties half."""
    return auc_from_points(cumulative, by)


def curve_summary(cumulative: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``by, auc, max_f1, best_threshold`` in one aggregation over the curve.

    The same sums as :func:`auc_from_points` and the same pick as
    :func:`best_threshold`, so the cumulative counts are computed once for
    both.
    """
    tp, fp, pos, neg = F.col("tp"), F.col("fp"), F.col("pos"), F.col("neg")
    f1 = f1_from_counts(tp, fp, F.col("P") - tp)
    term = neg.cast("decimal(20,0)") * (tp * 2 - pos).cast("decimal(20,0)")
    agg = cumulative.groupBy(*by).agg(
        F.sum(term).alias("_area"),
        F.sum(pos).alias("_P"),
        F.sum(neg).alias("_N"),
        F.max(F.struct(exact_f1(tp, fp, F.col("P")).alias("rate"), "threshold", f1.alias("f1"))).alias("_b"),
    )
    den = F.col("_P").cast("double") * F.col("_N").cast("double") * 2
    return agg.select(
        *by,
        F.when(den > 0, ratio_or_null(F.col("_area").cast("double"), den)).alias("auc"),
        F.col("_b.f1").alias("max_f1"),
        F.col("_b.threshold").alias("best_threshold"),
    )


def _bins(cumulative: DataFrame, by: Sequence[str], max_points: int) -> DataFrame:
    """Add ``_bin``: consecutive score ranges of about equal row counts.

    Groups with at most ``max_points`` distinct scores keep one bin per score.
    In others the top score has a bin of its own.
    """
    per_group = cumulative.groupBy(*by).agg(F.count("*").alias("_d"))
    above = F.col("tp") + F.col("fp") - F.col("pos") - F.col("neg")
    total = F.col("P") + F.col("N")
    by_rows = F.floor(above.cast("decimal(20,0)") * (max_points - 1) / total).cast("bigint")
    return cumulative.join(per_group, list(by)).withColumn(
        "_bin",
        F.when(F.col("_d") <= max_points, F.col("threshold").cast("string"))
        .when(above == 0, F.lit("top")).otherwise(by_rows.cast("string")),
    )


def roc_auc_binned(cumulative: DataFrame, by: Sequence[str] = BY, max_points: int = 1000) -> DataFrame:
    """ROC area after cutting the curve to at most ``max_points`` points."""
    binned = _bins(cumulative, by, max_points).groupBy(*by, "_bin").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.max("tp").alias("tp")
    )
    return auc_from_points(binned, by)


def f1_curve_binned(cumulative: DataFrame, by: Sequence[str] = BY, max_points: int = 1000) -> DataFrame:
    """At most ``max_points`` thresholds per group with their exact F1: the top
    score, and of each bin the score with the highest F1. So the maximum of the
    curve is the exact one."""
    return best_threshold(_bins(cumulative, by, max_points), [*by, "_bin"]).drop("_bin")


def counts_at_threshold(
    pairs: DataFrame,
    thresholds: DataFrame,
    by: Sequence[str] = ("model_id",),
    score: str = "probability",
    inclusive: bool = False,
) -> DataFrame:
    """``by, tp, fp, fn, f1`` when predicting 1 for score > threshold (>= when inclusive)."""
    j = pairs.join(thresholds.select(*by, "threshold"), list(by))
    hit = F.col(score) >= F.col("threshold") if inclusive else F.col(score) > F.col("threshold")
    y = F.col("label")
    counts = j.groupBy(*by).agg(
        F.count_if(hit & (y == 1)).alias("tp"),
        F.count_if(hit & (y == 0)).alias("fp"),
        F.count_if(~hit & (y == 1)).alias("fn"),
    )
    return counts.withColumn("f1", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")))


__all__ = [
    "auc_from_points",
    "best_threshold",
    "counts_at_threshold",
    "cumulative_counts",
    "f1_curve",
    "f1_curve_binned",
    "max_f1",
    "roc_auc",
    "roc_auc_binned",
    "roc_points",
    "score_counts",
]
