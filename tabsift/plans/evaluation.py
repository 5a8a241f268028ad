"""Quality reports over stored model outputs.

Binary models score exams (``exam_predictions``); multiclass models score
connections (``conn_predictions``) with class codes of a label dictionary
(``category_codes``). A ``(model_id, row id)`` pair counts once: its repeated
rows are identical copies. Every report covers all models and splits in one
job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.functions.numbers import f1_from_counts, ratio_or_null
from tabsift.operators import binary_metrics as bm
from tabsift.operators import curves
from tabsift.operators import multiclass_metrics as mm
from tabsift.operators.encoding import decode
from tabsift.sources.records import current_exams
from tabsift.sources.tables import read_table

LABEL_DICTIONARY = "conn-2026-05"


# ----------------------------------------------------------------- binary


def _binary_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bm.labelled_pairs(read_table(spark, tables_dir, "exam_predictions"), "exam_id")


def _scored_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _binary_pairs(spark, tables_dir).where(F.col("probability").isNotNull())


def _raw_scores(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    """Stored probabilities as ``threshold``, for choosing score ranges."""
    raw = read_table(spark, tables_dir, "exam_predictions").where(F.col("probability").isNotNull())
    if split is not None:
        raw = raw.where(F.col("split") == split)
    return raw.select(F.col("probability").alias("threshold"))


def _cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.cumulative_counts(
        curves.score_counts(_scored_pairs(spark, tables_dir)),
        boundary_scores=_raw_scores(spark, tables_dir),
    )


def prediction_label_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled binary outputs as (prediction, label) doubles, one per pair."""
    return _binary_pairs(spark, tables_dir).select("model_id", "exam_id", "split", "prediction", "label")


def binary_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, fp and fn per model and split."""
    return bm.binary_counts(_binary_pairs(spark, tables_dir)).select("model_id", "split", "tp", "fp", "fn")


def precision_recall_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per model and split (0 for 0/0)."""
    counts = bm.with_rates(bm.binary_counts(_binary_pairs(spark, tables_dir)))
    return counts.select("model_id", "split", "precision", "recall", "f1")


def accuracy_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct and total predictions per model and split."""
    return bm.binary_counts(_binary_pairs(spark, tables_dir)).select("model_id", "split", "correct", "total")


def f1_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 at every distinct probability used as a >= cut, per model and split."""
    return curves.f1_curve(_cumulative(spark, tables_dir))


def max_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest F1 of each model's curve per split."""
    return curves.max_f1(curves.f1_curve(_cumulative(spark, tables_dir)))


def best_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The max-F1 threshold per model and split; the highest wins ties."""
    return curves.best_threshold(_cumulative(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area per model and split over all distinct probabilities."""
    return curves.roc_auc(_cumulative(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC points (fpr, tpr) at every distinct probability."""
    return curves.roc_points(_cumulative(spark, tables_dir))


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area from a curve cut to at most 1000 points."""
    return curves.roc_auc_binned(_cumulative(spark, tables_dir)).where(F.col("auc").isNotNull())


def f1_curve_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most 1000 thresholds per group with their exact F1."""
    return curves.f1_curve_binned(_cumulative(spark, tables_dir))


def binary_report_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every binary figure of every model and split."""
    pairs = _binary_pairs(spark, tables_dir)
    counts = bm.with_rates(bm.binary_counts(pairs)).withColumn(
        "error_rate", ratio_or_null(F.col("total") - F.col("correct"), F.col("total"))
    )
    cum = curves.cumulative_counts(
        curves.score_counts(pairs.where(F.col("probability").isNotNull())),
        boundary_scores=_raw_scores(spark, tables_dir),
    )
    summary = curves.curve_summary(cum)
    return (
        counts.join(summary, ["model_id", "split"], "left")
        .select(
            "model_id", "split", "tp", "fp", "fn", "precision", "recall", "f1",
            "correct", "total", "error_rate", "auc", "max_f1", "best_threshold",
        )
    )


def threshold_tuning_by_model(
    spark: SparkSession, tables_dir: str, inclusive: bool = False
) -> DataFrame:
    """Tune each model's threshold on train scores; report validation counts."""
    pairs = _scored_pairs(spark, tables_dir)
    train = pairs.where(F.col("split") == "train")
    cum = curves.cumulative_counts(
        curves.score_counts(train), boundary_scores=_raw_scores(spark, tables_dir, "train")
    )
    best = curves.best_threshold(cum.where((F.col("P") > 0) & (F.col("N") > 0))).select("model_id", "threshold", F.col("f1").alias("train_f1"))
    validation = pairs.where(F.col("split") == "validation")
    counts = curves.counts_at_threshold(validation, best, ("model_id",), inclusive=inclusive)
    return best.join(counts, "model_id", "left").select(
        "model_id",
        "threshold",
        "train_f1",
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce("fp", F.lit(0)).cast("bigint").alias("fp"),
        F.coalesce("fn", F.lit(0)).cast("bigint").alias("fn"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"),
    )


def threshold_stability_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best F1 threshold of each binary model per split and exam cohort.

    Beside each cohort's own best threshold (highest wins ties) stand the
    threshold that is best over the whole split and the F1 that threshold
    gives inside the cohort. A large ``f1_gap`` means one threshold does not
    serve every cohort.

    Each scored pair takes the cohort of its exam's current version, by a
    join on exam_id (spread evenly, so no hot key). The cohort curves are
    the same exact range-split running counts as the split curves, with the
    cohort as one more group key. The F1 at the split threshold is read off
    the cohort curve in the same aggregation: the counts at a cut ``t`` are
    those of the lowest cohort score at or above ``t`` (none: nothing is
    predicted 1), so the pairs are not scanned again.
    """
    by = ("model_id", "split", "cohort")
    cohorts = current_exams(read_table(spark, tables_dir, "exam_scores")).select("exam_id", "cohort")
    pairs = _scored_pairs(spark, tables_dir).join(cohorts, "exam_id")
    cum = curves.cumulative_counts(
        curves.score_counts(pairs, by=by), by=by, boundary_scores=_raw_scores(spark, tables_dir)
    )
    overall = curves.best_threshold(_cumulative(spark, tables_dir)).select(
        "model_id", "split", F.col("threshold").alias("overall_threshold")
    )
    tp, fp = F.col("tp"), F.col("fp")
    reached = F.col("threshold") >= F.col("overall_threshold")
    picked = (
        cum.join(overall, ["model_id", "split"], "left")
        .withColumn("f1", f1_from_counts(tp, fp, F.col("P") - tp))
        .groupBy(*by)
        .agg(
            F.max(F.struct("f1", "threshold")).alias("_b"),
            F.min(F.when(reached, F.struct("threshold", "tp", "fp"))).alias("_o"),
            F.first("overall_threshold").alias("overall_threshold"),
            F.first("P").alias("P"),
        )
    )
    tp_o = F.coalesce(F.col("_o.tp"), F.lit(0))
    fp_o = F.coalesce(F.col("_o.fp"), F.lit(0))
    at_overall = f1_from_counts(tp_o, fp_o, F.col("P") - tp_o)
    return picked.select(
        *by,
        F.col("_b.threshold").alias("threshold"),
        F.col("_b.f1").alias("f1"),
        "overall_threshold",
        at_overall.alias("f1_at_overall"),
        (F.col("_b.f1") - at_overall).alias("f1_gap"),
    )


# ------------------------------------------------------------- multiclass


def _multi_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bm.labelled_pairs(read_table(spark, tables_dir, "conn_predictions"), "conn_id", extra=())


def _classes(spark: SparkSession, tables_dir: str, dictionary_id: str = LABEL_DICTIONARY) -> DataFrame:
    return mm.class_list(read_table(spark, tables_dir, "category_codes"), dictionary_id)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All K x K (actual, predicted) cells per model and split."""
    return mm.confusion_matrix(_multi_pairs(spark, tables_dir), _classes(spark, tables_dir))


def _class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mm.class_counts(_multi_pairs(spark, tables_dir), _classes(spark, tables_dir))


def per_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest tp, fp, fn per class, model and split."""
    return _class_counts(spark, tables_dir).select("model_id", "split", "label", "tp", "fp", "fn")


def per_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per class with its name."""
    return mm.class_report(_class_counts(spark, tables_dir), _classes(spark, tables_dir))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class's support and share of actual labels."""
    return mm.class_weights(_class_counts(spark, tables_dir))


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted mean of per-class F1."""
    return mm.weighted_f1(_class_counts(spark, tables_dir))


def error_rate(spark: SparkSession, tables_dir: str, denominator: float | None = None) -> DataFrame:
    """Share of wrong predictions per model and split."""
    return bm.error_rate(_multi_pairs(spark, tables_dir), denominator=denominator)


def misclassified_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled multiclass outputs whose prediction differs from the label."""
    pairs = _multi_pairs(spark, tables_dir)
    return pairs.where(F.col("prediction") != F.col("label")).select(
        "model_id", "conn_id", "split", "prediction", "label"
    )


def multiclass_report_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, error rate, weighted F1 and never-predicted classes per model and split."""
    pairs = _multi_pairs(spark, tables_dir)
    counts = mm.class_counts(pairs, _classes(spark, tables_dir))
    return mm.overall_report(pairs, counts)


def decode_labels(spark: SparkSession, tables_dir: str, dictionary_id: str = LABEL_DICTIONARY) -> DataFrame:
    """Class names of predicted codes; unlabelled rows kept."""
    preds = (
        read_table(spark, tables_dir, "conn_predictions")
        .select("model_id", "conn_id", F.col("prediction").cast("double").alias("prediction"))
        .distinct()
    )
    codes = read_table(spark, tables_dir, "category_codes").where(
        F.col("dictionary_id") == dictionary_id
    )
    return decode(preds, codes, "prediction", "label", "class_name").select(
        "model_id", "conn_id", "prediction", "class_name"
    )


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary models by validation F1, multiclass models by validation weighted F1."""
    binary = bm.with_rates(
        bm.binary_counts(_binary_pairs(spark, tables_dir).where(F.col("split") == "validation"))
    ).select(F.lit("binary").alias("task"), "model_id", F.lit("f1").alias("metric"), F.col("f1").alias("value"))
    mpairs = _multi_pairs(spark, tables_dir).where(F.col("split") == "validation")
    multi = mm.weighted_f1(mm.class_counts(mpairs, _classes(spark, tables_dir))).select(
        F.lit("multiclass").alias("task"),
        "model_id",
        F.lit("weighted_f1").alias("metric"),
        F.col("weighted_f1").alias("value"),
    )
    w = Window.partitionBy("task").orderBy(F.desc("value"), F.asc("model_id"))
    return binary.unionByName(multi).withColumn("rank", F.row_number().over(w).cast("int"))


def calibration_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed pass rate per tenth of the probability range, per binary model and split.

    Labelled pairs with a probability fall into decile ``floor(10 p)``
    (1.0 joins decile 9). A calibrated model has a pass rate close to the
    mean probability in every decile. One aggregation, combined map-side.
    """
    pairs = _scored_pairs(spark, tables_dir)
    decile = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return pairs.groupBy("model_id", "split", decile.alias("decile")).agg(
        F.count("*").alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("pass_rate"),
    )


# Empty score bins count as this share, so the stability index stays finite.
DRIFT_SHARE_FLOOR = 1e-4


def _decile_shares(scored: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Per group: ``n`` scores and the 10-element array of their decile shares."""
    decile = F.least(F.floor(F.col("probability") * 10), F.lit(9))
    counts = [F.count_if(decile == i).alias(f"_d{i}") for i in range(10)]
    n = F.col("n")
    return scored.groupBy(*by).agg(F.count("*").alias("n"), *counts).select(
        *by, "n", F.array(*[F.col(f"_d{i}") / n for i in range(10)]).alias("shares")
    )


def score_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability index of each binary model's scores per split and scoring day.

    The expected distribution is the model's train-split probabilities; every
    other split is compared with it day by day (``to_date(scored_at)``) over
    the ten deciles of the probability range (1.0 joins decile 9). The index
    is ``sum((a - e) * ln(a / e))`` over the deciles, with both shares floored
    at ``DRIFT_SHARE_FLOOR``; it is null for a model with no train scores.
    Unlabelled scores count too: drift needs no labels.

    Both distributions are single aggregations with ten conditional counts,
    combined map-side, so a model that holds most rows is never gathered in
    one task. The expected side has one row per model and the join to it is
    on model_id.
    """
    scored = (
        read_table(spark, tables_dir, "exam_predictions")
        .where(F.col("probability").isNotNull())
        .select("model_id", "exam_id", "split", "probability", "scored_at")
        .distinct()
    )
    expected = _decile_shares(scored.where(F.col("split") == "train"), ("model_id",)).select(
        "model_id", F.col("shares").alias("expected")
    )
    actual = _decile_shares(
        scored.where(F.col("split") != "train").withColumn("scored_day", F.to_date("scored_at")),
        ("model_id", "split", "scored_day"),
    )
    floor = F.lit(DRIFT_SHARE_FLOOR)
    psi = F.aggregate(
        F.arrays_zip("shares", "expected"),
        F.lit(0.0),
        lambda acc, z: acc
        + (F.greatest(z["shares"], floor) - F.greatest(z["expected"], floor))
        * F.ln(F.greatest(z["shares"], floor) / F.greatest(z["expected"], floor)),
    )
    return actual.join(expected, "model_id", "left").select(
        "model_id",
        "split",
        "scored_day",
        "n",
        F.when(F.col("expected").isNotNull(), psi).alias("psi"),
    )


# ------------------------------------------------------------- SQL statements
#
# The same results stated in plain SQL over the input tables (registered as
# views under their names), used by the tests to check the jobs above.

_BINARY_PAIRS = """
    SELECT DISTINCT model_id, exam_id, split, prediction, label
    FROM exam_predictions WHERE label IS NOT NULL"""

_BINARY_SCORES = """
    SELECT DISTINCT model_id, exam_id, split, probability, label
    FROM exam_predictions WHERE probability IS NOT NULL AND label IS NOT NULL"""

# Per score: positives and negatives at it, then running counts from the top.
_SCORE_CURVE = f"""
    s AS ({_BINARY_SCORES}),
    g AS (SELECT model_id, split, probability AS threshold,
                 count(*) FILTER (WHERE label = 1) AS pos,
                 count(*) FILTER (WHERE label = 0) AS neg
          FROM s GROUP BY model_id, split, probability),
    c AS (SELECT model_id, split, threshold, pos, neg,
                 sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
                 sum(pos) OVER (PARTITION BY model_id, split) AS p_all,
                 sum(neg) OVER (PARTITION BY model_id, split) AS n_all
          FROM g
          WINDOW w AS (PARTITION BY model_id, split ORDER BY threshold DESC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

BINARY_CONFUSION_COUNTS_SQL = f"""
WITH p AS ({_BINARY_PAIRS})
SELECT model_id, split,
       count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
       count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn
FROM p GROUP BY model_id, split
"""

PRECISION_RECALL_F1_SQL = f"""
WITH c AS ({BINARY_CONFUSION_COUNTS_SQL}),
r AS (SELECT model_id, split,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
      FROM c)
SELECT model_id, split, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

ACCURACY_COUNTS_SQL = f"""
WITH p AS ({_BINARY_PAIRS})
SELECT model_id, split, count(*) FILTER (WHERE prediction = label) AS correct, count(*) AS total
FROM p GROUP BY model_id, split
"""

PREDICTION_LABEL_PAIRS_SQL = f"""
SELECT model_id, exam_id, split, CAST(prediction AS DOUBLE) AS prediction, CAST(label AS DOUBLE) AS label
FROM ({_BINARY_PAIRS})
"""

F1_BY_THRESHOLD_SQL = f"""
WITH {_SCORE_CURVE}
SELECT model_id, split, threshold,
       CASE WHEN tp + p_all + fp = 0 THEN 0.0 ELSE 2.0 * tp / (tp + p_all + fp) END AS f1
FROM c
"""

MAX_F1_SQL = f"""
SELECT model_id, split, max(f1) AS max_f1 FROM ({F1_BY_THRESHOLD_SQL}) GROUP BY model_id, split
"""

BEST_THRESHOLD_SQL = f"""
SELECT model_id, split, threshold, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id, split ORDER BY f1 DESC, threshold DESC) AS k
  FROM ({F1_BY_THRESHOLD_SQL})) WHERE k = 1
"""

ROC_AUC_SQL = f"""
WITH {_SCORE_CURVE}
SELECT model_id, split,
       CASE WHEN max(p_all) = 0 OR max(n_all) = 0 THEN NULL
            ELSE sum(pos * (max_n_below + 0.5 * neg)) / (max(p_all) * max(n_all)) END AS auc
FROM (SELECT *, n_all - fp AS max_n_below FROM c)
GROUP BY model_id, split
"""

ROC_CURVE_SQL = f"""
WITH {_SCORE_CURVE}
SELECT model_id, split, threshold, fp / n_all AS fpr, tp / p_all AS tpr
FROM c WHERE p_all > 0 AND n_all > 0
"""

_MULTI_PAIRS = """
    SELECT DISTINCT model_id, conn_id, split, prediction, label
    FROM conn_predictions WHERE label IS NOT NULL"""

_LABEL_CLASSES = """
    SELECT code AS k, value AS class_name FROM category_codes
    WHERE dictionary_id = 'conn-2026-05' AND col_name = 'label'"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({_MULTI_PAIRS}), k AS ({_LABEL_CLASSES}),
groups AS (SELECT DISTINCT model_id, split FROM p),
cells AS (SELECT model_id, split, a.k AS label, b.k AS prediction FROM groups, k a, k b),
n AS (SELECT model_id, split, label, prediction, count(*) AS n FROM p GROUP BY ALL)
SELECT c.model_id, c.split, c.label, c.prediction, coalesce(n.n, 0) AS n
FROM cells c LEFT JOIN n USING (model_id, split, label, prediction)
"""

PER_CLASS_COUNTS_SQL = f"""
WITH p AS ({_MULTI_PAIRS}), k AS ({_LABEL_CLASSES}),
groups AS (SELECT DISTINCT model_id, split FROM p)
SELECT g.model_id, g.split, k.k AS label,
       count(p.conn_id) FILTER (WHERE p.label = k.k AND p.prediction = k.k) AS tp,
       count(p.conn_id) FILTER (WHERE p.prediction = k.k AND p.label <> k.k) AS fp,
       count(p.conn_id) FILTER (WHERE p.label = k.k AND p.prediction <> k.k) AS fn
FROM groups g CROSS JOIN k
LEFT JOIN p ON p.model_id = g.model_id AND p.split = g.split
GROUP BY g.model_id, g.split, k.k
"""

PER_CLASS_REPORT_SQL = f"""
WITH c AS ({PER_CLASS_COUNTS_SQL}), k AS ({_LABEL_CLASSES}),
r AS (SELECT model_id, split, label,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
      FROM c)
SELECT model_id, split, label, k.class_name, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r JOIN k ON r.label = k.k
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS ({PER_CLASS_COUNTS_SQL})
SELECT model_id, split, label, tp + fn AS support,
       (tp + fn) / sum(tp + fn) OVER (PARTITION BY model_id, split) AS weight
FROM c
"""

WEIGHTED_F1_SQL = f"""
WITH f AS ({PER_CLASS_REPORT_SQL}), w AS ({CLASS_WEIGHTS_SQL})
SELECT model_id, split, sum(f.f1 * w.weight) AS weighted_f1
FROM f JOIN w USING (model_id, split, label)
GROUP BY model_id, split
"""

ERROR_RATE_SQL = f"""
WITH p AS ({_MULTI_PAIRS})
SELECT model_id, split, count(*) FILTER (WHERE prediction <> label) / count(*) AS error_rate
FROM p GROUP BY model_id, split
"""

MISCLASSIFIED_ROWS_SQL = f"""
SELECT model_id, conn_id, split, prediction, label FROM ({_MULTI_PAIRS}) WHERE prediction <> label
"""

DECODE_LABELS_SQL = f"""
WITH p AS (SELECT DISTINCT model_id, conn_id, prediction FROM conn_predictions),
k AS ({_LABEL_CLASSES})
SELECT p.model_id, p.conn_id, p.prediction, k.class_name
FROM p LEFT JOIN k ON p.prediction = k.k
"""

BINARY_REPORT_BY_MODEL_SQL = f"""
WITH c AS ({BINARY_CONFUSION_COUNTS_SQL}),
r AS ({PRECISION_RECALL_F1_SQL}),
a AS ({ACCURACY_COUNTS_SQL}),
u AS ({ROC_AUC_SQL}),
b AS ({BEST_THRESHOLD_SQL})
SELECT c.model_id, c.split, c.tp, c.fp, c.fn, r.precision, r.recall, r.f1, a.correct, a.total,
       (a.total - a.correct) / a.total AS error_rate, u.auc, b.f1 AS max_f1, b.threshold AS best_threshold
FROM c JOIN r USING (model_id, split) JOIN a USING (model_id, split)
LEFT JOIN u USING (model_id, split) LEFT JOIN b USING (model_id, split)
"""

MULTICLASS_REPORT_BY_MODEL_SQL = f"""
WITH e AS ({ERROR_RATE_SQL}), w AS ({WEIGHTED_F1_SQL}),
n AS (SELECT model_id, split, count(*) AS n FROM ({_MULTI_PAIRS}) GROUP BY ALL),
m AS (SELECT model_id, split, count(*) FILTER (WHERE tp + fp = 0) AS n_missing_classes
      FROM ({PER_CLASS_COUNTS_SQL}) GROUP BY ALL)
SELECT model_id, split, n, error_rate, weighted_f1, n_missing_classes
FROM n JOIN e USING (model_id, split) JOIN w USING (model_id, split) JOIN m USING (model_id, split)
"""

MODEL_LEADERBOARD_SQL = f"""
WITH v AS (
  SELECT 'binary' AS task, model_id, 'f1' AS metric, f1 AS value
  FROM ({PRECISION_RECALL_F1_SQL}) WHERE split = 'validation'
  UNION ALL
  SELECT 'multiclass', model_id, 'weighted_f1', weighted_f1
  FROM ({WEIGHTED_F1_SQL}) WHERE split = 'validation')
SELECT task, model_id, metric, value,
       CAST(row_number() OVER (PARTITION BY task ORDER BY value DESC, model_id) AS INTEGER) AS rank
FROM v
"""

THRESHOLD_TUNING_BY_MODEL_SQL = f"""
WITH {_SCORE_CURVE},
t AS (SELECT model_id, threshold, f1 AS train_f1 FROM (
        SELECT model_id, threshold,
               2.0 * tp / (tp + p_all + fp) AS f1,
               row_number() OVER (PARTITION BY model_id
                                  ORDER BY 2.0 * tp / (tp + p_all + fp) DESC, threshold DESC) AS k
        FROM c WHERE split = 'train' AND p_all > 0 AND n_all > 0) WHERE k = 1),
v AS (SELECT s.model_id,
             count(*) FILTER (WHERE s.probability > t.threshold AND s.label = 1) AS tp,
             count(*) FILTER (WHERE s.probability > t.threshold AND s.label = 0) AS fp,
             count(*) FILTER (WHERE NOT s.probability > t.threshold AND s.label = 1) AS fn
      FROM s JOIN t USING (model_id) WHERE s.split = 'validation' GROUP BY s.model_id)
SELECT t.model_id, t.threshold, t.train_f1, coalesce(v.tp, 0) AS tp, coalesce(v.fp, 0) AS fp,
       coalesce(v.fn, 0) AS fn,
       CASE WHEN 2 * coalesce(v.tp, 0) + coalesce(v.fp, 0) + coalesce(v.fn, 0) = 0 THEN 0.0
            ELSE 2.0 * v.tp / (2 * v.tp + v.fp + v.fn) END AS f1
FROM t LEFT JOIN v USING (model_id)
"""

CALIBRATION_BY_DECILE_SQL = f"""
SELECT model_id, split, CAST(least(floor(probability * 10), 9) AS INTEGER) AS decile, count(*) AS n,
       avg(probability) AS mean_probability, avg(label) AS pass_rate
FROM ({_BINARY_SCORES}) GROUP BY ALL
"""

THRESHOLD_STABILITY_BY_COHORT_SQL = f"""
WITH s AS ({_BINARY_SCORES}),
cur AS (SELECT exam_id, arg_max(cohort, updated_at) AS cohort FROM exam_scores GROUP BY exam_id),
sc AS (SELECT s.*, cur.cohort FROM s JOIN cur USING (exam_id)),
g AS (SELECT model_id, split, cohort, probability AS threshold,
             count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM sc GROUP BY model_id, split, cohort, probability),
c AS (SELECT model_id, split, cohort, threshold,
             sum(pos) OVER (PARTITION BY model_id, split, cohort ORDER BY threshold DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(neg) OVER (PARTITION BY model_id, split, cohort ORDER BY threshold DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
             sum(pos) OVER (PARTITION BY model_id, split, cohort) AS p_all
      FROM g),
own AS (SELECT model_id, split, cohort, threshold, f1 FROM (
          SELECT *, 2.0 * tp / (tp + p_all + fp) AS f1,
                 row_number() OVER (PARTITION BY model_id, split, cohort
                                    ORDER BY 2.0 * tp / (tp + p_all + fp) DESC, threshold DESC) AS k
          FROM c) WHERE k = 1),
ov AS (SELECT model_id, split, threshold AS overall_threshold FROM ({BEST_THRESHOLD_SQL})),
cut AS (SELECT sc.model_id, sc.split, sc.cohort, ov.overall_threshold,
              count(*) FILTER (WHERE sc.probability >= ov.overall_threshold AND sc.label = 1) AS tp,
              count(*) FILTER (WHERE sc.probability >= ov.overall_threshold AND sc.label = 0) AS fp,
              count(*) FILTER (WHERE sc.probability < ov.overall_threshold AND sc.label = 1) AS fn
       FROM sc JOIN ov USING (model_id, split) GROUP BY ALL),
atf AS (SELECT *, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1o
        FROM cut)
SELECT own.model_id, own.split, own.cohort, own.threshold, own.f1, atf.overall_threshold,
       atf.f1o AS f1_at_overall, own.f1 - atf.f1o AS f1_gap
FROM own JOIN atf USING (model_id, split, cohort)
"""


SCORE_DRIFT_BY_DAY_SQL = """
WITH s AS (SELECT DISTINCT model_id, exam_id, split, probability, scored_at
           FROM exam_predictions WHERE probability IS NOT NULL),
b AS (SELECT model_id, split, CAST(scored_at AS DATE) AS scored_day,
             CAST(least(floor(probability * 10), 9) AS INTEGER) AS decile FROM s),
ref AS (SELECT model_id, decile, count(*) / sum(count(*)) OVER (PARTITION BY model_id) AS e
        FROM b WHERE split = 'train' GROUP BY model_id, decile),
cur AS (SELECT model_id, split, scored_day, decile, count(*) AS k
        FROM b WHERE split <> 'train' GROUP BY ALL),
tot AS (SELECT model_id, split, scored_day, sum(k) AS n FROM cur GROUP BY ALL),
grid AS (SELECT t.*, d.range AS decile FROM tot t CROSS JOIN range(10) d),
has_ref AS (SELECT DISTINCT model_id FROM ref),
terms AS (SELECT g.model_id, g.split, g.scored_day, g.n,
                 greatest(coalesce(c.k, 0) / g.n, 0.0001) AS a,
                 greatest(coalesce(r.e, 0), 0.0001) AS e
          FROM grid g
          LEFT JOIN cur c USING (model_id, split, scored_day, decile)
          LEFT JOIN ref r USING (model_id, decile))
SELECT t.model_id, t.split, t.scored_day, t.n,
       CASE WHEN h.model_id IS NOT NULL THEN sum((t.a - t.e) * ln(t.a / t.e)) END AS psi
FROM terms t LEFT JOIN has_ref h USING (model_id)
GROUP BY t.model_id, t.split, t.scored_day, t.n, h.model_id
"""
