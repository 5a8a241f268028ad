"""Jobs that question stored predictions.

What was known when they were made, how far their quality figures can be
trusted, and on which traffic the models fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.operators import binary_metrics as bm
from tabsift.operators.as_of import as_of_join
from tabsift.operators.bootstrap import RESAMPLES, metric_intervals
from tabsift.operators.slices import frequent_slices, weak_slices
from tabsift.schemas import CONN_FEATURES
from tabsift.sources.records import first_deliveries
from tabsift.sources.tables import read_table

SLICE_COLUMNS = ["sensor", "src_host", "protocol_type", "service", "flag"]
TRAINING_SPLIT = "train"


def labels_as_of_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored exam prediction with the scores and result on record when it was made.

    A later correction changes nothing here. All figures are null when the exam
    had no version yet.
    """
    predictions = read_table(spark, tables_dir, "exam_predictions").select(
        "model_id", "exam_id", "scored_at"
    ).distinct()
    versions = read_table(spark, tables_dir, "exam_scores").select(
        "exam_id", "updated_at", "score1", "score2", "result"
    )
    return as_of_join(predictions, versions, ["exam_id"], "scored_at", "updated_at").select(
        "model_id", "exam_id", "scored_at", F.col("version.updated_at").alias("version_at"),
        "version.score1", "version.score2", F.col("version.result").cast("double").alias("label"),
    )


def metric_confidence_intervals(
    spark: SparkSession, tables_dir: str, seed: int = 42, resamples: int = RESAMPLES
) -> DataFrame:
    """F1 and ROC area of each binary model and split, with 95 % intervals."""
    pairs = bm.labelled_pairs(read_table(spark, tables_dir, "exam_predictions"), "exam_id")
    return metric_intervals(
        pairs.where("probability is not null"), ["model_id", "split"], seed=seed, resamples=resamples
    )


def _judged_connections(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Every model's connections with columns of their first delivery; ``wrong`` is null without a label."""
    pairs = read_table(spark, tables_dir, "conn_predictions").select(
        "model_id", "conn_id", "split", (F.col("prediction") != F.col("label")).alias("wrong")
    ).distinct()
    connections = first_deliveries(
        read_table(spark, tables_dir, "conn_records").select("conn_id", "ingested_at", *columns)
    )
    return pairs.join(connections.drop("ingested_at"), "conn_id")


def weak_slices_by_model(
    spark: SparkSession, tables_dir: str, columns: list[str] = SLICE_COLUMNS,
    least_percent: int = 1, times: tuple[int, int] = (3, 2),
) -> DataFrame:
    """Kinds of traffic on which a multiclass model errs clearly more than elsewhere.

    A kind is given by values in some of ``columns``. It must hold
    ``least_percent`` of the model's judged connections, and its error rate must
    be ``times`` that of every wider kind that it belongs to.
    """
    judged = _judged_connections(spark, tables_dir, columns).where(
        (F.col("split") != TRAINING_SPLIT) & F.col("wrong").isNotNull()
    )
    return weak_slices(frequent_slices(judged, columns, least_percent=least_percent), times=times)


def error_rate_on_new_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rate of each multiclass model on repeated and on new connections.

    A connection is repeated if the model was trained on one with the same 41
    features. Connections are counted by their features first, so very common
    ones cost as little as rare ones.
    """
    alike = ["model_id", *CONN_FEATURES]
    kinds = _judged_connections(spark, tables_dir, CONN_FEATURES).groupBy(*alike, "split").agg(
        F.count("wrong").alias("n"), F.count_if("wrong").alias("wrong")
    )
    trained = F.max(F.col("split") == TRAINING_SPLIT).over(Window.partitionBy(*alike))
    return (
        kinds.withColumn("repeated", trained)
        .where((F.col("split") != TRAINING_SPLIT) & (F.col("n") > 0))
        .groupBy("model_id", "split", "repeated")
        .agg(F.sum("n").alias("n"), F.sum("wrong").alias("wrong"))
        .withColumn("error_rate", F.col("wrong") / F.col("n"))
    )


# ------------------------------------------------------------- SQL statements

LABELS_AS_OF_SCORING_SQL = """
WITH scored AS (SELECT DISTINCT model_id, exam_id, scored_at FROM exam_predictions),
versions AS (SELECT DISTINCT exam_id, updated_at, score1, score2, result FROM exam_scores)
SELECT p.model_id, p.exam_id, p.scored_at, v.updated_at AS version_at, v.score1, v.score2,
       CAST(v.result AS DOUBLE) AS label
FROM scored p ASOF LEFT JOIN versions v ON p.exam_id = v.exam_id AND p.scored_at >= v.updated_at
"""

WEAK_SLICES_BY_MODEL_SQL = """
WITH pairs AS (
  SELECT DISTINCT model_id, conn_id, prediction <> label AS wrong
  FROM conn_predictions WHERE label IS NOT NULL AND split <> 'train'
), connections AS (
  SELECT * FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingested_at) = 1
), slices AS (
  SELECT model_id, count(*) AS n, count(*) FILTER (wrong) AS wrong,
         list_filter([
           CASE WHEN grouping(flag) = 0 THEN {'col_name': 'flag', 'value': flag} END,
           CASE WHEN grouping(protocol_type) = 0 THEN {'col_name': 'protocol_type', 'value': protocol_type} END,
           CASE WHEN grouping(sensor) = 0 THEN {'col_name': 'sensor', 'value': sensor} END,
           CASE WHEN grouping(service) = 0 THEN {'col_name': 'service', 'value': service} END,
           CASE WHEN grouping(src_host) = 0 THEN {'col_name': 'src_host', 'value': src_host} END
         ], lambda c: c IS NOT NULL) AS conditions
  FROM pairs JOIN connections USING (conn_id)
  GROUP BY GROUPING SETS (CUBE (model_id, flag, protocol_type, sensor, service, src_host))
  HAVING grouping(model_id) = 0
), named AS (
  SELECT *, list_transform(conditions, lambda c: c.col_name || coalesce('=' || c.value, '')) AS names FROM slices
), totals AS (SELECT model_id, n AS total FROM slices WHERE len(conditions) = 0)
SELECT model_id, conditions, n, wrong, wrong / n AS error_rate
FROM named s JOIN totals USING (model_id)
WHERE n * 100 >= total AND wrong > 0 AND len(conditions) > 0 AND NOT EXISTS (
  SELECT 1 FROM named w
  WHERE w.model_id = s.model_id AND len(w.names) < len(s.names) AND list_has_all(s.names, w.names)
    AND s.wrong * w.n * 2 < w.wrong * s.n * 3
)
"""

_FEATURES = ", ".join(CONN_FEATURES)
_SAME_FEATURES = " AND ".join(f"t.{c} IS NOT DISTINCT FROM j.{c}" for c in CONN_FEATURES)
ERROR_RATE_ON_NEW_TRAFFIC_SQL = f"""
WITH connections AS (
  SELECT conn_id, {_FEATURES} FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingested_at) = 1
), pairs AS (
  SELECT * FROM (SELECT DISTINCT model_id, conn_id, split, prediction <> label AS failed FROM conn_predictions)
  JOIN connections USING (conn_id)
), trained AS (SELECT DISTINCT model_id, {_FEATURES} FROM pairs WHERE split = 'train'),
judged AS (
  SELECT j.model_id, j.split, j.failed, t.model_id IS NOT NULL AS repeated
  FROM pairs j LEFT JOIN trained t ON t.model_id = j.model_id AND {_SAME_FEATURES}
  WHERE j.split <> 'train' AND j.failed IS NOT NULL
)
SELECT model_id, split, repeated, count(*) AS n, count(*) FILTER (failed) AS wrong,
       count(*) FILTER (failed) / count(*) AS error_rate
FROM judged GROUP BY ALL
"""
