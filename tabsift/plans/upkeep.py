"""Jobs that decide whether stored models and their predictions still hold.

They show what a retraining changed, compare models on the examples that both
have scored, and bring the labels of stored predictions up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.operators import binary_metrics as bm
from tabsift.session import work_dir
from tabsift.sources.records import current_exams
from tabsift.sources.tables import read_table


def coefficient_change_by_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each model term from one training to the next, per feature set.

    Models with the same feature names, in any order, are trainings of one
    set, ordered by ``trained_at`` and then ``model_id``. The first training
    of a set has no rows.
    """
    terms = F.map_concat(
        F.create_map(F.lit("intercept"), "intercept"), F.map_from_arrays("features", "coefficients")
    )
    trainings = Window.partitionBy(F.array_sort("features")).orderBy("trained_at", "model_id")
    models = read_table(spark, tables_dir, "logistic_models").select(
        "model_id", "features", "trained_at", terms.alias("terms")
    )
    return (
        models.withColumn("previous", F.lag(F.struct("model_id", "terms")).over(trainings))
        .where(F.col("previous").isNotNull())
        .select("model_id", "previous", F.explode("terms").alias("term", "value"))
        .select(
            "model_id",
            F.col("previous.model_id").alias("previous_model_id"),
            "term",
            F.col("previous.terms")[F.col("term")].alias("previous_value"),
            "value",
        )
        .withColumn("change", F.col("value") - F.col("previous_value"))
    )


def model_pair_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often both, one or neither of two models are right on shared examples.

    Examples are first counted by which models scored them and which of those
    were right. Pairs are formed from these few patterns, never from examples.
    """
    def answers(table: str, key: str, task: str) -> DataFrame:
        return bm.labelled_pairs(read_table(spark, tables_dir, table), key, extra=()).select(
            F.lit(task).alias("task"), "split", F.col(key).alias("example"),
            F.struct("model_id", (F.col("prediction") == F.col("label")).alias("right")).alias("answer"),
        )

    patterns = (
        answers("exam_predictions", "exam_id", "binary")
        .union(answers("conn_predictions", "conn_id", "multiclass"))
        .groupBy("task", "split", "example").agg(F.array_sort(F.collect_list("answer")).alias("answers"))
        .groupBy("task", "split", "answers").agg(F.count("*").alias("examples"))
    )
    both, only_a = F.expr("a.right AND b.right"), F.expr("a.right AND NOT b.right")
    only_b, neither = F.expr("b.right AND NOT a.right"), F.expr("NOT a.right AND NOT b.right")

    def examples(when: F.Column) -> F.Column:
        return F.sum(F.when(when, F.col("examples")).otherwise(0))

    return (
        patterns.withColumn("a", F.explode("answers")).withColumn("b", F.explode("answers"))
        .where("a.model_id < b.model_id")
        .groupBy("task", "split", F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b"))
        .agg(
            F.sum("examples").alias("n"),
            examples(both).alias("both_right"),
            examples(only_a).alias("only_a_right"),
            examples(only_b).alias("only_b_right"),
            examples(neither).alias("both_wrong"),
        )
    )


def relabelled(predictions: DataFrame, exam_scores: DataFrame) -> DataFrame:
    """``predictions`` with the result of each exam's current version as label.

    A null result makes the label null. Exams that ``exam_scores`` lacks keep
    their stored label. Repeated predictions come out once.
    """
    results = current_exams(exam_scores.select("exam_id", "updated_at", "result")).select(
        "exam_id", F.struct(F.col("result").cast("double").alias("label")).alias("current")
    )
    label = F.when(F.col("current").isNull(), F.col("label")).otherwise(F.col("current.label"))
    return (
        predictions.dropDuplicates(["model_id", "exam_id"]).join(results, "exam_id", "left")
        .withColumn("label", label).select(predictions.columns)
    )


def exam_predictions_relabel(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the stored exam predictions with up-to-date labels and read them back.

    ``target`` holds one folder for each model; a later run replaces those of
    the models that it relabels and leaves the others.
    """
    target = target or work_dir(spark, "exam_predictions")
    predictions = read_table(spark, tables_dir, "exam_predictions")
    current = relabelled(predictions, read_table(spark, tables_dir, "exam_scores"))
    (
        current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("model_id").parquet(target)
    )
    return spark.read.schema(current.schema).parquet(target).select(predictions.columns)


# ------------------------------------------------------------- SQL statements

COEFFICIENT_CHANGE_BY_RETRAIN_SQL = """
WITH trainings AS (
  SELECT *, list_sort(features) AS feature_set,
         row_number() OVER (PARTITION BY list_sort(features) ORDER BY trained_at, model_id) AS nth
  FROM logistic_models
), terms AS (
  SELECT model_id, feature_set, nth, unnest(features) AS term, unnest(coefficients) AS value FROM trainings
  UNION ALL
  SELECT model_id, feature_set, nth, 'intercept', intercept FROM trainings
)
SELECT new.model_id, old.model_id AS previous_model_id, new.term,
       old.value AS previous_value, new.value, new.value - old.value AS change
FROM terms new JOIN terms old
  ON new.feature_set = old.feature_set AND new.nth = old.nth + 1 AND new.term = old.term
"""

MODEL_PAIR_COMPARISON_SQL = """
WITH answers AS (
  SELECT DISTINCT 'binary' AS task, split, model_id, exam_id AS example, prediction = label AS correct
  FROM exam_predictions WHERE label IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'multiclass', split, model_id, conn_id, prediction = label
  FROM conn_predictions WHERE label IS NOT NULL
)
SELECT task, split, a.model_id AS model_a, b.model_id AS model_b, count(*) AS n,
       count(*) FILTER (a.correct AND b.correct) AS both_right,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (b.correct AND NOT a.correct) AS only_b_right,
       count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong
FROM answers a JOIN answers b USING (task, split, example)
WHERE a.model_id < b.model_id
GROUP BY ALL
"""

EXAM_PREDICTIONS_RELABEL_SQL = """
WITH results AS (
  SELECT exam_id, result FROM exam_scores
  QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY updated_at DESC) = 1
), stored AS (
  SELECT * FROM exam_predictions
  QUALIFY row_number() OVER (PARTITION BY model_id, exam_id ORDER BY scored_at) = 1
)
SELECT s.* REPLACE (CASE WHEN r.exam_id IS NULL THEN s.label ELSE CAST(r.result AS DOUBLE) END AS label)
FROM stored s LEFT JOIN results r USING (exam_id)
"""
