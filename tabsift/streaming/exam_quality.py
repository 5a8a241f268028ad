"""Quality of exam models per scoring day, kept up to date by two streams.

Predictions and exam results arrive on their own. A stored table has one row
for each exam, with its latest result, the predictions made for it, and both as
they were before its last change. Each batch changes the exams that it names,
and then moves the counts of the days concerned by the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.session import path_exists, work_dir
from tabsift.streaming.jobs import read_batches, run_until_caught_up, table_stream
from tabsift.streaming.keyed import replace_by_key

COUNTS = ["n", "pending", "correct", "tp", "fp", "fn"]
QUALITY = "model_id string, scored_on date, " + ", ".join(f"{name} bigint" for name in COUNTS)
EXAM = (
    "exam_id bigint, version struct<updated_at:timestamp_ntz,result:int>, "
    "predictions array<struct<model_id:string,scored_on:date,prediction:double>>"
)


def _arrivals(predictions: DataFrame, exams: DataFrame) -> DataFrame:
    """Both streams in one: rows with either a version or a prediction of an exam."""
    made = F.struct("model_id", F.to_date("scored_at").alias("scored_on"), F.col("prediction").cast("double").alias("prediction"))
    version = F.struct("updated_at", F.col("result").cast("int").alias("result"))
    return exams.select("exam_id", version.alias("version"), F.lit(None).alias("made")).union(
        predictions.select("exam_id", F.lit(None), made)
    )


def _changed_exams(batch: DataFrame, exams: str, batch_id: int) -> DataFrame:
    """The stored rows of the exams in a batch, brought up to date."""
    spark = batch.sparkSession
    arrived = batch.groupBy("exam_id").agg(F.max("version").alias("new"), F.collect_set("made").alias("made"))
    stored = read_batches(spark, exams, EXAM)
    return arrived.join(stored, "exam_id", "left").select(
        "exam_id",
        F.greatest("version", "new").alias("version"),
        F.array_union(F.coalesce("predictions", F.array()), "made").alias("predictions"),
        F.col("version.result").alias("result_before"),
        F.col("predictions").alias("predictions_before"),
        F.lit(batch_id).cast("long").alias("changed_in"),
    )


def _counted(exams: DataFrame, result: str, predictions: str, sign: int) -> DataFrame:
    """The counts that each prediction of an exam adds to its day, times ``sign``."""
    made = exams.select(F.col(result).alias("result"), F.explode(predictions).alias("made")).select("result", "made.*")
    right, said_pass = F.col("prediction") == F.col("result"), F.col("prediction") == 1
    holds = {
        "n": F.lit(True), "pending": F.col("result").isNull(), "correct": right, "tp": right & said_pass,
        "fp": ~right & said_pass, "fn": ~right & (F.col("prediction") == 0),
    }
    return made.select(
        "model_id", "scored_on", *[F.when(holds[name], sign).otherwise(0).cast("long").alias(name) for name in COUNTS]
    )


def keep_exam_quality(predictions: DataFrame, exams: DataFrame, target: str, checkpoint: str) -> None:
    """Update ``<target>/days`` with the predictions and exam versions that arrive.

    The order in which they arrive doesn't matter. A replayed batch finds the
    exams as it left them, with what they were before, so no count moves twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored, days = f"{target}/exams", f"{target}/days"
        replace_by_key(_changed_exams(batch, stored, batch_id), stored, "exam_id", batch_id)
        if not path_exists(spark, stored):
            return
        changed = spark.read.parquet(stored).where(F.col("changed_in") == batch_id)
        moved = _counted(changed, "version.result", "predictions", 1).union(
            _counted(changed, "result_before", "predictions_before", -1)
        )
        of_days = moved.groupBy("model_id", "scored_on").agg(*[F.sum(name).alias(name) for name in COUNTS])
        known = read_batches(spark, days, QUALITY).withColumnsRenamed({name: f"{name}_before" for name in COUNTS})
        total = of_days.join(known, ["model_id", "scored_on"], "left").select(
            F.struct("model_id", "scored_on").alias("day"), "model_id", "scored_on",
            *[(F.col(name) + F.coalesce(f"{name}_before", F.lit(0))).alias(name) for name in COUNTS],
        )
        replace_by_key(total, days, "day", batch_id, buckets=1)

    run_until_caught_up(_arrivals(predictions, exams), handle, checkpoint)


def exam_quality_stream(
    spark: SparkSession, tables_dir: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Right, wrong and pending predictions of each binary model and scoring day.

    The actual result is the exam's latest one; without it a prediction is pending.
    """
    root = work_dir(spark, "exam_quality_stream")
    target = target or f"{root}/table"
    predictions, exams = (
        table_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parquet") for name in ("exam_predictions", "exam_scores")
    )
    keep_exam_quality(predictions, exams, target, checkpoint or f"{root}/checkpoint")
    return read_batches(spark, f"{target}/days", QUALITY)


EXAM_QUALITY_STREAM_SQL = """
WITH latest AS (
    SELECT exam_id, arg_max(struct_pack(result := result), updated_at).result AS result FROM exam_scores GROUP BY exam_id
), made AS (SELECT DISTINCT model_id, exam_id, prediction, CAST(scored_at AS DATE) AS scored_on FROM exam_predictions)
SELECT model_id, scored_on, count(*) AS n, count(*) FILTER (WHERE result IS NULL) AS pending,
       count(*) FILTER (WHERE prediction = result) AS correct,
       count(*) FILTER (WHERE prediction = result AND prediction = 1) AS tp,
       count(*) FILTER (WHERE prediction <> result AND prediction = 1) AS fp,
       count(*) FILTER (WHERE prediction <> result AND prediction = 0) AS fn
FROM made LEFT JOIN latest USING (exam_id) GROUP BY ALL
"""
