"""Turning scores into probabilities that match observed pass rates.

Each model gets a non-decreasing curve from score to pass rate, fitted on its
validation rows and saved. Later scores are calibrated with the saved curves
alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.session import work_dir
from tabsift.sources.tables import read_table

CALIBRATION_SPLIT = "validation"


def _curve_path(path: str, model_id: str) -> str:
    """A folder for the curve; the id is coded, as it may hold any character."""
    return f"{path}/{model_id.encode().hex()}"


def fit_curves(scores: DataFrame, path: str) -> list[str]:
    """Fit and save a curve for each model in ``model_id, probability, label``.

    Returns the ids of the models. Their number doesn't grow with the data, so
    they are fitted one after another, each on the pass rate and the number of
    rows of every score. Saving over existing curves fails.
    """
    rates = scores.groupBy("model_id", "probability").agg(
        F.avg("label").alias("pass_rate"), F.count("*").cast("double").alias("n")
    ).persist()
    fitter = IsotonicRegression(featuresCol="probability", labelCol="pass_rate", weightCol="n")
    model_ids = sorted(row["model_id"] for row in rates.select("model_id").distinct().collect())
    for model_id in model_ids:
        fitter.fit(rates.where(F.col("model_id") == model_id)).save(_curve_path(path, model_id))
    rates.unpersist()
    return model_ids


def calibrate(scores: DataFrame, path: str, model_ids: list[str]) -> DataFrame:
    """Add ``calibrated`` from the saved curves; rows of other models are left out.

    Between the scores that a curve was fitted on it is a straight line, and
    outside them it keeps its first or last value.
    """
    parts = [
        IsotonicRegressionModel.load(_curve_path(path, model_id))
        .setFeaturesCol("probability").setPredictionCol("calibrated")
        .transform(scores.where(F.col("model_id") == model_id))
        for model_id in model_ids
    ]
    nothing = scores.withColumn("calibrated", F.lit(None).cast("double")).limit(0)
    return reduce(DataFrame.union, parts) if parts else nothing


def exam_probability_calibration(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """All exam predictions with calibrated probabilities; the curves are kept under ``target``.

    Curves come from labelled validation rows. A model without any gives no rows.
    """
    target = target or work_dir(spark, "calibration")
    rows = read_table(spark, tables_dir, "exam_predictions").where("probability is not null").select(
        "model_id", "exam_id", "split", "probability", "label"
    ).distinct()
    # Stored by model, so that each curve reads the rows of its own model only.
    rows.write.partitionBy("model_id").parquet(f"{target}/scores")
    stored = spark.read.schema(rows.schema).parquet(f"{target}/scores").select(rows.columns)
    known = stored.where((F.col("split") == CALIBRATION_SPLIT) & F.col("label").isNotNull())
    model_ids = fit_curves(known, f"{target}/curves")
    return calibrate(stored.drop("label"), f"{target}/curves", model_ids)
