"""Binary elastic-net logistic regression: fit, score, persist.

Fitting is Spark ML's distributed solver. Scoring with a model kept as table
values (features, coefficients, intercept, threshold) is a plain column
expression: ``margin = intercept + sum(coef_i * x_i)``, ``probability =
1 / (1 + exp(-margin))``, compared with the threshold without rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_iter: int = 100,
    reg_param: float = 0.3,
    elastic_net: float = 0.001,
    tol: float = 1e-6,
) -> LogisticRegressionModel:
    """Fit on ``df``. Minimizes mean log-loss + reg_param * (elastic_net * |w|_1 +
    (1 - elastic_net) / 2 * |w|_2^2) on standardized features, intercept
    unpenalized."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df.select(*features, F.col(label).cast("double").alias("label"))
    )
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        tol=tol,
        standardization=True,
        fitIntercept=True,
        family="binomial",
    )
    return lr.fit(assembled)


def model_terms(
    spark: SparkSession, model: LogisticRegressionModel, features: Sequence[str]
) -> DataFrame:
    """``term, value``: intercept and one coefficient per feature."""
    coefs = model.coefficients.toArray().tolist()
    rows = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(features, coefs)
    ]
    return spark.createDataFrame(rows, "term string, value double")


def objective_history(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """``iteration, objective`` of the training summary."""
    hist = list(model.summary.objectiveHistory)
    return spark.createDataFrame(
        [(i, float(v)) for i, v in enumerate(hist)], "iteration int, objective double"
    )


def probability_of_one(model: LogisticRegressionModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``probability`` (class 1) from Spark's own ``transform``."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(df)
    m = model.copy()
    m.setFeaturesCol("_features")
    m.setPredictionCol("_prediction")
    m.setProbabilityCol("_probability")
    m.setRawPredictionCol("_raw")
    scored = m.transform(assembled)
    return scored.withColumn("probability", vector_to_array("_probability")[1]).drop(
        "_features", "_prediction", "_probability", "_raw"
    )


def threshold_rule(probability: Column, threshold: Column | float, inclusive: bool = False) -> Column:
    """1.0 when probability > threshold (>= when inclusive), else 0.0."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    hit = probability >= t if inclusive else probability > t
    return F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0))


def margin_expr(features: Sequence[str], coefficients: Sequence[float], intercept: float) -> Column:
    """``intercept + c_0 * x_0 + c_1 * x_1 + ...``, summed left to right."""
    m = F.lit(float(intercept))
    for f, c in zip(features, coefficients):
        m = m + F.lit(float(c)) * F.col(f)
    return m


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def collect_models(models: DataFrame) -> list[T.Row]:
    """Model rows to build scoring expressions from; their number is that of the models."""
    return models.collect()


def score_with_models(
    df: DataFrame, model_rows: Sequence[T.Row], key: str, inclusive: bool = False
) -> DataFrame:
    """One row per (model_id, key): every row of ``df`` scored by every model.

    Each model becomes literal expressions; the rows fan out through one
    ``explode`` of an array of per-model structs, so there is no join.
    """
    structs = []
    for r in model_rows:
        p = sigmoid(margin_expr(r["features"], r["coefficients"], r["intercept"]))
        structs.append(
            F.struct(
                F.lit(r["model_id"]).alias("model_id"),
                p.alias("probability"),
                threshold_rule(p, float(r["threshold"]), inclusive).alias("prediction"),
            )
        )
    if not structs:
        raise ValueError("no models to score with")
    return df.select(F.col(key), F.explode(F.array(*structs)).alias("_s")).select(
        "_s.model_id", key, "_s.probability", "_s.prediction"
    )


def save_model(model: LogisticRegressionModel, path: str, overwrite: bool = False) -> None:
    """Persist a fitted model with its threshold. Fails on an existing folder
    unless ``overwrite``."""
    w = model.write()
    if overwrite:
        w = w.overwrite()
    w.save(path)


def load_model(path: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(path)
