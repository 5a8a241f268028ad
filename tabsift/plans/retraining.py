"""Retraining jobs: choose a model's settings, keep the model, and use it later."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.functions.buckets import bucket
from tabsift.operators import curves
from tabsift.operators import forest as fo
from tabsift.operators import logistic as lo
from tabsift.operators.encoding import arities, decode, encode, fit_dictionary
from tabsift.plans.dictionaries import CONN_ORDER
from tabsift.plans.training import conn_feature_names, fit_conn_forest
from tabsift.schemas import CONN_CATEGORICAL, CONN_FEATURES, CONN_LABEL, DICTIONARY_COLUMNS, EXAM_FEATURES
from tabsift.session import work_dir, write_and_read
from tabsift.sources.records import current_exams, first_deliveries
from tabsift.sources.tables import read_table

FOLDS = 5
FITS_AT_ONCE = 8
FOREST_NAME = "conn-forest"


def _log_loss(model: lo.LogisticRegressionModel) -> F.Column:
    """-ln of the probability that the model gives the actual ``result``."""
    return _loss_at(lo.margin_expr(EXAM_FEATURES, model.coefficients.toArray(), model.intercept))


def _loss_at(margin: F.Column) -> F.Column:
    """-ln of the probability of the actual ``result`` at a margin."""
    wrong_way = F.when(F.col("result") == 1, -margin).otherwise(margin)
    return F.greatest(wrong_way, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong_way)))


def exam_logistic_cross_validate(
    spark: SparkSession,
    tables_dir: str,
    strengths: tuple[float, ...] = (0.03, 0.3, 3.0, 100.0),
    model_path: str | None = None,
) -> DataFrame:
    """Cross-validated log-loss of each regularization strength, and the test loss of the best.

    An exam's fold depends on its id alone. The model refitted on all training
    exams with the chosen strength is saved under ``model_path``.
    """
    exams = current_exams(read_table(spark, tables_dir, "exam_scores")).dropna(
        subset=[*EXAM_FEATURES, "result"]
    )
    exams = write_and_read(
        exams.select(
            *EXAM_FEATURES, "result", (F.col("file_kind") == "test").alias("test"),
            (bucket("42", F.col("exam_id")) % FOLDS).alias("fold"),
        ),
        "exam_folds",
    )
    train = exams.where("NOT test")

    def held_out_loss(strength: float) -> F.Column:
        by_fold = [
            (fold, lo.fit_logistic(train.where(F.col("fold") != fold), EXAM_FEATURES, "result", reg_param=strength))
            for fold in range(FOLDS)
        ]
        return F.mean(F.coalesce(*[F.when(F.col("fold") == fold, _log_loss(model)) for fold, model in by_fold]))

    losses = train.agg(*[held_out_loss(s).alias(str(k)) for k, s in enumerate(strengths)]).first()
    best = min(zip(losses, strengths), key=lambda found: (found[0], -found[1]))[1]
    model = lo.fit_logistic(train, EXAM_FEATURES, "result", reg_param=best)
    lo.save_model(model, model_path or work_dir(spark, "exam_logistic"))
    tested = exams.where("test").agg(F.mean(_log_loss(model))).first()[0]
    return spark.createDataFrame(
        [(s, loss, s == best, tested if s == best else None) for loss, s in zip(losses, strengths)],
        "reg_param double, cv_log_loss double, chosen boolean, test_log_loss double",
    )


def _exam_weeks(exam_scores: DataFrame) -> DataFrame:
    """Exam versions with the weeks, named by their Monday, in which each arrived and was replaced."""
    versions = Window.partitionBy("exam_id").orderBy("updated_at")
    monday = F.date_sub(F.to_date("updated_at"), F.weekday(F.to_date("updated_at")))
    return (
        exam_scores.select("exam_id", "updated_at", *EXAM_FEATURES, "result")
        .dropDuplicates(["exam_id", "updated_at"])
        .withColumn("week_start", monday)
        .select(
            "week_start", *EXAM_FEATURES, "result",
            F.lead("week_start").over(versions).alias("replaced_in"),
            (F.row_number().over(versions) == 1).alias("first"),
            F.last("result").over(versions.rowsBetween(0, Window.unboundedFollowing)).alias("final_result"),
        )
    )


def exam_logistic_backtest(
    spark: SparkSession, tables_dir: str, reg_param: float = 0.3, elastic_net: float = 0.001
) -> DataFrame:
    """Loss and ROC area of the exam model, had it been retrained at the start of every week.

    A week's model learns from the versions on record when the week began. It
    is judged on the exams first recorded in that week, with the scores known
    then and their final result. Weeks without such exams, or without both
    results to learn from, have no row.
    """
    versions = write_and_read(_exam_weeks(read_table(spark, tables_dir, "exam_scores")), "exam_weeks")
    complete = versions.dropna(subset=[*EXAM_FEATURES, "result"])
    judged = versions.where("first").drop("result").withColumnRenamed("final_result", "result").dropna(
        subset=[*EXAM_FEATURES, "result"]
    )

    def on_record(week) -> F.Column:
        return (F.col("week_start") < week) & (F.col("replaced_in").isNull() | (F.col("replaced_in") >= week))

    weeks = sorted(row["week_start"] for row in judged.select("week_start").distinct().collect())
    known = complete.agg(
        F.lit(0), *[F.struct(F.count_if(on_record(w)), F.count_distinct(F.when(on_record(w), F.col("result")))) for w in weeks]
    ).first()[1:]

    def fit(week, n_train: int) -> tuple:
        model = lo.fit_logistic(
            complete.where(on_record(week)), EXAM_FEATURES, "result", reg_param=reg_param, elastic_net=elastic_net, tol=1e-9
        )
        return week, n_train, float(model.intercept), model.coefficients.toArray().tolist()

    # Each fit is a row of short jobs, so several weeks are fitted side by side.
    with ThreadPool(FITS_AT_ONCE) as pool:
        models = pool.starmap(fit, [(week, n) for week, (n, n_results) in zip(weeks, known) if n_results > 1])
    fitted = spark.createDataFrame(models, "week_start date, n_train bigint, intercept double, weights array<double>")
    margin = F.col("intercept")
    for k, feature in enumerate(EXAM_FEATURES):
        margin = margin + F.col("weights")[k] * F.col(feature)
    scored = write_and_read(
        judged.join(fitted, "week_start").select(
            "week_start", "n_train", "result", lo.sigmoid(margin).alias("probability"), _loss_at(margin).alias("loss")
        ),
        "exams_backtested",
    )
    by_week = scored.groupBy("week_start", "n_train").agg(F.count("*").alias("n_test"), F.mean("loss").alias("log_loss"))
    counts = curves.score_counts(scored, label="result", by=["week_start"])
    areas = curves.roc_auc(curves.cumulative_counts(counts, ["week_start"]), ["week_start"])
    return by_week.join(areas, "week_start", "left")


def _trained_on() -> F.Column:
    """Whether a connection is one to train on: complete, and in the training buckets."""
    complete = [F.col(c).isNotNull() for c in [CONN_LABEL, *CONN_FEATURES]]
    return reduce(lambda a, b: a & b, complete) & (bucket("42", F.col("conn_id")) < 7000)


def retrain_conn_forest(connections: DataFrame, path: str, seed: int = 42, num_trees: int = 100) -> None:
    """Fit the connection forest and save it with its dictionaries under ``path``."""
    spark = connections.sparkSession
    rows = write_and_read(connections.where(_trained_on()), "conn_training_rows")
    fit_dictionary(rows, DICTIONARY_COLUMNS, CONN_ORDER).write.parquet(f"{path}/dictionaries")
    dictionary = spark.read.parquet(f"{path}/dictionaries")
    sizes = {row.col_name: row.arity for row in arities(dictionary).collect()}
    coded = encode(rows, dictionary, DICTIONARY_COLUMNS, suffix="_code")
    fo.node_table(spark, fit_conn_forest(coded, sizes, seed, num_trees), FOREST_NAME, f"{path}/forest")


def classify_connections(connections: DataFrame, path: str) -> DataFrame:
    """``conn_id, class_name`` by the forest and dictionaries saved under ``path``.

    The majority of the trees decides, ties going to the class first seen in
    training. A row with a null feature has no class.
    """
    spark = connections.sparkSession
    dictionary = spark.read.parquet(f"{path}/dictionaries")
    trees = fo.collect_trees(spark.read.parquet(f"{path}/forest/nodes"), FOREST_NAME)
    coded = encode(connections, dictionary, CONN_CATEGORICAL, suffix="_code")
    voted = fo.vote(coded, trees, conn_feature_names(), "class_code").select("conn_id", "class_code")
    return decode(voted, dictionary, "class_code", CONN_LABEL, "class_name").select("conn_id", "class_name")


def conn_forest_retrain_classify(
    spark: SparkSession, tables_dir: str, model_path: str | None = None, seed: int = 42, num_trees: int = 100
) -> DataFrame:
    """Retrain and save the connection forest, then classify all it was not trained on."""
    path = model_path or work_dir(spark, "conn_forest")
    connections = write_and_read(
        first_deliveries(read_table(spark, tables_dir, "conn_records")), "connections"
    )
    retrain_conn_forest(connections, path, seed, num_trees)
    return classify_connections(connections.where(~_trained_on()), path)
