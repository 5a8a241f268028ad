"""Training jobs and the three end-to-end train / evaluate pipelines.

* exam pass/fail, logistic: fit on train, tune the threshold for maximum
  training F1, validate, save, reload and test;
* exam pass/fail from raw CSV lines, two-tree forest;
* connection classes, 100-tree forest over 38 numeric and 3 unordered
  categorical features.

Each pipeline is one call taking input and output paths and parameters, and
returns its report as ``split, [class_name,] metric, value`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.functions.buckets import bucket
from tabsift.functions.numbers import ratio_or_null
from tabsift.operators import binary_metrics as bm
from tabsift.operators import curves
from tabsift.operators import forest as fo
from tabsift.operators import logistic as lo
from tabsift.operators import multiclass_metrics as mm
from tabsift.operators.encoding import distinct_value_counts, decode, encode
from tabsift.plans import ingest
from tabsift.plans.records import complete_connections, connection_dictionaries, exam_examples
from tabsift.schemas import CONN_CATEGORICAL, CONN_FEATURES, CONN_LABEL, DICTIONARY_COLUMNS, EXAM_FEATURES
from tabsift.session import work_dir, write_and_read
from tabsift.sources.tables import read_table


def _exam_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = exam_examples(read_table(spark, tables_dir, "exam_scores"))
    return ex.where((F.col("file_kind") == "train") & (bucket("42", F.col("exam_id")) < 7000))


def logistic_fit(spark: SparkSession, tables_dir: str, reg_params: tuple[float, ...] = (0.3,)) -> DataFrame:
    """Terms (intercept, score1, score2) of the logistic fit on the training split."""
    train = _exam_train(spark, tables_dir).select(*EXAM_FEATURES, "result").cache()
    out = None
    for lam in reg_params:
        model = lo.fit_logistic(train, EXAM_FEATURES, "result", reg_param=lam)
        terms = lo.model_terms(spark, model, EXAM_FEATURES).select(
            F.lit(float(lam)).alias("reg_param"), "term", "value"
        )
        out = terms if out is None else out.unionByName(terms)
    train.unpersist()
    return out


def logistic_objective_history(spark: SparkSession, tables_dir: str, reg_param: float = 0.3) -> DataFrame:
    """Training objective per solver iteration of the logistic fit."""
    train = _exam_train(spark, tables_dir).select(*EXAM_FEATURES, "result")
    return lo.objective_history(spark, lo.fit_logistic(train, EXAM_FEATURES, "result", reg_param=reg_param))


def _tree_table(spark: SparkSession, model, model_id: str, path: str | None) -> DataFrame:
    nodes = fo.node_table(spark, model, model_id, path)
    return fo.tree_summary(nodes).select(
        F.col("treeID").cast("int").alias("tree"), F.col("depth").cast("int"), F.col("n_nodes").cast("int")
    )


def forest_fit_binary(
    spark: SparkSession, tables_dir: str, seed: int = 42, model_path: str | None = None
) -> DataFrame:
    """Two-tree forest on the exam training split, kept under ``model_path``;
    depth and size per tree."""
    train = _in_fixed_order(_exam_train(spark, tables_dir), "exam_id")
    model = fo.fit_forest(train, EXAM_FEATURES, "result", num_trees=2, max_depth=5, seed=seed, num_classes=2)
    return _tree_table(spark, model, "exam-forest", model_path)


def _conn_training(spark: SparkSession, tables_dir: str):
    """Coded examples, their dictionary, and how many codes the non-test rows use.

    Examples and dictionary are written once for all later steps. Values that
    only test rows have get the highest codes, so the trainer need not know them.
    """
    examples = write_and_read(
        complete_connections(read_table(spark, tables_dir, "conn_records")), "conn_examples"
    )
    dictionary = write_and_read(connection_dictionaries(examples), "conn_dictionary")
    coded = encode(examples, dictionary, DICTIONARY_COLUMNS, suffix="_code")
    seen = distinct_value_counts(examples.where("split <> 'test'"), DICTIONARY_COLUMNS)
    sizes = {r["col_name"]: int(r["arity"]) for r in seen.collect()}
    return coded, dictionary, sizes


def _in_fixed_order(rows: DataFrame, *key: str) -> DataFrame:
    """The rows in parts and an order that depend on the key alone.

    The trainer draws its samples part by part, so a seed gives the same
    forest however the input files are cut.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *key).sortWithinPartitions(*key)


def conn_feature_names() -> list[str]:
    """The 41 features in order, categories by their code columns."""
    return [f"{c}_code" if c in CONN_CATEGORICAL else c for c in CONN_FEATURES]


def fit_conn_forest(rows: DataFrame, sizes: dict[str, int], seed: int, num_trees: int = 100):
    """A forest on encoded connections; ``sizes`` has the number of codes of each column."""
    names = conn_feature_names()
    declared = {f"{c}_code": sizes[c] for c in CONN_CATEGORICAL}
    train = _in_fixed_order(rows, "conn_id")
    return fo.fit_forest(
        train, names, "label_code", num_trees=num_trees, max_depth=4, seed=seed,
        arities=declared, num_classes=sizes[CONN_LABEL],
    )


def forest_fit_multiclass(
    spark: SparkSession, tables_dir: str, seed: int = 42, model_path: str | None = None
) -> DataFrame:
    """100-tree forest on encoded connections, kept under ``model_path``;
    depth and size per tree."""
    coded, _, sizes = _conn_training(spark, tables_dir)
    model = fit_conn_forest(coded.where(F.col("split") == "train"), sizes, seed)
    return _tree_table(spark, model, "conn-forest", model_path)


# ------------------------------------------------------------- pipelines


def _report(rows: DataFrame, split: str, metrics: list[str], class_name=None) -> DataFrame:
    """Unpivot one-row-per-split metric columns into ``split, metric, value``."""
    cols = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    out = rows.select(F.lit(split).alias("split"), F.explode(F.array(*cols)).alias("_m"))
    if class_name is not None:
        out = rows.select(F.lit(split).alias("split"), class_name.alias("class_name"), F.explode(F.array(*cols)).alias("_m"))
        return out.select("split", "class_name", "_m.metric", "_m.value")
    return out.select("split", "_m.metric", "_m.value")


def exam_logistic_train_evaluate(
    spark: SparkSession,
    tables_dir: str,
    model_path: str | None = None,
    reg_param: float = 100.0,
    elastic_net: float = 0.001,
    overwrite: bool = False,
) -> DataFrame:
    """Fit, tune, validate, save, reload and test the exam logistic model."""
    model_path = model_path or work_dir(spark, "exam_logistic_model")
    ex = exam_examples(read_table(spark, tables_dir, "exam_scores")).select(
        "exam_id", "split", *EXAM_FEATURES, F.col("result").cast("double").alias("label")
    ).cache()
    train = ex.where(F.col("split") == "train")
    model = lo.fit_logistic(train, EXAM_FEATURES, "label", reg_param=reg_param, elastic_net=elastic_net)

    scored_train = lo.probability_of_one(model, train, EXAM_FEATURES)
    cum = curves.cumulative_counts(curves.score_counts(scored_train, by=("split",)), by=("split",))
    curve = curves.f1_curve(cum, by=("split",))
    best = curves.best_threshold(cum, by=("split",)).collect()[0]
    threshold = float(best["threshold"])
    train_rows = curves.roc_auc(cum, by=("split",)).join(
        curves.max_f1(curve, by=("split",)), "split"
    ).withColumn("threshold", F.lit(threshold))
    report = _report(train_rows, "train", ["auc", "max_f1", "threshold"])

    model.setThreshold(threshold)
    val = lo.probability_of_one(model, ex.where(F.col("split") == "validation"), EXAM_FEATURES).withColumn(
        "prediction", lo.threshold_rule(F.col("probability"), threshold)
    )
    vc = bm.with_rates(bm.binary_counts(val, by=("split",)))
    report = report.unionByName(
        _report(vc, "validation", ["tp", "fp", "fn", "precision", "recall", "f1", "correct", "total"])
    )

    lo.save_model(model, model_path, overwrite=overwrite)
    reloaded = lo.load_model(model_path)
    t_saved = float(reloaded.getThreshold())
    test = lo.probability_of_one(reloaded, ex.where(F.col("split") == "test"), EXAM_FEATURES).withColumn(
        "prediction", lo.threshold_rule(F.col("probability"), t_saved)
    )
    tc = bm.binary_counts(test, by=("split",))
    report = report.unionByName(_report(tc, "test", ["correct", "total"]))
    rows = report.collect()
    ex.unpersist()
    return spark.createDataFrame(rows, "split string, metric string, value double")


def exam_forest_train_evaluate(
    spark: SparkSession, tables_dir: str, target: str | None = None, seed: int = 42
) -> DataFrame:
    """Ingest raw exam lines, train a two-tree forest, report validation and test quality."""
    target = target or work_dir(spark, "exam_forest")
    records = ingest.exam_lines_ingest(spark, tables_dir, target=f"{target}/ingest")
    key = F.concat(F.col("file_name"), F.lit("#"), F.col("line_no").cast("string"))
    data = records.select(
        "file_name", "line_no", *EXAM_FEATURES,
        F.col("result").cast("double").alias("label"),
        F.when(F.col("file_name").contains("/test-"), F.lit("test"))
        .when(bucket("42", key) < 7000, F.lit("train"))
        .otherwise(F.lit("validation"))
        .alias("split"),
    )
    model = fo.fit_forest(
        _in_fixed_order(data.where(F.col("split") == "train"), "file_name", "line_no"),
        EXAM_FEATURES, "label", num_trees=2, max_depth=5,
        seed=seed, num_classes=2,
    )
    nodes = fo.node_table(spark, model, "exam-forest")
    trees = fo.collect_trees(nodes, "exam-forest")
    scored = fo.vote(data.where(F.col("split") != "train"), trees, EXAM_FEATURES, classes=[0.0, 1.0])
    counts = bm.with_rates(bm.binary_counts(scored, by=("split",))).withColumn(
        "error_rate", ratio_or_null(F.col("total") - F.col("correct"), F.col("total"))
    )
    metrics = ["tp", "fp", "fn", "precision", "recall", "f1", "error_rate"]
    out = None
    for split in ("validation", "test"):
        part = _report(counts.where(F.col("split") == split), split, metrics)
        out = part if out is None else out.unionByName(part)
    return out


def conn_forest_train_evaluate(
    spark: SparkSession, tables_dir: str, target: str | None = None, seed: int = 42, num_trees: int = 100
) -> DataFrame:
    """Encode connections, train the multiclass forest, report validation and test quality.

    The label and category dictionaries used are written under ``target``.
    """
    target = target or work_dir(spark, "conn_forest")
    coded, dictionary, sizes = _conn_training(spark, tables_dir)
    dictionary.write.mode("overwrite").parquet(f"{target}/dictionaries")
    # The encoded examples feed training and scoring; writing them once keeps
    # the dedup and encoding from running again for each step.
    coded.write.mode("overwrite").parquet(f"{target}/examples")
    coded = spark.read.parquet(f"{target}/examples")
    model = fit_conn_forest(coded.where(F.col("split") == "train"), sizes, seed, num_trees)
    trees = fo.collect_trees(fo.node_table(spark, model, "conn-forest"), "conn-forest")
    names = conn_feature_names()
    k = dictionary.where(F.col("col_name") == CONN_LABEL).count()
    scored = fo.vote(
        coded.where(F.col("split") != "train"), trees, names, classes=[float(i) for i in range(k)]
    ).select("split", F.col("prediction"), F.col("label_code").alias("label"))
    scored.write.mode("overwrite").parquet(f"{target}/scored")
    scored = spark.read.parquet(f"{target}/scored")
    classes = dictionary.where(F.col("col_name") == CONN_LABEL).select(
        F.col("code").alias("code"), F.col("value").alias("class_name")
    )
    val = scored.where(F.col("split") == "validation")
    counts = mm.class_counts(val, classes, by=("split",))
    per_class = mm.class_report(counts, classes, by=("split",))
    report = _report(per_class, "validation", ["precision", "recall", "f1"], class_name=F.col("class_name"))
    overall = mm.overall_report(val, counts, by=("split",)).withColumnRenamed("n", "count")
    report = report.unionByName(
        _report(overall, "validation", ["count", "weighted_f1", "error_rate"], class_name=F.lit(None).cast("string"))
    )
    test = scored.where(F.col("split") == "test").groupBy("split").agg(
        F.count("*").alias("count"),
        ratio_or_null(F.count_if(F.col("prediction") != F.col("label")), F.count("*")).alias("error_rate"),
    )
    report = report.unionByName(
        _report(test, "test", ["count", "error_rate"], class_name=F.lit(None).cast("string"))
    )
    rows = report.collect()
    return spark.createDataFrame(rows, "split string, class_name string, metric string, value double")


__all__ = [
    "conn_forest_train_evaluate",
    "decode",
    "exam_forest_train_evaluate",
    "exam_logistic_train_evaluate",
    "forest_fit_binary",
    "forest_fit_multiclass",
    "logistic_fit",
    "logistic_objective_history",
]
