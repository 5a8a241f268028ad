"""Batch scoring with saved models, and reports that join scores to records.

Logistic models are rows of ``logistic_models``; forests are node tables
(``forest_nodes``). Both are bounded by the number and size of models, so
they become literal column expressions and the data rows never leave their
partitions for scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabsift.operators import forest as fo
from tabsift.operators import logistic as lo
from tabsift.operators.encoding import decode, encode, extend_dictionary
from tabsift.operators.binary_metrics import labelled_pairs
from tabsift.plans.dictionaries import CONN_ORDER, saved_dictionary
from tabsift.schemas import CONN_CATEGORICAL, CONN_FEATURES, DICTIONARY_COLUMNS, EXAM_FEATURES
from tabsift.session import path_exists, work_dir
from tabsift.sources.records import current_exams, first_deliveries
from tabsift.sources.tables import read_table

EXAM_FOREST = "exam-rf-2t"
CONN_FOREST = "conn-rf-12t"
CONN_DICTIONARY = "conn-2026-05"
DEFAULT_LOGISTIC = "exam-lr-r100"
MODEL_COLUMNS = ["model_id", "features", "coefficients", "intercept", "threshold"]


def _scorable_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_exams(read_table(spark, tables_dir, "exam_scores"))
    return cur.where(F.col("score1").isNotNull() & F.col("score2").isNotNull())


# ------------------------------------------------------------- logistic


def logistic_score(
    spark: SparkSession,
    tables_dir: str,
    model_id: str = DEFAULT_LOGISTIC,
    threshold: float | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Class-1 probability and 0/1 prediction of current exams under one saved model."""
    models = read_table(spark, tables_dir, "logistic_models").where(F.col("model_id") == model_id)
    rows = lo.collect_models(models.select(*MODEL_COLUMNS))
    if not rows:
        raise ValueError(f"no logistic model {model_id}")
    r = rows[0]
    p = lo.sigmoid(lo.margin_expr(r["features"], r["coefficients"], r["intercept"]))
    t = float(r["threshold"]) if threshold is None else float(threshold)
    return _scorable_exams(spark, tables_dir).select(
        "exam_id", p.alias("probability"), lo.threshold_rule(p, t, inclusive).alias("prediction")
    )


def score_exams_with_models(exams: DataFrame, models: DataFrame) -> DataFrame:
    """Every exam scored by every model: ``model_id, exam_id, probability, prediction``."""
    return lo.score_with_models(exams, lo.collect_models(models.select(*MODEL_COLUMNS)), "exam_id")


def exam_batch_score(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Score every current exam with every saved model; write by model_id."""
    target = target or work_dir(spark, "exam_scores_scored")
    scored = score_exams_with_models(
        _scorable_exams(spark, tables_dir), read_table(spark, tables_dir, "logistic_models")
    )
    scored.write.mode("overwrite").partitionBy("model_id").parquet(target)
    return spark.read.schema(scored.schema).parquet(target)


def save_table_models(spark: SparkSession, models: DataFrame, root: str, overwrite: bool = False) -> None:
    """Write each model row to its own folder ``<root>/model_id=<id>``.

    Saving over an existing model folder fails unless ``overwrite``; other
    folders under ``root`` are left alone.
    """
    rows = models.select("model_id").distinct().collect()
    if not overwrite:
        taken = [r["model_id"] for r in rows if path_exists(spark, f"{root}/model_id={r['model_id']}")]
        if taken:
            raise FileExistsError(f"model folders exist: {taken}")
    (
        models.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("model_id")
        .parquet(root)
    )


def load_table_models(spark: SparkSession, root: str) -> DataFrame:
    """The saved model rows, read back from their folders.

    The id is text even where every folder name looks like a number.
    """
    schema = spark.read.parquet(root).schema
    schema["model_id"].dataType = StringType()
    return spark.read.schema(schema).parquet(root)


def model_terms_of(models: DataFrame) -> DataFrame:
    """``model_id, term, value``: intercept, one coefficient per feature, threshold."""
    coefs = models.select(
        "model_id", F.explode(F.arrays_zip("features", "coefficients")).alias("z")
    ).select("model_id", F.col("z.features").alias("term"), F.col("z.coefficients").alias("value"))
    fixed = models.select(
        "model_id",
        F.explode(
            F.array(
                F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("value")),
                F.struct(F.lit("threshold").alias("term"), F.col("threshold").alias("value")),
            )
        ).alias("t"),
    ).select("model_id", "t.term", "t.value")
    return fixed.unionByName(coefs)


def model_save(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Save every logistic model to its folder, load them back, list their terms."""
    root = root or work_dir(spark, "logistic_models")
    save_table_models(spark, read_table(spark, tables_dir, "logistic_models"), root)
    return model_terms_of(load_table_models(spark, root))


def model_load_score(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Score the test exams with every model loaded back from its folder."""
    if root is None:
        root = work_dir(spark, "logistic_models")
        save_table_models(spark, read_table(spark, tables_dir, "logistic_models"), root)
    exams = _scorable_exams(spark, tables_dir).where(F.col("file_kind") == "test")
    return score_exams_with_models(exams, load_table_models(spark, root))


# --------------------------------------------------------------- forests


def forest_vote_score(spark: SparkSession, tables_dir: str, model_id: str = EXAM_FOREST) -> DataFrame:
    """Hard majority vote of the saved exam forest, paired with the actual result."""
    trees = fo.collect_trees(read_table(spark, tables_dir, "forest_nodes"), model_id)
    exams = _scorable_exams(spark, tables_dir).select(
        "exam_id", *EXAM_FEATURES, F.col("result").cast("double").alias("label")
    )
    return fo.vote(exams, trees, EXAM_FEATURES).select("exam_id", "prediction", "label")


def _coded_connections(conn: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The 41 features with categories as dictionary codes (unknown -1)."""
    return encode(conn, dictionary, CONN_CATEGORICAL, suffix="_code")


def _conn_feature_names() -> list[str]:
    return [f"{c}_code" if c in CONN_CATEGORICAL else c for c in CONN_FEATURES]


def score_connections(conn: DataFrame, trees, dictionary: DataFrame) -> DataFrame:
    """Vote of the forest over connection rows; adds ``prediction`` and ``class_name``."""
    coded = _coded_connections(conn, dictionary)
    voted = fo.vote(coded, trees, _conn_feature_names())
    return decode(voted, dictionary, "prediction", "label", "class_name")


def conn_batch_score(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Score every connection (first delivery) with the saved 12-tree forest."""
    target = target or work_dir(spark, "conn_scored")
    trees = fo.collect_trees(read_table(spark, tables_dir, "forest_nodes"), CONN_FOREST)
    dictionary = saved_dictionary(spark, tables_dir, CONN_DICTIONARY)
    conn = first_deliveries(read_table(spark, tables_dir, "conn_records")).select("conn_id", *CONN_FEATURES)
    scored = score_connections(conn, trees, dictionary).select("conn_id", "prediction", "class_name")
    scored.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def extend_and_score_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test connections scored after extending the saved dictionary with their
    unseen values (which no split lists, so they go right)."""
    from tabsift.plans.records import conn_split

    first = first_deliveries(read_table(spark, tables_dir, "conn_records"))
    ok = F.lit(True)
    for c in CONN_FEATURES:
        ok = ok & F.col(c).isNotNull()
    test = first.where(ok & (conn_split(F.col("conn_id")) == "test"))
    dictionary = extend_dictionary(
        saved_dictionary(spark, tables_dir, CONN_DICTIONARY), test, DICTIONARY_COLUMNS, CONN_ORDER
    )
    trees = fo.collect_trees(read_table(spark, tables_dir, "forest_nodes"), CONN_FOREST)
    coded = encode(test, dictionary, DICTIONARY_COLUMNS, suffix="_code", unknown=None)
    voted = fo.vote(coded, trees, _conn_feature_names())
    return voted.select("conn_id", "prediction", F.col("label_code").alias("label"))


def vote_average_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections where the hard vote and the mean leaf shares pick different classes."""
    nodes = read_table(spark, tables_dir, "forest_nodes")
    trees = fo.collect_trees(nodes, CONN_FOREST)
    n_classes = max(len(nd["impurityStats"]) for t in trees.values() for nd in t.values())
    dictionary = saved_dictionary(spark, tables_dir, CONN_DICTIONARY)
    first = first_deliveries(read_table(spark, tables_dir, "conn_records")).select("conn_id", *CONN_FEATURES)
    ok = F.lit(True)
    for c in CONN_FEATURES:
        ok = ok & F.col(c).isNotNull()
    coded = _coded_connections(first.where(ok), dictionary)
    names = _conn_feature_names()
    both = fo.average_vote(fo.vote(coded, trees, names, "vote_prediction"), trees, names, n_classes, "average_prediction")
    # Written once, so the comparison below cannot be pushed into the forest
    # expressions and evaluate them a second time.
    path = work_dir(spark, "vote_average")
    both.select("conn_id", "vote_prediction", "average_prediction").write.parquet(path)
    return spark.read.parquet(path).where(F.col("vote_prediction") != F.col("average_prediction"))


def forest_tree_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, leaves, depth and categorical splits of every stored tree."""
    return fo.tree_summary(read_table(spark, tables_dir, "forest_nodes"))


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each feature in the split gain of every stored forest.

    Each split node adds its gain times its row count to its feature. Per
    tree the feature sums are scaled to add up to 1, the tree shares are
    averaged over the forest's trees, and the averages are scaled to add up
    to 1 again. A node stored twice counts once. Everything is an aggregation
    over the node table, which is bounded by the model size.
    """
    nodes = read_table(spark, tables_dir, "forest_nodes").select(
        "model_id", "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.gain",
        "nodeData.rawCount", F.col("nodeData.split.featureIndex").alias("feature_index"),
    ).dropDuplicates(["model_id", "treeID", "id"])
    splits = nodes.where(F.col("leftChild") != -1).withColumn("w", F.col("gain") * F.col("rawCount"))
    per_tree = splits.groupBy("model_id", "treeID", "feature_index").agg(F.sum("w").alias("w"))
    tree_total = per_tree.groupBy("model_id", "treeID").agg(F.sum("w").alias("total"))
    n_trees = nodes.groupBy("model_id").agg(F.countDistinct("treeID").alias("n_trees"))
    shares = per_tree.join(tree_total, ["model_id", "treeID"]).where(F.col("total") > 0).select(
        "model_id", "feature_index", (F.col("w") / F.col("total")).alias("share")
    )
    mean = shares.groupBy("model_id", "feature_index").agg(F.sum("share").alias("s")).join(n_trees, "model_id")
    mean = mean.withColumn("m", F.col("s") / F.col("n_trees"))
    model_total = mean.groupBy("model_id").agg(F.sum("m").alias("mt"))
    return mean.join(model_total, "model_id").select(
        "model_id", F.col("feature_index").cast("int").alias("feature_index"),
        (F.col("m") / F.col("mt")).alias("importance"),
    )


# ------------------------------------------------------- joined reports


def _labelled_conn_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = labelled_pairs(read_table(spark, tables_dir, "conn_predictions"), "conn_id", extra=())
    return pairs


def error_rate_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rate of each multiclass model per source host.

    One host carries about a tenth of all traffic. The per-connection host
    table is joined to the predictions on conn_id (spread evenly), and the
    per-host counts are partially aggregated before the shuffle, so the hot
    host never concentrates raw rows in one task.
    """
    hosts = first_deliveries(read_table(spark, tables_dir, "conn_records").select("conn_id", "ingested_at", "src_host"))
    j = _labelled_conn_pairs(spark, tables_dir).join(hosts.select("conn_id", "src_host"), "conn_id")
    wrong = F.count_if(F.col("prediction") != F.col("label"))
    return j.groupBy("model_id", "src_host").agg(F.count("*").alias("n"), wrong.alias("wrong")).withColumn(
        "error_rate", F.col("wrong") / F.col("n")
    )


def misclassified_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Wrong multiclass predictions with class names and connection context,
    written by model_id."""
    target = target or work_dir(spark, "misclassified")
    pairs = _labelled_conn_pairs(spark, tables_dir).where(F.col("prediction") != F.col("label"))
    codes = read_table(spark, tables_dir, "category_codes").where(F.col("dictionary_id") == CONN_DICTIONARY)
    named = decode(decode(pairs, codes, "label", "label", "actual_name"), codes, "prediction", "label", "predicted_name")
    ctx = first_deliveries(
        read_table(spark, tables_dir, "conn_records").select(
            "conn_id", "ingested_at", "src_host", "protocol_type", "service"
        )
    ).drop("ingested_at")
    out = named.join(ctx, "conn_id", "left").select(
        "model_id", "conn_id", "split", "actual_name", "predicted_name", "src_host", "protocol_type", "service"
    )
    out.write.mode("overwrite").partitionBy("model_id").parquet(target)
    return spark.read.parquet(target).select(
        "model_id", "conn_id", "split", "actual_name", "predicted_name", "src_host", "protocol_type", "service"
    )


# ------------------------------------------------------------- SQL statements
#
# The same results stated in plain SQL over the input tables (registered as
# views under their names), used by the tests to check the jobs above.

_CURRENT_EXAMS = """
    SELECT * FROM exam_scores
    QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY updated_at DESC) = 1"""

_EXAM_MARGINS = f"""
    cur AS ({_CURRENT_EXAMS}),
    terms AS (SELECT model_id, intercept, threshold,
                     unnest(features) AS f, unnest(coefficients) AS c FROM logistic_models),
    m AS (SELECT t.model_id, e.exam_id, any_value(t.threshold) AS threshold,
                 any_value(t.intercept) + sum(t.c * CASE t.f WHEN 'score1' THEN e.score1
                                                              WHEN 'score2' THEN e.score2 END) AS margin
          FROM cur e, terms t
          WHERE e.score1 IS NOT NULL AND e.score2 IS NOT NULL
          GROUP BY t.model_id, e.exam_id)"""

EXAM_BATCH_SCORE_SQL = f"""
WITH {_EXAM_MARGINS}
SELECT model_id, exam_id, 1 / (1 + exp(-margin)) AS probability,
       CASE WHEN 1 / (1 + exp(-margin)) > threshold THEN 1.0 ELSE 0.0 END AS prediction
FROM m
"""

LOGISTIC_SCORE_SQL = f"""
SELECT exam_id, probability, prediction FROM ({EXAM_BATCH_SCORE_SQL}) WHERE model_id = 'exam-lr-r100'
"""

ERROR_RATE_BY_HOST_SQL = """
WITH p AS (SELECT DISTINCT model_id, conn_id, prediction, label FROM conn_predictions WHERE label IS NOT NULL),
h AS (SELECT conn_id, src_host FROM conn_records
      QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingested_at) = 1)
SELECT model_id, src_host, count(*) AS n, count(*) FILTER (WHERE prediction <> label) AS wrong,
       count(*) FILTER (WHERE prediction <> label) / count(*) AS error_rate
FROM p JOIN h USING (conn_id) GROUP BY model_id, src_host
"""

MODEL_LOAD_SCORE_SQL = f"""
SELECT model_id, exam_id, probability, prediction FROM ({EXAM_BATCH_SCORE_SQL})
WHERE exam_id IN (SELECT exam_id FROM ({_CURRENT_EXAMS}) WHERE file_kind = 'test')
"""

MISCLASSIFIED_EXPORT_SQL = """
WITH p AS (SELECT DISTINCT model_id, conn_id, split, prediction, label
           FROM conn_predictions WHERE label IS NOT NULL AND prediction <> label),
k AS (SELECT code, value FROM category_codes WHERE dictionary_id = 'conn-2026-05' AND col_name = 'label'),
c AS (SELECT conn_id, src_host, protocol_type, service FROM conn_records
      QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingested_at) = 1)
SELECT p.model_id, p.conn_id, p.split, a.value AS actual_name, b.value AS predicted_name,
       c.src_host, c.protocol_type, c.service
FROM p LEFT JOIN k a ON a.code = p.label LEFT JOIN k b ON b.code = p.prediction
LEFT JOIN c ON c.conn_id = p.conn_id
"""

MODEL_SAVE_SQL = """
SELECT model_id, 'intercept' AS term, intercept AS value FROM logistic_models
UNION ALL SELECT model_id, 'threshold', threshold FROM logistic_models
UNION ALL SELECT model_id, unnest(features), unnest(coefficients) FROM logistic_models
"""

FOREST_FEATURE_IMPORTANCE_SQL = """
WITH n AS (SELECT DISTINCT ON (model_id, treeID, nodeData.id)
                  model_id, treeID, nodeData.leftChild AS left_child, nodeData.gain AS gain,
                  nodeData.rawCount AS raw_count, nodeData.split.featureIndex AS feature_index
           FROM forest_nodes),
t AS (SELECT model_id, treeID, feature_index, sum(gain * raw_count) AS w
      FROM n WHERE left_child <> -1 GROUP BY ALL),
s AS (SELECT model_id, feature_index, w / sum(w) OVER (PARTITION BY model_id, treeID) AS share FROM t),
k AS (SELECT model_id, count(DISTINCT treeID) AS n_trees FROM n GROUP BY model_id),
m AS (SELECT s.model_id, feature_index, sum(share) / any_value(k.n_trees) AS m
      FROM s JOIN k USING (model_id) GROUP BY s.model_id, feature_index)
SELECT model_id, CAST(feature_index AS INTEGER) AS feature_index,
       m / sum(m) OVER (PARTITION BY model_id) AS importance
FROM m
"""
