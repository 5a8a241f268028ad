"""Random forests: training, node tables, hard-majority-vote scoring.

Training is Spark ML's distributed ``RandomForestClassifier``. A fitted or
stored forest is handled as a node table with the layout Spark writes for a
saved forest (``treeID`` and a ``nodeData`` struct). Scoring turns each tree
into nested ``CASE WHEN`` column expressions (the node table is bounded by
the model size, not the data), so votes run inside whole-stage code
generation with no Python on the row path.

Tree walk: a continuous split (``numCategories = -1``) goes left when
``x <= threshold``; a categorical split goes left when the code is listed in
``leftCategoriesOrThreshold``; otherwise right. A code no split lists (an
unseen category) therefore always goes right.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.operators.encoding import nominal_metadata
from tabsift.session import work_dir


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    num_trees: int,
    max_depth: int,
    max_bins: int = 32,
    impurity: str = "gini",
    subset: str = "sqrt",
    seed: int = 42,
    arities: dict[str, int] | None = None,
    num_classes: int | None = None,
) -> RandomForestClassificationModel:
    """Fit a forest on numeric feature columns.

    ``arities`` declares code columns as unordered categories with that many
    values; ``num_classes`` declares the label's class count so that a class
    missing from the training rows still counts. ``max_bins`` is raised to
    the largest arity, which the trainer requires.
    """
    arities = dict(arities or {})
    cols = []
    for c in features:
        col = F.col(c).cast("double")
        if c in arities:
            col = col.alias(c, metadata=nominal_metadata(arities[c]))
        else:
            col = col.alias(c)
        cols.append(col)
    y = F.col(label).cast("double")
    y = y.alias("label", metadata=nominal_metadata(num_classes)) if num_classes else y.alias("label")
    data = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df.select(*cols, y)
    )
    bins = max([max_bins] + list(arities.values()))
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=bins,
        impurity=impurity,
        featureSubsetStrategy=subset,
        bootstrap=True,
        subsamplingRate=1.0,
        seed=seed,
    )
    return rf.fit(data)


def node_table(
    spark: SparkSession, model: RandomForestClassificationModel, model_id: str, path: str | None = None
) -> DataFrame:
    """The fitted forest as ``model_id, treeID, nodeData`` rows.

    The model is kept under ``path``: ``model`` for Spark ML, and ``nodes``
    with the returned rows, in the layout of stored forests. Without a path a
    new shared work folder is used. Saving over a kept forest fails.
    """
    path = path or work_dir(spark, "forest")
    model.write().save(f"{path}/model")
    nodes = spark.read.parquet(f"{path}/model/data")
    nodes.select(F.lit(model_id).alias("model_id"), "treeID", "nodeData").write.parquet(f"{path}/nodes")
    return spark.read.parquet(f"{path}/nodes")


def collect_trees(nodes: DataFrame, model_id: str) -> dict[int, dict[int, dict]]:
    """``{treeID: {node id: node}}`` of one model, read to the driver.

    The node table grows with the model, not the data.
    """
    rows = (
        nodes.where(F.col("model_id") == model_id)
        .select("treeID", "nodeData")
        .collect()
    )
    trees: dict[int, dict[int, dict]] = {}
    for r in rows:
        nd = r["nodeData"].asDict(recursive=True)
        trees.setdefault(int(r["treeID"]), {})[int(nd["id"])] = nd
    if not trees:
        raise ValueError(f"no nodes for forest {model_id}")
    return dict(sorted(trees.items()))


def _num(v: float) -> str:
    """A double literal in Spark SQL."""
    v = float(v)
    if v != v or v in (float("inf"), float("-inf")):
        return f"CAST('{v}' AS DOUBLE)"
    return f"{v!r}D"


def _walk(tree: dict[int, dict], node_id: int, features: Sequence[str], leaf_sql) -> str:
    """The tree below ``node_id`` as one nested SQL ``CASE`` expression."""
    nd = tree[node_id]
    if nd["leftChild"] == -1:
        return leaf_sql(nd)
    split = nd["split"]
    x = f"`{features[split['featureIndex']]}`"
    vals = [float(v) for v in split["leftCategoriesOrThreshold"]]
    if split["numCategories"] == -1:
        go_left = f"{x} <= {_num(vals[0])}"
    else:
        go_left = f"{x} IN ({', '.join(_num(v) for v in vals)})" if vals else "false"
    left = _walk(tree, nd["leftChild"], features, leaf_sql)
    right = _walk(tree, nd["rightChild"], features, leaf_sql)
    return f"CASE WHEN {go_left} THEN {left} ELSE {right} END"


def tree_prediction(tree: dict[int, dict], features: Sequence[str]) -> Column:
    """The class a tree's reached leaf predicts.

    The tree is written as SQL text and parsed once on the JVM side, so a
    large forest costs one call per tree to build.
    """
    return F.expr(_walk(tree, 0, features, lambda nd: _num(nd["prediction"])))


def tree_probabilities(tree: dict[int, dict], features: Sequence[str], n_classes: int) -> Column:
    """The reached leaf's class shares (impurityStats over their sum)."""

    def leaf(nd):
        stats = [float(s) for s in nd["impurityStats"]] + [0.0] * n_classes
        total = sum(stats)
        shares = [s / total if total > 0 else 0.0 for s in stats[:n_classes]]
        return f"array({', '.join(_num(v) for v in shares)})"

    return F.expr(_walk(tree, 0, features, leaf))


def _any_null(features: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"`{f}` IS NULL" for f in dict.fromkeys(features)))


def leaf_classes(trees: dict[int, dict[int, dict]]) -> list[float]:
    return sorted({float(nd["prediction"]) for t in trees.values() for nd in t.values() if nd["leftChild"] == -1})


def _argmax_lowest(values: list[Column], classes: list[float]) -> Column:
    """The class whose value is largest; ties go to the earliest (lowest) class."""
    arr = F.array(*values)
    idx = F.array_position(arr, F.array_max(arr))
    return F.element_at(F.array(*[F.lit(c) for c in classes]), idx.cast("int"))


def vote(
    df: DataFrame,
    trees: dict[int, dict[int, dict]],
    features: Sequence[str],
    out_col: str = "prediction",
    classes: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``out_col``: the class most trees predict, ties to the lowest class.

    Rows with a null feature get null. Tree predictions are computed once in
    one projection into an array; the votes for class ``k`` are the array
    size minus its size without ``k``, all built-in array functions.
    """
    classes = sorted(set(classes or []) | set(leaf_classes(trees)))
    staged = df.select("*", F.array(*[tree_prediction(tr, features) for tr in trees.values()]).alias("_votes"))
    votes = F.col("_votes")
    tallies = [F.size(votes) - F.size(F.array_remove(votes, F.lit(k))) for k in classes]
    pred = F.when(_any_null(features), F.lit(None).cast("double")).otherwise(_argmax_lowest(tallies, classes))
    return staged.select(*df.columns, pred.alias(out_col))


def average_vote(
    df: DataFrame, trees: dict[int, dict[int, dict]], features: Sequence[str], n_classes: int, out_col: str
) -> DataFrame:
    """Add ``out_col``: the class with the highest mean leaf share over trees,
    ties to the lowest class.

    Each tree yields its leaf's share array; one ``transform`` over the class
    indices sums the trees' shares per class. Writing the per-class sums out
    as separate expressions instead would multiply the generated code by the
    number of classes and push a large forest past the JVM's method size
    limit, which turns off code generation for the whole stage.
    """
    pcols = [f"_p{t}" for t in trees]
    staged = df.select(
        "*", *[tree_probabilities(tr, features, n_classes).alias(c) for c, tr in zip(pcols, trees.values())]
    )
    n = float(len(pcols))
    total = " + ".join(f"element_at(`{c}`, k)" for c in pcols)
    means = F.expr(f"transform(sequence(1, {n_classes}), k -> (0.0D + {total}) / {_num(n)})")
    best = (F.array_position(means, F.array_max(means)) - 1).cast("double")
    pred = F.when(_any_null(features), F.lit(None).cast("double")).otherwise(best)
    return staged.select(*df.columns, pred.alias(out_col))


def tree_summary(nodes: DataFrame) -> DataFrame:
    """Per ``(model_id, treeID)``: ``n_nodes, n_leaves, depth, n_categorical_splits``.

    Depth is found level by level: each round joins the current frontier to
    its children, so work is bounded by the node table and the tree depth.
    A node stored twice counts once.
    """
    flat = nodes.select(
        "model_id",
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.numCategories").alias("num_categories"),
    ).dropDuplicates(["model_id", "treeID", "id"])
    sizes = flat.groupBy("model_id", "treeID").agg(
        F.count("*").alias("n_nodes"),
        F.count_if(F.col("left") == -1).alias("n_leaves"),
        F.count_if((F.col("left") != -1) & (F.col("num_categories") != -1)).alias("n_categorical_splits"),
    )
    key = ["model_id", "treeID"]
    frontier = flat.where(F.col("id") == 0).select(*key, "id", F.lit(0).alias("level"))
    levels = frontier
    children = flat.select(
        *key, "id", F.explode(F.array("left", "right")).alias("child")
    ).where(F.col("child") != -1)
    while True:
        nxt = frontier.join(children, [*key, "id"]).select(
            *key, F.col("child").alias("id"), (F.col("level") + 1).alias("level")
        )
        if nxt.isEmpty():
            break
        levels = levels.unionByName(nxt)
        frontier = nxt
    depth = levels.groupBy(*key).agg(F.max("level").cast("int").alias("depth"))
    out = sizes.join(depth, key, "left").select(
        "model_id",
        "treeID",
        "n_nodes",
        "n_leaves",
        F.coalesce(F.col("depth"), F.lit(0)).alias("depth"),
        "n_categorical_splits",
    )
    return out
