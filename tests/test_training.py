"""Training jobs: the logistic fit minimises its stated objective, forests
keep their size laws and reproduce under the same seed, and saved models
survive a round trip."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabsift.plans import scoring, training
from tabsift.sources.records import current_exams
from sqlcheck import rows_of_spark


def _bucket(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 10000


def _exam_training_rows(folder):
    current = {}
    for r in pq.read_table(os.path.join(folder, "exam_scores.parquet")).to_pylist():
        k = r["exam_id"]
        if k not in current or r["updated_at"] > current[k]["updated_at"]:
            current[k] = r
    rows = [r for k, r in current.items()
            if r["file_kind"] == "train" and _bucket("42", k) < 7000
            and None not in (r["score1"], r["score2"], r["result"])]
    x = np.array([[r["score1"], r["score2"]] for r in rows])
    y = np.array([float(r["result"]) for r in rows])
    return x, y


def _objective(b0, w, x, y, lam, alpha, sd):
    z = b0 + x @ w
    loss = np.mean(np.logaddexp(0.0, z) - y * z)
    ws = w * sd
    return loss + lam * (alpha * np.abs(ws).sum() + (1 - alpha) / 2 * (ws ** 2).sum())


def test_logistic_fit_is_a_minimum_of_its_objective(spark, sf_small):
    x, y = _exam_training_rows(sf_small)
    sd = x.std(axis=0, ddof=1)
    terms = {r["term"]: r["value"] for r in training.logistic_fit(spark, sf_small).collect()}
    b0, w = terms["intercept"], np.array([terms["score1"], terms["score2"]])
    best = _objective(b0, w, x, y, 0.3, 0.001, sd)
    rng = np.random.default_rng(7)
    for _ in range(200):
        step = rng.normal(size=3) * np.array([1e-2, 1e-4, 1e-4])
        moved = _objective(b0 + step[0], w + step[1:], x, y, 0.3, 0.001, sd)
        assert moved >= best - 1e-9


def test_objective_history_falls(spark, sf_small):
    hist = [r["objective"] for r in training.logistic_objective_history(spark, sf_small).orderBy("iteration").collect()]
    assert len(hist) >= 1
    assert hist[-1] <= hist[0]


def test_binary_forest_laws_and_reproducibility(spark, sf_small):
    first = training.forest_fit_binary(spark, sf_small).orderBy("tree").collect()
    again = training.forest_fit_binary(spark, sf_small).orderBy("tree").collect()
    assert [r["tree"] for r in first] == [0, 1]
    for r in first:
        assert r["depth"] <= 5 and r["n_nodes"] % 2 == 1 and r["n_nodes"] <= 63
    assert first == again


def test_binary_forest_does_not_depend_on_the_files(spark, sf_small, scratch):
    """The same exams in many files and another order give the same trees."""
    exams = spark.read.parquet(os.path.join(sf_small, "exam_scores.parquet"))
    exams.orderBy("student_ref").repartition(13).write.parquet(f"{scratch}/exam_scores.parquet")
    paths = [f"{scratch}/model", f"{scratch}/reshuffled"]
    for folder, path in zip((sf_small, scratch), paths):
        training.forest_fit_binary(spark, folder, model_path=path)
    trees = [rows_of_spark(spark.read.parquet(f"{path}/nodes").selectExpr("treeID", "to_json(nodeData) AS node"),
                           ["treeID", "node"]) for path in paths]
    assert trees[0] == trees[1]


def test_multiclass_forest_laws(spark, sf_small):
    trees = training.forest_fit_multiclass(spark, sf_small).orderBy("tree").collect()
    assert [r["tree"] for r in trees] == list(range(100))
    for r in trees:
        assert r["depth"] <= 4 and r["n_nodes"] % 2 == 1 and r["n_nodes"] <= 31


def test_model_save_round_trip(spark, sf_small, scratch):
    root = os.path.join(scratch, "models")
    terms = scoring.model_save(spark, sf_small, root)
    table = pq.read_table(os.path.join(sf_small, "logistic_models.parquet")).to_pylist()
    want = set()
    for m in table:
        want.add((m["model_id"], "intercept", m["intercept"]))
        want.add((m["model_id"], "threshold", m["threshold"]))
        for f, c in zip(m["features"], m["coefficients"]):
            want.add((m["model_id"], f, c))
    assert {tuple(r) for r in terms.collect()} == want
    with pytest.raises(FileExistsError):
        scoring.save_table_models(spark, spark.read.parquet(os.path.join(sf_small, "logistic_models.parquet")), root)


def test_reloaded_models_score_like_the_table(spark, sf_small, scratch):
    loaded = scoring.model_load_score(spark, sf_small)
    direct = scoring.exam_batch_score(spark, sf_small, os.path.join(scratch, "batch"))
    test_ids = current_exams(spark.read.parquet(os.path.join(sf_small, "exam_scores.parquet")))
    test_ids = test_ids.where("file_kind = 'test'").select("exam_id")
    cols = ["model_id", "exam_id", "probability", "prediction"]
    assert rows_of_spark(loaded, cols) == rows_of_spark(direct.join(test_ids, "exam_id", "left_semi"), cols)
