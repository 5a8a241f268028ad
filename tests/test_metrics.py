"""Quality figures on small hand-built outputs, checked against worked
examples and a brute-force count in plain Python.

Rows include repeats of the same pair, null labels, null scores and tied
scores.
"""

from __future__ import annotations

import random

import pytest

from tabsift.operators import binary_metrics as bm
from tabsift.operators import curves
from tabsift.operators import multiclass_metrics as mm

BY = ["model_id", "split"]


def _binary(spark, rows):
    schema = "model_id string, exam_id bigint, split string, probability double, prediction double, label double"
    return bm.labelled_pairs(spark.createDataFrame(rows, schema))


def _curve(pairs):
    return curves.cumulative_counts(curves.score_counts(pairs))


def test_precision_recall_f1_of_a_published_run(spark):
    counts = spark.createDataFrame([("m", "test", 11, 3, 0)], "model_id string, split string, tp long, fp long, fn long")
    r = bm.with_rates(counts).first()
    assert r["precision"] == pytest.approx(0.7857142857142857)
    assert r["recall"] == 1.0
    assert r["f1"] == pytest.approx(0.88)


def test_best_threshold_prefers_the_highest_of_equal_f1(spark):
    rows = [("m", i, "v", s, 1.0, y) for i, (s, y) in enumerate([(0.9, 1.0), (0.8, 0.0), (0.7, 0.0), (0.6, 1.0)])]
    rows += [("m", 0, "v", 0.9, 1.0, 1.0), ("m", 9, "v", 0.5, 0.0, None)]  # a repeat and an unlabelled row
    cum = _curve(_binary(spark, rows))
    best = curves.best_threshold(cum).first()
    assert best["threshold"] == 0.9
    assert best["f1"] == pytest.approx(2 / 3)
    assert curves.roc_auc(cum).first()["auc"] == pytest.approx(0.5)


def test_auc_is_null_without_both_classes(spark):
    rows = [("m", 1, "v", 0.4, 0.0, 1.0), ("m", 2, "v", 0.7, 1.0, 1.0)]
    assert curves.roc_auc(_curve(_binary(spark, rows))).first()["auc"] is None


def _brute(rows):
    """F1 per threshold and AUC by direct counting over distinct pairs."""
    pairs = {(i, s, y) for (_, i, _, s, _, y) in rows if s is not None and y is not None}
    pos = [s for _, s, y in pairs if y == 1]
    neg = [s for _, s, y in pairs if y == 0]
    f1 = {}
    for t in {s for _, s, _ in pairs}:
        tp = sum(s >= t for s in pos)
        fp = sum(s >= t for s in neg)
        fn = len(pos) - tp
        f1[t] = 0.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn)
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    auc = wins / (len(pos) * len(neg)) if pos and neg else None
    return f1, auc


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_curve_and_auc_match_brute_force_with_ties(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        s = rng.choice([0.0, 0.5, 1.0, round(rng.random(), 2), None])
        y = rng.choice([0.0, 1.0, 1.0, None])
        rows.append(("m", i, "v", s, 1.0 if (s or 0) > 0.5 else 0.0, y))
    rows += rows[:40]  # repeated rows count once
    f1, auc = _brute(rows)
    cum = _curve(_binary(spark, rows))
    got = {r["threshold"]: r["f1"] for r in curves.f1_curve(cum).collect()}
    assert got.keys() == f1.keys()
    for t in f1:
        assert got[t] == pytest.approx(f1[t])
    assert curves.roc_auc(cum).first()["auc"] == pytest.approx(auc)


def test_weighted_f1_worked_example(spark):
    pairs = spark.createDataFrame(
        [("m", "v", 0.0, 0.0), ("m", "v", 0.0, 0.0), ("m", "v", 1.0, 0.0), ("m", "v", 1.0, 1.0)],
        "model_id string, split string, prediction double, label double",
    )
    classes = spark.createDataFrame([(0.0, "a."), (1.0, "b."), (2.0, "c.")], "code double, class_name string")
    counts = mm.class_counts(pairs, classes)
    assert mm.weighted_f1(counts).first()["weighted_f1"] == pytest.approx(23 / 30)
    grid = mm.confusion_matrix(pairs, classes)
    assert grid.count() == 9
    assert sum(r["n"] for r in grid.collect()) == 4
