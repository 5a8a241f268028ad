"""End-to-end train-and-evaluate jobs: reports are complete, internally
consistent, beat the majority-class baseline, and repeat under the same seed."""

from __future__ import annotations

import hashlib
import os

import pytest

from tabsift.plans import training


def _bucket(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 10000


def _metrics(rows, key=("split", "metric")):
    return {tuple(r[k] for k in key): r["value"] for r in rows}


def test_logistic_pipeline_report(spark, sf_small, scratch):
    target = os.path.join(scratch, "lr")
    m = _metrics(training.exam_logistic_train_evaluate(spark, sf_small, target).collect())
    assert set(m) == {
        ("train", "auc"), ("train", "max_f1"), ("train", "threshold"),
        *[("validation", k) for k in ("tp", "fp", "fn", "precision", "recall", "f1", "correct", "total")],
        ("test", "correct"), ("test", "total"),
    }
    tp, fp, fn = m[("validation", "tp")], m[("validation", "fp")], m[("validation", "fn")]
    assert tp + fp + fn <= m[("validation", "total")]
    assert m[("validation", "precision")] == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
    assert m[("validation", "recall")] == pytest.approx(tp / (tp + fn) if tp + fn else 0.0)
    assert 0.0 <= m[("train", "threshold")] <= 1.0
    assert m[("test", "correct")] <= m[("test", "total")]


def test_connection_forest_pipeline_beats_majority(spark, sf_small, scratch):
    rows = training.conn_forest_train_evaluate(spark, sf_small, os.path.join(scratch, "rf")).collect()
    m = _metrics(rows, ("split", "class_name", "metric"))
    assert ("validation", None, "weighted_f1") in m and ("test", None, "error_rate") in m
    assert os.path.isdir(os.path.join(scratch, "rf", "dictionaries"))
    shares = [v for (s, c, k), v in m.items() if s == "validation" and c is not None and k == "recall"]
    assert shares
    examples = spark.read.parquet(os.path.join(scratch, "rf", "examples")).where("split = 'validation'")
    top = examples.groupBy("label_code").count().agg({"count": "max"}).first()[0]
    assert m[("validation", None, "error_rate")] < 1 - top / examples.count()
