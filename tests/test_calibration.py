"""Calibration curves against the plain definition of a least-squares monotone fit."""

from __future__ import annotations

import numpy as np

from tabsift.plans import calibration


def monotone_fit(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At each distinct score the largest, over starts before it, of the smallest mean to an end after it."""
    at = np.unique(scores)
    n = np.array([(scores == s).sum() for s in at])
    total = np.array([labels[scores == s].sum() for s in at])
    mean = lambda i, j: total[i : j + 1].sum() / n[i : j + 1].sum()
    fitted = [max(min(mean(i, j) for j in range(k, len(at))) for i in range(k + 1)) for k in range(len(at))]
    return at, np.array(fitted)


def test_curves_are_the_best_monotone_fit(spark, sf_small, scratch):
    found = calibration.exam_probability_calibration(spark, sf_small, f"{scratch}/out").toPandas()
    rows = spark.read.parquet(f"{sf_small}/exam_predictions.parquet").dropDuplicates(["model_id", "exam_id"])
    rows = rows.where("probability is not null").toPandas()
    assert len(found) == len(rows)
    for model_id, part in found.groupby("model_id"):
        known = rows[(rows.model_id == model_id) & (rows.split == "validation") & rows.label.notna()]
        at, fitted = monotone_fit(known.probability.to_numpy(), known.label.to_numpy())
        assert np.allclose(part.calibrated, np.interp(part.probability, at, fitted), atol=1e-9)
        judged = part.merge(known[["exam_id", "label"]], on="exam_id")
        assert np.isclose(judged.calibrated.mean(), judged.label.mean())


def test_saved_curves_serve_later_scores(spark, scratch):
    known = spark.createDataFrame(
        [("a/b", 0.1, 0.0), ("a/b", 0.2, 1.0), ("a/b", 0.3, 0.0), ("a/b", 0.4, 1.0)],
        "model_id string, probability double, label double",
    )
    path = f"{scratch}/curves"
    assert calibration.fit_curves(known, path) == ["a/b"]
    later = spark.createDataFrame([("a/b", p) for p in (0.0, 0.15, 0.25, 0.9)], "model_id string, probability double")
    found = {r.probability: round(r.calibrated, 9) for r in calibration.calibrate(later, path, ["a/b"]).collect()}
    assert found == {0.0: 0.0, 0.15: 0.25, 0.25: 0.5, 0.9: 1.0}
    assert calibration.calibrate(later, path, []).count() == 0
