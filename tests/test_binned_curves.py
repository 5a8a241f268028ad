"""Binned curves keep the laws of a training summary: at most 1000 points,
real scores as thresholds, exact F1 at each kept threshold, and an area or
best F1 close to the exact one (equal when scores are few)."""

from __future__ import annotations

import pytest

from tabsift.plans import evaluation


@pytest.fixture(scope="module", params=["small", "mid", "odd"])
def folder(request):
    return request.getfixturevalue({"small": "sf_small", "mid": "sf_mid", "odd": "sf_odd"}[request.param])


def _by_group(rows, value):
    out = {}
    for r in rows:
        out.setdefault((r["model_id"], r["split"]), {})[r["threshold"]] = r[value]
    return out


def test_binned_f1_curve_laws(spark, folder):
    exact = _by_group(evaluation.f1_by_threshold(spark, folder).collect(), "f1")
    binned = _by_group(evaluation.f1_curve_binned(spark, folder).collect(), "f1")
    assert binned.keys() == exact.keys()
    for g, curve in binned.items():
        full = exact[g]
        assert len(curve) <= 1000
        assert max(full) in curve
        for t, f1 in curve.items():
            assert t in full and f1 == pytest.approx(full[t])
        if len(full) <= 1000:
            assert curve.keys() == full.keys()
        assert max(curve.values()) >= max(full.values()) - 0.01


def test_binned_auc_is_close_to_exact(spark, folder):
    exact = {(r["model_id"], r["split"]): r["auc"] for r in evaluation.roc_auc(spark, folder).collect()}
    curve = _by_group(evaluation.f1_by_threshold(spark, folder).collect(), "f1")
    for r in evaluation.roc_auc_binned(spark, folder).collect():
        g = (r["model_id"], r["split"])
        assert exact[g] is not None
        if len(curve[g]) <= 1000:
            assert r["auc"] == pytest.approx(exact[g])
        else:
            assert abs(r["auc"] - exact[g]) <= 0.002
