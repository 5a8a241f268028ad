"""Whitening against a dense eigendecomposition, and on odd vectors."""

from __future__ import annotations

import numpy as np

from tabsift.llm.whitening import leading_eigenvectors, whiten

VECTORS = "vec_id long, embedding array<float>, n string, x int, id string"


def frame(spark, vectors):
    return spark.createDataFrame([(k, v, "n", 1, "i") for k, v in vectors], VECTORS)


def test_whitened_vectors_equal_a_dense_solution(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((400, 40)) * np.linspace(2, 0.5, 40)).astype(np.float32)
    vectors[350:] = vectors[:50]  # repeated vectors count once in the fit
    found = whiten(frame(spark, [(k, v.tolist()) for k, v in enumerate(vectors)])).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    want = (x - fit.mean(axis=0)) @ axes / np.sqrt(values)
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(got - want * np.sign((got * want).sum(axis=0))).max() < 1e-8
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert (found.groupby("vec_id").deviation.first().to_numpy() == deviation).all()
    assert found.identity_error.max() < 1e-9 and (found.n == len(fit)).all()


def test_only_usable_vectors_are_returned(spark):
    good = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (None, [0.0, 0.5])]
    bad = [(3, None), (4, []), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [1.0])]
    rows = whiten(frame(spark, good + bad)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in rows) == sorted(
        (k or 0, c) for k, _ in good for c in (1, 2)
    )
    assert {r.n for r in rows} == {3}


def test_tables_without_spread_give_no_rows(spark):
    assert whiten(frame(spark, [])).count() == 0
    assert whiten(frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0


def test_close_and_equal_eigenvalues_are_told_from_the_rest():
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.standard_normal((300, 300)))[0]
    values = np.concatenate([[9, 9, 8.999], np.linspace(8, 1, 297)])
    matrix = axes * values @ axes.T
    found, vectors = leading_eigenvectors(lambda block: matrix @ block, 300, 6)
    assert np.abs(found - values[:6]).max() < 1e-9
    assert np.linalg.norm(matrix @ vectors - vectors * found) < 1e-9
