"""Forest scoring against a plain-Python walk of the saved node tables."""

from __future__ import annotations

import hashlib
import os

import pyarrow.parquet as pq
import pytest

from tabsift.plans import scoring
from tabsift.schemas import CONN_CATEGORICAL, CONN_FEATURES


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _tree_table(folder, model_id):
    trees = {}
    for r in _rows(folder, "forest_nodes"):
        if r["model_id"] == model_id:
            trees.setdefault(r["treeID"], {})[r["nodeData"]["id"]] = r["nodeData"]
    return trees


def _trees(folder, model_id):
    trees = _tree_table(folder, model_id)
    return [trees[t] for t in sorted(trees)]


def _leaf(tree, x):
    nd = tree[0]
    while nd["leftChild"] != -1:
        s = nd["split"]
        v = x[s["featureIndex"]]
        vals = s["leftCategoriesOrThreshold"]
        left = v <= vals[0] if s["numCategories"] == -1 else v in vals
        nd = tree[nd["leftChild"] if left else nd["rightChild"]]
    return nd


def _vote(trees, x):
    if any(v is None for v in x):
        return None
    votes = {}
    for t in trees:
        c = _leaf(t, x)["prediction"]
        votes[c] = votes.get(c, 0) + 1
    top = max(votes.values())
    return min(c for c, n in votes.items() if n == top)


def _average(trees, x, n_classes):
    means = [0.0] * n_classes
    for t in trees:
        stats = _leaf(t, x)["impurityStats"]
        total = sum(stats)
        for k in range(min(n_classes, len(stats))):
            means[k] += stats[k] / total if total > 0 else 0.0
    top = max(means)
    return float(means.index(top))


def _dictionary(folder, dictionary_id):
    d = {}
    for r in _rows(folder, "category_codes"):
        if r["dictionary_id"] == dictionary_id:
            d.setdefault(r["col_name"], {})[r["value"]] = r["code"]
    return d


def _first_deliveries(folder):
    first = {}
    for r in _rows(folder, "conn_records"):
        k = r["conn_id"]
        if k not in first or r["ingested_at"] < first[k]["ingested_at"]:
            first[k] = r
    return first


def _features(r, codes):
    x = []
    for c in CONN_FEATURES:
        v = r[c]
        if c in CONN_CATEGORICAL and v is not None:
            v = codes[c].get(v, -1.0)
        x.append(v)
    return x


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue("sf_small" if request.param == "small" else "sf_odd")


def test_conn_batch_score_matches_tree_walk(spark, folder, scratch):
    trees = _trees(folder, scoring.CONN_FOREST)
    codes = _dictionary(folder, scoring.CONN_DICTIONARY)
    names = {v: k for k, v in codes["label"].items()}
    want = {}
    for k, r in _first_deliveries(folder).items():
        p = _vote(trees, _features(r, codes))
        want[k] = (p, names.get(p) if p is not None else None)
    got = {r["conn_id"]: (r["prediction"], r["class_name"])
           for r in scoring.conn_batch_score(spark, folder, os.path.join(scratch, "t")).collect()}
    assert got == want


def test_vote_and_average_disagreements_match_tree_walk(spark, folder):
    trees = _trees(folder, scoring.CONN_FOREST)
    codes = _dictionary(folder, scoring.CONN_DICTIONARY)
    n_classes = len(codes["label"])
    want = {}
    for k, r in _first_deliveries(folder).items():
        x = _features(r, codes)
        if any(v is None for v in x):
            continue
        v, a = _vote(trees, x), _average(trees, x, n_classes)
        if v != a:
            want[k] = (v, a)
    got = {r["conn_id"]: (r["vote_prediction"], r["average_prediction"])
           for r in scoring.vote_average_disagreement(spark, folder).collect()}
    assert got == want


def test_forest_vote_score_matches_tree_walk(spark, folder):
    trees = _trees(folder, scoring.EXAM_FOREST)
    current = {}
    for r in _rows(folder, "exam_scores"):
        k = r["exam_id"]
        if k not in current or r["updated_at"] > current[k]["updated_at"]:
            current[k] = r
    want = {
        k: (_vote(trees, [r["score1"], r["score2"]]), None if r["result"] is None else float(r["result"]))
        for k, r in current.items()
        if r["score1"] is not None and r["score2"] is not None
    }
    got = {r["exam_id"]: (r["prediction"], r["label"]) for r in scoring.forest_vote_score(spark, folder).collect()}
    assert got == want


def _bucket(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 10000


def test_extend_and_score_test_matches_tree_walk(spark, folder):
    trees = _trees(folder, scoring.CONN_FOREST)
    codes = _dictionary(folder, scoring.CONN_DICTIONARY)
    test = {k: r for k, r in _first_deliveries(folder).items()
            if _bucket("test", k) < 1700 and all(r[c] is not None for c in CONN_FEATURES)}
    order = sorted(test.values(), key=lambda r: (r["ingested_at"], r["conn_id"]))
    for col in [*CONN_CATEGORICAL, "label"]:
        known = codes.setdefault(col, {})
        for r in order:
            v = r[col]
            if v is not None and v not in known:
                known[v] = float(len(known))
    want = {k: (_vote(trees, _features(r, codes)), None if r["label"] is None else codes["label"][r["label"]])
            for k, r in test.items()}
    got = {r["conn_id"]: (r["prediction"], r["label"]) for r in scoring.extend_and_score_test(spark, folder).collect()}
    assert got == want


def test_tree_summary_matches_node_tables(spark, folder):
    want = {}
    for model in {r["model_id"] for r in _rows(folder, "forest_nodes")}:
        for t_id, tree in _tree_table(folder, model).items():
            def depth(i):
                nd = tree[i]
                return 0 if nd["leftChild"] == -1 else 1 + max(depth(nd["leftChild"]), depth(nd["rightChild"]))
            leaves = sum(nd["leftChild"] == -1 for nd in tree.values())
            cats = sum(nd["leftChild"] != -1 and nd["split"]["numCategories"] != -1 for nd in tree.values())
            want[(model, t_id)] = (len(tree), leaves, depth(0), cats)
    got = {(r["model_id"], r["treeID"]): (r["n_nodes"], r["n_leaves"], r["depth"], r["n_categorical_splits"])
           for r in scoring.forest_tree_summary(spark, folder).collect()}
    assert got == want
