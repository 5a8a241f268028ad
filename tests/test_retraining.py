"""Retraining jobs and attack incidents, on small rows and on the smallest tables."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from tabsift.operators import logistic as lo
from tabsift.plans.incidents import join_incidents
from tabsift.plans.retraining import (
    classify_connections,
    conn_forest_retrain_classify,
    exam_logistic_backtest,
    exam_logistic_cross_validate,
)
from tabsift.sources.records import first_deliveries
from tabsift.sources.tables import read_table


def test_incidents_end_after_the_longest_gap(spark):
    at = lambda text: datetime.fromisoformat(f"2026-06-{text}")
    rows = [
        ("a", at("01T22:59:59"), "smurf."),
        ("a", at("01T23:59:59"), "neptune."),  # exactly an hour later
        ("a", at("02T00:10:00"), "smurf."),  # past midnight
        ("a", at("02T01:10:01"), "smurf."),  # a second too late
        ("b", at("02T00:10:00"), "smurf."),
        ("b", at("02T00:10:00"), "smurf."),
    ]
    attacks = spark.createDataFrame(rows, "src_host string, captured_at timestamp_ntz, class string")
    found = sorted(tuple(r) for r in join_incidents(attacks).collect())
    assert found == [
        ("a", rows[0][1], rows[2][1], 3, ["neptune.", "smurf."]),
        ("a", rows[3][1], rows[3][1], 1, ["smurf."]),
        ("b", rows[4][1], rows[4][1], 2, ["smurf."]),
    ]


def test_cross_validation_picks_the_lowest_loss_and_saves_its_model(spark, sf_small, scratch):
    rows = exam_logistic_cross_validate(spark, sf_small, (0.03, 100.0), f"{scratch}/model").collect()
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].cv_log_loss == min(r.cv_log_loss for r in rows)
    assert [r.test_log_loss is None for r in rows] == [not r.chosen for r in rows]
    assert 0 < chosen[0].test_log_loss < 0.69  # better than a coin
    assert lo.load_model(f"{scratch}/model").numFeatures == 2


def test_backtest_uses_only_what_was_on_record(spark, sf_small):
    versions = {}
    for r in read_table(spark, sf_small, "exam_scores").collect():
        versions.setdefault(r.exam_id, {})[r.updated_at] = r
    monday = lambda at: at.date() - timedelta(days=at.weekday())
    usable = lambda *values: None not in values
    found = {r.week_start: r for r in exam_logistic_backtest(spark, sf_small).collect()}
    weeks = {monday(min(v)) for v in versions.values()}
    assert found and set(found) <= weeks
    for week in weeks:
        known = [v[max(t for t in v if monday(t) < week)] for v in versions.values() if monday(min(v)) < week]
        train = [(r.score1, r.score2, r.result) for r in known if usable(r.score1, r.score2, r.result)]
        first = [(v[min(v)], v[max(v)].result) for v in versions.values() if monday(min(v)) == week]
        test = [(r.score1, r.score2, y) for r, y in first if usable(r.score1, r.score2, y)]
        assert (week in found) == (bool(test) and len({y for *_, y in train}) == 2)
        if week in found:
            assert (found[week].n_train, found[week].n_test) == (len(train), len(test))
    # The last week judged, by a model fitted here and plain sums.
    last = max(found)
    known = [v[max(t for t in v if monday(t) < last)] for v in versions.values() if monday(min(v)) < last]
    rows = [(r.score1, r.score2, r.result) for r in known if usable(r.score1, r.score2, r.result)]
    model = lo.fit_logistic(
        spark.createDataFrame(rows, "score1 double, score2 double, result int"), ["score1", "score2"], "result", tol=1e-9
    )
    first = [(v[min(v)], v[max(v)].result) for v in versions.values() if monday(min(v)) == last]
    judged = [
        (1 / (1 + math.exp(-model.intercept - float(model.coefficients.dot([r.score1, r.score2])))), y)
        for r, y in first if usable(r.score1, r.score2, y)
    ]
    assert found[last].log_loss == pytest.approx(-sum(math.log(p if y else 1 - p) for p, y in judged) / len(judged), rel=1e-6)
    pairs = [(p > q) + (p == q) / 2 for p, y in judged if y for q, z in judged if not z]
    assert found[last].auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)


def test_saved_forest_classifies_in_a_separate_run(spark, sf_small, scratch):
    named = conn_forest_retrain_classify(spark, sf_small, f"{scratch}/forest", num_trees=10).collect()
    again = {r.conn_id: r for r in classify_connections(
        first_deliveries(read_table(spark, sf_small, "conn_records")), f"{scratch}/forest"
    ).collect()}
    assert named and all(again[r.conn_id] == r for r in named)

    labels = {r.conn_id: r.label for r in first_deliveries(read_table(spark, sf_small, "conn_records")).collect()}
    judged = [(labels[r.conn_id], r.class_name) for r in named if labels[r.conn_id] and r.class_name]
    most = max(sum(a == name for a, _ in judged) for name in {a for a, _ in judged})
    assert sum(a == b for a, b in judged) > most
