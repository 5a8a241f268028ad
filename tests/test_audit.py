"""Jobs that question stored predictions, on rows that need care."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np

from tabsift.operators.as_of import as_of_join
from tabsift.operators.bootstrap import metric_intervals
from tabsift.operators.slices import frequent_slices, weak_slices

START = datetime(2026, 6, 1)


def minute(k: int | None) -> datetime | None:
    return None if k is None else START + timedelta(minutes=k)


def test_versions_carry_over_between_ranges(spark):
    """One record holds most rows, so that its versions and events fill many ranges."""
    rng = random.Random(3)
    pick = lambda: rng.choice([1, 1, 1, 1, 2, 3])
    versions = sorted({(pick(), rng.randrange(0, 3000, 2)) for _ in range(300)})
    versions = [(k, minute(t), None if t % 7 == 0 else float(t)) for k, t in versions if (k, t) > (1, 40)]
    events = [(pick(), n, minute(rng.randrange(3000))) for n in range(2000)]
    events += [(4, 2000, minute(5)), (None, 2001, minute(5)), (1, 2002, None)]
    found = as_of_join(
        spark.createDataFrame(events, "key long, event long, at timestamp_ntz").repartition(8),
        spark.createDataFrame(versions * 2, "key long, since timestamp_ntz, value double"),
        ["key"], "at", "since",
    ).collect()
    want = {}
    for key, event, at in events:
        known = [(since, value) for k, since, value in versions if at is not None and k == key and since <= at]
        want[event] = max(known, key=lambda v: v[0]) if known else None
    assert len(found) == len(events)
    assert {r.event: r.version and tuple(r.version) for r in found} == want


def test_intervals_match_plain_resampling(spark):
    rng = np.random.default_rng(1)
    label = rng.integers(0, 2, 240)
    score = np.round(np.clip(0.5 + 0.15 * label + rng.normal(0, 0.2, 240), 0, 1), 2)  # many ties
    rows = [("m", float(s), float(s >= 0.6), float(y)) for s, y in zip(score, label)]
    rows += [("one label", 0.3, 0.0, 1.0), ("one label", 0.4, 1.0, 1.0)]
    columns = "model string, probability double, prediction double, label double"
    found = metric_intervals(spark.createDataFrame(rows, columns), ["model"]).toPandas()

    def metrics(s: np.ndarray, y: np.ndarray) -> tuple[float, float]:
        guess = s >= 0.6
        above = s[y == 1][:, None] - s[y == 0]
        return 2 * (guess & (y == 1)).sum() / (guess.sum() + y.sum()), ((above > 0) + (above == 0) / 2).mean()

    draws = rng.integers(0, 240, (6000, 240))
    limits = np.percentile([metrics(score[d], label[d]) for d in draws], [2.5, 97.5], axis=0)
    assert set(found.model) == {"m"}
    for k, metric in enumerate(("f1", "auc")):
        row = found[found.metric == metric].iloc[0]
        assert abs(row.value - metrics(score, label)[k]) < 1e-12 and row.n == 240
        width = limits[1][k] - limits[0][k]
        assert abs(row.low - limits[0][k]) < width / 10 and abs(row.high - limits[1][k]) < width / 10

    again = spark.createDataFrame(rows[::-1], columns).repartition(7)
    assert metric_intervals(again, ["model"]).toPandas().sort_values("metric", ignore_index=True).equals(
        found.sort_values("metric", ignore_index=True)
    )


def test_weak_slice_must_beat_every_wider_one(spark):
    """Errors come from null services on one host; that host alone or null alone is weaker."""
    rows = []
    for host in ("a", "b"):
        for service in ("http", None):
            failed = 40 if (host, service) == ("a", None) else 2
            rows += [("m", host, service, k < failed) for k in range(50)]
    rows += [("m", "rare", "http", True)]  # under 1 % of the rows
    judged = spark.createDataFrame(rows, "model_id string, host string, service string, wrong boolean")
    slices = frequent_slices(judged, ["host", "service"])
    assert slices.count() == 9
    found = weak_slices(slices).collect()
    assert [[tuple(c) for c in r.conditions] for r in found if len(r.conditions) == 2] == [
        [("host", "a"), ("service", None)]
    ]
    assert all(r.n >= 2 for r in found)
