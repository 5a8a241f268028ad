"""Merged daily sketches against exact quantiles and distinct counts."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tabsift.plans import daily_sketches


def of_span(rows: pd.DataFrame, day: str, row) -> pd.DataFrame:
    if row.span == "all":
        return rows
    days = pd.to_datetime(rows[day]).dt.normalize()
    first = pd.Timestamp(row.starts_on)
    return rows[(days >= first) & (days < first + pd.Timedelta(days=1 if row.span == "day" else 7))]


def test_quantiles_lie_within_the_stated_rank_error(spark, sf_mid):
    found = daily_sketches.score_sketch_by_day(spark, sf_mid).collect()
    rows = spark.read.parquet(f"{sf_mid}/exam_predictions.parquet").dropDuplicates(["model_id", "exam_id"])
    rows = rows.where("probability is not null").toPandas()
    assert {r.span for r in found} == {"day", "week", "all"}
    for row in found:
        held = of_span(rows[(rows.model_id == row.model_id) & (rows.split == row.split)], "scored_at", row)
        scores = np.sort(held.probability.to_numpy())
        assert row.n == len(scores)
        slack = 2 * daily_sketches.RANK_ERROR + 1 / len(scores)
        for name, rank in daily_sketches.QUANTILES.items():
            below, up_to = np.searchsorted(scores, row[name]), np.searchsorted(scores, row[name], "right")
            assert below / len(scores) - slack <= rank <= up_to / len(scores) + slack


def test_host_counts_lie_within_five_standard_errors(spark, sf_mid):
    found = daily_sketches.source_host_cardinality(spark, sf_mid).collect()
    rows = spark.read.parquet(f"{sf_mid}/conn_records.parquet").toPandas()
    rows = rows.sort_values("ingested_at").drop_duplicates("conn_id").dropna(subset="label")
    for row in found:
        exact = of_span(rows[rows.label == row["class"]], "captured_at", row).src_host.nunique()
        assert abs(row.n_hosts - exact) <= 1 + 5 * daily_sketches.HOST_ERROR * exact
    assert sum(r.span == "all" for r in found) == rows.label.nunique()
