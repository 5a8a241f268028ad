"""Loads that meet rows already stored, bad lines, and kept models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sqlcheck import rows_of_spark
from tabsift.operators import curves, forest
from tabsift.plans import records, training
from tabsift.session import checkpoint_root


def test_late_deliveries_join_the_stored_rows_of_their_day(spark, sf_small, scratch):
    conn = spark.read.parquet(os.path.join(sf_small, "conn_records.parquet"))
    late = conn.groupBy().agg(F.max("conn_id")).first()[0]
    parts = {"early": conn.where(F.col("conn_id") != late), "late": conn.where(F.col("conn_id") == late)}
    target = os.path.join(scratch, "by_day")
    for name, part in parts.items():
        part.write.parquet(os.path.join(scratch, name, "conn_records.parquet"))
        records.conn_records_dedup_load(spark, os.path.join(scratch, name), target)
    whole = records.conn_records_dedup_load(spark, sf_small, os.path.join(scratch, "whole"))
    want = rows_of_spark(whole, whole.columns)
    again = records.conn_records_dedup_load(spark, os.path.join(scratch, "late"), target)
    assert rows_of_spark(again, whole.columns) == want


def test_older_versions_never_replace_the_stored_exam(spark, sf_small, scratch):
    exams = spark.read.parquet(os.path.join(sf_small, "exam_scores.parquet"))
    middle = exams.agg(F.percentile_approx("exam_id", 0.5)).first()[0]
    latest = exams.groupBy("exam_id").agg(F.max("updated_at").alias("updated_at"))
    new = exams.join(latest, ["exam_id", "updated_at"]).select(exams.columns)
    target = os.path.join(scratch, "current")
    for part in (new, exams.where(F.col("exam_id") < middle), exams, exams):
        records.upsert_exams(part, target)
    stored = spark.read.parquet(target)
    want = records.exam_scores_upsert(spark, sf_small)
    got = stored.withColumn("n_versions", F.size("versions").cast("long"))
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_exams_with_nulls_are_quarantined_by_column(spark, sf_small, scratch):
    quarantine = os.path.join(scratch, "q")
    good = records.require_non_null(spark, sf_small, quarantine=quarantine)
    rejected = spark.read.parquet(quarantine)
    exams = spark.read.parquet(os.path.join(sf_small, "exam_scores.parquet")).select("exam_id").distinct()
    assert good.count() + rejected.count() == exams.count()
    assert rejected.where("null_column is null").count() == 0 < rejected.count()


def test_a_kept_forest_scores_rows(spark, sf_small, scratch):
    path = os.path.join(scratch, "forest")
    summary = training.forest_fit_binary(spark, sf_small, model_path=path)
    trees = forest.collect_trees(spark.read.parquet(f"{path}/nodes"), "exam-forest")
    assert len(trees) == summary.count() == 2
    exams = spark.createDataFrame([(90.0, 90.0), (30.0, 30.0)], "score1 double, score2 double")
    scored = forest.vote(exams, trees, ["score1", "score2"], classes=[0.0, 1.0])
    assert {r.prediction for r in scored.collect()} <= {0.0, 1.0}


def test_binned_curve_keeps_the_best_point_of_rare_positives(spark):
    rows = spark.range(100_000).select(
        F.lit("m").alias("model_id"), F.lit("test").alias("split"), (F.col("id") / 100_000).alias("probability"),
        (F.col("id") >= 99_950).cast("double").alias("label"),
    )
    curve = curves.f1_curve_binned(curves.cumulative_counts(curves.score_counts(rows)))
    assert curve.count() <= 1000
    assert curve.agg(F.max("f1")).first()[0] == 1.0


def test_f1_tells_fractions_apart_that_doubles_merge(spark):
    n = 300_000_000
    rates = spark.createDataFrame([(n, n), (n + 1, n + 1)], "tp long, fp long").select(
        curves.exact_f1(F.col("tp"), F.col("fp"), F.lit(n + 2)).alias("rate")
    )
    assert rates.distinct().count() == 2


def test_work_folder_follows_the_session(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir")
