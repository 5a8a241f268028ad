"""Streams fed in several files, stopped and restarted between them, end
with the same table as the batch job over the whole input.

Each test cuts a table into landing files in an order that is hard on the
stream: newest versions first, a file's header last, repeated rows across
files. After each file the stream runs until caught up and stops; the next
run restarts from the same checkpoint.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from sqlcheck import assert_same, duckdb_over, rows_of_spark
from tabsift.plans import incidents, scoring
from tabsift.sources.tables import read_table
from tabsift.streaming import exam_quality
from tabsift.streaming import incidents as incident_stream
from tabsift.streaming import jobs as streams
from tabsift.streaming.keyed import replace_by_key


def _land(table_path: str, landing: str, column: str, cuts: int, descending: bool) -> list[str]:
    """Cut a table into ``cuts`` files by ranges of ``column``; return their paths in arrival order."""
    table = pq.read_table(table_path)
    order = "descending" if descending else "ascending"
    table = table.take(pc.sort_indices(table, sort_keys=[(column, order)]))
    step = -(-table.num_rows // cuts)
    paths = []
    for i in range(cuts):
        part = table.slice(i * step, step)
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        paths.append((path, part))
    os.makedirs(landing, exist_ok=True)
    return paths


def _feed(paths, run) -> None:
    """Write each landing file in turn and run the stream after each one."""
    for path, part in paths:
        pq.write_table(part, path)
        run()


def test_exam_stream_applies_versions_by_time_across_restarts(spark, sf_small, scratch):
    landing = os.path.join(scratch, "landing")
    # Newest versions arrive first, so older ones must not replace them later.
    paths = _land(os.path.join(sf_small, "exam_scores.parquet"), landing, "updated_at", 4, descending=True)
    target, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    models = read_table(spark, sf_small, "logistic_models")
    _feed(paths, lambda: streams.score_exam_stream(
        streams.table_stream(spark, landing), models, target, ckpt))
    stored = spark.read.parquet(target)
    assert stored.count() == stored.select("model_id", "exam_id").distinct().count()
    got = streams.scored_exams(spark, target)
    want = scoring.exam_batch_score(spark, sf_small, os.path.join(scratch, "batch"))
    cols = ["model_id", "exam_id", "probability", "prediction"]
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


def test_conn_stream_scores_each_connection_once_across_restarts(spark, sf_small, scratch):
    landing = os.path.join(scratch, "landing")
    # Later deliveries arrive first; repeated deliveries fall in different files.
    paths = _land(os.path.join(sf_small, "conn_records.parquet"), landing, "ingested_at", 3, descending=True)
    target, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    trees = streams.fo.collect_trees(read_table(spark, sf_small, "forest_nodes"), scoring.CONN_FOREST)
    dictionary = scoring.saved_dictionary(spark, sf_small, scoring.CONN_DICTIONARY)
    _feed(paths, lambda: streams.score_connection_stream(
        streams.table_stream(spark, landing), trees, dictionary, target, ckpt))
    got = spark.read.parquet(target)
    assert got.count() == got.select("conn_id").distinct().count()
    want = scoring.conn_batch_score(spark, sf_small, os.path.join(scratch, "batch"))
    cols = ["conn_id", "prediction", "class_name"]
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


def test_monitoring_streams_count_each_pair_once_across_restarts(spark, sf_small, scratch):
    landing = os.path.join(scratch, "landing")
    # Late rows (earliest scored_at) arrive last; repeated rows span files.
    paths = _land(os.path.join(sf_small, "conn_predictions.parquet"), landing, "scored_at", 3, descending=True)
    conf_t, conf_c = os.path.join(scratch, "conf"), os.path.join(scratch, "conf_ckpt")
    hour_t, hour_c = os.path.join(scratch, "hour"), os.path.join(scratch, "hour_ckpt")

    def run():
        streams.confusion_stream(streams.table_stream(spark, landing), conf_t, conf_c)
        streams.hourly_error_stream(streams.table_stream(spark, landing), hour_t, hour_c)

    _feed(paths, run)
    whole = streams.prediction_stream_confusion(spark, sf_small)
    got = streams.read_batches(spark, conf_t, streams.CONFUSION)
    assert rows_of_spark(got, whole.columns) == rows_of_spark(whole, whole.columns)
    whole_h = streams.prediction_stream_hourly_error(spark, sf_small)
    got_h = streams.read_batches(spark, hour_t, streams.HOURLY)
    assert rows_of_spark(got_h, whole_h.columns) == rows_of_spark(whole_h, whole_h.columns)


def test_late_attacks_join_incidents_across_restarts(spark, sf_small, scratch):
    landing = os.path.join(scratch, "landing")
    # By size, so that the attacks of one host arrive in several files and out of order.
    paths = _land(os.path.join(sf_small, "conn_records.parquet"), landing, "src_bytes", 3, descending=True)
    target, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    predicted = incidents.predicted_classes(spark, sf_small)
    _feed(paths, lambda: incident_stream.keep_incidents(
        streams.table_stream(spark, landing), predicted, target, ckpt, "1 day"))
    got = spark.read.parquet(f"{target}/incidents")
    want = incidents.attack_incidents_by_host(spark, sf_small, "1 day")
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_late_results_and_corrections_move_predictions_between_counts(spark, sf_small, scratch):
    # Newest versions first; predictions and results arrive in turn.
    landings = {name: os.path.join(scratch, name) for name in ("exam_predictions", "exam_scores")}
    cuts = [
        _land(os.path.join(sf_small, f"{name}.parquet"), landings[name], column, 3, descending=True)
        for name, column in (("exam_predictions", "scored_at"), ("exam_scores", "updated_at"))
    ]
    for path, part in [cuts[0][0], cuts[1][0]]:
        pq.write_table(part, path)
    target, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    later = [file for pair in zip(cuts[1][1:], cuts[0][1:]) for file in pair]
    _feed(later, lambda: exam_quality.keep_exam_quality(
        *[streams.table_stream(spark, landing) for landing in landings.values()], target, ckpt))
    got = streams.read_batches(spark, f"{target}/days", exam_quality.QUALITY)
    assert_same(got, duckdb_over(sf_small), exam_quality.EXAM_QUALITY_STREAM_SQL)


def test_replayed_batch_replaces_rows_once(spark, scratch):
    target = f"{scratch}/table"
    rows = lambda *r: spark.createDataFrame(r, "name string, n int")
    replace_by_key(rows(("a", 1), ("a", 2), ("b", 3)), target, "name", 0, buckets=2)
    for _ in range(2):
        replace_by_key(rows(("a", 4)), target, "name", 1, buckets=2)
    assert rows_of_spark(spark.read.parquet(target), ["name", "n"]) == [("a", 4), ("b", 3)]
