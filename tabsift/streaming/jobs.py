"""Structured Streaming versions of scoring, ingest and monitoring jobs.

Every job reads its input with ``spark.readStream`` and keeps its progress and
operator state (deduplication keys, latest versions, running counts) in a
checkpoint folder, so a stopped job restarts where it left off.

Three output shapes:

* append tables (ingested lines): each micro-batch is written to its own folder
  ``<target>/batch_id=<n>`` in overwrite mode. A batch that is replayed after a
  failure has the same id and the same rows, so it replaces its own folder and
  nothing is lost or written twice;
* keyed tables (scored connections, current exam scores): each batch replaces
  the stored rows of the keys that it changed;
* small result tables (running counts): each batch writes them anew.

The registered jobs read a table folder as a file stream and run with
``trigger(availableNow=True)``: they process everything present, then stop.
Pointed at a landing folder that keeps receiving files, the same code runs
as a continuous job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabsift.operators import forest as fo
from tabsift.operators import logistic as lo
from tabsift.operators import parse
from tabsift.plans.dictionaries import saved_dictionary
from tabsift.plans.ingest import CONN_COLUMNS
from tabsift.plans.scoring import CONN_DICTIONARY, CONN_FOREST, MODEL_COLUMNS, score_connections
from tabsift.schemas import CONN_FEATURES, EXAM_FEATURES
from tabsift.session import is_directory, path_exists, work_dir
from tabsift.functions.text import strip_trailing_cr
from tabsift.sources.tables import read_table
from tabsift.streaming.keyed import replace_by_key

BATCH = "batch_id"


# ------------------------------------------------------------- plumbing


def table_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the Parquet files at ``path``, under their own schema.

    ``path`` is a folder of Parquet files (new files become new input) or a
    single file, which is streamed as the only match of its folder. A batch
    takes all files that have arrived, or ``files_per_batch`` at most.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_directory(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        reader, path = reader.option("pathGlobFilter", name), folder
    return reader.parquet(path)


def write_batch(df: DataFrame, batch_id: int, target: str) -> None:
    """Write one micro-batch to its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{target}/{BATCH}={batch_id}")


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Run ``handle`` on every micro-batch of ``stream`` until the input is used up."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, target: str, ddl: str) -> DataFrame:
    """All rows of a table that a stream keeps (columns as in ``ddl``), without the batch id."""
    schema = StructType.fromDDL(ddl)
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(target).select(*schema.fieldNames())


# ------------------------------------------------------------- scoring


def score_connection_stream(stream: DataFrame, trees, dictionary: DataFrame, target: str,
                            checkpoint: str) -> None:
    """Keep each connection's score, from its delivery with the lowest ``ingested_at``.

    The state store keeps that delivery for each connection. When an earlier
    one arrives later, its score replaces the stored one.
    Scoring is the batch forest vote, run inside each micro-batch.
    """
    firsts = (
        stream.groupBy("conn_id")
        .agg(F.min(F.struct("ingested_at", *CONN_FEATURES)).alias("v"))
        .select("conn_id", *[F.col(f"v.{c}").alias(c) for c in CONN_FEATURES])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = score_connections(batch, trees, dictionary).select("conn_id", "prediction", "class_name")
        replace_by_key(scored, target, "conn_id", batch_id)

    run_until_caught_up(firsts, handle, checkpoint, output_mode="update")


SCORED_CONN = "conn_id bigint, prediction double, class_name string"


def conn_stream_score(spark: SparkSession, tables_dir: str, target: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Connections scored by the saved 12-tree forest as they arrive."""
    root = work_dir(spark, "conn_stream_score")
    target = target or f"{root}/table"
    checkpoint = checkpoint or f"{root}/checkpoint"
    trees = fo.collect_trees(read_table(spark, tables_dir, "forest_nodes"), CONN_FOREST)
    dictionary = saved_dictionary(spark, tables_dir, CONN_DICTIONARY)
    stream = table_stream(spark, f"{tables_dir.rstrip('/')}/conn_records.parquet")
    score_connection_stream(stream, trees, dictionary, target, checkpoint)
    return read_batches(spark, target, SCORED_CONN)


SCORED_EXAM = "model_id string, exam_id bigint, probability double, prediction double"


def score_exam_stream(stream: DataFrame, models: DataFrame, target: str, checkpoint: str) -> None:
    """Keep ``(model_id, exam_id)`` scores of the newest version of each exam.

    A streaming aggregate keeps per exam the version with the latest
    ``updated_at`` (a struct maximum: ``updated_at`` first, so versions are
    ordered by it whatever their arrival order). In update mode each batch
    sees the exams whose newest version changed; they are scored under every
    model, in place of their stored rows. An exam whose newest version lacks a
    score keeps rows without a prediction, which :func:`scored_exams` leaves out.
    """
    rows = lo.collect_models(models.select(*MODEL_COLUMNS))
    newest = (
        stream.groupBy("exam_id")
        .agg(F.max(F.struct("updated_at", *EXAM_FEATURES)).alias("v"))
        .select("exam_id", "v.updated_at", *[F.col(f"v.{c}").alias(c) for c in EXAM_FEATURES])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        complete = F.col("score1").isNotNull() & F.col("score2").isNotNull()
        scored = lo.score_with_models(batch.where(complete), rows, "exam_id")
        model_ids = F.array(*[F.lit(r["model_id"]) for r in rows])
        gone = (
            batch.where(~complete)
            .select(F.explode(model_ids).alias("model_id"), "exam_id")
            .select(
                "model_id", "exam_id",
                F.lit(None).cast("double").alias("probability"),
                F.lit(None).cast("double").alias("prediction"),
            )
        )
        replace_by_key(scored.unionByName(gone), target, "exam_id", batch_id)

    run_until_caught_up(newest, handle, checkpoint, output_mode="update")


def scored_exams(spark: SparkSession, target: str) -> DataFrame:
    """The current scores in a table that :func:`score_exam_stream` keeps."""
    return read_batches(spark, target, SCORED_EXAM).where("prediction is not null")


def exam_stream_score(spark: SparkSession, tables_dir: str, target: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Current exam scores under every saved logistic model, kept up to date."""
    root = work_dir(spark, "exam_stream_score")
    target = target or f"{root}/table"
    checkpoint = checkpoint or f"{root}/checkpoint"
    models = read_table(spark, tables_dir, "logistic_models")
    stream = table_stream(spark, f"{tables_dir.rstrip('/')}/exam_scores.parquet")
    score_exam_stream(stream, models, target, checkpoint)
    return scored_exams(spark, target)


# ------------------------------------------------------------- ingest


def ingest_conn_line_stream(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Check and type connection lines as they arrive.

    Repeated lines (equal ``file_name, line_no``) are dropped by the state
    store. A file's header is its lowest-numbered line, which may arrive in a
    later batch than other lines of the file, so each batch records the first
    line it saw per file under ``firsts/`` and keeps the raw text of every
    record; the header rule is applied when the table is read.
    """
    lines = stream.select(
        "file_name", "line_no", strip_trailing_cr(F.col("line")).alias("value")
    ).dropDuplicates(["file_name", "line_no"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        first = batch.groupBy("file_name").agg(F.min_by("value", "line_no").alias("header"),
                                                F.min("line_no").alias("line_no"))
        write_batch(first, batch_id, f"{target}/firsts")
        checked = parse.conn_line_checks(batch).persist()
        write_batch(parse.valid_records(checked).select(*CONN_COLUMNS, "value"), batch_id, f"{target}/records")
        write_batch(parse.rejected_lines(checked), batch_id, f"{target}/quarantine")
        checked.unpersist()
        batch.unpersist()

    run_until_caught_up(lines, handle, checkpoint)


def _not_header(spark: SparkSession, target: str, part: str) -> DataFrame:
    rows = spark.read.parquet(f"{target}/{part}")
    firsts = spark.read.parquet(f"{target}/firsts")
    w = Window.partitionBy("file_name").orderBy("line_no")
    headers = (
        firsts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
        .select("file_name", "header")
    )
    return (
        rows.join(headers, "file_name", "left")
        .where(F.col("header").isNull() | (F.col("value") != F.col("header")))
        .drop("header", BATCH)
    )


def ingested_lines(spark: SparkSession, target: str) -> DataFrame:
    """Typed records of a line-ingest table, without lines equal to their file's header."""
    return _not_header(spark, target, "records").select(*CONN_COLUMNS)


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    """Rejected lines of a line-ingest table, without lines equal to their file's header."""
    return _not_header(spark, target, "quarantine").drop("value")


def conn_lines_stream_ingest(spark: SparkSession, tables_dir: str, target: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Typed connection records ingested from a stream of raw lines."""
    root = work_dir(spark, "conn_lines_stream")
    target = target or f"{root}/table"
    checkpoint = checkpoint or f"{root}/checkpoint"
    stream = table_stream(spark, f"{tables_dir.rstrip('/')}/conn_lines.parquet")
    ingest_conn_line_stream(stream, target, checkpoint)
    return ingested_lines(spark, target)


# ------------------------------------------------------------- monitoring


def _labelled_pairs(stream: DataFrame) -> DataFrame:
    """Labelled prediction rows, each (model_id, conn_id) once across batches."""
    return (
        stream.where(F.col("label").isNotNull())
        .select("model_id", "conn_id", "label", "prediction", "scored_at")
        .dropDuplicates(["model_id", "conn_id"])
    )


def _keep_counts(result: DataFrame, target: str, checkpoint: str) -> None:
    """Replace the small result table at each batch; a replayed batch writes the same."""
    run_until_caught_up(
        result, lambda batch, _: batch.write.mode("overwrite").parquet(target), checkpoint, output_mode="complete"
    )


CONFUSION = "model_id string, label double, prediction double, n bigint"


def confusion_stream(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Running (label, prediction) counts per model; each batch renews the table."""
    counts = (
        _labelled_pairs(stream)
        .groupBy("model_id", "label", "prediction")
        .agg(F.count("*").alias("n"))
    )
    _keep_counts(counts, target, checkpoint)


def prediction_stream_confusion(spark: SparkSession, tables_dir: str, target: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Running confusion counts of multiclass model outputs."""
    root = work_dir(spark, "prediction_stream_confusion")
    target = target or f"{root}/table"
    checkpoint = checkpoint or f"{root}/checkpoint"
    confusion_stream(table_stream(spark, f"{tables_dir.rstrip('/')}/conn_predictions.parquet"),
                     target, checkpoint)
    return read_batches(spark, target, CONFUSION)


HOURLY = "model_id string, window_start timestamp_ntz, n bigint, wrong bigint, error_rate double"


def hourly_error_stream(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Error counts per model and clock hour of ``scored_at``.

    No watermark: a late row still updates its hour. The aggregate state is
    one row per model and hour, so it stays small; the deduplication state
    holds the (model_id, conn_id) keys seen.
    """
    hourly = (
        _labelled_pairs(stream)
        .groupBy("model_id", F.window("scored_at", "1 hour").alias("w"))
        .agg(
            F.count("*").alias("n"),
            F.sum((F.col("prediction") != F.col("label")).cast("long")).alias("wrong"),
        )
        .select(
            "model_id", F.col("w.start").alias("window_start"), "n", "wrong",
            (F.col("wrong") / F.col("n")).alias("error_rate"),
        )
    )
    _keep_counts(hourly, target, checkpoint)


def prediction_stream_hourly_error(spark: SparkSession, tables_dir: str, target: str | None = None,
                                   checkpoint: str | None = None) -> DataFrame:
    """Error rate per multiclass model and hour of scoring time, late rows included."""
    root = work_dir(spark, "prediction_stream_hourly")
    target = target or f"{root}/table"
    checkpoint = checkpoint or f"{root}/checkpoint"
    hourly_error_stream(table_stream(spark, f"{tables_dir.rstrip('/')}/conn_predictions.parquet"),
                        target, checkpoint)
    return read_batches(spark, target, HOURLY)


# ------------------------------------------------------------- SQL statements
#
# The final results of the monitoring streams stated in plain SQL over the
# whole input table, used by the tests to check the streams.

_STREAM_PAIRS = """
    SELECT DISTINCT model_id, conn_id, prediction, label, scored_at
    FROM conn_predictions WHERE label IS NOT NULL"""

PREDICTION_STREAM_CONFUSION_SQL = f"""
SELECT model_id, label, prediction, count(*) AS n FROM ({_STREAM_PAIRS}) GROUP BY ALL
"""

PREDICTION_STREAM_HOURLY_ERROR_SQL = f"""
SELECT model_id, date_trunc('hour', scored_at) AS window_start, count(*) AS n,
       count(*) FILTER (WHERE prediction <> label) AS wrong,
       count(*) FILTER (WHERE prediction <> label) / count(*) AS error_rate
FROM ({_STREAM_PAIRS}) GROUP BY ALL
"""
