"""Current-record tables, splits and training sets.

Exams: per ``exam_id`` the version with the latest ``updated_at``.
Connections: per ``conn_id`` the delivery with the lowest ``ingested_at``.
Splits are keyed md5 buckets (see ``tabsift.functions.buckets``): 'test' when
``bucket('test', id) < 1700`` (connections) or ``file_kind = 'test'``
(exams); otherwise 'train' when ``bucket('42', id) < 7000``, else
'validation'.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.functions.buckets import holdout_label
from tabsift.operators import encoding as enc
from tabsift.operators.guards import require_non_null as _require_non_null
from tabsift.schemas import CONN_CATEGORICAL, CONN_FEATURES, CONN_LABEL, DICTIONARY_COLUMNS, EXAM_FEATURES
from tabsift.session import path_exists, work_dir, write_and_read
from tabsift.sources.records import current_exams, first_deliveries, pick_version
from tabsift.sources.tables import read_table
from tabsift.streaming.keyed import replace_by_key

CONN_ORDER = ("ingested_at", "conn_id")


def conn_split(key: F.Column) -> F.Column:
    return holdout_label(key, seed="42", train_weight=0.7, test_seed="test", test_share=0.17)


def exam_split(key: F.Column, file_kind: F.Column) -> F.Column:
    return F.when(file_kind == "test", F.lit("test")).otherwise(holdout_label(key, seed="42", train_weight=0.7))


# ------------------------------------------------------------ upserts


def upsert_exams(updates: DataFrame, target: str) -> None:
    """Merge exam versions into ``target``, a table with one row for each exam.

    A row is the exam's latest version, with the times of all its versions in
    ``versions``. An older version therefore never replaces a newer one,
    whatever the arrival order, and the same rows again change nothing.
    """
    versions = updates.withColumn("versions", F.array("updated_at"))
    if path_exists(updates.sparkSession, target):
        stored = updates.sparkSession.read.parquet(target)
        known = stored.join(updates.select("exam_id").distinct(), "exam_id", "left_semi")
        versions = versions.union(known.select(versions.columns))
    times = versions.groupBy("exam_id").agg(F.array_distinct(F.flatten(F.collect_set("versions"))).alias("versions"))
    merged = current_exams(versions.drop("versions")).join(times, "exam_id")
    replace_by_key(merged, target, "exam_id", batch_id=uuid.uuid4().int >> 65)


def exam_scores_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge exam versions into a table with one current row per exam, and read it
    back with the number of versions."""
    target = target or work_dir(spark, "exam_scores_current")
    exams = read_table(spark, tables_dir, "exam_scores")
    upsert_exams(exams, target)
    if not path_exists(spark, target):  # no exam has arrived yet
        return current_exams(exams, count_as="n_versions")
    return spark.read.parquet(target).select(*exams.columns, F.size("versions").cast("long").alias("n_versions"))


def conn_records_dedup_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One row per connection (its first delivery), merged into a table by capture date.

    Only the capture dates in the input are read and written again. Their
    stored connections stay, and each row keeps the times of its deliveries,
    so a late delivery is counted once and a rerun changes nothing. The merged
    rows are written elsewhere first, because a table cannot be read while its
    partitions are replaced.
    """
    target = target or work_dir(spark, "conn_records_by_day")
    conn = read_table(spark, tables_dir, "conn_records")
    merged = (
        first_deliveries(conn)
        .join(conn.groupBy("conn_id").agg(F.collect_set("ingested_at").alias("delivered_at")), "conn_id")
        .withColumn("capture_date", F.to_date("captured_at"))
    )
    if path_exists(spark, target):
        merged = write_and_read(merged, "conn_deliveries")
        stored = spark.read.schema(merged.schema).parquet(target)
        same_days = stored.join(merged.select("capture_date").distinct(), "capture_date", "left_semi")
        both = merged.unionByName(same_days)
        times = both.select("conn_id", F.explode("delivered_at").alias("at")).groupBy("conn_id").agg(
            F.collect_set("at").alias("delivered_at")
        )
        first = first_deliveries(both.drop("delivered_at"))
        merged = write_and_read(first.join(times, "conn_id").select(merged.columns), "conn_merged")
    (
        merged.repartitionByRange("capture_date", "conn_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("capture_date")
        .parquet(target)
    )
    return spark.read.schema(merged.schema).parquet(target).select(
        *conn.columns, "capture_date", F.size("delivered_at").cast("long").alias("n_deliveries")
    )


# ------------------------------------------------------------ exam tables


def require_non_null(
    spark: SparkSession,
    tables_dir: str,
    required: tuple[str, ...] = ("score1", "score2", "result"),
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Current exams with no null in the required columns.

    The others are written to the folder ``quarantine`` with the name of a
    null column. In strict mode they fail the job instead.
    """
    exams = write_and_read(current_exams(read_table(spark, tables_dir, "exam_scores")), "current_exams")
    good, rejected = _require_non_null(exams, required, strict)
    if not strict:
        rejected.write.mode("overwrite").parquet(quarantine or work_dir(spark, "exam_quarantine"))
    return good


def assemble_features(
    spark: SparkSession, tables_dir: str, features: tuple[str, ...] = tuple(EXAM_FEATURES)
) -> DataFrame:
    """Per current exam with complete features, their values in order as an array."""
    cur = current_exams(read_table(spark, tables_dir, "exam_scores"))
    ok = F.lit(True)
    for c in features:
        ok = ok & F.col(c).isNotNull()
    return cur.where(ok).select(
        "exam_id", F.array(*[F.col(c).cast("double") for c in features]).alias("features")
    )


def exam_examples(exam_scores: DataFrame) -> DataFrame:
    """Current labelled exams with complete scores and their split."""
    cur = current_exams(exam_scores)
    return cur.where(
        F.col("score1").isNotNull() & F.col("score2").isNotNull() & F.col("result").isNotNull()
    ).withColumn("split", exam_split(F.col("exam_id"), F.col("file_kind")))


def exam_training_set_build(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the exam training table partitioned by split and read it back."""
    target = target or work_dir(spark, "exam_training_set")
    ex = exam_examples(read_table(spark, tables_dir, "exam_scores")).select(
        "exam_id",
        "split",
        F.array(*[F.col(c) for c in EXAM_FEATURES]).alias("features"),
        F.col("result").cast("double").alias("label"),
    )
    ex.write.mode("overwrite").partitionBy("split").parquet(target)
    return spark.read.parquet(target).select("exam_id", "split", "features", "label")


# ------------------------------------------------------------ connections


def holdout_split(
    spark: SparkSession, tables_dir: str, weights: tuple[float, float] = (0.7, 0.3), seed: str = "42"
) -> DataFrame:
    """Train/validation part of every distinct conn_id, from its keyed bucket."""
    ids = read_table(spark, tables_dir, "conn_records").select("conn_id").distinct()
    share = weights[0] / (weights[0] + weights[1])
    return ids.select("conn_id", holdout_label(F.col("conn_id"), seed=seed, train_weight=share).alias("split"))


def example_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct connections per split, labelled or not."""
    ids = read_table(spark, tables_dir, "conn_records").select("conn_id").distinct()
    return ids.groupBy(conn_split(F.col("conn_id")).alias("split")).agg(F.count("*").alias("n"))


def class_balance_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections per class and split, with the class's share of the split."""
    first = first_deliveries(read_table(spark, tables_dir, "conn_records")).where(F.col("label").isNotNull())
    counts = first.groupBy(conn_split(F.col("conn_id")).alias("split"), "label").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("split"))
    return counts.select("split", "label", "n", (F.col("n") / total).alias("share"))


def complete_connections(conn_records: DataFrame) -> DataFrame:
    """First deliveries with a label and all 41 features, with their split."""
    first = first_deliveries(conn_records)
    ok = F.col(CONN_LABEL).isNotNull()
    for c in CONN_FEATURES:
        ok = ok & F.col(c).isNotNull()
    return first.where(ok).withColumn("split", conn_split(F.col("conn_id")))


def connection_dictionaries(examples: DataFrame) -> DataFrame:
    """Codes by first appearance over non-test rows, then test-only values next."""
    train_side = examples.where(F.col("split") != "test")
    test_side = examples.where(F.col("split") == "test")
    base = enc.fit_dictionary(train_side, DICTIONARY_COLUMNS, CONN_ORDER)
    return enc.extend_dictionary(base, test_side, DICTIONARY_COLUMNS, CONN_ORDER)


def encoded_connections(examples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``conn_id, split, features (41, codes in slots 1-3), label (code)``."""
    coded = enc.encode(examples, dictionary, DICTIONARY_COLUMNS, suffix="_code")
    feats = [F.col(f"{c}_code") if c in CONN_CATEGORICAL else F.col(c).cast("double") for c in CONN_FEATURES]
    return coded.select(
        "conn_id", "split", F.array(*feats).alias("features"), F.col("label_code").alias("label")
    )


def conn_training_set_build(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the encoded connection training table, its four dictionaries and
    the trainer declarations (slot arities and class count); read the table back."""
    target = target or work_dir(spark, "conn_training_set")
    examples = write_and_read(complete_connections(read_table(spark, tables_dir, "conn_records")), "conn_examples")
    dictionary = connection_dictionaries(examples)
    dictionary.write.mode("overwrite").parquet(f"{target}/dictionaries")
    dictionary = spark.read.parquet(f"{target}/dictionaries")
    slots = {c: i for i, c in enumerate(CONN_FEATURES)}
    declarations = enc.arities(dictionary).select(
        "col_name",
        F.when(F.col("col_name") == CONN_LABEL, F.lit(None).cast("int"))
        .otherwise(
            F.element_at(
                F.create_map(*[x for c in CONN_CATEGORICAL for x in (F.lit(c), F.lit(slots[c]))]),
                F.col("col_name"),
            )
        )
        .alias("slot"),
        "arity",
    )
    declarations.write.mode("overwrite").parquet(f"{target}/declarations")
    encoded_connections(examples, dictionary).write.mode("overwrite").parquet(f"{target}/examples")
    return spark.read.parquet(f"{target}/examples")


__all__ = [
    "assemble_features",
    "class_balance_by_split",
    "conn_records_dedup_load",
    "conn_training_set_build",
    "example_count",
    "exam_scores_upsert",
    "exam_training_set_build",
    "holdout_split",
    "pick_version",
    "require_non_null",
]


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and capture day: connections, late first deliveries and re-deliveries.

    A connection is late when its first delivery arrived an hour or more
    after capture; ``max_late_hours`` is the longest such wait. The figures
    size streaming state and show which sensors deliver late. Sensors are
    skewed, so the per-day counts are partial aggregates before the shuffle.
    """
    first = first_deliveries(
        read_table(spark, tables_dir, "conn_records").select("conn_id", "captured_at", "ingested_at", "sensor"),
        count_as="n_deliveries",
    )
    # Differences of clock times without a zone: no clock change can move them.
    wait = F.col("ingested_at") - F.col("captured_at")
    late = wait >= F.expr("INTERVAL '1' HOUR")
    longest = F.max(F.when(late, wait))
    hours = (
        24 * F.date_part(F.lit("DAY"), longest) + F.date_part(F.lit("HOUR"), longest)
        + (60 * F.date_part(F.lit("MINUTE"), longest) + F.date_part(F.lit("SECOND"), longest).cast("double")) / 3600
    )
    return first.groupBy("sensor", F.to_date("captured_at").alias("capture_date")).agg(
        F.count("*").alias("n_connections"),
        F.count_if(late).alias("n_late"),
        F.count_if(F.col("n_deliveries") > 1).alias("n_redelivered"),
        F.coalesce(hours, F.lit(0.0)).alias("max_late_hours"),
    )


# ------------------------------------------------------------- SQL statements
#
# The same results stated in plain SQL over the input tables (registered as
# views under their names), used by the tests to check the jobs above.


def bucket_sql(seed: str, key: str) -> str:
    """SQL for bucket 0..9999 of integer column ``key`` under ``seed``."""
    return f"(CAST('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8) AS UBIGINT) % 10000)"


CONN_SPLIT_SQL = (
    f"CASE WHEN {bucket_sql('test', 'conn_id')} < 1700 THEN 'test' "
    f"WHEN {bucket_sql('42', 'conn_id')} < 7000 THEN 'train' ELSE 'validation' END"
)

EXAM_SCORES_UPSERT_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY exam_id ORDER BY updated_at DESC) AS k,
         count(DISTINCT updated_at) OVER (PARTITION BY exam_id) AS n_versions
  FROM exam_scores) WHERE k = 1
"""

CONN_RECORDS_DEDUP_LOAD_SQL = """
SELECT * EXCLUDE (k), CAST(captured_at AS DATE) AS capture_date FROM (
  SELECT *, row_number() OVER (PARTITION BY conn_id ORDER BY ingested_at) AS k,
         count(DISTINCT ingested_at) OVER (PARTITION BY conn_id) AS n_deliveries
  FROM conn_records) WHERE k = 1
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT conn_id, CASE WHEN {bucket_sql('42', 'conn_id')} < 7000 THEN 'train' ELSE 'validation' END AS split
FROM (SELECT DISTINCT conn_id FROM conn_records)
"""

EXAMPLE_COUNT_SQL = f"""
SELECT split, count(*) AS n FROM (SELECT DISTINCT conn_id, {CONN_SPLIT_SQL} AS split FROM conn_records)
GROUP BY split
"""

CLASS_BALANCE_BY_SPLIT_SQL = f"""
WITH first AS (
  SELECT conn_id, label FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingested_at) = 1),
c AS (SELECT {CONN_SPLIT_SQL} AS split, label, count(*) AS n FROM first WHERE label IS NOT NULL GROUP BY ALL)
SELECT split, label, n, n / sum(n) OVER (PARTITION BY split) AS share FROM c
"""

_CURRENT_EXAMS_SQL = """
    SELECT * FROM exam_scores
    QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY updated_at DESC) = 1"""

REQUIRE_NON_NULL_SQL = f"""
SELECT * FROM ({_CURRENT_EXAMS_SQL})
WHERE score1 IS NOT NULL AND score2 IS NOT NULL AND result IS NOT NULL
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT exam_id, [score1, score2] AS features FROM ({_CURRENT_EXAMS_SQL})
WHERE score1 IS NOT NULL AND score2 IS NOT NULL
"""

EXAM_TRAINING_SET_BUILD_SQL = f"""
SELECT exam_id,
       CASE WHEN file_kind = 'test' THEN 'test'
            WHEN {bucket_sql('42', 'exam_id')} < 7000 THEN 'train' ELSE 'validation' END AS split,
       [score1, score2] AS features, CAST(result AS DOUBLE) AS label
FROM ({_CURRENT_EXAMS_SQL})
WHERE score1 IS NOT NULL AND score2 IS NOT NULL AND result IS NOT NULL
"""


def _conn_training_set_sql() -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in CONN_FEATURES)
    features = ", ".join(f"{c[:2]}.code" if c in CONN_CATEGORICAL else f"k.{c}" for c in CONN_FEATURES)
    joins = "\n".join(
        f"JOIN d {c[:2]} ON {c[:2]}.col_name = '{c}' AND {c[:2]}.value = k.{c}" for c in CONN_CATEGORICAL
    )
    return f"""
WITH first AS (
  SELECT * FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingested_at) = 1),
k AS (SELECT *, {CONN_SPLIT_SQL} AS split FROM first WHERE label IS NOT NULL AND {complete}),
v AS (SELECT conn_id, split, ingested_at, col_name, value FROM k
      UNPIVOT (value FOR col_name IN (protocol_type, service, flag, label))),
d AS (SELECT col_name, value,
             CAST(row_number() OVER (PARTITION BY col_name
                                     ORDER BY min((split = 'test', ingested_at, conn_id))) - 1 AS DOUBLE) AS code
      FROM v GROUP BY col_name, value)
SELECT k.conn_id, k.split, [{features}] AS features, lb.code AS label
FROM k
{joins}
JOIN d lb ON lb.col_name = 'label' AND lb.value = k.label
"""


CONN_TRAINING_SET_BUILD_SQL = _conn_training_set_sql()

LATE_DELIVERY_REPORT_SQL = """
WITH f AS (
  SELECT conn_id, captured_at, ingested_at, sensor,
         count(DISTINCT ingested_at) OVER (PARTITION BY conn_id) AS n_deliveries
  FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingested_at) = 1),
w AS (SELECT *, (epoch_us(ingested_at) - epoch_us(captured_at)) / 3.6e9 AS wait FROM f)
SELECT sensor, CAST(captured_at AS DATE) AS capture_date, count(*) AS n_connections,
       count(*) FILTER (WHERE wait >= 1) AS n_late,
       count(*) FILTER (WHERE n_deliveries > 1) AS n_redelivered,
       coalesce(max(wait) FILTER (WHERE wait >= 1), 0.0) AS max_late_hours
FROM w GROUP BY ALL
"""
