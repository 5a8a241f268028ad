"""Attack incidents: runs of attack connections from one source host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.sources.records import first_deliveries
from tabsift.sources.tables import read_table

NORMAL_CLASS = "normal."
LABEL_DICTIONARY = "conn-2026-05"
FOREST = "conn-rf-100t"


def attack_slots(attacks: DataFrame, longest_gap: str) -> DataFrame:
    """Attacks ``src_host, captured_at, class`` summed up by host and time slot.

    Attacks within one slot as long as ``longest_gap`` always belong together.
    """
    return attacks.groupBy("src_host", F.window("captured_at", longest_gap).alias("slot")).agg(
        F.min("captured_at").alias("first"),
        F.max("captured_at").alias("last"),
        F.count("*").alias("conns"),
        F.collect_set("class").alias("found"),
    )


def join_slots(slots: DataFrame, longest_gap: str) -> DataFrame:
    """Incidents of each ``src_host`` from its slots with attacks."""
    in_time = Window.partitionBy("src_host").orderBy("first")
    apart = F.col("first") > F.lag("last").over(in_time) + F.expr(f"INTERVAL {longest_gap}")
    return (
        slots.withColumn("starts", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("incident", F.sum("starts").over(in_time))
        .groupBy("src_host", "incident")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("conns").alias("n_conns"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("found")))).alias("classes"),
        )
        .drop("incident")
    )


def join_incidents(attacks: DataFrame, longest_gap: str = "1 hour") -> DataFrame:
    """Incidents of each ``src_host`` from rows ``src_host, captured_at, class``.

    Attacks at most ``longest_gap`` apart belong together. They are summed up by
    time slot first. A busy host then has one row for each slot with attacks,
    whatever its traffic, and only these rows are put in order.
    """
    return join_slots(attack_slots(attacks, longest_gap), longest_gap)


def predicted_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class name that the stored forest ``predicted`` for each ``conn_id``."""
    names = read_table(spark, tables_dir, "category_codes").where(
        (F.col("dictionary_id") == LABEL_DICTIONARY) & (F.col("col_name") == "label")
    )
    return (
        read_table(spark, tables_dir, "conn_predictions").where(F.col("model_id") == FOREST)
        .select("conn_id", F.col("prediction").alias("code")).distinct()
        .join(names.select("code", F.col("value").alias("predicted")), "code").select("conn_id", "predicted")
    )


def attack_incidents_by_host(spark: SparkSession, tables_dir: str, longest_gap: str = "1 hour") -> DataFrame:
    """Incidents of all attack connections.

    A connection without a label has the class that the stored forest
    predicted for it; without a prediction it is left out.
    """
    connections = first_deliveries(
        read_table(spark, tables_dir, "conn_records").select(
            "conn_id", "ingested_at", "captured_at", "src_host", "label"
        )
    )
    unlabelled = connections.where("label IS NULL").join(predicted_classes(spark, tables_dir), "conn_id")
    columns = ["src_host", "captured_at"]
    classified = connections.where("label IS NOT NULL").select(*columns, F.col("label").alias("class")).union(
        unlabelled.select(*columns, "predicted")
    )
    return join_incidents(classified.where(F.col("class") != NORMAL_CLASS), longest_gap)


ATTACK_INCIDENTS_BY_HOST_SQL = """
WITH connections AS (
  SELECT * FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingested_at) = 1
), predicted AS (
  SELECT DISTINCT conn_id, value
  FROM conn_predictions JOIN category_codes ON code = prediction
  WHERE model_id = 'conn-rf-100t' AND dictionary_id = 'conn-2026-05' AND col_name = 'label'
), attacks AS (
  SELECT src_host, captured_at, coalesce(label, value) AS class
  FROM connections LEFT JOIN predicted USING (conn_id)
  WHERE coalesce(label, value) <> 'normal.'
), marked AS (
  SELECT *, captured_at > lag(captured_at) OVER (PARTITION BY src_host ORDER BY captured_at)
            + INTERVAL 1 HOUR AS starts
  FROM attacks
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER
    (PARTITION BY src_host ORDER BY captured_at RANGE UNBOUNDED PRECEDING) AS incident
  FROM marked
)
SELECT src_host, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS n_conns,
       list_sort(list(DISTINCT class)) AS classes
FROM numbered GROUP BY src_host, incident
"""
