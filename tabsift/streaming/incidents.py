"""Attack incidents kept up to date while connections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.plans.incidents import NORMAL_CLASS, attack_slots, join_slots, predicted_classes
from tabsift.session import work_dir
from tabsift.streaming.jobs import run_until_caught_up, table_stream
from tabsift.streaming.keyed import replace_by_key

INCIDENT = ["src_host", "started_at", "ended_at", "n_conns", "classes"]


def keep_incidents(
    stream: DataFrame, predicted: DataFrame, target: str, checkpoint: str, longest_gap: str = "1 hour"
) -> None:
    """Update ``<target>/incidents`` with the attacks that arrive.

    The state holds the attacks of each host summed up by time slot, and the ids
    of connections seen: a repeated delivery changes nothing. For each host with
    new attacks its incidents are put together again from its slots, so a late
    attack may extend an incident, begin one, or join two. No watermark drops
    late rows.
    """
    attacks = (
        stream.select("conn_id", "src_host", "captured_at", "label").dropDuplicates(["conn_id"])
        .join(predicted, "conn_id", "left")
        .select("src_host", "captured_at", F.coalesce("label", "predicted").alias("class"))
        .where(F.col("class") != NORMAL_CLASS)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("slot", F.col("slot.start")).persist()
        hosts = changed.select("src_host").distinct()
        slots = f"{target}/slots"
        replace_by_key(
            changed.withColumn("host_slot", F.struct("src_host", "slot")), slots, "host_slot", batch_id
        )
        if not changed.isEmpty():
            of_hosts = batch.sparkSession.read.parquet(slots).join(hosts, "src_host", "left_semi")
            replace_by_key(join_slots(of_hosts, longest_gap).select(INCIDENT), f"{target}/incidents", "src_host", batch_id)
        changed.unpersist()

    run_until_caught_up(attack_slots(attacks, longest_gap), handle, checkpoint, output_mode="update")


def attack_incident_stream(
    spark: SparkSession, tables_dir: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Incidents of each source host, from a stream of connections.

    A connection without a label has the class that the stored forest predicted.
    """
    root = work_dir(spark, "attack_incident_stream")
    target = target or f"{root}/table"
    stream = table_stream(spark, f"{tables_dir.rstrip('/')}/conn_records.parquet")
    keep_incidents(stream, predicted_classes(spark, tables_dir), target, checkpoint or f"{root}/checkpoint")
    return spark.read.parquet(f"{target}/incidents").select(INCIDENT)
