"""Stored tables that a stream changes in place, by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.session import path_exists

BUCKETS = 64


def replace_by_key(changes: DataFrame, target: str, key: str, batch_id: int, buckets: int = BUCKETS) -> None:
    """Put ``changes`` in place of all stored rows that have one of their keys.

    The table is stored in hash buckets of the key, and only buckets with
    changes are written again. They are first written to ``<target>-staged``. If
    a run stops while they replace the old ones, the batch is replayed from
    there, so it neither loses rows nor counts any twice. ``batch_id`` must
    therefore only repeat in a replay: a table belongs to one stream checkpoint.
    """
    spark = changes.sparkSession
    changes = changes.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    staged = f"{target}-staged"
    complete = path_exists(spark, f"{staged}/_SUCCESS")
    last = spark.read.parquet(staged).select("batch").first() if complete else None
    if last is None or last["batch"] != batch_id:
        changes = changes.persist()
        touched = [row["bucket"] for row in changes.select("bucket").distinct().collect()]
        if not touched:
            changes.unpersist()
            return
        merged = changes
        if path_exists(spark, target):
            stored = spark.read.schema(changes.schema).parquet(target).where(F.col("bucket").isin(touched))
            merged = stored.join(changes.select(key).distinct(), key, "left_anti").select(changes.columns).union(changes)
        # Rows of a bucket are brought together, so that it is stored in few files, but a large one is split.
        merged.hint("rebalance", "bucket").withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(staged)
        changes.unpersist()
    (
        spark.read.parquet(staged).drop("batch").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(target)
    )
