"""As-of join: for each event the version of its record that was valid then.

Versions and events are put in one order by key and time, and each event takes
the last version before it. Rows are dealt to tasks by ranges of that order,
not by key, so a record with very many versions or events is shared between
tasks. Where a range begins inside a record, it takes over the last version of
the ranges before it, read from a table with one row for each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsift.session import write_and_read


def as_of_join(
    events: DataFrame, versions: DataFrame, keys: list[str], event_time: str, version_time: str, name: str = "version"
) -> DataFrame:
    """Add to each event the struct ``name``: its key's latest version not after it.

    The struct holds all columns of ``versions`` but the keys, and is null
    where no version is that early. Versions equal in key and time must be
    copies. A null in a version stays null. Events with a null key or time have
    no version and are returned as well. Columns beginning with ``as_of_`` are
    used inside.
    """
    held = F.struct(*[c for c in versions.columns if c not in keys])
    event = F.struct(*[c for c in events.columns if c not in keys])
    known = versions.where(" and ".join(f"`{c}` is not null" for c in [*keys, version_time]))
    rows = known.select(
        *keys, F.col(version_time).alias("as_of_time"), F.lit(0).alias("as_of_event"),
        held.alias("as_of_version"), F.lit(None).cast(events.select(event).schema[0].dataType).alias("as_of_row"),
    ).union(
        events.select(
            *keys, F.col(event_time), F.lit(1), F.lit(None).cast(versions.select(held).schema[0].dataType), event
        )
    )
    order = ["as_of_time", "as_of_event"]
    dealt = write_and_read(
        rows.repartitionByRange(*keys, *order).withColumn("as_of_range", F.spark_partition_id()), "as_of_ranges"
    )

    key = F.struct(*keys)
    edges = dealt.groupBy("as_of_range").agg(F.min(key).alias("first_key"), F.max(key).alias("last_key"))
    # Only the last key of a range can go on in the next one.
    last_versions = (
        dealt.where("as_of_event = 0").join(F.broadcast(edges), "as_of_range").where(key == F.col("last_key"))
        .groupBy("as_of_range").agg(F.max_by("as_of_version", "as_of_time").alias("last_version"))
    )
    up_to_here = Window.partitionBy("last_key").orderBy("as_of_range")
    carried = (
        edges.join(last_versions, "as_of_range", "left")
        .withColumn("last_version", F.last("last_version", ignorenulls=True).over(up_to_here))
        .withColumn("before", F.lag(F.struct("last_key", "last_version")).over(Window.orderBy("as_of_range")))
        .where("before.last_key = first_key and before.last_version is not null")
        .select("as_of_range", "first_key", F.col("before.last_version").alias("carried"))
    )
    so_far = Window.partitionBy("as_of_range", *keys).orderBy(*order)
    return (
        dealt.withColumn("as_of_version", F.last("as_of_version", ignorenulls=True).over(so_far))
        .where("as_of_event = 1")
        .join(F.broadcast(carried), "as_of_range", "left")
        .withColumn(
            "as_of_version",
            F.when(F.col("as_of_row")[event_time].isNotNull(),
                   F.coalesce("as_of_version", F.when(key == F.col("first_key"), F.col("carried")))),
        )
        .select(*[c if c in keys else F.col("as_of_row")[c].alias(c) for c in events.columns],
                F.col("as_of_version").alias(name))
    )
