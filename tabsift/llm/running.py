"""Running sums over rows that are too many for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsift.session import write_and_read


def running_sums(rows: DataFrame, group: list[str], order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add to each row the sums over the rows of its group up to and with it.

    ``sums`` names the new columns and gives what each adds up. Rows are dealt
    by ranges of ``group`` and ``order``, so a group of any size is spread over
    tasks, as long as its rows differ in ``order``. Each range adds up its own
    rows, and what the earlier ranges of a group hold is added from a table
    with one row for each range and group. Rows equal in ``order`` lie in one
    range and are taken in any order.

    The columns ``range_`` and ``before_`` followed by a name are used inside.
    """
    dealt = write_and_read(
        rows.withColumns(sums).repartitionByRange(*group, *order)
        .withColumn("range_", F.spark_partition_id()),
        "ranges",
    )
    earlier = Window.partitionBy(*group).orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(*group, "range_").agg(*[F.sum(name).alias(name) for name in sums])
        .select(
            *[F.col(name).alias(f"of_{name}") for name in group], F.col("range_").alias("of_range"),
            *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"before_{name}") for name in sums],
        )
        .where(" or ".join(f"before_{name} <> 0" for name in sums))
    )
    within = (
        Window.partitionBy("range_", *group).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same = [dealt[name].eqNullSafe(F.col(f"of_{name}")) for name in group]
    return (
        dealt.withColumns({name: F.sum(name).over(within) for name in sums})
        .join(offsets, [F.col("range_") == F.col("of_range"), *same], "left")
        .select(
            *rows.columns,
            *[(F.col(name) + F.coalesce(f"before_{name}", F.lit(0))).alias(name) for name in sums],
        )
    )
