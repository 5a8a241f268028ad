"""Slices of a table on which predictions fail more often than elsewhere.

A slice holds the rows that have given values in some columns. Only values
that are frequent by themselves can be part of a frequent slice, so all others
are struck out first. What remains are few different patterns, however many
rows there are, and only these are split into their combinations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONDITIONS = "array<struct<col_name:string,value:string>>"


def _chosen(conditions: str, first: int, beyond: int) -> Column:
    """Selections of the conditions, numbered by which they hold.

    Starts at ``first`` (0: the empty one) and ends ``beyond`` short of all.
    """
    return F.expr(
        f"transform(sequence({first}, cast(pow(2, size({conditions})) as int) - 1 - {beyond}), "
        f"m -> filter({conditions}, (c, i) -> getbit(m, i) = 1))"
    )


def frequent_slices(
    judged: DataFrame, columns: list[str], by: str = "model_id", least_percent: int = 1
) -> DataFrame:
    """Rows and wrong rows of every slice with enough of its group's rows.

    ``judged`` has ``by``, the text ``columns`` and the boolean ``wrong``. Null
    is a value like any other. The slice without conditions, which holds the
    whole group, is returned too. A group has at most ``100 / least_percent``
    slices for each combination of columns, so the result is small.
    """
    counts = [F.sum("n").alias("n"), F.sum("wrong").alias("wrong")]
    patterns = judged.groupBy(by, *columns).agg(
        F.count("*").alias("n"), F.count_if("wrong").alias("wrong")
    )
    totals = patterns.groupBy(by).agg(*counts)
    enough = F.col("n") * 100 >= F.col("total") * least_percent
    sizes = F.broadcast(totals.select(by, F.col("n").alias("total")))
    each = F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(c).alias("value")) for c in sorted(columns)])
    frequent = (
        patterns.select(by, "n", F.explode(each).alias("condition")).groupBy(by, "condition")
        .agg(F.sum("n").alias("n")).join(sizes, by).where(enough)
        .groupBy(by).agg(F.collect_set("condition").alias("frequent"))
    )
    slices = (
        patterns.join(F.broadcast(frequent), by)
        .select(by, "n", "wrong", F.array_intersect(each, "frequent").alias("known"))
        .groupBy(by, "known").agg(*counts)
        .where("size(known) > 0")
        .select(by, "n", "wrong", F.explode(_chosen("known", 1, 0)).alias("conditions"))
        .groupBy(by, "conditions").agg(*counts)
        .join(sizes, by).where(enough).drop("total")
    )
    none = F.array().cast(CONDITIONS)
    return slices.select(by, F.col("conditions").cast(CONDITIONS).alias("conditions"), "n", "wrong").union(
        totals.select(by, none, "n", "wrong")
    )


def weak_slices(slices: DataFrame, by: str = "model_id", times: tuple[int, int] = (3, 2)) -> DataFrame:
    """Slices whose error rate stands out from every slice that they are part of.

    ``times`` is the least factor between the rates, as a fraction. Rates are
    compared as products of whole numbers, without rounding.
    """
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    wider = slices.select(
        by, F.col("conditions").alias("wider"), F.col("n").alias("wider_n"), F.col("wrong").alias("wider_wrong")
    )
    over, under = times
    stands_out = whole("wrong") * whole("wider_n") * under >= whole("wider_wrong") * whole("n") * over
    return (
        slices.where("size(conditions) > 0 and wrong > 0")
        .select("*", F.explode(_chosen("conditions", 0, 1)).alias("wider"))
        .join(wider, [by, "wider"])
        .groupBy(by, "conditions", "n", "wrong").agg(F.bool_and(stands_out).alias("stands_out"))
        .where("stands_out").drop("stands_out")
        .withColumn("error_rate", F.col("wrong") / F.col("n"))
    )
