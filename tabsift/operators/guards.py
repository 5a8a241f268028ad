"""Non-null guards with quarantine or strict failure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_null_column(cols: Sequence[str]):
    """Name of the first column in ``cols`` that is null, else null."""
    expr = F.lit(None).cast("string")
    for c in reversed(list(cols)):
        expr = F.when(F.col(c).isNull(), F.lit(c)).otherwise(expr)
    return expr


def require_non_null(
    df: DataFrame, cols: Sequence[str], strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with no null in ``cols`` and rejected rows.

    Rejected rows carry ``null_column``, the first required column that is
    null. In strict mode a null fails the job instead, even when only a count
    is asked: the guard is a filter, which the optimizer cannot prune.
    """
    bad = first_null_column(cols)
    if strict:
        msg = F.concat(F.lit("required column is null: "), bad)
        good = df.where(F.when(bad.isNotNull(), F.raise_error(msg)).otherwise(F.lit(True)))
        return good, df.limit(0).withColumn("null_column", F.lit(None).cast("string"))
    good = df.where(bad.isNull())
    rejected = df.withColumn("null_column", bad).where(F.col("null_column").isNotNull())
    return good, rejected
