"""Current versions of repeatedly delivered records.

Exams get corrections (later ``updated_at`` wins); connections get
re-delivered (the earliest ``ingested_at`` wins). Both reductions are one
aggregation by key whose partial step runs map-side, so copies and stale
versions are dropped before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAM_KEY = "exam_id"
EXAM_VERSION = "updated_at"
CONN_KEY = "conn_id"
CONN_DELIVERY = "ingested_at"


def pick_version(
    df: DataFrame,
    key: str,
    order_col: str,
    latest: bool,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the largest (or smallest) ``order_col``.

    Rows equal in ``(key, order_col)`` must be copies, so any of them may be
    kept. One aggregation by ``key`` keeps the whole row as a struct through
    ``max_by``/``min_by``; its partial step runs before the shuffle, so each
    task sends at most one row per key, however many copies or versions a
    hot key has. With ``count_as`` the number of distinct ``order_col`` values
    of the key is added under that name.
    """
    cols = df.columns
    others = [c for c in cols if c != key]
    pick = F.max_by if latest else F.min_by
    aggs = [pick(F.struct(*others), F.col(order_col)).alias("_row")]
    if count_as:
        aggs.append(F.count_distinct(order_col).alias(count_as))
    picked = df.groupBy(key).agg(*aggs)
    return picked.select(
        *[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in cols],
        *([count_as] if count_as else []),
    )


def current_exams(exam_scores: DataFrame, count_as: str | None = None) -> DataFrame:
    """Per exam_id the version with the latest updated_at."""
    return pick_version(exam_scores, EXAM_KEY, EXAM_VERSION, latest=True, count_as=count_as)


def first_deliveries(conn_records: DataFrame, count_as: str | None = None) -> DataFrame:
    """Per conn_id the delivery with the lowest ingested_at."""
    return pick_version(conn_records, CONN_KEY, CONN_DELIVERY, latest=False, count_as=count_as)


def distinct_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct rows over ``cols``; used where rows equal in a key are copies."""
    return df.select(*cols).distinct()
