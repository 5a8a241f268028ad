"""First-seen category dictionaries as tables.

A dictionary is a DataFrame ``col_name, value, code``: per column, each
distinct non-null value gets code 0, 1, 2... in the order of its first
appearance under an explicit order (for example ``ingested_at, conn_id``).
Because the order comes from data columns, codes never depend on
partitioning, and no shared in-process map is needed.

Work is one stacked aggregate per value (map-side combined, so a hot value
costs nothing extra) and a ranking over the distinct values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsift.functions.times import time_then_id

UNKNOWN_CODE = -1.0


def first_seen(df: DataFrame, cols: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """``col_name, value, first``: each distinct non-null value and its place.

    ``order_by`` names a time and an id; ``first`` packs those of the value's
    first row into one number. Its minimum is taken by a hash aggregation whose
    partial step runs map-side, so a value held by most rows sends one row per
    task and nothing is sorted.
    """
    time, key = order_by
    stacked = df.select(
        time_then_id(F.col(time), F.col(key)).alias("_order"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("col_name"), F.col(c).cast("string").alias("value"))
                    for c in cols
                ]
            )
        ).alias("_e"),
    ).select("_e.col_name", "_e.value", "_order").where(F.col("value").isNotNull())
    return stacked.groupBy("col_name", "value").agg(F.min("_order").alias("first"))


def fit_dictionary(df: DataFrame, cols: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Codes 0..n-1 per column in first-seen order: ``col_name, value, code``."""
    w = Window.partitionBy("col_name").orderBy("first", "value")
    return first_seen(df, cols, order_by).select(
        "col_name", "value", (F.row_number().over(w) - 1).cast("double").alias("code")
    )


def extend_dictionary(
    dictionary: DataFrame, df: DataFrame, cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Give values the dictionary lacks the next free codes, in first-seen order.

    Old entries keep their codes; for a column with n entries the new values
    get n, n+1, ... The result is the whole extended dictionary.
    """
    old = dictionary.select("col_name", "value", "code")
    sizes = old.groupBy("col_name").agg(F.count("*").alias("_n"))
    fresh = first_seen(df, cols, order_by).join(
        old.select("col_name", "value"), ["col_name", "value"], "left_anti"
    )
    w = Window.partitionBy("col_name").orderBy("first", "value")
    ranked = fresh.join(sizes, "col_name", "left").select(
        "col_name",
        "value",
        (F.coalesce(F.col("_n"), F.lit(0)) + F.row_number().over(w) - 1).cast("double").alias("code"),
    )
    return old.unionByName(ranked)


def encode(
    df: DataFrame,
    dictionary: DataFrame,
    cols: Sequence[str],
    suffix: str = "",
    unknown: float | None = UNKNOWN_CODE,
) -> DataFrame:
    """Replace (or add, with ``suffix``) each column by its dictionary code.

    Each column is one join against its slice of the dictionary; adaptive
    execution broadcasts the slice once its real size is known.
    A null stays null; a value the dictionary lacks gets ``unknown`` (a code
    no tree split lists, so it always takes the right branch), or null when
    ``unknown`` is None.
    """
    out = df
    for c in cols:
        codes = dictionary.where(F.col("col_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")
        )
        out = out.join(codes, out[c] == codes[f"_v_{c}"], "left")
        code = F.col(f"_c_{c}")
        if unknown is not None:
            code = F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(
                F.coalesce(code, F.lit(unknown))
            )
        out = out.withColumn(f"{c}{suffix}", code).drop(f"_v_{c}", f"_c_{c}")
    return out


def decode(df: DataFrame, dictionary: DataFrame, code_col: str, col_name: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the ``col_name`` value whose code equals ``code_col``."""
    names = dictionary.where(F.col("col_name") == col_name).select(
        F.col("code").alias("_code"), F.col("value").alias(out_col)
    )
    return df.join(names, df[code_col] == names["_code"], "left").drop("_code")


def arities(dictionary: DataFrame) -> DataFrame:
    """``col_name, arity``: the number of entries per dictionary column."""
    return dictionary.groupBy("col_name").agg(F.count("*").alias("arity"))


def distinct_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``col_name, arity``: distinct non-null values per column (exact text)."""
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("col_name"), F.col(c).cast("string").alias("value"))
                    for c in cols
                ]
            )
        ).alias("_e")
    ).select("_e.*")
    return (
        stacked.where(F.col("value").isNotNull())
        .distinct()
        .groupBy("col_name")
        .agg(F.count("*").alias("arity"))
    )


def nominal_metadata(num_vals: int) -> dict:
    """Column metadata that declares a code column unordered with ``num_vals`` values."""
    return {"ml_attr": {"type": "nominal", "num_vals": int(num_vals)}}
