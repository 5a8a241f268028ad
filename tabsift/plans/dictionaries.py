"""Category and label dictionaries of the connection records.

Codes follow first appearance with rows ordered by ``(ingested_at,
conn_id)``; values are exact text, so ``tcp``, ``TCP`` and `` tcp`` are three
values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.operators import encoding as enc
from tabsift.schemas import CONN_CATEGORICAL, CONN_LABEL, DICTIONARY_COLUMNS
from tabsift.sources.tables import read_table

CONN_ORDER = ("ingested_at", "conn_id")
SAVED_DICTIONARY = "conn-2026-08"


def encode_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One first-seen dictionary per categorical feature: ``col_name, value, code``."""
    return enc.fit_dictionary(read_table(spark, tables_dir, "conn_records"), CONN_CATEGORICAL, CONN_ORDER)


def encode_connections(conn: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace the three categorical columns by their codes (unknown values -1)."""
    return enc.encode(conn, dictionary, CONN_CATEGORICAL)


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label dictionary ``value, code``; codes are the class indices."""
    d = enc.fit_dictionary(read_table(spark, tables_dir, "conn_records"), [CONN_LABEL], CONN_ORDER)
    return d.select("value", "code")


def saved_dictionary(spark: SparkSession, tables_dir: str, dictionary_id: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_codes").where(
        F.col("dictionary_id") == dictionary_id
    ).select("col_name", "value", F.col("code").cast("double").alias("code"))


def extend_dictionary(
    spark: SparkSession, tables_dir: str, dictionary_id: str = SAVED_DICTIONARY
) -> DataFrame:
    """The saved dictionary plus the values it lacks, with the next free codes."""
    return enc.extend_dictionary(
        saved_dictionary(spark, tables_dir, dictionary_id),
        read_table(spark, tables_dir, "conn_records"),
        DICTIONARY_COLUMNS,
        CONN_ORDER,
    )


def categorical_arity(spark: SparkSession, tables_dir: str, min_bins: int = 32) -> DataFrame:
    """Distinct values per categorical feature and the label, with the bin
    count a tree trainer needs (at least the largest feature arity)."""
    counts = enc.distinct_value_counts(read_table(spark, tables_dir, "conn_records"), DICTIONARY_COLUMNS)
    feature_max = F.max(
        F.when(F.col("col_name").isin(*CONN_CATEGORICAL), F.col("arity"))
    ).over(Window.partitionBy())
    return counts.select(
        "col_name",
        F.col("arity").cast("bigint").alias("arity"),
        F.greatest(F.lit(min_bins), F.coalesce(feature_max, F.lit(0))).cast("bigint").alias("max_bins"),
    )


def unseen_category_report(
    spark: SparkSession, tables_dir: str, dictionary_id: str = SAVED_DICTIONARY
) -> DataFrame:
    """Values a saved dictionary lacks: how many connections have them and when
    each was first seen."""
    conn = read_table(spark, tables_dir, "conn_records")
    stacked = conn.select(
        "conn_id",
        "ingested_at",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(c).alias("value")) for c in DICTIONARY_COLUMNS])
        ).alias("_e"),
    ).select("conn_id", "ingested_at", "_e.col_name", "_e.value").where(F.col("value").isNotNull())
    known = saved_dictionary(spark, tables_dir, dictionary_id).select("col_name", "value")
    unseen = stacked.join(known, ["col_name", "value"], "left_anti")
    return unseen.groupBy("col_name", "value").agg(
        F.count_distinct("conn_id").alias("n_conns"), F.min("ingested_at").alias("first_seen")
    )


# ------------------------------------------------------------- SQL statements
#
# The same results stated in plain SQL over the input tables (registered as
# views under their names), used by the tests to check the jobs above.

_CATEGORY_VALUES = """
    SELECT conn_id, ingested_at, col_name, value FROM conn_records
    UNPIVOT (value FOR col_name IN (protocol_type, service, flag, label))"""

UNSEEN_CATEGORY_REPORT_SQL = f"""
WITH v AS ({_CATEGORY_VALUES}),
known AS (SELECT col_name, value FROM category_codes WHERE dictionary_id = 'conn-2026-08')
SELECT col_name, value, count(DISTINCT conn_id) AS n_conns, min(ingested_at) AS first_seen
FROM v WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.col_name = v.col_name AND k.value = v.value)
GROUP BY col_name, value
"""

CATEGORICAL_ARITY_SQL = f"""
WITH a AS (SELECT col_name, count(DISTINCT value) AS arity FROM ({_CATEGORY_VALUES}) GROUP BY col_name)
SELECT col_name, arity,
       greatest(32, max(arity) FILTER (WHERE col_name <> 'label') OVER ()) AS max_bins
FROM a
"""

# Per column and value, its first (ingested_at, conn_id) row.
_FIRST_SEEN = f"""
    SELECT col_name, value, min((ingested_at, conn_id)) AS first_row
    FROM ({_CATEGORY_VALUES}) WHERE value IS NOT NULL GROUP BY col_name, value"""

ENCODE_CATEGORICALS_SQL = f"""
SELECT col_name, value,
       CAST(row_number() OVER (PARTITION BY col_name ORDER BY first_row) - 1 AS DOUBLE) AS code
FROM ({_FIRST_SEEN}) WHERE col_name <> 'label'
"""

ENCODE_LABELS_SQL = f"""
SELECT value, CAST(row_number() OVER (ORDER BY first_row) - 1 AS DOUBLE) AS code
FROM ({_FIRST_SEEN}) WHERE col_name = 'label'
"""

EXTEND_DICTIONARY_SQL = f"""
WITH old AS (SELECT col_name, value, code FROM category_codes WHERE dictionary_id = 'conn-2026-08'),
sizes AS (SELECT col_name, count(*) AS n FROM old GROUP BY col_name),
new AS (SELECT f.col_name, f.value, f.first_row FROM ({_FIRST_SEEN}) f
        WHERE f.col_name IN (SELECT col_name FROM sizes)
          AND NOT EXISTS (SELECT 1 FROM old o WHERE o.col_name = f.col_name AND o.value = f.value))
SELECT col_name, value, code FROM old
UNION ALL
SELECT new.col_name, new.value,
       CAST(sizes.n + row_number() OVER (PARTITION BY new.col_name ORDER BY new.first_row) - 1 AS DOUBLE)
FROM new JOIN sizes USING (col_name)
"""
