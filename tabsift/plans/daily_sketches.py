"""Figures over any span of days, from small sketches stored for each day.

Quantiles and distinct counts of a month can't be added up from those of its
days, but sketches can be merged. Each day is read once, when its sketches are
made; a report over any span then reads a few kilobytes for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.session import work_dir
from tabsift.sources.records import first_deliveries
from tabsift.sources.tables import read_table

# Values that a quantile sketch keeps at its widest level. A quantile's true rank
# then lies within RANK_ERROR of the asked one in 99 of 100 cases.
QUANTILE_SIZE = 800
RANK_ERROR = 0.005
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# A distinct count is made from 2^12 registers; its standard error is 1.6 %.
REGISTERS_LOG2 = 12
HOST_ERROR = 0.016

# The spans reported: each day, each week from Monday, and everything.
SPANS = ("day", "week", "all")


def _stored(sketches: DataFrame, target: str | None, name: str) -> DataFrame:
    """Store daily sketches in folders by day; a day made again replaces the old one."""
    target = target or work_dir(sketches.sparkSession, name)
    (
        sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day").parquet(target)
    )
    return sketches.sparkSession.read.schema(sketches.schema).parquet(target)


def merged_spans(sketches: DataFrame, by: list[str], merged: dict[str, Column]) -> DataFrame:
    """Merge daily sketches into ``SPANS``: ``by, span, starts_on`` and the merged columns.

    ``starts_on`` is null for the span of all days.
    """
    starts = {"day": F.col("day"), "week": F.date_trunc("week", "day").cast("date"), "all": F.lit(None).cast("date")}
    spans = F.array(*[F.struct(F.lit(span).alias("span"), starts[span].alias("starts_on")) for span in SPANS])
    return (
        sketches.withColumn("of", F.explode(spans)).groupBy(*by, "of.span", "of.starts_on")
        .agg(*[column.alias(name) for name, column in merged.items()])
    )


def score_sketch_by_day(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Score quantiles of each binary model and split for every day, week and altogether.

    Daily sketches are stored in ``target``. Quantiles are approximate within
    ``RANK_ERROR``; ``n`` is exact.
    """
    scores = read_table(spark, tables_dir, "exam_predictions").where("probability is not null").select(
        "model_id", "exam_id", "split", "probability", F.to_date("scored_at").alias("day")
    ).distinct()
    daily = _stored(
        scores.groupBy("model_id", "split", "day").agg(
            F.count("*").alias("n"), F.kll_sketch_agg_double("probability", QUANTILE_SIZE).alias("sketch")
        ),
        target, "score_sketches",
    )
    spans = merged_spans(
        daily, ["model_id", "split"], {"n": F.sum("n"), "sketch": F.kll_merge_agg_double("sketch", QUANTILE_SIZE)}
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank).cast("double"))
        for name, rank in QUANTILES.items()
    }
    return spans.withColumns(quantiles).drop("sketch")


def source_host_cardinality(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """About how many source hosts sent traffic of each class, for every day, week and altogether.

    Daily sketches are stored in ``target``. Only labelled connections count.
    The standard error of ``n_hosts`` is ``HOST_ERROR``.
    """
    connections = first_deliveries(
        read_table(spark, tables_dir, "conn_records").select(
            "conn_id", "ingested_at", "captured_at", "src_host", "label"
        )
    )
    daily = _stored(
        connections.where("label is not null")
        .groupBy(F.col("label").alias("class"), F.to_date("captured_at").alias("day"))
        .agg(F.hll_sketch_agg("src_host", REGISTERS_LOG2).alias("sketch")),
        target, "host_sketches",
    )
    spans = merged_spans(daily, ["class"], {"sketch": F.hll_union_agg("sketch")})
    return spans.withColumn("n_hosts", F.hll_sketch_estimate("sketch")).drop("sketch")
