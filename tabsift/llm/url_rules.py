"""Allow and block rules for URLs, applied as a sort-merge range join.

A rule names a host, with its subdomains, and the beginning of a path. With
the labels of the host reversed, all URLs that a rule fits lie in one interval
of sorted keys, and intervals are either nested or apart. A sweep over the
sorted keys therefore only needs the innermost open rule: where a rule's
interval ends, the one around it is open again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsift.session import write_and_read

NO_RULE_VERDICT = "allow"
URL = r"^.*?://([^/?#]*)([^?#]*)"


def _host_and_path(url: str) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(text, r"(?s)" + URL, 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(text, r"(?s)" + URL, 2)


def _key(host: Column, path: Column) -> Column:
    """Reversed host labels, then the path, in an order that keeps prefixes together."""
    labels = F.reverse(F.split(host, r"\."))
    return F.encode(F.concat(F.array_join(labels, "."), F.lit("\n"), path), "utf-8")


def _rule_events(rules: DataFrame) -> DataFrame:
    """Where the innermost open rule changes: ``key, opens, rule, verdict``.

    The rule around another one is the longest that is a prefix of it.
    """
    prefixes = rules.select(
        "key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("size")
    ).select("key", F.expr("substring(key, 1, size - 1)").alias("prefix"))
    around = (
        prefixes.join(rules.select(F.col("key").alias("prefix"), "rule", "verdict"), "prefix")
        .groupBy("key").agg(F.max_by(F.struct("rule", "verdict"), F.length("prefix")).alias("outer"))
    )
    opened = rules.select("key", F.length("key").alias("order"), "rule", "verdict")
    # No UTF-8 text has the byte FF, so this comes right after all that the rule fits.
    closed = rules.join(around, "key", "left").select(
        F.concat("key", F.lit(b"\xff")).alias("key"), (-F.length("key")).alias("order"),
        "outer.rule", "outer.verdict",
    )
    return opened.union(closed)


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
    otherwise: str = NO_RULE_VERDICT,
) -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    ``rules`` has ``host, path, verdict``; a path begins with ``/``. Returns the
    id, ``host``, ``path``, ``rule`` (host and path; null if none fits) and
    ``verdict`` (``otherwise`` if none fits), one row for each input row. A null
    URL, or one without ``://``, has an empty host and path. Of rules with the
    same host and path a blocking one counts; rules with a null part don't.
    """
    known = (
        rules.where("host is not null and path is not null and verdict is not null")
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .select(
            _key(F.col("host"), F.col("path")).alias("key"), F.concat("host", "path").alias("rule"), "verdict"
        )
    )
    host, path = _host_and_path(url_col)
    urls = write_and_read(
        pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
        .withColumn("row", F.monotonically_increasing_id()),
        "urls",
    )
    # A rule also fits subdomains, so each URL is looked up under every end of its host.
    labels = F.split("host", r"\.")
    ends = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )
    looked_up = urls.where("host <> ''").select("row", "path", F.explode(ends).alias("end")).select(
        _key(F.col("end"), F.col("path")).alias("key"), "row"
    )
    sweep = _rule_events(known).select(
        "key", F.lit(0).alias("kind"), "order", F.lit(None).cast("long").alias("row"),
        F.struct("rule", "verdict").alias("open"),
    ).union(
        looked_up.select("key", F.lit(1), F.lit(0), "row", F.lit(None).cast("struct<rule:string,verdict:string>"))
    )
    # Equal keys may be very many: the row number spreads them over blocks.
    order = ["key", "kind", "order", "row"]
    blocks = write_and_read(
        sweep.repartitionByRange(*order).withColumn("block", F.spark_partition_id()), "url_sweep"
    )
    so_far = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    entered = (
        blocks.groupBy("block")
        .agg(F.max_by("open", F.when(F.col("kind") == 0, F.struct("key", "order"))).alias("left_open"))
        .select("block", F.last("left_open", ignorenulls=True).over(so_far).alias("entered"))
    )
    here = Window.partitionBy("block").orderBy(*order)
    swept = (
        blocks.withColumn("inside", F.last("open", ignorenulls=True).over(here))
        .where("kind = 1").join(F.broadcast(entered), "block")  # a row for each block
        .select("row", F.coalesce("inside", "entered").alias("open")).where("open.rule is not null")
        .groupBy("row").agg(F.max_by("open", F.length("open.rule")).alias("open"))
    )
    return urls.join(swept, "row", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("open.rule").alias("rule"),
        F.coalesce("open.verdict", F.lit(otherwise)).alias("verdict"),
    )
