"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.session import write_and_read


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node it knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        .where("a <> b").distinct()
    )


def _flatten(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    return (
        links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        .where("a <> b").union(least.select("a", F.col("root").alias("b"))).distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has integer columns ``a`` and ``b``; the result has ``node`` and
    ``component``, with one row for each node that has a link to another one.
    Links with a null end or between a node and itself say nothing and are
    ignored. The two steps alternate until every link is one between a node
    and its smallest reachable node, which takes a number of rounds that grows
    with the logarithm of the graph. Nothing is gathered on the driver but a
    count and a checksum, and a node with very many links is only ever grouped
    by partial minima or joined.
    """
    edges = write_and_read(
        links.where("a <> b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).distinct(),
        "links",
    )
    seen = None
    while True:
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        ).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        edges = write_and_read(_flatten(_towards_smallest(edges)), "links")
