"""The trie of conversation prefixes, summed up along its Euler tour.

Conversations that begin with the same turns share the nodes of those turns.
A node's figures over its whole subtree come from the Euler tour: each node
has an arc that enters it and one that leaves it, and each arc knows the next.
List ranking turns these links into positions. What lies below a node is then
the difference between two running sums, however deep or wide the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tabsift.llm.running import running_sums
from tabsift.session import write_and_read

# One in so many arcs is a stop at which the others end their first search.
STOP_SPACING = 16
# Conversation ids are joined to text in blocks that cover so many ids each.
IDS_PER_BLOCK = 4096

KEY = ["key1", "key2"]
PARENT_KEY = ["parent1", "parent2"]


def _is_stop(arc: str) -> Column:
    return F.xxhash64(arc) % STOP_SPACING == 0


def _jump(links: DataFrame, stopped: Column) -> DataFrame:
    """Lengthen every link until its ``next`` is null or a stop.

    In each round a link is joined to the one that begins where it ends, so
    lengths double.
    """
    waiting = F.col("next").isNotNull() & ~stopped
    while True:
        seen = Observation()
        links = write_and_read(
            links.observe(seen, F.count(F.when(waiting, True)).alias("waiting")), "links"
        )
        if not seen.get["waiting"]:
            return links
        onward = links.select(
            F.col("arc").alias("from"), F.col("next").alias("onward"), F.col("length").alias("more")
        )
        moved = links.where(waiting).join(onward, F.col("next") == F.col("from")).select(
            "arc", F.col("onward").alias("next"), (F.col("length") + F.col("more")).alias("length")
        )
        links = links.where(~waiting).union(moved)


def distance_to_end(links: DataFrame) -> DataFrame:
    """Rank a linked list: for each ``arc`` the number of arcs from it to the end.

    ``links`` has the integer columns ``arc`` and ``next``, null for the last
    one, which gets 1. Arcs first search up to the next of the randomly chosen
    stops. Only the list of stops is then ranked from end to end, so most rows
    take part in few rounds.
    """
    near = _jump(links.select("arc", "next", F.lit(1).cast("long").alias("length")), _is_stop("next"))
    stops = _jump(near.where(_is_stop("arc")), F.lit(False))
    return near.join(stops.select(F.col("arc").alias("next"), F.col("length").alias("rest")), "next", "left").select(
        "arc", (F.col("length") + F.coalesce("rest", F.lit(0))).alias("to_end")
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each prefix of each conversation, with its parent's key and its last text's size.

    A key adds up two hashes of every turn and its place, so equal sequences
    have equal keys.
    """
    placed = running_sums(turns, ["conv"], ["turn", "role", "text"], {"depth": F.lit(1).cast("long")})
    hashed = placed.select(
        "conv", "depth", F.octet_length("text").cast("long").alias("n_bytes"),
        F.xxhash64("depth", "role", "text").cast("decimal(20,0)").alias("hash1"),
        F.xxhash64("text", "depth", "role", F.lit("second")).cast("decimal(20,0)").alias("hash2"),
    )
    keyed = running_sums(hashed, ["conv"], ["depth"], {"key1": F.col("hash1"), "key2": F.col("hash2")})
    whole = lambda column: F.col(column).cast("decimal(38,0)")
    return keyed.select(
        "conv", "depth", "n_bytes", whole("key1").alias("key1"), whole("key2").alias("key2"),
        (F.col("key1") - F.col("hash1")).cast("decimal(38,0)").alias("parent1"),
        (F.col("key2") - F.col("hash2")).cast("decimal(38,0)").alias("parent2"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the blocks of each node, which arrive in order and side by side."""

    def row(key: tuple, digest: object) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]], pa.decimal128(38, 0)), pa.array([key[1]], pa.decimal128(38, 0)),
             pa.array([digest.hexdigest()])],
            names=[*KEY, "ends_sha256"],
        )

    current, digest = None, None
    for batch in batches:
        for key1, key2, ids in zip(*[batch.column(name).to_pylist() for name in (*KEY, "ids")]):
            if (key1, key2) != current:
                if current is not None:
                    yield row(current, digest)
                current, digest = (key1, key2), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if current is not None:
        yield row(current, digest)


def _ends(prefixes: DataFrame) -> DataFrame:
    """For each node at which conversations end, the digest of their ids in order.

    Ids are sorted and joined in blocks first. A single task then hashes the
    blocks of a node as they stream by, whatever their number.
    """
    last = prefixes.groupBy("conv").agg(F.max_by(F.struct(*KEY), "depth").alias("node"))
    blocks = (
        last.groupBy("node", F.floor(F.col("conv") / IDS_PER_BLOCK).alias("block"))
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"))
    )
    return (
        blocks.select("node.*", "block", "ids").repartition(*KEY).sortWithinPartitions(*KEY, "block")
        .mapInArrow(_digests, "key1 decimal(38,0), key2 decimal(38,0), ends_sha256 string")
    )


def _tour(nodes: DataFrame) -> DataFrame:
    """Arcs of the Euler tour: ``2 * node`` enters a node, ``2 * node + 1`` leaves it."""
    enter, leave = lambda node: F.col(node) * 2, lambda node: F.col(node) * 2 + 1
    first = nodes.where("sibling = 1 and parent is not null").select(
        F.col("parent").alias("node"), F.col("node").alias("child")
    )
    following = nodes.select(
        F.col("parent"), (F.col("sibling") - 1).alias("sibling"), F.col("node").alias("following")
    )
    down = nodes.join(first, "node", "left").select(
        enter("node").alias("arc"), F.coalesce(enter("child"), leave("node")).alias("next")
    )
    on = nodes.join(following, ["parent", "sibling"], "left").select(
        leave("node").alias("arc"), F.coalesce(enter("following"), leave("parent")).alias("next")
    )
    return down.union(on)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, with figures over its subtree.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``, null first, then role and text; a repeated row is a
    turn of its own. A null role or text counts as empty. ``conversations`` may
    list more ids in ``conv_id``, of conversations without turns. Rows without
    an id belong to no conversation and are left out. Other columns are not
    read. Without conversations there are no rows.

    Returns a row for each node, the empty beginning (depth 0) included:
    ``conv_id`` (smallest conversation that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes of the subtree), ``saved_tokens`` (bytes that sharing saves in the
    subtree: a node's last text counts once instead of ``n_convs`` times) and
    ``ends_sha256`` (digest of the ids, in order and joined by commas, of the
    conversations that end here).
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    ids = rows.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    zero, none = F.lit(0).cast("decimal(38,0)"), F.lit(None).cast("decimal(38,0)")
    long = lambda value: F.lit(value).cast("long")
    roots = ids.distinct().select(
        "conv", long(0).alias("depth"), long(0).alias("n_bytes"), zero.alias("key1"), zero.alias("key2"),
        none.alias("parent1"), none.alias("parent2"),
    )
    prefixes = write_and_read(_prefixes(rows).union(roots), "prefixes")

    nodes = prefixes.groupBy(*KEY, "depth").agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.min("n_bytes").alias("n_bytes"),
        *[F.min(name).alias(name) for name in PARENT_KEY],
    )
    nodes = running_sums(nodes, PARENT_KEY, KEY, {"sibling": F.lit(1).cast("long")})
    nodes = write_and_read(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(
        F.col("key1").alias("parent1"), F.col("key2").alias("parent2"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    children = nodes.groupBy(*PARENT_KEY).agg(F.count("*").alias("n_children")).select(
        F.col("parent1").alias("key1"), F.col("parent2").alias("key2"), "n_children"
    )
    nodes = write_and_read(
        nodes.join(parents, PARENT_KEY, "left").join(children, KEY, "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))),
        "nodes",
    )

    own = nodes.select(
        (F.col("node") * 2).alias("arc"), (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
    )
    valued = distance_to_end(_tour(nodes)).join(own, "arc", "left").select(
        "arc", (-F.col("to_end")).alias("position"),
        F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("saved", F.lit(0)).alias("saved"),
    )
    summed = running_sums(valued, [], ["position"], {"leaves": F.col("leaf"), "savings": F.col("saved")})
    # The sums when leaving a node, less those just before entering it.
    leaving = F.col("arc") % 2 == 1
    below = summed.groupBy(F.floor(F.col("arc") / 2).alias("node")).agg(
        F.sum(F.when(leaving, F.col("leaves")).otherwise(F.col("leaf") - F.col("leaves"))).alias("n_leaves"),
        F.sum(F.when(leaving, F.col("savings")).otherwise(F.col("saved") - F.col("savings"))).alias("saved_tokens"),
    )
    return (
        nodes.join(below, "node").join(_ends(prefixes), KEY, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
