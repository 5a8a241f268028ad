"""Near-duplicate documents by min-max hashing of word shingles.

A document is the set of its distinct five-word shingles. Each permutation of
the shingle hashes gives two signature values, the smallest and the largest,
so a signature costs half the hash evaluations of plain MinHash. Bands of four
values propose documents that may be alike: at a similarity of 0.75 a pair
shares no band with a probability of about 5 in a million. Every proposed link
is confirmed on the full sets, and linked documents form groups.

Pairs within a large group are not listed. Each band's bucket first compares
its members with one leader, the member with the fewest shingles of its own.
Only members that are then still apart from the bucket's main group are
compared with the others, unless their own shingles, and what they share with
the leader, already rule a link out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.llm.components import connected_components
from tabsift.llm.words import U64, as_bytes, mix, window_hashes, word_hashes
from tabsift.session import write_and_read
from tabsift.sources.tables import read_table

SHINGLE_WORDS = 5
PERMUTATIONS = 64
BAND_VALUES = 4
PERCENT_ALIKE = 75

# Odd multipliers: each permutes the 64-bit numbers.
MULTIPLIERS = mix(np.arange(1, PERMUTATIONS + 1, dtype=U64)) | U64(1)
# Shingles hashed at a time, so that the arrays stay in the processor's cache.
BLOCK = 1 << 14


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles, A-Z in lower case.

    A text of fewer words is one shingle; without words the set is empty.
    """
    words = word_hashes(as_bytes(text, lower=True))
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest and largest value of a non-empty set under each permutation."""
    low = np.full(PERMUTATIONS, np.iinfo(U64).max, dtype=U64)
    high = np.zeros(PERMUTATIONS, dtype=U64)
    for at in range(0, len(shingles), BLOCK):
        block = shingles[at : at + BLOCK]
        for k, factor in enumerate(MULTIPLIERS):
            moved = block * factor
            low[k] = min(low[k], moved.min())
            high[k] = max(high[k], moved.max())
    return np.stack([low, high], axis=1).ravel()


def band_keys(values: np.ndarray) -> np.ndarray:
    """One hash for each band of signature values, different between bands."""
    bands = values.reshape(-1, BAND_VALUES)
    key = np.arange(1, len(bands) + 1, dtype=U64)
    for column in bands.T:
        key = mix(key * U64(0x9E3779B97F4A7C15) + column)
    return key


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, keys = [], [], []
        for text in batch.column("text"):
            found = shingle_set(text.as_py())
            sizes.append(len(found))
            # Sums of two hash families stand for the whole set.
            prints.append((found.sum(dtype=U64), mix(found ^ U64(0x5BF03635)).sum(dtype=U64)))
            keys.append(band_keys(signature(found)).view(np.int64) if len(found) else None)
        marks = np.array(prints, dtype=U64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(sizes, pa.int64()),
                pa.array(marks[:, 0]),
                pa.array(marks[:, 1]),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            names=["id", "n", "print1", "print2", "bands"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of those texts that speak for their id, told by their fingerprint."""
    for batch in batches:
        sets = [shingle_set(text.as_py()) for text in batch.column("text")]
        prints = np.array([found.sum(dtype=U64) for found in sets], dtype=U64).view(np.int64)
        speaks = pa.array(prints == batch.column("print1").to_numpy())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([found.view(np.int64) for found in sets], pa.list_(pa.int64()))],
            names=["id", "shingles"],
        ).filter(speaks)


def _alike(common: F.Column, a: F.Column | str, b: F.Column | str) -> F.Column:
    """Whether sets of sizes a and b with so many common shingles are 0.75 alike."""
    union = F.col(a) + F.col(b) - common
    return 100 * common >= PERCENT_ALIKE * union


def _most_common() -> F.Column:
    """The most shingles that x and y can share, as far as sizes and own ones tell."""
    return F.least("x.n", "y.n", F.expr("x.n - x.own"), F.expr("y.n - y.own"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Common shingles of each pair ``a, b``, and whether the pair is linked."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select(
            "a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"),
            F.size(F.array_intersect("of_a", "of_b")).alias("common"),
        )
        .select("a", "b", "common", _alike(F.col("common"), "n_a", "n_b").alias("linked"))
    )


def _links(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component of each node that is alike to another one.

    ``nodes`` has one row for each different set: ``id, n, print1, bands``.
    """
    bucketed = nodes.select("id", "n", F.explode("bands").alias("key"))
    shared = bucketed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = write_and_read(bucketed.join(shared, "key").select("key", "id", "n"), "buckets")

    proposed = nodes.select("id", "print1").join(members.select("id").distinct(), "id").hint("shuffle_hash")
    different = texts.join(proposed, "id").withColumn("hash", F.xxhash64("text")).dropDuplicates(["id", "hash"])
    sets = write_and_read(different.mapInArrow(_full_sets, "id long, shingles array<long>"), "sets")
    alone = (
        sets.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("holders"), F.min("id").alias("id"))
        .where("holders = 1").groupBy("id").agg(F.count("*").alias("own"))
    )
    members = write_and_read(
        members.join(alone, "id", "left")
        .select("key", "id", "n", F.coalesce("own", F.lit(0)).alias("own"))
        .where(100 * (F.col("n") - F.col("own")) >= PERCENT_ALIKE * F.col("n")),
        "members",
    )

    leaders = members.groupBy("key").agg(
        F.min(F.struct((F.col("own") / F.col("n")).alias("share"), "id", "n", "own")).alias("l")
    ).select("key", "l.id", "l.n", "l.own")
    led = (
        members.alias("x").join(leaders.alias("y"), "key")
        .select("key", "x.id", "x.n", "x.own", F.col("y.id").alias("leader"),
                _alike(_most_common(), "x.n", "y.n").alias("possible"))
    )
    pairs = led.where("possible and id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    compared = write_and_read(_compared(pairs.distinct(), sets), "compared")
    links = compared.where("linked").select("a", "b")
    grouped = connected_components(links)

    # What a member shares with its leader bounds what it shares with others.
    with_leader = compared.select(F.col("a").alias("id"), F.col("b").alias("leader"), "common")
    placed = (
        led.join(with_leader, ["id", "leader"], "left")
        .join(grouped, F.col("id") == F.col("node"), "left")
        .select(
            "key", "id", "n", "own", F.coalesce("component", "id").alias("component"),
            F.when(F.col("id") == F.col("leader"), F.col("n")).otherwise(F.col("common")).alias("inside"),
        )
    )
    split = (
        placed.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("key")
    )
    of_one = Window.partitionBy("id")
    placed = write_and_read(
        placed.join(split, "key").withColumn("keys", F.collect_list("key").over(of_one)), "placed"
    )
    main = (
        placed.groupBy("key", "component").agg(F.count("*").alias("size"))
        .groupBy("key").agg(F.max_by("component", F.struct("size", "component")).alias("main"))
    )
    apart = placed.join(main, "key").where("component <> main").drop("main")
    outside = F.greatest(F.lit(0), F.expr("least(x.n - x.inside - x.own, y.n - y.inside - y.own)"))
    by_leader = F.when(
        F.col("x.inside").isNotNull() & F.col("y.inside").isNotNull(),
        F.least("x.inside", "y.inside") + outside,
    )
    # Two members can meet in many buckets; only the first of them pairs them.
    first_shared = F.array_min(F.array_intersect("x.keys", "y.keys"))
    rest = (
        apart.alias("x").join(placed.alias("y"), "key")
        .where(
            (F.col("x.component") != F.col("y.component"))
            & _alike(F.least(_most_common(), by_leader), "x.n", "y.n")
            & (F.col("key") == first_shared)
        )
        .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))
    )
    late = write_and_read(_compared(rest.distinct(), sets).where("linked").select("a", "b"), "late_links")
    if late.isEmpty():
        return grouped
    return connected_components(links.union(late))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose five-word shingle sets are at least 0.75 alike.

    Returns one row for each id: ``doc_id`` (as ``id_col``), ``n_shingles``
    (size of the set), ``component_id`` (the smallest id reachable over links,
    its own included) and ``kept`` (whether it is that smallest id).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows without an id are returned with a null component and kept. If one id
    has several texts, the one with the lowest fingerprint speaks for it. Other
    columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = write_and_read(
        texts.mapInArrow(
            _sketches, "id long, n long, print1 long, print2 long, bands array<long>"
        ),
        "sketches",
    )
    named = sketches.where("id is not null").groupBy("id").agg(
        F.min(F.struct("print1", "print2", "n")).alias("of")
    ).select("id", "of.*")
    classes = named.where("n > 0").groupBy("print1", "print2", "n").agg(F.min("id").alias("first"))
    nodes = sketches.join(
        classes.withColumnRenamed("first", "id"), ["id", "print1", "print2", "n"]
    ).dropDuplicates(["id"])
    grouped = _links(texts, nodes)

    result = (
        named.join(classes, ["print1", "print2", "n"], "left")
        .join(grouped, F.col("first") == F.col("node"), "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "first", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
    unnamed = sketches.where("id is null").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept"),
    )
    return result.union(unnamed)


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that a smaller id of their group stands for.

    Same columns as ``docs``. Rows without an id stay. Repeated rows of one id
    come out once.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    stay = groups.where(F.col("kept") & F.col(id_col).isNotNull()).select(id_col)
    return (
        docs.join(stay.hint("shuffle_hash"), id_col, "left_semi").dropDuplicates([id_col])
        .select(docs.columns).union(docs.where(F.col(id_col).isNull()))
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
