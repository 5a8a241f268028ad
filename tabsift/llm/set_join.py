"""Documents whose sets of word shingles are 0.9 alike, found without a miss.

The universe of shingles is cut into segments, more of them for larger sets.
Two sets that differ in few shingles differ in few segments, so by the
pigeonhole principle they agree in at least one. Sets are therefore indexed by
what each segment holds of them, in size bands of their own.

Segments that many sets share are costly to look up. A set need not look at
all: it may leave out a costly segment if it looks at another one more
closely, where one shingle more or less still counts as agreement. Each set
spends its lookups where they meet the fewest others. All links proposed are
verified on the full sets.

Members of a large group are not compared with each other. Sets that share a
segment are first compared with the best-connected of them. Only sets that are
then still apart look for each other, and always the smaller group looks for
the larger one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsift.llm.components import connected_components
from tabsift.llm.words import U64, as_bytes, mix, window_hashes, word_hashes
from tabsift.session import write_and_read
from tabsift.sources.tables import read_table

SHINGLE_WORDS = 3
PERCENT_ALIKE = 90

# A segment with so few shingles says little. If only few of a set's segments are
# that light, they are spare: as many segments more are made than needed.
LIGHT = 1
SEGMENTS_FOR_ONE_SPARE = 40


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct three-word shingles, A-Z in lower case.

    A text of fewer words is one shingle; without words the set is empty.
    """
    words = word_hashes(as_bytes(text, lower=True))
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, len(words))))


def most_apart(sizes: int) -> int:
    """In how many shingles two linked sets can differ, given the sum of their sizes."""
    return sizes * (100 - PERCENT_ALIKE) // (100 + PERCENT_ALIKE)


def largest_partner(size: int) -> int:
    """The size of the largest set that one of this size can be linked with."""
    return size * 100 // PERCENT_ALIKE


def band_of(size: int) -> tuple[int, int]:
    """The band of sizes that a size is in, as its largest size and that of the next band."""
    top = 1
    while top < size:
        top = (top + 1) * 5 // 4
    return top, (top + 1) * 5 // 4


def places(size: int) -> list[tuple[bool, int, int]]:
    """The bands in which a set meets its partners: whether it is its own, top size, differences.

    A set can be linked with sets of its own band and of the next one. Nothing
    is returned where only an equal set is near enough.
    """
    own, following = band_of(size)
    found = [(True, own, most_apart(size + min(own, largest_partner(size))))]
    if largest_partner(size) > own:
        found.append((False, following, most_apart(size + min(following, largest_partner(size)))))
    return [place for place in found if place[2]]


def segments(shingles: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut a set as all sets of a band are cut.

    Returns for each segment its key and its number of shingles, and for each
    shingle its segment and the key that the segment has without it.
    """
    needed = most_apart(2 * top) + 1
    count = needed + needed // SEGMENTS_FOR_ONE_SPARE
    at = ((shingles >> U64(32)) * U64(count) >> U64(32)).astype(np.int64)
    edges = np.searchsorted(at, np.arange(count + 1))
    values = mix(shingles ^ U64(0xA5A5F00D))
    sums = np.zeros(len(shingles) + 1, dtype=U64)
    np.cumsum(values, out=sums[1:])
    held = sums[edges[1:]] - sums[edges[:-1]] + mix(np.arange(count, dtype=U64) + U64(top << 32))
    return mix(held), np.diff(edges), at, mix(held[at] - values)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and indexed segment keys of each text's set."""
    for batch in batches:
        sizes, prints, keys = [], [], {True: [], False: []}
        for text in batch.column("text"):
            found = shingle_set(text.as_py())
            sizes.append(len(found))
            prints.append((found.sum(dtype=U64), mix(found ^ U64(0x5BF03635)).sum(dtype=U64)))
            of = {True: None, False: None}
            for own, top, _ in places(len(found)) if len(found) else ():
                key, held, _, _ = segments(found, top)
                light = held <= LIGHT
                spare = (most_apart(2 * top) + 1) // SEGMENTS_FOR_ONE_SPARE
                of[own] = (key[~light] if light.sum() <= spare else key).view(np.int64)
            for own, column in keys.items():
                column.append(of[own])
        marks = np.array(prints, dtype=U64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), pa.array(sizes, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                *[pa.array(column, pa.list_(pa.int64())) for column in keys.values()],
            ],
            names=["id", "n", "print1", "print2", "own_keys", "next_keys"],
        )


SKETCH = "id long, n long, print1 long, print2 long, own_keys array<long>, next_keys array<long>"


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([s.sum(dtype=U64).view(np.int64) for s in sets], pa.int64()),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
            ],
            names=["id", "print1", "shingles"],
        )


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set and band: its segments (``without`` null), and those less one shingle."""
    for batch in batches:
        sets = batch.column("shingles")
        for row, held in zip(batch.select(["id", "own", "group_size", "component"]).to_pylist(), sets):
            shingles = held.values.to_numpy().view(U64)
            for own, top, apart in places(len(shingles)):
                if own != row["own"]:
                    continue
                key, _, at, without = segments(shingles, top)
                size = len(key) + len(without)
                fill = lambda value, kind: pa.array(np.full(size, value), kind)
                yield pa.RecordBatch.from_arrays(
                    [
                        fill(row["id"], pa.int64()), fill(own, pa.bool_()), fill(apart + 1, pa.int64()),
                        fill(row["group_size"], pa.int64()), fill(row["component"], pa.int64()),
                        pa.array(np.concatenate([key, key[at]]).view(np.int64)),
                        pa.array(
                            np.concatenate([key, without]).view(np.int64),
                            mask=np.arange(size) < len(key),
                        ),
                    ],
                    names=["id", "own", "needed", "group_size", "component", "segment", "without"],
                )


NEIGHBOURHOOD = (
    "id long, own boolean, needed long, group_size long, component long, segment long, without long"
)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are alike."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", (F.size("of_a") + F.size("of_b")).alias("both"), common.alias("common"))
        .where(100 * F.col("common") >= PERCENT_ALIKE * (F.col("both") - F.col("common"))).select("a", "b")
    )


def _ordered(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _allocated(near: DataFrame) -> DataFrame:
    """How closely each set looks at its segments: 0 for equal ones, 1 for one shingle apart.

    A segment left out is not returned. Leaving it out takes one possible
    difference for granted, looking for equal ones none, and looking one apart
    pays for one left out elsewhere. Each set buys as many looks as it can have
    differences, and one more, at the least number of others met. Only larger
    groups count as met, as smaller ones do the looking themselves.
    """
    exact, cut = near.where("without is null"), near.where("without is not null")
    rank = F.struct("group_size", "component")
    met_exact = exact.groupBy("segment").agg(F.count("*").alias("met"), F.max(rank).alias("top"))
    met_cut = cut.groupBy("without").agg(F.count("*").alias("met"), F.max(rank).alias("top"))
    of_others = F.when(F.col("top") > rank, F.col("met")).otherwise(0)
    each = ["id", "own", "needed", "segment"]
    costs = (
        exact.join(met_exact, "segment", "left").select(*each, of_others.alias("equal"), F.lit(0).alias("apart"))
        .union(
            exact.join(met_cut.withColumnRenamed("without", "segment"), "segment")
            .select(*each, F.lit(0), of_others)
        )
        .union(
            cut.join(met_exact.withColumnRenamed("segment", "without"), "without")
            .select(*each, F.lit(0), of_others)
        )
        .groupBy(*each).agg(F.sum("equal").alias("equal"), (F.sum("apart") + 1).alias("apart"))
    )
    mean = (F.col("equal") + F.col("apart")) / 2
    looks = costs.select(
        *each, F.explode(F.array(F.least("equal", mean), F.greatest("apart", mean))).alias("cost")
    )
    cheapest = Window.partitionBy("id", "own").orderBy("cost", "segment")
    return (
        looks.withColumn("place", F.row_number().over(cheapest)).where("place <= needed")
        .groupBy("id", "own", "segment").agg((F.count("*") - 1).alias("apart"))
    )


def _found_by_looking(near: DataFrame) -> DataFrame:
    """Pairs of sets in different groups that may be alike, by each set's chosen looks."""
    looks = near.join(_allocated(near), ["id", "own", "segment"])
    exact, cut = near.where("without is null"), near.where("without is not null")
    columns = ["id", "own", "group_size", "component"]
    by_segment = exact.select(*columns, F.col("segment").alias("key"))
    by_cut = cut.select(*columns, F.col("without").alias("key"))
    closely = looks.where("apart = 1")
    equal = looks.where("without is null").select(*columns, F.col("segment").alias("key"))
    less = closely.where("without is not null").select(*columns, F.col("without").alias("key"))
    more = closely.where("without is null").select(*columns, F.col("segment").alias("key"))
    larger = F.expr("(y.group_size, y.component) > (x.group_size, x.component) and (x.own or y.own)")

    def met(looking: DataFrame, index: DataFrame) -> DataFrame:
        top = index.groupBy("key").agg(F.max(F.struct("group_size", "component")).alias("top"))
        useful = looking.join(top, "key").where(F.col("top") > F.struct("group_size", "component")).drop("top")
        return useful.alias("x").join(index.alias("y"), "key").where(larger).select(*_ordered("x.id", "y.id"))

    return met(equal.union(less), by_segment).union(met(more, by_cut)).distinct()


def _components(texts: DataFrame, sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """Component of each class of equal sets that is alike to another one."""
    keyed = sketches.where("id is not null").select(
        "id", "print1", F.explode("own_keys").alias("key"), F.lit(True).alias("own")
    ).union(
        sketches.where("id is not null").select("id", "print1", F.explode("next_keys"), F.lit(False))
    )
    shared = (
        keyed.groupBy("key").agg(F.min("print1").alias("low"), F.max("print1").alias("high"), F.max("own").alias("own"))
        .where("low < high and own").select("key")
    )
    first = classes.select(F.col("first").alias("id"), "print1")
    members = write_and_read(
        keyed.join(shared, "key").join(first, ["id", "print1"]).select("key", "id", "own").distinct(), "buckets"
    )
    proposed = members.select("id").distinct().join(first, "id")
    sets = write_and_read(
        texts.join(proposed.select("id").hint("shuffle_hash"), "id", "left_semi")
        .mapInArrow(_full_sets, "id long, print1 long, shingles array<long>")
        .join(proposed, ["id", "print1"]).dropDuplicates(["id"]).select("id", "shingles"),
        "sets",
    )

    busy = members.groupBy("id").agg(F.count("*").alias("keys"))
    leaders = members.where("own").join(busy, "id").groupBy("key").agg(
        F.max_by("id", F.struct("keys", "id")).alias("leader")
    )
    led = members.join(leaders, "key").where("id <> leader").select(*_ordered("id", "leader")).distinct()
    links = write_and_read(_linked(led, sets), "links")
    grouped = write_and_read(connected_components(links), "groups")

    sizes = grouped.groupBy("component").agg(F.count("*").alias("group_size"))
    placed = (
        members.join(grouped, F.col("id") == F.col("node"), "left")
        .select("key", "id", "own", F.coalesce("component", "id").alias("component"))
    )
    mixed = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high").select("key")
    apart = (
        placed.join(mixed, "key").select("id", "own", "component").distinct()
        .join(sizes, "component", "left").withColumn("group_size", F.coalesce("group_size", F.lit(1)))
    )
    near = write_and_read(
        apart.join(sets, "id").select("id", "own", "group_size", "component", "shingles")
        .mapInArrow(_neighbourhoods, NEIGHBOURHOOD),
        "neighbourhoods",
    )
    late = write_and_read(_linked(_found_by_looking(near).join(led, ["a", "b"], "left_anti"), sets), "links")
    if late.isEmpty():
        return grouped
    return connected_components(links.union(late))


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose three-word shingle sets are at least 0.9 alike.

    Returns one row for each id: ``doc_id`` (as ``id_col``), ``n_shingles``
    (size of the set) and ``component_id`` (the smallest id reachable over
    links, its own included).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows without an id are returned with a null component. If one id has
    several texts, only the one with the lowest fingerprint counts. An empty
    table gives no rows. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = write_and_read(texts.mapInArrow(_sketches, SKETCH), "sketches")
    named = sketches.where("id is not null").groupBy("id").agg(
        F.min(F.struct("print1", "print2", "n")).alias("of")
    ).select("id", "of.*")
    classes = write_and_read(
        named.where("n > 0").groupBy("print1", "print2", "n").agg(F.min("id").alias("first")), "classes"
    )
    grouped = _components(texts, sketches, classes)
    result = (
        named.join(classes, ["print1", "print2", "n"], "left")
        .join(grouped, F.col("first") == F.col("node"), "left")
        .select(
            F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
            F.coalesce("component", "first", "id").alias("component_id"),
        )
    )
    unnamed = sketches.where("id is null").select("id", "n", F.lit(None).cast("long"))
    return result.union(unnamed)


def documents_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of similar documents in the whole ``documents`` table."""
    return join_similar(read_table(spark, tables_dir, "documents"))
