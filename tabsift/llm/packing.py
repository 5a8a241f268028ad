"""Packing documents into training sequences of a fixed number of tokens.

Where a document goes depends only on its length, so the packing is planned
from the count of each length, which has at most as many entries as a
sequence has tokens. Documents above a third of a sequence are matched
greedily, at most two in each sequence; smaller ones then go into the
narrowest gaps that hold them. Every document finds its place in the plan by
its rank among the documents of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabsift.session import write_and_read
from tabsift.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
# Rows that are ranked together in one task, on average.
BLOCK_ROWS = 50_000

# How the vocabulary splits lower-cased text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Printable ASCII and precomposed Latin letters: other words are left to the library.
PLAIN = regex.compile(r"[!-~À-ɏ]+")
CACHED_WORDS = 400_000
# str.split() also cuts at these four, but the vocabulary has tokens for them.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORDS = regex.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_letters() -> dict[int, str]:
    """The visible letter that stands for each byte in byte-level vocabularies."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordTokens(dict):
    """The ids of each white-space separated word, as little-endian 32-bit numbers.

    No token of this vocabulary crosses white space, so a text's ids are those
    of its words in turn. Words are looked up once and remembered up to a limit.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = byte_letters()
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if PLAIN.fullmatch(word) and not any(s in word for s in self.special):
            found = b"".join([self.parts.get(p) or self._part(p) for p in SPLIT.findall(word.lower())])
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = np.array(ids, dtype="<u4").tobytes()
        self[word] = found
        return found

    def _part(self, part: str) -> bytes:
        spelled = "".join([self.letters[b] for b in part.encode()])
        ids = [token.id for token in self.tokenizer.model.tokenize(spelled)]
        found = self.parts[part] = np.array(ids, dtype="<u4").tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
            self.parts.clear()
        text = text or ""
        words = WORDS.findall(text) if any(s in text for s in SEPARATORS) else text.split()
        return b"".join(map(self.__getitem__, words))


_loaded: dict[str, WordTokens] = {}


def _encoder(definition: str) -> WordTokens:
    """The tokenizer of this definition, kept by the worker from task to task."""
    if definition not in _loaded:
        _loaded[definition] = WordTokens(definition)
    return _loaded[definition]


def token_pieces(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = CAPACITY,
) -> DataFrame:
    """The token ids of each document and the end id 0, cut into pieces.

    Only documents of more than ``capacity`` ids are cut; all their pieces but
    the last are full. Returns the id, ``piece`` (from 0), ``start`` (ids
    before it), ``length`` and ``ids`` (binary, little-endian 32-bit numbers).
    A null or empty text is the end id alone. The tokenizer's definition is
    read here and sent along, so workers need no such file.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[start : start + 4 * capacity]
                    rows.append((at, k, start // 4, len(piece) // 4, piece))
            at, *columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at, pa.int64()))]
                + [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["id", "piece", "start", "length", "ids"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids binary"
    ).withColumnRenamed("id", id_col)


@dataclass
class Bins:
    """Neighbouring sequences that are filled alike so far."""

    first: int
    count: int
    used: int


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Where the items of each length go.

    Returns runs ``(length, rank, items, sequence, each, offset)``: from this
    rank on, so many items of the length fill the sequences from ``sequence``
    on, ``each`` of them per sequence, starting at ``offset`` there.
    """
    left = {size: n for size, n in counts.items() if n}
    placed = dict.fromkeys(left, 0)
    runs: list[tuple[int, ...]] = []
    gaps: list[list[Bins]] = [[] for _ in range(capacity + 1)]
    made = 0

    def put(size: int, items: int, bins: Bins, each: int) -> None:
        runs.append((size, placed[size], items, bins.first, each, bins.used))
        placed[size] += items
        left[size] -= items
        bins.used += size * each
        gaps[capacity - bins.used].append(bins)

    large = sorted((size for size in left if 3 * size > capacity), reverse=True)
    for size in large:
        while left[size]:
            partner = next((p for p in large if p <= size and p + size <= capacity and left[p]), None)
            if partner == size and left[size] == 1:
                partner = next((p for p in large if p < size and left[p]), None)
            if partner == size:
                count = left[size] // 2
                put(size, 2 * count, Bins(made, count, 0), 2)
            else:
                count = min(left[size], left[partner]) if partner else left[size]
                bins = Bins(made, count, 0)
                put(size, count, bins, 1)
                if partner:
                    gaps[capacity - size].pop()
                    put(partner, count, bins, 1)
            made += count

    for size in sorted((size for size in left if 3 * size <= capacity), reverse=True):
        gap = size
        while left[size]:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap > capacity:
                count = -(-left[size] // (capacity // size))
                gaps[capacity].append(Bins(made, count, 0))
                made += count
                gap = capacity
            bins, each = gaps[gap].pop(), gap // size
            full = min(bins.count, left[size] // each)
            if full < bins.count:  # the others stay as they are
                gaps[gap].append(Bins(bins.first + full, bins.count - full, bins.used))
            if full:
                put(size, full * each, Bins(bins.first, full, bins.used), each)
            else:  # the last few items share one sequence
                rest = gaps[gap].pop()
                if rest.count > 1:
                    gaps[gap].append(Bins(rest.first + 1, rest.count - 1, rest.used))
                put(size, left[size], Bins(rest.first, 1, rest.used), left[size])
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each row of ``pieces`` a ``sequence_id`` and its ``offset`` there.

    ``length`` must be 1 to ``capacity``; rows of other lengths, null too, are
    left out. Other columns stay as they are. Sequences have no gaps before
    their end. ``pieces`` is read twice and must give the same rows each time,
    as a written table does.
    """
    spark = pieces.sparkSession
    fits = pieces.where(F.col("length").between(1, capacity))
    counts = {row.length: row["count"] for row in fits.groupBy("length").count().collect()}
    runs = spark.createDataFrame(
        plan_packing(counts, capacity),
        "run_length long, run_rank long, items long, sequence long, each long, run_offset long",
    )
    # Ranks among equal lengths: within blocks of rows, after the blocks before.
    blocks = max(1, sum(counts.values()) // BLOCK_ROWS)
    known = [c for c in pieces.columns if c != "ids"]
    fits = fits.withColumn("_block", F.pmod(F.xxhash64(*known), F.lit(blocks)))
    before = (
        fits.groupBy("length", "_block").agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(Window.partitionBy("length").orderBy("_block")) - F.col("_rows"),
        )
        .select(F.col("length").alias("_length"), F.col("_block").alias("_of"), "_before")
    )
    place = F.row_number().over(Window.partitionBy("_block", "length").orderBy(*known)) - 1
    ranked = (
        fits.withColumn("_place", place)
        .join(before, (F.col("length") == F.col("_length")) & (F.col("_block") == F.col("_of")))
        .withColumn("_rank", F.col("_before") + F.col("_place"))
    )
    # The plan has a few runs for each length, whatever the number of documents.
    inside = F.col("_rank") - F.col("run_rank")
    return (
        ranked.join(
            F.broadcast(runs),
            (F.col("length") == F.col("run_length")) & (inside >= 0) & (inside < F.col("items")),
        )
        .withColumn("sequence_id", F.col("sequence") + F.floor(inside / F.col("each")))
        .withColumn("offset", F.col("run_offset") + F.pmod(inside, F.col("each")) * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def default_tokenizer() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Documents as token pieces with their ids and their place in a sequence."""
    return pack(write_and_read(token_pieces(docs, tokenizer_path or default_tokenizer()), "pieces"))


def document_packing(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Packing of the whole ``documents`` table, with a checksum of each piece's ids."""
    pieces = token_pieces(
        read_table(spark, tables_dir, "documents"), tokenizer_path or default_tokenizer()
    )
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(write_and_read(checked, "pieces"))
