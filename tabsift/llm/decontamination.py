"""Benchmark decontamination by template matching.

Numbers, names and units become typed placeholders, so that a question keeps
its template when its figures are changed. Windows of template words are
joined by hash between documents and benchmark items. A document is
contaminated where it holds most of an item's windows in place, or a long
unbroken part of them, and fills the item's slots consistently: equal values in
the item are equal in the document, and different ones are different.

Placeholders alone are no template, as any list of numbers would fit them. A
window with fewer than two plain words therefore only matches with equal values.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm.filters import drop_ids
from tabsift.llm.words import U64, as_bytes, mix, span_hashes, window_hashes, word_bounds
from tabsift.session import write_and_read
from tabsift.sources.tables import read_table

WINDOW_WORDS = 5
# Plain words that a window needs to match with other values in its slots.
PLAIN_WORDS = 2
PERCENT_FOUND = 75
# An unbroken quotation of so many words counts, whatever the length of the item.
QUOTED_WORDS = 50
# Size of the bitmap that tells which windows a benchmark can hold: 2**25 bits,
# 4 MB, whatever the size of the benchmark.
FILTER_BITS = 25
# Longest word whose readings are kept for its next occurrence.
REMEMBERED_BYTES = 64

UNITS = (
    "%|°c|°f|am|cents?|cm|days?|dollars?|euros?|ft|g|grams?|h|hours?|inch(?:es)?|kg|km|km/h|l|lb|"
    "liters?|litres?|m|meters?|metres?|mg|miles?|min|minutes?|ml|mm|months?|mph|ounces?|oz|percent|"
    "pm|pounds?|s|seconds?|tons?|weeks?|yards?|years?"
)
EDGES = r"[^\p{L}\p{N}%°$€£]"
NUMBER = regex.compile(rf"{EDGES}*([$€£]?\d[\d.,:/]*)((?:{UNITS})?){EDGES}*", regex.I)
UNIT = regex.compile(rf"{EDGES}*({UNITS}){EDGES}*", regex.I)
NAME = regex.compile(r"\P{L}*(\p{Lu}\p{Ll}+)(?:['’]s)?\P{L}*")
# Bytes that a number, a capital letter or a unit can begin with.
MAY_BE_SLOT = np.zeros(256, dtype=bool)
MAY_BE_SLOT[[*b"%0123456789", *range(65, 91), *range(0xC2, 0xF5)]] = True
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
KINDS = {kind: mix(np.array([k], dtype=U64))[0] for k, kind in enumerate(("number", "unit", "name"), 1)}


def _ends_sentence(raw: bytes, end: int, start: int) -> bool:
    """Whether a sentence or line ends between two neighbouring words."""
    return raw[end - 1 : end] in (b".", b"!", b"?", b":", b'"') or b"\n" in raw[end:start]


def _value(found: regex.Match | None) -> int:
    """A hash other than 0 of what the first group of a match holds; 0 without a match."""
    if not found:
        return 0
    value = found[1].rstrip(".,:/").encode()
    return int.from_bytes(blake2b(value, digest_size=8).digest(), "little") | 1


@lru_cache(maxsize=100_000)
def _readings(word: bytes) -> tuple[int, int, int]:
    """The value of a word as a number, as a unit and as a name; 0 where it is none."""
    text = word.decode("utf-8", "replace")
    if number := NUMBER.fullmatch(text):
        return _value(number), 0, 0
    return 0, _value(UNIT.fullmatch(text.lower())), _value(NAME.fullmatch(text))


def _read(word: bytes) -> tuple[int, int, int]:
    """As ``_readings``, but long words are not remembered."""
    return _readings(word) if len(word) <= REMEMBERED_BYTES else _readings.__wrapped__(word)


def _slot(
    raw: bytes, k: int, starts: np.ndarray, ends: np.ndarray, anywhere: bool
) -> tuple[str, int] | None:
    """Placeholder kind and value of word k; None for a plain word."""
    number, unit, name = _read(raw[starts[k] : ends[k]])
    if number:
        return "number", number
    if k and unit and _read(raw[starts[k - 1] : ends[k - 1]])[0]:
        return "unit", unit
    if name and (anywhere or k and not _ends_sentence(raw, ends[k - 1], starts[k])):
        return "name", name
    return None


def _borders(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many sentences or lines have ended before each word; as ``_ends_sentence`` sees it."""
    lines = np.cumsum(data == 10)
    ended = np.isin(data[ends[:-1] - 1], list(b'.!?:"')) | (lines[starts[1:] - 1] > lines[ends[:-1] - 1])
    return np.concatenate(([0], np.cumsum(ended)))[: len(starts)]


def template(
    text: str | None, anywhere: bool = False, sentences: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template hash, slot value, hash as a plain word, and sentence of each word of a text.

    Numbers, units after a number, and names share one hash for each kind, and
    have a slot value other than 0. A name is a capitalised word that neither
    begins the text or a line nor follows the end of a sentence; with
    ``anywhere``, every capitalised word is one. Other words
    are hashed in lower case without ASCII punctuation; words that are nothing
    but punctuation are left out. Without ``sentences`` they are not told apart.
    """
    raw = as_bytes(text).tobytes()
    lower = as_bytes((text or "").lower())
    starts, ends = word_bounds(lower)
    kept = ~MARKS[lower]
    position = np.concatenate(([0], np.cumsum(kept)))
    first, last = position[starts], position[ends]
    words = span_hashes(lower[kept], first, last)
    plain = words.copy()
    slots = np.zeros(len(words), dtype=U64)
    data = np.frombuffer(raw, dtype=np.uint8)
    starts, ends = word_bounds(data)
    marked = np.flatnonzero(np.logical_or.reduceat(MAY_BE_SLOT[data], starts)) if len(starts) else []
    for k in marked:
        if found := _slot(raw, k, starts, ends, anywhere):
            words[k] = KINDS[found[0]]
            slots[k] = found[1]
    real = (last > first) | (slots > 0)
    sentence = _borders(data, starts, ends)[real] if sentences else np.zeros(0, dtype=np.int64)
    return words[real], slots[real], plain[real], sentence


def template_windows(words: np.ndarray, slots: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words, and whether it depends on the values in its slots."""
    hashes = window_hashes(words, size)
    most_slots = max(size - PLAIN_WORDS, 0)
    if not len(hashes) or np.count_nonzero(slots) <= most_slots:
        return hashes, np.zeros(len(hashes), dtype=bool)
    bound = np.convolve(slots > 0, np.ones(size, dtype=int), "valid") > most_slots
    if not bound.any():
        return hashes, bound
    return np.where(bound, window_hashes(np.where(slots > 0, mix(words ^ slots), words), size), hashes), bound


def short_sentences(
    words: np.ndarray, slots: np.ndarray, sentence: np.ndarray, sizes: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and places of whole sentences or lines, or several in a row, that have one of ``sizes`` in words."""
    begins = np.flatnonzero(np.diff(sentence, prepend=-1, append=-1))
    for size in sizes:
        where = np.intersect1d(begins, begins - size, assume_unique=True)
        if len(where):
            runs = where[:, None] + np.arange(size)
            hashes, _ = template_windows(words[runs].ravel(), slots[runs].ravel(), size)
            yield mix(hashes[::size] + U64(size)), where


def item_windows(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and places of an item's windows in every form, its slot values, and the places that count.

    Copies in another case or with other line breaks show a name as a plain
    word. Each window is given with each of its names as a placeholder and as
    a plain word, so up to 32 times. An item of fewer than five words is one
    window.

    Windows that need equal values would hide an item asked with other ones, so
    they count only in an item that mostly consists of them.
    """
    words, slots, plain, _ = template(text, anywhere=True)
    size = min(len(words), WINDOW_WORDS)
    if not size:
        return words, np.zeros(0, dtype=np.int64), slots, np.zeros(0, dtype=bool)
    n = len(words) - size + 1
    names = words == KINDS["name"]
    hashes, places = [], []
    for form in range(1 << size):
        as_plain = np.array([bool(form >> j & 1) for j in range(size)])
        where = np.flatnonzero(np.all([names[j : j + n] | (not p) for j, p in enumerate(as_plain)], axis=0))
        if not len(where):
            continue
        runs = where[:, None] + np.arange(size)
        chosen = np.where(as_plain, plain[runs], words[runs]).ravel()
        made, _ = template_windows(chosen, np.where(as_plain, U64(0), slots[runs]).ravel(), size)
        hashes.append(made[::size] if size == WINDOW_WORDS else mix(made[::size] + U64(size)))
        places.append(where)
    _, bound = template_windows(words, np.where(names, U64(0), slots), size)
    counts = ~bound if 2 * bound.sum() <= n else np.ones(n, dtype=bool)
    return np.concatenate(hashes), np.concatenate(places), slots, counts


def _windows(allowed: np.ndarray | None, short_sizes: list[int]):
    """A function from batches of ``id, text`` to their template windows.

    With ``allowed``, the texts are documents, and only windows whose bit is
    set are returned, and short sentences of ``short_sizes``. Without it they are
    benchmark items.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column("text")):
                if allowed is None:
                    hashes, where, slots, counts = item_windows(text.as_py())
                    counts = counts[where]
                else:
                    words, slots, _, sentence = template(text.as_py(), sentences=bool(short_sizes))
                    hashes, _ = template_windows(words, slots, WINDOW_WORDS)
                    where = np.arange(len(hashes))
                    if short_sizes:
                        parts = [(hashes, where), *short_sentences(words, slots, sentence, short_sizes)]
                        hashes, where = (np.concatenate(part) for part in zip(*parts))
                    bit = (hashes >> U64(64 - FILTER_BITS)).astype(np.int64)
                    held = np.flatnonzero((allowed[bit >> 3] >> (bit & 7)) & 1)
                    hashes, where = hashes[held], where[held]
                    counts = np.ones(len(where), dtype=bool)
                values = [slots[k : k + WINDOW_WORDS].view(np.int64) for k in where]
                rows += zip([at] * len(where), hashes.view(np.int64), where, values, counts)
            at, hashes, where, values, counts = zip(*rows) if rows else ([], [], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(at, pa.int64())),
                    pa.array(hashes, pa.int64()),
                    pa.array(where, pa.int64()),
                    pa.array(values, pa.list_(pa.int64())),
                    pa.array(counts, pa.bool_()),
                ],
                names=["id", "window", "place", "slots", "counts"],
            )

    return found


def _window_rows(texts: DataFrame, allowed: np.ndarray | None, short_sizes: list[int]) -> DataFrame:
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        _windows(allowed, short_sizes), f"id {kind}, window long, place long, slots array<long>, counts boolean"
    )


def _bitmap(windows: DataFrame) -> np.ndarray:
    """The bits of all windows, as bytes; its size does not depend on their number."""
    bit = F.shiftrightunsigned("window", 64 - FILTER_BITS) + 1
    parts = (
        windows.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    )
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for row in parts:
        start = (row.part - 1) * len(row.bits)
        bits[start : start + len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other values in it.

    Returns one row for each document and item found in it: both ids,
    ``n_windows`` (five-word template windows of the item that count) and
    ``n_found`` (those in the document). These are 75 % at least, or the document
    holds an unbroken run of 50 words of the item. Clean documents have no row.

    An item of fewer than five words is found where it fills whole sentences or
    lines: inside others, such a phrase proves nothing. Null and empty texts match nothing.
    Repeated rows of one id count as one text; rows without an id are reported
    together under a null id. Other columns are not read.
    """
    items = benchmark.select(F.col(item_col).alias("id"), F.col("text"))
    known = write_and_read(_window_rows(items, None, []), "item_windows")
    sizes = known.groupBy(F.col("id").alias("item")).agg(
        F.count_distinct(F.when(F.col("counts"), F.col("place"))).alias("n_windows")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    short = known.select(F.size("slots").alias("size")).where(F.col("size") < WINDOW_WORDS).distinct()
    hits = _window_rows(texts, _bitmap(known), sorted(row["size"] for row in short.collect()))

    # One placement of an item in a document: all its words are moved equally far.
    # A name that the document shows as a plain word is the item's own.
    # A short item ends before the five words whose slots the document shows.
    slot_pairs = F.filter(
        F.zip_with(
            "i.slots", F.slice("d.slots", 1, F.size("i.slots")), lambda a, b: F.struct(a.alias("asked"), F.when(b == 0, a).otherwise(b).alias("given"))
        ),
        lambda s: s["asked"] != 0,
    )
    placed = (
        hits.alias("d").join(known.alias("i"), "window")
        .select(
            F.col("d.id").alias("doc"), F.col("i.id").alias("item"), F.col("i.place").alias("place"), F.col("i.counts").alias("counts"),
            (F.col("d.place") - F.col("i.place")).alias("moved"), slot_pairs.alias("filled"),
        )
        .groupBy("doc", "item", "moved")
        .agg(
            F.collect_set("place").alias("places"),
            F.collect_set(F.when(F.col("counts"), F.col("place"))).alias("counted"),
            F.array_distinct(F.flatten(F.collect_set("filled"))).alias("filled"),
        )
    )
    one_to_one = (
        (F.size("filled") == F.size(F.array_distinct(F.transform("filled", lambda s: s["asked"]))))
        & (F.size("filled") == F.size(F.array_distinct(F.transform("filled", lambda s: s["given"]))))
    )
    # In a run, the place so many windows further on is just as far away.
    further = QUOTED_WORDS - WINDOW_WORDS
    ordered = F.array_sort("places")
    quoted = (F.size("places") > further) & F.exists(
        F.zip_with(ordered, F.slice(ordered, further + 1, F.size("places")), lambda a, b: F.coalesce(b - a, F.lit(0))),
        lambda distance: distance == further,
    )
    return (
        placed.where(one_to_one).select("doc", "item", quoted.alias("quoted"), F.explode_outer("counted").alias("place"))
        .groupBy("doc", "item")
        .agg(F.count_distinct("place").alias("n_found"), F.max("quoted").alias("quoted"))
        .join(sizes, "item")
        .where((100 * F.col("n_found") >= PERCENT_FOUND * F.col("n_windows")) | F.col("quoted"))
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "n_windows", "n_found")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without those that hold a benchmark item, in the same columns.

    Rows without an id cannot be told apart: all go if any of them holds one.
    """
    found = contaminated_documents(docs, benchmark, id_col, text_col)
    return drop_ids(docs, found.select(id_col), id_col)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return contaminated_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
