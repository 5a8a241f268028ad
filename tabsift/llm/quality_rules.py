"""Quality rules with an isolation forest over the rule statistics.

Fixed rules reject texts that are too short or repeat themselves. The others
are judged by all rule statistics together. Trees of random splits, grown on
good documents, isolate unusual ones after few splits, so a short average path
marks an anomaly. That also holds for values that are common by themselves but
not side by side. The score from which a document is rejected is calibrated on
all labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm.filters import drop_ids
from tabsift.llm.words import SPACE, as_bytes, span_hashes, window_hashes, word_bounds
from tabsift.session import write_and_read
from tabsift.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

TREES = 100
TREE_ROWS = 256
TREE_DEPTH = 10
# About so many good labelled documents, chosen by a hash of their id, are what the
# trees are drawn from.
FIT_ROWS = 20_000
# Share of the good labelled documents that the score may reject.
GOOD_REJECTED = 0.002

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What the forest looks at.
FEATURES = ["symbols_per_word", "upper_share", "dup_line_share", "repeat_share", "log_chars_per_word"]
# Splits may fall outside the values at hand by so many times their range or, if that
# is larger, the statistic's standard deviation. Values never seen are then isolated too.
MARGIN = 1.0


def repeated_words(hashes: np.ndarray) -> int:
    """Words that stand in an eight-word window found twice or more."""
    windows = window_hashes(hashes, REPEAT_WINDOW)
    if not len(windows):
        return 0
    _, group, sizes = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(sizes[group] > 1)
    cover = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(cover[:-1])))


def text_statistics(text: str | None) -> tuple:
    """The counts and shares of one text; see ``COUNTS`` and ``FEATURES``."""
    data = as_bytes(text)
    starts, ends = word_bounds(data)
    n = len(starts)
    points = int(np.count_nonzero(~SPACE[data] & ((data & 0xC0) != 0x80)))
    symbols = int(np.count_nonzero(SYMBOLS[data]))
    lines = Counter(line for line in data.tobytes().split(b"\n") if line.strip())
    dup_lines = lines.total() - len(lines)
    repeats = repeated_words(span_hashes(data, starts, ends))
    return (
        n, points, symbols, dup_lines, repeats,
        symbols / max(n, 1), int(np.count_nonzero(UPPER[data])) / max(points, 1),
        dup_lines / max(lines.total(), 1), repeats / max(n, 1), float(np.log(max(points, 1) / max(n, 1))),
    )


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(text.as_py()) for text in batch.column("text")]
        columns = list(zip(*rows)) or [[]] * (len(COUNTS) + len(FEATURES))
        kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(FEATURES)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            names=["id", *COUNTS, *FEATURES],
        )


def _mean_path(n: float) -> float:
    """Average depth at which a random tree over n rows tells a row apart."""
    return 0.0 if n <= 1 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_tree(rows: np.ndarray, spread: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A tree of random splits: for each node its feature (-1 for a leaf), cut,
    left child (the right one follows it) and path length.

    A statistic without ``spread``, such as the symbols of texts that have none,
    is split right above its only value.
    """
    nodes: list[list[float]] = [[-1, 0, 0, 0]]
    todo = [(0, rows, 0)]
    while todo:
        at, here, depth = todo.pop()
        if depth == TREE_DEPTH or len(here) < 2:
            nodes[at][3] = depth + _mean_path(len(here))
            continue
        low, high = here.min(axis=0), here.max(axis=0)
        feature = int(rng.integers(here.shape[1]))
        margin = MARGIN * max(high[feature] - low[feature], spread[feature])
        cut = rng.uniform(low[feature] - margin, high[feature] + margin)
        nodes[at] = [feature, cut, len(nodes), 0]
        left = here[:, feature] <= cut
        todo += [(len(nodes), here[left], depth + 1), (len(nodes) + 1, here[~left], depth + 1)]
        nodes += [[-1, 0, 0, 0], [-1, 0, 0, 0]]
    return np.array(nodes)


def fit_forest(rows: np.ndarray, seed: int = 1) -> list[np.ndarray]:
    """Trees over random subsets of the rows; none if there are no rows."""
    rng = np.random.default_rng(seed)
    size = min(TREE_ROWS, len(rows))
    if not size:
        return []
    spread = rows.std(axis=0)
    return [grow_tree(rows[rng.choice(len(rows), size, replace=False)], spread, rng) for _ in range(TREES)]


def anomaly_scores(forest: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """0 to 1 for each row; the higher, the fewer splits isolate it."""
    if not forest:
        return np.zeros(len(rows))
    paths = np.zeros(len(rows))
    every = np.arange(len(rows))
    for tree in forest:
        at = np.zeros(len(rows), dtype=np.int64)
        for _ in range(TREE_DEPTH):
            feature = tree[at, 0].astype(np.int64)
            right = rows[every, feature] > tree[at, 1]
            at = np.where(feature < 0, at, tree[at, 2].astype(np.int64) + right)
        paths += tree[at, 3]
    return 2.0 ** (-paths / len(forest) / _mean_path(TREE_ROWS))


def _threshold(scored: DataFrame, labels: DataFrame) -> float:
    """The score from which a document is rejected.

    It rejects at most ``GOOD_REJECTED`` of the good labelled documents, and
    among such scores it is the highest that catches as many bad ones as the
    lowest. All labelled documents are counted, by score in steps of a
    thousandth, which bounds what reaches the driver. Without labels that
    call for a limit nothing is rejected.
    """
    known = labels.groupBy("id").agg((F.max("quality") == 1).alias("good"))
    steps = (
        scored.join(known, "id")
        .groupBy(F.floor(F.col("anomaly") * 1000).alias("step"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .orderBy(F.desc("step")).collect()
    )
    allowed = GOOD_REJECTED * sum(row.good for row in steps)
    rejected, limit = 0, 2.0
    for row in steps:
        rejected += row.good
        if rejected > allowed:
            break
        if row.bad:
            limit = row.step / 1000
    return limit


def judge_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rule statistics and verdict of every document.

    ``labels`` has the id column and ``quality`` (1 good, 0 bad). Returns
    the id, the counts of ``COUNTS``, ``base_failed`` (fewer than 20 words, or
    more than 30 % of the words in repeated eight-word windows), ``anomaly``
    (0 to 1) and ``kept``. One row for each input row.

    A null or empty text has no words and fails. Rows without an id are judged
    like others but teach nothing. Without good labels only the fixed rules reject. Labels that are null, or contradict each
    other for one id, count as given: an id with a good label counts as good.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, " + ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in FEATURES])
    stats = write_and_read(
        texts.mapInArrow(_statistics, schema).withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        ),
        "rule_statistics",
    )
    labels = labels.select(F.col(id_col).alias("id"), "quality").where("quality is not null")
    passed = stats.where("not base_failed")
    good = passed.join(
        labels.groupBy("id").agg((F.max("quality") == 1).alias("good")).where("good").select("id"), "id"
    )
    share = FIT_ROWS / max(good.count(), FIT_ROWS)
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = good.where(chosen).select(*FEATURES).toPandas().to_numpy(dtype=float)
    forest = fit_forest(sample[np.lexsort(sample.T)])

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["anomaly"] = anomaly_scores(forest, frame[FEATURES].to_numpy(dtype=float))
            yield frame[["id", *COUNTS, "base_failed", "anomaly"]]

    counts = ", ".join(f"{c} long" for c in COUNTS)
    scored = write_and_read(
        stats.mapInPandas(score, f"id {kind}, {counts}, base_failed boolean, anomaly double"),
        "anomaly_scores",
    )
    limit = _threshold(scored.where("not base_failed"), labels)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit)).withColumnRenamed("id", id_col)


def keep_good(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents that the rules keep, with the columns of ``docs``.

    Rows without an id cannot be told apart and are dropped if any of them fails.
    """
    verdicts = judge_quality(docs, labels, id_col, text_col)
    return drop_ids(docs, verdicts.where("not kept").select(id_col), id_col)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule verdicts of the whole ``documents`` table, calibrated on ``labels``."""
    return judge_quality(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )
