"""Text quality by logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader updates on a bounded
sample of labelled documents, and every document is scored as a sparse dot
product. Words count in two views: their letters, and their shape (runs of
capitals, small letters, digits and single marks), which also tells repeated
words. So the model recognises shouting or symbol noise in words that it has
never seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.llm.words import LOWER, SPACE, U64, as_bytes, mix, span_hashes, window_hashes, word_bounds
from tabsift.sources.tables import read_table

# Labelled documents to train on at most, in the order of a hash of their id.
TRAIN_ROWS = 8_000
EPOCHS = 3
HASH_BITS = 18
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3)
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.5
GOOD_SCORE = 0.3

SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[65:91] = ord("A")
SHAPE[97:123] = ord("a")
SHAPE[128:] = ord("a")
SHAPE[48:58] = ord("0")
SHAPE[SPACE] = ord(" ")


def _view(words: np.ndarray, sizes: tuple[int, ...], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of the n-grams of one view, of length 1 together."""
    grams = np.concatenate([mix(window_hashes(words, n) + U64(seed + n)) for n in sizes])
    index, counts = np.unique(grams >> U64(64 - HASH_BITS), return_counts=True)
    values = np.log1p(counts)
    return index.astype(np.int64), values / max(np.sqrt((values**2).sum()), 1e-9)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sparse features of a text; feature 0 is always there with value 1."""
    data = as_bytes(text)
    starts, ends = word_bounds(data)
    words = span_hashes(LOWER[data], starts, ends)
    shape = SHAPE[data]
    shape = shape[np.concatenate(([True], shape[1:] != shape[:-1]))[: len(shape)]]
    shapes = span_hashes(shape, *word_bounds(shape))
    shapes[1:] += (words[1:] == words[:-1]).astype(U64)
    of_words, of_shapes = _view(words, WORD_NGRAMS, 0), _view(shapes, SHAPE_NGRAMS, 100)
    return (
        np.concatenate(([0], of_words[0], of_shapes[0])),
        np.concatenate(([1.0], of_words[1], of_shapes[1])),
    )


def _probability(margin: float) -> float:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def train(texts: list[str | None], labels: np.ndarray) -> np.ndarray:
    """Weights of the model after some passes over the rows."""
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * L1 - z
        return np.where(np.abs(z) <= L1, 0, shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2))

    rows = [features(text) for text in texts]
    for _ in range(EPOCHS):
        for (index, values), label in zip(rows, labels):
            w = weights(z[index], n[index])
            slope = (_probability(w @ values) - label) * values
            rate = (np.sqrt(n[index] + slope**2) - np.sqrt(n[index])) / ALPHA
            # Views can hash to one feature: add up what each of them changes.
            np.add.at(z, index, slope - rate * w)
            np.add.at(n, index, slope**2)
    return weights(z, n).astype(np.float32)


def _held_out(id_col: str) -> F.Column:
    """One id in five, chosen by a checksum, is never trained on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Weights fitted to at most ``TRAIN_ROWS`` labelled documents outside the held-out part."""
    sample = (
        labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull() & ~_held_out(id_col))
        .groupBy(F.col(id_col).alias("id")).agg(F.max("quality").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(TRAIN_ROWS)
    )
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), "id"
    )

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sample(frac=1, random_state=1) if len(frame) > 1 else frame
        return pd.DataFrame({"weights": [train(list(frame["text"]), frame["label"].to_numpy()).tobytes()]})

    ordered = rows.dropDuplicates(["id"]).withColumn("model", F.lit(1))
    fitted = ordered.groupBy("model").applyInPandas(
        lambda frame: fit(frame.sort_values("id")), "weights binary"
    ).first()
    return np.frombuffer(fitted.weights, np.float32) if fitted else np.zeros(1 << HASH_BITS, np.float32)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every document: the id, ``held_out``, ``score`` and ``predicted``.

    ``score`` is the probability of a good text and ``predicted`` is 1 from 0.3
    on. Null and empty texts are scored by the model's constant part; without
    any labels every score is 0.5. One row for each input row. Rows without an
    id are scored but not trained on; of several texts with one id, any one
    may be trained on.
    """
    weights = fit_quality(docs, labels, id_col, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                index, values = features(text.as_py())
                scores.append(float(_probability(weights[index] @ values)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores, pa.float64())], names=["id", "score"]
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(score, f"id {kind}, score double").select(
        F.col("id").alias(id_col), _held_out("id").alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels``."""
    return score_quality(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )
