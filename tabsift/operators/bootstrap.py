"""Bootstrap intervals of F1 and ROC area in one pass over ordered scores.

Drawing n rows with replacement gives each row a random weight, which for
large n follows a Poisson distribution. Equal rows can share one draw: c of
them together weigh Poisson(c). So rows are first counted by score, prediction
and label, and every count draws one weight for each resample. The draws
depend on the seed and on the values alone, not on the order of rows.

All resamples then go through the same sums at once. A task sums up the range
of scores that it holds, and the few sums of each range are put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 2000
TAIL_PERCENT = 2.5
SUMS = ["positives", "negatives", "wins", "tp", "fp", "fn"]


def _weights(seed: int, cell: tuple, count: int, resamples: int) -> np.ndarray:
    """The true count, then its weight in each resample."""
    key = hashlib.blake2b(repr((seed, *cell)).encode(), digest_size=16).digest()
    drawn = np.random.Generator(np.random.Philox(key=np.frombuffer(key, dtype=np.uint64)))
    return np.concatenate([[count], drawn.poisson(count, resamples)]).astype(float)


class _RangeSums:
    """Running sums over cells that arrive by rising score."""

    def __init__(self, first_score: float, width: int) -> None:
        self.first_score = first_score
        self.sums = {name: np.zeros(width) for name in SUMS}
        self.tied = {0.0: np.zeros(width), 1.0: np.zeros(width)}
        self.score = first_score

    def add(self, score: float, prediction: float, label: float, weights: np.ndarray) -> None:
        if score != self.score:
            self.close_ties()
            self.score = score
        self.tied[label] += weights
        if prediction == 1:
            self.sums["tp" if label == 1 else "fp"] += weights
        elif label == 1:
            self.sums["fn"] += weights

    def close_ties(self) -> None:
        """Each positive wins against lower negatives, and half against equal ones."""
        positive, negative = self.tied[1.0], self.tied[0.0]
        self.sums["wins"] += positive * (self.sums["negatives"] + negative / 2)
        self.sums["positives"] += positive
        self.sums["negatives"] += negative
        self.tied = {label: np.zeros_like(positive) for label in self.tied}


def _sum_ranges(by: list[str], seed: int, resamples: int):
    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, sums = None, None

        def row() -> pd.DataFrame:
            sums.close_ties()
            return pd.DataFrame([[*group, sums.first_score, *[sums.sums[name] for name in SUMS]]],
                                columns=[*by, "first_score", *SUMS])

        for frame in frames:
            for cell in frame.itertuples(index=False, name=None):
                *of, score, prediction, label, count = cell
                if of != group:
                    if group is not None:
                        yield row()
                    group, sums = of, _RangeSums(score, resamples + 1)
                sums.add(score, prediction, label, _weights(seed, cell[:-1], count, resamples))
        if group is not None:
            yield row()

    return summed


def _intervals(by: list[str]):
    def of_group(ranges: pd.DataFrame) -> pd.DataFrame:
        ranges = ranges.sort_values("first_score")
        total = {name: np.zeros(len(ranges["tp"].iloc[0])) for name in SUMS}
        for row in ranges.itertuples(index=False):
            total["wins"] += row.positives * total["negatives"]
            for name in SUMS:
                total[name] = total[name] + getattr(row, name)
        pairs = total["positives"] * total["negatives"]
        drawn = pairs > 0
        if not drawn[0]:
            return pd.DataFrame(columns=[*by, "metric", "n", "value", "low", "high"])
        found = 2 * total["tp"]
        claimed = found + total["fp"] + total["fn"]
        metrics = {
            "f1": np.divide(found, claimed, out=np.zeros_like(found), where=claimed > 0),
            "auc": np.divide(total["wins"], pairs, out=np.zeros_like(pairs), where=drawn),
        }
        n = int(total["positives"][0] + total["negatives"][0])
        rows = []
        for metric, values in metrics.items():
            resampled = values[1:][drawn[1:]]
            limits = (
                np.percentile(resampled, [TAIL_PERCENT, 100 - TAIL_PERCENT]) if len(resampled) else [values[0]] * 2
            )
            rows.append([*[ranges[c].iloc[0] for c in by], metric, n, values[0], *limits])
        return pd.DataFrame(rows, columns=[*by, "metric", "n", "value", "low", "high"])

    return of_group


def metric_intervals(
    scored: DataFrame, by: list[str], score: str = "probability", seed: int = 42, resamples: int = RESAMPLES
) -> DataFrame:
    """F1 of the stored predictions and ROC area of each group, with 95 % intervals.

    ``scored`` has the text columns ``by``, ``score``, ``prediction`` and a 0/1
    ``label`` without nulls. A group without both labels has no rows, and
    resamples that lack one are left out.
    """
    cells = scored.groupBy(
        *by, F.col(score).cast("double").alias("score"), F.col("prediction").cast("double").alias("prediction"),
        F.col("label").cast("double").alias("label"),
    ).agg(F.count("*").alias("count"))
    groups = ", ".join(f"`{c}` string" for c in by)
    sums = ", ".join(f"{name} array<double>" for name in SUMS)
    order = [*by, "score", "prediction", "label"]
    ranges = (
        # Equal scores must meet in one range.
        cells.repartitionByRange(*by, "score").sortWithinPartitions(*order)
        .mapInPandas(_sum_ranges(by, seed, resamples), f"{groups}, first_score double, {sums}")
    )
    return ranges.groupBy(*by).applyInPandas(
        _intervals(by), f"{groups}, metric string, n bigint, value double, low double, high double"
    )
