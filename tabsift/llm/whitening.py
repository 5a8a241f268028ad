"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of a covariance matrix are found without forming the
matrix. A block of directions Q is multiplied by it in passes over the
vectors: every task centres its vectors X and returns XᵀXQ, a small matrix.
Several passes make up a Chebyshev polynomial of the covariance, which damps
all directions below the wanted ones. QR and Rayleigh-Ritz steps on the driver
then sort the block, until the residuals show that it holds eigenvectors.

Vectors are turned into whole numbers first, so that sums over them are exact
and equal vectors are recognised as such.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsift.session import write_and_read
from tabsift.sources.tables import read_table

COMPONENTS = 16
GRID = 64  # steps per unit of an embedding entry
OFFSET = 1_000_000
# Entries beyond this size have no whole number that 64 bits hold safely.
LARGEST_ENTRY = 2.0**40

DEGREE = 10
MOST_CYCLES = 60
RESIDUAL = 1e-13  # of the largest eigenvalue
SMALLEST_SHARE = 1e-12  # smaller eigenvalues, as a share of the largest, are rounding errors


@dataclass(frozen=True)
class Whitener:
    """What whitening needs: counts, exact sums and the leading eigenvectors."""

    n: int
    sums: np.ndarray  # whole numbers, one for each dimension
    values: np.ndarray  # eigenvalues, falling
    vectors: np.ndarray  # unit eigenvectors, one a column
    trace: float
    identity_error: float

    @property
    def base(self) -> np.ndarray:
        """The whole number next to each dimension's mean."""
        return np.array([round(int(s) / self.n) for s in self.sums], dtype=np.int64)


def on_grid(vector: str = "embedding") -> F.Column:
    """``floor(64 * entry) + 1000000`` for each entry; null if an entry is unusable."""
    doubles = F.col(vector).cast("array<double>")
    usable = F.forall(doubles, lambda c: F.coalesce(F.abs(c) < LARGEST_ENTRY, F.lit(False)))
    return F.when(
        usable & (F.size(vector) > 0), F.transform(doubles, lambda c: F.floor(c * GRID) + OFFSET)
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _centred(x: np.ndarray, base: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Whole numbers less their mean, which is ``base + rest``; the first step is exact."""
    return (x - base) - rest


def _summed(fit: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum of ``of_batch`` over all vectors; each task returns one array."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(_matrix(batch.column("x"), width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([total.ravel()], pa.list_(pa.float64()))], names=["part"]
            )

    parts = fit.select("x").mapInArrow(partial, "part array<double>")
    return parts.agg(Summarizer.sum(array_to_vector("part")).alias("total")).first()["total"].toArray()


def _filtered(
    apply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, cut: float, top: float
) -> np.ndarray:
    """The block under a Chebyshev polynomial that stays small between 0 and ``cut``.

    Each step of the recurrence is one pass over the vectors. The values are
    scaled so that a direction at ``top`` keeps its length.
    """
    half = cut / 2
    scale = half / (top - half)
    first_scale = scale
    before, now = block, (apply(block) - half * block) * (scale / half)
    for _ in range(DEGREE - 1):
        after_scale = 1 / (2 / first_scale - scale)
        after = 2 * after_scale / half * (apply(now) - half * now) - scale * after_scale * before
        before, now, scale = now, after, after_scale
    return now


def leading_eigenvectors(
    apply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a symmetric non-negative matrix, with eigenvectors.

    ``apply`` multiplies the matrix by a block of columns. The block holds as
    many directions again as are wanted, so that close eigenvalues just below
    the wanted ones don't slow it down. One of them is replaced by a random one
    in each cycle, to let in an eigenvector that the first block missed. The
    search ends when every wanted residual is down to rounding error.
    """
    random = np.random.default_rng(7)
    size = min(width, 2 * wanted + 4)
    block = np.linalg.qr(random.standard_normal((width, size)))[0]
    best = np.inf
    for _ in range(MOST_CYCLES):
        image = apply(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        if values[0] <= 0 or residual <= RESIDUAL * values[0]:
            break
        if residual > best / 2 and best <= 100 * RESIDUAL * values[0]:
            break  # rounding errors of the sums allow no more
        best = min(best, residual)
        cut = max(values[-1], SMALLEST_SHARE * values[0])
        if size < width and cut < values[0]:
            block[:, -1] = random.standard_normal(width)
            block = _filtered(apply, block, cut, values[0])
        block = np.linalg.qr(block)[0]
    else:
        raise ArithmeticError(f"no eigenvectors after {MOST_CYCLES} cycles, residual {residual}")
    real = values[:wanted] > SMALLEST_SHARE * max(values[0], 0)
    return values[:wanted][real], block[:, :wanted][:, real]


def fit_whitener(fit: DataFrame, components: int = COMPONENTS) -> Whitener | None:
    """Fit on a table of distinct whole-number vectors ``x``; None if it is empty."""
    sizes = fit.agg(F.count("*"), F.max(F.size("x"))).first()
    n, width = sizes
    if not n:
        return None
    exact = (
        fit.select(F.posexplode("x").alias("at", "value")).groupBy("at")
        .agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("total")).collect()
    )
    sums = np.zeros(width, dtype=object)
    for row in exact:
        sums[row["at"]] = int(row["total"])
    base = np.array([round(s / n) for s in sums], dtype=np.int64)
    rest = np.array([(int(s) - int(b) * n) / n for s, b in zip(sums, base)])

    def apply(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = _centred(x, base, rest)
            return centred.T @ (centred @ block)

        return _summed(fit, product, width).reshape(block.shape) / n

    trace = _summed(fit, lambda x: np.array([np.square(_centred(x, base, rest)).sum()]), width)[0] / n
    values, vectors = leading_eigenvectors(apply, width, min(components, width))
    error = 0.0
    if len(values):
        scaled = vectors / np.sqrt(values)

        def spread(x: np.ndarray) -> np.ndarray:
            white = _centred(x, base, rest) @ scaled
            return white.T @ white

        found = _summed(fit, spread, width).reshape(len(values), -1) / n
        error = float(np.abs(found - np.eye(len(values))).max())
    return Whitener(n, sums, values, vectors, float(trace), error)


WHITENED = (
    "id long, component int, n long, deviation long, whitened double, explained double, "
    "identity_error double"
)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Exact ``sum((n * x - sums)^2)`` of each row."""
    rest = np.array([int(b) * n - int(s) for b, s in zip(base, sums)], dtype=np.int64)
    near = x - base
    if (int(np.abs(near).max(initial=0)) * n + int(np.abs(rest).max(initial=0))) ** 2 * x.shape[1] >= 2**63:
        exact = (near.astype(object) * n + rest.astype(object)) ** 2
        return exact.sum(axis=1).astype(np.int64)  # raises an error if 64 bits can't hold it
    return np.square(near * n + rest).sum(axis=1)


def whiten(
    vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Project embeddings on the leading components, each scaled to variance 1.

    The components are fitted on the distinct vectors, each counted once. Rows
    are dropped if their vector is null or empty, holds a null, NaN or infinite
    entry or one beyond 2^40, or is not as long as the longest usable one.
    Repeated rows are returned as often as they come.

    Returns a row for each remaining row and component: the id, ``component``
    (from 1, by falling variance), ``n`` (distinct vectors), ``deviation``
    (exact squared distance from the mean, times n²), ``whitened``,
    ``explained`` (the component's share of the total variance) and
    ``identity_error`` (how far the covariance of the whitened distinct vectors
    is from the identity at most). Components without variance are left out, so
    an empty table or one with a single distinct vector gives no rows. Other
    columns are not read.
    """
    rows = write_and_read(
        vectors.select(F.col(id_col).cast("long").alias("id"), on_grid(vector_col).alias("x"))
        .where("x is not null"),
        "vectors",
    )
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.where(F.size("x") == width)
    model = fit_whitener(write_and_read(rows.select("x").distinct(), "distinct_vectors"), components)
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], WHITENED).withColumnRenamed("id", id_col)
    base = model.base
    rest = np.array([(int(s) - int(b) * model.n) / model.n for s, b in zip(model.sums, base)])
    scaled = model.vectors / np.sqrt(model.values)
    shares = model.values / model.trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = scaled.shape[1]
        for batch in batches:
            m = batch.num_rows
            if not m:
                continue
            x = _matrix(batch.column("x"), width)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(np.repeat(np.arange(m), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * k, model.n, dtype=np.int64)),
                    pa.array(np.repeat(_deviations(x, model.n, model.sums, base), k)),
                    pa.array((_centred(x, base, rest) @ scaled).ravel()),
                    pa.array(np.tile(shares, m)),
                    pa.array(np.full(m * k, model.identity_error)),
                ],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, WHITENED).withColumnRenamed("id", id_col)


def embeddings_whitened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``embeddings`` table on its 16 leading components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
