"""Whitening of embeddings by the principal components of their exact covariance.

Tasks add up products of centred whole numbers, so the covariance is exact for
ordinary sizes. Its eigenvectors are found in single precision and corrected in higher
precision by matrix products alone: every step (Ogita and Aishima) about doubles the
correct digits. Eigenvectors of eigenvalues too close to tell apart span the right space
but are mixed within it; a small eigenproblem in that space, shifted to its own
eigenvalues, separates them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.frames import add_columns
from tierlake.session import fresh_folder

LARGEST = 1 << 52  # whole numbers up to here are exact as doubles
STEPS = 30


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns, of a symmetric matrix in any precision."""
    kind = np.longdouble
    size = float(np.abs(matrix).max(initial=0)) or 1.0
    scaled, one = matrix.astype(kind) / size, np.eye(len(matrix), dtype=kind)
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(kind)
    noise = 4 * len(matrix) * np.finfo(kind).eps
    for _ in range(STEPS):
        loss, found = one - vectors.T @ vectors, vectors.T @ scaled @ vectors
        values = np.diag(found) / (1 - np.diag(loss))
        order = np.argsort(-values)
        values, vectors, loss, found = values[order], vectors[:, order], loss[np.ix_(order, order)], found[np.ix_(order, order)]
        mixed, gaps = found + values * loss, values[None, :] - values[:, None]
        clear = np.abs(mixed) > noise
        apart = clear & (np.abs(mixed) < np.abs(gaps) / 100)
        close = np.triu(clear & ~apart, 1)
        if close.any():
            vectors = vectors + vectors @ loss / 2
            joined = np.zeros(len(values), bool)  # whether a value belongs with the one before
            for first, last in np.argwhere(close):
                joined[first + 1 : last + 1] = True
            for run in np.split(np.arange(len(values)), np.flatnonzero(~joined)[1:]):
                own = vectors[:, run]
                shifted = own.T @ (scaled @ own - values[run].mean() * own)
                vectors[:, run] = own @ np.linalg.eigh(-shifted.astype(float))[1].astype(kind)
            continue
        change = np.where(apart, mixed / np.where(apart, gaps, 1), loss / 2)
        vectors = vectors + vectors @ change
        if np.abs(change).max(initial=0) < np.finfo(float).eps / 8:
            break
    return values * size, vectors


@dataclass
class Whitening:
    """What the distinct vectors of a table have taught.

    ``sums`` are those of each dimension over ``n`` vectors. ``components`` has a unit
    eigenvector in each column and ``values`` their variances, of ``total`` in all.
    """

    n: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    total: float
    identity_error: float = 0.0

    def __post_init__(self) -> None:
        self.centre = np.array([round(s / self.n) if self.n else 0 for s in self.sums], np.int64)
        self.rest = np.array([(s - int(c) * self.n) / self.n if self.n else 0.0 for s, c in zip(self.sums, self.centre, strict=True)])

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) - self.rest

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Components of whole-number vectors, with variance 1 each."""
        return self.centred(vectors) @ (self.components / np.sqrt(self.values))


def quantise(vectors: DataFrame, scale: int = 64, shift: int = 1_000_000, vector_column: str = "embedding") -> DataFrame:
    """``vectors`` with ``_x``, each component as ``floor(scale * c) + shift``.

    Rows are left out if their vector is NULL or empty, has a component that is NULL,
    not finite or beyond ``LARGEST`` once scaled, or isn't of the commonest length (of
    equally common ones, the greatest).
    """
    rows = vectors.withColumn("_x", F.col(f"`{vector_column}`").cast("array<double>")).where("size(_x) > 0")
    rows = rows.where(F.forall("_x", lambda c: F.coalesce(F.abs(c * scale) < LARGEST - shift, F.lit(False))))
    common = rows.groupBy(F.size("_x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    return rows.where(F.size("_x") == (common["length"] if common else 0)).withColumn("_x", F.transform("_x", lambda c: F.floor(c * scale) + F.lit(shift).cast("long")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _products(vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all vectors of each product of two of the ``size`` numbers that ``prepare`` makes of a vector."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                made = prepare(_matrix(batch.column(0)))
                total += made.T @ made
        row, column = np.triu_indices(size)
        yield pa.record_batch({"row": row.astype(np.int32), "column": column.astype(np.int32), "value": total[row, column]})

    out = np.zeros((size, size))
    for row, column, value in vectors.mapInArrow(add, "row int, column int, value double").groupBy("row", "column").agg(F.sum("value")).collect():
        out[row, column] = out[column, row] = value
    return out


def fit(vectors: DataFrame, components: int = 16) -> Whitening:
    """Learn from the distinct vectors in ``_x``; components without variance are left out."""
    folder = fresh_folder(vectors.sparkSession, "distinct-vectors")
    vectors.select("_x").distinct().write.parquet(folder)  # few different numbers: small as columns
    distinct = vectors.sparkSession.read.parquet(folder)
    first = distinct.head()
    size = len(first["_x"]) if first else 0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # a batch's sums fit a long
            if len(batch):
                yield pa.record_batch({"dimension": np.arange(size, dtype=np.int32), "sum": _matrix(batch.column(0)).sum(0), "n": np.full(size, len(batch), np.int64)})

    exact = distinct.mapInArrow(add, "dimension int, sum long, n long").groupBy("dimension").agg(F.sum(F.col("sum").cast("decimal(28,0)")), F.sum("n"))
    sums = sorted(exact.collect())
    n = sums[0][2] if sums else 0
    learned = Whitening(n, [int(s) for _, s, _ in sums], np.zeros(0), np.zeros((size, 0)), 0.0)
    if not n:
        return learned
    # Products of whole numbers add up without error; what rounding the centre leaves is taken off once.
    products = _products(distinct, lambda x: (x - learned.centre).astype(float), size)
    covariance = products.astype(np.longdouble) / n - np.outer(learned.rest, learned.rest)
    values, found = eigenvectors(covariance)
    kept = min(components, int((values > size * np.finfo(float).eps * values[0]).sum()))
    learned.values, learned.components, learned.total = values[:kept].astype(float), found[:, :kept].astype(float), float(np.trace(covariance))
    white = _products(distinct, lambda x: np.column_stack([learned.project(x), np.ones(len(x))]), kept + 1) / n
    error = white[:kept, :kept] - np.outer(white[:kept, kept], white[:kept, kept]) - np.eye(kept)
    learned.identity_error = float(np.abs(error).max(initial=0))
    return learned


def apply(vectors: DataFrame, learned: Whitening) -> DataFrame:
    """``vectors`` with ``whitened`` and ``deviation`` in place of ``_x``.

    ``deviation`` is the sum of ``(n * x - sum)**2`` over the dimensions, exact; NULL if it
    doesn't fit a long.
    """

    def compute(column: pa.Array) -> list:
        if not len(column):
            return [pa.array([], pa.list_(pa.float64())), pa.array([], pa.int64())]
        x = _matrix(column)
        white = learned.project(x)
        # Whole numbers wrap around, so a result that fits is right whatever came before.
        wrapped = np.array([s % (1 << 64) for s in learned.sums], np.uint64).view(np.int64)
        deviation = ((x * np.int64(learned.n) - wrapped) ** 2).sum(1)
        beyond = ((learned.centred(x) * learned.n) ** 2).sum(1) >= 2.0**63
        ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
        return [pa.ListArray.from_arrays(ends, pa.array(white.ravel())), pa.array(deviation, mask=beyond)]

    rows = vectors.withColumnRenamed("_x", "_input_x")
    return add_columns(rows, ["_input_x"], "whitened array<double>, deviation long", compute)
