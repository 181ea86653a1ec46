"""Whiten embeddings: uncorrelated components of variance one, strongest first.

Entries are read as whole numbers on a fixed scale, so that every sum over the vectors is exact and no
order of rows changes a digit. Covariances come from variances alone: for two dimensions a and b,
``var(a + b) = var(a) + var(b) + 2 cov(a, b)``. One pass therefore sums squared centred values for every
dimension and for every sum of two dimensions. These few thousand totals, whose number does not depend on
the number of vectors, give the covariance matrix and its eigenvectors.

Repeated vectors count once when the components are fitted, and all of them are whitened.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.frames import stored

SCALE = 256
LARGEST = 2 ** 31          # larger scaled entries make a vector unusable
SMALLEST_SHARE = 1e-11     # of the total variance; components below it cannot be told from rounding


@dataclass(frozen=True)
class Whitening:
    """Fitted components: ``directions`` holds a unit vector per row, ``sums`` the total of each dimension."""

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0


def scaled(vector: Column) -> Column:
    """A vector's entries as whole numbers; null if the vector or an entry is null, not finite or out of range."""
    entries = F.transform(vector, lambda c: c.cast("double") * SCALE)
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(entries, lambda c: F.floor(c)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix with a column for each."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return entries.reshape(len(vectors), -1).T if len(vectors) else np.zeros((0, 0), dtype=np.int64)


def _totals(vectors: DataFrame, per_batch: Callable[[np.ndarray], list]) -> list:
    """Sum the numbers that ``per_batch`` works out for each batch of vectors, over all of them.

    Every task adds up its batches first, so only a row for each number leaves it.
    """
    whole = per_batch(np.zeros((len(vectors.first().x), 1), dtype=np.int64))
    kind = "decimal(38,0)" if isinstance(whole[0], int) else "double"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: list | None = None
        for batch in batches:
            if len(batch):
                new = per_batch(_matrix(batch.column(0)))
                totals = new if totals is None else [a + b for a, b in zip(totals, new, strict=True)]
        if totals is not None:
            values = pa.array(map(Decimal, totals), pa.decimal128(38, 0)) if kind != "double" else pa.array(totals)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), values], names=["slot", "total"])

    sums = vectors.select("x").mapInArrow(add, f"slot long, total {kind}").groupBy("slot").agg(F.sum("total").alias("total"))
    found = dict(sums.collect())
    return [type(w)(found[i]) for i, w in enumerate(whole)]


def _entry_sums(x: np.ndarray) -> list[int]:
    return [int(s) for s in x.sum(axis=1)]


def _squared_sums(centre: np.ndarray) -> Callable[[np.ndarray], list[int]]:
    """Exact sums of squared distances from ``centre``: first for each dimension, then for each pair's sum."""
    def squares(x: np.ndarray) -> list[int]:
        z = x - centre[:, None]
        largest = 4 * int(np.abs(z).max()) ** 2 * z.shape[1]
        z = z.astype(np.float64 if largest < 2 ** 53 else object)  # doubles are exact up to there, and fast
        add = (lambda y: np.einsum("ij,ij->i", y, y)) if z.dtype == np.float64 else (lambda y: (y * y).sum(axis=1))
        parts = [add(z)] + [add(z[i + 1:] + z[i]) for i in range(len(z) - 1)]
        return [int(s) for part in parts for s in part]

    return squares


def covariance(n: int, sums: list[int], squared: list[int]) -> np.ndarray:
    """The covariance matrix from exact sums of squares around the whole parts of the means.

    The means' fractions are taken off afterwards, in whole numbers, and only the result is rounded.
    """
    size = len(sums)
    rest = [s % n for s in sums]
    variance = [n * q - r * r for q, r in zip(squared, rest)]  # times n squared
    out = np.diag([v / (n * n) for v in variance]).astype(np.float64)
    pairs = iter(squared[size:])
    for i in range(size):
        for j in range(i + 1, size):
            both = n * next(pairs) - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = (both - variance[i] - variance[j]) / (2 * n * n)
    return out


def fit(vectors: DataFrame, vector_col: str, components: int = 4) -> Whitening | None:
    """Fit up to ``components`` components on the distinct usable vectors; None if there are none.

    Vectors must have the commonest length (of equally common ones, the greatest); others are left out.
    Dimensions that never vary add no component.
    """
    x = vectors.select(scaled(F.col(vector_col)).alias("x")).where("x is not null").distinct()
    x = stored(x.withColumn("size", F.size("x")), "whitening", "vectors")
    commonest = x.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if commonest is None:
        return None
    x, n = x.where(F.col("size") == commonest["size"]), commonest["count"]
    sums = _totals(x, _entry_sums)
    matrix = covariance(n, sums, _totals(x, _squared_sums(np.array([s // n for s in sums]))))
    variances, directions = np.linalg.eigh(matrix)
    total = float(np.trace(matrix))
    keep = [i for i in np.argsort(-variances)[:components] if variances[i] > SMALLEST_SHARE * total]
    chosen = directions[:, keep].T
    chosen = chosen * np.sign(np.take_along_axis(chosen, np.abs(chosen).argmax(axis=1)[:, None], axis=1))
    model = Whitening(n, tuple(sums), chosen, variances[keep], total)
    return Whitening(n, tuple(sums), chosen, variances[keep], total, _identity_error(x, model)) if keep else model


def _project(model: Whitening, x: np.ndarray) -> np.ndarray:
    """Whitened components, one row each, of the vectors in the columns of ``x``."""
    whole = np.array([s // model.n for s in model.sums])
    rest = np.array([s % model.n for s in model.sums]) / model.n
    return (model.directions / np.sqrt(model.variances)[:, None]) @ ((x - whole[:, None]) - rest[:, None])


def _identity_error(x: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size = len(model.variances)

    def moments(batch: np.ndarray) -> list[float]:
        white = _project(model, batch)
        return [*white.sum(axis=1).tolist(), *(white @ white.T).ravel().tolist()]

    totals = np.array(_totals(x, moments)) / model.n
    mean, second = totals[:size], totals[size:].reshape(size, size)
    return float(np.abs(second - np.outer(mean, mean) - np.eye(size)).max())


def whiten(vector: Column, model: Whitening) -> Column:
    """``whitened`` components of a vector and its ``deviation``, the exact squared distance from the mean times n squared.

    Null for vectors that :func:`fit` leaves out.
    """
    size, rest = len(model.sums), [s % model.n for s in model.sums]

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        whole = np.array([s // model.n for s in model.sums])
        for batch in batches:
            known = np.flatnonzero(batch.is_valid().to_numpy(zero_copy_only=False))
            x = _matrix(batch.drop_null()) if len(known) else np.zeros((size, 0), dtype=np.int64)
            z = x - whole[:, None]
            exact = z if not z.size or size * int(np.abs(z).max()) * max(int(np.abs(z).max()), model.n) < 2 ** 63 \
                else z.astype(object)
            squares, shifts = (exact * exact).sum(axis=0).tolist(), (exact * np.array(rest)[:, None]).sum(axis=0).tolist()
            constant = sum(r * r for r in rest)
            deviation = [Decimal(model.n * (model.n * a - 2 * b) + constant) for a, b in zip(squares, shifts, strict=True)]
            white = _project(model, x).T
            values = pa.StructArray.from_arrays(
                [pa.array(deviation, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(known) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))],
                names=["deviation", "whitened"])
            at = np.full(len(batch), -1)
            at[known] = np.arange(len(known))
            yield values.take(pa.array(at, mask=at < 0))

    x = scaled(vector)
    return apply(F.when(F.size(x) == size, x))
