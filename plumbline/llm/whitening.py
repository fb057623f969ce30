"""Whitening of embeddings by shifted Cholesky QR.

Whitened vectors have uncorrelated components of variance one, in the order of how much of the
original variance each explains. The usual way there, an eigendecomposition of the covariance,
loses the small components, since the covariance squares the vectors' condition. Here the centred
rows are made orthogonal instead: every pass over the data sums their Gram matrix, factors it, and
divides the rows by the triangular factor. A small shift lets the first factorisation succeed
however close to singular the matrix is; later passes repair what it distorts. The product of all
factors is the R of a QR decomposition of the whole table, a matrix as small as one vector is long,
and its singular vectors are the components.

Components are whole numbers, as an index of quantised vectors holds them, so sums and centring
are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import tables
from plumbline.llm.vector_search import whole_vectors

COMPONENTS = 32
SCALE = 64
OFFSET = 1_000_000
MOST_PASSES = 6
#: Components with less than this share of the largest variance are rounding errors.
LEAST_SHARE = 1e-18
_LONG = 2**63


@dataclass
class Whitening:
    """n vectors with ``sums`` over them; ``factors`` make centred rows orthogonal one by one.

    ``axes`` has a column for each component: its unit vector divided by its standard deviation.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        middle = np.array([s // self.n for s in self.sums], np.int64)
        return (rows - middle) - np.array([s % self.n for s in self.sums], np.float64) / self.n

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Sum of (n * x - sum)**2 over each row, exact; None where that is too large for a long."""
        middle, rest = (np.array([f(s) for s in self.sums], np.int64) for f in (lambda s: s // self.n, lambda s: s % self.n))
        off = rows - middle
        most = self.n * (float(np.abs(off).max(initial=0)) + 1)
        kind = np.int64 if most * most * max(1, len(self.sums)) < _LONG / 2 else object
        found = ((off.astype(kind) * self.n - rest.astype(kind)) ** 2).sum(1)
        return [x if x < _LONG else None for x in found.tolist()]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum of ``part`` over batches of rows; each task hands on one sum, and Spark adds those up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(total)), "value": total})

    found = vectors.select("vector").mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).orderBy("at")
    return [r.value for r in found.collect()]


def _divided(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """rows times the inverse of an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for j in range(factor.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _root(gram: np.ndarray) -> np.ndarray:
    """A matrix whose transpose times itself is ``gram``: triangular if that is positive definite."""
    try:
        return np.linalg.cholesky(gram).T
    except np.linalg.LinAlgError:  # dependent dimensions
        values, vectors = np.linalg.eigh(gram)
        return np.sqrt(np.maximum(values, 0))[:, None] * vectors.T


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of ``vectors`` (vector: whole numbers, all of one length); None if empty."""
    n = vectors.count()
    if n == 0:
        return None
    sums = _summed(vectors, lambda rows: rows.sum(0), "long")
    d = len(sums)
    model = Whitening(n, sums, np.zeros((d, 0)), np.zeros(0))
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = model.centred(rows)
        for factor in factors:
            rows = _divided(rows, factor)
        return rows.T @ rows

    while True:
        now = np.array(_summed(vectors, gram, "double")).reshape(d, d)
        now = (now + now.T) / 2
        # orthogonal, or zero where dimensions depend on others
        if np.abs(now @ now - now).max() < 1e-12 * d or not now.any() or len(factors) == MOST_PASSES:
            break
        largest = np.linalg.eigvalsh(now)[-1]
        shift = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2 * largest
        if factors and np.linalg.eigvalsh(now)[0] > 1e-3:
            shift = 0.0
        factors.append(np.linalg.cholesky(now + shift * np.eye(d)).T)
    r = _root(now)
    for factor in reversed(factors):
        r = r @ factor
    _, spread, axes = np.linalg.svd(r)
    variance = spread**2 / n
    kept = np.flatnonzero(variance > LEAST_SHARE * variance.max(initial=0))[:components]
    axes = axes[kept].T
    axes = axes * np.where(axes[np.abs(axes).argmax(0), np.arange(len(kept))] < 0, -1, 1) if len(kept) else axes
    model.axes, model.explained = axes / np.sqrt(variance[kept]), variance[kept] / max(variance.sum(), np.finfo(float).tiny)
    if len(kept):
        def products(rows: np.ndarray) -> np.ndarray:
            white = model.centred(rows) @ model.axes
            return white.T @ white

        covariance = np.array(_summed(vectors, products, "double")).reshape(len(kept), -1) / n
        model.identity_error = float(np.abs(covariance - np.eye(len(kept))).max())
    return model


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``vectors`` has vec_id and vector (whole numbers without nulls). Components go from 1 by falling
    variance; ``explained`` is their share of all variance and n the number of vectors. ``deviation``
    is the sum over dimensions of (n * x - sum of x)**2, null where a long can't hold it.
    ``identity_error`` tells how far the whitened vectors' covariance is from the identity.

    Components without variance are left out, so a single vector, or only equal ones, give no rows,
    as does an empty table. Repeated rows count as often as they stand. Only vectors of the most
    common length take part (of two, the longer), since others have no place among the components.
    """
    vectors = tables.written(vectors.select("vec_id", "vector"), "whole-vectors")
    fields = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    length = vectors.filter("size(vector) > 0").groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    alike = vectors.filter(F.size("vector") == (length.length if length else 0))
    model = fit(alike, components)
    if model is None or not len(model.explained):
        return vectors.sparkSession.createDataFrame([], fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.explained)
        for batch in batches:
            rows = _matrix(batch.column(1))
            each = np.repeat(np.arange(len(rows)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))), pa.array(np.full(len(each), model.n)),
                 pa.array(model.deviations(rows), pa.int64()).take(pa.array(each)), pa.array((model.centred(rows) @ model.axes).ravel()),
                 pa.array(np.tile(model.explained, len(rows))), pa.array(np.full(len(each), model.identity_error))],
                [f.split()[0] for f in fields.split(", ")])

    return alike.select(F.col("vec_id").cast("long"), "vector").mapInArrow(run, fields)


def fixed_point(vectors: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """vec_id and vector, each component x turned into floor(scale * x) + offset, which is above zero."""
    return whole_vectors(vectors, scale).select("vec_id", F.transform("vector", lambda x: x + offset).alias("vector"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole embeddings table, whitened to at most 32 components."""
    return whitened(fixed_point(tables.read(spark, tables_dir, "embeddings")))
