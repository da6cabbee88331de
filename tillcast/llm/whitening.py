"""Whitening of embeddings by shifted CholeskyQR.

Components are needed to full precision, which a plain covariance of badly scaled
vectors cannot give.  So the centred rows are made orthogonal step by step: a pass over
the table adds up their Gram matrix, its Cholesky factor R is divided out by triangular
solves, and the next pass sees rows closer to orthogonal.  The first factor is shifted,
so that dependent columns do no harm.  The product of all factors is small (dimensions
squared), and its singular values and vectors are those of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
#: The last pass is the one whose Gram matrix is this close to a projection: the second or third.
CLOSE, MOST_PASSES = 1e-9, 8
#: Directions with less than this share of the largest deviation count as flat.
FLAT = 1e-9
#: Partial sums of all tasks are first added up in so many groups.
SUM_GROUPS = 16


@dataclass(frozen=True)
class Whitening:
    """What ``whiten`` needs: the centre of ``rows`` vectors, and their components.

    ``components`` has one unit vector per row, ``variances`` falls, ``total`` is the variance of all dimensions.
    """

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def centre(self) -> np.ndarray:
        return self.sums / max(self.rows, 1)


def usable(vector: str = "vector") -> Column:
    """Whether a vector is not null and holds neither null nor non-finite entries."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(rows)`` over all blocks of rows; ``size`` numbers leave each task."""
    def add(batches: Iterator[pa.RecordBatch], block: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += block(_matrix(batch.column(0))).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["part"])

    schema = "part array<double>"
    parts = vectors.mapInArrow(lambda batches: add(batches, part), schema).repartition(SUM_GROUPS)
    groups = parts.mapInArrow(lambda batches: add(batches, lambda rows: rows.sum(axis=0)), schema)
    return np.sum([row.part for row in groups.collect()], axis=0)


def _sums(vectors: DataFrame, size: int) -> np.ndarray:
    """The number of rows, and the sum of each dimension."""
    return _total(vectors, size + 1, lambda rows: np.append(len(rows), rows.sum(axis=0)))


def _gram(vectors: DataFrame, centre: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The Gram matrix of the centred rows after division by each factor."""
    def part(rows: np.ndarray) -> np.ndarray:
        rows = (rows - centre).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows @ rows.T

    return _total(vectors, len(centre) ** 2, part).reshape(len(centre), -1)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix, shifted as far as rounding makes necessary."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = COMPONENTS) -> Whitening:
    """Fit on all usable vectors of the commonest length (the smallest such length in a tie).

    Repeated rows count each time.  Only directions in which the vectors differ become
    components, so there may be fewer than asked for, and none for an empty table.
    Each component's largest entry is positive.
    """
    rows = vectors.where(usable(vector)).select(F.col(vector).cast("array<double>").alias("row"))
    size = rows.select(F.size("row").alias("size")).agg(F.mode("size", True).alias("size")).first().size
    if not size:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    rows = rows.where(F.size("row") == size)
    count, *sums = _sums(rows, size)
    n, centre = int(count), np.array(sums) / count

    factors: list[np.ndarray] = []
    total, close = 0.0, False
    while not close and len(factors) < MOST_PASSES:
        gram = _gram(rows, centre, factors)
        total = total or float(np.trace(gram))
        if not total:
            return Whitening(n, np.array(sums), np.zeros((0, size)), np.zeros(0), 0.0)
        close = np.abs(gram @ gram - gram).max() < CLOSE
        rounding = 11 * size * (size + 1) * np.finfo(float).eps * np.linalg.norm(gram, 2)
        factors.append(_factor(gram, 0.0 if factors else rounding))
    product = np.eye(size)
    for factor in factors:
        product = factor @ product
    _, deviations, directions = np.linalg.svd(product)
    keep = np.flatnonzero(deviations > FLAT * deviations[0])[:components]
    directions = directions[keep]
    largest = np.take_along_axis(directions, np.abs(directions).argmax(axis=1, keepdims=True), 1)
    return Whitening(n, np.array(sums), directions * np.sign(largest), deviations[keep] ** 2 / n, total / n)


def whiten(vectors: DataFrame, model: Whitening, vector: str = "vector") -> DataFrame:
    """Add ``whitened`` (array of double): uncorrelated coordinates of variance one.

    Vectors that are not usable or have another length than the fitted ones get null.  A
    column called ``whitened`` is replaced; all rows and other columns stay.
    """
    vectors = vectors.drop("whitened")
    fits = usable(vector) & (F.size(vector) == len(model.centre))
    given = vectors.withColumn("whitened", F.when(fits, F.col(vector).cast("array<double>")))
    names, centre, scaled = given.columns, model.centre, (model.components / np.sqrt(model.variances)[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, rows = batch.columns
            found = np.zeros(len(batch) + 1, np.int64)
            found[1:] = np.cumsum(rows.is_valid().to_numpy(zero_copy_only=False))
            values = (rows.drop_null().flatten().to_numpy(zero_copy_only=False).reshape(found[-1], -1) - centre) @ scaled \
                if found[-1] else np.zeros((0, scaled.shape[1]))
            lists = pa.ListArray.from_arrays(pa.array(found * scaled.shape[1], pa.int32()), pa.array(values.ravel()),
                                             mask=rows.is_null())
            yield pa.RecordBatch.from_arrays([*others, lists], names)

    return given.mapInArrow(run, given.schema)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """The largest absolute entry of the covariance of whitened vectors minus the identity; 0 without any."""
    rows = whitened.where(F.size(column) > 0).select(F.col(column).alias("row"))
    first = rows.first()
    if first is None:
        return 0.0
    size = len(first.row)
    count, *sums = _sums(rows, size)
    gram = _gram(rows, np.array(sums) / count, [])
    return float(np.abs(gram / count - np.eye(size)).max())
