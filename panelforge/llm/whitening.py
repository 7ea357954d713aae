"""Whitening of embeddings by shifted CholeskyQR.

The centred rows A are too many for one machine, but A'A is small.  Each pass
sums it on the executors, factors it as R'R on the driver and divides the rows
by R, which leaves them closer to orthonormal.  The first factor is shifted, so
that it exists even for nearly dependent columns.  The product of all factors
is the R of a QR decomposition of A, and its singular values and vectors are
those of A: the principal components, without the loss of digits that comes
from decomposing a covariance matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.common import saved
from panelforge.llm.vectors import matrix

EPSILON = np.finfo(float).eps
# Components whose standard deviation is below this share of the first one's count as constant.
CONSTANT = 1e-10
PASSES = 3


def _summed(points: DataFrame, rows_of) -> np.ndarray:
    """A'A of the matrices that ``rows_of`` makes of the batches of ``points``, added up on the executors."""

    def part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = rows_of(matrix(batch.column("point")))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = points.select("point").mapInArrow(part, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()
    size = int(len(cells) ** 0.5)
    return np.array([r["value"] for r in cells]).reshape(size, size)


def shifted_cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with R'R = ``gram`` + shift * I; the shift grows until R exists."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, EPSILON * np.trace(gram))


def _divided(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    for r in factors:
        rows = np.linalg.solve(r.T, rows.T).T
    return rows


def whiten(points: DataFrame, components: int = 16) -> DataFrame:
    """Coordinates of every row on the first principal components, scaled to variance 1.

    ``points`` needs ``vec_id`` and ``point``, vectors of whole numbers of one
    length; other columns are ignored.  The components are fitted on the
    distinct points, however often each occurs.  Returns one row per row of
    ``points`` and component: ``vec_id, component`` (from 1, by falling
    variance), ``n`` (distinct points), ``deviation`` (n squared times the
    squared distance from the mean, exact), ``whitened``, ``explained`` (share
    of all variance) and ``identity_error`` (how far the covariance of the
    whitened points is from the identity, at most).

    A component on which all points agree has a null ``whitened`` and explains
    0, or null if all points are equal.  Rows that repeat an id are returned
    each.  An empty table gives an empty result.

    The driver holds matrices of the vectors' length squared, never rows.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    distinct = saved(points.select("point").distinct())
    places = distinct.select(F.posexplode("point").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total"), F.count("*").alias("n")).orderBy("at").collect()
    if not places:
        return points.sparkSession.createDataFrame([], schema)
    n, sums = places[0]["n"], np.array([r["total"] for r in places], np.int64)
    # Whole numbers up to the division: no digits are lost, however far the points are from 0.
    centred = lambda x: (n * x - sums) / n

    factors: list[np.ndarray] = []
    for _ in range(PASSES):
        gram = _summed(distinct, lambda x: _divided(centred(x), factors))
        if not gram.any():  # all points are equal
            factors = [gram]
            break
        size = len(gram)
        factors.append(shifted_cholesky(gram, 0 if factors else 11 * (n * size + size * (size + 1)) * EPSILON * np.trace(gram)))
    _, spread, axes = np.linalg.svd(reduce(np.matmul, factors[::-1]))
    varies = (spread > CONSTANT * spread[0])[:components]
    scaled = axes[:components][varies].T * (np.sqrt(n) / spread[:components][varies])
    explained = [x if spread.any() else None for x in np.where(varies, spread[:components] ** 2, 0) / max((spread**2).sum(), EPSILON)]
    error = float(np.abs(_summed(distinct, lambda x: centred(x) @ scaled) / n - np.eye(varies.sum())).max()) if varies.any() else None

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("point"))
            away = n * x - sums
            if float(np.abs(away).max()) ** 2 * away.shape[1] >= 2**63:
                away = away.astype(object)
            deviation = [Decimal(int(v)) for v in (away**2).sum(axis=1)]
            white = np.full((len(x), len(varies)), np.nan)
            white[:, varies] = centred(x) @ scaled
            row = pa.array(np.repeat(np.arange(len(x)), len(varies)))
            size = len(row)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(row),
                    pa.array(np.tile(np.arange(1, len(varies) + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(size, n)),
                    pa.array(deviation, pa.decimal128(38, 0)).take(row),
                    pa.array(white.ravel(), from_pandas=True),
                    pa.array(explained * len(x), pa.float64()),
                    pa.array([error] * size, pa.float64()),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return points.select(F.col("vec_id").cast("long"), "point").mapInArrow(project, schema)
