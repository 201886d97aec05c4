"""Whitening embeddings along their strongest principal components.

Components are the largest eigenpairs of the covariance of all different vectors,
found by contour integration (see `eigenpairs`).  Tasks scale vectors to integers
and centre them before multiplying, so sums are exact however rows are spread.  Only
sums of one vector's or one matrix's size reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatledger.llm.common import stored
from flatledger.llm.eigenpairs import largest_eigenpairs
from flatledger.llm.vectors import as_bytes, from_bytes, scaled, usual_length
from flatledger.shipping import ship_package


@dataclass
class Whitening:
    """What turns a scaled vector x into (x - sums / n) @ axes, one column per component."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.axes

    def deviation(self, x: np.ndarray) -> list[int]:
        """Sum over dimensions of (n * x - sums)**2, exact at any size."""
        low = self.sums & 0xFFFF
        squares, high, low = (x * x).sum(axis=1), x @ (self.sums >> 16), x @ low
        own = sum(int(s) ** 2 for s in self.sums)
        n = self.n
        return [n * n * q - 2 * n * ((h << 16) + s) + own for q, h, s in zip(squares.tolist(), high.tolist(), low.tolist())]


def _sums(matrices: DataFrame, name: str, length: int, shift: np.ndarray, axes: np.ndarray | None = None) -> np.ndarray:
    """Products of all pairs of columns, summed over rows; column `length` is 1 throughout.

    `shift` is taken from the vectors first, and `axes` projects them.
    """
    width = length if axes is None else axes.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            x = from_bytes(batch.column(0), length) - shift
            x = np.column_stack([x if axes is None else x @ axes, np.ones(len(x))])
            total += x.T @ x
        i, j = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "s"])

    rows = matrices.select(name).mapInArrow(run, "i long, j long, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect()
    out = np.zeros((width + 1, width + 1))
    for r in rows:
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = r["s"]
    return out


def _covariance(products: np.ndarray) -> np.ndarray:
    n = products[-1, -1]
    mean = products[:-1, -1] / n
    return products[:-1, :-1] / n - np.outer(mean, mean)


def fit(spark: SparkSession, different: DataFrame, length: int, k: int) -> Whitening | None:
    """Fit the first `k` components to vectors stored as bytes in column x; None without vectors."""
    ship_package()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length + 1, dtype=np.int64)
        for batch in batches:
            total[:-1] += from_bytes(batch.column(0), length).sum(axis=0)
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length + 1)), pa.array(total)], names=["d", "s"])

    parts = different.select("x").mapInArrow(add, "d long, s long").groupBy("d").agg(F.sum("s").alias("s"))
    totals = np.array([r["s"] for r in parts.orderBy("d").collect()], dtype=np.int64)
    if not len(totals) or not totals[-1]:
        return None
    n, sums = int(totals[-1]), totals[:-1]
    centre = np.rint(sums / n).astype(np.int64)
    covariance = _covariance(_sums(different, "x", length, centre))
    values, vectors = largest_eigenpairs(covariance, k)
    axes = vectors / np.sqrt(values)
    error = 0.0
    if len(values):
        white = _covariance(_sums(different, "x", length, sums / n, axes))
        error = float(np.abs(white - np.eye(len(values))).max())
    return Whitening(n, sums, axes, values / max(np.trace(covariance), np.finfo(float).tiny), error)


def whiten(
    spark: SparkSession,
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    k: int = 4,
    scale: int = 256,
) -> DataFrame:
    """Each vector's whitened coordinates on the `k` strongest components.

    Components of a vector become floor(scale * component); the covariance counts
    each different result once.  Returns one row per vector and component (from 1,
    strongest first): id, component, n (different vectors), deviation (the exact sum
    of squares of n * x minus the sums of all), whitened, explained (the component's
    share of the variance) and identity_error (how far the whitened covariance,
    measured on all different vectors, is from the identity).

    Left out are vectors that are null, empty, hold null or non-finite components or
    are of another length than most; repeated rows each get theirs.  Directions
    without variance can't be whitened: there are fewer components then, or none.
    """
    ship_package()
    schema = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    length = usual_length(vectors, vector)
    if not length:
        return spark.createDataFrame([], schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([as_bytes(scaled(batch.column(0), length, scale)[1])], names=["x"])

    packed = vectors.select(F.col(vector).cast("array<double>")).mapInArrow(pack, "x binary")
    model = fit(spark, stored(spark, packed.distinct(), "different-vectors"), length, k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = scaled(batch.column(1), length, scale)
            white, found = model.project(x), len(model.explained)
            each = np.repeat(np.arange(len(x)), found)
            deviation = pa.array(model.deviation(x), pa.decimal128(38, 0))
            columns = [
                batch.column(0).take(pa.array(rows[each])),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), model.n)),
                deviation.take(pa.array(each)),
                pa.array(white.ravel()),
                pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(each), model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    return vectors.select(F.col(id).cast("long"), F.col(vector).cast("array<double>")).mapInArrow(run, schema)
