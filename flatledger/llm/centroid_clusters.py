"""K-means over a vector approximation file.

Each vector is stored twice in one row: in full, and as one cell of a few bits per
dimension.  For a set of centroids, lookup tables hold the least and greatest
squared distance from every cell to each centroid; summed over the dimensions they
bound a vector's distances.  A vector is read in full only if the bounds of two
centroids overlap, or if it has moved: the sums behind the centroids follow moves,
so vectors that stay are not read again.

All arithmetic is on integers, so results don't depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatledger.llm.common import stored
from flatledger.llm.vectors import as_bytes, finite, from_bytes, scaled
from flatledger.shipping import ship_package


@dataclass
class Cells:
    """How each dimension's range is cut into 2**bits cells.

    The inner cells are equally wide and span three deviations around the mean; the
    outermost two reach to the least and greatest value, so far-off values cost
    nothing but wide cells at the ends.
    """

    bits: int
    start: np.ndarray  # where the inner cells begin, per dimension
    width: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @staticmethod
    def fitted(bits: int, least: np.ndarray, greatest: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> Cells:
        width = np.maximum(np.ceil(6 * deviation / max((1 << bits) - 2, 1)), 1).astype(np.int64)
        start = np.floor(mean).astype(np.int64) - width * ((1 << bits) - 2) // 2
        return Cells(bits, start, width, least, greatest)

    def of(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.start) // self.width + 1, 0, (1 << self.bits) - 1).astype(np.uint8)

    def pack(self, cells: np.ndarray) -> np.ndarray:
        planes = np.unpackbits(cells[:, :, None], axis=2)[:, :, -self.bits :]
        return np.packbits(planes.reshape(len(cells), -1), axis=1)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        planes = np.unpackbits(packed, axis=1, count=len(self.start) * self.bits)
        planes = planes.reshape(len(packed), -1, self.bits)
        out = np.zeros(planes.shape[:2], dtype=np.uint8)
        for i in range(self.bits):
            out = (out << 1) | planes[:, :, i]
        return out

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance from each dimension's cells to each centroid."""
        low = self.start[:, None] + (np.arange(1 << self.bits) - 1) * self.width[:, None]
        high = low + self.width[:, None] - 1
        low[:, 0], high[:, -1] = self.least, self.greatest
        to_low, to_high = low[:, :, None] - centroids.T[:, None, :], centroids.T[:, None, :] - high[:, :, None]
        far = np.maximum(np.abs(to_low), np.abs(to_high)) ** 2
        return np.maximum(np.maximum(to_low, to_high), 0) ** 2, far


def exact(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid."""
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def assign(
    cells: np.ndarray, tables: tuple[np.ndarray, np.ndarray], centroids: np.ndarray, fetch: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """The nearest centroid of every vector; of equally near ones the first.

    `fetch` gives the full vectors of chosen rows, and is asked only for those whose
    bounds overlap.
    """
    near = np.zeros((len(cells), len(centroids)), dtype=np.int64)
    far = np.zeros_like(near)
    for d in range(cells.shape[1]):
        near += tables[0][d][cells[:, d]]
        far += tables[1][d][cells[:, d]]
    best = far.argmin(axis=1)
    reach = far[np.arange(len(far)), best]
    open_rows = np.flatnonzero((near <= reach[:, None]).sum(axis=1) > 1)
    if len(open_rows):
        best[open_rows] = exact(fetch(open_rows), centroids).argmin(axis=1)
    return best


def _ranges(vectors: DataFrame, length: int, scale: int) -> tuple[int, np.ndarray]:
    """How many vectors there are, and per dimension least, greatest, sum and sum of squares."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = scaled(batch.column(0), length, scale)
            if len(x):
                columns = [np.full(length, len(x)), np.arange(length), x.min(0), x.max(0), x.sum(0), (x.astype(float) ** 2).sum(0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["n", "d", "lo", "hi", "s", "q"])

    parts = vectors.mapInArrow(measure, "n long, d long, lo long, hi long, s long, q double")
    found = parts.groupBy("d").agg(*(f(c).alias(c) for f, c in ((F.sum, "n"), (F.min, "lo"), (F.max, "hi"), (F.sum, "s"), (F.sum, "q"))))
    rows = found.orderBy("d").collect()
    return (rows[0]["n"] if rows else 0), np.array([[r["lo"], r["hi"], r["s"], r["q"]] for r in rows], dtype=float)


def _first_centroids(vectors: DataFrame, id: str, vector: str, length: int, scale: int, k: int, seed: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id).cast("string")), 256)
    rows = vectors.where(finite(F.col(vector)) & (F.size(vector) == length)).orderBy(order.asc_nulls_last(), vector).limit(k).select(vector).collect()
    return np.array([np.floor(np.array(r[0], dtype=float) * scale) for r in rows], dtype=np.int64)


def cluster(
    spark: SparkSession,
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    length: int = 64,
    k: int = 8,
    rounds: int = 10,
    seed: int = 3,
    scale: int = 1024,
    bits: int = 6,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors around `k` centroids.

    Components become floor(scale * component).  The first centroids are the vectors
    whose ids hash lowest with `seed`.  Every round assigns each vector to its nearest
    centroid (ties: the smaller number) and moves each centroid to the floor of its
    vectors' mean; a centroid without vectors stays.  It ends early once none moves.

    Returns the vectors with id, cluster and squared distance, and the centroids.
    Vectors that are null, of another length, or with null or non-finite components
    are left out; repeated rows count each time; with fewer than `k` vectors each
    starts a centroid.  Components too large for exact distances fail the job.  Besides
    `k` centroids, only their sums reach the driver.
    """
    ship_package()
    given = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    schema = "id long, cluster int, distance long"
    n, stats = _ranges(given.select("vector"), length, scale)
    if not n:
        return spark.createDataFrame([], schema), np.zeros((0, length), dtype=np.int64)
    mean = stats[:, 2] / n
    spread = np.sqrt(np.maximum(stats[:, 3] / n - mean**2, 0))
    cells = Cells.fitted(bits, stats[:, 0].astype(np.int64), stats[:, 1].astype(np.int64), mean, spread)

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = scaled(batch.column(1), length, scale)
            packed = [c.tobytes() for c in cells.pack(cells.of(x))]
            columns = [batch.column(0).take(pa.array(rows)), pa.array(packed, pa.binary()), as_bytes(x)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "cells", "full"])

    filed = stored(spark, given.mapInArrow(approximate, "id long, cells binary, full binary"), "vector-cells")

    def open_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
        packed = np.frombuffer(b"".join(batch.column("cells").to_pylist()), dtype=np.uint8)
        fetch = lambda rows: from_bytes(batch.column("full").take(pa.array(rows)), length)
        return cells.unpack(packed.reshape(batch.num_rows, -1)), fetch

    def moves(old: np.ndarray | None, new: np.ndarray) -> DataFrame:
        """What each centroid's vectors gain, per dimension, when `old` centroids become `new`.

        Dimension -1 counts vectors.
        """
        new_tables, old_tables = cells.tables(new), None if old is None else cells.tables(old)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            gain = np.zeros((len(new), length + 1), dtype=np.int64)
            for batch in batches:
                if not batch.num_rows:
                    continue
                at, fetch = open_batch(batch)
                now = assign(at, new_tables, new, fetch)
                before = None if old is None else assign(at, old_tables, old, fetch)
                moved = np.arange(len(now)) if before is None else np.flatnonzero(now != before)
                x = np.column_stack([fetch(moved), np.ones(len(moved), dtype=np.int64)])
                for i in range(len(new)):
                    gain[i] += x[now[moved] == i].sum(axis=0)
                    if before is not None:
                        gain[i] -= x[before[moved] == i].sum(axis=0)
            c, d = np.nonzero(gain)
            columns = [pa.array(c), pa.array(np.where(d == length, -1, d)), pa.array(gain[c, d])]
            yield pa.RecordBatch.from_arrays(columns, names=["cluster", "d", "gain"])

        return filed.mapInArrow(run, "cluster long, d long, gain long").groupBy("cluster", "d").agg(F.sum("gain").alias("gain"))

    centroids = _first_centroids(given, "id", "vector", length, scale, k, seed)
    sums, previous = np.zeros((len(centroids), length + 1), dtype=object), None
    for _ in range(rounds):
        for r in moves(previous, centroids).collect():
            sums[r["cluster"], r["d"]] += r["gain"]
        means = [[s // row[-1] for s in row[:-1]] if row[-1] else c for row, c in zip(sums, centroids)]
        previous, centroids = centroids, np.array(means, dtype=np.int64)
        if (previous == centroids).all():
            break
    tables = cells.tables(centroids)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at, fetch = open_batch(batch)
                best = assign(at, tables, centroids, fetch)
                distance = ((fetch(np.arange(len(best))) - centroids[best]) ** 2).sum(axis=1)
                columns = [batch.column("id"), pa.array(best.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])

    return filed.mapInArrow(finish, schema), centroids
