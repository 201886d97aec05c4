"""Reading columns of vectors as integer matrices inside Arrow tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Not null, and without null or non-finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.coalesce(~F.exists(vector, bad), F.lit(False))


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The length that most usable vectors have, the greater of two as common; 0 without any."""
    lengths = vectors.where(finite(F.col(vector))).groupBy(F.size(vector).alias("n")).count()
    top = lengths.where("n > 0").orderBy(F.desc("count"), F.desc("n")).first()
    return top["n"] if top else 0


def scaled(column: pa.Array, length: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a finite vector of `length` components, and floor(scale * component) of those.

    Fails on components so large that squared distances could leave 64 bits, or that
    don't fit 32 bits.
    """
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False) == length)
    flat = pc.list_flatten(column.take(pa.array(rows))).to_numpy(zero_copy_only=False)
    matrix = flat.astype(np.float64).reshape(len(rows), length)
    fine = np.isfinite(matrix).all(axis=1)
    matrix = np.floor(matrix[fine] * scale)
    largest = min(2.0**31, np.sqrt(2.0**60 / max(length, 1)))
    if matrix.size and np.abs(matrix).max() >= largest:
        raise ValueError(f"a vector component is beyond {largest / scale:.0f}")
    return rows[fine], matrix.astype(np.int64)


def as_bytes(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as little-endian 32-bit integers."""
    rows = np.ascontiguousarray(matrix, dtype="<i4")
    return pa.array([r.tobytes() for r in rows], pa.binary())


def from_bytes(column: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<i4").reshape(-1, length).astype(np.int64)
