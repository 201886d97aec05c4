"""Nearest neighbours with a permutation index.

Every vector is described by the order in which it sees a set of pivots, nearest
first.  Vectors close to each other see them in nearly the same order.  Blocks of
the index post each vector in the inverted files of its nearest pivots; a query
reads the files of its own, ranks what it finds by Spearman's footrule between
the orders, and measures the best-ranked exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatledger.llm.common import stored
from flatledger.llm.vectors import usual_length
from flatledger.shipping import ship_package

#: Vectors in a block of the index, and queries in a block, on average.
BLOCK = 8192


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def orders(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Each vector's `depth` nearest pivots, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :depth]


class InvertedFiles:
    """For each pivot, the vectors that see it among their nearest, and at which place."""

    def __init__(self, seen: np.ndarray, n_pivots: int):
        self.n, self.depth = seen.shape
        by_pivot = np.argsort(seen, axis=None, kind="stable")
        self.rows, self.places = np.divmod(by_pivot, self.depth)
        self.bounds = np.searchsorted(seen.ravel()[by_pivot], np.arange(n_pivots + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Distance of every vector's order from `order`; a pivot not posted is at the last place."""
        total = np.full(self.n, sum(range(1, self.depth + 1)), dtype=np.int64)
        for place, pivot in enumerate(order):
            at = slice(self.bounds[pivot], self.bounds[pivot + 1])
            total[self.rows[at]] += np.abs(self.places[at] - place) - (self.depth - place)
        return total


def choose_pivots(vectors: DataFrame, n: int) -> np.ndarray:
    """`n` different vectors in the order of a hash of their ids: a sample of fixed size.

    Equal pivots would fill the nearest places of many orders without telling them apart.
    """
    order = [F.xxhash64(F.lit(5), F.col("vec_id")), F.col("vec_id")]
    different = vectors.groupBy(F.xxhash64("vector")).agg(F.min("vec_id").alias("vec_id"))
    chosen = different.orderBy(*order).limit(n).select("vec_id")
    rows = vectors.join(chosen, "vec_id").orderBy(*order).select("vector").collect()
    return np.array([r["vector"] for r in rows], dtype=np.float64)


def nearest(
    spark: SparkSession,
    vectors: DataFrame,
    is_query: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    k: int = 10,
    n_pivots: int = 128,
    depth: int = 64,
    share: float = 0.16,
    least: int = 1000,
) -> DataFrame:
    """The `k` nearest other vectors found for each row where `is_query` holds.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance of
    the original vectors in double precision; ties go to the smaller id.  The
    pivots are a sample of `n_pivots` vectors; every vector is indexed.  In each
    block, the `share` ranked best by footrule, and `least` at least, are measured;
    of equal footrules, the smaller ids.  With a share of 1 all are, and the result is
    exact.

    Vectors that are null, zero, or have null or non-finite components take no
    part, nor do those of another length than most.  Rows that repeat an id are
    candidates once.
    """
    given = vectors.select(F.col(id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asked"))
    given = given.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["vec_id"])
    given = stored(spark, given, "vectors")
    given = given.where(F.size("vector") == usual_length(given, "vector"))
    pivots = choose_pivots(given, n_pivots)
    schema = "query_id long, vec_id long, score double"
    if not len(pivots):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = given.agg(F.count(F.lit(1)), F.count(F.when(F.col("asked"), 1))).first()
    blocks, query_blocks = (-(-n // BLOCK) or 1 for n in sizes)
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = given.select("vec_id", "vector", part(blocks).alias("block"), every(query_blocks).alias("asking"))
    queries = given.where("asked").select("vec_id", "vector", part(query_blocks).alias("asking"), every(blocks).alias("block"))
    ship_package()

    def search(known: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(known) and len(asked):
            known = known.sort_values("vec_id")
            ids, x = known["vec_id"].to_numpy(), np.stack(known["vector"].to_numpy())
            n = max(least, int(share * len(ids))) + 1
            # Equal vectors are found in id order: after k of them, and the query itself, no other can be.
            equal = pd.Series([v.tobytes() for v in x + 0.0])
            findable = (equal.groupby(equal).cumcount() <= k).to_numpy()
            ids, x = ids[findable], x[findable]
            n, position = min(len(ids), n), np.arange(len(ids))
            q = np.stack(asked["vector"].to_numpy())
            reach = min(depth, len(pivots))
            files = InvertedFiles(orders(x, pivots, reach), len(pivots))
            for query, order, v in zip(asked["vec_id"], orders(q, pivots, reach), q):
                found = np.sort(np.argpartition(files.footrule(order) * len(ids) + position, n - 1)[:n])
                found = found[ids[found] != query]
                score = np.sqrt(((x[found] - v) ** 2).sum(axis=1))
                best = np.argsort(score, kind="stable")[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    by = ["block", "asking"]
    found = index.groupBy(*by).cogroup(queries.groupBy(*by)).applyInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
