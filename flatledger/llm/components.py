"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatledger.llm.common import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every node of `links` (columns a and b) with its component's smallest node.

    Large and small stars in turn: each node's larger neighbours are tied to its
    smallest neighbour, then its smaller ones, until nothing changes; then every
    node hangs on the smallest of its component.  Returns node and component, one
    row per node, the smallest included.  Each round is written out, so a lost
    executor costs one round at most.
    """
    ends = lambda df: df.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = stored(spark, ends(links.where("a <> b")).distinct(), "links")
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = None
    while (now := edges.agg(state.alias("s")).first()["s"]) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(spark, large.distinct(), "large-stars")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v"))
        edges = stored(spark, small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "small-stars")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
