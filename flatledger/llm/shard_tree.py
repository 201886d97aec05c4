"""Dealing documents to shards by descending a weighted hash tree.

A cluster is a tree of regions, racks and shards.  At each level every child draws a
number from a hash of the document's key and its own name; divided by its weight, the
smallest draw wins, so a child receives documents in proportion to its weight.  Draws
don't depend on other children: if a subtree gains weight, documents only move into
it, and if it loses weight, only out of it; all other subtrees keep theirs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups in which a shard's documents are numbered side by side.
GROUPS = 1024


@dataclass(frozen=True)
class Tree:
    """Weights of shards: region name to rack name to shard number to weight."""

    regions: dict[str, dict[str, dict[int, float]]]

    def column(self) -> Column:
        """The tree as nested arrays of (name, weight, children); a shard's name is its number."""
        node = lambda name, weight, *below: F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), *below)
        regions = []
        for region, racks in self.regions.items():
            inner = []
            for rack, shards in racks.items():
                leaves = F.array(*[node(str(s), w) for s, w in shards.items() if w > 0])
                if sum(shards.values()) > 0:
                    inner.append(node(rack, sum(shards.values()), leaves.alias("below")))
            if inner:
                regions.append(node(region, sum(sum(s.values()) for s in racks.values()), F.array(*inner).alias("below")))
        if not regions:
            raise ValueError("the tree has no shard with a weight above 0")
        return F.array(*regions)


def even_tree(shards: int, first: int = 24, rack: int = 4, racks: int = 2) -> Tree:
    """Equally weighted shards 0 to `shards` - 1.

    The `first` shards fill regions of `racks` racks with `rack` shards each.  Every
    later shard opens a region of its own, so that documents move to it alone.
    """
    regions: dict[str, dict[str, dict[int, float]]] = {}
    for s in range(min(shards, first)):
        place = s // (rack * racks), s // rack % racks
        regions.setdefault(f"region {place[0]}", {}).setdefault(f"rack {place[1]}", {})[s] = 1.0
    for s in range(first, shards):
        regions[f"added {s}"] = {"rack 0": {s: 1.0}}
    return Tree(regions)


def winner(children: Column, key: Column, path: Column) -> Column:
    """The child with the smallest weighted draw, as (draw, child)."""

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, path, child["name"]), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(children, draw))["child"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard a document belongs to; its key and the tree alone decide."""
    step = lambda value, body: F.get(F.transform(F.array(value), body), F.lit(0))
    in_region = lambda region: step(
        winner(region["below"], key, region["name"]),
        lambda rack: winner(rack["below"], key, F.concat_ws("/", region["name"], rack["name"]))["name"].cast("int"),
    )
    return step(winner(tree.column(), key, F.lit("")), in_region)


def deal(docs: DataFrame, tree: Tree, key: str = "doc_id", grown: Tree | None = None) -> DataFrame:
    """Add to every document its shard and slot, its place in the shard (from 0, without gaps).

    With `grown`, grown_shard is where it would be in that tree, else null.  Slots
    follow the key inside groups of hashed keys, which are numbered in parallel.  All
    null keys share one shard; repeated rows share a shard and have slots of their
    own.  The columns come back in a struct `row`, so no name can clash.
    """
    elsewhere = shard_of(F.col(key), grown) if grown else F.lit(None).cast("int")
    group = F.pmod(F.xxhash64(key, F.lit("slots")), F.lit(GROUPS))
    dealt = docs.select(
        F.struct("*").alias("row"), shard_of(F.col(key), tree).alias("shard"), elsewhere.alias("grown_shard"), group.alias("group")
    )
    sizes = dealt.groupBy("shard", "group").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("group")) - F.col("n")
    starts = sizes.select("shard", "group", earlier.alias("start"))
    nth = F.row_number().over(Window.partitionBy("shard", "group").orderBy(F.col("row")[key]))
    placed = dealt.withColumn("nth", nth).join(starts, ["shard", "group"])
    return placed.select("row", "shard", (F.col("start") + F.col("nth") - 1).alias("slot"), "grown_shard")


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write dealt documents to one folder per shard, each in many files, in slot order within a file."""
    rows = dealt.select("row.*", F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))
    rows = rows.repartitionByRange("_shard", "_slot").sortWithinPartitions("_shard", "_slot")
    rows.write.mode("errorifexists").partitionBy("_shard").parquet(path)
