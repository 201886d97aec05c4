"""Dealing documents to shards."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flatledger.llm import shard_tree
from flatledger.llm.shard_tree import Tree

from .rows import clashing, frame


def where(spark, tree: Tree, n: int = 20000) -> dict[int, int]:
    return dict(spark.range(n).select("id", shard_tree.shard_of(F.col("id"), tree)).collect())


def test_shares_follow_weights(spark):
    tree = Tree({"north": {"a": {0: 1.0, 1: 3.0}, "b": {2: 2.0}}, "south": {"c": {3: 4.0, 4: 0.0}}})
    got = Counter(where(spark, tree).values())
    assert set(got) == {0, 1, 2, 3}
    for shard, weight in {0: 1, 1: 3, 2: 2, 3: 4}.items():
        assert got[shard] == pytest.approx(2000 * weight, rel=0.08)


def test_only_subtrees_with_new_weights_exchange_documents(spark):
    base = {"north": {"a": {0: 1.0, 1: 1.0}, "b": {2: 1.0}}, "south": {"c": {3: 1.0}}, "west": {"d": {4: 1.0}}}
    before = where(spark, Tree(base))
    heavier = where(spark, Tree(base | {"north": {"a": {0: 1.0, 1: 2.0}, "b": {2: 1.0}}}))
    moved = {(before[i], heavier[i]) for i in before if before[i] != heavier[i]}
    assert moved and all(new in (0, 1, 2) for _, new in moved)  # nothing leaves for south or west
    assert not moved & {(0, 2), (1, 2), (1, 0)}  # nor does rack a lose documents to rack b


@pytest.mark.parametrize("shards", [24, 25, 31, 40])
def test_one_more_shard_takes_documents_only_into_itself(spark, shards):
    before, after = (where(spark, shard_tree.even_tree(n)) for n in (shards, shards + 1))
    moved = [after[i] for i in before if before[i] != after[i]]
    assert set(moved) == {shards}
    assert len(moved) == pytest.approx(20000 / (shards + 1), rel=0.2)


def test_slots_have_no_gaps(spark):
    docs = frame(spark)
    docs = clashing(docs.unionByName(docs.where("doc_id < 9")).withColumn("doc_id", F.when(F.col("doc_id") > 2, F.col("doc_id"))))
    docs = docs.withColumns({"shard": F.lit("mine"), "slot": F.lit("mine"), "group": F.lit(1)})
    rows = shard_tree.deal(docs, shard_tree.even_tree(3, first=3)).collect()
    assert len(rows) == docs.count()
    for shard, n in Counter(r["shard"] for r in rows).items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert len({r["shard"] for r in rows if r["row"]["doc_id"] is None}) == 1
    assert {r["grown_shard"] for r in rows} == {None}


def test_written_shards_hold_every_document(spark, tmp_dir):
    docs = frame(spark)
    path = os.path.join(tmp_dir, "shards")
    shard_tree.write_shards(shard_tree.deal(docs, shard_tree.even_tree(4, first=4)), path)
    back = spark.read.parquet(path)
    assert sorted(map(str, back.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert set(os.listdir(path)) >= {f"_shard={s}" for s in range(4)}


def test_no_documents_and_no_shards(spark):
    assert shard_tree.deal(frame(spark, []), shard_tree.even_tree(24)).collect() == []
    with pytest.raises(ValueError):
        Tree({"north": {"a": {0: 0.0}}}).column()
