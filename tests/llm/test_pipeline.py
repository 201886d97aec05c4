"""The steps of the corpus pipeline on small made-up data."""

from __future__ import annotations

import os
import random
from collections import Counter

import corpus_pipeline

from .rows import clashing, documents, frame, sentence


def test_a_large_source_is_cut_to_its_share(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 20), "en", f"src{max(0, i % 6 - 2)}", 0) for i in range(600)]  # src0 has half of all
    docs = frame(spark, rows)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r["source"]] += len(r["text"].split())
    assert set(words) == {"src0", "src1", "src2", "src3"}
    assert all(3000 <= n < 3020 for n in words.values())


def test_a_passage_of_over_fifty_words_is_cut_from_the_later_document(spark):
    rng = random.Random(4)
    passage = sentence(rng, 51)
    assert 250 <= len(passage.encode()) < 400
    texts = [f"{sentence(rng, 60)} {i} {p} {i} {sentence(rng, 60)}" for i, p in enumerate((passage, passage, ""))]
    docs = frame(spark, [(i, t, "en", "src0", len(t)) for i, t in enumerate(texts)])
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {0: texts[0], 1: texts[1].replace(f" {passage} ", ""), 2: texts[2]}


def packed(spark, docs, folder):
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    return corpus_pipeline.run(spark, folder).collect()


def test_the_whole_chain_on_odd_rows(spark, tmp_dir):
    """Nulls in every column, repeated rows, ties and columns named like those that steps add."""
    rows = documents() + [(None, None, None, None, None), (500, "word " * 300, None, None, None)]
    docs = clashing(frame(spark, rows).unionByName(frame(spark, rows[:4])))
    got = packed(spark, docs, tmp_dir)
    clean = {i for i, t, *_ in documents()[:60]}
    assert len(clean & {r["doc_id"] for r in got}) >= 50
    ends = Counter()
    for r in got:
        ends[r["sequence_id"]] += r["length"]
    assert all(0 < n <= 4096 for n in ends.values())


def test_the_whole_chain_without_usable_rows(spark, tmp_dir):
    empty, blank = os.path.join(tmp_dir, "empty"), os.path.join(tmp_dir, "blank")
    assert packed(spark, frame(spark, []), empty) == []
    nulls = frame(spark, [(i, None, None, None, None) for i in range(5)])
    packed(spark, nulls, blank)
