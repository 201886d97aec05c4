"""Deduplication against brute force over small documents."""

from __future__ import annotations

import re
from collections import Counter

import pytest
import xxhash

from flatledger.llm import passages, phrase_dedup, simhash_near_dedup, suffix_array_dedup
from flatledger.llm.components import connected_components

from .rows import clashing, documents, frame

WORD = re.compile("[^\x20\x09-\x0d]+")


def repeated(units: list, width: int, keep_first: bool) -> list[list[bool]]:
    """Which units lie in a window that also occurs elsewhere, or earlier."""
    counts = Counter(tuple(u[i : i + width]) for u in units for i in range(len(u) - width + 1))
    seen, out = set(), []
    for u in units:
        mask = [False] * len(u)
        for i in range(len(u) - width + 1):
            w = tuple(u[i : i + width])
            if w in seen if keep_first else counts[w] > 1:
                mask[i : i + width] = [True] * width
            seen.add(w)
        out.append(mask)
    return out


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("split", [False, True])
def test_repeated_passages_match_brute_force(spark, monkeypatch, keep_first, split):
    if split:  # every anchor with several segments is taken apart
        monkeypatch.setattr(passages, "MAX_SEGMENTS", 1)
    rows = documents()
    got = suffix_array_dedup.remove_repeats(spark, frame(spark), width=60, keep_first=keep_first).collect()
    found = {r["doc_id"]: r for r in got}
    data = [(r[1] or "").encode() for r in rows]
    for (doc, *_), text, mask in zip(rows, data, repeated(data, 60, keep_first)):
        assert found[doc]["n_removed"] == sum(mask), doc
        assert bytes(found[doc]["kept"]) == bytes(b for b, m in zip(text, mask) if not m)
        assert sum(s["end"] - s["start"] for s in found[doc]["spans"]) == sum(mask)
    assert len(got) == len(rows)


@pytest.mark.parametrize("split", [False, True])
def test_repeated_phrases_match_brute_force(spark, monkeypatch, split):
    if split:
        monkeypatch.setattr(passages, "MAX_SEGMENTS", 1)
    rows = documents()
    found = {r["doc_id"]: r for r in phrase_dedup.remove_phrases(spark, frame(spark), width=9).collect()}
    words = [WORD.findall(r[1] or "") for r in rows]
    for (doc, *_), text, mask in zip(rows, words, repeated(words, 9, True)):
        assert (found[doc]["n_words"], found[doc]["n_removed"]) == (len(text), sum(mask)), doc
        assert bytes(found[doc]["kept"]).decode() == " ".join(w for w, m in zip(text, mask) if not m)


def test_texts_longer_than_a_stretch_are_searched_whole(spark, monkeypatch):
    monkeypatch.setattr(passages, "STRETCH", 128)
    monkeypatch.setattr(passages, "ship_package", lambda: None)
    windows = passages.Windows(60, 24, passages.byte_units)
    data = documents()[0][1].encode() * 2
    _, _, first, last = windows.anchors(data, passages.Hasher())
    assert sorted(i for a, b in zip(first, last) for i in range(a, b + 1)) == list(range(len(data) - 59))


def test_trimming_keeps_columns_and_first_copies(spark):
    docs = clashing(frame(spark))
    left = suffix_array_dedup.trim_repeats(spark, docs, width=60)
    assert left.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    rows = {r[0]: r[1] for r in documents()}
    assert texts[3] == rows[3]  # the first copy
    assert 72 not in texts  # an exact copy: nothing is left of it
    assert all(k in texts for k, t in rows.items() if not t)  # null and empty texts stay


def simhash(text: str | None, k: int) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_group", [2048, 4])
def test_near_copies_match_brute_force(spark, monkeypatch, max_group):
    monkeypatch.setattr(simhash_near_dedup, "MAX_GROUP", max_group)
    rows = documents()
    fps = {r[0]: simhash(r[1], 4) for r in rows}
    component = {doc: doc for doc in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            least = min(component[b] for b in fps if (fps[a] ^ fps[b]).bit_count() <= 4)
            if least < component[a]:
                component[a], changed = least, True
    got = simhash_near_dedup.near_duplicates(spark, frame(spark)).collect()
    assert {r["doc_id"]: (r["fp"] % (1 << 64), r["component_id"]) for r in got} == {d: (fps[d], component[d]) for d in fps}
    docs = clashing(frame(spark))
    left = simhash_near_dedup.keep_one_of_each(spark, docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.select("doc_id").collect()} == set(component.values())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(90, 80), (80, 70), (5, 5)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(spark, links).collect()}
    assert got == {i: 0 for i in range(41)} | {70: 70, 80: 70, 90: 70}


def test_empty_tables_and_repeated_ids(spark):
    empty = frame(spark, [])
    assert suffix_array_dedup.remove_repeats(spark, empty).count() == 0
    assert phrase_dedup.remove_phrases(spark, empty).count() == 0
    assert simhash_near_dedup.near_duplicates(spark, empty).count() == 0
    odd = frame(spark, [(1, "a b c " * 90, "en", "s", 1), (1, "a b", None, None, None), (1, "a b c " * 90, "en", "s", 1), (None, "a", "en", "s", 1)])
    assert suffix_array_dedup.remove_repeats(spark, odd).count() == 3
    assert phrase_dedup.remove_phrases(spark, odd).count() == 3
    assert simhash_near_dedup.keep_one_of_each(spark, odd).count() == 4
    assert suffix_array_dedup.trim_repeats(spark, odd).count() >= 2
