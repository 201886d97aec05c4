"""Language, toxicity, quality, mixing and neighbour search on small made-up data."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from flatledger.llm import language_id, permutation_index, quality_rules, source_mixing, toxicity

from .rows import clashing, documents, frame, sentence


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 30, lang), lang, "s", 0) for i in range(160) for lang in [("en", "fr")[i % 2]]]
    docs = frame(spark, rows + [(900, None, "en", "s", 0), (901, "12 34", "en", "s", 0), (902, "", None, None, None)])
    known = docs.where(~language_id.held_out(F.col("doc_id"))).withColumnRenamed("doc_id", "id")
    got = {r["doc_id"]: r for r in language_id.identify(docs, language_id.train(known)).collect()}
    assert all(got[r[0]]["lang_pred"] == r[2] for r in rows)
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    untrained = language_id.train(known.where("false"))
    assert {r["lang_pred"] for r in language_id.identify(docs, untrained).collect()} == {"und"}


def test_a_large_language_sends_no_more_rows_than_a_small_one(spark):
    rows = spark.range(60000).selectExpr("id", "if(id % 20 = 0, 'fr', 'en') as lang")
    chosen = language_id._lowest_hashes(rows, 200)
    assert dict(chosen.groupBy("lang").count().collect()) == {"en": 200, "fr": 200}
    ranked = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert ranked.index("Window") < ranked.index("Join")  # the limit comes before the rows are dealt by language
    hashed = rows.where("lang = 'en'").orderBy(F.shiftrightunsigned(F.xxhash64("id"), 1)).limit(200).select("id").collect()
    assert {r[0] for r in hashed} == {r["id"] for r in chosen.where("lang = 'en'").collect()}


def test_signs_are_no_letters():
    assert [language_id.has_letter(t) for t in ("½ ² ٣ _ 12", "½ é", "中", "")] == [False, True, True, False]


def test_folding_sees_through_disguises():
    disguised = ["GRONK", "ｇｒｏｎｋ", "ⓖⓡⓞⓝⓚ", "𝔤𝐫𝕠𝒏𝚔", "gr\u200bo\u00adn\ufeffk", "gro\u0301nk", "9r0nk", "🄶ronk"]
    assert {toxicity.fold(t) for t in disguised} == {toxicity.fold("gronk")}
    assert toxicity.fold("a\u2003b 中") == "a\u2003b 中"


def test_toxic_words_are_learned_folded_and_excused(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):  # made-up insults "gronk" and "vlim..."; "gronk bird" is harmless
        extra = {0: "gronk", 1: f"vlimba{rng.choice('xyz')}"}.get(i % 10, "gronk bird" if i % 30 == 2 else "")
        rows.append((i, f"{sentence(rng, 20)} {extra} {sentence(rng, 20)}", "en", "s", 0))
        labels.append((i, int(i % 10 < 2)))
    labels = spark.createDataFrame(labels, "id long, toxic int")
    lexicon = toxicity.learn(spark, frame(spark, rows).withColumnRenamed("doc_id", "id"), labels)
    odd = ["You GR0NK!", "you grоnk", "a gronkish day", "a gronk bird sang", None, "", "vlimbaq"]
    docs = frame(spark, rows + [(1000 + i, t, None, None, None) for i, t in enumerate(odd)])
    got = {r["doc_id"]: r["score"] for r in toxicity.score(docs, lexicon).collect()}
    assert all((got[i] >= 0.5) == (i % 10 < 2) for i in range(400))
    assert [got[1000 + i] >= 0.5 for i in range(len(odd))] == [True, True, False, False, False, False, True]


def test_quality_measures_match_brute_force(spark):
    docs = clashing(frame(spark))
    got = {r["row"]["doc_id"]: r for r in quality_rules.judge(spark, docs).collect()}
    for doc, text, *_ in documents():
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        m = got[doc]["m"]
        assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"]) == expected
        assert got[doc]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert quality_rules.keep_good(spark, docs).columns == docs.columns
    assert quality_rules.judge(spark, frame(spark, [])).count() == 0


def test_bad_hosts_are_rejected_and_small_ones_get_the_benefit_of_the_doubt(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 30 if i % 10 else 5), "en", f"good{i % 7}", 0) for i in range(700)]
    rows += [(1000 + i, sentence(rng, 5 if i % 10 else 30), "en", "bad", 0) for i in range(100)]
    rows += [(2000, sentence(rng, 5), "en", "new", 0), (2001, sentence(rng, 30), "en", "new", 0), (2002, sentence(rng, 30), "en", None, 0)]
    got = {r["row"]["doc_id"]: r for r in quality_rules.judge(spark, frame(spark, rows)).collect()}
    assert all(got[1000 + i]["host_rejected"] for i in range(100))
    assert not any(got[r[0]]["host_rejected"] for r in rows if r[3] != "bad")


def test_shares_fill_siblings_before_ancestors(spark):
    supply = {("a", "x", "1"): 10, ("a", "x", "2"): 500, ("a", "y", "1"): 500, ("b", "x", "1"): 1000}
    leaves = spark.createDataFrame([(*k, n, 1) for k, n in supply.items()], "d string, l string, s string, supply long, n_docs long")
    rows = source_mixing.leaf_budgets(leaves, ["d", "l", "s"], {("a",): 3.0}, 800, 1).collect()
    got = {(r["d"], r["l"], r["s"]): round(r["target"], 6) for r in rows}
    # a gets 600, x and y 300 each; source 1 can only give 10, so its sibling gives 290.
    assert got == {("a", "x", "1"): 10, ("a", "x", "2"): 290, ("a", "y", "1"): 300, ("b", "x", "1"): 200}


def test_mix_reaches_its_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "DOCS_PER_BUCKET", 7)
    rng = random.Random(6)
    rows = [(i, sentence(rng, rng.randint(1, 20)), "en", "big" if i % 3 else "small", 0) for i in range(900)]
    docs = clashing(frame(spark, rows + [(5000, None, None, None, None)]))
    levels = {"origin": F.col("source")}
    mix = lambda **more: source_mixing.mix(spark, docs, levels, {("unknown",): 0.0}, **more).collect()
    total, used = Counter(), defaultdict(list)
    for r in mix(budget=8000, max_epochs=3):
        total[r["origin"]] += r["n_tokens"]
        used[r["row"]["doc_id"]].append(r["epoch"])
    assert all(4000 <= total[s] < 4020 for s in ("big", "small"))
    assert all(sorted(e) == list(range(len(e))) for e in used.values())
    assert {r["row"]["doc_id"] for r in mix(budget=8000, at_least_once=True)} == {r[0] for r in rows} | {5000}
    assert source_mixing.mix(spark, frame(spark, []), levels, {}).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16), (3004, rows[100][1]), (3005, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in permutation_index.nearest(spark, table, F.col("vec_id") % 100 == 0, least=300, share=0.2).collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    x = np.vstack([vectors, vectors[100]]).astype(float)
    ids = np.append(np.arange(1500), 3004)
    hits = 0
    for q in range(0, 1500, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:10]
        got = sorted(found.pop(q))
        assert [r[0] for r in got] == list(range(1, 11))
        assert all(abs(s - distance[np.flatnonzero(ids == v)[0]]) < 1e-12 for _, v, s in got)
        hits += len({ids[i] for i in best} & {v for _, v, _ in got})
    assert not found
    assert hits >= 0.9 * 150
    assert permutation_index.nearest(spark, table.where("false"), F.lit(True)).count() == 0


def test_exact_neighbours_of_vectors_of_mixed_lengths(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 24))
    short = [(1000 + i, [1.0, float(i)]) for i in range(300)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + short, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in permutation_index.nearest(spark, table, F.col("vec_id") % 20 == 0, share=1.0, least=1).collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"]))
    assert set(found) == set(range(0, 400, 20))
    for q, got in found.items():
        distance = ((x - x[q]) ** 2).sum(axis=1)
        assert [i for _, i in sorted(got)] == [i for i in np.argsort(distance, kind="stable") if i != q][:10]


def test_neighbours_among_many_equal_vectors(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 16))
    equal = np.sort(rng.permutation(1500)[:500])
    x[equal] = x[equal[0]]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in permutation_index.nearest(spark, table, F.col("vec_id") % 20 == 0, least=300, share=0.2).collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"]))
    hits = others = 0
    for q in range(0, 1500, 20):
        got = [i for _, i in sorted(found[q])]
        if q in equal:
            assert got == [i for i in equal if i != q][:10]
        else:
            distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
            hits += len(set(got) & set([i for i in np.argsort(distance, kind="stable") if i != q][:10]))
            others += 10
    assert hits >= 0.9 * others
