"""Small documents for the corpus tests.  All texts are made up."""

from __future__ import annotations

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {"en": ["the", "ing", "ow", "sha", "er"], "fr": ["eau", "oi", "é", "que", "tre"]}


def sentence(rng: random.Random, n: int, lang: str = "en") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def documents() -> list[tuple]:
    """Clean texts, exact and near copies, shared passages, and odd rows."""
    rng = random.Random(7)
    texts = [sentence(rng, rng.randint(25, 160), "fr" if i % 3 == 0 else "en") for i in range(60)]
    passage = sentence(rng, 110)
    texts += [f"{sentence(rng, 12)} {passage} {sentence(rng, 9)}" for _ in range(12)]
    texts += [texts[3]] * 5 + [texts[5] + " " + w for w in ("one", "two", "three")]
    texts += [None, "", " \t\n", "word", "é" * 900, "ab " * 700, "\n".join(["same line here"] * 12), "x" * 3000]
    rows = [(i, t, None if i == 1 else ("fr" if i % 3 == 0 else "en"), f"src{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    return rows


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, DOCUMENT).repartition(3)


def clashing(docs):
    """The documents with extra columns named like those that operators add."""
    from pyspark.sql import functions as F

    names = ["fp", "spans", "row", "host", "kept", "n", "h", "id", "epoch", "rank", "length", "_gone", "component_id"]
    return docs.select("*", *(F.lit("mine").alias(n) for n in names))
