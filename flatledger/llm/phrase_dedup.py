"""Removing repeated phrases, located with Aho-Corasick automata over words.

Phrases that recur are confirmed first.  They are compiled into automata, one for
each shard of phrases, and all text that may hold a shard's phrases is streamed
through its automaton, which finds every occurrence in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatledger.llm.passages import (
    Hasher,
    Windows,
    by_document,
    covered,
    mixed,
    repeated_windows,
    word_spans,
    word_units,
)
from flatledger.shipping import ship_package


def cut_words(data: bytes, width: int, first: np.ndarray, last: np.ndarray) -> list[bytes]:
    """The text from the first word of one window to the last word of another."""
    starts, ends = word_spans(data + b" x" * width)  # where rows share an id, a text may end early
    first, last = np.minimum(first, len(starts) - width), np.minimum(last, len(ends) - width)
    return [data[a:b] for a, b in zip(starts[first].tolist(), ends[last + width - 1].tolist())]


def compare_with(width: int):
    def compare(parts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        import ahocorasick

        known: dict[bytes, int] = {}
        texts = [tuple(known.setdefault(w, len(known) + 1) for w in p.split()) for p in parts]
        # Recurring phrases, by the hash of their words' numbers.
        hasher, hashes = Hasher(), []
        for t in texts:
            prefix = hasher.prefix(mixed(np.array(t, dtype=np.uint64)))
            n = max(0, len(t) - width + 1)
            hashes.append(hasher.between(prefix, slice(0, n), slice(width, n + width)))
        _, at, counts = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        bounds = np.cumsum([0, *map(len, hashes)])
        earlier = [np.zeros(len(h), dtype=bool) for h in hashes]
        anywhere = [np.zeros(len(h), dtype=bool) for h in hashes]
        phrases = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for k, i in enumerate(at[counts > 1].tolist()):
            part = int(np.searchsorted(bounds, i, side="right")) - 1
            start = i - int(bounds[part])
            phrases.add_word(texts[part][start : start + width], k)
        if not len(phrases):
            return earlier, anywhere
        phrases.make_automaton()
        first: dict[int, tuple[int, int]] = {}
        for part, t in enumerate(texts):
            for end, k in phrases.iter(t):
                start = end - width + 1
                if k in first:
                    earlier[part][start] = anywhere[part][start] = True
                    p, s = first[k]
                    anywhere[p][s] = True
                else:
                    first[k] = (part, start)
        return earlier, anywhere

    return compare


def remove_phrases(
    spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 20, keep_first: bool = True
) -> DataFrame:
    """Cut phrases of `width` words or more that occur elsewhere out of each text.

    With `keep_first`, the first copy in the corpus (smallest id, then earliest
    place) stays; otherwise every copy goes.  Phrases never cross documents, may
    overlap, and are judged on the input.

    Returns doc_id, kept (the words left, joined by a space), n_words and n_removed.
    Null and empty texts have no words.  Ids should be unique; rows without one are
    left out.
    """
    texts = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    windows = Windows(width, max(1, width * 2 // 5), word_units)
    cut = lambda data, first, last: cut_words(data, width, first, last)
    spans = by_document(repeated_windows(spark, texts, windows, cut, compare_with(width), keep_first))
    ship_package()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gone = [], [], []
            for t, found in zip(batch.column(1), batch.column(2).to_pylist()):
                words = (t.as_py() or "").encode("utf-8", "surrogatepass").split()
                mask = covered(len(words), found, width)
                kept.append(b" ".join(w for w, m in zip(words, mask.tolist()) if not m) if found else b" ".join(words))
                sizes.append(len(words))
                gone.append(int(mask.sum()))
            columns = [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "n_words", "n_removed"])

    joined = texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(run, "doc_id long, kept binary, n_words long, n_removed long")
