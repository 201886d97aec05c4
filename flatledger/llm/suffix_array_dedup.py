"""Removing long repeated passages, found with suffix arrays.

Candidate passages from all over the corpus are laid out in corpus order and their
suffixes sorted.  In a longest-previous-factor array, each suffix has its longest
match that starts earlier; it's found at the previous or next smaller position in
suffix order.  Where that match is `width` bytes or longer, the passage is a later
copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatledger.llm.common import frugal, give_back, stored
from flatledger.llm.passages import Windows, by_document, byte_units, covered, dealt, repeated_windows, runs_of
from flatledger.shipping import ship_package


def ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    out = np.empty(len(keys), dtype=np.uint64)
    out[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return out


def suffix_ranks(data: bytes, depth: int) -> np.ndarray:
    """Rank of each suffix by its first `depth` bytes, by prefix doubling; `depth` >= 8."""
    padded = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint64)
    key = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + len(data)]
    rank, known = ranks(key), 8
    while known < depth:
        step = min(known, depth - known)
        after = np.zeros_like(rank)
        after[: len(rank) - step] = rank[step:] + np.uint64(1)
        rank, known = ranks((rank << np.uint64(32)) | after), known + step
    return rank


def previous_and_next(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a suffix matches an earlier one in full depth, and whether it matches any.

    Suffixes equal to the full depth stand together in suffix order, by position.
    So the previous smaller position of each but the first is the one right before
    it, the next smaller one can't match as far, and the longest previous factor
    reaches the depth exactly where the neighbour before has the same rank.
    """
    order = np.argsort(rank, kind="stable")
    same = rank[order[1:]] == rank[order[:-1]]
    earlier, later = np.zeros(len(rank), dtype=bool), np.zeros(len(rank), dtype=bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, earlier | later


def compare_with(width: int):
    def compare(parts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        lengths = np.array([len(p) for p in parts])
        starts = np.cumsum(lengths) - lengths
        rank = suffix_ranks(b"".join(parts), width)
        # Only windows that end inside their part count.
        inside = np.concatenate([np.arange(s, s + n - width + 1) for s, n in zip(starts, lengths)])
        found = previous_and_next(rank[inside])
        ends = np.cumsum(np.maximum(0, lengths - width + 1))[:-1]
        return tuple(np.split(f, ends) for f in found)

    return compare


def cut_bytes(data: bytes, width: int, first: np.ndarray, last: np.ndarray) -> list[bytes]:
    return [data[a : b + width] for a, b in zip(first.tolist(), last.tolist())]


def repeated_spans(spark: SparkSession, docs: DataFrame, width: int, keep_first: bool) -> DataFrame:
    """A list of repeated windows for each document that has any.  `docs`: doc_id and text."""
    windows = Windows(width, max(8, width * 2 // 5), byte_units)
    cut = lambda data, first, last: cut_bytes(data, width, first, last)
    return by_document(repeated_windows(spark, docs, windows, cut, compare_with(width), keep_first))


def remove_repeats(
    spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 400, keep_first: bool = True
) -> DataFrame:
    """Cut passages of `width` bytes or more that occur elsewhere out of each text.

    With `keep_first`, the first copy in the corpus (smallest id, then earliest
    place) stays; otherwise every copy goes.  Matches never cross documents, may
    overlap, and are judged on the input.

    Returns doc_id, kept (the bytes left), n_bytes, n_removed, and spans, the start
    and end of each removed run.  Null and empty texts have no bytes.  Ids should be
    unique; rows without one are left out.
    """
    texts = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    spans = repeated_spans(spark, texts, width, keep_first)
    ship_package()

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gone, removed = [], [], [], []
            for t, found in zip(batch.column(1), batch.column(2).to_pylist()):
                data = (t.as_py() or "").encode("utf-8", "surrogatepass")
                mask = covered(len(data), found, width)
                first, last = runs_of(mask)
                kept.append(np.frombuffer(data, np.uint8)[~mask].tobytes() if len(first) else data)
                sizes.append(len(data))
                gone.append(int(mask.sum()))
                removed.append([{"start": a, "end": b + 1} for a, b in zip(first.tolist(), last.tolist())])
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            columns = [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), spans]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "n_bytes", "n_removed", "spans"])

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>"
    return texts.join(dealt(spans), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(run, schema)


def trim_repeats(
    spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 400
) -> DataFrame:
    """The documents with later copies of passages cut out of their text.

    The first copy in the corpus stays.  A character of which only some bytes are
    cut goes as a whole.  Documents of which nothing is left go; null and empty
    texts stay as they are.  Other columns are unchanged.
    """
    texts = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    spans = repeated_spans(spark, texts, width, keep_first=True).select(F.col("doc_id").alias("id"), "spans")
    spans = stored(spark, spans, "repeated-spans")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(row, F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    ship_package()

    def trim(text: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        out = []
        for t, a, b in zip(text, first, last):
            if t is None or a is None:
                out.append(t)
                continue
            data = t.encode("utf-8", "surrogatepass")
            mask = covered(len(data), [{"first": x, "last": y} for x, y in zip(a, b)], width)
            out.append(np.frombuffer(data, np.uint8)[~mask].tobytes().decode("utf-8", "ignore"))
        give_back()
        return pd.Series(out, dtype=object)

    cut = F.pandas_udf(trim, "string")
    joined = rows.join(dealt(spans), "id", "left")
    joined = joined.select("row", "spans", cut("text", "spans.first", "spans.last").alias("text"))
    joined = joined.where("spans is null or text <> ''")
    return joined.select(*(F.col("text") if c == text else F.col("row")[c].alias(c) for c in docs.columns))
