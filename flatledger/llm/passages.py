"""Finding where texts of a corpus share long passages, however large the corpus.

A text is a sequence of units, bytes or words.  A window is `width` units in a
row.  To compare windows without gathering all of them, each is assigned to an
anchor: of the short runs of units inside it, the one with the least hash.  Equal
windows have equal anchors, at the same place.  The windows of one anchor are
neighbours and form a segment.

1. Segments that are equal as a whole are found by counting their hashes.
2. Distinct segments around equal anchors may share some of their windows.  One
   copy of each is fetched from its text and compared with the others.
3. Anchors with very many distinct segments, such as the edges of a passage quoted
   everywhere, are split: their windows are counted one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatledger.llm.common import frugal, give_back, stored
from flatledger.shipping import ship_package

#: Segments compared in one go, on average.  An anchor with more distinct ones is split.
MAX_SEGMENTS = 4096
#: Texts are anchored in stretches of so many units, so that a place fits in PLACE_BITS.
STRETCH = 1 << 22
PLACE_BITS = 23
BASE = 0x9E3779B97F4A7C15
GAP_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Hasher:
    """64-bit hashes of any stretches of a sequence, from prefix sums of a polynomial."""

    def __init__(self):
        self.powers = self.inverse = np.ones(1, dtype=np.uint64)

    def grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, 2 * len(self.powers), 1 << 12)
            for name, base in (("powers", BASE), ("inverse", pow(BASE, -1, 1 << 64))):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))

    def prefix(self, x: np.ndarray) -> np.ndarray:
        self.grow(len(x) + 1)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(x * self.powers[: len(x)])])

    def between(self, prefix: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (prefix[end] - prefix[start]) * self.inverse[: len(prefix)][start]


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
IS_GAP = np.isin(np.arange(256), list(GAP_BYTES))


def byte_units(data: bytes, hasher: Hasher) -> np.ndarray:
    """A hash for each byte."""
    return BYTE_CODES[np.frombuffer(data, np.uint8)]


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end."""
    edges = np.diff(IS_GAP[np.frombuffer(data, np.uint8)].astype(np.int8), prepend=1, append=1)
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def word_units(data: bytes, hasher: Hasher) -> np.ndarray:
    """A hash for each word."""
    starts, ends = word_spans(data)
    return mixed(hasher.between(hasher.prefix(byte_units(data, hasher)), starts, ends) + (ends - starts).astype(np.uint64))


@dataclass(frozen=True)
class Windows:
    """What is compared: `width` units at a time, anchored at runs of `run` units."""

    width: int
    run: int
    units: Callable[[bytes, Hasher], np.ndarray]

    def anchors(self, data: bytes, hasher: Hasher) -> list[np.ndarray]:
        """Anchor hash, segment hash, first window and last window of each segment."""
        found = []
        x = self.units(data, hasher)
        for at in range(0, len(x) - self.width + 1, STRETCH):
            found.append(self._anchors(x[at : at + STRETCH + self.width - 1], at, hasher))
        return [np.concatenate(c) for c in zip(*found)] if found else []

    def _anchors(self, x: np.ndarray, at: int, hasher: Hasher) -> tuple[np.ndarray, ...]:
        prefix, n = hasher.prefix(x), len(x)
        runs = mixed(hasher.between(prefix, slice(0, n - self.run + 1), slice(self.run, n + 1)))
        place = np.uint64((1 << PLACE_BITS) - 1)
        least = (runs & ~place) | np.arange(len(runs), dtype=np.uint64)
        span, step = self.width - self.run + 1, 1
        while 2 * step <= span:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        if rest := span - step:
            least = np.minimum(least[:-rest], least[rest:])
        last = np.append(np.flatnonzero(least[1:] != least[:-1]), len(least) - 1)
        first = np.append(0, last[:-1] + 1)
        anchor = (least[first] & place).astype(np.int64)
        whole = hasher.between(prefix, first, last + self.width)
        where = (anchor - first).astype(np.uint64) * np.uint64(BASE) + (last - first).astype(np.uint64)
        return runs[anchor].view(np.int64), mixed(whole + mixed(where)).view(np.int64), first + at, last + at

    def hashes(self, data: bytes, first: int, last: int, hasher: Hasher) -> np.ndarray:
        """The hash of each window from `first` to `last` of these units."""
        prefix = hasher.prefix(self.units(data, hasher))
        return mixed(hasher.between(prefix, slice(first, last + 1), slice(first + self.width, last + self.width + 1)))


#: Takes segments in the order of their place in the corpus and says for each window
#: whether an equal one comes earlier, and whether there is an equal one at all.
Compare = Callable[[list[bytes]], tuple[list[np.ndarray], list[np.ndarray]]]


def runs_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of true values."""
    edges = np.diff(mask.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


SPAN = "doc_id long, first int, last int"


def _spans(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    types = (pa.int64(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "first", "last"])


def repeated_windows(
    spark: SparkSession,
    docs: DataFrame,
    windows: Windows,
    cut: Callable[[bytes, np.ndarray, np.ndarray], list[bytes]],
    compare: Compare,
    keep_first: bool,
) -> DataFrame:
    """Windows that also occur elsewhere: doc_id and the first and last of a run of them.

    `docs` has doc_id and text.  With `keep_first`, only windows with an equal one
    earlier in the corpus (smaller doc_id, or earlier in the same text) are given.
    Equal rows with the same doc_id have the same place, so neither is the earlier.
    `cut` takes segments, given by their first and last windows, out of a text.
    """
    ship_package()

    @frugal
    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, names = Hasher(), ["h", "s", "first", "last", "doc_id"]
        types = (np.int64, np.int64, np.int32, np.int32, np.int64)
        for batch in batches:
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if columns := windows.anchors((text.as_py() or "").encode("utf-8", "surrogatepass"), hasher):
                    found.append([*columns, np.full(len(columns[0]), doc)])
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, types)], names=names)

    anchors = docs.mapInArrow(anchor, "h long, s long, first int, last int, doc_id long")
    anchors = stored(spark, anchors, "anchors")
    shared = anchors.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h")
    shared = stored(spark, shared, "shared-hashes")  # a join of stored tables can split a hot anchor
    anchors = stored(spark, anchors.join(dealt(shared), "h", "left_semi"), "shared-anchors")

    # A place in the corpus as one number that sorts like (doc_id, first).
    place = F.col("doc_id").cast("decimal(38,0)") * F.lit(1 << 32).cast("decimal(12,0)") + F.col("first")
    segments = anchors.groupBy("h", "s").agg(
        F.count(F.lit(1)).alias("n"), F.min(place).alias("place"), F.max(F.col("last") - F.col("first")).alias("more")
    )
    segments = stored(spark, segments, "segments")
    copies = anchors.join(dealt(segments.where("n > 1").select("h", "s", "place")), ["h", "s"])
    if keep_first:
        copies = copies.where(place > F.col("place"))
    copies = copies.select("doc_id", "first", "last")

    kinds = segments.groupBy("h").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    kinds = stored(spark, kinds, "segment-kinds")
    doc = F.floor(F.col("place") / F.lit(1 << 32).cast("decimal(12,0)")).cast("long")
    single = segments.join(kinds, "h").withColumn("doc_id", doc)
    first = (F.col("place") - doc.cast("decimal(38,0)") * F.lit(1 << 32).cast("decimal(12,0)")).cast("int")
    single = single.select("doc_id", F.struct("h", first.alias("first"), (first + F.col("more")).alias("last"), (F.col("kinds") > MAX_SEGMENTS).alias("split"), (F.col("n") > 1).alias("copied")).alias("segment"))
    single = stored(spark, single, "distinct-segments")
    n_tasks = max(1, -(-single.count() // MAX_SEGMENTS))
    wanted = single.groupBy("doc_id").agg(F.collect_list("segment").alias("segments"))

    @frugal
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The segments' texts; of split ones the windows' hashes instead."""
        hasher = Hasher()
        for batch in batches:
            rows = []
            for doc, text, segments in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                ends = np.array([(s["first"], s["last"]) for s in segments]).T
                for s, part in zip(segments, cut(data, *ends)):
                    if s["split"]:
                        keys = windows.hashes(part, 0, s["last"] - s["first"], hasher).view(np.int64).tolist()
                        rows += [(k, doc, s["first"] + i, None) for i, k in enumerate(keys)]
                    else:
                        rows.append((s["h"], doc, s["first"], part))
            columns = list(zip(*rows)) or [()] * 4
            types = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            for at in range(0, max(1, len(rows)), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[at : at + 50_000], t) for c, t in zip(columns, types)], names=["key", "doc_id", "first", "part"])

    parts = docs.join(dealt(wanted), "doc_id").select("doc_id", "text", "segments")
    parts = stored(spark, parts.mapInArrow(fetch, "key long, doc_id long, first int, part binary"), "segment-texts")

    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("first", "ascending")])
        if keep_first:  # rows that repeat an id bring the same place twice; it isn't earlier than itself
            at = np.stack([table["doc_id"].to_numpy(), table["first"].to_numpy()])
            table = table.filter(pa.array(np.append(True, (at[:, 1:] != at[:, :-1]).any(axis=0))))
        earlier, anywhere = compare(table["part"].to_pylist())
        rows = []
        for doc, first, mask in zip(table["doc_id"].to_pylist(), table["first"].to_pylist(), earlier if keep_first else anywhere):
            rows += [(doc, first + a, first + b) for a, b in zip(*(x.tolist() for x in runs_of(mask)))]
        del table, earlier, anywhere
        give_back()
        return pa.Table.from_batches([_spans(rows)])

    task = F.pmod(F.xxhash64("key"), F.lit(n_tasks)).alias("task")
    near = parts.where("part is not null").select("doc_id", "first", "part", task).groupBy("task").applyInArrow(match, SPAN)
    windows_of = parts.where("part is null").select("key", "doc_id", "first")
    counts = windows_of.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place")).where("n > 1")
    split = windows_of.join(counts, "key")
    if keep_first:
        split = split.where(place > F.col("place"))
    split = split.select("doc_id", "first", F.col("first").alias("last"))
    return copies.unionByName(near).unionByName(split)


def covered(n: int, spans: list[dict] | None, width: int) -> np.ndarray:
    """Which of `n` units lie in a window of the given runs; runs beyond the end are cut off."""
    change = np.zeros(n + 1, dtype=np.int32)
    for s in spans or ():
        change[min(n, s["first"])] += 1
        change[min(n, s["last"] + width)] -= 1
    return np.cumsum(change[:-1]) > 0


def dealt(df: DataFrame) -> DataFrame:
    """`df` for joins with texts or anchors that deal out both sides by key at any size.

    What recurs in a corpus grows with it: left to itself, Spark would send it to all
    executors while it is small, so that small runs would say nothing about large ones.
    """
    return df.hint("merge")


def by_document(spans: DataFrame) -> DataFrame:
    """All runs of a document in a list; never more than the text has windows."""
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
