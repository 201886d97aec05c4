"""Packing tokenized documents into training sequences by bin completion.

How well documents pack depends on their lengths alone, and there are at most
`capacity` lengths.  The corpus is reduced to a count per length, a search over
these counts finds which lengths share a sequence, and every piece finds its
place by arithmetic from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatledger.llm.common import frugal, stored
from flatledger.llm.tokens import encoder
from flatledger.shipping import ship_package

#: Fillings looked at for one sequence before the best so far is taken.
MAX_NODES = 3_000


def best_filling(left: np.ndarray, first: int, capacity: int, nodes: int = MAX_NODES) -> dict[int, int]:
    """How many pieces of each length best fill a sequence around one of length `first`.

    Branch and bound over the lengths at hand, longest first and as many of each
    as fit, so that the best-fit filling is the first incumbent.  A branch is cut
    when all pieces it may still take can't leave less waste than the incumbent.
    A filling in which a longer piece could replace a shorter one wastes more and
    so is dominated: it never becomes the incumbent.  Of equally good fillings the
    first, with the longest pieces, stays; short ones are kept for later sequences.
    """
    room = capacity - first
    lengths = np.flatnonzero(left[: room + 1])
    counts = left[lengths] - (lengths == first)
    lengths, counts = lengths[counts > 0], counts[counts > 0]
    reach = np.minimum(np.cumsum(lengths * counts), capacity).tolist()
    lengths, counts = lengths.tolist(), counts.tolist()
    best: dict[int, int] = {}
    waste, seen = room, 0

    def go(room: int, below: int, taken: dict[int, int]) -> None:
        nonlocal best, waste, seen
        if room < waste:
            best, waste = taken, room
        for at in range(bisect_right(lengths, room, 0, below) - 1, -1, -1):
            if waste == 0 or seen >= nodes or room - reach[at] >= waste:
                return
            n = lengths[at]
            for k in range(min(room // n, counts[at]), 0, -1):
                seen += 1
                go(room - k * n, at, taken | {n: k})
                if waste == 0 or seen >= nodes:
                    return

    go(room, len(lengths), {})
    return {first: 1} | {n: k + (n == first) for n, k in best.items()}


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fillings and how many sequences use each, so that all pieces are placed.

    The largest piece left opens each sequence.  Its filling is repeated as long
    as the counts allow, so the number of fillings depends on the number of
    lengths and not on that of the documents.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for n, c in counts.items():
        left[n] = c
    plan = []
    for first in range(capacity, 0, -1):
        while left[first]:
            filling = best_filling(left, first, capacity)
            kinds, used = np.array(list(filling)), np.array(list(filling.values()))
            times = int((left[kinds] // used).min())
            left[kinds] -= times * used
            plan.append((filling, times))
    return plan


def token_pieces(docs: DataFrame, vocabulary: str, id: str, text: str, end_id: int, capacity: int) -> DataFrame:
    """Cut each document's ids, followed by `end_id`, into pieces of at most `capacity`."""
    ship_package()

    @frugal
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(vocabulary), np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(body.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(piece) // 4, zlib.crc32(piece)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                if rows
                else [pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )
        words.rest()

    return docs.select(F.col(id).cast("long"), F.col(text)).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack(
    spark: SparkSession,
    docs: DataFrame,
    vocabulary: str,
    id: str = "doc_id",
    text: str = "text",
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Place every document in sequences of at most `capacity` tokens, using few of them.

    Returns a row per piece: doc_id, piece, start (ids of the document before
    it), length, ids_crc32, sequence_id and offset.  Only documents longer than a
    sequence are cut.  A null or empty text is its end id alone.  Repeated rows
    are packed each; an empty table gives no rows.
    """
    pieces = token_pieces(docs, vocabulary, id, text, end_id, capacity)
    pieces = stored(spark, pieces.withColumn("task", F.spark_partition_id()), "token-pieces")
    per_task = stored(spark, pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    # One row per length: never more than `capacity`.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # For each length, the ranks from `low` on go to `times` sequences from `sequence` on, `each` to a sequence.
    slots, used, sequence = [], dict.fromkeys(counts, 0), 0
    for filling, times in pack_lengths(counts, capacity):
        offset = 0
        for n, each in filling.items():
            slots.append((n, used[n], each, sequence, offset))
            used[n] += each * times
            offset += n * each
        sequence += times
    slots = np.array(sorted(slots), dtype=np.int64).reshape(-1, 5)

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    firsts = per_task.select("length", "task", before.alias("before"))
    nth = F.row_number().over(Window.partitionBy("length", "task").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("nth", nth).join(firsts, ["length", "task"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    ship_package()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = 62 - capacity.bit_length()  # a length and a rank make one ordered key
        key = (slots[:, 0] << shift) + slots[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = slots[np.searchsorted(key, (length << shift) + rank, side="right") - 1]
            nth = rank - at[:, 1]
            columns = [*batch.columns[:-1], pa.array(at[:, 3] + nth // at[:, 2]), pa.array(at[:, 4] + nth % at[:, 2] * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
