"""Token ids in bit-packed binary files with random access.

A file holds one shard: a run of documents in id order.

    numbers      u64 each: `TKB1`, task, shard, width, documents, ids, ids per
                 block, blocks
    doc ids      i64 each
    doc starts   u64 each, and one more for the end: positions among the shard's ids
    offsets      u64 each, where each block begins in the packed bits, in bytes
    packed bits  each id in `width` bits, high bit first, each block from a full byte on

All numbers are little-endian.  Ids at any position are read by unpacking only the
blocks that hold them.  A line feed ends the file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatledger.llm.common import frugal, stored
from flatledger.llm.tokens import encoder
from flatledger.session import scratch_path
from flatledger.shipping import ship_package

MAGIC = int.from_bytes(b"TKB1", "little")
HEAD_NUMBERS = 8
BLOCK_IDS = 1 << 16
SHARD_IDS = 1 << 22


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Each id in `width` bits, high bit first."""
    octets = -(-width // 8)
    raw = ids.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - octets :]
    if width == 8 * octets:
        return raw.tobytes()
    return np.packbits(np.unpackbits(raw, axis=1)[:, 8 * octets - width :]).tobytes()


def unpack_bits(data: bytes, width: int, n: int) -> np.ndarray:
    """The first `n` ids of a packed block."""
    octets = -(-width // 8)
    out = np.zeros((n, 4), dtype=np.uint8)
    if width == 8 * octets:
        out[:, 4 - octets :] = np.frombuffer(data, np.uint8, n * octets).reshape(n, octets)
    else:
        bits = np.zeros((n, 8 * octets), dtype=np.uint8)
        bits[:, 8 * octets - width :] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * width).reshape(n, width)
        out[:, 4 - octets :] = np.packbits(bits, axis=1)
    return out.view(">u4").ravel().astype("<u4")


def write_shard(task: int, shard: int, width: int, doc_ids: list[int], docs: list[bytes], block: int = BLOCK_IDS) -> bytes:
    """One file's bytes.  `docs`: each document's ids as little-endian unsigned 32-bit integers."""
    ids = np.frombuffer(b"".join(docs), "<u4")
    starts = np.cumsum([0, *(len(d) // 4 for d in docs)]).astype("<u8")
    blocks = [pack_bits(ids[i : i + block], width) for i in range(0, len(ids), block)]
    offsets = np.cumsum([0, *map(len, blocks)])[:-1].astype("<u8")
    head = np.array([MAGIC, task, shard, width, len(docs), len(ids), block, len(blocks)], "<u8")
    return b"".join([head.tobytes(), np.array(doc_ids, "<i8").tobytes(), starts.tobytes(), offsets.tobytes(), *blocks])


class Shard:
    """Reads a file's bytes; `shard[a:b]` gives the ids from position a to b."""

    def __init__(self, data: bytes):
        head = np.frombuffer(data, "<u8", HEAD_NUMBERS).tolist()
        magic, self.task, self.shard, self.width, docs, self.n_ids, self.block, blocks = head
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = 8 * HEAD_NUMBERS
        self.doc_ids = np.frombuffer(data, "<i8", docs, at)
        self.starts = np.frombuffer(data, "<u8", docs + 1, at := at + 8 * docs).astype(np.int64)
        self.offsets = np.frombuffer(data, "<u8", blocks, at := at + 8 * (docs + 1)).astype(np.int64)
        self.data, self.at = memoryview(data), at + 8 * blocks

    def __getitem__(self, wanted: slice) -> np.ndarray:
        first, end, _ = wanted.indices(self.n_ids)
        if first >= end:
            return np.zeros(0, "<u4")
        blocks = range(first // self.block, (end - 1) // self.block + 1)
        got = [
            unpack_bits(self.data[self.at + self.offsets[b] :][: self.block * 4], self.width, min(self.block, self.n_ids - b * self.block))
            for b in blocks
        ]
        skip = blocks[0] * self.block
        return np.concatenate(got)[first - skip : end - skip]


def write_tokens(
    spark: SparkSession,
    docs: DataFrame,
    path: str,
    vocabulary: str,
    id: str = "doc_id",
    text: str = "text",
    end_id: int = 2,
    shard_ids: int = SHARD_IDS,
) -> None:
    """Encode whole texts, each followed by `end_id`, into token files in id order.

    A null or empty text is its end id alone.  Repeated rows are written each.
    Files go through Spark's own writer, so `path` can be any store Spark knows
    and a task that runs twice leaves one copy.  An empty table gives no shard.
    """
    ship_package()

    @frugal
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        end = np.array([end_id], dtype="<u4").tobytes()
        width = max(end_id, words.tokenizer.get_vocab_size() - 1, 1).bit_length()
        task, shard, held, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([write_shard(task, shard, width, doc_ids, ids)], pa.binary())], names=["data"])

        for batch in batches:
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                one = words.encode(body.as_py()) + end
                if held and held + len(one) // 4 > shard_ids:
                    yield close()
                    shard, held, doc_ids, ids = shard + 1, 0, [], []
                doc_ids.append(doc)
                ids.append(one)
                held += len(one) // 4
        if ids:
            yield close()
        words.rest()

    ordered = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    files = ordered.mapInArrow(shards, "data binary")
    # The text writer puts out a string's bytes as they are.
    files.select(F.col("data").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """What the files at `path` hold, a row per document: doc_id, start (ids of all
    documents before it), n_tokens and ids_crc32 (of its ids as little-endian
    unsigned 32-bit integers)."""
    ship_package()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                if not len(raw := data.as_py()):
                    continue
                shard = Shard(raw)
                ids, starts = shard[:], shard.starts
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])]
                n = len(crcs)
                columns = (np.full(n, shard.task), np.full(n, shard.shard), shard.doc_ids, starts[:-1], np.diff(starts), np.array(crcs))
                names = ["task", "shard", "doc_id", "at", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=names)

    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "task long, shard long, doc_id long, at long, n_tokens long, ids_crc32 long"
    docs = stored(spark, files.mapInArrow(documents, schema), "token-documents")
    sizes = docs.groupBy("task", "shard").agg(F.sum("n_tokens").alias("n"))
    # One row per file: a few million even for a corpus of 100 TB.
    before = F.sum("n").over(Window.orderBy("task", "shard")) - F.col("n")
    bases = sizes.select("task", "shard", before.alias("base"))
    start = (F.col("base") + F.col("at")).alias("start")
    return docs.join(bases, ["task", "shard"]).select("doc_id", start, "n_tokens", "ids_crc32")


def round_trip(spark: SparkSession, docs: DataFrame, vocabulary: str, **options) -> DataFrame:
    """Write token files to a new folder under the checkpoint folder and read them back."""
    path = scratch_path(spark, "token-files")
    write_tokens(spark, docs, path, vocabulary, **options)
    return read_tokens(spark, path)
