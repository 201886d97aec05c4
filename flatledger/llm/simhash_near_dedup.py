"""Near-duplicate documents by SimHash fingerprints compared bit plane by bit plane.

Fingerprints that differ in few bits agree on whole stretches of bits, so only
those that share such stretches are compared.  They are compared in blocks: the
i-th bits of all pairs of a block lie side by side in machine words, differing
bits are added up with carry-save counters for 64 pairs at once, and a block is
given up once all its pairs exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatledger.llm.common import frugal, stored
from flatledger.llm.components import connected_components
from flatledger.shipping import ship_package

BITS = 64
#: Groups of more fingerprints than this are split into parts, compared two by two.
MAX_GROUP = 2048


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text: a bit is 1 if it's set in over half its shingles' hashes.

    A-Z are lower-cased.  A text with fewer words than a shingle has one, the whole
    sequence; a text without words has the fingerprint 0.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id: str, text: str, shingle: int) -> DataFrame:
    """doc_id and fp, the fingerprint as a signed 64-bit number, of every row."""
    ship_package()

    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    return docs.select(F.col(id).cast("long"), F.col(text)).mapInArrow(run, "doc_id long, fp long")


def planes(fps: np.ndarray) -> np.ndarray:
    """Bit plane i holds bit i of all fingerprints, 64 to a word."""
    padded = np.zeros(-(-len(fps) // 64) * 64, dtype="<u8")
    padded[: len(fps)] = fps
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def moved(stored: np.ndarray, step: int) -> np.ndarray:
    """The stored planes with every fingerprint `step` places further to the front."""
    words, bits = divmod(step, 64)
    after = np.zeros_like(stored)
    after[:, : stored.shape[1] - words] = stored[:, words:] >> np.uint64(bits)
    if bits:
        after[:, : stored.shape[1] - words - 1] |= stored[:, words + 1 :] << np.uint64(64 - bits)
    return after


def close_lanes(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Which pairs, given as two sets of bit planes, differ in at most `radius` bits.

    A counter of few bits runs in every lane; once it passes the radius the lane
    stays out.  Ends early when no lane is left.
    """
    width = (radius + 1).bit_length()
    counter = [np.zeros(left.shape[1], dtype=np.uint64) for _ in range(width)]
    over = np.zeros(left.shape[1], dtype=np.uint64)
    for i in range(0, BITS, 2):
        a, b = left[i] ^ right[i], left[i + 1] ^ right[i + 1]
        # a + b is one half-add; its sum and carry go into the counters.
        for first, carry in ((0, a ^ b), (1, a & b)):
            for j in range(first, width):
                counter[j], carry = counter[j] ^ carry, counter[j] & carry
            over |= carry
        if i % 8 == 6:
            if (_more_than(counter, radius) | over).all() and not (~(_more_than(counter, radius) | over)).any():
                return np.zeros(left.shape[1] * 64, dtype=bool)
    near = ~(_more_than(counter, radius) | over)
    return np.unpackbits(near.view(np.uint8), bitorder="little").astype(bool)


def _more_than(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counter exceeds `radius`, comparing from the high bit down."""
    more, equal = np.zeros_like(counter[0]), ~np.zeros_like(counter[0])
    for j in range(len(counter) - 1, -1, -1):
        if radius >> j & 1:
            equal &= counter[j]
        else:
            more |= equal & counter[j]
            equal &= ~counter[j]
    return more


def spanning_links(fps: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between near fingerprints of the same group, as many as keep them connected.

    `group` is sorted with larger groups first.  The bit planes are stored once.  All
    groups are compared at once: each fingerprint with the one `step` places on, as long
    as any group is so long.
    """
    n = len(fps)
    root = np.arange(n)
    sizes = np.bincount(group, minlength=0)[group] if n else group
    stored = planes(fps)
    found: list[tuple[int, int]] = []
    for step in range(1, int(sizes.max(initial=0))):
        m = int(np.count_nonzero(sizes > step))  # the groups that are long enough come first
        same = group[: m - step] == group[step:m]
        lanes = stored[:, : -(-m // 64)]
        near = close_lanes(lanes, moved(lanes, step), radius)[: m - step] & same
        at = np.flatnonzero(near)
        for i in at[root[at] != root[at + step]].tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                found.append((i, i + step))
        if len(at):
            while (up := root[root]).tolist() != root.tolist():
                root = up
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def stretches(radius: int) -> list[int]:
    """Masks of bits such that fingerprints within `radius` agree on all bits of one.

    The bits are cut into radius + 2 blocks; at most `radius` of them differ, so
    two agree.
    """
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def near_links(spark: SparkSession, reps: DataFrame, radius: int) -> DataFrame:
    """Links a, b between the `rep`s of distinct fingerprints `fp` within `radius` bits.

    Enough links to connect whatever is connected; not all pairs.
    """
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.array(
        *(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("bits")) for i, m in enumerate(stretches(radius)))
    )
    keyed = reps.select("fp", "rep", F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keyed = keyed.join(sizes, "key")
    # A large group has p parts; every two of them, and each with itself, are compared somewhere.
    parts = F.ceil(F.col("n") / (MAX_GROUP // 2)).cast("int")
    keyed = keyed.withColumn("parts", F.when(F.col("n") > MAX_GROUP, parts).otherwise(1))
    keyed = keyed.withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    keyed = keyed.withColumn("other", other)
    groups = keyed.groupBy(
        "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    ).agg(F.collect_list(F.struct("fp", "rep")).alias("members"))
    groups = groups.where(F.size("members") > 1).select("members")
    ship_package()

    @frugal
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            members = lists.flatten()
            fps = members.field("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            reps = members.field("rep").to_numpy(zero_copy_only=False)
            lengths = np.diff(lists.offsets.to_numpy())
            rank = np.empty(len(lengths), dtype=np.int64)
            rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
            group = np.repeat(rank, lengths)
            order = np.argsort(group, kind="stable")
            a, b = spanning_links(fps[order], group[order], radius)
            yield pa.RecordBatch.from_arrays([pa.array(reps[order][a]), pa.array(reps[order][b])], names=["a", "b"])

    return groups.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `radius` bits.

    Returns doc_id, fp and component_id, the smallest id that can be reached.
    Texts without words all have fingerprint 0 and are linked like any others.
    Rows without an id are left out.  Repeated rows each get their row.
    """
    fps = fingerprints(docs.where(F.col(id).isNotNull()), id, text, shingle)
    fps = stored(spark, fps, "fingerprints")
    reps = stored(spark, fps.groupBy("fp").agg(F.min("doc_id").alias("rep")), "distinct-fingerprints")
    labels = connected_components(spark, near_links(spark, reps, radius))
    named = reps.join(labels.withColumnRenamed("node", "rep"), "rep", "left")
    named = named.select("fp", F.coalesce("component", "rep").alias("component_id"))
    return fps.join(named, "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without the near copies: of each group, the one with the smallest id.

    Columns stay as they are.  Rows without an id stay; rows that repeat an id count
    as one document and stay or go together.
    """
    found = near_duplicates(spark, docs, id, text, **options)
    gone = stored(spark, found.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(gone, docs[id].cast("long") == gone["doc_id"], "left_anti")
