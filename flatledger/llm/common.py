"""Small helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatledger.session import scratch_path

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
GAPS = "\x20\x09\x0a\x0b\x0c\x0d"
GAP_PATTERN = r"[\x20\x09-\x0D]+"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it back.

    Cuts the lineage, so several readers don't compute `df` again, and the rows
    survive the loss of any executor.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once per row however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: the longest runs without white space; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP_PATTERN), "")


def give_back() -> None:
    """Return freed memory of this Python process to the machine.

    Spark keeps Python workers for later tasks.  Without this, each would hold on to
    the freed heap of its largest batch, on top of what the next stage needs.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def frugal(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """`task`, a function over batches, that gives back its memory when it ends."""

    def run(batches: Iterator) -> Iterator:
        try:
            yield from task(batches)
        finally:
            give_back()

    return run
