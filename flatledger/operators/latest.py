"""Keeping the latest row per key.

A `row_number() = 1` window over the key picks, per key, the first row in
the given order.  Spark applies that limit inside each task before the
shuffle as well, so a key with very many rows (a line copied many times, a
page fetched many times) sends at most one row per task across the network,
and the exchange on the key is one that later joins on the key can reuse.
It measured faster than a `max_by` over a struct of the row, which Spark can
only run as a sort-based aggregation carrying whole rows in its buffers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per distinct `keys`, the row that sorts first by `order`."""
    newest_first = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(newest_first)).where(F.col("_pos") == 1).drop("_pos")
