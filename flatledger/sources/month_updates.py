"""A stored fact table that is updated month by month, without deleting a file.

An update writes the new content of the months it changes, or rows that it adds to
them, as new files in a folder of its own.  Then it lists those months in one small
commit.  Readers take only committed folders, and of each month only what was written
since it was last replaced.  So an update counts as a whole or not at all, months
without changes keep their files, and the sizes of all writes follow the changes.

    facts/attempt=<name>/month=<month>/*.parquet
    commits/version=<number>/*.parquet             month, attempt, replaces

The files of replaced months stay.  To drop them, load the table into a new folder.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import FACT_SCHEMA
from .store import clustered

_COMMITS = "month date, attempt string, replaces boolean, version int"


def _commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_COMMITS).parquet(os.path.join(path, "commits"))


def _commit(spark: SparkSession, rows: DataFrame, months: DataFrame | None, path: str, version: int) -> None:
    """Write `rows`, then list them: as the whole content of `months`, or as added to their months."""
    attempt = uuid.uuid4().hex
    folder = os.path.join(path, "facts", f"attempt={attempt}")
    clustered(rows).write.mode("errorifexists").partitionBy("month").parquet(folder)
    written = spark.read.schema("month date").parquet(folder).distinct()
    # A row without a month makes the version known even if no month is concerned.
    listed = (written if months is None else months).select("month").union(spark.range(1).select(F.lit(None).cast("date")))
    listed = listed.select("month", F.lit(attempt).alias("attempt"), F.lit(months is not None).alias("replaces"))
    listed.coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, "commits", f"version={version}"))


def _next_version(spark: SparkSession, path: str) -> int:
    return _commits(spark, path).agg(F.max("version")).first()[0] + 1


def create(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Write `rows` as a new table; `path` must not hold one yet."""
    _commit(spark, rows, None, path, 0)


def add(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Add rows with new keys."""
    _commit(spark, rows, None, path, _next_version(spark, path))


def replace(spark: SparkSession, rows: DataFrame, months: DataFrame, path: str) -> None:
    """Make `rows` the whole content of `months`; a month without rows becomes empty."""
    _commit(spark, rows, months, path, _next_version(spark, path))


def read(spark: SparkSession, path: str, schema: T.StructType = FACT_SCHEMA) -> DataFrame:
    """The table as it is now, with the columns of `schema`.  Filters on month still prune folders.

    The driver sees one row per month and live write, not data.
    """
    last = F.max(F.when(F.col("replaces"), F.col("version"))).over(Window.partitionBy("month"))
    live = _commits(spark, path).where("month is not null").withColumn("last", F.coalesce(last, F.lit(0))).where("version >= last")
    months: dict[str, list] = {}
    for r in live.select("attempt", "month").collect():
        months.setdefault(r["attempt"], []).append(r["month"])
    if not months:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema, T.StructField("attempt", T.StringType())])).parquet(os.path.join(path, "facts"))
    is_live = reduce(or_, [(F.col("attempt") == a) & F.col("month").isin(m) for a, m in months.items()])
    return rows.where(is_live).select(*schema.names)
