"""Landing each micro-batch's output exactly once.

A micro-batch can run again after a failure, before its commit reached the
checkpoint.  Each batch writes into its own folder `batch_id=<n>`, inside a
fresh attempt folder; a batch whose folder already holds a completed attempt
is not written again.  An attempt that failed midway leaves no committed files,
so readers never see it, and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _matches(spark: SparkSession, pattern: str) -> bool:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def land_once(batch: DataFrame, log_dir: str, batch_id: int) -> None:
    spark = batch.sparkSession
    folder = os.path.join(log_dir, f"batch_id={batch_id}")
    if _matches(spark, os.path.join(folder, "attempt=*", "_SUCCESS")):
        return
    batch.write.mode("errorifexists").parquet(os.path.join(folder, f"attempt=a{uuid.uuid4().hex}"))


def read_log(spark: SparkSession, log_dir: str) -> DataFrame | None:
    """Every landed batch, with its `batch_id`; None before the first batch."""
    if not _matches(spark, os.path.join(log_dir, "batch_id=*")):
        return None
    return spark.read.parquet(log_dir).drop("attempt")
