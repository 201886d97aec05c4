"""Running per-month, per-town unit counts over the API feed, as a stream.

Each page's latest good fetch stands for the whole page: a record that it changes
counts with its new values, and one that it no longer holds stops counting.  A record
counts once however often its page is fetched.

Each micro-batch lands the raw records of its good fetches, and a row for every fetch,
in a folder named by the batch, so a replayed batch adds nothing.  The stream itself
keeps no state.  Counting picks the fetches that stand and types their records; a
record that can't be typed fails it, unless a later fetch of its page has replaced it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import feed
from ..sources.tables import written_once
from .batch_log import land_once, read_log

FEED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_offset", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def records_path(state_dir: str) -> str:
    return os.path.join(state_dir, "records")


def start_monthly_units_stream(
    spark: SparkSession, landing_path: str, state_dir: str, max_files_per_trigger: int | None = None
):
    def land_batch(batch: DataFrame, batch_id: int) -> None:
        good = feed.parsed_fetches(batch).where("good")
        fetches = good.select("page_offset", "fetched_at", F.lit(True).alias("is_fetch"))
        records = feed.unpack_records(good).withColumn("is_fetch", F.lit(False))
        land_once(records.unionByName(fetches, allowMissingColumns=True), records_path(state_dir), batch_id)

    reader = spark.readStream.schema(FEED_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(landing_path)
        .writeStream.foreachBatch(land_batch)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def monthly_units(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current units sold per (month, town) from the landed records."""
    landed = read_log(spark, records_path(state_dir))
    if landed is None:
        return spark.createDataFrame([], "month date, town string, units_sold bigint")
    standing = landed.where("is_fetch").groupBy("page_offset").agg(F.max("fetched_at").alias("fetched_at"))
    records = landed.where("not is_fetch").join(standing, feed.FETCH_ID)
    # Every column is written, so that each is typed.
    typed = written_once(spark, feed.type_records(feed.latest_per_record(records)), "typed_feed")
    return typed.groupBy("month", "town").agg(F.count_distinct("transaction_id").alias("units_sold"))


def run_monthly_units(
    spark: SparkSession, landing_path: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    start_monthly_units_stream(spark, landing_path, state_dir, max_files_per_trigger).awaitTermination()
    return monthly_units(spark, state_dir)
