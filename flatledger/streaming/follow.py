"""Following a growing paged API as a restartable stream.

Every run takes the pages that the API has gained, many at once, types their records
and lands them in a folder named by the batch.  The checkpoint holds how many records
were taken, so a restart goes on at the last unfinished page; a batch that is replayed
lands once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import feed
from ..schema import FACT_COLUMNS, FACT_SCHEMA
from ..sources import paged_api
from .batch_log import land_once, read_log


def follow(spark: SparkSession, url: str, state_dir: str, **options: str) -> None:
    """Take what the API has now, then return.  `options` are those of the paged source."""
    paged_api.register(spark)
    log = os.path.join(state_dir, "records")

    def land(batch: DataFrame, batch_id: int) -> None:
        land_once(feed.type_records(batch), log, batch_id)

    query = (
        spark.readStream.format(paged_api.SOURCE_NAME)
        .options(url=url, **options)
        .load()
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def followed_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every record taken so far, typed."""
    landed = read_log(spark, os.path.join(state_dir, "records"))
    return spark.createDataFrame([], FACT_SCHEMA) if landed is None else landed.select(*FACT_COLUMNS)
