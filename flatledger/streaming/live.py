"""A fact table kept live from two streams: feed pages and manual requests.

Both streams append typed changes to a change log, each micro-batch once.  Readers
take the stored table and the changes not yet folded into it, so they never start from
the first batch.

The stored table keeps, besides the sales of the history, the latest change of every
feed record and the latest request for every key, deletes included, with their times.
So an older change that arrives late never undoes a newer one, and folding, at any
moment and however often, changes nothing that readers see.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import changes, feed
from ..operators.latest import latest_by
from ..schema import FACT_COLUMNS, FACT_SCHEMA, KEY
from ..sources import month_updates
from ..sources.tables import written_once
from .batch_log import land_once, read_log

#: Where a row comes from; of changes at the same time, the greater one counts.
HISTORY, RECORD, REQUEST = 0, 1, 2

#: `tie` orders a record's fetches by page and a key's requests by id.
ENTRY_SCHEMA = T.StructType(
    [
        *FACT_SCHEMA,
        T.StructField("origin", T.IntegerType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("tie", T.LongType()),
    ]
)
STREAMS = ("pages", "requests")


def _entries(rows: DataFrame, origin: int, changed_at: Column, tie: Column, deleted: Column) -> DataFrame:
    marks = {"origin": F.lit(origin), "deleted": deleted, "changed_at": changed_at, "tie": tie.cast("long")}
    return rows.select(*FACT_COLUMNS, *[v.alias(c) for c, v in marks.items()])


def compact(entries: DataFrame) -> DataFrame:
    """The latest fetch of each feed record, and the latest request for each key."""
    key = F.when(F.col("origin") != RECORD, F.struct(*[c for c in KEY if c != "transaction_id"]))
    newest = [F.desc("changed_at"), F.desc("tie")]
    return latest_by(entries.withColumn("of", key), ["transaction_id", "origin", "of"], newest).drop("of")


def resolved(entries: DataFrame) -> DataFrame:
    """The fact table: per key what its latest change says, or its row of the history."""
    newest = [F.desc_nulls_last("changed_at"), F.desc("origin"), F.desc("tie")]
    return latest_by(compact(entries), KEY, newest).where("not deleted").select(*FACT_COLUMNS)


class LiveTable:
    """The table, its change log and the streams' checkpoints, all under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _at(self, *names: str) -> str:
        return os.path.join(self.path, *names)

    def create(self, facts: DataFrame) -> None:
        """Start from `facts`; the feed is taken from above its greatest id."""
        none = F.lit(None)
        rows = _entries(facts, HISTORY, none.cast("timestamp"), none, F.lit(False))
        month_updates.create(self.spark, rows, self._at("table"))
        feed.high_water_mark(facts).write.mode("errorifexists").parquet(self._at("mark"))

    def take(self, name: str, arrivals: DataFrame) -> None:
        """Append what a stream of `pages` or `requests` has now to the change log."""
        mark = self.spark.read.parquet(self._at("mark")).first()["latest_id"]

        def typed(batch: DataFrame) -> DataFrame:
            if name == "pages":
                records = feed.records_to_ingest(batch, F.lit(mark), keep_order=True)
                return _entries(records, RECORD, F.col("fetched_at"), F.col("page_offset"), F.lit(False))
            valid = changes.typed_requests(batch)
            return _entries(valid, REQUEST, F.col("requested_at"), F.col("request_id"), F.col("action") == "delete")

        def land(batch: DataFrame, batch_id: int) -> None:
            land_once(typed(batch), self._at("log", name), batch_id)

        stream = arrivals.writeStream.foreachBatch(land).trigger(availableNow=True)
        stream.option("checkpointLocation", self._at("checkpoints", name)).start().awaitTermination()

    def _folded(self) -> dict[str, int]:
        """The last batch of each stream that is in the stored table."""
        log = read_log(self.spark, self._at("folds"))
        return {} if log is None else dict(log.groupBy("stream").agg(F.max("batch")).collect())

    def _log(self) -> DataFrame:
        """The changes not yet folded, with their stream and batch."""
        folded, found = self._folded(), self.spark.createDataFrame([], ENTRY_SCHEMA)
        found = found.select("*", F.lit("").alias("stream"), F.lit(0).alias("batch"))
        for name in STREAMS:
            if (log := read_log(self.spark, self._at("log", name))) is not None:
                new = log.where(F.col("batch_id") > folded.get(name, -1))
                found = found.unionByName(new.withColumnRenamed("batch_id", "batch").withColumn("stream", F.lit(name)))
        return found

    def fold(self) -> None:
        """Move the change log into the stored table, rewriting only months with changes.

        A run that is cut off is repeated by the next: entries folded twice count once.
        """
        log = written_once(self.spark, self._log(), "unfolded")
        if log.isEmpty():
            return
        table = month_updates.read(self.spark, self._at("table"), ENTRY_SCHEMA)
        new = log.select(*ENTRY_SCHEMA.names)
        # A record that was fetched again may have moved from another month.
        before = table.join(new.select("transaction_id").distinct(), "transaction_id", "left_semi")
        months = written_once(self.spark, before.select("month").union(new.select("month")).distinct(), "folded_months")
        touched = table.where(F.col("month").isin([r["month"] for r in months.collect()]))
        month_updates.replace(self.spark, compact(touched.unionByName(new)), months, self._at("table"))
        done = log.groupBy("stream").agg(F.max("batch").alias("batch"))
        land_once(done, self._at("folds"), 1 + sum(1 + b for b in self._folded().values()))

    def read(self) -> DataFrame:
        """The fact table as of all changes taken so far."""
        table = month_updates.read(self.spark, self._at("table"), ENTRY_SCHEMA)
        return resolved(table.unionByName(self._log().select(*ENTRY_SCHEMA.names)))
