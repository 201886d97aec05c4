"""Writing the fact table and appending to a keyed store.

The fact table is stored as Parquet partitioned by month, so period filters
prune whole directories.  Within each month, rows are ordered by town, flat
type, storey range and newest id first, the order of the sale key.

In a wide-column database a write with an existing key replaces the row; on files,
`plans.jobs.update_months` does the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import FACT_COLUMNS
from .tables import read_fact_table

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def clustered(df: DataFrame) -> DataFrame:
    """Range-partition and sort rows in sale-key order, newest id first.

    Range partitioning on the whole key spreads even a month or town holding
    a large share of the rows over many tasks, unlike hash partitioning on
    month alone.
    """
    order = [F.asc("month"), F.asc("town"), F.asc("flat_type"), F.asc("storey_range"), F.desc("transaction_id")]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_fact_table(df: DataFrame, path: str) -> None:
    """Write `df` as a new fact table at `path`, partitioned by month.

    The target must not exist yet.  A table is replaced by writing a new
    folder and pointing readers at it: the old table stays readable until the
    new one is complete, and no month of an earlier table can survive into
    the new one.
    """
    clustered(df.select(*FACT_COLUMNS)).write.mode("errorifexists").partitionBy("month").parquet(path)


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_fact_table(df, path)
    return read_fact_table(spark, path)


def append_to_database(rows: DataFrame, **options: str) -> None:
    """Append rows to the wide-column database, where a row with a stored key replaces it.

    Needs the database's Spark connector; `options` name the keyspace and table.
    """
    rows.select(*FACT_COLUMNS).write.format(CASSANDRA_FORMAT).options(**options).mode("append").save()
