"""Reading the landed tables of a tables folder.

Every input is one Parquet dataset named `<folder>/<table>.parquet`.  Reads are
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schema import FACT_COLUMNS, FACT_SCHEMA
from ..session import scratch_path

HISTORY = "resale_history"
FEED_PAGES = "feed_pages"
CHANGE_REQUESTS = "change_requests"
GEOCODE_RESPONSES = "geocode_responses"
BOUNDARY_FEATURES = "boundary_features"
TOWNS = "towns"
PLANNING_AREAS = "planning_areas"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact table written by `write_fact_table`, typed and in column order.

    The month partition column is read with its declared date type, so a
    partition filter on month prunes directories.
    """
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def read_dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A name list (towns or planning areas); one column `name`."""
    return read_table(spark, tables_dir, name).select("name")


def written_once(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """`df` as a table under the shared checkpoint folder, for several later reads.

    Computing it here also fails the job on a bad row before anything else is written.
    """
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
