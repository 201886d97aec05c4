"""Reading CSV exports of the sales history, in record order.

Exports lie in folders named by when and as what they were exported:
`exported_at=<time>/source_file=<name>/*.csv`.  Each file has a header; fields may
hold quotes, commas and line breaks, and the columns may come in any order.

Spark's CSV reader can't split files whose fields hold line breaks, and doesn't
number records.  Here files are read as lines, in splits.  A line starts a record if
an even number of quotes comes before it in its file; that count is a sum per split
first, and then a running sum inside each split.  So a single huge export is read by
many tasks, and every record has its number in its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import FACT_COLUMNS

#: Options for CSV text that survives exactly: outer spaces stay, quotes are doubled,
#: an unquoted empty field is null and a quoted one is an empty text.
EXACT_CSV = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_LINES = "value string, exported_at timestamp, source_file string"
_SPLIT = ["part", "split"]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its place: its file, the split's first byte, and an id rising inside the split."""
    lines = spark.read.schema(_LINES).option("lineSep", "\n").text(path)
    return lines.select(
        "exported_at",
        "source_file",
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )


def _before(per_split: DataFrame, n: str, name: str) -> DataFrame:
    """The sum of `n` over the earlier splits of each split's file."""
    up_to_here = F.sum(n).over(Window.partitionBy("part").orderBy("split"))
    return per_split.select(*_SPLIT, (up_to_here - F.col(n)).alias(name))


def _records(lines: DataFrame) -> DataFrame:
    """The text of every record, with its number in the file (from 0, the header's)."""
    lines = lines.withColumn("quotes", F.regexp_count("value", F.lit('"')))
    in_split = Window.partitionBy(*_SPLIT).orderBy("line")
    so_far = F.coalesce(F.sum("quotes").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    opened = _before(lines.groupBy(*_SPLIT).agg(F.sum("quotes").alias("n")), "n", "opened")
    lines = lines.join(opened, _SPLIT).withColumn("starts", ((so_far + F.col("opened")) % 2 == 0).cast("long"))
    earlier = _before(lines.groupBy(*_SPLIT).agg(F.sum("starts").alias("n")), "n", "earlier")
    record = F.col("earlier") + F.sum("starts").over(in_split) - 1
    lines = lines.join(earlier, _SPLIT).withColumn("record", record)
    whole = (F.col("starts") == 1) & (F.col("quotes") % 2 == 0)
    source = ["part", "exported_at", "source_file"]
    in_order = F.array_sort(F.collect_list(F.struct("split", "line", "value")))
    text = F.array_join(F.transform(in_order, lambda x: x["value"]), "\n").alias("value")
    broken = lines.where(~whole).groupBy(*source, "record").agg(text)
    return lines.where(whole).select(*source, "record", "value").unionByName(broken)


def _fields(record: Column, n: int) -> Column:
    """The fields of a record as an array of `n` texts; missing ones are null."""
    names = [f"c{i}" for i in range(n)]
    # Whatever reads as nullValue is null; no text in use equals these two noncharacters.
    null = {"nullValue": "\uffff\ufffe", "emptyValue": ""}
    options = EXACT_CSV | null | {"multiLine": "true", "lineSep": "\n", "maxCharsPerColumn": "-1"}
    parsed = F.from_csv(record, ", ".join(f"{c} string" for c in names), options)
    return F.array(*[parsed[c] for c in names])


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: the fact columns as text, and where each record stands.

    Columns are matched by header name, and absent ones are null.  transaction_id is
    null where its text isn't a whole number.  line_no counts the records of a file
    after its header; exported_at and source_file come from the folders.
    """
    lines = _lines(spark, path)
    headers = lines.where("split = 0").groupBy("part").agg(F.min_by("value", "line").alias("header"))
    commas = F.length("header") - F.length(F.replace("header", F.lit(",")))
    most = (headers.agg(F.max(commas)).first()[0] or 0) + 1
    # Where the header ends with a carriage return, so does every record.
    returns = F.col("header").endswith("\r")
    cut = lambda text: F.when(returns, F.regexp_replace(text, r"\r\z", "")).otherwise(F.col(text))
    names = _fields(F.regexp_replace(cut("header"), r"^\x{FEFF}", ""), most)
    body = _records(lines).where(r"record > 0 and value not in ('', '\r')").join(headers, "part")
    body = body.select("*", names.alias("names"), _fields(cut("value"), most).alias("fields"))
    place = lambda c: F.nullif(F.array_position("names", F.lit(c)), F.lit(0)).cast("int")
    named = [F.get("fields", place(c) - 1).alias(c) for c in FACT_COLUMNS]
    rows = body.select(*named, "source_file", F.col("record").alias("line_no"), "exported_at")
    return rows.withColumn("transaction_id", F.col("transaction_id").try_cast("bigint"))
