"""Bulk load of the historical CSV export into the typed fact table.

Each export line is validated and typed by name.  Invalid lines are
quarantined with the first rule they break.  Valid lines are merged on the
sale key: the line with the latest export time wins, then the greatest file
name, then the greatest line number, so reloading the same files always gives
the same table.  The merge is one exchange on the key and a sort within each
partition; exactly repeated lines tie and one of them is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates, numbers
from ..schema import FACT_COLUMNS, KEY, VALUE_COLUMNS
from .latest import latest_by

LINE_ID = ["source_file", "line_no"]

def quarantine_reason(h: DataFrame) -> Column:
    """First failing check of an export line, or null for a valid line."""
    missing_key = (
        h.transaction_id.isNull()
        | h.town.isNull()
        | h.flat_type.isNull()
        | h.storey_range.isNull()
    )
    return (
        F.when(missing_key, F.lit("missing_key"))
        .when(~dates.valid_month_or_day_text(h.month), F.lit("bad_month"))
        .when(~numbers.valid_floor_area(h.floor_area_sqm), F.lit("bad_floor_area"))
        .when(~numbers.valid_lease_year(h.lease_commence_date), F.lit("bad_lease"))
        .when(~numbers.valid_price(h.resale_price), F.lit("bad_price"))
    )


def _typed_columns(h: DataFrame) -> list[Column]:
    return [
        h.transaction_id.cast("bigint").alias("transaction_id"),
        dates.month_start(h.month).alias("month"),
        h.town,
        h.flat_type,
        h.block,
        h.street_name,
        h.storey_range,
        numbers.floor_area(h.floor_area_sqm).alias("floor_area_sqm"),
        h.flat_model,
        numbers.lease_year(h.lease_commence_date).alias("lease_commence_date"),
        h.remaining_lease,
        numbers.price(h.resale_price).alias("resale_price"),
    ]


def valid_typed_lines(history: DataFrame) -> DataFrame:
    """Every valid export row, typed, with its line identity; repeats kept."""
    return history.where(quarantine_reason(history).isNull()).select(
        *_typed_columns(history), "source_file", "line_no", "exported_at"
    )


def sale_keys(history: DataFrame) -> DataFrame:
    """The key columns of every valid line, repeats included.

    Merging lines on the key never removes a key, so questions about months, flat
    types or ids alone are answered here without the merge's shuffle and sort.
    """
    return valid_typed_lines(history).select(*KEY)


def typed_history_rows(history: DataFrame) -> DataFrame:
    """One typed row per distinct valid line (source_file, line_no).

    Repeated lines are exact copies, so a hash aggregation on the whole row
    collapses them, within each task first.
    """
    return valid_typed_lines(history).distinct()


def quarantine_history_rows(history: DataFrame) -> DataFrame:
    """One row per distinct invalid line with the first rule it breaks."""
    return (
        history.select(*LINE_ID, "transaction_id", quarantine_reason(history).alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def _newest_first() -> list[Column]:
    return [F.desc("exported_at"), F.desc("source_file"), F.desc("line_no")]


def _merge_on_key(typed: DataFrame, keep_line: bool) -> DataFrame:
    carried = VALUE_COLUMNS + (LINE_ID if keep_line else [])
    return latest_by(typed, KEY, _newest_first()).select(*KEY, *carried)


def bulk_load_history(history: DataFrame) -> DataFrame:
    """The fact table: one row per key, 12 typed fact columns."""
    return _merge_on_key(valid_typed_lines(history), keep_line=False).select(*FACT_COLUMNS)


def fact_table_with_lineage(history: DataFrame) -> DataFrame:
    """The fact table plus the source_file and line_no of each kept line."""
    return _merge_on_key(valid_typed_lines(history), keep_line=True).select(
        *FACT_COLUMNS, *LINE_ID
    )


def history_revisions(history: DataFrame) -> DataFrame:
    """Keys whose valid lines carry two or more distinct sets of fact values.

    `versions` counts those distinct sets; the winning line is the one the
    bulk load keeps.  Distinct value sets are found with partial aggregation,
    so exact repeats of a line collapse before any shuffle, and both the
    counts and the winners come out partitioned by the key, so joining them
    needs no further exchange.
    """
    lines = valid_typed_lines(history)
    versions = (
        lines.select(*FACT_COLUMNS).distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("versions"))
    )
    winners = latest_by(lines, KEY, _newest_first()).select(
        *KEY, F.col("source_file").alias("winning_file"), F.col("line_no").alias("winning_line")
    )
    return versions.where(F.col("versions") >= 2).join(winners, KEY).select(
        *KEY, "versions", "winning_file", "winning_line"
    )


def history_load_summary(history: DataFrame) -> DataFrame:
    """Per export file: lines, repeats, valid, quarantined and kept lines."""
    per_line = history.groupBy(*LINE_ID).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("exported_at").alias("exported_at"),
        F.first(quarantine_reason(history).isNull()).alias("valid"),
    )
    kept = fact_table_with_lineage(history).select(*LINE_ID).distinct().withColumn(
        "kept", F.lit(True)
    )
    joined = per_line.join(kept, LINE_ID, "left")
    return joined.groupBy("source_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(F.col("valid")).alias("valid_lines"),
        F.count_if(~F.col("valid")).alias("quarantined_lines"),
        F.count_if(F.coalesce(F.col("kept"), F.lit(False))).alias("kept_lines"),
    )


def key_collisions(facts: DataFrame) -> DataFrame:
    """Sale ids held under two or more keys."""
    return (
        facts.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("key_count"))
        .where(F.col("key_count") > 1)
    )
