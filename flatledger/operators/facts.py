"""Plain projections of the fact table: listings, display text and choices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates
from ..schema import FACT_COLUMNS


def list_transactions(facts: DataFrame) -> DataFrame:
    return facts.select("transaction_id", "month", "block", "street_name", "storey_range", "flat_type")


def stringify_transactions(facts: DataFrame) -> DataFrame:
    """Every fact column as display text; nulls stay null.

    A price is the shortest text that reads back to the same double, in scientific
    notation where Spark's cast writes it so.
    """
    rendered = {"month": F.date_format("month", "yyyy-MM-dd")}
    return facts.select(
        *[rendered.get(c, F.col(c).cast("string")).alias(c) for c in FACT_COLUMNS]
    )


def month_labels(facts: DataFrame) -> DataFrame:
    return facts.select("month").distinct().select("month", dates.month_label(F.col("month")).alias("label"))


def distinct_flat_types(facts: DataFrame) -> DataFrame:
    return facts.select("flat_type").distinct()
