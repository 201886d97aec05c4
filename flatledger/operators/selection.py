"""The dashboard's selection: a period before an `as_of` date and flat types.

A period keeps months strictly after its cutoff (`as_of` minus N calendar
months) with no upper bound.  The previous period is the N months before that.
Flat types match exactly; `None` means every type and an empty list keeps
nothing.  All filters are plain column predicates: on a month-partitioned fact
table they become partition filters, and the flat-type list is pushed into the
Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates


@dataclass(frozen=True)
class Selection:
    """A dashboard selection.

    as_of: the date periods count back from (the date the report is made for).
    period: one of `dates.PERIOD_MONTHS`.
    flat_types: the chosen flat types, or None for all of them.
    """

    as_of: _dt.date
    period: str = "Past 1 Year"
    flat_types: Sequence[str] | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", dates.as_date(self.as_of))
        dates.period_months(self.period)
        if self.flat_types is not None:
            object.__setattr__(self, "flat_types", tuple(dict.fromkeys(self.flat_types)))

    @property
    def months(self) -> int:
        return dates.period_months(self.period)

    @property
    def bounded(self) -> bool:
        return self.period != dates.UNBOUNDED_PERIOD

    def cutoff(self) -> Column:
        return dates.period_cutoff(self.as_of, self.period)

    def previous_lower(self) -> Column:
        """Exclusive lower bound of the previous period: as_of minus 2N months."""
        return dates.months_before(self.as_of, 2 * self.months)


def flat_type_predicate(flat_types: Sequence[str] | None) -> Column:
    if flat_types is None:
        return F.lit(True)
    types = list(dict.fromkeys(flat_types))
    if not types:
        return F.lit(False)
    return F.col("flat_type").isin(types)


def filter_period(facts: DataFrame, sel: Selection) -> DataFrame:
    return facts.where(F.col("month") > sel.cutoff())


def filter_flat_types(facts: DataFrame, flat_types: Sequence[str] | None) -> DataFrame:
    if flat_types is None:
        return facts
    return facts.where(flat_type_predicate(flat_types))


def current_rows(facts: DataFrame, sel: Selection) -> DataFrame:
    """Rows kept by both the period and the flat-type filter."""
    return filter_flat_types(filter_period(facts, sel), sel.flat_types)


def filter_previous_period(facts: DataFrame, sel: Selection) -> DataFrame:
    """The N months before the selected period, with the same flat types."""
    in_window = (F.col("month") > sel.previous_lower()) & (F.col("month") <= sel.cutoff())
    return filter_flat_types(facts.where(in_window), sel.flat_types)


def earliest_selected_month(facts: DataFrame, sel: Selection) -> DataFrame:
    return current_rows(facts, sel).agg(F.min("month").alias("earliest_month"))


def filter_previous_period_compat(facts: DataFrame, sel: Selection) -> DataFrame:
    """The previous window in compatibility mode.

    The window ends at the cutoff but starts N months before the earliest
    month present in the current selection, and it ignores the flat types.
    The earliest month is a scalar subquery, evaluated once and inlined as a
    literal; an empty selection yields null and so no rows.
    """
    m0 = earliest_selected_month(facts, sel).scalar()
    in_window = (F.col("month") > F.add_months(m0, -sel.months)) & (
        F.col("month") <= sel.cutoff()
    )
    return facts.where(in_window)


def selection_is_empty(facts: DataFrame, sel: Selection) -> DataFrame:
    """One row: whether the selection keeps no sale.

    Only one matching row is needed, so the scan stops early instead of
    counting the whole selection.
    """
    probe = current_rows(facts, sel).select(F.lit(1).alias("one")).limit(1)
    spark = facts.sparkSession
    return spark.range(1).select((~probe.exists()).alias("is_empty"))
