"""Month and period expressions.

Sales are bucketed by month and stored as the first day of that month.  The
dashboard's periods are counted in calendar months back from an `as_of` date.
All helpers return Column expressions so Catalyst can fold literals and push
the resulting date comparisons into scans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period labels offered to the user and their length in calendar months.
# 'From 2017' looks 99 years back, so it covers the whole history.
PERIOD_MONTHS = {
    "Past 1 Month": 1,
    "Past 3 Months": 3,
    "Past 1 Year": 12,
    "Past 3 Years": 36,
    "From 2017": 1188,
}

# The label whose previous period is never compared.
UNBOUNDED_PERIOD = "From 2017"

# Labels with a meaningful previous period, in slider order.
BOUNDED_PERIODS = [p for p in PERIOD_MONTHS if p != UNBOUNDED_PERIOD]

# A month text `YYYY-MM` naming a real month.
MONTH_TEXT_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"

# `YYYY-MM` or `YYYY-MM-DD`; the month part must be real and, when present,
# the day must exist in that month (checked separately with try_to_date).
MONTH_OR_DAY_TEXT_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])(-[0-9]{2})?\z"


def period_months(period: str) -> int:
    """Length of a period label in months; unknown labels raise ValueError."""
    try:
        return PERIOD_MONTHS[period]
    except KeyError:
        raise ValueError(
            f"unknown period {period!r}; expected one of {list(PERIOD_MONTHS)}"
        ) from None


def as_date(value: _dt.date | str) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def months_before(as_of: _dt.date | str, months: int) -> Column:
    """`as_of` minus a number of calendar months, clamped to the month's end."""
    return F.add_months(F.lit(as_date(as_of)), -months)


def period_cutoff(as_of: _dt.date | str, period: str) -> Column:
    """Exclusive lower bound of a period: rows with month > cutoff are in it."""
    return months_before(as_of, period_months(period))


def valid_month_text(col: Column) -> Column:
    """True when text is `YYYY-MM` naming a real month."""
    return F.coalesce(col.rlike(MONTH_TEXT_PATTERN), F.lit(False))


def valid_month_or_day_text(col: Column) -> Column:
    """True when text is `YYYY-MM` or a real `YYYY-MM-DD` date."""
    shape = F.coalesce(col.rlike(MONTH_OR_DAY_TEXT_PATTERN), F.lit(False))
    day_ok = (F.length(col) == 7) | F.try_to_date(col, "yyyy-MM-dd").isNotNull()
    return shape & F.coalesce(day_ok, F.lit(False))


def month_start(col: Column) -> Column:
    """First day of the month named by validated `YYYY-MM[-DD]` text."""
    return F.to_date(F.concat(F.substring(col, 1, 7), F.lit("-01")), "yyyy-MM-dd")


def month_label(col: Column) -> Column:
    """Display label of a month date, such as 'January 2017'."""
    return F.date_format(col, "MMMM yyyy")
