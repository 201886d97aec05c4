"""Validation and casting of numeric text fields.

Exports and feeds carry numbers as text.  A number is optional spaces, an
optional sign, digits, an optional fraction and optional spaces; anything else
(`NA`, `S$354,000`, `354k`) is invalid.  Casts trim first, then use the fact
table's types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import FLOOR_AREA_TYPE

NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def _null_or_fits(col: Column, pattern: str, typed: Column) -> Column:
    return col.isNull() | (F.coalesce(col.rlike(pattern), F.lit(False)) & typed.isNotNull())


def valid_floor_area(col: Column) -> Column:
    """True for null and for a number that the column can hold."""
    return _null_or_fits(col, NUMBER_PATTERN, floor_area(col))


def valid_lease_year(col: Column) -> Column:
    """True for null and for a whole number that the column can hold."""
    return _null_or_fits(col, INTEGER_PATTERN, lease_year(col))


def valid_price(col: Column) -> Column:
    """True for null and for a finite number."""
    return _null_or_fits(col, NUMBER_PATTERN, price(col)) & (col.isNull() | (F.abs(price(col)) < float("inf")))


def floor_area(text: Column) -> Column:
    """Number text to decimal(10,2), rounding half up to two places.

    Null when the value is too large for the column; such lines aren't valid.
    """
    return F.trim(text).try_cast(FLOOR_AREA_TYPE)


def lease_year(text: Column) -> Column:
    return F.trim(text).try_cast("int")


def price(text: Column) -> Column:
    return F.trim(text).try_cast("double")


def strict_cast(col: Column, target: str, what: str) -> Column:
    """Cast that fails the job on text that does not convert.

    Null stays null.  Unlike a plain cast this also raises when ANSI mode is
    switched off, so a malformed record can never turn silently into null.
    """
    text = F.trim(col)
    converted = text.try_cast(target)
    return F.when(
        text.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot type {what}: "), text)),
    ).otherwise(converted)
