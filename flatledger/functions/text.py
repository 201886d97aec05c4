"""Text expressions: addresses, geocoder queries and boundary area names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appended to an address to form the forward-geocoder query.
GEOCODE_SUFFIX = ", SINGAPORE"

# The boundary map's description is an HTML attribute table; the planning
# area's name is the cell right after the `PLN_AREA_N` header cell, with exactly
# one space between the two tags.  A name has no line feed.
AREA_NAME_MARKER = "PLN_AREA_N</th> <td>"
AREA_NAME_PATTERN = r"PLN_AREA_N</th> <td>([^\n]*?)</td>"


# All Unicode white space, which Java's \s and DuckDB's don't cover.
WHITE_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def build_address(block: Column, street: Column) -> Column:
    """Block, one space, street; null when either part is null.

    `concat` keeps nulls as nulls (unlike `concat_ws`, which skips them), so a
    missing part never turns into a word inside the address.
    """
    return F.concat(block, F.lit(" "), street)


def split_address(address: Column) -> tuple[Column, Column]:
    """Split an address once at its first run of white space.

    Leading white space is dropped first.  Returns (block, street); street is
    null when nothing follows the block.  A block containing a space is cut at
    that space, the same as splitting the joined address text.
    """
    stripped = F.regexp_replace(address, f"^{WHITE_SPACE}+", "")
    parts = F.split(stripped, f"{WHITE_SPACE}+", 2)
    block = F.nullif(F.get(parts, 0), F.lit(""))
    street = F.nullif(F.get(parts, 1), F.lit(""))
    return block, street


def geocode_query(address: Column, suffix: str = GEOCODE_SUFFIX) -> Column:
    return F.concat(address, F.lit(suffix))


def extract_area_name(description: Column) -> Column:
    """The area name cell of a boundary description, or the description itself.

    `regexp_extract` returns '' when nothing matches, which is also a legal
    (empty) name, so the match is tested first.
    """
    return F.when(
        description.rlike(AREA_NAME_PATTERN),
        F.regexp_extract(description, AREA_NAME_PATTERN, 1),
    ).otherwise(description)
