"""Small hand-built inputs for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from flatledger.schema import FACT_SCHEMA

SAMPLE = dict(
    transaction_id=70001,
    month=dt.date(2021, 9, 1),
    town="LARKMOOR",
    flat_type="EXECUTIVE",
    block="8C",
    street_name="TANNERY WALK",
    storey_range="22 TO 24",
    floor_area_sqm=Decimal("138.50"),
    flat_model="Terrace",
    lease_commence_date=2003,
    remaining_lease="81 years",
    resale_price=655000.0,
)


def fact_row(**overrides):
    row = dict(SAMPLE)
    row.update(overrides)
    return tuple(row[f.name] for f in FACT_SCHEMA.fields)


def facts_df(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def record(i: int, month: str = "2021-09", town: str = "LARKMOOR", price: str = "655000", **extra):
    rec = {
        "_id": i,
        "month": month,
        "town": town,
        "flat_type": "EXECUTIVE",
        "block": "8C",
        "street_name": "TANNERY WALK",
        "storey_range": "22 TO 24",
        "floor_area_sqm": "138.5",
        "flat_model": "Terrace",
        "lease_commence_date": "2003",
        "remaining_lease": "81 years",
        "resale_price": price,
    }
    rec.update(extra)
    return rec


def page_body(offset: int, records: list[dict]) -> str:
    return json.dumps(
        {
            "success": True,
            "result": {
                "records": records,
                "_links": {"next": f"/api?offset={offset + 100}"},
            },
        }
    )


def contiguous_feed(n_ids: int, page_size: int = 100) -> dict[int, str]:
    """Page bodies for ids 1..n_ids, plus the empty page that ends the feed."""
    pages = {}
    offset = 0
    while True:
        ids = range(offset + 1, min(offset + page_size, n_ids) + 1)
        pages[offset] = page_body(offset, [record(i) for i in ids])
        if not ids:
            return pages
        offset += page_size


PAGES_SCHEMA = "page_offset bigint, fetched_at timestamp, http_status int, body string"


def pages_df(spark, bodies: dict[int, str], fetched_at: dt.datetime = dt.datetime(2024, 1, 1)):
    rows = [(o, fetched_at + dt.timedelta(minutes=i), 200, b) for i, (o, b) in enumerate(sorted(bodies.items()))]
    return spark.createDataFrame(rows, PAGES_SCHEMA)
