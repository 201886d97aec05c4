"""Every query with expected-result SQL returns exactly the SQL's rows.

Run over the sf0.01 tables and over the small `odd` copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt

import pytest

from flatledger.operators import market, selection
from flatledger.operators.selection import Selection
from flatledger.plans import catalog, oracle

from .compare import assert_same, duckdb_over

QUERIES = [n for n in oracle.query_names() if hasattr(catalog, n)]


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_over(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_over(odd)


@pytest.mark.parametrize("start", [100, 500_000, 1_090_000])
def test_crawl_from_later_offsets(spark, sf001, duck_sf001, start):
    from flatledger.operators import feed

    sql = oracle.oracle_sql("feed_crawl_from_offset").replace("page_offset >= 0", f"page_offset >= {start}")
    assert f"page_offset >= {start}" in sql
    assert_same(feed.feed_crawl_from_offset(catalog.pages(spark, sf001), start), duck_sf001, sql)


SELECTIONS = [
    Selection(dt.date(2024, 12, 15), "Past 1 Month", ("3 ROOM", "4 ROOM")),
    Selection(dt.date(2023, 3, 31), "Past 3 Months", None),
    Selection(dt.date(2022, 2, 28), "Past 3 Years", ("EXECUTIVE", "MULTI-GENERATION", "MULTI GENERATION")),
    Selection(dt.date(2024, 12, 15), "From 2017", ("5 ROOM",)),
    Selection(dt.date(2024, 12, 15), "Past 1 Year", ()),
]

SELECTION_QUERIES = {
    "units_sold_by_town": market.units_sold_by_town,
    "previous_units_by_town": market.previous_units_by_town,
    "town_delta_ranking": market.town_delta_ranking,
    "town_delta_ranking_compat": market.town_delta_ranking_compat,
    "biggest_gain": market.biggest_gain,
    "biggest_loss": market.biggest_loss,
    "biggest_gain_compat": market.biggest_gain_compat,
    "biggest_loss_compat": market.biggest_loss_compat,
    "market_report": market.market_figures,
    "recent_transactions": market.recent_transactions,
    "filter_previous_period_compat": selection.filter_previous_period_compat,
    "earliest_selected_month": selection.earliest_selected_month,
    "selection_is_empty": selection.selection_is_empty,
}
