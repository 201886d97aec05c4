"""The period comparison golden case: default and compatibility modes."""

from __future__ import annotations

import datetime as dt

import pytest

from flatledger.operators import market, regions, selection
from flatledger.operators.selection import Selection

from .builders import facts_df, fact_row

# Made-up sales: (id, month, town, flat type); other columns as the sample row.
ROWS = [
    (94, "2023-10", "BEDOK", "3 ROOM"),
    (95, "2023-11", "BEDOK", "3 ROOM"),
    (96, "2023-12", "ASHWELL", "3 ROOM"),
    (97, "2024-01", "ASHWELL", "4 ROOM"),
    (98, "2024-01", "YISHUN", "5 ROOM"),
    (99, "2024-02", "BEDOK", "3 ROOM"),
    (100, "2024-03", "BEDOK", "4 ROOM"),
    (101, "2024-03", "KALLANG/WHAMPOA", "4 ROOM"),
    (102, "2024-04", "BEDOK", "3 ROOM"),
    (103, "2024-04", "TAMPINES", "4 ROOM"),
    (104, "2024-04", "YISHUN", "5 ROOM"),
    (105, "2024-04", "TAMPINES", "3 ROOM"),
]

AS_OF = dt.date(2024, 4, 15)
TYPES = ["3 ROOM", "4 ROOM"]


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        fact_row(transaction_id=i, month=dt.date.fromisoformat(m + "-01"), town=t, flat_type=ft)
        for i, m, t, ft in ROWS
    ]
    return facts_df(spark, rows)


def sel(period="Past 3 Months", types=TYPES):
    return Selection(AS_OF, period, types)


def deltas(df):
    return [(r.town, r.units_sold_delta) for r in df.orderBy("rank").collect()]


def test_current_counts(facts):
    got = {r.town: r.units_sold for r in market.units_sold_by_town(facts, sel()).collect()}
    assert got == {"BEDOK": 3, "TAMPINES": 2, "KALLANG/WHAMPOA": 1}


def test_previous_windows(facts):
    prev = {r.town: r.units_sold for r in market.previous_units_by_town(facts, sel()).collect()}
    assert prev == {"ASHWELL": 2, "BEDOK": 1}
    compat = selection.filter_previous_period_compat(facts, sel())
    assert sorted(r.transaction_id for r in compat.collect()) == [96, 97, 98]


def test_default_deltas(facts):
    ranking = market.town_delta_ranking(facts, sel())
    assert deltas(ranking) == [("BEDOK", 2), ("TAMPINES", 2), ("KALLANG/WHAMPOA", 1), ("ASHWELL", -2)]
    assert market.biggest_gain(facts, sel()).first().town == "BEDOK"
    assert market.biggest_loss(facts, sel()).first().town == "ASHWELL"


def test_compat_deltas(facts):
    ranking = market.town_delta_ranking_compat(facts, sel())
    assert deltas(ranking) == [("TAMPINES", 2), ("BEDOK", 1), ("KALLANG/WHAMPOA", 0)]
    assert market.biggest_gain_compat(facts, sel()).first().town == "TAMPINES"
    assert market.biggest_loss_compat(facts, sel()).first().town == "KALLANG/WHAMPOA"


def test_one_month(facts):
    one = sel("Past 1 Month")
    assert deltas(market.town_delta_ranking(facts, one)) == [("TAMPINES", 2), ("BEDOK", 0), ("KALLANG/WHAMPOA", -1)]
    assert deltas(market.town_delta_ranking_compat(facts, one)) == [("TAMPINES", 2), ("BEDOK", 1)]


def test_recent_ids(facts):
    ids = [r.transaction_id for r in market.recent_transactions(facts, sel()).orderBy("rank").collect()]
    assert ids == [105, 103, 102, 101, 100, 99]
    compat = market.recent_transactions(facts, sel(), compat=True).orderBy("rank").collect()
    assert [r.transaction_id for r in compat] == [99, 105, 103, 102, 101, 100]
    assert compat[0].month == "February 2024"


def test_unbounded_period_has_no_gain_or_loss(facts):
    forever = sel("From 2017")
    assert market.biggest_gain(facts, forever).count() == 0
    assert market.biggest_loss(facts, forever).count() == 0
    figures = market.market_figures(facts, forever).collect()
    assert not any(r.is_biggest_gain or r.is_biggest_loss for r in figures)


def test_market_figures_flags(facts):
    figures = {r.town: r for r in market.market_figures(facts, sel()).collect()}
    assert figures["BEDOK"].is_biggest_gain and figures["ASHWELL"].is_biggest_loss
    assert figures["ASHWELL"].sales_rank is None and figures["ASHWELL"].units_sold == 0
    assert [figures[t].sales_rank for t in ("BEDOK", "TAMPINES", "KALLANG/WHAMPOA")] == [1, 2, 3]


def test_empty_selection_keeps_previous_towns(facts):
    empty = Selection(AS_OF, "Past 3 Months", [])
    assert selection.selection_is_empty(facts, empty).first().is_empty
    assert market.max_units_sold(facts, empty).first().max_units is None
    assert market.town_delta_ranking(facts, empty).count() == 0
    nothing_chosen = Selection(AS_OF, "Past 1 Month", ["2 ROOM"])
    ranking = market.town_delta_ranking(facts, nothing_chosen)
    assert ranking.count() == 0
    assert selection.filter_previous_period_compat(facts, nothing_chosen).count() == 0


def test_filled_regions_drop_unlisted_towns(spark, facts):
    names = spark.createDataFrame([("ASHWELL",), ("BEDOK",), ("BEDOK",), ("KALLANG/WHAMPOA",), ("Bedok",)], "name string")
    counts = market.units_sold_by_town(facts, sel())
    filled = {r.name: r.units_sold for r in regions.sales_filled(counts, names).collect()}
    assert filled == {"ASHWELL": 0, "BEDOK": 3, "KALLANG/WHAMPOA": 1, "Bedok": 0}


def test_unknown_period_raises():
    with pytest.raises(ValueError):
        Selection(AS_OF, "Past 2 Weeks")


def test_no_upper_bound(facts):
    # The cutoff is 2024-01-20, so February (the as_of month) and every later
    # month stay in the period.
    early = Selection(dt.date(2024, 2, 20), "Past 1 Month", None)
    ids = sorted(r.transaction_id for r in selection.filter_period(facts, early).collect())
    assert ids == [99, 100, 101, 102, 103, 104, 105]


def test_market_report_bundle(spark, facts, tmp_dir):
    import os

    from flatledger.plans import jobs

    names = spark.createDataFrame([("BEDOK",), ("TAMPINES",)], "name string")
    areas = spark.createDataFrame([("BEDOK",), ("YISHUN",)], "name string")
    # A made-up boundary map with one feature.
    bounds = spark.createDataFrame(
        [("kml_1", "<th>PLN_AREA_N</th> <td>BEDOK</td>", "Polygon", "[[[1,2,0]]]")],
        "feature_name string, description string, geometry_type string, coordinates string",
    )
    out = os.path.join(tmp_dir, "report")
    jobs.market_report(facts, sel(), names, areas, bounds, out)
    def read(name):
        return spark.read.parquet(os.path.join(out, name))

    assert read("figures").count() == 4
    assert read("recent").count() == 6
    town_map = {r.name: (r.units_sold, r.scale_max, r.feature_name) for r in read("town_map").collect()}
    assert town_map == {"BEDOK": (3, 3, "kml_1"), "TAMPINES": (2, 3, None)}
    area_map = {r.name: r.units_sold for r in read("area_map").collect()}
    assert area_map == {"BEDOK": 3, "YISHUN": 0}
