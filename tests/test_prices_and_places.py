"""Price index and estimates against plain numpy, and sales counted by mapped area."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os
import random
import statistics
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatledger.functions import text
from flatledger.operators import located, prices, regions
from flatledger.plans import catalog
from flatledger.session import checkpoint_root

from .builders import fact_row, facts_df


def sales(n=400):
    """Made-up sales whose prices follow town, type, size and quarter, with some noise."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        town, kind, month = rng.choice("ABCD"), rng.choice(["EXECUTIVE", "4 ROOM"]), dt.date(2020 + i % 3, rng.randint(1, 12), 1)
        area = rng.randint(40, 120)
        price = 1000 * area**0.9 * (1 + "ABCD".index(town) / 5) * (1 + month.year % 10 / 10) * rng.uniform(0.95, 1.05)
        rows.append(fact_row(transaction_id=i, town=town, flat_type=kind, month=month, floor_area_sqm=Decimal(area), resale_price=round(price, 2)))
    return rows


def least_squares_index(rows):
    quarter = lambda m: dt.date(m.year, 3 * ((m.month - 1) // 3) + 1, 1)
    names = sorted({("q", quarter(r.month)) for r in rows}, key=str) + sorted({("t", r.town) for r in rows} | {("f", r.flat_type) for r in rows})
    x = np.array([[1, np.log(float(r.floor_area_sqm))] + [n in (("q", quarter(r.month)), ("t", r.town), ("f", r.flat_type)) for n in names] for r in rows], dtype=float)
    found = np.linalg.lstsq(x, np.log([r.resale_price for r in rows]), rcond=None)[0]
    effects = {n[1]: e for n, e in zip(names, found[2:]) if n[0] == "q"}
    return {q: 100 * np.exp(e - effects[min(effects)]) for q, e in effects.items()}


def test_price_index_is_the_least_squares_fit(spark, sf001):
    for facts in (facts_df(spark, sales()), catalog.facts(spark, sf001)):
        got = {r["quarter"]: r["price_index"] for r in prices.resale_price_index(facts).collect()}
        expected = least_squares_index(facts.where("resale_price > 0 and floor_area_sqm > 0").collect())
        assert got == pytest.approx(expected, rel=1e-7)


def test_price_index_ignores_price_levels_and_leaves_gaps_open(spark):
    facts = facts_df(spark, sales())
    dearer = facts.withColumn("resale_price", F.col("resale_price") * F.when(F.col("town") == "B", 7.0).otherwise(2.0))
    index = lambda df: {r["quarter"]: r["price_index"] for r in prices.resale_price_index(df).collect()}
    assert index(dearer) == pytest.approx(index(facts), rel=1e-9)
    # A quarter with sales of a town and type that no other quarter has can't be compared.
    alone = facts_df(spark, [fact_row(transaction_id=9999, town="E", flat_type="9 ROOM", month=dt.date(2031, 5, 1))])
    assert index(facts.unionByName(alone))[dt.date(2031, 4, 1)] is None
    assert prices.resale_price_index(facts.where("false")).collect() == []


def test_estimates_beat_the_median_and_ignore_later_prices(spark, sf001):
    facts = catalog.facts(spark, sf001).cache()
    cutoff = catalog.PRICE_CUTOFF
    key = lambda r: (r.month, r.town, r.flat_type, r.storey_range, r.transaction_id)
    got = {key(r): r for r in prices.estimate_prices(facts, cutoff).collect()}
    rows = facts.where("resale_price > 0").collect()
    assert got.keys() == {key(r) for r in rows if r.month >= cutoff}
    assert all(r.estimated_price > 0 for r in got.values())
    guesses = {}
    for r in rows:
        if r.month < cutoff:
            guesses.setdefault((r.town, r.flat_type), []).append(r.resale_price)
    guesses = {k: statistics.median(v) for k, v in guesses.items()}
    known = [r for r in got.values() if (r.town, r.flat_type) in guesses]
    error = statistics.median(abs(r.estimated_price / r.resale_price - 1) for r in known)
    plain = statistics.median(abs(guesses[r.town, r.flat_type] / r.resale_price - 1) for r in known)
    assert error <= 0.8 * plain
    changed = facts.withColumn("resale_price", F.when(F.col("month") >= cutoff, 5.0).otherwise(F.col("resale_price")))
    again = {key(r): r.estimated_price for r in prices.estimate_prices(changed, cutoff).collect()}
    assert all(again[k] == pytest.approx(r.estimated_price, rel=1e-9) for k, r in got.items())


def test_estimates_for_odd_sales(spark):
    later = dict(month=dt.date(2025, 1, 1))
    odd = [fact_row(transaction_id=1001, town="NEW", flat_model=None, floor_area_sqm=None, lease_commence_date=None, **later), fact_row(transaction_id=1002, floor_area_sqm=Decimal(0), **later)]
    cutoff = dt.date(2024, 1, 1)
    for learned in (sales(60), []):
        got = prices.estimate_prices(facts_df(spark, learned + odd), cutoff).collect()
        assert len(got) == 2 and all(0 < r["estimated_price"] < 1e7 for r in got)


SQUARE = lambda x, y, size: [[x, y, 0], [x + size, y, 0], [x + size, y + size, 0], [x, y + size, 0], [x, y, 0]]


def test_holes_several_polygons_and_unlocated_sales(spark):
    boundaries = [
        ("a", "PLN_AREA_N</th> <td>RING</td>", "Polygon", json.dumps([SQUARE(0, 0, 10), SQUARE(4, 4, 2)])),
        ("b", "PLN_AREA_N</th> <td>PAIR</td>", "MultiPolygon", json.dumps([[SQUARE(20, 0, 1)], [SQUARE(4.5, 4.5, 1)]])),
        ("c", "PLN_AREA_N</th> <td>PAIR</td>", "Polygon", json.dumps([SQUARE(20, 0, 5)])),
        ("d", "PLN_AREA_N</th> <td>UNLISTED</td>", "Polygon", json.dumps([SQUARE(40, 40, 5)])),
        ("e", "PLN_AREA_N</th> <td>OVER</td>", "Polygon", json.dumps([SQUARE(0, 0, 3)])),
    ]
    boundaries = spark.createDataFrame(boundaries, "feature_name string, description string, geometry_type string, coordinates string")
    places = {"1": (1, 1), "2": (5, 5), "3": (20.5, 0.5), "4": (42, 42), "5": (8, 3), "6": None, "7": (99, 99)}
    answer = lambda at: json.dumps({"features": [{"geometry": {"coordinates": at}}] if at else []})
    responses = [(f"{b} TANNERY WALK, SINGAPORE", dt.datetime(2024, 1, 1), 200, answer(at)) for b, at in places.items()]
    responses = spark.createDataFrame(responses, "query string, fetched_at timestamp, http_status int, response string")
    blocks = ["1", "1", "2", "3", "3", "3", "4", "5", "6", "7", None]
    facts = facts_df(spark, [fact_row(transaction_id=i, block=b, street_name="TANNERY WALK") for i, b in enumerate(blocks)])
    names = spark.createDataFrame([(n,) for n in ("RING", "RING", "PAIR", "OVER", "FAR")], "name string")
    got = located.units_by_located_area(facts, responses, regions.boundary_table(boundaries), names).collect()
    assert sorted(((r["name"] or "", r["units_sold"]) for r in got)) == [("", 4), ("FAR", 0), ("OVER", 2), ("PAIR", 4), ("RING", 3)]
    none = located.units_by_located_area(facts, responses, regions.boundary_table(boundaries).where("false"), names).collect()
    assert {(r["name"], r["units_sold"]) for r in none} == {("RING", 0), ("PAIR", 0), ("OVER", 0), ("FAR", 0), (None, 11)}


def test_area_names_have_no_line_feed(spark):
    cell = "PLN_AREA_N</th> <td>"
    cases = {f"{cell}A\nB</td> {cell}C</td>": "C", f"{cell}A\rB</td>": "A\rB", f"{cell}A\nB</td>": f"{cell}A\nB</td>", f"{cell}</td>": ""}
    rows = spark.createDataFrame([(k,) for k in cases], "d string").select("d", text.extract_area_name(F.col("d"))).collect()
    assert {r[0]: r[1] for r in rows} == cases


def test_comparables_among_many_close_places(spark):
    """As by comparing every pair of sales, though no table of pairs of places is built."""
    rng = random.Random(11)
    spread = [0.003] * 250 + [0.00003] * 60 + [0.03] * 40
    places = {str(i): (103.8 + rng.uniform(-s, s), 1.35 + rng.uniform(-s, s)) for i, s in enumerate(spread)}
    places |= {"same": places["0"], "edge": (103.8, 1.35 + math.degrees(999.9 / 6_371_000)), "pole": (10.0, 89.9999), "across": (-170.0, 89.9999)}
    months = [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(8, 30)]
    sold = [(b, rng.choice(["4 ROOM"] * 9 + ["1 ROOM"]), rng.choice(months)) for b in places for _ in range(5)]
    sold += [("7", "4 ROOM", dt.date(2023, 12, 1))] * 30 + [("pole", "2 ROOM", months[-2]), ("across", "2 ROOM", months[-1])]
    rows = [fact_row(transaction_id=i, block=b, flat_type=t, month=m) for i, (b, t, m) in enumerate(sold)]
    answers = [
        (f"{b} TANNERY WALK, SINGAPORE", dt.datetime(2024, 1, 1), 200, json.dumps({"features": [{"geometry": {"coordinates": at}}]}))
        for b, at in places.items()
    ]
    answers = spark.createDataFrame(answers, "query string, fetched_at timestamp, http_status int, response string")

    def metres(a, b):
        (x1, y1), (x2, y2) = (map(math.radians, places[p]) for p in (a, b))
        half = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(min(1.0, half)))

    expected = {}
    number = lambda m: 12 * m.year + m.month
    for i, (b, kind, month) in enumerate(sold):
        if month < dt.date(2024, 1, 1):
            continue
        prior = [(j, c, m) for j, (c, t, m) in enumerate(sold) if t == kind and 1 <= number(month) - number(m) <= 12]
        near = sorted((d, -number(m), -j) for j, c, m in prior if (d := metres(b, c)) <= 1000)
        expected |= {(i, rank): (-j, pytest.approx(d, abs=1e-6)) for rank, (d, _, j) in enumerate(near[:5], 1)}

    tables = lambda: set(glob.glob(os.path.join(checkpoint_root(spark).removeprefix("file:"), "flatledger", "*")))
    before = tables()
    found = located.comparable_sales(spark, facts_df(spark, rows), answers, dt.date(2024, 1, 1)).collect()
    assert {(r["transaction_id"], r["rank"]): (r["comparable_id"], r["distance_m"]) for r in found} == expected
    written = tables() - before
    assert written and all(spark.read.parquet(t).count() <= len(sold) for t in written)
