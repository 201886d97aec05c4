"""Keyed changes, the smoke scenario, resuming and scalar expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flatledger.functions import dates, text
from flatledger.functions import json as fjson
from flatledger.operators import changes, feed
from flatledger.schema import KEY

from .builders import contiguous_feed, fact_row, facts_df, pages_df


def ids(df):
    return sorted(r.transaction_id for r in df.collect())


def test_smoke_scenario(spark):
    base = facts_df(spark, [fact_row(transaction_id=1)])
    sample = facts_df(spark, [fact_row()])
    step1 = changes.upsert(base, sample)
    assert ids(step1) == [1, 70001]
    key_of_1 = spark.createDataFrame([(dt.date(2021, 9, 1), "LARKMOOR", "EXECUTIVE", "22 TO 24", 1)], KEY)
    step2 = changes.delete(step1, key_of_1)
    assert ids(step2) == [70001]
    step3 = changes.delete(step2, key_of_1)
    assert ids(step3) == [70001]
    step4 = changes.upsert(step3, facts_df(spark, [fact_row(resale_price=250000.0)]))
    assert [r.resale_price for r in step4.collect()] == [250000.0]
    step5 = changes.upsert(step4, facts_df(spark, [fact_row(town="BEDOK")]))
    assert ids(step5) == [70001, 70001]


def test_upsert_is_idempotent(spark):
    base = facts_df(spark, [fact_row(transaction_id=i) for i in (1, 2, 3)])
    new = facts_df(spark, [fact_row(transaction_id=3, resale_price=1.0), fact_row(transaction_id=4)])
    once = changes.upsert(base, new)
    twice = changes.upsert(once, new)
    assert sorted(once.collect()) == sorted(twice.collect())


def requests_df(spark, rows):
    schema = (
        "request_id bigint, requested_at timestamp, action string, transaction_id bigint, month string, "
        "town string, flat_type string, storey_range string, block string, street_name string, "
        "floor_area_sqm double, flat_model string, lease_commence_date int, remaining_lease string, "
        "resale_price double"
    )
    return spark.createDataFrame(rows, schema)


def req(rid, minute, action, tid=70001, month="2021-09", town="LARKMOOR", price=None):
    t = dt.datetime(2025, 1, 1, 0, minute)
    values = ("8C", "TANNERY WALK", 44.555, "Terrace", 2003, None, price) if action == "upsert" else (None,) * 7
    return (rid, t, action, tid, month, town, "EXECUTIVE", "22 TO 24", *values)


def test_change_requests_apply_in_order(spark):
    base = facts_df(spark, [fact_row(), fact_row(transaction_id=5)])
    reqs = requests_df(
        spark,
        [
            req(1, 1, "delete"),
            req(2, 2, "upsert", price=300000.0),
            req(3, 3, "upsert", price=310000.0),
            req(4, 3, "upsert", price=320000.0),  # same time, larger id wins
            req(5, 4, "delete", tid=5),
            req(6, 5, "upsert", tid=5, price=1.0),
            req(7, 6, "delete", tid=5),  # last request for id 5 deletes it
            req(8, 7, "remove"),
            req(9, 8, "upsert", month="2017-13"),
            req(10, 9, "upsert", town=None),
            req(11, 10, "delete", tid=99),
        ],
    )
    out = {r.transaction_id: r for r in changes.apply_change_requests(base, reqs).collect()}
    assert list(out) == [70001]
    assert out[70001].resale_price == 320000.0
    assert str(out[70001].floor_area_sqm) == "44.56"
    assert out[70001].remaining_lease is None
    rejects = {r.request_id: r.reason for r in changes.change_request_rejects(reqs).collect()}
    assert rejects == {8: "bad_action", 9: "bad_month", 10: "missing_key"}
    misses = {r.request_id for r in changes.delete_misses(base, reqs).collect()}
    assert misses == {11}


@pytest.mark.parametrize("mark,expected", [(0, 350), (200, 150), (250, 100), (350, 0)])
def test_resuming(spark, mark, expected):
    pages = pages_df(spark, contiguous_feed(350))
    start = mark - mark % 100
    assert feed.high_water_mark(facts_df(spark, [fact_row(transaction_id=mark)] if mark else [])).first().start_offset == start
    got = feed.records_to_ingest(pages, F.lit(mark))
    assert got.count() == expected


def test_high_water_mark_of_empty_table(spark):
    row = feed.high_water_mark(facts_df(spark, [])).first()
    assert (row.latest_id, row.start_offset) == (0, 0)


def test_bad_feed_month_fails_the_job(spark):
    from .builders import page_body, record

    pages = pages_df(spark, {0: page_body(0, [record(1, month="2017-13")]), 100: page_body(100, [])})
    with pytest.raises(Exception, match="bad feed month"):
        feed.normalize_feed_records(pages).collect()


def test_scalars(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 31), 1, "2024-02-29"), (dt.date(2024, 4, 30), 1, "2024-03-30"), (dt.date(2024, 2, 29), 12, "2023-02-28")],
        "as_of date, n int, expected string",
    )
    got = df.select(F.add_months("as_of", -F.col("n")).cast("string").alias("c"), "expected").collect()
    assert all(r.c == r.expected for r in got)
    assert spark.range(1).select(dates.period_cutoff(dt.date(2024, 3, 31), "Past 1 Month").cast("string")).first()[0] == "2024-02-29"
    label = spark.range(1).select(dates.month_label(F.lit(dt.date(2017, 1, 1)))).first()[0]
    assert label == "January 2017"


@pytest.mark.parametrize(
    "address,block,street",
    [
        ("8C TANNERY WALK", "8C", "TANNERY WALK"),
        ("BLK 5 MAIN RD", "BLK", "5 MAIN RD"),
        ("8C ", "8C", None),
        ("\u20038C\u00a0\u3000ELM RD", "8C", "ELM RD"),  # white space beyond ASCII
        ("  12   ELM  RD ", "12", "ELM  RD "),
    ],
)
def test_split_address(spark, address, block, street):
    b, s = text.split_address(F.lit(address))
    row = spark.range(1).select(b.alias("b"), s.alias("s")).first()
    assert (row.b, row.s) == (block, street)


@pytest.mark.parametrize(
    "description,name",
    [
        ("<th>PLN_AREA_N</th> <td>BEDOK</td><td>x</td>", "BEDOK"),
        ("plain", "plain"),
        ("<th>PLN_AREA_N</th> <td></td>", ""),
        ("<th>PLN_AREA_N</th>  <td>TWO SPACES</td>", "<th>PLN_AREA_N</th>  <td>TWO SPACES</td>"),
    ],
)
def test_area_names(spark, description, name):
    assert spark.range(1).select(text.extract_area_name(F.lit(description))).first()[0] == name


def test_drop_z(spark):
    df = spark.createDataFrame(
        [("Polygon", "[[[1,2,0],[3,4,0]]]"), ("MultiPolygon", "[[[[1,2,0],[3,4,0]]],[[[5,6,9]]]]")],
        "t string, c string",
    )
    got = [r[0] for r in df.select(fjson.polygons_without_z(F.col("t"), F.col("c"))).collect()]
    assert got == [[[[[1.0, 2.0], [3.0, 4.0]]]], [[[[1.0, 2.0], [3.0, 4.0]]], [[[5.0, 6.0]]]]]


def test_address_keeps_nulls(spark):
    df = spark.createDataFrame([("8C", None), (None, "X"), ("1", "A ST")], "b string, s string")
    got = [r[0] for r in df.select(text.build_address(F.col("b"), F.col("s"))).collect()]
    assert got == [None, None, "1 A ST"]


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_late_records_match_a_running_maximum(spark, seed):
    import random

    # Made-up ids clustered in a few dense runs with a few far outliers.
    rng = random.Random(seed)
    ids = list(range(1, 400)) + list(range(10_000, 10_050)) + [10**12, 10**12 + 5]
    rows = [(i, dt.date(2017 + rng.randrange(8), 1 + rng.randrange(12), 1)) for i in ids]
    df = spark.createDataFrame(rows, "transaction_id bigint, month date")
    got = {(r.transaction_id, r.prior_max_month, r.months_late) for r in feed.late_feed_records(df).collect()}
    expected, best = set(), None
    for i, m in sorted(rows):
        if best is not None and m < best:
            expected.add((i, best, (best.year - m.year) * 12 + best.month - m.month))
        best = m if best is None else max(best, m)
    assert got == expected
