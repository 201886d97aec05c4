"""Following a growing API, and the table kept live by two streams."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest

from flatledger.sources import paged_api
from flatledger.streaming import follow
from flatledger.streaming.live import LiveTable

from .builders import PAGES_SCHEMA, contiguous_feed, fact_row, facts_df, page_body, record
from .test_month_updates import REQUESTS, request


def serve(folder: str, n_ids: int) -> str:
    """A made-up feed of ids 1 to `n_ids`, one file per page."""
    for offset, body in contiguous_feed(n_ids).items():
        with open(os.path.join(folder, f"{offset}.json"), "w") as f:
            f.write(body)
    return "file://" + folder + "/{offset}.json"


@pytest.mark.parametrize("partitions", ["1", "3"])
def test_a_growing_api_is_followed_without_gaps_or_repeats(spark, tmp_dir, partitions):
    state, fetched = os.path.join(tmp_dir, "state"), []
    for size in (0, 150, 150, 200, 430):
        follow.follow(spark, serve(tmp_dir, size), state, missing="end", partitions=partitions)
        ids = sorted(r["transaction_id"] for r in follow.followed_records(spark, state).collect())
        assert ids == list(range(1, size + 1))


def test_a_restart_goes_on_at_the_unfinished_page(tmp_dir):
    source = paged_api.PagedApiFollower({"url": serve(tmp_dir, 430), "missing": "end", "partitions": "2"})
    assert source.latestOffset() == {"records": 430}
    ranges = source.partitions({"records": 150}, {"records": 430})
    assert [(r.first, r.stop) for r in ranges] == [(100, 300), (300, 500)] or [(r.first, r.stop) for r in ranges] == [(100, 300), (300, 430)]
    assert [row[1] for r in ranges for row in source.read(r)] == list(range(151, 431))
    assert source.partitions({"records": 430}, {"records": 430}) == []


@pytest.mark.parametrize("partitions", ["1", "2", "5"])
def test_any_ranges_end_at_the_first_empty_page(spark, tmp_dir, partitions):
    url = serve(tmp_dir, 500)
    with open(os.path.join(tmp_dir, "200.json"), "w") as f:
        f.write(page_body(200, []))
    rows = paged_api.fetch_feed(spark, url, 600, partitions=partitions, missing="end")
    assert sorted(r["record_id"] for r in rows.collect()) == list(range(1, 201))


T0 = dt.datetime(2024, 1, 1)


def pages(spark, *fetches):
    """Made-up fetches (hour, records) of page 0."""
    return [(0, T0 + dt.timedelta(hours=h), 200, page_body(0, records)) for h, records in fetches]


def arrive(spark, table, name, rows, folder):
    schema = PAGES_SCHEMA if name == "pages" else REQUESTS
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    table.take(name, spark.readStream.schema(schema).parquet(path))


EVENTS = {
    "record": ("pages", [(2, [record(7, price="100")])]),
    "edit": ("pages", [(6, [record(7, price="300")])]),
    "moved": ("pages", [(8, [record(7, price="400", month="2021-10")])]),
    "delete": ("requests", [(4, "delete")]),
}


@pytest.mark.parametrize("order", list(itertools.permutations(["record", "delete", "edit"])))
def test_order_and_folding_change_nothing(spark, tmp_dir, order):
    table = LiveTable(spark, os.path.join(tmp_dir, "live"))
    table.create(facts_df(spark, [fact_row(transaction_id=1), fact_row(transaction_id=2, month=dt.date(2020, 1, 1))]))
    for i, event in enumerate([*order, "moved"]):
        name, what = EVENTS[event]
        if name == "pages":
            rows = pages(spark, *what)
        else:
            row = request(0, "delete", 7, "2021-09")
            rows = [(4, T0 + dt.timedelta(hours=4), "delete", 7, "2021-09", "LARKMOOR", "EXECUTIVE", "22 TO 24", *row[8:])]
        arrive(spark, table, name, rows, tmp_dir)
        if i % 2:
            table.fold()
        if i == 2:
            assert {r["transaction_id"]: r["resale_price"] for r in table.read().collect()} == {1: 655000.0, 2: 655000.0, 7: 300.0}
    # The record moved to another month: nothing of it is left in the old one.
    got = sorted((r["transaction_id"], r["month"], r["resale_price"]) for r in table.read().collect())
    assert got[2:] == [(7, dt.date(2021, 10, 1), 400.0)] and len(got) == 3


def test_a_newer_delete_outlives_older_changes(spark, tmp_dir):
    table = LiveTable(spark, os.path.join(tmp_dir, "live"))
    table.create(facts_df(spark, [fact_row(transaction_id=1)]))
    later = (9, T0 + dt.timedelta(hours=9), "delete", 7, "2021-09", "LARKMOOR", "EXECUTIVE", "22 TO 24", *[None] * 7)
    arrive(spark, table, "requests", [later], tmp_dir)
    table.fold()
    arrive(spark, table, "pages", pages(spark, (2, [record(7)])), tmp_dir)
    assert [r["transaction_id"] for r in table.read().collect()] == [1]
    table.fold()
    table.fold()
    assert [r["transaction_id"] for r in table.read().collect()] == [1]
