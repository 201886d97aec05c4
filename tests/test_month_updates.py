"""Updates write only the months they change, and count as a whole or not at all."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from flatledger.plans import jobs
from flatledger.sources import month_updates

from .builders import PAGES_SCHEMA, fact_row, facts_df, page_body, record

JAN, FEB, MAR = dt.date(2017, 1, 1), dt.date(2017, 2, 1), dt.date(2017, 3, 1)
REQUESTS = (
    "request_id long, requested_at timestamp, action string, transaction_id long, month string, town string, flat_type string,"
    "storey_range string, block string, street_name string, flat_model string, remaining_lease string, floor_area_sqm double,"
    "lease_commence_date int, resale_price double"
)


def request(n, action, sale_id, month, price=None):
    time = dt.datetime(2024, 1, 1) + dt.timedelta(hours=n)
    return (n, time, action, sale_id, month, "LARKMOOR", "EXECUTIVE", "22 TO 24", "8C", "TANNERY WALK", "Terrace", None, 44.0, 2003, price)


@pytest.fixture
def table(spark, tmp_dir):
    path = os.path.join(tmp_dir, "table")
    months = {1: JAN, 2: JAN, 3: FEB, 4: MAR}
    month_updates.create(spark, facts_df(spark, [fact_row(transaction_id=i, month=m) for i, m in months.items()]), path)
    return path


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_only_changed_months_are_rewritten(spark, table):
    before = files(os.path.join(table, "facts"))
    pages = spark.createDataFrame([(0, dt.datetime(2024, 1, 1), 200, page_body(0, [record(7, month="2017-01")]))], PAGES_SCHEMA)
    requests = spark.createDataFrame([request(1, "delete", 3, "2017-02"), request(2, "delete", 99, "2017-03")], REQUESTS)
    report = {r["month"]: tuple(r)[1:] for r in jobs.update_from_sources(spark, table, pages, requests).collect()}
    assert report == {JAN: (2, 3, 1, 0, 0, True), FEB: (1, 0, 0, 1, 0, True), MAR: (1, 1, 0, 0, 0, False)}
    new = files(os.path.join(table, "facts")) - before
    assert before <= files(os.path.join(table, "facts")) and all("month=2017-01-01" in f for f in new)
    rows = month_updates.read(spark, table).collect()
    assert sorted((r["transaction_id"], r["month"]) for r in rows) == [(1, JAN), (2, JAN), (4, MAR), (7, JAN)]
    again = jobs.update_from_sources(spark, table, pages, requests).collect()
    assert not any(r["rewritten"] for r in again) and {r["month"] for r in again} == {JAN, MAR}


def test_a_bad_record_leaves_the_table_as_it_was(spark, table):
    before = files(table)
    pages = spark.createDataFrame([(0, dt.datetime(2024, 1, 1), 200, page_body(0, [record(7), record(8, price="oops")]))], PAGES_SCHEMA)
    with pytest.raises(Exception, match="cannot type resale_price"):
        jobs.update_from_sources(spark, table, pages, spark.createDataFrame([], REQUESTS))
    with pytest.raises(Exception, match="cannot type resale_price"):
        jobs.incremental_ingest(spark, table, pages)
    assert files(table) == before


def test_files_count_once_they_are_committed(spark, table):
    torn = os.path.join(table, "facts", "attempt=torn")
    facts_df(spark, [fact_row(transaction_id=5, month=JAN)]).write.partitionBy("month").parquet(torn)
    assert month_updates.read(spark, table).count() == 4


def test_added_rows_go_with_a_month_that_is_replaced_later(spark, table):
    month_updates.add(spark, facts_df(spark, [fact_row(transaction_id=5, month=FEB), fact_row(transaction_id=6, month=MAR)]), table)
    assert month_updates.read(spark, table).count() == 6
    february = facts_df(spark, [fact_row(transaction_id=9, month=FEB)])
    month_updates.replace(spark, february, february.select("month"), table)
    assert sorted(r["transaction_id"] for r in month_updates.read(spark, table).collect()) == [1, 2, 4, 6, 9]


def test_an_empty_table_takes_updates(spark, tmp_dir):
    path = os.path.join(tmp_dir, "none")
    month_updates.create(spark, facts_df(spark, []), path)
    assert month_updates.read(spark, path).collect() == []
    requests = spark.createDataFrame([request(1, "upsert", 3, "2017-02", 5.0)], REQUESTS)
    jobs.apply_change_requests(spark, path, requests, os.path.join(tmp_dir, "rejects"))
    assert [r["resale_price"] for r in month_updates.read(spark, path).collect()] == [5.0]


def test_a_bad_feed_record_stops_a_refresh_before_it_writes(spark, tmp_dir, sf0001):
    from flatledger.plans import catalog

    pages = spark.createDataFrame([(10**9, dt.datetime(2024, 1, 1), 200, page_body(10**9, [record(10**9, price="oops")]))], PAGES_SCHEMA)
    out = os.path.join(tmp_dir, "out")
    with pytest.raises(Exception, match="cannot type resale_price"):
        jobs.refresh(spark, catalog.history_table(spark, sf0001), pages, catalog.requests(spark, sf0001), out)
    assert not os.path.exists(out)
