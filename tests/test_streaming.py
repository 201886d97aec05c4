"""The streaming ingest and running counts survive a restart and equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flatledger.operators import feed
from flatledger.plans import jobs
from flatledger.sources import month_updates
from flatledger.streaming import monthly
from flatledger.streaming.live import LiveTable

from .builders import PAGES_SCHEMA, fact_row, facts_df, page_body, record


def made_up_fetches():
    """Fetches of a small feed, in fetch-time order.

    Page 100 is fetched twice; the refetch edits id 101's price and moves id
    102 to another town.  One fetch fails with a rate-limit page.
    """
    t0 = dt.datetime(2024, 1, 1)
    p0 = page_body(0, [record(i) for i in range(1, 101)])
    p1 = page_body(100, [record(i) for i in range(101, 151)])
    p1b = page_body(100, [record(101, price="999000")] + [record(102, town="BEDOK")] + [record(i) for i in range(103, 151)])
    end = page_body(200, [])
    return [
        (0, t0, 200, p0),
        (100, t0 + dt.timedelta(hours=1), 200, p1),
        (200, t0 + dt.timedelta(hours=2), 429, "<html>rate limited</html>"),
        (200, t0 + dt.timedelta(hours=3), 200, end),
        (100, t0 + dt.timedelta(hours=4), 200, p1b),
        (200, t0 + dt.timedelta(hours=5), 200, end),
    ]


def land(spark, rows, folder):
    spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_restart_equals_batch(spark, tmp_dir):
    base = facts_df(spark, [fact_row(transaction_id=i) for i in range(1, 121)])
    fetches = made_up_fetches()
    landing, batched = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "batch")
    table = LiveTable(spark, os.path.join(tmp_dir, "live"))
    table.create(base)
    arrivals = lambda files: spark.readStream.schema(PAGES_SCHEMA).option("maxFilesPerTrigger", files).parquet(landing)

    land(spark, fetches[:2], landing)
    table.take("pages", arrivals(1))
    assert table.read().count() == 150
    table.fold()
    for row in fetches[2:]:
        land(spark, [row], landing)
    table.take("pages", arrivals(1))
    table.take("pages", arrivals(5))
    streamed = table.read().collect()

    month_updates.create(spark, base, batched)
    jobs.incremental_ingest(spark, batched, spark.read.parquet(landing))
    assert sorted(streamed) == sorted(month_updates.read(spark, batched).collect())
    by_id = {r.transaction_id: r for r in streamed if r.transaction_id > 120}
    assert by_id[121].resale_price == 655000.0
    assert len(by_id) == 30


def test_rerun_on_own_output_adds_nothing(spark, tmp_dir):
    path = os.path.join(tmp_dir, "facts")
    month_updates.create(spark, facts_df(spark, [fact_row(transaction_id=i) for i in range(1, 51)]), path)
    pages = spark.createDataFrame(made_up_fetches(), PAGES_SCHEMA)
    jobs.incremental_ingest(spark, path, pages)
    once = month_updates.read(spark, path).collect()
    jobs.incremental_ingest(spark, path, pages)
    assert len(once) == 150
    assert sorted(month_updates.read(spark, path).collect()) == sorted(once)


def test_monthly_counts_follow_refetches(spark, tmp_dir):
    fetches = made_up_fetches()
    landing, state = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "state")
    land(spark, fetches[:2], landing)
    monthly.start_monthly_units_stream(spark, landing, state).awaitTermination()
    before = {(r.month, r.town): r.units_sold for r in monthly.monthly_units(spark, state).collect()}
    assert before == {(dt.date(2021, 9, 1), "LARKMOOR"): 150}
    for row in fetches[2:]:
        land(spark, [row], landing)
    monthly.start_monthly_units_stream(spark, landing, state, max_files_per_trigger=1).awaitTermination()
    after = {(r.month, r.town): r.units_sold for r in monthly.monthly_units(spark, state).collect()}
    expected = (
        feed.normalize_feed_records(spark.read.parquet(landing))
        .groupBy("month", "town")
        .agg(F.count_distinct("transaction_id").alias("n"))
        .collect()
    )
    assert after == {(r.month, r.town): r.n for r in expected}
    assert after[(dt.date(2021, 9, 1), "BEDOK")] == 1


def test_monthly_counts_type_what_stands_and_follow_dropped_records(spark, tmp_dir):
    landing, state = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "state")
    at = lambda hour, records: (0, dt.datetime(2024, 1, 1, hour), 200, page_body(0, records))
    counts = lambda: {r.town: r.units_sold for r in monthly.run_monthly_units(spark, landing, state).collect()}
    land(spark, [at(1, [record(1), record(2, price="oops")])], landing)
    with pytest.raises(Exception, match="cannot type resale_price"):
        counts()
    land(spark, [at(2, [record(1, town="OAK")])], landing)
    assert counts() == {"OAK": 1}
    land(spark, [at(3, [])], landing)
    assert counts() == {}
