"""Approximate counts stay within their bound; plans keep their intended shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flatledger.operators import addresses, history, market
from flatledger.operators.selection import Selection
from flatledger.plans import catalog
from flatledger.sources.store import write_fact_table
from flatledger.sources.tables import read_fact_table


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_address_counts_within_bound(spark, request, tables):
    d = request.getfixturevalue(tables)
    facts = catalog.facts(spark, d)
    exact = addresses.count_addresses(facts).first().n_addresses
    est = addresses.approx_count_addresses(facts).first().estimated_addresses
    assert abs(est - exact) <= 0.05 * exact
    assert addresses.approx_count_addresses(facts.union(facts)).first().estimated_addresses == est
    with_address = addresses.transaction_addresses(facts).where("address is not null")
    by_town_exact = {
        r.town: r.n for r in with_address.groupBy("town").agg(F.count_distinct("address").alias("n")).collect()
    }
    for r in addresses.approx_addresses_by_town(facts).collect():
        n = by_town_exact[r.town]
        assert abs(r.estimated_addresses - n) <= max(0.05 * n, 1)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_on_stored_table_prunes_partitions(spark, sf001, tmp_dir):
    path = os.path.join(tmp_dir, "facts")
    write_fact_table(catalog.facts(spark, sf001), path)
    stored = read_fact_table(spark, path)
    sel = Selection(dt.date(2024, 12, 15), "Past 1 Year", ["3 ROOM", "4 ROOM"])
    plan = plan_of(market.units_sold_by_town(stored, sel))
    assert "PartitionFilters: [isnotnull(month" in plan and "month#" in plan
    assert "PushedFilters: [In(flat_type" in plan or "PushedFilters: [IsNotNull(flat_type), In(flat_type" in plan
    assert "ReadSchema: struct<town:string,flat_type:string>" in plan


def test_recent_sales_is_a_top_k(spark, sf001):
    df = market.recent_transactions(catalog.facts(spark, sf001), catalog.REPORT_SELECTION)
    assert "TakeOrderedAndProject" in plan_of(df)


def test_no_python_in_analytic_plans(spark, sf001):
    for name in ["town_delta_ranking", "market_report", "normalize_feed_records", "late_feed_records", "geocode_coverage_by_town"]:
        plan = plan_of(getattr(catalog, name)(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_bulk_load_merges_with_one_shuffle_on_the_key(spark, sf001):
    plan = plan_of(history.bulk_load_history(catalog.history_table(spark, sf001)))
    assert plan.count("Exchange hashpartitioning(") == 1
    assert "Window [row_number()" in plan
    # Each scan task keeps only its first row per key before the shuffle, so a
    # line copied many times never gathers in one task.
    below_exchange = plan[plan.index("Exchange hashpartitioning(") :]
    assert "WindowGroupLimit" in below_exchange


def test_quarantine_reason_order(spark):
    # Made-up export lines; each breaks the rules listed in its comment.
    rows = [
        (1, "2019-13", "A", "3 ROOM", "NA", "x", "1 TO 3", "f1", 1),  # bad month and area: month first
        (2, "2019-05", "A", "3 ROOM", "NA", "x", "1 TO 3", "f1", 2),  # bad area and price: area first
        (3, "2019/05", None, "3 ROOM", "67", "1", "1 TO 3", "f1", 3),  # missing town comes first
        (4, "2019-05-01", "A", "3 ROOM", " 67.5 ", "+1984", "1 TO 3", "f1", 4),  # valid
        (5, "2019-02-30", "A", "3 ROOM", "67", "1984", "1 TO 3", "f1", 5),  # no such day
        (6, "2019-05", "A", "3 ROOM", "67", "1984.0", "1 TO 3", "f1", 6),  # lease with a fraction
    ]
    df = spark.createDataFrame(
        [(i, m, t, ft, a, lease, s, "B", "ST", "M", None, "S$1" if i == 2 else "1", f, n, dt.datetime(2020, 1, 1)) for i, m, t, ft, a, lease, s, f, n in rows],
        "transaction_id bigint, month string, town string, flat_type string, floor_area_sqm string, "
        "lease_commence_date string, storey_range string, block string, street_name string, flat_model string, "
        "remaining_lease string, resale_price string, source_file string, line_no bigint, exported_at timestamp",
    )
    reasons = {r.transaction_id: r.reason for r in history.quarantine_history_rows(df).collect()}
    assert reasons == {1: "bad_month", 2: "bad_floor_area", 3: "missing_key", 5: "bad_month", 6: "bad_lease"}
    kept = history.bulk_load_history(df).collect()
    assert [(r.transaction_id, str(r.floor_area_sqm), r.lease_commence_date, r.month) for r in kept] == [
        (4, "67.50", 1984, dt.date(2019, 5, 1))
    ]
