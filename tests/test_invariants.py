"""Invariants over the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from flatledger.operators import changes, market, regions, selection
from flatledger.plans import catalog


def test_counts_sum_to_the_selection(spark, sf001):
    facts = catalog.facts(spark, sf001)
    sel = catalog.REPORT_SELECTION
    total = market.units_sold_by_town(facts, sel).agg(F.sum("units_sold")).first()[0]
    assert total == selection.current_rows(facts, sel).count()
    monthly = market.monthly_units_by_town(facts).agg(F.sum("units_sold")).first()[0]
    assert monthly == facts.count()


def test_filled_lists_have_one_row_per_name(spark, sf001):
    counts = market.units_sold_by_town(catalog.facts(spark, sf001), catalog.REPORT_SELECTION)
    for names in (catalog.towns(spark, sf001), catalog.planning_areas(spark, sf001)):
        filled = regions.sales_filled(counts, names)
        assert filled.count() == names.distinct().count()
        assert filled.select("name").distinct().count() == filled.count()


def test_deletes_and_requests_are_idempotent(spark, sf001):
    facts = catalog.facts(spark, sf001)
    requests = catalog.requests(spark, sf001)
    once = changes.delete_transactions(facts, requests)
    twice = changes.delete_transactions(once, requests)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    applied = changes.apply_change_requests(facts, requests)
    again = changes.apply_change_requests(applied, requests)
    assert applied.exceptAll(again).count() == 0 and again.exceptAll(applied).count() == 0


def test_fact_table_has_one_row_per_key(spark, sf001):
    facts = catalog.facts(spark, sf001)
    assert facts.count() == facts.select("month", "town", "flat_type", "storey_range", "transaction_id").distinct().count()


def test_load_summary_adds_up(spark, sf001, odd):
    from flatledger.operators import history

    for folder in (sf001, odd):
        lines = catalog.history_table(spark, folder)
        rows = history.history_load_summary(lines).collect()
        for r in rows:
            assert r.valid_lines + r.quarantined_lines == r.lines
            assert r.kept_lines <= r.valid_lines
        assert sum(r.kept_lines for r in rows) == catalog.facts(spark, folder).count()
        assert sum(r.lines + r.repeated_rows for r in rows) == lines.count()
