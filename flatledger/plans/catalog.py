"""Named queries over a folder of landed tables.

Each query takes a session and the folder holding the landed tables and
returns a lazy DataFrame.  The fact table is rebuilt from the history export
by the bulk-load merge, so every query's work grows with the tables.  The
dashboard queries share one report selection, `REPORT_SELECTION`.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import addresses, changes, feed, history, located, market, prices, regions, selection
from ..operators import facts as fact_views
from ..operators.selection import Selection
from ..schema import KEY
from ..session import scratch_path
from ..sources import month_updates, store
from ..sources import tables as t
from ..sources.tables import read_fact_table
from . import jobs

# The selection the dashboard queries report on: the year before mid-December
# 2024, for the common flat types.  Months after as_of (January 2025) stay in
# the period, which has no upper bound.
REPORT_SELECTION = Selection(
    as_of=_dt.date(2024, 12, 15),
    period="Past 1 Year",
    flat_types=("3 ROOM", "4 ROOM", "5 ROOM", "MULTI GENERATION"),
)

# The selection that the refreshed table is reported for: the month before mid-December 2026.
LATEST_MONTH = Selection(as_of=_dt.date(2026, 12, 15), period="Past 1 Month")

# The dashboard's view on opening: the month before mid-December 2024, all flat types.
DASHBOARD_MONTH = Selection(as_of=_dt.date(2024, 12, 15), period="Past 1 Month")

# Sales from this month on are compared with what earlier ones say about them.
PRICE_CUTOFF = _dt.date(2024, 1, 1)

# Page offset the crawl query starts from.
CRAWL_START = 0


def history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_table(spark, tables_dir, t.HISTORY)


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table F: the bulk-load merge of the history export."""
    return history.bulk_load_history(history_table(spark, tables_dir))


def facts_at_hand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table, merged and written once, for queries that read it several times."""
    return t.written_once(spark, facts(spark, tables_dir), "sales")


def sale_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys of F, for questions that need no other column."""
    return history.sale_keys(history_table(spark, tables_dir))


def typed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed feed, written once to the checkpoint folder.

    Writing types every column of every record, so a bad one fails the job even
    where a query reads few columns or rows.
    """
    path = scratch_path(spark, "typed_feed")
    feed.normalize_feed_records(pages(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_table(spark, tables_dir, t.FEED_PAGES)


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_table(spark, tables_dir, t.CHANGE_REQUESTS)


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_table(spark, tables_dir, t.GEOCODE_RESPONSES)


def boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_table(spark, tables_dir, t.BOUNDARY_FEATURES)


def towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_dimension(spark, tables_dir, t.TOWNS)


def planning_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_dimension(spark, tables_dir, t.PLANNING_AREAS)


# --- history export -------------------------------------------------------

def typed_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.typed_history_rows(history_table(spark, tables_dir))


def quarantine_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.quarantine_history_rows(history_table(spark, tables_dir))


def bulk_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the bulk load into a fresh folder and read the fact table back."""
    fact_path, _ = _bulk_loaded(spark, tables_dir)
    return read_fact_table(spark, fact_path)


def _bulk_loaded(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    root = scratch_path(spark, "bulk_load")
    fact_path, quarantine_path = os.path.join(root, "facts"), os.path.join(root, "quarantine")
    jobs.bulk_load(history_table(spark, tables_dir), fact_path, quarantine_path)
    return fact_path, quarantine_path


def write_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact table to a fresh folder and read it back."""
    path = scratch_path(spark, "fact_table")
    return store.write_and_read_back(spark, facts(spark, tables_dir), path)


def history_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_revisions(history_table(spark, tables_dir))


def history_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_load_summary(history_table(spark, tables_dir))


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.key_collisions(facts(spark, tables_dir))


# --- plain projections of the fact table ------------------------------------

def list_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_views.list_transactions(facts(spark, tables_dir))


def stringify_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_views.stringify_transactions(facts(spark, tables_dir))


def month_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_views.month_labels(sale_keys(spark, tables_dir))


def distinct_flat_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_views.distinct_flat_types(sale_keys(spark, tables_dir))


# --- selection ------------------------------------------------------------

def filter_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.filter_period(facts(spark, tables_dir), REPORT_SELECTION)


def filter_flat_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.filter_flat_types(facts(spark, tables_dir), REPORT_SELECTION.flat_types)


def filter_previous_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.filter_previous_period(facts(spark, tables_dir), REPORT_SELECTION)


def filter_previous_period_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.filter_previous_period_compat(facts_at_hand(spark, tables_dir), REPORT_SELECTION)


def earliest_selected_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.earliest_selected_month(sale_keys(spark, tables_dir), REPORT_SELECTION)


def selection_is_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.selection_is_empty(sale_keys(spark, tables_dir), REPORT_SELECTION)


# --- market figures ---------------------------------------------------------

def units_sold_by_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.units_sold_by_town(facts(spark, tables_dir), REPORT_SELECTION)


def previous_units_by_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.previous_units_by_town(facts(spark, tables_dir), REPORT_SELECTION)


def town_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.town_leaderboard(facts(spark, tables_dir), REPORT_SELECTION)


def max_units_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.max_units_sold(facts(spark, tables_dir), REPORT_SELECTION)


def town_delta_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.town_delta_ranking(facts(spark, tables_dir), REPORT_SELECTION)


def town_delta_ranking_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.town_delta_ranking_compat(facts_at_hand(spark, tables_dir), REPORT_SELECTION)


def biggest_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.biggest_gain(facts(spark, tables_dir), REPORT_SELECTION)


def biggest_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.biggest_loss(facts(spark, tables_dir), REPORT_SELECTION)


def biggest_gain_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.biggest_gain_compat(facts_at_hand(spark, tables_dir), REPORT_SELECTION)


def biggest_loss_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.biggest_loss_compat(facts_at_hand(spark, tables_dir), REPORT_SELECTION)


def recent_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.recent_transactions(facts(spark, tables_dir), REPORT_SELECTION)


def recent_transactions_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.recent_transactions(facts(spark, tables_dir), REPORT_SELECTION, compat=True)


def market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all dashboard datasets for the report selection; read back the figures."""
    out = scratch_path(spark, "market_report")
    jobs.market_report(
        t.written_once(spark, market.rows_compared(facts(spark, tables_dir), REPORT_SELECTION), "report_rows"),
        REPORT_SELECTION,
        towns(spark, tables_dir),
        planning_areas(spark, tables_dir),
        boundaries(spark, tables_dir),
        out,
    )
    return spark.read.parquet(os.path.join(out, "figures"))


def market_recent_and_layers(spark: SparkSession, tables_dir: str, sel: Selection = DASHBOARD_MONTH) -> DataFrame:
    """Everything the dashboard shows for one selection, as sections of one table."""
    rows = t.written_once(spark, market.rows_compared(facts(spark, tables_dir), sel), "dashboard_rows")
    return market.market_sections(
        rows, sel, towns(spark, tables_dir), planning_areas(spark, tables_dir), boundaries(spark, tables_dir)
    )


def monthly_units_by_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.monthly_units_by_town(facts(spark, tables_dir))


def town_counts_by_period_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.town_counts_by_period_and_type(facts(spark, tables_dir), REPORT_SELECTION.as_of)


def period_comparison_all_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.period_comparison_all_periods(
        facts(spark, tables_dir), REPORT_SELECTION.as_of, REPORT_SELECTION.flat_types
    )


# --- prices -----------------------------------------------------------------

def price_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_trends(facts(spark, tables_dir))


def resale_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.resale_price_index(facts(spark, tables_dir))


def estimate_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price estimates for later sales; the model reads the sales several times."""
    sales = facts_at_hand(spark, tables_dir)
    return prices.estimate_prices(sales, PRICE_CUTOFF)


def sale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature table of all sales and read it back."""
    sales = facts_at_hand(spark, tables_dir)
    return t.written_once(spark, located.sale_features(sales, responses(spark, tables_dir)), "sale_features")


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest earlier sales of the same type for every recent sale."""
    sales = facts_at_hand(spark, tables_dir)
    return located.comparable_sales(spark, sales, responses(spark, tables_dir), PRICE_CUTOFF)


def units_by_located_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold per planning area, by where the sales' addresses lie on the map."""
    sales = t.written_once(spark, facts(spark, tables_dir).select(*KEY, "block", "street_name"), "sales")
    areas = regions.boundary_table(boundaries(spark, tables_dir))
    return located.units_by_located_area(sales, responses(spark, tables_dir), areas, planning_areas(spark, tables_dir))


# --- regions ----------------------------------------------------------------

def seed_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both name lists as tables and read them back as one listing."""
    out = scratch_path(spark, "dimensions")
    jobs.seed_dimensions(towns(spark, tables_dir), planning_areas(spark, tables_dir), out)
    return regions.seed_dimensions(
        spark.read.parquet(os.path.join(out, "towns")), spark.read.parquet(os.path.join(out, "planning_areas"))
    )


def sales_by_town_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = market.units_sold_by_town(facts(spark, tables_dir), REPORT_SELECTION)
    return regions.sales_filled(counts, towns(spark, tables_dir))


def sales_by_area_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = market.units_sold_by_town(facts(spark, tables_dir), REPORT_SELECTION)
    return regions.sales_filled(counts, planning_areas(spark, tables_dir))


def region_map_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = market.units_sold_by_town(facts(spark, tables_dir), REPORT_SELECTION)
    return regions.region_map_layer(counts, towns(spark, tables_dir), boundaries(spark, tables_dir))


def region_map_layer_all_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map layer over every planning area instead of the town list."""
    counts = market.units_sold_by_town(facts(spark, tables_dir), REPORT_SELECTION)
    return regions.region_map_layer(counts, planning_areas(spark, tables_dir), boundaries(spark, tables_dir))


def extract_area_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.extract_area_names(boundaries(spark, tables_dir))


def drop_z_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.drop_z_coordinates(boundaries(spark, tables_dir))


def dimension_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.dimension_coverage(
        facts(spark, tables_dir), towns(spark, tables_dir), planning_areas(spark, tables_dir)
    )


def unmatched_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.unmatched_boundaries(boundaries(spark, tables_dir), planning_areas(spark, tables_dir))


# --- addresses --------------------------------------------------------------

def transaction_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.transaction_addresses(facts(spark, tables_dir))


def distinct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.distinct_addresses(facts(spark, tables_dir))


def count_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.count_addresses(facts(spark, tables_dir))


def approx_count_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.approx_count_addresses(facts(spark, tables_dir))


def approx_addresses_by_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.approx_addresses_by_town(facts(spark, tables_dir))


def parse_geocode_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.parse_geocode_responses(responses(spark, tables_dir))


def address_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export distinct addresses as CSV; returns the exported rows with the address."""
    path = scratch_path(spark, "addresses_csv")
    return jobs.export_addresses(facts(spark, tables_dir), path)


def geocode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export distinct addresses with stored positions as CSV; returns the rows."""
    path = scratch_path(spark, "geocoded_csv")
    return jobs.export_geocoded_addresses(facts(spark, tables_dir), responses(spark, tables_dir), path)


def pending_geocode_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.pending_geocode_queries(facts(spark, tables_dir), responses(spark, tables_dir))


def geocode_coverage_by_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    return addresses.geocode_coverage_by_town(facts(spark, tables_dir), responses(spark, tables_dir))


# --- feed -------------------------------------------------------------------

def unpack_feed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.unpack_feed_pages(pages(spark, tables_dir))


def feed_fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_fetch_failures(pages(spark, tables_dir))


def feed_page_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_page_inventory(pages(spark, tables_dir))


def feed_crawl_from_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_crawl_from_offset(pages(spark, tables_dir), CRAWL_START)


def normalize_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.normalize_feed_records(pages(spark, tables_dir))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.high_water_mark(sale_keys(spark, tables_dir))


def new_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.new_feed_records(sale_keys(spark, tables_dir), typed_feed(spark, tables_dir))


def late_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late records of the typed feed.

    The typed feed is read twice (once for its per-month step table, once to
    classify every record), so it is written once as a table in the shared
    checkpoint folder instead of being parsed twice.
    """
    return feed.late_feed_records(typed_feed(spark, tables_dir))


def reconcile_history_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.reconcile_history_feed(
        facts(spark, tables_dir), feed.normalize_feed_records(pages(spark, tables_dir))
    )


def missed_feed_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.missed_feed_edits(facts(spark, tables_dir), typed_feed(spark, tables_dir))


def upsert_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.upsert(facts(spark, tables_dir), feed.normalize_feed_records(pages(spark, tables_dir)))


# --- change requests ----------------------------------------------------------

def change_request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.change_request_rejects(requests(spark, tables_dir))


def delete_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.delete_transactions(facts(spark, tables_dir), requests(spark, tables_dir))


def delete_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.delete_misses(facts(spark, tables_dir), requests(spark, tables_dir))


def _stored_facts(spark: SparkSession, tables_dir: str) -> str:
    """The fact table in a fresh folder, in the form that takes updates."""
    path = scratch_path(spark, "live_facts")
    month_updates.create(spark, facts(spark, tables_dir), path)
    return path


def apply_change_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the change requests to the stored fact table and read it back."""
    path = _stored_facts(spark, tables_dir)
    jobs.apply_change_requests(spark, path, requests(spark, tables_dir), scratch_path(spark, "rejects"))
    return month_updates.read(spark, path)


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add newer feed records to the stored fact table and read it back."""
    path = _stored_facts(spark, tables_dir)
    jobs.incremental_ingest(spark, path, pages(spark, tables_dir))
    return month_updates.read(spark, path)


def update_changed_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the stored fact table from feed and requests; report what changed per month."""
    path = _stored_facts(spark, tables_dir)
    return jobs.update_from_sources(spark, path, pages(spark, tables_dir), requests(spark, tables_dir))


def refresh_and_report(spark: SparkSession, tables_dir: str, sel: Selection = LATEST_MONTH) -> DataFrame:
    """Town figures on the table brought up to date from history, feed and manual requests."""
    fresh = jobs.refresh(
        spark,
        history_table(spark, tables_dir),
        pages(spark, tables_dir),
        requests(spark, tables_dir),
        scratch_path(spark, "refreshed"),
    )
    return market.market_figures(fresh, sel)


def keyed_store_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the typed feed to the stored fact table, where a record replaces the row with its key."""
    path = _stored_facts(spark, tables_dir)
    records = feed.normalize_feed_records(pages(spark, tables_dir))
    jobs.update_months(spark, path, records.withColumn("action", F.lit("upsert")))
    return month_updates.read(spark, path)
