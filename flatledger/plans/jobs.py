"""End-to-end jobs that read landed data and write tables or files.

Loads, reports and exports write new folders, so a failed run leaves earlier tables
intact and a rerun into a new folder gives the same table.  Updates write only the
months concerned of a stored fact table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import addresses, changes, feed, history, market, regions
from ..operators.selection import Selection
from ..sources import month_updates
from ..sources.boundaries import read_geojson_features
from ..sources.history_csv import EXACT_CSV, read_exports
from ..sources.store import write_fact_table
from ..sources.tables import read_fact_table, written_once


def bulk_load(history_lines: DataFrame, fact_path: str, quarantine_path: str) -> None:
    """Load the history export: quarantine invalid lines, write the fact table.

    Both outputs are new folders; rerunning on the same input gives the same
    tables.
    """
    history.quarantine_history_rows(history_lines).write.mode("errorifexists").parquet(quarantine_path)
    write_fact_table(history.bulk_load_history(history_lines), fact_path)


def load_exports(spark: SparkSession, exports_path: str, fact_path: str, quarantine_path: str) -> None:
    """Load CSV exports into a new fact table, where a key written again replaces the row.

    Files count as appended in the order of their export time, then name.
    """
    bulk_load(written_once(spark, read_exports(spark, exports_path), "export_records"), fact_path, quarantine_path)


def incremental_ingest(spark: SparkSession, table_path: str, pages: DataFrame) -> None:
    """Add feed records above the stored high-water mark to a fact table (see `month_updates`).

    Every new id is above the mark and the id is part of the key, so nothing is
    replaced: only new files are written.  A record that can't be typed fails the job
    before that.  Running again adds nothing, since no record lies above the new mark.
    """
    new = feed.records_to_ingest(pages, feed.latest_id(month_updates.read(spark, table_path)))
    month_updates.add(spark, written_once(spark, new, "new_records"), table_path)


def apply_change_requests(spark: SparkSession, table_path: str, requests: DataFrame, rejects_path: str) -> DataFrame:
    """Apply valid change requests to a fact table; list the rejected ones with their reason."""
    changes.change_request_rejects(requests).write.mode("errorifexists").parquet(rejects_path)
    return update_months(spark, table_path, changes.last_request_per_key(requests))


def update_months(spark: SparkSession, table_path: str, net_changes: DataFrame) -> DataFrame:
    """Apply changes, one per key, to a fact table; rewrite only the months that change.

    Returns one row per month with sales before or after: rows_before, rows_after,
    the keys added, removed and changed, and whether its files were replaced.  All
    changes are computed before the first file is written and count together or not
    at all, so a bad one leaves the table as it was.  Applying the same changes again
    rewrites nothing.  Only counts per month reach the driver.
    """
    wanted = written_once(spark, net_changes, "changes")
    months = [r["month"] for r in wanted.select("month").distinct().collect()]
    base = month_updates.read(spark, table_path)
    real = written_once(spark, changes.effects(base.where(F.col("month").isin(months)), wanted), "effects")
    before = dict(base.groupBy("month").count().collect())
    kinds = [F.count_if(F.col("effect") == kind).alias(kind) for kind in ("added", "removed", "changed")]
    found = {r["month"]: r for r in real.groupBy("month").agg(*kinds).collect()}
    if found:
        rows = changes.apply_changes(base.where(F.col("month").isin(list(found))), real.drop("effect"))
        month_updates.replace(spark, rows, real.select("month").distinct(), table_path)
    report = []
    for month in sorted(before.keys() | found.keys()):
        added, removed, changed = found[month][1:] if month in found else (0, 0, 0)
        had = before.get(month, 0)
        report.append((month, had, had + added - removed, added, removed, changed, month in found))
    columns = ", ".join(f"{c} bigint" for c in ("rows_before", "rows_after", "added", "removed", "changed"))
    return spark.createDataFrame(report, f"month date, {columns}, rewritten boolean")


def update_from_sources(spark: SparkSession, table_path: str, pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Bring a fact table up to date from the feed, then manual requests; see `update_months`."""
    new = feed.records_to_ingest(pages, feed.latest_id(month_updates.read(spark, table_path)))
    return update_months(spark, table_path, changes.net_changes(new, requests))


def refresh(spark: SparkSession, history_lines: DataFrame, pages: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Build the up-to-date fact table from history, feed and manual requests, and return it.

    Writes `facts`, `quarantine` (invalid history lines) and `rejects` (invalid
    requests) under `out_dir`, a new folder.  Feed records are typed before that: a bad
    one leaves nothing written.
    """
    new = feed.records_to_ingest(pages, feed.latest_id(history.sale_keys(history_lines)))
    wanted = written_once(spark, changes.net_changes(new, requests), "changes")
    path = lambda name: os.path.join(out_dir, name)
    history.quarantine_history_rows(history_lines).write.mode("errorifexists").parquet(path("quarantine"))
    changes.change_request_rejects(requests).write.mode("errorifexists").parquet(path("rejects"))
    write_fact_table(changes.apply_changes(history.bulk_load_history(history_lines), wanted), path("facts"))
    return read_fact_table(spark, path("facts"))


def import_boundaries(spark: SparkSession, geojson_path: str, out_path: str) -> DataFrame:
    """Import a boundary map from GeoJSON files as a new table, and return it."""
    regions.boundary_table(read_geojson_features(spark, geojson_path)).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def seed_dimensions(towns: DataFrame, planning_areas: DataFrame, out_dir: str) -> None:
    """Write each name list as its own table, one row per distinct name."""
    regions.distinct_names(towns).write.mode("errorifexists").parquet(os.path.join(out_dir, "towns"))
    regions.distinct_names(planning_areas).write.mode("errorifexists").parquet(os.path.join(out_dir, "planning_areas"))


def _write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(header=True, **EXACT_CSV).csv(path)


def export_addresses(facts: DataFrame, path: str) -> DataFrame:
    """Write the distinct addresses as CSV with header block,street_name.

    Returns the exported rows with the address.
    """
    export = written_once(facts.sparkSession, addresses.address_export(facts), "addresses")
    _write_csv(export.select("block", "street_name"), path)
    return export


def export_geocoded_addresses(facts: DataFrame, responses: DataFrame, path: str) -> DataFrame:
    """Write distinct addresses with stored positions as CSV block,street_name,lat,lon.

    Each distinct address is looked up once.  Returns the exported rows with the address.
    """
    located = written_once(facts.sparkSession, addresses.geocode_addresses(facts, responses), "located_addresses")
    _write_csv(located.select("block", "street_name", "lat", "lon"), path)
    return located


def market_report(
    facts: DataFrame,
    sel: Selection,
    towns: DataFrame,
    planning_areas: DataFrame,
    boundaries: DataFrame,
    out_dir: str,
) -> None:
    """Write every dashboard dataset of one selection as its own table.

    `figures` (per-town units, previous units, change and ranks), `recent`
    (the 100 most recent sales), `town_map` and `area_map` (map layers over
    the two name lists).  The per-town counts behind both map layers are
    computed once and cached.
    """
    report = market.market_report(facts, sel, towns, planning_areas, boundaries)
    try:
        for name in ("figures", "recent", "town_map", "area_map"):
            getattr(report, name).write.mode("errorifexists").parquet(os.path.join(out_dir, name))
    finally:
        report.release()
