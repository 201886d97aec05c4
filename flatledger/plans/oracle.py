"""Expected-result SQL for the named queries, for checking them with DuckDB.

Each query's SQL lives in `sql/<query>.sql`, beside the shared CTE files it
builds on (the fact table, the selection, the feed and so on).  `oracle_sql`
assembles one self-contained statement over views named after the landed
tables, with the selection parameters of the query catalog filled in, so the
SQL and the Spark queries always use the same parameters.
"""

from __future__ import annotations

from pathlib import Path

from .catalog import DASHBOARD_MONTH, LATEST_MONTH, REPORT_SELECTION
from ..operators.selection import Selection

SQL_DIR = Path(__file__).with_name("sql")

# Shared CTE files, in dependency order.
SHARED_CTES = ["fact_table", "selection", "feed_records", "geocode_answers", "change_requests", "refreshed_facts"]

# Queries whose results are, by definition, another query's.
SAME_AS = {
    "streaming_ingest": "incremental_ingest",
    "write_fact_table": "bulk_load_history",
    "load_csv_exports": "bulk_load_history",
    "keyed_store_append": "upsert_transactions",
}

# Queries that report on another selection than the rest.
SELECTIONS = {"refresh_and_report": LATEST_MONTH, "market_recent_and_layers": DASHBOARD_MONTH}


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def params_cte(sel: Selection) -> str:
    if sel.flat_types is None:
        types = "chosen_types AS (SELECT DISTINCT flat_type FROM resale_history)"
    elif not sel.flat_types:
        types = "chosen_types AS (SELECT CAST(NULL AS VARCHAR) AS flat_type WHERE false)"
    else:
        rows = ", ".join(f"({_quote(t)})" for t in sel.flat_types)
        types = f"chosen_types AS (SELECT * FROM (VALUES {rows}) AS t(flat_type))"
    return (
        f"params AS (SELECT DATE '{sel.as_of.isoformat()}' AS as_of, {sel.months} AS n_months, "
        f"{_quote(sel.period)} AS period),\n{types}"
    )


def query_names() -> list[str]:
    shared = set(SHARED_CTES)
    names = {p.stem for p in SQL_DIR.glob("*.sql")} - shared
    return sorted(names | set(SAME_AS))


def oracle_sql(name: str, sel: Selection | None = None) -> str:
    """One DuckDB statement computing the named query's expected rows."""
    sel = sel or SELECTIONS.get(name, REPORT_SELECTION)
    body = (SQL_DIR / f"{SAME_AS.get(name, name)}.sql").read_text().strip()
    ctes = [params_cte(sel)] + [(SQL_DIR / f"{c}.sql").read_text().strip() for c in SHARED_CTES]
    head = "WITH " + ",\n".join(ctes)
    if body[:4].upper() == "WITH":
        return f"{head},\n{body[4:].lstrip()}"
    return f"{head}\n{body}"


def all_oracle_sql() -> dict[str, str]:
    return {name: oracle_sql(name) for name in query_names()}
