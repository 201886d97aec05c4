"""Per-town market figures for the dashboard.

All figures start from one filtered scan of the fact table and one hash
aggregation on town with partial aggregation, so a town holding a large share
of the sales costs no more than any other: each task pre-counts its rows before
the shuffle and only one row per town and task crosses the network.

The current and previous periods are counted in the same pass with
conditional counts, rather than as two aggregates joined afterwards.

Rankings are taken after aggregation, over one row per town.  The number of
towns is a property of the city, not of the data volume, so ordering them in a
single task is cheap at any scale.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates
from ..schema import FACT_COLUMNS
from .selection import (
    Selection,
    current_rows,
    filter_flat_types,
    filter_previous_period,
    filter_previous_period_compat,
)

RECENT_LIMIT = 100

#: Columns of `market_sections`: the part's name, then those of each part.
SECTION_COLUMNS = [
    "section",
    *("town", "units_sold", "previous_units", "units_sold_delta"),
    *("sales_rank", "delta_rank", "is_biggest_gain", "is_biggest_loss", "rank"),
    *[c for c in FACT_COLUMNS if c != "town"],
    *("name", "scale_max", "feature_name", "geometry_type", "coordinates"),
]


def _by_units() -> list[Column]:
    return [F.desc("units_sold"), F.asc("town")]


def _by_delta() -> list[Column]:
    return [F.desc("units_sold_delta"), F.asc("town")]


def _position(order: Sequence[Column], partition: Sequence[Column] = ()) -> Column:
    w = Window.partitionBy(*partition).orderBy(*order)
    return F.row_number().over(w).cast("bigint")


def _count_by_town(rows: DataFrame) -> DataFrame:
    return rows.groupBy("town").agg(F.count(F.lit(1)).alias("units_sold"))


def units_sold_by_town(facts: DataFrame, sel: Selection) -> DataFrame:
    return _count_by_town(current_rows(facts, sel))


def previous_units_by_town(facts: DataFrame, sel: Selection) -> DataFrame:
    return _count_by_town(filter_previous_period(facts, sel))


def town_leaderboard(facts: DataFrame, sel: Selection) -> DataFrame:
    counts = units_sold_by_town(facts, sel)
    return counts.withColumn("rank", _position(_by_units()))


def max_units_sold(facts: DataFrame, sel: Selection) -> DataFrame:
    """One row with the largest per-town count; null for an empty selection."""
    return units_sold_by_town(facts, sel).agg(F.max("units_sold").alias("max_units"))


def period_counts(facts: DataFrame, sel: Selection) -> DataFrame:
    """Current and previous units per town in one scan and one aggregation.

    One row per town with a row in either period.  Rows before the previous
    period are dropped by the scan's filter before anything is shuffled.
    """
    cutoff = sel.cutoff()
    window = filter_flat_types(facts.where(F.col("month") > sel.previous_lower()), sel.flat_types)
    return window.groupBy("town").agg(
        F.count_if(F.col("month") > cutoff).alias("units_sold"),
        F.count_if(F.col("month") <= cutoff).alias("previous_units"),
    )


def town_delta_ranking(facts: DataFrame, sel: Selection) -> DataFrame:
    """Change in units against the previous period, towns matched by name."""
    counts = period_counts(facts, sel).withColumn(
        "units_sold_delta", F.col("units_sold") - F.col("previous_units")
    )
    return counts.withColumn("rank", _position(_by_delta())).select(
        "town", "units_sold", "previous_units", "units_sold_delta", "rank"
    )


def town_delta_ranking_compat(facts: DataFrame, sel: Selection) -> DataFrame:
    """Change in units in compatibility mode.

    The previous window is the compatibility one (anchored on the earliest
    selected month, all flat types), and the two count lists are paired by
    their position in town order instead of by town.  Previous entries beyond
    the current list are dropped; missing ones count 0.
    """
    by_town = [F.asc("town")]
    current = units_sold_by_town(facts, sel).withColumn("pos", _position(by_town))
    previous = (
        _count_by_town(filter_previous_period_compat(facts, sel))
        .withColumn("pos", _position(by_town))
        .select("pos", F.col("units_sold").alias("previous_units"))
    )
    paired = current.join(previous, "pos", "left").select(
        "town",
        "units_sold",
        F.coalesce("previous_units", F.lit(0)).cast("bigint").alias("previous_units"),
    )
    paired = paired.withColumn("units_sold_delta", F.col("units_sold") - F.col("previous_units"))
    return paired.withColumn("rank", _position(_by_delta()))


def _extreme(ranking: DataFrame, sel: Selection, last: bool) -> DataFrame:
    if not sel.bounded:
        ranking = ranking.where(F.lit(False))
    order = [F.col("rank").desc()] if last else [F.col("rank").asc()]
    return ranking.orderBy(*order).limit(1).select("town", "units_sold", "units_sold_delta")


def biggest_gain(facts: DataFrame, sel: Selection) -> DataFrame:
    return _extreme(town_delta_ranking(facts, sel), sel, last=False)


def biggest_loss(facts: DataFrame, sel: Selection) -> DataFrame:
    return _extreme(town_delta_ranking(facts, sel), sel, last=True)


def biggest_gain_compat(facts: DataFrame, sel: Selection) -> DataFrame:
    return _extreme(town_delta_ranking_compat(facts, sel), sel, last=False)


def biggest_loss_compat(facts: DataFrame, sel: Selection) -> DataFrame:
    return _extreme(town_delta_ranking_compat(facts, sel), sel, last=True)


def recent_transactions(
    facts: DataFrame, sel: Selection, compat: bool = False, limit: int = RECENT_LIMIT
) -> DataFrame:
    """The most recent selected sales by id, newest first, month as a label.

    Ties on id are broken by the rest of the key.  With `compat`, ids are
    compared as decimal text, so '99' sorts before '105'.  The sort is a
    top-k: each task keeps its best `limit` rows and only those are merged.
    """
    id_order = F.col("transaction_id").cast("string") if compat else F.col("transaction_id")
    order = [id_order.desc(), F.asc("month"), F.asc("town"), F.asc("flat_type"), F.asc("storey_range")]
    top = current_rows(facts, sel).orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", _position(order))
    cols = [dates.month_label(F.col("month")).alias("month") if c == "month" else F.col(c) for c in FACT_COLUMNS]
    return ranked.select("rank", *cols)


def market_figures(facts: DataFrame, sel: Selection) -> DataFrame:
    """Per-town figures: units, previous units, change, sales and change ranks.

    `sales_rank` ranks only towns that sold in the selection; `delta_rank`
    ranks every town.  The biggest gain and loss are the first and last
    change ranks, and neither is flagged for the unbounded period.
    """
    counts = period_counts(facts, sel).withColumn(
        "units_sold_delta", F.col("units_sold") - F.col("previous_units")
    )
    sold = F.col("units_sold") > 0
    everything = Window.partitionBy()
    figures = counts.select(
        "town",
        "units_sold",
        "previous_units",
        "units_sold_delta",
        F.when(sold, _position(_by_units(), [sold])).alias("sales_rank"),
        _position(_by_delta()).alias("delta_rank"),
        F.count(F.lit(1)).over(everything).alias("n_towns"),
    )
    bounded = F.lit(sel.bounded)
    return figures.select(
        "town",
        "units_sold",
        "previous_units",
        "units_sold_delta",
        "sales_rank",
        "delta_rank",
        (bounded & (F.col("delta_rank") == 1)).alias("is_biggest_gain"),
        (bounded & (F.col("delta_rank") == F.col("n_towns"))).alias("is_biggest_loss"),
    )


def monthly_units_by_town(facts: DataFrame) -> DataFrame:
    return facts.groupBy("month", "town").agg(F.count(F.lit(1)).alias("units_sold"))


def _period_table(as_of: _dt.date, periods: Sequence[str]) -> Column:
    """A literal array of (period, cutoff, previous lower bound) structs."""
    return F.array(
        *[
            F.struct(
                F.lit(p).alias("period"),
                dates.period_cutoff(as_of, p).alias("cutoff"),
                dates.months_before(as_of, 2 * dates.period_months(p)).alias("lower"),
            )
            for p in periods
        ]
    )


def town_counts_by_period_and_type(facts: DataFrame, as_of: _dt.date) -> DataFrame:
    """Units sold per period label, flat type and town.

    The fact table is aggregated once per (month, flat type, town); each of
    those small rows is then fanned out to the labels whose period contains
    its month and summed again.  Summing one label's rows over chosen flat
    types gives the town counts of that selection.
    """
    as_of = dates.as_date(as_of)
    monthly = facts.groupBy("month", "flat_type", "town").agg(F.count(F.lit(1)).alias("n"))
    labels = _period_table(as_of, list(dates.PERIOD_MONTHS))
    fanned = monthly.select(
        "flat_type",
        "town",
        "n",
        F.explode(F.filter(labels, lambda p: F.col("month") > p["cutoff"])).alias("p"),
    )
    return fanned.groupBy(F.col("p.period").alias("period"), "flat_type", "town").agg(
        F.sum("n").cast("bigint").alias("units_sold")
    )


def period_comparison_all_periods(
    facts: DataFrame, as_of: _dt.date, flat_types: Sequence[str] | None
) -> DataFrame:
    """Town change rankings for every bounded period label in one job."""
    as_of = dates.as_date(as_of)
    periods = dates.BOUNDED_PERIODS
    widest = max(2 * dates.period_months(p) for p in periods)
    rows = filter_flat_types(facts.where(F.col("month") > dates.months_before(as_of, widest)), flat_types)
    monthly = rows.groupBy("month", "town").agg(F.count(F.lit(1)).alias("n"))
    fanned = monthly.select(
        "month",
        "town",
        "n",
        F.explode(F.filter(_period_table(as_of, periods), lambda p: F.col("month") > p["lower"])).alias("p"),
    )
    counts = fanned.groupBy(F.col("p.period").alias("period"), "town").agg(
        F.sum(F.when(F.col("month") > F.col("p.cutoff"), F.col("n")).otherwise(0)).cast("bigint").alias("units_sold"),
        F.sum(F.when(F.col("month") <= F.col("p.cutoff"), F.col("n")).otherwise(0)).cast("bigint").alias("previous_units"),
    )
    counts = counts.withColumn("units_sold_delta", F.col("units_sold") - F.col("previous_units"))
    return counts.withColumn("rank", _position(_by_delta(), [F.col("period")]))


@dataclass
class MarketReport:
    """Every dataset of the dashboard for one selection."""

    figures: DataFrame
    recent: DataFrame
    town_map: DataFrame
    area_map: DataFrame
    counts: DataFrame

    def release(self) -> None:
        """Drop the cached per-town counts once the datasets are written."""
        self.counts.unpersist()


def market_report(
    facts: DataFrame,
    sel: Selection,
    towns: DataFrame,
    planning_areas: DataFrame,
    boundaries: DataFrame,
) -> MarketReport:
    """All dashboard datasets for one selection.

    The fact table is read once per dataset but each read is pruned to the
    selection's months and flat types; per-town counts are small and cached
    so the two map layers reuse them.
    """
    from .regions import region_map_layer

    counts = units_sold_by_town(facts, sel).cache()
    return MarketReport(
        figures=market_figures(facts, sel),
        recent=recent_transactions(facts, sel),
        town_map=region_map_layer(counts, towns, boundaries),
        area_map=region_map_layer(counts, planning_areas, boundaries),
        counts=counts,
    )


def market_sections(
    facts: DataFrame, sel: Selection, towns: DataFrame, planning_areas: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """All dashboard datasets of one selection as one table.

    `section` is figures, recent, towns_map or areas_map; a row has the columns of its
    dataset, and nulls in those that only others have.  `facts` is read once per
    dataset, so pass a stored table, or `rows_compared` of one.
    """
    from .regions import region_map_layer

    counts = units_sold_by_town(facts, sel)
    sections = {
        "figures": market_figures(facts, sel),
        "recent": recent_transactions(facts, sel),
        "towns_map": region_map_layer(counts, towns, boundaries),
        "areas_map": region_map_layer(counts, planning_areas, boundaries),
    }
    named = [df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()]
    together = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    return together.select(*SECTION_COLUMNS)


def rows_compared(facts: DataFrame, sel: Selection) -> DataFrame:
    """The sales that any dataset of a selection looks at: its period and the one before."""
    return filter_flat_types(facts.where(F.col("month") > sel.previous_lower()), sel.flat_types)
