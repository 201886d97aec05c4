"""Sales by their position: counts per mapped area, and features for price models.

Positions are those of the stored geocoder answers.  Sales are counted per address
first, so a lookup or a test against the map runs once per address however many sales
it has.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text
from ..schema import KEY
from ..sources.tables import written_once
from .addresses import geocode_addresses, transaction_addresses

#: The map is cut into so many columns and rows of cells.
GRID = 64
#: Calendar months before a sale that count as the market just before it.
PRIOR_MONTHS = 12
EARTH_RADIUS_M = 6_371_000.0
#: How often the cubes that sales are searched in are halved: from 1 km to about 16 m.
LEVELS = 6


def positions(facts: DataFrame, responses: DataFrame) -> DataFrame:
    """Every distinct address with its stored position: address, lat and lon, both known."""
    located = geocode_addresses(facts, responses).select("address", "lat", "lon")
    return located.where("lat is not null and lon is not null")


def inside_ring(ring: Column, lon: Column, lat: Column) -> Column:
    """Whether a ray from the point crosses the ring's edges an odd number of times.

    The ring may repeat its first point at the end or not.
    """
    edges = F.arrays_zip(ring.alias("a"), F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1)).alias("b"))

    def crossed(edge: Column) -> Column:
        x1, y1, x2, y2 = edge["a"][0], edge["a"][1], edge["b"][0], edge["b"][1]
        spans = (y1 > lat) != (y2 > lat)
        return F.when(spans, lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)).otherwise(False)

    return (F.size(ring) > 0) & (F.size(F.filter(edges, crossed)) % 2 == 1)


def inside_polygon(polygon: Column, lon: Column, lat: Column) -> Column:
    """Inside the first ring and in none of the others, which are holes."""
    holes = F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(0)))
    in_hole = F.exists(holes, lambda ring: inside_ring(ring, lon, lat))
    return (F.size(polygon) > 0) & inside_ring(F.get(polygon, 0), lon, lat) & ~in_hole


def containing_areas(points: DataFrame, areas: DataFrame, grid: int = GRID) -> DataFrame:
    """Distinct pairs of a point (lon, lat) and an area name whose polygons contain it.

    `areas` has name and polygons.  The map's extent is cut into a grid; polygons are
    listed in the cells that their bounding boxes touch, and a point is tested only
    against those of its own cell.
    """
    polygons = areas.select("name", F.explode("polygons").alias("polygon")).where("size(polygon) > 0 and size(polygon[0]) > 0")
    along = lambda i: F.transform(F.get("polygon", 0), lambda p: p[i])
    ends = [f(along(i)).alias(n) for i, n in ((0, "x"), (1, "y")) for f, n in ((F.array_min, n + "0"), (F.array_max, n + "1"))]
    boxes = polygons.select("name", "polygon", *ends)
    extent = boxes.agg(F.min("x0"), F.max("x1"), F.min("y0"), F.max("y1")).first()
    if extent[0] is None:
        return points.select("lon", "lat", F.lit("").alias("name")).limit(0)

    def cell(value: Column, low: float, high: float) -> Column:
        return F.floor((value - F.lit(low)) / F.lit((high - low) / grid or 1.0)).cast("int")

    column, row = (lambda x: cell(x, extent[0], extent[1])), (lambda y: cell(y, extent[2], extent[3]))
    listed = boxes.withColumn("column", F.explode(F.sequence(column(F.col("x0")), column(F.col("x1")))))
    listed = listed.withColumn("row", F.explode(F.sequence(row(F.col("y0")), row(F.col("y1")))))
    on_map = points.where(F.col("lon").between(extent[0], extent[1]) & F.col("lat").between(extent[2], extent[3]))
    placed = on_map.select("lon", "lat", column(F.col("lon")).alias("column"), row(F.col("lat")).alias("row"))
    near = placed.join(listed.select("name", "polygon", "column", "row"), ["column", "row"])
    return near.where(inside_polygon(F.col("polygon"), F.col("lon"), F.col("lat"))).select("lon", "lat", "name").distinct()


def units_by_located_area(facts: DataFrame, responses: DataFrame, areas: DataFrame, names: DataFrame) -> DataFrame:
    """Units sold per listed name, by where the sales' addresses lie on the map.

    `areas` has area_name and polygons.  A sale inside several areas counts in each.
    One more row, without a name, counts the sales that have no position or lie in no
    listed area.
    """
    per_address = transaction_addresses(facts).groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    sold = per_address.join(positions(facts, responses), "address", "left").groupBy("lon", "lat").agg(F.sum("n").alias("n"))
    names = names.select("name").distinct()
    listed = areas.select(F.col("area_name").alias("name"), "polygons").join(names, "name", "left_semi")
    found = containing_areas(sold.where("lon is not null"), listed)
    counted = sold.join(found, ["lon", "lat"], "left")
    per_name = counted.groupBy("name").agg(F.sum("n").alias("n"))
    every = names.union(facts.sparkSession.range(1).select(F.lit(None).cast("string")))
    joined = every.alias("e").join(per_name.alias("p"), F.col("e.name").eqNullSafe(F.col("p.name")), "left")
    return joined.select("e.name", F.coalesce("n", F.lit(0)).cast("bigint").alias("units_sold"))


def _number(column: str, pattern: str, group: int) -> Column:
    """A whole number in text of exactly this form, else null."""
    return F.when(F.col(column).rlike(pattern), F.regexp_extract(column, pattern, group).try_cast("int"))


STOREYS = r"^([0-9]{2}) TO ([0-9]{2})\z"
LEASE = r"^([0-9]{1,2}) years?(?: ([0-9]{1,2}) months?)?\z"


def lease_months() -> Column:
    """Months left of a lease written as `61 years 04 months` or `61 years`, else null."""
    return 12 * _number("remaining_lease", LEASE, 1) + F.coalesce(_number("remaining_lease", LEASE, 2), F.lit(0))


def sale_features(facts: DataFrame, responses: DataFrame) -> DataFrame:
    """Every sale with numeric attributes, its position and the market just before it.

    The market is that of the same town and flat type in the 12 calendar months before
    the sale's, so no row depends on sales of its own or later months.  Each month's
    prices are handed on to the 12 months after it, where the exact median is taken.
    """
    per_sqm = F.when(F.col("floor_area_sqm") > 0, F.col("resale_price") / F.col("floor_area_sqm").cast("double"))
    later = F.explode(F.sequence(F.lit(1), F.lit(PRIOR_MONTHS))).alias("later")
    handed_on = facts.select("town", "flat_type", "month", per_sqm.alias("price_sqm"), later)
    handed_on = handed_on.select("town", "flat_type", F.add_months("month", F.col("later")).alias("month"), "price_sqm")
    prior = handed_on.groupBy("month", "town", "flat_type").agg(
        F.count(F.lit(1)).alias("prior_sales"), F.median("price_sqm").alias("prior_price_sqm")
    )
    address = text.build_address(F.col("block"), F.col("street_name"))
    sales = facts.withColumn("address", address).join(prior, ["month", "town", "flat_type"], "left")
    return sales.join(positions(facts, responses), "address", "left").select(
        *KEY,
        "floor_area_sqm",
        "resale_price",
        _number("storey_range", STOREYS, 1).alias("storey_low"),
        _number("storey_range", STOREYS, 2).alias("storey_high"),
        lease_months().alias("lease_months"),
        "lat",
        "lon",
        F.coalesce("prior_sales", F.lit(0)).cast("bigint").alias("prior_sales"),
        "prior_price_sqm",
    )


def _distance_m(a: str, b: str) -> Column:
    """Great-circle distance between the positions in structs `a` and `b`."""
    lat1, lat2 = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    across = F.radians(F.col(f"{b}.lon") - F.col(f"{a}.lon"))
    half = F.sin((lat2 - lat1) / 2) ** 2 + F.cos(lat1) * F.cos(lat2) * F.sin(across / 2) ** 2
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _on_ball(place: str, unit_m: float) -> dict[str, Column]:
    """A position as a point x, y, z on the surface of the earth, measured in `unit_m`."""
    lat, lon, radius = F.radians(f"{place}.lat"), F.radians(f"{place}.lon"), F.lit(EARTH_RADIUS_M / unit_m)
    return {"x": F.cos(lat) * F.cos(lon) * radius, "y": F.cos(lat) * F.sin(lon) * radius, "z": F.sin(lat) * radius}


def _cube(value: Column, level: Column) -> Column:
    """Which cube of a level a coordinate lies in; each level's cubes are half as wide as the last one's."""
    return F.floor(value * F.pow(F.lit(2.0), level))


def _enough_at(sales: DataFrame, k: int, reach_m: float) -> DataFrame:
    """Adds `level`, the narrowest cube around each sale with `k` comparables in it, or 0."""
    tile = [_cube(v, F.lit(0)).alias(f"{c}0") for c, v in _on_ball("place", reach_m).items()]
    points = [v.alias(c) for c, v in _on_ball("place", reach_m).items()]
    number = (F.year("month") * 12 + F.month("month")).alias("number")
    # All cubes of a tile stay together, so one exchange serves every level.
    found = sales.select("*", *tile, *points, number).repartition("flat_type", "x0", "y0", "z0")
    found = found.withColumn("level", F.lit(0))
    for level in range(1, LEVELS + 1):
        cube = Window.partitionBy("flat_type", "x0", "y0", "z0", *(_cube(F.col(c), F.lit(level)) for c in "xyz")).orderBy("number")
        until = lambda months: F.count(F.lit(1)).over(cube.rangeBetween(Window.unboundedPreceding, -months))
        enough = until(1) - until(PRIOR_MONTHS + 1) >= k
        found = found.withColumn("level", F.when(enough, level).otherwise(F.col("level")))
    return found.select(*sales.columns, "level")


def _nearest(spark: SparkSession, sales: DataFrame, cutoff: _dt.date, k: int, reach_m: float) -> DataFrame:
    """The `k` nearest comparables for each flat type, place (`at`) and month from `cutoff` on.

    `sales` has at most `k` sales of a type, place and month, numbered by `n`.

    The map is cut into cubes of several widths.  The narrowest cube around a place
    that holds `k` comparables says how far away the nearest `k` can be at most, and only
    sales within that distance are ranked.  So the work for a place doesn't grow with
    the number of sales around it.
    """
    asked = _enough_at(sales.select("flat_type", "place", "month", "n"), k, reach_m)
    asked = asked.where((F.col("n") == 1) & (F.col("month") >= F.lit(cutoff))).withColumnRenamed("place", "at").drop("n")
    asked = written_once(spark, asked, "sales_to_compare")
    others = sales.select(
        "flat_type",
        F.col("place").alias("there"),
        F.col("month").alias("comparable_month"),
        F.col("town").alias("comparable_town"),
        F.col("storey_range").alias("comparable_storey_range"),
        F.col("transaction_id").alias("comparable_id"),
        "price_sqm",
        F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"),
    )
    others = others.select("*", *(_cube(v, F.col("level")).alias(c) for c, v in _on_ball("there", reach_m).items()))
    cube = ["flat_type", "level", "x", "y", "z"]
    earlier = (F.col("comparable_month") < F.col("month")) & (F.col("comparable_month") >= F.add_months("month", -PRIOR_MONTHS))
    distance = _distance_m("at", "there")

    own = asked.where("level > 0").select("*", *(_cube(v, F.col("level")).alias(c) for c, v in _on_ball("at", reach_m).items()))
    own = own.join(others, cube).where(earlier).groupBy(*cube, "at", "month")
    farthest = F.get(F.array_sort(F.collect_list(distance)), F.lit(k - 1))
    # A little more, as distances are rounded.
    bounded = own.agg((farthest * (1 + 1e-9) + 1e-6 * reach_m).alias("within_m")).select("flat_type", "at", "month", "within_m")
    rest = asked.where("level = 0").select("flat_type", "at", "month", F.lit(float(reach_m)).alias("within_m"))
    within = F.col("within_m") / reach_m
    level = F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.floor(-F.log2(2 * within)))).cast("int").alias("level")
    around = bounded.unionByName(rest).select("*", level)
    for c, v in _on_ball("at", reach_m).items():
        ends = [_cube(v + sign * (within + 1e-6), F.col("level")) for sign in (-1, 1)]
        around = around.withColumn(c, F.explode(F.sequence(*ends)))
    # Degrees of latitude alone rule out most sales that are too far away.
    band = F.abs(F.radians("at.lat") - F.radians("there.lat")) * EARTH_RADIUS_M <= F.col("within_m") + 1e-6 * reach_m
    near = around.join(others, cube).where(earlier & band & (distance <= F.least("within_m", F.lit(float(reach_m)))))
    order = Window.partitionBy("flat_type", "at", "month").orderBy(
        "distance_m", F.desc("comparable_month"), F.desc("comparable_id"), "comparable_town", "comparable_storey_range"
    )
    near = near.withColumn("distance_m", distance).drop("within_m", "there", *cube[1:])
    return near.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)


def comparable_sales(
    spark: SparkSession, facts: DataFrame, responses: DataFrame, cutoff: _dt.date, k: int = 5, reach_m: float = 1000.0
) -> DataFrame:
    """For every sale from `cutoff` on, the `k` nearest earlier ones of its flat type.

    Comparables are at most `reach_m` away and 1 to 12 calendar months older.  Equal
    distances go by later month, greater id, then town and storeys.  Sales without a
    price, an area or a position take no part.

    Sales of one type, place and month have the same comparables, and of those at one
    place and month only the first `k` can be among them.  So neither a busy block nor
    a busy month multiplies pairs of sales.
    """
    address = text.build_address(F.col("block"), F.col("street_name"))
    recent = F.col("month") >= F.add_months(F.lit(cutoff), -PRIOR_MONTHS)
    usable = facts.where("resale_price > 0 and floor_area_sqm > 0").where(recent).withColumn("address", address)
    located = usable.join(positions(usable, responses), "address").select(
        *KEY,
        F.struct("lat", "lon").alias("place"),
        (F.col("resale_price") / F.col("floor_area_sqm").cast("double")).alias("price_sqm"),
    )
    located = written_once(spark, located, "located_sales")
    first = Window.partitionBy("flat_type", "place", "month").orderBy(F.desc("transaction_id"), "town", "storey_range")
    listed = located.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k)
    taken = _nearest(spark, written_once(spark, listed, "sales_by_place"), cutoff, k, reach_m)
    subjects = located.where(F.col("month") >= F.lit(cutoff)).drop("price_sqm")
    return subjects.join(taken.withColumnRenamed("at", "place"), ["flat_type", "place", "month"]).select(
        *KEY, "rank", "comparable_month", "comparable_town", "comparable_storey_range", "comparable_id", "distance_m", "price_sqm"
    )
