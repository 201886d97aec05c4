"""Regions: name lists, boundary features and map-ready counts.

Names match exactly (case and spaces count), as the map matches region names
to boundary features by text.  The name lists and the boundary map are small
dimension tables; joins against them are ordinary equi-joins that adaptive
execution turns into broadcast joins once it has measured their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as fjson
from ..functions import text


def distinct_names(names: DataFrame) -> DataFrame:
    return names.select("name").distinct()


def seed_dimensions(towns: DataFrame, planning_areas: DataFrame) -> DataFrame:
    """Both name lists as (dimension, name), one row per distinct name."""
    return (
        distinct_names(towns)
        .select(F.lit("towns").alias("dimension"), "name")
        .unionByName(distinct_names(planning_areas).select(F.lit("planning_areas").alias("dimension"), "name"))
    )


def extract_area_names(boundaries: DataFrame) -> DataFrame:
    return boundaries.select(
        "feature_name", text.extract_area_name(F.col("description")).alias("area_name")
    )


def drop_z_coordinates(boundaries: DataFrame) -> DataFrame:
    return boundaries.select(
        "feature_name",
        "geometry_type",
        fjson.polygons_without_z(F.col("geometry_type"), F.col("coordinates")).alias("polygons"),
    )


def boundary_table(boundaries: DataFrame) -> DataFrame:
    """Every feature with its area's name and its outline as [lon, lat] points."""
    return boundaries.select(
        "feature_name",
        text.extract_area_name(F.col("description")).alias("area_name"),
        "geometry_type",
        fjson.polygons_without_z(F.col("geometry_type"), F.col("coordinates")).alias("polygons"),
    )


def sales_filled(counts: DataFrame, names: DataFrame) -> DataFrame:
    """Every distinct list name with its units sold, 0 where nothing sold.

    `counts` has one row per town (town, units_sold).  Towns missing from the
    list are dropped.
    """
    return distinct_names(names).join(
        counts.withColumnRenamed("town", "name"), "name", "left"
    ).select("name", F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"))


def region_map_layer(counts: DataFrame, names: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Map rows: each list name with its count, the scale maximum and geometry.

    A name with several matching features gets one row per feature; a name
    with none gets one row with null feature columns.  `scale_max` is a scalar
    subquery over the filled counts, computed once.
    """
    filled = sales_filled(counts, names)
    scale_max = filled.agg(F.max("units_sold")).scalar()
    features = boundaries.select(
        text.extract_area_name(F.col("description")).alias("name"),
        "feature_name",
        "geometry_type",
        "coordinates",
    )
    return filled.join(features, "name", "left").select(
        "name",
        "units_sold",
        scale_max.cast("bigint").alias("scale_max"),
        "feature_name",
        "geometry_type",
        "coordinates",
    )


def dimension_coverage(facts: DataFrame, towns: DataFrame, planning_areas: DataFrame) -> DataFrame:
    """Per selling town: units sold and whether each name list holds it."""
    per_town = facts.groupBy("town").agg(F.count(F.lit(1)).alias("units_sold"))
    in_towns = distinct_names(towns).select(F.col("name").alias("town"), F.lit(True).alias("in_towns"))
    in_areas = distinct_names(planning_areas).select(
        F.col("name").alias("town"), F.lit(True).alias("in_planning_areas")
    )
    return (
        per_town.join(in_towns, "town", "left")
        .join(in_areas, "town", "left")
        .select(
            "town",
            "units_sold",
            F.coalesce("in_towns", F.lit(False)).alias("in_towns"),
            F.coalesce("in_planning_areas", F.lit(False)).alias("in_planning_areas"),
        )
    )


def unmatched_boundaries(boundaries: DataFrame, planning_areas: DataFrame) -> DataFrame:
    """Features naming no planning area, and planning areas with no feature."""
    features = extract_area_names(boundaries).select(F.col("area_name").alias("name"), "feature_name")
    areas = distinct_names(planning_areas).withColumn("listed", F.lit(True))
    matched = features.join(areas, "name", "full")
    orphan_features = matched.where(F.col("listed").isNull()).select(
        F.lit("feature_without_area").alias("kind"), "name", "feature_name"
    )
    orphan_areas = matched.where(F.col("feature_name").isNull()).select(
        F.lit("area_without_feature").alias("kind"), "name", F.lit(None).cast("string").alias("feature_name")
    )
    return orphan_features.unionByName(orphan_areas)
