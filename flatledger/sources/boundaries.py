"""Reading boundary maps from GeoJSON feature-collection files.

Each file is one JSON document, so a file is read by one task; scale comes
from many files.  Features are exploded into one row each, in the shape of a
landed boundary table: a feature name, the HTML description and the geometry
with its coordinates kept as raw JSON text, since polygons and multipolygons
nest to different depths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import GEOJSON_COLLECTION_SCHEMA


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    collections = spark.read.schema(GEOJSON_COLLECTION_SCHEMA).option("multiLine", True).json(path)
    features = collections.select(F.explode("features").alias("f"))
    return features.select(
        F.coalesce(F.col("f.properties.Name"), F.col("f.id")).alias("feature_name"),
        F.col("f.properties.Description").alias("description"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
    )
