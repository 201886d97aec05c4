"""JSON expressions for API pages, geocoder answers and boundary coordinates.

Everything is parsed JVM-side with `from_json`; a body that does not parse, or
that lacks the expected shape, yields nulls instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import (
    FEED_PAGE_SCHEMA,
    GEOCODE_RESPONSE_SCHEMA,
    MULTIPOLYGON,
    POLYGON,
)


def page_records(body: Column) -> Column:
    """`result.records` of an API page body, or null when it is not an array."""
    return F.from_json(body, FEED_PAGE_SCHEMA)["result"]["records"]


def geocode_features(response: Column) -> Column:
    """The features list of a geocoder answer, or null when absent or unparsable."""
    return F.from_json(response, GEOCODE_RESPONSE_SCHEMA)["features"]


def first_feature_position(features: Column) -> tuple[Column, Column]:
    """(lat, lon) of the first feature; coordinates are ordered [lon, lat]."""
    coords = F.get(features, 0)["geometry"]["coordinates"]
    return F.get(coords, 1), F.get(coords, 0)


def _xy(point: Column) -> Column:
    return F.slice(point, 1, 2)


def _strip_polygon(polygon: Column) -> Column:
    return F.transform(polygon, lambda ring: F.transform(ring, _xy))


def polygons_without_z(geometry_type: Column, coordinates: Column) -> Column:
    """Coordinates as a list of polygons with every point cut to [lon, lat].

    A Polygon is a list of rings and becomes a one-element list; a
    MultiPolygon is already a list of polygons.  Point order is kept.
    """
    as_polygon = F.from_json(coordinates, POLYGON)
    as_multi = F.from_json(coordinates, MULTIPOLYGON)
    return F.when(geometry_type == "Polygon", F.array(_strip_polygon(as_polygon))).when(
        geometry_type == "MultiPolygon", F.transform(as_multi, _strip_polygon)
    )
