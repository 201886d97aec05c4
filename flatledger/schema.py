"""Schemas and key definitions shared by every job.

The fact table holds one row per sale.  A sale is identified by its full key
(month, town, flat type, storey range, id): the same id under another month,
town, type or storey range is a different row.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the sale key, in the order used for grouping, joining and
# partitioning so that exchanges on the key can be reused between operators.
KEY = ["month", "town", "flat_type", "storey_range", "transaction_id"]

# The twelve fact columns in table order.
FACT_COLUMNS = [
    "transaction_id",
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "floor_area_sqm",
    "flat_model",
    "lease_commence_date",
    "remaining_lease",
    "resale_price",
]

# Non-key value columns.
VALUE_COLUMNS = [c for c in FACT_COLUMNS if c not in KEY]

FLOOR_AREA_TYPE = T.DecimalType(10, 2)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("month", T.DateType(), False),
        T.StructField("town", T.StringType(), False),
        T.StructField("flat_type", T.StringType(), False),
        T.StructField("block", T.StringType(), True),
        T.StructField("street_name", T.StringType(), True),
        T.StructField("storey_range", T.StringType(), False),
        T.StructField("floor_area_sqm", FLOOR_AREA_TYPE, True),
        T.StructField("flat_model", T.StringType(), True),
        T.StructField("lease_commence_date", T.IntegerType(), True),
        T.StructField("remaining_lease", T.StringType(), True),
        T.StructField("resale_price", T.DoubleType(), True),
    ]
)

# Raw text columns of a historical CSV export, as read with its header.
HISTORY_TEXT_COLUMNS = [c for c in FACT_COLUMNS if c != "transaction_id"]

# Fields of one record of the paged sales API.  Every fact field arrives as a
# JSON string; `_id` is a number.  Unknown fields are ignored by the schema.
FEED_TEXT_FIELDS = [c for c in FACT_COLUMNS if c != "transaction_id"]

FEED_RECORD_SCHEMA = T.StructType(
    [T.StructField("_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in FEED_TEXT_FIELDS]
)

FEED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            "result",
            T.StructType(
                [
                    T.StructField("records", T.ArrayType(FEED_RECORD_SCHEMA), True),
                    T.StructField(
                        "_links",
                        T.StructType([T.StructField("next", T.StringType(), True)]),
                        True,
                    ),
                ]
            ),
            True,
        )
    ]
)

# A forward-geocoder answer: a feature collection whose features carry a
# point geometry with coordinates [lon, lat].
GEOCODE_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField(
                                        "coordinates", T.ArrayType(T.DoubleType()), True
                                    )
                                ]
                            ),
                            True,
                        )
                    ]
                )
            ),
            True,
        )
    ]
)

POINT = T.ArrayType(T.DoubleType())
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
MULTIPOLYGON = T.ArrayType(POLYGON)

# One GeoJSON feature of a boundary map, with its coordinates kept as raw JSON
# because polygons and multipolygons nest to different depths.
GEOJSON_COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType(), True),
                        T.StructField(
                            "properties",
                            T.StructType(
                                [
                                    T.StructField("Name", T.StringType(), True),
                                    T.StructField("Description", T.StringType(), True),
                                ]
                            ),
                            True,
                        ),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType(), True),
                                    T.StructField("coordinates", T.StringType(), True),
                                ]
                            ),
                            True,
                        ),
                    ]
                )
            ),
            True,
        )
    ]
)
