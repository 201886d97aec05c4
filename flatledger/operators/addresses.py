"""Sale addresses and their stored geocoder answers.

An address is the block, one space and the street, exactly as stored.
Addresses are de-duplicated before any lookup so each is geocoded once.
Stored geocoder answers are joined by their query text instead of calling the
service row by row; an address without a usable answer keeps null
coordinates and stays on the pending list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as fjson
from ..functions import text
from ..schema import KEY
from .latest import latest_by

# Relative standard deviation asked of the HyperLogLog++ sketch.  With 1%
# standard error, the 5% bound promised for the estimates is five standard
# deviations away.
APPROX_RSD = 0.01


def transaction_addresses(facts: DataFrame) -> DataFrame:
    return facts.select(*KEY, text.build_address(F.col("block"), F.col("street_name")).alias("address"))


def _addresses(facts: DataFrame) -> DataFrame:
    return transaction_addresses(facts).where(F.col("address").isNotNull())


def distinct_addresses(facts: DataFrame) -> DataFrame:
    return _addresses(facts).select("address").distinct()


def count_addresses(facts: DataFrame) -> DataFrame:
    return _addresses(facts).agg(F.count_distinct("address").alias("n_addresses"))


def approx_count_addresses(facts: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of the distinct address count.

    Each task builds a fixed-size sketch; only sketches are shuffled.  Repeats
    never raise the estimate and the same input gives the same estimate.
    """
    return _addresses(facts).agg(
        F.approx_count_distinct("address", rsd).cast("double").alias("estimated_addresses")
    )


def approx_addresses_by_town(facts: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per-town distinct address estimates; sketches merge map-side, so a
    town with a large share of the sales does not concentrate raw rows."""
    return (
        _addresses(facts)
        .groupBy("town")
        .agg(F.approx_count_distinct("address", rsd).cast("double").alias("estimated_addresses"))
    )


def split_addresses(addresses: DataFrame) -> DataFrame:
    """Add block and street_name by splitting the address text once."""
    block, street = text.split_address(F.col("address"))
    return addresses.select("address", block.alias("block"), street.alias("street_name"))


def address_export(facts: DataFrame) -> DataFrame:
    """Distinct addresses split back into block and street."""
    return split_addresses(distinct_addresses(facts))


def parse_geocode_responses(responses: DataFrame) -> DataFrame:
    """Feature count and first-hit position of every stored answer.

    Exactly repeated rows count once.  A response that is not an object with
    a features list has a null count; an answer with no feature has null
    coordinates.
    """
    distinct = responses.select("query", "fetched_at", "http_status", "response").distinct()
    features = fjson.geocode_features(F.col("response"))
    lat, lon = fjson.first_feature_position(features)
    return distinct.select(
        "query",
        "fetched_at",
        "http_status",
        F.size(features).alias("n"),
        lat.alias("lat"),
        lon.alias("lon"),
    ).select(
        "query",
        "fetched_at",
        "http_status",
        F.when(F.col("n") >= 0, F.col("n")).alias("feature_count"),
        "lat",
        "lon",
    )


def usable_answers(responses: DataFrame) -> DataFrame:
    """The latest usable answer per query: status 200 and at least one feature."""
    parsed = parse_geocode_responses(responses).where(
        (F.col("http_status") == 200) & (F.col("feature_count") >= 1)
    )
    return latest_by(parsed, ["query"], [F.desc("fetched_at")]).select("query", "lat", "lon")


def pending_geocode_queries(facts: DataFrame, responses: DataFrame) -> DataFrame:
    queries = distinct_addresses(facts).select(text.geocode_query(F.col("address")).alias("query"))
    return queries.join(usable_answers(responses).select("query"), "query", "left_anti")


def geocode_addresses(facts: DataFrame, responses: DataFrame) -> DataFrame:
    """Each distinct address with block, street and its stored position."""
    export = address_export(facts).withColumn("query", text.geocode_query(F.col("address")))
    return export.join(usable_answers(responses), "query", "left").select(
        "address", "block", "street_name", "lat", "lon"
    )


def geocode_coverage_by_town(facts: DataFrame, responses: DataFrame) -> DataFrame:
    """Per town: distinct addresses, how many have a usable answer, and the share."""
    pairs = _addresses(facts).select("town", "address").distinct()
    answered = usable_answers(responses).select("query", F.lit(True).alias("usable"))
    flagged = pairs.withColumn("query", text.geocode_query(F.col("address"))).join(answered, "query", "left")
    per_town = flagged.groupBy("town").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count_if(F.coalesce("usable", F.lit(False))).alias("geocoded"),
    )
    return per_town.withColumn("share", F.col("geocoded") / F.col("addresses"))
