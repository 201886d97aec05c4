"""Keyed changes to the fact table: upserts, deletes and manual requests.

Files have no keys, so changes are applied as joins on the full sale key.
An upsert is one full outer join of the base table with the changes, where a
row marked as changed takes the change's values (nulls included); the change
set is evaluated once.  Both sides are hash-partitioned on the key in the
same column order as the bulk load's merge, so the base side's existing
partitioning is reused and only the (smaller) change side is shuffled.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates
from ..schema import FACT_COLUMNS, FLOOR_AREA_TYPE, KEY, VALUE_COLUMNS
from .latest import latest_by

ACTIONS = ("upsert", "delete")


def _merge(base: DataFrame, changes: DataFrame, keep: Column | None = None) -> DataFrame:
    """Full outer join on the key; changed keys take the change's values.

    `changes` carries a `_changed` marker and at most one row per key;
    `keep`, if given, decides which joined rows survive.
    """
    joined = base.select(*FACT_COLUMNS).alias("b").join(changes.alias("c"), KEY, "full")
    if keep is not None:
        joined = joined.where(keep)
    changed = F.col("c._changed").isNotNull()
    values = [F.when(changed, F.col(f"c.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in FACT_COLUMNS if c not in KEY]
    return joined.select(*KEY, *values).select(*FACT_COLUMNS)


def upsert(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows of `base` whose key no change has, plus every change.

    `changes` must hold at most one row per key; a change with an existing
    key replaces that row.  Applying the same changes twice changes nothing.
    """
    return _merge(base, changes.select(*FACT_COLUMNS).withColumn("_changed", F.lit(True)))


def delete(base: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of `base` whose full key is not among `keys`; unknown keys are no-ops."""
    return base.join(keys.select(*KEY).distinct(), KEY, "left_anti").select(*base.columns)


def reject_reason(requests: DataFrame) -> Column:
    """First failing check of a change request, or null for a valid one."""
    missing_key = (
        requests.transaction_id.isNull()
        | requests.month.isNull()
        | requests.town.isNull()
        | requests.flat_type.isNull()
        | requests.storey_range.isNull()
    )
    action_ok = F.coalesce(requests.action.isin(list(ACTIONS)), F.lit(False))
    return (
        F.when(~action_ok, F.lit("bad_action"))
        .when(missing_key, F.lit("missing_key"))
        .when(~dates.valid_month_text(requests.month), F.lit("bad_month"))
    )


def change_request_rejects(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", reject_reason(requests).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def typed_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with their key typed and the new values cast."""
    valid = requests.where(reject_reason(requests).isNull())
    return valid.select(
        "request_id",
        "requested_at",
        "action",
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        dates.month_start(F.col("month")).alias("month"),
        "town",
        "flat_type",
        "block",
        "street_name",
        "storey_range",
        F.col("floor_area_sqm").cast(FLOOR_AREA_TYPE).alias("floor_area_sqm"),
        "flat_model",
        F.col("lease_commence_date").cast("int").alias("lease_commence_date"),
        "remaining_lease",
        F.col("resale_price").cast("double").alias("resale_price"),
    )


def valid_deletes(requests: DataFrame) -> DataFrame:
    return typed_requests(requests).where(F.col("action") == "delete")


def delete_transactions(facts: DataFrame, requests: DataFrame) -> DataFrame:
    return delete(facts, valid_deletes(requests))


def delete_misses(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Valid deletes whose key names no row of the fact table."""
    return valid_deletes(requests).join(facts.select(*KEY), KEY, "left_anti").select(
        "request_id", "transaction_id"
    )


def last_request_per_key(requests: DataFrame) -> DataFrame:
    """The request that acts last on each key (by request time, then id).

    Every valid request for a key is superseded by the last one: an upsert
    sets the row, a delete removes it, whatever came before.  So only the
    last request per key matters.
    """
    carried = ["action"] + [c for c in FACT_COLUMNS if c not in KEY]
    last = latest_by(typed_requests(requests), KEY, [F.desc("requested_at"), F.desc("request_id")])
    return last.select(*KEY, *carried)


def apply_change_requests(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """The fact table after applying valid requests in request order.

    Keys whose last request is a delete disappear; keys whose last request
    is an upsert take its values; other rows are kept as they are.
    """
    return apply_changes(facts, last_request_per_key(requests))


def net_changes(records: DataFrame, requests: DataFrame) -> DataFrame:
    """One change per key, with its `action`: newer feed records, then requests on top of them.

    `records` has at most one row per key.
    """
    last = last_request_per_key(requests)
    untouched = records.select(*FACT_COLUMNS).join(last.select(*KEY), KEY, "left_anti")
    return untouched.withColumn("action", F.lit("upsert")).unionByName(last)


def effects(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes that alter `base`, with their `effect`: added, removed or changed.

    An upsert of a row that is already there with equal values has none, nor has a
    delete of a key that isn't.
    """
    stored = base.select(*KEY, *[F.col(c).alias(f"old_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("known"))
    known, upsert = F.col("known").isNotNull(), F.col("action") == "upsert"
    same = functools.reduce(operator.and_, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in VALUE_COLUMNS])
    effect = F.when(upsert & ~known, "added").when(upsert & ~same, "changed").when(~upsert & known, "removed")
    joined = changes.join(stored, KEY, "left").withColumn("effect", effect)
    return joined.where("effect is not null").select(*FACT_COLUMNS, "action", "effect")


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """`base` after one change per key: upserts set whole rows, deletes remove them."""
    survives = F.col("c._changed").isNull() | (F.col("c.action") == "upsert")
    return _merge(base, changes.withColumn("_changed", F.lit(True)), keep=survives)
