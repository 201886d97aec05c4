"""Landed pages of the paged sales API.

A landed page row is one fetch of one page: its offset, fetch time, HTTP
status and raw body.  A fetch is good when the status is 200 and the body
parses as JSON with an array `result.records`.  Bodies are parsed JVM-side
with `from_json`; heavy bodies are parsed before any shuffle and only the
columns a job needs cross the network.

Record typing is strict: a record that cannot be typed, or that lacks a key
part, fails the job instead of being written half-typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, numbers
from ..functions import json as fjson
from ..schema import FACT_COLUMNS, FEED_TEXT_FIELDS, FLOOR_AREA_TYPE, KEY
from .latest import latest_by

PAGE_SIZE = 100

FETCH_ID = ["page_offset", "fetched_at"]


def parsed_fetches(pages: DataFrame) -> DataFrame:
    """Every fetch with a `good` flag and its records (null unless good)."""
    parsed = pages.select(
        "page_offset",
        "fetched_at",
        "http_status",
        fjson.page_records(F.col("body")).alias("parsed"),
    )
    good = (F.col("http_status") == 200) & F.col("parsed").isNotNull()
    return parsed.select(
        "page_offset",
        "fetched_at",
        "http_status",
        good.alias("good"),
        F.when(good, F.col("parsed")).alias("records"),
    )


def _explode_records(fetches: DataFrame, *keep: str) -> DataFrame:
    rec = F.col("r")
    return fetches.select(*keep, F.explode("records").alias("r")).select(
        *keep,
        rec["_id"].alias("record_id"),
        *[rec[c].alias(c) for c in FEED_TEXT_FIELDS],
    )


def unpack_records(fetches: DataFrame) -> DataFrame:
    """One row per record of the given good fetches, with offset and fetch time."""
    return _explode_records(fetches, "page_offset", "fetched_at")


def unpack_feed_pages(pages: DataFrame) -> DataFrame:
    """One row per record of every good fetch; repeated fetches stay repeated.

    Exact copies of a landed row count once.  Copies share their offset and
    fetch time, so de-duplicating on those two keys collapses them (within
    each task first) while the large bodies are moved but never hashed or
    compared.
    """
    return unpack_records(parsed_fetches(pages.where("http_status = 200").dropDuplicates(FETCH_ID)).where("good"))


def _fetch_summary(pages: DataFrame) -> DataFrame:
    """One light row per distinct fetch.

    Bodies are parsed and dropped before the shuffle, and exact copies of a
    fetch collapse in each task before it (partial aggregation).
    """
    light = parsed_fetches(pages).select(
        "page_offset",
        "fetched_at",
        "http_status",
        "good",
        F.size("records").alias("n_records"),
    )
    return light.groupBy(*FETCH_ID).agg(
        F.max("http_status").alias("http_status"),
        F.max("good").alias("good"),
        F.max(F.when(F.col("good"), F.col("n_records"))).alias("n_records"),
    )


def feed_fetch_failures(pages: DataFrame) -> DataFrame:
    """Failed fetches and whether a later fetch of the same page succeeded.

    The latest good fetch per page is a partial aggregation (one row per
    page), joined back to the failed fetches; neither step gathers all
    fetches of one page in one task.
    """
    fetches = _fetch_summary(pages)
    last_good = (
        fetches.where("good").groupBy("page_offset").agg(F.max("fetched_at").alias("last_good"))
    )
    failed = fetches.where(~F.col("good"))
    return failed.join(last_good, "page_offset", "left").select(
        "page_offset",
        "fetched_at",
        "http_status",
        F.coalesce(F.col("last_good") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
    )


def feed_page_inventory(pages: DataFrame) -> DataFrame:
    """Per page: fetch counts, last good fetch, its record count, end marker."""
    good_time = F.when(F.col("good"), F.col("fetched_at"))
    inv = _fetch_summary(pages).groupBy("page_offset").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("good").alias("good_fetches"),
        F.max(good_time).alias("last_good_fetch"),
        F.max_by("n_records", good_time).cast("bigint").alias("records"),
    )
    return inv.withColumn("is_end", F.coalesce(F.col("records") == 0, F.lit(False)))


def latest_good_fetches(pages: DataFrame) -> DataFrame:
    """The latest good fetch of each page, with its records (copies collapse).

    Bodies are parsed where they are scanned.  Each scan task keeps only its
    newest fetch per page before the shuffle, so a page fetched very many
    times (such as the end of the feed, polled repeatedly) never sends all its
    fetches to one task.
    """
    good = parsed_fetches(pages).where("good")
    return latest_by(good, ["page_offset"], [F.desc("fetched_at")])


def feed_crawl_from_offset(pages: DataFrame, start: int = 0) -> DataFrame:
    """Records met walking pages upward from `start` to the first empty page.

    Each page is represented by its latest good fetch; pages with no good
    fetch are skipped.  The first empty page at or after `start` is a scalar
    subquery, so the walk is a filter, not a loop.
    """
    if start % PAGE_SIZE:
        raise ValueError(f"start must be a multiple of {PAGE_SIZE}, got {start}")
    latest = latest_good_fetches(pages.where(F.col("page_offset") >= start))
    end = latest.where(F.size("records") == 0).agg(F.min("page_offset")).scalar()
    taken = latest.where(end.isNull() | (F.col("page_offset") < end))
    return _explode_records(taken, "page_offset", "fetched_at").select(
        "page_offset", "record_id", "fetched_at"
    )


def _required(col: Column, what: str) -> Column:
    return F.when(col.isNull(), F.raise_error(F.lit(f"feed record lacks {what}"))).otherwise(col)


def type_records(records: DataFrame, *keep: str) -> DataFrame:
    """Type raw feed records into the 12 fact columns, failing on bad input.

    `record_id` becomes transaction_id; `YYYY-MM` becomes the month's first
    day; area, lease year and price are cast; other text stays exact.
    Columns named in `keep` are carried through unchanged.
    """
    month_text = F.col("month")
    month = F.when(
        month_text.isNull(), F.raise_error(F.lit("feed record lacks month"))
    ).when(
        dates.valid_month_text(month_text), dates.month_start(month_text)
    ).otherwise(F.raise_error(F.concat(F.lit("bad feed month: "), month_text)))
    return records.select(
        _required(F.col("record_id"), "_id").alias("transaction_id"),
        month.alias("month"),
        _required(F.col("town"), "town").alias("town"),
        _required(F.col("flat_type"), "flat_type").alias("flat_type"),
        "block",
        "street_name",
        _required(F.col("storey_range"), "storey_range").alias("storey_range"),
        numbers.strict_cast(F.col("floor_area_sqm"), FLOOR_AREA_TYPE.simpleString(), "floor_area_sqm").alias(
            "floor_area_sqm"
        ),
        "flat_model",
        numbers.strict_cast(F.col("lease_commence_date"), "int", "lease_commence_date").alias(
            "lease_commence_date"
        ),
        "remaining_lease",
        numbers.strict_cast(F.col("resale_price"), "double", "resale_price").alias("resale_price"),
        *keep,
    )


def latest_per_record(records: DataFrame, keep_order: bool = False) -> DataFrame:
    """Keep, per record id, the values of its latest fetch (then greatest offset).

    One exchange on the id.  With `keep_order` the winning fetch time and
    offset are kept too.
    """
    carried = ["record_id"] + FEED_TEXT_FIELDS + (FETCH_ID if keep_order else [])
    newest = latest_by(records, ["record_id"], [F.desc("fetched_at"), F.desc("page_offset")])
    return newest.select(*carried)


def normalize_feed_records(pages: DataFrame) -> DataFrame:
    """Typed records of each page's latest good fetch, one row per id."""
    return type_records(latest_per_record(unpack_records(latest_good_fetches(pages))))


def high_water_mark(facts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Highest stored id (0 when empty) and the page offset to resume from."""
    latest = facts.agg(F.coalesce(F.max("transaction_id"), F.lit(0)).cast("bigint").alias("latest_id"))
    return latest.select(
        "latest_id",
        (F.col("latest_id") - F.pmod(F.col("latest_id"), F.lit(page_size))).alias("start_offset"),
    )


def latest_id(facts: DataFrame) -> Column:
    """The high-water mark as a scalar subquery column."""
    return high_water_mark(facts).select("latest_id").scalar()


def new_feed_records(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """Records of the typed feed newer than the fact table's high-water mark."""
    return feed.where(F.col("transaction_id") > latest_id(facts))


def records_to_ingest(
    pages: DataFrame, mark: Column, page_size: int = PAGE_SIZE, keep_order: bool = False
) -> DataFrame:
    """Typed records an incremental load takes above a high-water mark.

    Pages from the mark's page onwards are read, every page is filtered by
    id, and each record takes the values of its latest fetch.  Records without an
    id pass the filter, so that typing them fails the job.
    """
    start = mark - F.pmod(mark, F.lit(page_size))
    fetches = parsed_fetches(pages.where(F.col("page_offset") >= start)).where("good")
    records = unpack_records(fetches).where(F.col("record_id").isNull() | (F.col("record_id") > mark))
    latest = latest_per_record(records, keep_order)
    return type_records(latest, *(FETCH_ID if keep_order else []))


def _last_step_below(x: Column, steps: list[tuple[int, object]]) -> Column:
    """Month of the last step whose first id is below `x`, or null.

    `steps` is sorted by first id.  The lookup is a balanced tree of
    comparisons, so each row makes O(log steps) comparisons in generated code.
    """

    def search(lo: int, hi: int, fallback: Column) -> Column:
        if lo == hi:
            return fallback
        mid = (lo + hi) // 2
        first_id, month = steps[mid]
        return F.when(x > F.lit(first_id), search(mid + 1, hi, F.lit(month))).otherwise(search(lo, mid, fallback))

    return search(0, len(steps), F.lit(None).cast("date"))


def late_feed_records(records: DataFrame) -> DataFrame:
    """Records whose month is older than a month already seen at a smaller id.

    The latest month among smaller ids is the latest month whose first id is
    smaller.  One partial aggregation finds each month's first id; the months
    that raise the running maximum, in first-id order, form a step table with
    at most one row per calendar month.  That bounded table is brought to the
    driver and compiled into a search over literals, so each record finds its
    prior month in a map-only pass: the records are never shuffled or
    windowed, and no task ever gathers a cluster of ids.
    """
    records = records.select("transaction_id", "month")
    firsts = records.groupBy("month").agg(F.min("transaction_id").alias("first_id"))
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    raises = firsts.withColumn("before", F.max("month").over(earlier)).where(
        F.col("before").isNull() | (F.col("month") > F.col("before"))
    )
    steps = [(r["first_id"], r["month"]) for r in raises.orderBy("first_id").collect()]
    prior = _last_step_below(F.col("transaction_id"), steps)
    late = records.select("transaction_id", "month", prior.alias("prior_max_month")).where(
        F.col("month") < F.col("prior_max_month")
    )
    return late.select(
        "transaction_id",
        "month",
        "prior_max_month",
        F.months_between("prior_max_month", "month").cast("int").alias("months_late"),
    )


def _same_values(left: str, right: str) -> Column:
    """All 12 fact columns equal between two aliased sides, nulls equal."""
    out = F.lit(True)
    for c in FACT_COLUMNS:
        out = out & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return out


def reconcile_history_feed(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify every sale id by comparing the fact table with the typed feed.

    Rows of both sides are tagged and grouped on all 12 columns (nulls group
    together), so a row present identically on both sides forms one group
    holding one row of each.  Both groupings run after a single exchange on
    the id, which is a prefix of the first grouping, so no second shuffle is
    needed and no row is ever compared with more than its own group.
    """
    tagged = facts.select(*FACT_COLUMNS, F.lit(1).alias("h"), F.lit(0).alias("f")).unionByName(
        feed.select(*FACT_COLUMNS, F.lit(0).alias("h"), F.lit(1).alias("f"))
    )
    versions = (
        tagged.repartition("transaction_id")
        .groupBy(*FACT_COLUMNS)
        .agg(F.sum("h").alias("h"), F.sum("f").alias("f"))
    )
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("h").cast("bigint").alias("history_rows"),
        F.sum("f").cast("bigint").alias("feed_rows"),
        F.max((F.col("h") == 1) & (F.col("f") == 1)).alias("matched"),
    )
    status = (
        F.when(F.col("feed_rows") == 0, F.lit("history_only"))
        .when(F.col("history_rows") == 0, F.lit("feed_only"))
        .when((F.col("history_rows") == 1) & (F.col("feed_rows") == 1) & F.col("matched"), F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return per_id.select("transaction_id", "history_rows", "feed_rows", status.alias("status"))


def missed_feed_edits(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed records at or below the mark that the fact table lacks or differs on.

    Incremental loads only take ids above the mark, so these edits are never
    picked up.  The fact table has one row per key, so comparing the row with
    the record's key decides between 'absent' and 'changed'.
    """
    old = feed.where(F.col("transaction_id") <= latest_id(facts)).alias("f")
    stored = facts.withColumn("_present", F.lit(True)).alias("h")
    joined = old.join(stored, [F.col(f"f.{k}") == F.col(f"h.{k}") for k in KEY], "left")
    change = F.when(F.col("h._present").isNull(), F.lit("absent")).when(
        ~_same_values("f", "h"), F.lit("changed")
    )
    return joined.select(*[F.col(f"f.{k}").alias(k) for k in KEY], change.alias("change")).where(
        F.col("change").isNotNull()
    )
