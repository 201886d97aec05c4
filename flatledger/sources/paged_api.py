"""A Spark data source for the paged sales API.

The API serves pages of up to `page_size` records at offsets `page_size`
apart; the feed ends at the first page with no records.  Instead of walking
the pages one by one, the source splits the offsets from `start_offset` to the
end into contiguous ranges, one input partition each, so executors fetch
ranges in parallel.  `partitions` caps how many ranges are fetched at once,
which bounds the load on the API.

The end offset is given with `end_offset`, or found on the driver by an
exponential probe followed by a binary search for the first empty page, which
costs O(log n) requests.  A page that answers "not found" is skipped when
`missing` is `skip` (for feeds with gaps, where `end_offset` must be given)
and fails the read otherwise.

A single range ends at the first empty page.  With several ranges, an empty page
before the end fails the read: other ranges can't know of it, and would return
records that lie beyond the end of the feed.  `fetch_feed` reads in ranges all the
same: it has empty pages marked, finds the first of all ranges, and drops what lies
beyond it.

As a stream, the source follows an API that grows.  Its position is the number of
records taken, counted from offset 0; a page that was partly filled is fetched again
for the rest.  The end is looked for on the driver and starts from the last known one.

`url` is a template with an `{offset}` placeholder, for example
`https://host/api/datastore_search?resource_id=x&limit=100&offset={offset}`.

When following a feed, `missing` can be `end`: pages beyond the end answer "not found".

Register once per session with `register(spark)`, then
`spark.read.format("paged_api").option("url", ...).load()`.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from ..schema import FEED_TEXT_FIELDS
from ..shipping import ship_package
from .tables import written_once

SOURCE_NAME = "paged_api"

SCHEMA = "page_offset bigint, record_id bigint, " + ", ".join(f"{c} string" for c in FEED_TEXT_FIELDS)


class PageMissing(Exception):
    pass


def fetch_page(url: str, timeout: float = 30.0, retries: int = 3) -> dict:
    """GET one page and decode its JSON; retries rate limits and server errors."""
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return json.loads(resp.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            if err.code == 404:
                raise PageMissing(url) from err
            if err.code not in (429, 500, 502, 503, 504) or attempt == retries:
                raise
        except urllib.error.URLError as err:
            if isinstance(err.reason, FileNotFoundError):
                raise PageMissing(url) from err
            if attempt == retries:
                raise
        except FileNotFoundError as err:
            raise PageMissing(url) from err
        time.sleep(min(2**attempt, 30))
    raise RuntimeError("unreachable")


def page_records(page: dict) -> list:
    records = (page.get("result") or {}).get("records")
    if not isinstance(records, list):
        raise ValueError("page has no result.records list")
    return records


def _text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value)


def _row(offset: int, record: dict) -> tuple:
    return (offset, int(record["_id"]), *[_text(record.get(c)) for c in FEED_TEXT_FIELDS])


class OffsetRange(InputPartition):
    def __init__(self, first: int, stop: int, alone: bool = True):
        self.first = first
        self.stop = stop
        self.alone = alone


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", 100))
        self.start = int(options.get("start_offset", 0))
        if self.start % self.page_size:
            raise ValueError("start_offset must be a multiple of page_size")
        self.end = int(options["end_offset"]) if options.get("end_offset") else None
        self.max_partitions = int(options.get("partitions", 8))
        self.missing = options.get("missing", "error")
        self.mark_ends = options.get("mark_ends", "false") == "true"
        self.timeout = float(options.get("timeout", 30))

    def _get(self, offset: int) -> list | None:
        try:
            return page_records(fetch_page(self.url.format(offset=offset), self.timeout))
        except PageMissing:
            if self.missing == "error":
                raise
            return [] if self.missing == "end" else None

    def _is_empty(self, offset: int) -> bool:
        records = self._get(offset)
        if records is None:
            raise ValueError(f"page {offset} is missing; give end_offset for feeds with gaps")
        return not records

    def _probe_end(self, known: int) -> int:
        """First empty page at or after `known`, by doubling then bisection."""
        step = self.page_size
        last_full = known - step
        probe = known
        while not self._is_empty(probe):
            last_full = probe
            probe = known + step
            step *= 2
        lo, hi = last_full, probe
        while hi - lo > self.page_size:
            mid = lo + ((hi - lo) // (2 * self.page_size)) * self.page_size
            if self._is_empty(mid):
                hi = mid
            else:
                lo = mid
        return hi

    def partitions(self) -> list[OffsetRange]:
        end = self.end if self.end is not None else self._probe_end(self.start)
        return self._ranges(self.start, end) or [OffsetRange(self.start, self.start)]

    def _ranges(self, start: int, end: int) -> list[OffsetRange]:
        pages = max(0, -(-(end - start) // self.page_size))
        parts = min(self.max_partitions, pages)
        per = -(-pages // max(parts, 1))
        ranges = []
        for i in range(parts):
            first = start + i * per * self.page_size
            stop = min(end, first + per * self.page_size)
            if first < stop:
                ranges.append(OffsetRange(first, stop, alone=parts == 1))
        return ranges

    def read(self, partition: OffsetRange) -> Iterator[tuple]:
        for offset in range(partition.first, partition.stop, self.page_size):
            records = self._get(offset)
            if records is None:
                continue
            if not records:
                if self.mark_ends:
                    yield (offset, *[None] * (1 + len(FEED_TEXT_FIELDS)))
                elif not partition.alone:
                    raise ValueError(f"the feed ends at {offset}; give that as end_offset, or read with partitions=1")
                return
            yield from (_row(offset, r) for r in records)


class PagedApiFollower(PagedApiReader, DataSourceStreamReader):
    """Takes the records that the API has gained since the last batch."""

    def __init__(self, options: dict):
        super().__init__(options)
        self.known = self.start

    def initialOffset(self) -> dict:
        return {"records": self.start}

    def latestOffset(self) -> dict:
        end = self._probe_end(self.known)
        if end == self.start:
            return {"records": self.start}
        # The last page may be filled up later, so it is where the next search starts.
        self.known = end - self.page_size
        return {"records": self.known + len(self._get(self.known))}

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        first = start["records"] - start["records"] % self.page_size
        ranges = self._ranges(first, end["records"]) if start["records"] < end["records"] else []
        for r in ranges:
            r.taken, r.until = start["records"], end["records"]
        return ranges

    def read(self, partition: OffsetRange) -> Iterator[tuple]:
        for offset in range(partition.first, partition.stop, self.page_size):
            records = self._get(offset)
            if len(records) < min(self.page_size, partition.until - offset):
                raise ValueError(f"page {offset} has fewer records than before")
            for place, r in enumerate(records, offset):
                if partition.taken <= place < partition.until:
                    yield _row(offset, r)


class PagedApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PagedApiReader:
        return PagedApiReader(dict(self.options))

    def streamReader(self, schema) -> PagedApiFollower:
        return PagedApiFollower(dict(self.options))


def register(spark: SparkSession) -> None:
    ship_package()
    spark.dataSource.register(PagedApiDataSource)


def fetch_feed(spark: SparkSession, url: str, end_offset: int, **options: str) -> DataFrame:
    """The records from the start offset to the first empty page, fetched in parallel ranges.

    `end_offset` bounds the search; how many ranges are fetched at once changes nothing.
    """
    register(spark)
    reader = spark.read.format(SOURCE_NAME).options(url=url, end_offset=str(end_offset), mark_ends="true", **options)
    pages = written_once(spark, reader.load(), "fetched_pages")
    end = pages.where("record_id is null").agg(F.min("page_offset")).scalar()
    return pages.where(F.col("record_id").isNotNull() & (end.isNull() | (F.col("page_offset") < end)))
