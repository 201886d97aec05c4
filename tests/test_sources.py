"""Sources and sinks: the paged API source, CSV export and reading, fact-table layout."""

from __future__ import annotations

import glob
import os

import pytest

from flatledger.operators import addresses
from flatledger.plans import jobs
from flatledger.sources import paged_api
from flatledger.sources.store import write_fact_table
from flatledger.sources.tables import read_fact_table

from .builders import contiguous_feed, fact_row, facts_df, page_body


@pytest.fixture
def served_feed(tmp_dir):
    """A made-up feed of ids 1..350 served as files, one per page offset."""
    for offset, body in contiguous_feed(350).items():
        with open(os.path.join(tmp_dir, f"page-{offset}.json"), "w") as f:
            f.write(body)
    return "file://" + tmp_dir + "/page-{offset}.json"


@pytest.mark.parametrize("start,expected", [(0, 350), (200, 150), (300, 50), (400, 0)])
def test_paged_source_finds_the_end(spark, served_feed, start, expected):
    paged_api.register(spark)
    df = spark.read.format("paged_api").option("url", served_feed).option("start_offset", start).option("partitions", 3).load()
    rows = df.collect()
    assert len(rows) == expected
    assert len({r.record_id for r in rows}) == expected


def test_paged_source_with_end_offset_and_gaps(spark, served_feed, tmp_dir):
    os.remove(os.path.join(tmp_dir, "page-100.json"))
    paged_api.register(spark)
    reader = spark.read.format("paged_api").option("url", served_feed).option("end_offset", 400)
    assert reader.option("missing", "skip").load().count() == 250
    with pytest.raises(Exception):
        reader.option("missing", "error").load().count()


def test_fact_table_layout_and_replacement(spark, tmp_dir):
    import datetime as dt

    rows = [fact_row(transaction_id=i, month=dt.date(2017, 1 + i % 3, 1)) for i in range(1, 31)]
    path = os.path.join(tmp_dir, "facts")
    write_fact_table(facts_df(spark, rows), path)
    months = sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "month=*")))
    assert months == ["month=2017-01-01", "month=2017-02-01", "month=2017-03-01"]
    for f in glob.glob(os.path.join(path, "month=*", "*.parquet")):
        ids = [r.transaction_id for r in spark.read.parquet(f).collect()]
        assert ids == sorted(ids, reverse=True)
    with pytest.raises(Exception):
        write_fact_table(facts_df(spark, rows[:1]), path)
    replacement = os.path.join(tmp_dir, "facts_v2")
    write_fact_table(facts_df(spark, rows[:1]), replacement)
    assert len(glob.glob(os.path.join(replacement, "month=*"))) == 1
    back = read_fact_table(spark, path)
    assert back.dtypes == facts_df(spark, rows).dtypes


def test_ranges_never_return_records_beyond_the_end(spark, served_feed, tmp_dir):
    with open(os.path.join(tmp_dir, "page-100.json"), "w", encoding="utf-8") as f:
        f.write(page_body(100, []))
    paged_api.register(spark)
    reader = spark.read.format("paged_api").option("url", served_feed).option("end_offset", 400)
    assert reader.option("partitions", 1).load().count() == 100
    with pytest.raises(Exception, match="feed ends at 100"):
        reader.option("partitions", 4).load().count()


def test_exported_text_is_exact(spark, tmp_dir):
    streets = ["ELM RD ", "ELM RD", 'THE "OLD" RD', "A, B RD"]
    rows = [fact_row(transaction_id=i, block="7", street_name=s) for i, s in enumerate(streets)]
    path = os.path.join(tmp_dir, "exact")
    jobs.export_addresses(facts_df(spark, rows), path)
    back = spark.read.options(header=True, **jobs.EXACT_CSV).csv(path)
    assert sorted(r["street_name"] for r in back.collect()) == sorted(streets)


def test_address_export_csv(spark, tmp_dir):
    rows = [fact_row(block="BLK 12", street_name="ELM RD"), fact_row(transaction_id=2, block=None)]
    path = os.path.join(tmp_dir, "addresses")
    jobs.export_addresses(facts_df(spark, rows), path)
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["block", "street_name"]
    assert [tuple(r) for r in back.collect()] == [("BLK", "12 ELM RD")]


def test_geocode_lookup(spark):
    facts = facts_df(spark, [fact_row(block="1", street_name="A ST"), fact_row(transaction_id=2, block="2", street_name="B ST")])
    import datetime as dt

    # Made-up geocoder answers: an old and a newer hit, an empty answer and a rate limit.
    answers = spark.createDataFrame(
        [
            ("1 A ST, SINGAPORE", dt.datetime(2026, 1, 1), 200, '{"features":[{"geometry":{"coordinates":[103.1,1.1]}}]}'),
            ("1 A ST, SINGAPORE", dt.datetime(2026, 2, 1), 200, '{"features":[{"geometry":{"coordinates":[103.2,1.2]}}]}'),
            ("1 A ST, SINGAPORE", dt.datetime(2026, 3, 1), 429, '{"message":"Rate limit exceeded"}'),
            ("2 B ST, SINGAPORE", dt.datetime(2026, 1, 1), 200, '{"features":[]}'),
        ],
        "query string, fetched_at timestamp, http_status int, response string",
    )
    got = {r.address: (r.lat, r.lon) for r in addresses.geocode_addresses(facts, answers).collect()}
    assert got == {"1 A ST": (1.2, 103.2), "2 B ST": (None, None)}
    pending = [r.query for r in addresses.pending_geocode_queries(facts, answers).collect()]
    assert pending == ["2 B ST, SINGAPORE"]
    parsed = {(r.http_status, r.feature_count) for r in addresses.parse_geocode_responses(answers).collect()}
    assert parsed == {(200, 1), (429, None), (200, 0)}


def test_geojson_features(spark, tmp_dir):
    import json

    from flatledger.operators import regions
    from flatledger.sources.boundaries import read_geojson_features

    # A made-up two-feature boundary map.
    collection = {
        "type": "FeatureCollection",
        "features": [
            {
                "type": "Feature",
                "properties": {"Name": "kml_1", "Description": "<th>PLN_AREA_N</th> <td>BEDOK</td>"},
                "geometry": {"type": "Polygon", "coordinates": [[[1, 2, 0], [3, 4, 0]]]},
            },
            {
                "type": "Feature",
                "properties": {"Name": "kml_2", "Description": "no table"},
                "geometry": {"type": "MultiPolygon", "coordinates": [[[[5, 6, 0]]]]},
            },
        ],
    }
    path = os.path.join(tmp_dir, "map.geojson")
    with open(path, "w") as f:
        json.dump(collection, f, indent=2)
    features = read_geojson_features(spark, path)
    names = {r.feature_name: r.area_name for r in regions.extract_area_names(features).collect()}
    assert names == {"kml_1": "BEDOK", "kml_2": "no table"}
    polys = {r.feature_name: r.polygons for r in regions.drop_z_coordinates(features).collect()}
    assert polys == {"kml_1": [[[[1.0, 2.0], [3.0, 4.0]]]], "kml_2": [[[[5.0, 6.0]]]]}
