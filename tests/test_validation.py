"""What counts as a valid month or number, and what fails a load.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flatledger.functions import dates, numbers
from flatledger.operators import facts as fact_views
from flatledger.operators import feed

from .builders import fact_row, facts_df, page_body, record


def judged(spark, check, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(check(F.col("t"))).collect()]


def test_a_trailing_line_break_is_not_valid(spark):
    assert judged(spark, dates.valid_month_text, ["2019-05", "2019-05\n"]) == [True, False]
    assert judged(spark, dates.valid_month_or_day_text, ["2019-05-01", "2019-05-01\n"]) == [True, False]
    assert judged(spark, numbers.valid_floor_area, ["67", " 67.5 ", "67\n"]) == [True, True, False]
    assert judged(spark, numbers.valid_lease_year, ["1984", "1984\n"]) == [True, False]


def test_numbers_too_large_for_their_column_are_not_valid(spark):
    assert judged(spark, numbers.valid_floor_area, ["99999999.99", "999999999", None]) == [True, False, True]
    assert judged(spark, numbers.valid_lease_year, ["2147483647", "2147483648"]) == [True, False]
    assert judged(spark, numbers.valid_price, ["1" + "0" * 300, "1" + "0" * 400]) == [True, False]


@pytest.mark.parametrize("price", [0.00012345678912345, 354000.0, 1.5e12, 1e-9])
def test_price_text_reads_back_equal(spark, price):
    row = fact_views.stringify_transactions(facts_df(spark, [fact_row(resale_price=price)])).first()
    assert float(row["resale_price"]) == price


def test_a_record_without_an_id_fails_the_ingest(spark):
    body = page_body(0, [record(1), record(2) | {"_id": None}])
    pages = spark.createDataFrame(
        [(0, dt.datetime(2024, 1, 1), 200, body)], "page_offset long, fetched_at timestamp, http_status int, body string"
    )
    with pytest.raises(Exception, match="lacks _id"):
        feed.records_to_ingest(pages, F.lit(0)).collect()
