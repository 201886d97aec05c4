"""Loading CSV exports: texts survive exactly, and later records replace earlier ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from flatledger.plans import jobs
from flatledger.schema import FACT_COLUMNS
from flatledger.sources.history_csv import EXACT_CSV, read_exports
from flatledger.sources.tables import read_fact_table

# Made up to be awkward in CSV files.
TEXTS = [None, "", ' " ', "a,b", "x\ny", "\n", "\r\n", "end\r", '"', '""', 'q"r\n"s,', "é z", '\n\n"\n', " in", "out ", "\\", '\\"', "#", "long\n" * 40]

TEXT_SCHEMA = "transaction_id long, " + ", ".join(f"{c} string" for c in FACT_COLUMNS[1:])


def export(spark, rows, root, time="2020-01-01 00%3A00%3A00", name="a%2Fb.csv", columns=FACT_COLUMNS):
    folder = os.path.join(root, f"exported_at={time}", f"source_file={name}")
    spark.createDataFrame(rows, TEXT_SCHEMA).select(*columns).coalesce(1).write.options(header=True, **EXACT_CSV).csv(folder)


@pytest.mark.parametrize("split", ["128m", "300", "11"])
def test_texts_survive_however_files_are_split(spark, tmp_dir, split):
    rows = [(i, *[TEXTS[(i * 7 + j * 3 + i // 5) % len(TEXTS)] for j in range(11)]) for i in range(100)]
    export(spark, rows, tmp_dir)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = read_exports(spark, tmp_dir).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r)[:12] for r in got] == rows
    assert [r["line_no"] for r in got] == list(range(1, 101))
    assert {r["source_file"] for r in got} == {"a/b.csv"}


def test_carriage_returns_and_column_order(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "exported_at=2021-01-01 00%3A00%3A00", "source_file=hand.csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w", newline="") as f:
        f.write('town,extra,month,transaction_id\r\n"ASH, WELL",1,2019-01,7\r\nOAK,,2019-02,x\r\n')
    got = read_exports(spark, tmp_dir).orderBy("line_no").collect()
    assert [(r["transaction_id"], r["month"], r["town"], r["block"]) for r in got] == [
        (7, "2019-01", "ASH, WELL", None),
        (None, "2019-02", "OAK", None),
    ]


def sale(i, price, month="2019-01", block="1"):
    return (i, month, "LARKMOOR", "EXECUTIVE", block, "TANNERY WALK", "01 TO 03", "44", None, None, "", price)


def test_later_records_replace_whole_rows(spark, tmp_dir):
    source = os.path.join(tmp_dir, "exports")
    export(spark, [sale(1, "100"), sale(2, "200"), sale(1, "110", block=None)], source)
    export(spark, [sale(2, "210"), sale(3, "3k"), sale(4, "400", month="2019-13")], source, time="2020-02-01 00%3A00%3A00", name="b.csv")
    export(spark, [sale(2, "190"), sale(5, "500")], source, name="z.csv", columns=FACT_COLUMNS[::-1])
    facts, quarantine = os.path.join(tmp_dir, "facts"), os.path.join(tmp_dir, "quarantine")
    jobs.load_exports(spark, source, facts, quarantine)
    rows = {r["transaction_id"]: r for r in read_fact_table(spark, facts).collect()}
    assert {i: r["resale_price"] for i, r in rows.items()} == {1: 110.0, 2: 210.0, 5: 500.0}
    assert rows[1]["block"] is None and rows[1]["remaining_lease"] == ""
    bad = spark.read.parquet(quarantine).orderBy("line_no")
    assert [tuple(r) for r in bad.select("source_file", "line_no", "reason").collect()] == [
        ("b.csv", 2, "bad_price"),
        ("b.csv", 3, "bad_month"),
    ]
