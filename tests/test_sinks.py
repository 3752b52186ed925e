"""Writers and readers: CSV round trip, partition replacement, exports and reports."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.operators import profile as P
from shoplens.operators.clean import clean_events
from shoplens.sources.files import csv_scan, month_extract, write_raw_csv
from shoplens.sources.reports import report_csv_export, report_json_export
from tests.golden import golden_raw


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def tmp():
    return tempfile.mkdtemp(prefix="shoplens-sink-")


def test_csv_round_trip_keeps_blanks_and_nan(spark, tmp):
    raw = golden_raw(spark).union(
        # Made-up rows with blanks around text and an empty brand.
        spark.createDataFrame([(" 2019-12-29 10:00:00 UTC", "view ", 1, 10, " a", "", 1.5, 7, "s9")], golden_raw(spark).schema)
    )
    write_raw_csv(raw, f"{tmp}/csv")
    back = csv_scan(spark, f"{tmp}/csv")
    want = raw.withColumn("brand", F.when(F.col("brand") != "", F.col("brand")))
    assert rows(back) == rows(want)


def test_csv_bad_numbers_become_null(spark, tmp):
    os.makedirs(f"{tmp}/bad")
    with open(f"{tmp}/bad/part.csv", "w") as f:
        f.write("event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n")
        f.write("2020-12-01 00:00:00 UTC,view,abc,1,x,b,notanumber,5,s\n")
    r = csv_scan(spark, f"{tmp}/bad").first()
    assert r["product_id"] is None and r["price"] is None and r["user_id"] == 5 and r["brand"] == "b"


def test_month_extract(spark, tmp):
    write_raw_csv(golden_raw(spark), f"{tmp}/csv")
    assert month_extract(spark, f"{tmp}/csv", f"{tmp}/dec", "2019-12").count() == 9
    empty = month_extract(spark, f"{tmp}/csv", f"{tmp}/none", "2021-05")
    assert empty.count() == 0 and len(empty.columns) == 9


def test_report_files(spark, tmp):
    raw = golden_raw(spark)
    report_csv_export(P.missing_rates(raw), f"{tmp}/mr", 6)
    text = open(glob.glob(f"{tmp}/mr/*.csv")[0], encoding="utf-8").read()
    assert text.startswith("\ufeffcolumn,missing_count,missing_rate")
    assert "0.166667" in text
    report_json_export(P.event_totals(raw), f"{tmp}/js", {"script": "t", "input": "golden"})
    doc = spark.read.json(f"{tmp}/js").first()
    assert set(doc.asDict()) == {"generated_at", "script", "input", "env", "results"}
    assert doc["results"][0]["row_count"] == 12
