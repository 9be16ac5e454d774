"""Parsing of date, time and amount text of landed rows."""

import datetime as dt

from pyspark.sql import functions as F

from clientela.functions.dates import as_of_literal, days_since, hour_label
from clientela.functions.parsing import hour_from_text, order_ts_from_text, sales_amount


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_order_dates(spark):
    values = ["2015-03-01", "03/01/2015", " 3/1/2015 ", "2015-12-31 23:59:59", "2015-02-30",
              "31/12/2015", "n/d", "", "  ", None, "2015-3-1", "2015/00/10",
              "2015-12-31T10:00:00", "2015-12-31 24:00:00", "2016-02-29", "\t2015-01-01\n"]
    got = _one(spark, order_ts_from_text, values)
    assert got == [dt.datetime(2015, 3, 1), dt.datetime(2015, 3, 1), dt.datetime(2015, 3, 1),
                   dt.datetime(2015, 12, 31, 23, 59, 59), None, None, None, None, None, None,
                   None, None, None, None, dt.datetime(2016, 2, 29), dt.datetime(2015, 1, 1)]


def test_hours(spark):
    values = ["09:05:00", "9:5:0", "14:30", "07:10:00.5", "24:00:00", "25:10:00", "12:61:00",
              "x", "7 am", None, " 9:05:00", "23:59:59", "00:00:00", "009:00:00"]
    assert _one(spark, hour_from_text, values) == [9, 9, None, None, None, None, None, None,
                                                   None, None, None, 23, 0, None]


def test_sales_amounts(spark):
    got = _one(spark, sales_amount, [1.5, float("nan"), None, -2.25, 1e12], "double")
    assert [None if g is None else float(g) for g in got] == [1.5, None, None, -2.25, 1e12]


def test_recency_is_floored(spark):
    df = spark.createDataFrame([("2015-12-30 18:00:00",), ("2015-12-31 06:00:00",),
                                ("2015-12-31 00:00:00",), ("2015-12-29 23:59:59",)], "t string")
    got = df.select(days_since(F.col("t").cast("timestamp_ntz"),
                               as_of_literal(dt.datetime(2015, 12, 31)))).collect()
    assert [r[0] for r in got] == [0, -1, 0, 1]


def test_hour_label(spark):
    assert _one(spark, hour_label, [7, 18, 0], "int") == ["7:00", "18:00", "0:00"]
