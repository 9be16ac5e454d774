"""Data-quality counts, quarantine split and removal of re-exported lines."""

import datetime as dt

from clientela.operators import quality

from conftest import LANDED_SCHEMA


def _raw(spark):
    # Invented landed rows: copies, blanks, NaN and impossible dates, made up for the test.
    t0 = dt.datetime(2016, 1, 1)
    rows = [
        (1, "f1", 2, t0, "O1", "C1", "2015-12-01", "10:00:00", "Grifos", "A", 1.0),
        (2, "f2", 2, t0 + dt.timedelta(days=1), "O1", "C1", "2015-12-01", "10:00:00", "Grifos", "A", 1.0),
        (3, "f1", 3, t0, "O2", None, " ", "x", None, "A", float("nan")),
        (4, "f1", 4, t0, None, "C2", "2016-01-05", None, "Grifos", None, -3.0),
        (5, "f3", 2, t0 + dt.timedelta(days=2), "O1", "C1", "2015-12-01", "10:00:00", "Grifos", "A", 1.0),
        (6, "f3", 3, t0, "O3", "C3", "2015-02-30", "10:00:00", "Grifos", "A", float("nan")),
        (7, "f3", 4, t0, "O3", "C3", "2015-02-30", "10:00:00", "Grifos", "A", float("nan")),
    ]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_issue_counts(spark):
    got = {r.issue: r.rows for r in quality.validate_transactions(_raw(spark)).collect()}
    assert got == {"customer_missing": 1, "order_missing": 1, "date_missing": 1,
                   "date_invalid": 2, "time_missing": 1, "time_invalid": 1, "store_missing": 1,
                   "sales_missing": 3, "sales_negative": 1, "date_after_as_of": 1,
                   "repeated_line": 3}


def test_quarantine_split(spark):
    clean, bad = quality.split_quarantine(_raw(spark))
    reasons = {r.line_key: r.reasons for r in bad.collect()}
    assert reasons[3] == ["no_customer", "bad_date", "bad_time", "bad_sales"]
    assert reasons[4] == ["bad_time"]
    assert sorted(r.line_key for r in clean.collect()) == [1, 2, 5]


def test_dedupe_keeps_first_landed(spark):
    got = {r.line_key: r.copies for r in quality.dedupe_reexported_lines(_raw(spark)).collect()}
    assert got == {1: 3, 3: 1, 4: 1, 6: 2}
