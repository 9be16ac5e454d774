"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from clientela.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "clientela-tests", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clientela-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


LANDED_SCHEMA = ("line_key long, source_file string, sheet_row int, loaded_at timestamp, "
                 "order_id string, customer_id string, order_date string, txn_time string, "
                 "store string, category string, sales double")

#: The 13-line sample sheet (invented sales of two fuel stations and supermarkets).
GOLDEN_LINES = [
    ("O01", "C01", "2015-12-30", "07:10:00", "Grifos", "Combustible", 300.0),
    ("O02", "C01", "2015-12-20", "08:00:00", "Grifos", "Snacks", 200.0),
    ("O03", "C01", "2015-11-15", "18:30:00", "Supermercados", "Abarrotes", 400.0),
    ("O04", "C01", "2015-10-01", "07:45:00", "Grifos", "Combustible", 100.0),
    ("O05", "C02", "2015-12-21", "08:15:00", "Supermercados", "Abarrotes", 250.0),
    ("O06", "C02", "2015-09-10", "19:00:00", "Supermercados", "Snacks", 150.0),
    ("O07", "C02", "2015-08-01", "12:00:00", "Grifos", "Combustible", 200.0),
    ("O08", "C03", "2015-12-01", "18:05:00", "Supermercados", "Abarrotes", 120.0),
    ("O08", "C03", "2015-12-01", "18:05:00", "Supermercados", "Snacks", 30.0),
    ("O09", "C03", "2015-06-01", "23:59:59", "Grifos", "Combustible", 150.0),
    ("O10", "C04", "2015-10-02", "00:00:00", "Grifos", "Snacks", 60.0),
    ("O11", "C04", "2015-03-01", "12:30:00", "Grifos", "Combustible", 20.0),
    ("O12", "C05", "2015-01-05", "19:20:00", "Supermercados", "Snacks", 20.0),
]


def landed(spark, lines):
    """Landed sheet rows built from (order, customer, date, time, store, category, sales)."""
    loaded = dt.datetime(2016, 1, 1, 3, 0, 0)
    rows = [(i + 1, "exports/test/sheet.xlsx", i + 2, loaded, *line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


@pytest.fixture(scope="session")
def golden_raw(spark):
    return landed(spark, GOLDEN_LINES)


@pytest.fixture(scope="session")
def golden_tx(golden_raw):
    from clientela.sources.tables import parse_transactions
    return parse_transactions(golden_raw)
