"""Jobs on the sf0.01 tables against their DuckDB cross-check SQL."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from clientela import jobs
from clientela.sql import check_queries

TABLES = ["txn_lines", "pos_receipts", "workbook_files", "playbook_offers"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(check_queries()))
def test_job_matches_sql(spark, duck, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    cur = duck.execute(check_queries()[name])
    assert [d[0] for d in cur.description] == df.columns
    want = Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())
    assert got == want
