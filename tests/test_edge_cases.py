"""Dirty and degenerate inputs: nulls, ties, single customers, empty selections."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clientela.operators import rfm as R, sales as S
from clientela.operators.filters import filter_stores, filter_stores_hours
from clientela.sources.tables import parse_transactions

from conftest import landed


def _tx(spark, lines):
    """Typed rows from invented sheet lines (made up for each test)."""
    return parse_transactions(landed(spark, lines))


def test_null_keys_are_dropped_per_table(spark):
    tx = filter_stores_hours(_tx(spark, [
        ("O1", None, "2015-12-01", "10:00:00", "Grifos", "A", 10.0),
        ("O2", "C1", "2015-12-01", "10:00:00", None, "A", 5.0),
        ("O3", "C1", "2015-12-01", "11:00:00", "Grifos", "A", None),
        ("O4", "C2", "2015-12-01", "14:30", "Grifos", "A", 7.0),
    ]))
    rfm = {r.customer_id: (r.frequency, float(r.monetary)) for r in R.rfm_by_rows(tx).collect()}
    assert rfm == {"C1": (2, 5.0)}
    stores = {r.store: float(r.sales) for r in S.sales_by_store(tx).collect()}
    assert stores == {"Grifos": 10.0}
    share = S.store_sales_share(tx).first()
    assert share.share_pct == pytest.approx(100.0)


def test_customer_without_valid_date(spark):
    tx = _tx(spark, [("O1", "C1", "n/d", "10:00:00", "Grifos", "A", 10.0),
                     ("O2", "C2", "2015-12-01", "10:00:00", "Grifos", "A", 5.0),
                     ("O3", "C3", "2015-11-01", "10:00:00", "Grifos", "A", 8.0)])
    scored = {r.customer_id: r for r in R.additive_scores(R.rfm_by_rows(tx)).collect()}
    assert scored["C1"].recency is None and scored["C1"].r is None
    assert scored["C1"].rfm_score is None and scored["C1"].f is not None


def test_equal_values_share_a_score(spark):
    lines = [(f"O{i}", f"C{i}", "2015-12-01", "10:00:00", "Grifos", "A", 10.0) for i in range(6)]
    scored = R.additive_scores(R.rfm_by_rows(_tx(spark, lines))).collect()
    assert {(r.r, r.f, r.m) for r in scored} == {(5, 1, 1)}


def test_single_customer(spark):
    tx = _tx(spark, [("O1", "C1", "2015-12-01", "10:00:00", "Grifos", "A", 10.0)])
    row = R.additive_scores(R.rfm_by_rows(tx)).first()
    assert (row.r, row.f, row.m) == (5, 1, 1)
    with pytest.raises(R.DuplicateEdgesError):
        R.code_scores(R.rfm_by_orders(tx)).collect()


def test_repeated_code_edges_fail(spark):
    lines = [(f"O{i}", f"C{i}", "2015-12-01", "10:00:00", "Grifos", "A", float(i)) for i in range(6)]
    with pytest.raises(R.DuplicateEdgesError):
        R.code_scores(R.rfm_by_orders(_tx(spark, lines))).collect()
    collapsed = R.code_scores(R.rfm_by_orders(_tx(spark, lines)), on_duplicate_edges="collapse")
    assert {r.r for r in collapsed.collect()} == {5}


def test_rank_quintiles_of_seven_equal_frequencies(spark):
    rows = [(f"C{i}", 1) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "customer_id string, frequency long")
    ranked = R.frequency_rank(df).withColumn("f", R.rank_bucket(F.col("rank"), F.lit(7)))
    got = [r.f for r in ranked.orderBy("customer_id").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_rank_order_is_string_order(spark):
    df = spark.createDataFrame([("C10", 1), ("C9", 1), ("C2", 0)], "customer_id string, frequency long")
    ranks = {r.customer_id: r["rank"] for r in R.frequency_rank(df).collect()}
    assert ranks == {"C2": 1, "C10": 2, "C9": 3}


def test_store_selection(spark):
    tx = _tx(spark, [("O1", "C1", "2015-12-01", "10:00:00", "Grifos", "A", 1.0),
                     ("O2", "C1", "2015-12-01", "10:00:00", None, "A", 2.0),
                     ("O3", "C1", "2015-12-01", "10:00:00", " Grifos", "A", 3.0)])
    assert filter_stores(tx, None).count() == 3
    assert filter_stores(tx, []).count() == 0
    assert filter_stores(tx, ["Grifos"]).count() == 1
    assert filter_stores(tx, ["Grifos", None]).count() == 2
    empty = S.sales_by_store(filter_stores(tx, []))
    assert empty.count() == 0 and empty.columns == ["store", "sales"]


def test_later_orders_give_negative_recency(spark):
    tx = _tx(spark, [("O1", "C1", "2015-12-31 06:00:00", "10:00:00", "Grifos", "A", 1.0),
                     ("O2", "C2", "2015-12-30", "10:00:00", "Grifos", "A", 1.0)])
    got = {r.customer_id: r.recency for r in R.rfm_by_rows(tx, dt.datetime(2015, 12, 31)).collect()}
    assert got == {"C1": -1, "C2": 1}


def test_store_labels_differing_only_in_case(spark):
    tx = filter_stores_hours(_tx(spark, [
        ("O1", "C1", "2015-12-01", "10:00:00", "Grifos", "A", 1.0),
        ("O2", "C1", "2015-12-01", "11:00:00", "GRIFOS", "A", 2.0),
        ("O3", "C2", "2015-12-01", "11:00:00", "grifos", "A", 4.0),
    ]))
    wide = S.hour_store_matrix(tx)
    assert wide.columns == ["hour", "GRIFOS", "Grifos", "grifos"]
    rows = [tuple(float(v) if v is not None else None for v in r) for r in wide.collect()]
    assert rows == [(10.0, 0.0, 1.0, 0.0), (11.0, 2.0, 0.0, 4.0)]
    assert S.sales_by_store(tx).count() == 3
    grid = S.hour_store_grid(tx)
    assert grid.count() == 6 and float(grid.agg(F.sum("sales")).first()[0]) == 7.0
