"""Properties over generated sheets: totals are preserved, shares add up, scores are monotone."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientela.operators import rfm as R, sales as S
from clientela.operators.filters import filter_stores_hours
from clientela.sources.tables import parse_transactions

from conftest import landed

# Invented sheet lines: a few customers, stores and hours with random amounts.
LINES = st.lists(
    st.tuples(st.sampled_from(["O1", "O2", "O3", "O4"]),
              st.sampled_from(["C1", "C2", "C3", "C4", "C5", None]),
              st.sampled_from(["2015-01-05", "2015-06-30", "2015-12-30", "12/31/2015", "bad"]),
              st.sampled_from(["07:00:00", "8:5:0", "18:30:00", "24:00:00"]),
              st.sampled_from(["Grifos", "Supermercados", " Grifos", None]),
              st.sampled_from(["A", "B", None]),
              st.one_of(st.none(), st.floats(-50, 500, allow_nan=False).map(lambda x: round(x, 2)))),
    min_size=1, max_size=25)

SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(LINES)
def test_sales_totals_are_preserved(spark, lines):
    tx = filter_stores_hours(parse_transactions(landed(spark, lines)))
    with_store = tx.where(F.col("store").isNotNull())
    total = with_store.agg(F.coalesce(F.sum("sales"), F.lit(0))).first()[0]
    by_store = S.sales_by_store(tx).agg(F.sum("sales")).first()[0] or Decimal(0)
    tree = S.sales_hierarchy(tx).where("level = 'category'").agg(F.sum("sales")).first()[0]
    grid = S.sales_density(tx).agg(F.sum("sales")).first()[0] or Decimal(0)
    assert by_store == total and (tree or Decimal(0)) == total and grid == total
    shares = [r.share_pct for r in S.store_sales_share(tx).collect()]
    if shares and all(s is not None for s in shares):
        assert sum(shares) == pytest.approx(100.0, abs=1e-9)


@SETTINGS
@given(LINES)
def test_scores_are_bounded_and_monotone(spark, lines):
    tx = filter_stores_hours(parse_transactions(landed(spark, lines)))
    rows = R.additive_scores(R.rfm_by_rows(tx)).collect()
    for r in rows:
        assert all(1 <= s <= 5 for s in (r.f, r.m))
        assert r.r is None or 1 <= r.r <= 5
    for a in rows:
        for b in rows:
            if a.monetary < b.monetary:
                assert a.m <= b.m
            if a.frequency < b.frequency:
                assert a.f <= b.f
            if a.recency is not None and b.recency is not None and a.recency < b.recency:
                assert a.r >= b.r
