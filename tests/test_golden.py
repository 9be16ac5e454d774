"""The 13-line sample sheet: every model and table against hand-checked values."""

import pytest
from pyspark.sql import functions as F

from clientela.operators import  rfm as R, sales as S, stores as ST
from clientela.operators.filters import filter_stores_hours, list_stores
from clientela.plans import reports


@pytest.fixture(scope="module")
def additive(golden_tx):
    return reports.additive_customers(filter_stores_hours(golden_tx)).persist()


@pytest.fixture(scope="module")
def code(golden_tx):
    return reports.code_customers(golden_tx).persist()


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_additive_model(additive):
    got = {r.customer_id: (r.recency, r.frequency, float(r.monetary), r.r, r.f, r.m, r.rfm_score)
           for r in additive.collect()}
    assert got == {
        "C01": (1, 4, 1000.0, 5, 5, 5, 15),
        "C02": (10, 3, 600.0, 4, 3, 4, 11),
        "C03": (30, 3, 300.0, 3, 3, 3, 9),
        "C04": (90, 2, 80.0, 2, 2, 2, 6),
        "C05": (360, 1, 20.0, 1, 1, 1, 3),
    }


def test_quintile_edges(golden_tx):
    metrics = R.rfm_by_rows(filter_stores_hours(golden_tx))
    edges = {(r.metric, r.p): r.edge for r in R.quintile_edges(metrics).collect()}
    expected = {"recency": [8.2, 22, 54, 144], "frequency": [1.8, 2.6, 3, 3.2],
                "monetary": [68, 212, 420, 680]}
    for metric, values in expected.items():
        for p, v in zip((0.2, 0.4, 0.6, 0.8), values):
            assert edges[(metric, p)] == pytest.approx(v)


def test_code_model(code):
    got = {r.customer_id: (r.frequency, r.rfm_code, r.segment) for r in code.collect()}
    assert got == {"C01": (4, "555", "Champions"), "C02": (3, "444", "Leales"),
                   "C03": (2, "323", "Potenciales"), "C04": (2, "232", "Potenciales"),
                   "C05": (1, "111", "En riesgo")}
    recs = {r.segment: r.recommendation for r in code.collect()}
    assert recs["Leales"].startswith("Recompensar su fidelidad")


def test_segment_tables(code):
    sizes = _rows(ST.segment_mean_monetary(code), "segment", "customers", "mean_monetary")
    assert sizes == [("Champions", 1, 1000.0), ("En riesgo", 1, 20.0), ("Leales", 1, 600.0),
                     ("Potenciales", 2, 190.0)]
    ranked = [(r.rank, r.segment) for r in ST.ranked_segments(code).orderBy("rank").collect()]
    assert ranked[0] == (1, "Potenciales")


def test_store_tables(golden_tx, additive):
    tx = filter_stores_hours(golden_tx)
    share = {r.store: (float(r.sales), r.share_pct) for r in S.store_sales_share(tx).collect()}
    assert share["Grifos"][0] == 1030 and share["Grifos"][1] == pytest.approx(51.5)
    assert share["Supermercados"][1] == pytest.approx(48.5)
    by_rows = {r.store: r.mean_score for r in ST.store_score_by_rows(tx, additive).collect()}
    assert by_rows["Grifos"] == pytest.approx(11.0)
    assert by_rows["Supermercados"] == pytest.approx(9.666667, rel=1e-6)
    by_cust = {r.store: r.mean_score for r in ST.store_score_by_customers(tx, additive).collect()}
    assert by_cust == {"Grifos": pytest.approx(10.25), "Supermercados": pytest.approx(9.5)}
    cmap = {r.store: (r.monetary_sum, r.estimated_margin, float(r.sales))
            for r in ST.competitive_map(tx, additive).collect()}
    assert cmap["Grifos"] == (pytest.approx(4060), pytest.approx(1218), 1030)
    assert cmap["Supermercados"] == (pytest.approx(2820), pytest.approx(846), 970)


def test_hour_tables(golden_tx):
    tx = filter_stores_hours(golden_tx)
    peaks = [r.hour_label for r in S.peak_hours(tx).orderBy("rank").collect()]
    valleys = [r.hour_label for r in S.valley_hours(tx).orderBy("rank").collect()]
    assert peaks == ["18:00", "8:00", "7:00"]
    assert valleys == ["0:00", "23:00", "19:00"]
    matrix = S.hour_store_matrix(tx).collect()
    assert [(r.hour, float(r.Grifos), float(r.Supermercados)) for r in matrix] == [
        (0, 60, 0), (7, 400, 0), (8, 200, 250), (12, 220, 0), (18, 0, 550), (19, 0, 170),
        (23, 150, 0)]
    density = S.sales_density(tx)
    assert density.count() == 24 * 2
    assert float(density.agg(F.sum("sales")).first()[0]) == 2000


def test_hierarchy(golden_tx):
    tree = _rows(S.sales_hierarchy(filter_stores_hours(golden_tx)), "level", "store", "category",
                 "sales")
    assert [(a, b, c, float(d)) for a, b, c, d in tree] == [
        ("category", "Grifos", "Combustible", 770), ("category", "Grifos", "Snacks", 260),
        ("category", "Supermercados", "Abarrotes", 770),
        ("category", "Supermercados", "Snacks", 200),
        ("store", "Grifos", None, 1030), ("store", "Supermercados", None, 970)]


def test_segment_matrix(golden_tx, code):
    wide = {r.store: [float(r[s]) for s in ("Champions", "Leales", "Potenciales", "En riesgo")]
            for r in ST.segment_sales_matrix(golden_tx, code, "store").collect()}
    assert wide == {"Grifos": [600, 200, 230, 0], "Supermercados": [400, 400, 150, 20]}
