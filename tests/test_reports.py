"""Reports read the transactions once for several side tables, checked on invented sales lines."""

import pytest

from clientela.operators import sales as S, stores as ST
from clientela.operators.filters import filter_stores_hours
from clientela.plans import reports
from clientela.schema import SEGMENTS
from clientela.sources.tables import read_transactions
from conftest import GOLDEN_LINES, landed

#: Invented lines with repeats, and without customer, store, hour or amount.
ODD = [("Q1", "C03", "2015-12-03", "09:00:00", None, "Snacks", 5.0),
       ("Q1", "C03", "2015-12-03", "09:00:00", None, "Snacks", 5.0),
       ("Q2", "C02", "2015-12-03", "junk", "Mercado", None, 7.0),
       ("Q3", None, "2015-12-03", "03:00:00", "Sin cliente", "Snacks", 9.0),
       ("Q4", "C04", "2015-12-03", "04:00:00", "Mercado", "Snacks", None),
       (None, "C04", None, None, None, None, 11.0)]


@pytest.fixture(scope="module")
def tx(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("reports"))
    landed(spark, GOLDEN_LINES + ODD).write.parquet(f"{root}/txn_lines.parquet")
    return read_transactions(spark, root)


def _reads_transactions(table):
    return any("txn_lines.parquet" in f for f in table.inputFiles())


def _cells(table, *keys):
    return {tuple(r[k] for k in keys): None if r.sales is None else float(r.sales) for r in table.collect()}


def test_segment_grids_share_one_pass_over_the_transactions(tx):
    out = reports.code_rfm_segmentation(tx)
    segment = {r.customer_id: r.segment for r in out["customers"].collect()}
    rows = tx.where("customer_id is not null").collect()
    for name, by in (("store_segment", "store"), ("hour_segment", "hour")):
        want = {(r[by], s): 0.0 for r in rows if r[by] is not None for s in SEGMENTS}
        for r in rows:
            if r[by] is not None:
                want[r[by], segment[r.customer_id]] += float(r.sales or 0)
        assert _cells(out[name], by, "segment") == want
        assert _cells(ST.segment_sales_grid(tx, out["customers"], by), by, "segment") == want
        assert not _reads_transactions(out[name])


def test_reports_keep_only_the_columns_they_read(tx, tmp_path):
    seen = []

    def build(kept):
        seen.extend(kept.columns)
        assert kept.is_cached
        return {"stores": S.sales_by_store(kept)}

    reports.run_report(build, tx, str(tmp_path / "report"))
    assert seen == ["order_id", "customer_id", "order_ts", "hour", "store", "category", "sales"]
